"""Small test tables with many edge-case rows.

All data is synthetic, including the deliberately corrupted logs.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from barcast.sources import schemas
from barcast.sources.schemas import TableSpec

NAN, INF = math.nan, math.inf

# Tickers that differ only in case, whitespace or Unicode normalisation, or that need escaping.
# The last two sort differently by code point than by UTF-16 code unit.
TICKERS = ["AB-USD", "ab-usd", "AB-USD ", "", "O'%s\\", "É", "É", "Ａ", "\U0001f680"]

WIDE_SUFFIXES = ["ab_usd", "x_y_eur"]
WIDE_FIELDS = ["close", "volume", "open", "high", "low"]
WIDE_BARS = TableSpec(
    schemas.WIDE_BARS.name,
    f"{schemas.WIDE_BARS.ddl}, "
    + schemas.double_columns_ddl(
        f"{field}_{suffix}" for suffix in WIDE_SUFFIXES for field in WIDE_FIELDS
    ),
)


def build_tables(seed=1):
    """Return a mapping of every input table to its generated rows."""
    rng = random.Random(seed)
    daily_bars = _generate_daily_bars(rng)
    runs, entries = _runs(rng)
    return models() | {
        schemas.DAILY_BARS: _duplicate_and_shuffle(rng, daily_bars),
        schemas.BAR_FEED: _duplicate_and_shuffle(rng, _generate_feed(rng, daily_bars)),
        WIDE_BARS: _duplicate_and_shuffle(rng, _generate_wide_bars(rng)),
        schemas.INTRADAY_BARS: _duplicate_and_shuffle(
            rng, _generate_intraday_bars(rng)
        ),
        schemas.FORECAST_REQUESTS: _duplicate_and_shuffle(rng, _generate_requests()),
        schemas.SERVED_SCORES: _duplicate_and_shuffle(
            rng, _generate_served_scores(rng)
        ),
        schemas.MODEL_RUNS: runs,
        schemas.RUN_ENTRIES: _duplicate_and_shuffle(rng, entries),
        schemas.FIT_LOGS: [(n, n % 3, *log) for n, log in enumerate(FIT_LOGS)],
    }


def models():
    """Build two small models with repeated features, empty branches and no split on ``lag_14``."""
    rng = random.Random(2)
    thresholds = {
        "volume": 500.0,
        "day_of_week": 3.0,
        "month": 6.0,
        "rolling_mean_7": 0.0,
    }
    trees = []
    for name, scale, extra_features in (
        ("regressor", 0.002, ["rolling_std_7"]),
        ("classifier", 0.5, []),
    ):
        features = [
            "ticker",
            "lag_1",
            "lag_1",
            "lag_7",
            "price_change_pct",
            *thresholds,
            *extra_features,
        ]
        for tree_index in range(16):
            splits = [
                (
                    (feature, None, rng.sample(TICKERS, 2))
                    if feature == "ticker"
                    else (
                        feature,
                        thresholds.get(feature, rng.uniform(-0.02, 0.05)),
                        None,
                    )
                )
                for feature in rng.choices(features, k=1 + tree_index % 5)
            ]
            leaves = range(2 ** len(splits))
            values = [rng.gauss(0, scale) for _ in leaves]
            weights = [rng.choice([0, 0, 3, 40]) for _ in leaves]
            trees.append((name, tree_index, splits, values, weights))
    rng.shuffle(trees)
    model_metadata = [("regressor", 0.001, 0.04), ("classifier", -0.2, 0.04)]
    return {schemas.SAVED_MODELS: model_metadata, schemas.MODEL_TREES: trees}


def generate_autocorrelated_bars():
    """Generate dirty bars with AR(1) returns (coefficient 0.5); every fourth ticker is volatile."""
    rng, bars = random.Random(3), []
    for ticker_index in range(16):
        days = _days(
            rng, date(2024, 6, 1) if ticker_index < 14 else date(2025, 7, 1), 500
        )
        values = _generate_bar_values(
            rng, 500, dirt=0.01, noise=0.02 if ticker_index % 4 else 0.06, echo=0.5
        )
        bars += [(f"T{ticker_index}", day, *bar) for day, bar in zip(days, values)]
    return {schemas.DAILY_BARS: _duplicate_and_shuffle(rng, bars)}


def _duplicate_and_shuffle(rng, rows):
    """Return the rows shuffled, with random duplicates and many copies of the first row."""
    result = (
        rows + rng.choices(rows, k=len(rows) // 10 + 1) + rows[:1] * (len(rows) // 2)
    )
    rng.shuffle(result)
    return result


def _generate_bar_values(rng, count, dirt=0.04, noise=0.04, echo=0.0):
    """Yield random-walk [close, volume, open, high, low] bars, corrupted at rate ``dirt``."""
    close, log_return = 10 ** rng.uniform(-6, 5), 0.0
    for _ in range(count):
        log_return = echo * log_return + rng.gauss(0, noise)
        close *= math.exp(log_return)
        bar = [close, rng.uniform(0, 1000), close * 0.99, close * 1.02, close * 0.97]
        random_value = rng.random()
        if random_value < dirt / 4:
            bar = rng.choices([None, NAN, -INF], k=5)
        elif random_value < dirt:
            bar[rng.randrange(5)] = rng.choice([None, NAN, INF, 0.0, -1.0])
        yield bar


def _days(rng, start_date, count):
    return [
        start_date + timedelta(offset) for offset in range(count) if rng.random() > 0.03
    ]


def _generate_daily_bars(rng):
    date_ranges = [(ticker, date(2025, 4, 1), 290) for ticker in TICKERS[:3]]
    date_ranges += [(ticker, date(2025, 11, 1), 76) for ticker in TICKERS[3:]]
    date_ranges += [("OLD", date(2022, 12, 10), 60), ("SHORT", date(2025, 12, 1), 12)]
    bars = [("ONE", date(2025, 12, 5), 1.0, 1.0, 1.0, 1.0, 1.0)]
    for ticker, start_date, count in date_ranges:
        days = _days(rng, start_date, count)
        bars += [
            (ticker, day, *values)
            for day, values in zip(days, _generate_bar_values(rng, count))
        ]
    for ticker in ("PEG", "PEG2"):
        bars += [
            (ticker, date(2025, 12, 1) + timedelta(n), *[1.0] * 5) for n in range(40)
        ]
    return bars + [("EMPTY", date(2025, 7, 1), None, NAN, None, None, INF)]


def _generate_requests():
    ticker_lists = [
        TICKERS,
        TICKERS[:2] * 2 + [None, "OLD"],
        [],
        None,
        [None],
        ["NOWHERE", "PEG", "PEG2"],
    ]
    ticker_lists += [TICKERS[:1], TICKERS[4:]]
    times = [datetime(2026, 1, 3 + 3 * n, 23, 59, 59) for n in range(len(ticker_lists))]
    requests = [
        (n, n % 2, time, tickers)
        for n, (time, tickers) in enumerate(zip(times, ticker_lists))
    ]
    return requests + [
        (-(2**63), 0, datetime.min, ["PEG"]),
        (2**63 - 1, 0, datetime.max, ["PEG"]),
    ]


def _generate_feed(rng, daily_bars):
    rows = []
    tickers_by_request = {
        0: TICKERS[2:7],
        1: TICKERS[:2],
        2: ["NEW"],
        6: TICKERS[:1],
        99: TICKERS[:1],
    }
    for request_id, tickers in tickers_by_request.items():
        fetched_at = datetime(2026, 1, 10 + request_id % 9, 0, 30)
        for ticker in tickers:
            days = _days(rng, fetched_at.date() - timedelta(38), 41)
            bars = [
                (ticker, day, *values)
                for day, values in zip(days, _generate_bar_values(rng, 41))
            ]
            bars += [
                (ticker, day, *values)
                for day, values in zip(days[-3:], _generate_bar_values(rng, 3))
            ]
            rows += [(request_id, fetched_at, *bar) for bar in bars]
    late_fetched_at = datetime(2026, 1, 30)
    rows += [(98, late_fetched_at, *bar) for bar in rng.sample(daily_bars, 30)]
    rows += [
        (98, late_fetched_at, TICKERS[0], date(2025, 6, 10), 5.0, None, 1.0, 1.0, 2.0)
    ]
    rows += [
        (7, late_fetched_at, None, date(2026, 1, 1), *[1.0] * 5),
        (7, late_fetched_at, TICKERS[4], None, *[1.0] * 5),
    ]
    for _ in range(250):
        close, fetched_at = rng.choice(
            [1.0, 1.0, 2.0, NAN]
        ), late_fetched_at + timedelta(rng.randrange(2))
        rows.append(
            (97, fetched_at, "BUSY", date(2026, 1, 2), close, 1.0, 1.0, 1.0, 1.0)
        )
    rng.shuffle(rows)
    rows += [
        (98, late_fetched_at, "PLACEHOLDER", day, *[1.0] * 5)
        for day in (date.min, date.max)
    ]
    return [(feed_id, *row) for feed_id, row in enumerate(rows)]


def _generate_wide_bars(rng):
    rows = []
    for download_id, count in enumerate([40, 40, 5]):
        second_ticker_bars = (
            [[None] * 5] * count
            if download_id == 1
            else _generate_bar_values(rng, count)
        )
        days = _days(rng, date(2025, 9, 1), count)
        for day, first_bar, second_bar in zip(
            days, _generate_bar_values(rng, count), second_ticker_bars
        ):
            rows.append(
                (download_id, datetime(2025, 11, 1), day, *first_bar, *second_bar)
            )
    return rows


def _generate_intraday_bars(rng):
    """Generate bursts of bars with long gaps, starting around New York's skipped DST hour."""
    rows = []
    for ticker, count in zip(TICKERS, [900, 120, 17, 1]):
        time = datetime(2025, 3, 9, 1, 58)
        for values in _generate_bar_values(rng, count):
            time += timedelta(
                seconds=rng.choices([1e-6, 1, 400, 90_000], [9, 9, 5, 1])[0]
            )
            rows.append((ticker, time, *values))
    return rows + [
        (TICKERS[1], time, *[1.0] * 5) for time in (datetime.min, datetime.max)
    ]


def _generate_served_scores(rng):
    returns = [None, NAN, -INF, 0.0, -0.0, -1e-7, 1e-20, 0.002, 0.002, -0.002]
    probabilities = [None, NAN, 0.0, 0.125, 0.135, 0.5, 0.6, 0.6, 0.15, 1.0]
    rows = []
    for batch_id in range(25):
        tickers = rng.sample([*TICKERS, "PEG"], rng.randint(1, 8))
        tickers += [f"T{n}" for n in range(90)] if batch_id == 3 else []
        for ticker in tickers:
            day = date(2025, 12, 17 + batch_id % 8)
            served_at = datetime(2025, 12, 26 + batch_id % 3, 23, 30)
            predicted_return = rng.choice(
                [*returns, rng.gauss(0, 0.03), rng.gauss(0, 0.03)]
            )
            probability = rng.choice([*probabilities, rng.random()])
            release = ["v1", "V1", "v1 "][batch_id % 3]
            rows.append(
                (
                    batch_id,
                    ticker,
                    day,
                    served_at,
                    release,
                    predicted_return,
                    probability,
                )
            )
    rows.append((51, "PEG", date.min, datetime.min, "v1", 0.01, 0.1))
    return rows + [
        (50, "PEG", date(2025, 12, 25), datetime(2025, 12, 26), "lone", None, 0.1)
    ]


def _runs(rng):
    started_at = datetime(2025, 7, 1)
    run_names = [
        "search_regression",
        "search_classification",
        "search_regression",
        "regressor",
        None,
    ]
    experiments = ["a/b", "A/B", ""]
    runs = [
        (n, None, experiments[n % 3], run_names[n], None, "KILLED", started_at)
        for n in range(5)
    ]
    param_choices = {
        "learning_rate": [
            "0.3",
            "3e-2",
            " .05 ",
            "+0.1",
            "0.01",
            "0,05",
            "0.1d",
            "0.1\n",
            None,
        ],
        "depth": ["4", "6.0", "10.", "1E1", "7", "6.5", "NaN", "٦", "0x6"],
        "iterations": ["100", "1000", "500", "0" * 3000 + "200", "9" * 3000],
        "l2_leaf_reg": ["1", "10", "2.5", "3", ""],
        "l2": ["sorts before the longer name, but its pair would not"],
    }
    entries = []
    for run_id in range(10, 130):
        parent_id = rng.choices([0, 1, 3, 77], [12, 5, 1, 1])[0]
        trial = rng.choice([None, *range(12)])
        status = rng.choices(["FINISHED", "FAILED", "finished"], [8, 1, 1])[0]
        runs.append((run_id, parent_id, "a/b", None, trial, status, started_at))
        run_entries = [
            ("param", name, rng.choice(values), None)
            for name, values in param_choices.items()
        ]
        for name in rng.choices(["mae", "f1"], k=4):
            score = rng.choice([None, NAN, 0.0, 0.5, 0.5, 1.0, rng.random()])
            run_entries.append(
                (rng.choice(["metric"] * 6 + ["param", "tag"]), name, "x", score)
            )
        for entry in rng.sample(run_entries, len(run_entries) - rng.randrange(2)):
            entries.append((run_id, started_at + timedelta(rng.randrange(2)), *entry))
    entries.append((999, started_at, "metric", "mae", None, 0.1))
    return runs, [(entry_id, *entry) for entry_id, entry in enumerate(entries)]


def _build_json_log(iterations, name="RMSE"):
    return json.dumps(
        {"meta": {"learn_metrics": [{"name": name}]}, "iterations": iterations}
    )


VALID_JSON_LOG = _build_json_log(
    [{"learn": [0.5], "iteration": 0}, {"learn": [0.25, 9], "iteration": 1}]
)

FIT_LOGS = [
    (
        "tsv",
        "iter\tRMSE\n0\t0.5\n1\t0.4\n\niter\tRMSE\n1\t0.3\n1\tnan\n02\t-1E-3\n3\t0.2",
    ),
    (
        "tsv",
        "iter\tLog loss \r\n0\t.5\r\n1\t1e999\r\n2\t\r\n3\t1\t2\r\n 4\t1\r\n5\t1\r\r\n6\t+2.\r\n",
    ),
    ("tsv", "iter\tRMSE\n-1\t1\n1.0\t1\n99999999999\t1\n١\t1\n2\t1d\n3\t1 \n4\t1\r"),
    ("tsv", "iter\t\n0\t0.5\n"),
    ("tsv", "\niter\tRMSE\n0\t0.5\n"),
    ("tsv", "iter\tRMSE"),
    ("tsv", ""),
    ("tsv", None),
    ("csv", "iter\tRMSE\n0\t0.5\n"),
    ("json", VALID_JSON_LOG + "\r\n"),
    ("json", VALID_JSON_LOG[:-1]),
    ("json", VALID_JSON_LOG[:-2]),
    ("json", VALID_JSON_LOG + "]"),
    ("json", VALID_JSON_LOG + " x"),
    ("json", f"{VALID_JSON_LOG},{VALID_JSON_LOG}"),
    ("json", f"[{VALID_JSON_LOG}]"),
    ("json", VALID_JSON_LOG.replace('"', "'")),
    ("json", _build_json_log([{"learn": [1], "iteration": 0}], name=None)),
    ("json", _build_json_log("not a list")),
    (
        "json",
        _build_json_log(
            [
                {"learn": [0.9], "iteration": 0},
                {"learn": [1e-30], "iteration": 0},
                {"learn": [], "iteration": 0},
                {"learn": [2], "iteration": 1.0},
                {"learn": [0.5], "iteration": 2.5},
                {"learn": [0.5], "iteration": "3"},
                {"learn": ["0.5"], "iteration": 4},
                {"learn": [True], "iteration": 5},
                {"learn": 0.5, "iteration": 6},
                {"learn": [0.5]},
                None,
                7,
                {"learn": [0.1234567890123456789], "iteration": 8},
            ]
        ),
    ),
    ("json", "null"),
    ("json", ""),
    ("json", None),
]
