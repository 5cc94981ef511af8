"""Unpivot wide-format downloads (one column per field and ticker) into long-format bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, BAR_VALUES
from barcast.operators.bars import drop_empty, nullify_non_finite
from barcast.operators.latest import get_latest_rows

# Maps each wide-format column prefix to its bar value column.
WIDE_FIELDS = {
    "close": "close_price",
    "volume": "volume",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
}


def parse_wide_layout(columns: Sequence[str]) -> dict[str, dict[str, str]]:
    """Parse column names into ``{ticker: {field: column}}``, requiring all five fields per ticker.

    For example, ``close_abc_usd`` is the close field of ticker ``ABC-USD``.
    """
    layout: dict[str, dict[str, str]] = {}
    for column in columns:
        field, _, suffix = column.partition("_")
        if field in WIDE_FIELDS and suffix:
            layout.setdefault(suffix.upper().replace("_", "-"), {})[field] = column
    if not layout:
        raise ValueError("the download has no columns of the form <field>_<ticker>")
    for ticker, fields in layout.items():
        missing = [field for field in WIDE_FIELDS if field not in fields]
        if missing:
            raise ValueError(f"the download lacks {', '.join(missing)} of {ticker}")
    return layout


def unpivot(wide_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one bar per row and ticker, nullifying non-finite values. Empty bars are kept."""
    bar_structs = [
        F.struct(
            F.lit(ticker).alias("ticker"),
            *(
                F.expr(f"double({_quote_identifier(fields[f])}) AS {name}")
                for f, name in WIDE_FIELDS.items()
            ),
        )
        for ticker, fields in parse_wide_layout(wide_df.columns).items()
    ]
    return nullify_non_finite(wide_df.select(*id_cols, F.inline(F.array(*bar_structs))))


def get_latest_downloaded_bars(wide_df: DataFrame) -> DataFrame:
    """Return each completed bar from the latest download in which it is non-empty."""
    order_cols = ["fetched_at", "download_id"]
    bars_df = unpivot(
        wide_df.filter("bar_date < date(fetched_at)"), ["bar_date", *order_cols]
    )
    return get_latest_rows(drop_empty(bars_df), BAR_KEY, order_cols).select(
        *BAR_KEY, *BAR_VALUES
    )


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
