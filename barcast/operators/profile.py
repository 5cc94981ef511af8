"""Data profiling of feature distributions and missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, LABEL, TRAIN, VALIDATION
from barcast.operators.features import is_complete
from barcast.operators.quantiles import exact_quantiles
from barcast.sources.scratch import create_local_df, materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("value_count", "mean", "std", "min", *QUARTILES, "max")

# Served and stored feature values within this tolerance are considered equal.
SKEW_TOLERANCE = 1e-9


def describe(df: DataFrame, column: str) -> DataFrame:
    """Return one row of summary statistics for a column, with exact quartiles at any scale."""
    values = materialize(df.select(column))
    quartile_values = exact_quantiles(values, list(QUARTILES.values()))[column].values
    quartile_exprs = {
        name: F.lit(value).cast("double")
        for name, value in zip(QUARTILES, quartile_values)
    }
    return (
        values.agg(*_summary_aggs(column))
        .withColumns(quartile_exprs)
        .select(*STATISTICS)
    )


def describe_by_split(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return summary statistics per split and column; all exact quartiles share a few scans."""
    materialized = materialize(df.select("split", *columns))
    groups = {
        f"{split}_{name}": (split, name)
        for split in (TRAIN, VALIDATION)
        for name in columns
    }
    split_values = materialized.selectExpr(
        *(
            f"if(split = '{split}', {name}, null) AS {key}"
            for key, (split, name) in groups.items()
        )
    )
    quantiles_by_group = exact_quantiles(split_values, list(QUARTILES.values()))
    quartiles = create_local_df(
        df.sparkSession,
        [(*group, *quantiles_by_group[key].values) for key, group in groups.items()],
        "split string, column_name string, p25 double, p50 double, p75 double",
    )
    keys = ["split", "column_name"]
    unpivoted = materialized.unpivot("split", list(columns), "column_name", "value")
    summary = unpivoted.groupBy(*keys).agg(*_summary_aggs("value"))
    return summary.join(F.broadcast(quartiles), keys).select(*keys, *STATISTICS)


def describe_by_ticker(
    df: DataFrame, column: str, rank_error: float | None = None, **extra_aggs: Column
) -> DataFrame:
    """Return per-ticker summary statistics for a column, followed by any ``extra_aggs``.

    Exact quartiles hold a ticker's values in memory, which is fine for daily series. For longer
    series, pass ``rank_error`` so that each task shuffles a small quantile sketch instead.
    """
    probabilities = list(QUARTILES.values())
    if rank_error is None:
        quartiles = F.percentile(column, probabilities)
    else:
        quartiles = F.percentile_approx(column, probabilities, int(1 / rank_error))
    extra_exprs = [agg.alias(name) for name, agg in extra_aggs.items()]
    grouped = df.dropna(subset=[column]).groupBy("ticker")
    summary = grouped.agg(
        *_summary_aggs(column), quartiles.alias("quartiles"), *extra_exprs
    )
    quartile_exprs = {
        name: F.expr(f"quartiles[{index}]") for index, name in enumerate(QUARTILES)
    }
    return summary.withColumns(quartile_exprs).select(
        "ticker", *STATISTICS, *extra_aggs
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count each column's nulls, and the rows where it is the only null column, in one pass."""
    column_bits = {name: 1 << index for index, name in enumerate(df.columns)}
    null_mask = " | ".join(
        f"if({name} IS NULL, {bit}L, 0L)" for name, bit in column_bits.items()
    )
    count_exprs = [
        F.expr(f"""named_struct(
                'column_name', '{name}',
                'row_count', count(*),
                'null_count', count_if(nulls & {bit} > 0),
                'only_null_count', count_if(nulls = {bit}))""")
        for name, bit in column_bits.items()
    ]
    return _aggregate_to_rows(df.selectExpr(f"{null_mask} AS nulls"), count_exprs)


def count_classes(labelled: DataFrame) -> DataFrame:
    """Return the row count and proportion of each label, ranked by descending frequency."""
    counts = labelled.groupBy(LABEL).agg(F.count("*").alias("row_count"))
    return counts.selectExpr(
        "*",
        "row_count / sum(row_count) OVER () AS share",
        f"row_number() OVER (ORDER BY row_count DESC, {LABEL}) AS position",
    )


def summarize_coverage(features: DataFrame) -> DataFrame:
    """Summarize each ticker's history length, calendar gaps and complete rows."""
    previous_date = F.lag("bar_date").over(
        Window.partitionBy("ticker").orderBy("bar_date")
    )
    flagged = features.withColumns(
        {"gap": F.datediff("bar_date", previous_date) - 1, "complete": is_complete()}
    )
    return flagged.groupBy("ticker").agg(
        F.expr("count(*) AS bars"),
        F.expr("min(bar_date) AS first_date"),
        F.expr("max(bar_date) AS last_date"),
        F.expr("int(coalesce(sum(gap), 0)) AS missing_days"),
        F.expr("coalesce(max(gap), 0) AS longest_gap"),
        F.expr("count_if(complete) AS complete_rows"),
        F.expr("max(bar_date) FILTER (WHERE complete) AS last_complete_date"),
    )


def compare_features(
    served: DataFrame, stored: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Report how often and by how much each served feature differs from that of the stored bars."""
    stored_features = stored.selectExpr(
        *BAR_KEY, *(f"{name} AS stored_{name}" for name in feature_cols)
    )
    abs_diffs = served.join(stored_features, list(BAR_KEY), "left").selectExpr(
        *(f"abs({name} - stored_{name}) AS {name}" for name in feature_cols)
    )

    def summarize_feature(name: str) -> Column:
        difference = f"if({name} > {SKEW_TOLERANCE}d, {name}, null)"
        return F.expr(f"""named_struct(
                'feature', '{name}',
                'compared', count({name}),
                'unmatched', count(*) - count({name}),
                'differing', count({difference}),
                'mean_abs_diff', avg({difference}),
                'max_abs_diff', max({difference}))""")

    return _aggregate_to_rows(
        abs_diffs, [summarize_feature(name) for name in feature_cols]
    )


def _summary_aggs(column: str) -> list[Column]:
    return [
        F.expr(f"count({column}) AS value_count"),
        F.expr(f"avg({column}) AS mean"),
        F.expr(f"stddev_samp({column}) AS std"),
        F.expr(f"min({column}) AS min"),
        F.expr(f"max({column}) AS max"),
    ]


def _aggregate_to_rows(df: DataFrame, agg_structs: list[Column]) -> DataFrame:
    """Evaluate structs of aggregates in one pass, returning one row each even for empty input."""
    return df.agg(F.array(*agg_structs).alias("summaries")).select(
        F.inline("summaries")
    )
