"""Global feature importance and per-row SHAP explanations for tree models."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY
from barcast.models.encoding import TICKER_CODE, with_codes
from barcast.models.kernels import FeatureBatch, ShapleyCalculator, Leaf, SymmetricTree
from barcast.models.tasks import TASKS
from barcast.sources.schemas import double_columns_ddl
from barcast.sources.scratch import cached, create_local_df

# Adaptive sampling starts at FIRST_SAMPLE_ROWS and grows until every estimate's margin of error
# (STANDARD_ERRORS standard errors) is within TOLERANCE, relative to the largest estimate.
FIRST_SAMPLE_ROWS = 25_000
STANDARD_ERRORS = 5
TOLERANCE = 0.05


@dataclass(frozen=True)
class Explainer:
    """Computes exact path-dependent Shapley values for a tree model (Lundberg et al., 2020).

    The value of a feature coalition is the model's expected output when splits on those features
    follow the row and all other splits average both branches, weighted by training row count.
    Models that split on encoded tickers must supply the ``codes`` lookup table.
    """

    features: tuple[str, ...]
    bias: float
    terms: Sequence[SymmetricTree | Leaf]
    codes: DataFrame | None = None

    def base_value(self) -> float:
        """Return the expected model output when no feature is known."""
        return self.bias + float(sum(term.worths()[0, 0] for term in self.terms))

    def explain(self, df: DataFrame, keep: Sequence[str] = BAR_KEY) -> DataFrame:
        """Return contributions in long format; with ``base_value`` they sum to each row's score."""
        stack_args = ", ".join(f"'{name}', parts.{name}" for name in self.features)
        stack_expr = (
            f"stack({len(self.features)}, {stack_args}) AS (feature, contribution)"
        )
        long_df = self._with_parts(df).selectExpr(*keep, stack_expr)
        return long_df.withColumn("base_value", F.lit(self.base_value()))

    def summarise(self, df: DataFrame) -> DataFrame:
        """Rank features by mean absolute contribution over all rows."""
        summary_df = self._aggregate(
            df,
            self.features,
            mean_abs_contribution="avg(abs({part}))",
            min_contribution="min({part})",
            max_contribution="max({part})",
        )
        return rank_features(
            summary_df.filter("row_count > 0"), "mean_abs_contribution"
        )

    def directions(self, df: DataFrame) -> DataFrame:
        """Return each numeric feature's mean value for positive and for negative contributions."""
        summary_df = self._aggregate(
            df,
            [name for name in self.features if name != "ticker"],
            raising_share="avg(double({part} > 0))",
            mean_when_raising="avg(if({part} > 0, {value}, null))",
            mean_when_lowering="avg(if({part} < 0, {value}, null))",
        )
        return summary_df.filter("row_count > 0")

    def estimate_summary(
        self, df: DataFrame, first_sample: int = FIRST_SAMPLE_ROWS
    ) -> DataFrame:
        """Estimate the feature ranking, growing the sample until the error is within tolerance.

        Rows are sampled by key hash and contributions are summed as decimals, so the estimates
        are deterministic.
        """
        with cached(df.select("bar_date", *self.features)) as input_df:
            row_count = input_df.count()
            hash_bucket = F.pmod(F.xxhash64(*BAR_KEY), F.lit(max(row_count, 1)))
            sample_size, estimates = first_sample, []
            while row_count:
                estimates = self._aggregate(
                    input_df.filter(hash_bucket < sample_size),
                    self.features,
                    mean="coalesce(double(avg(CAST(abs({part}) AS decimal(28, 18)))), 0)",
                    error="coalesce(stddev_samp(abs({part})) / sqrt(count(*)), double('inf'))",
                ).collect()
                max_error = (
                    TOLERANCE * max(row.mean for row in estimates) / STANDARD_ERRORS
                )
                if sample_size >= row_count or all(
                    row.error <= max_error for row in estimates
                ):
                    break
                sample_size *= 4
        summary_df = create_local_df(
            df.sparkSession,
            [(row.feature, row_count, row.mean) for row in estimates],
            "feature string, row_count bigint, mean_abs_contribution double",
        )
        return rank_features(summary_df, "mean_abs_contribution")

    def _with_parts(self, df: DataFrame) -> DataFrame:
        """Add ``parts``, a struct column with one contribution per feature."""
        features = self.features
        calculator = ShapleyCalculator(self.terms, self.features)

        @F.arrow_udf(double_columns_ddl(features))
        def shapley(*columns: pa.Array) -> pa.Array:
            contributions = calculator(FeatureBatch(dict(zip(features, columns))))
            return pa.StructArray.from_arrays(list(contributions), names=features)

        if self.codes is None:
            return df.withColumn("parts", shapley(*features))
        input_cols = [TICKER_CODE if name == "ticker" else name for name in features]
        return with_codes(df, self.codes).withColumn("parts", shapley(*input_cols))

    def _aggregate(
        self, df: DataFrame, features: Sequence[str], **agg_templates: str
    ) -> DataFrame:
        """Aggregate contributions (``{part}``) and values (``{value}``) into one row per feature.

        Aggregation runs in wide format, before unpivoting, to avoid exploding the input rows.
        """
        agg_sql = ", ".join(
            f"{aggregate} AS {name}" for name, aggregate in agg_templates.items()
        )
        template = (
            "struct('{value}' AS feature, count(*) AS row_count, " + agg_sql + ")"
        )
        agg_exprs = [
            F.expr(template.format(part=f"parts.{f}", value=f)) for f in features
        ]
        summary_df = self._with_parts(df).agg(F.array(*agg_exprs).alias("summary"))
        return summary_df.select(F.inline("summary"))


def rank_features(df: DataFrame, metric_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Rank features (one per row) by descending ``metric_col``, breaking ties by name."""
    window = Window.partitionBy(*by).orderBy(F.desc(metric_col), "feature")
    return df.withColumn("rank", F.row_number().over(window))


def importance_ranking(gains_df: DataFrame) -> DataFrame:
    """Rank features by their percentage of each model's total ``gain``."""
    totals_df = gains_df.groupBy("model_name", "feature").agg(
        F.sum("gain").alias("gain")
    )
    pct_expr = (
        "coalesce(100 * try_divide(gain, sum(gain) OVER (PARTITION BY model_name)), 0d)"
    )
    importance_df = totals_df.selectExpr(
        "model_name", "feature", f"{pct_expr} AS importance"
    )
    return rank_features(importance_df, "importance", by=["model_name"])


def split_gains(trees_df: DataFrame) -> DataFrame:
    """Compute split gains for the stored trees as prediction change; unused features get 0.

    Each pair of leaves that differ in only one split adds its weighted squared difference to it.
    """
    splits_df = trees_df.select("*", F.posexplode("splits").alias("level", "split"))
    leaves_df = splits_df.withColumn(
        "low", F.explode(F.expr("sequence(0, size(leaf_values) - 1)"))
    )
    leaf_pairs_df = leaves_df.filter("getbit(low, level) = 0").selectExpr(
        "model_name",
        "split.feature",
        "leaf_values[low] - leaf_values[low + shiftleft(1, level)] AS step",
        "double(leaf_weights[low]) AS left",
        "double(leaf_weights[low + shiftleft(1, level)]) AS right",
    )
    gain_expr = (
        "coalesce(try_divide(left * right, left + right), 0d) * step * step AS gain"
    )
    zero_gains_df = create_local_df(
        trees_df.sparkSession,
        [(task.name, feature, 0.0) for task in TASKS for feature in task.features],
        "model_name string, feature string, gain double",
    )
    return leaf_pairs_df.selectExpr("model_name", "feature", gain_expr).unionByName(
        zero_gains_df
    )
