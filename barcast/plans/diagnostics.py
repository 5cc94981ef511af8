"""Jobs that score historical data with the saved models, and evaluate and explain those models.

``model_dir`` is the model directory and defaults to ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, LABEL, TRAIN, VALIDATION
from barcast.concurrency import map_concurrently
from barcast.functions.numbers import percent_change
from barcast.models.boosting import BoostedModel
from barcast.models.explain import Explainer, importance_ranking, split_gains
from barcast.models.saved import has_tree_tables
from barcast.models.store import load_model, load_release, get_artifact_dir
from barcast.models.tasks import CLASSIFIER, REGRESSOR, Task
from barcast.models.workflows import TRAINING_COLUMNS
from barcast.operators import evaluation
from barcast.operators.curves import EARLY_STOPPING_PATIENCE, find_early_stopping_points
from barcast.operators.datasets import filter_training_rows, filter_validation_rows
from barcast.plans.inputs import load_complete_rows, load_labelled_rows, staged_rows
from barcast.scope import Scope
from barcast.sources.schemas import MODEL_TREES
from barcast.sources.scratch import create_local_df
from barcast.sources.tables import read_table


def score_returns(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
) -> DataFrame:
    """Score every feature row with the saved regressor.

    Each row includes its ``split``, the actual return, and the prediction as both a log return and
    a percentage change. Tickers unseen in training are also scored.
    """
    regressor = load_model(spark, model_dir or data_dir, REGRESSOR)
    scored_df = regressor.predict(load_complete_rows(spark, data_dir, scope))
    change_pct = percent_change("predicted_log_return").alias("predicted_change_pct")
    return scored_df.select(
        *BAR_KEY, "split", "log_return", "predicted_log_return", change_pct
    )


def score_volatility(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict a probability and class for every feature row with the saved classifier.

    Each row includes its ``split`` and true label. Class 1 is predicted when it is more probable.
    """
    classifier = load_model(spark, model_dir or data_dir, CLASSIFIER)
    scored_df = classifier.predict(load_labelled_rows(spark, data_dir, scope).rows)
    return scored_df.select(
        *BAR_KEY, "split", LABEL, "p_high_volatility", "predicted_class"
    )


def saved_model_metrics(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate both saved models on the training and validation splits.

    Returns one row per split: the regressor's MAE and RMSE, and the classifier's accuracy and F1.
    """
    release = load_release(spark, model_dir or data_dir)
    labelled_df, _ = load_labelled_rows(spark, data_dir, scope)
    return evaluation.evaluate_by_split(release.predict(labelled_df))


def persistence_baseline(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute the validation MAE of a naive forecast that repeats the previous return.

    Returns one row. A regressor must have a lower MAE to show any forecast skill.
    """
    validation_df = filter_validation_rows(load_complete_rows(spark, data_dir, scope))
    return validation_df.agg(
        F.count("*").alias("validation_rows"), evaluation.naive_mae_agg()
    )


def majority_baseline(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute the validation accuracy and F1 of always predicting the majority training class.

    Returns one row. Most rows are labelled 0, so this shows the accuracy due to class imbalance.
    """
    return evaluation.evaluate_majority_baseline(
        staged_rows(spark, data_dir, scope).rows
    )


def saved_classifier_report(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
) -> DataFrame:
    """The saved classifier's class report and confusion matrix on the validation rows.

    One row per true class, with how many of its rows were predicted as 0 and as 1, then two with
    the plain and the weighted means. There are none without validation rows. Nothing is fitted.
    """
    scored_df = filter_validation_rows(
        score_volatility(spark, data_dir, scope, model_dir)
    )
    return evaluation.build_classification_report_with_counts(
        scored_df, ["split"]
    ).drop("split")


def saved_feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the saved models' features by importance.

    Importance is computed from the trees without reading any bars: the prediction change per split
    for tree tables, and the variance reduction for trained models. Returns one row per model and
    feature, with importance as a percentage of the model's total.
    """

    def load_gains(task: Task) -> DataFrame:
        artifact_dir = get_artifact_dir(spark, model_dir or data_dir, task.name)
        if not has_tree_tables(spark, artifact_dir):
            return BoostedModel.load(spark, f"{artifact_dir}/{task.name}", task).gains()
        is_task_model = F.col("model_name") == task.name
        return split_gains(read_table(spark, artifact_dir, MODEL_TREES)).filter(
            is_task_model
        )

    return importance_ranking(load_gains(REGRESSOR).unionByName(load_gains(CLASSIFIER)))


def review_models(
    spark: SparkSession, data_dir: str, model_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Review the models in a training output directory without fitting or modifying anything.

    Returns one row per model and feature, with its importance and, for the regressor, its mean
    absolute contribution on validation data. The other columns summarise the stored training
    curve, whose ``last_loss`` should equal the ``loaded_loss`` of the loaded model's predictions.
    Raises an error if a model or its curve is missing.
    """
    release = load_release(spark, model_dir)
    for model in release.models:
        if not isinstance(model, BoostedModel) or model.training_curve is None:
            raise FileNotFoundError(
                f"the {model.task.name} in {model_dir} has no training curve"
            )
    df, _ = staged_rows(spark, data_dir, scope, TRAINING_COLUMNS)
    counts = dict(df.groupBy("split").count().collect())

    def summarise(model: BoostedModel) -> tuple:
        losses = [point.loss for point in sorted(model.training_curve.collect())]
        fit_stats = (
            counts.get(TRAIN, 0),
            counts.get(VALIDATION, 0),
            model.trees.getNumTrees,
        )
        loss_stats = (model.task.loss, len(losses), losses[0], losses[-1])
        return (
            model.task.name,
            *fit_stats,
            *loss_stats,
            model.final_loss(filter_training_rows(df)),
        )

    schema = (
        "model_name string, train_rows bigint, validation_rows bigint, iterations int, "
        "metric string, curve_points int, first_loss double, last_loss double, loaded_loss double"
    )
    summary_df = create_local_df(
        spark, map_concurrently(spark, summarise, release.models), schema
    )
    contributions_df = release.regressor.explainer().summarise(
        filter_validation_rows(df)
    )
    contributions_df = contributions_df.select(
        F.lit(REGRESSOR.name).alias("model_name"), "feature", "mean_abs_contribution"
    )
    ranking_df = importance_ranking(
        release.regressor.gains().union(release.classifier.gains())
    )
    feature_stats_df = ranking_df.join(
        contributions_df, ["model_name", "feature"], "left"
    )
    return feature_stats_df.join(summary_df, "model_name")


def shapley_values(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
) -> DataFrame:
    """Decompose each validation row's predicted return into contributions from the ten features.

    Returns one row per bar and feature, with its exact Shapley value under the saved regressor.
    A bar's prediction equals ``base_value`` plus the sum of its contributions.
    """
    explainer, validation_df = _load_explainer_and_rows(
        spark, data_dir, scope, model_dir
    )
    return explainer.explain(validation_df)


def shapley_summary(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the saved regressor's features by mean absolute Shapley value on validation data.

    Uses every validation row. The minimum and maximum contributions show the range of each
    feature's effect.
    """
    explainer, validation_df = _load_explainer_and_rows(
        spark, data_dir, scope, model_dir
    )
    return explainer.summarise(validation_df)


def shapley_summary_approx(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate the Shapley ranking from a sample, for when explaining every row is too expensive.

    The sample grows until each estimate's error is safely within 5 percent of the largest
    estimate. Sampling is deterministic for a given input.
    """
    explainer, validation_df = _load_explainer_and_rows(
        spark, data_dir, scope, model_dir
    )
    return explainer.estimate_summary(validation_df)


def shapley_directions(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
) -> DataFrame:
    """Report whether high or low values of each numeric feature increase the predicted return.

    Returns one row per feature: how often its contribution is positive on validation data, and its
    mean value over rows with positive and with negative contributions.
    """
    explainer, validation_df = _load_explainer_and_rows(
        spark, data_dir, scope, model_dir
    )
    return explainer.directions(validation_df)


def rmse_curve(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the saved regressor's training and validation RMSE after each tree.

    Once validation RMSE starts to rise, additional trees are overfitting.
    """
    regressor = load_model(spark, model_dir or data_dir, REGRESSOR)
    curve_df = regressor.loss_curve(load_complete_rows(spark, data_dir, scope))
    return curve_df.withColumnRenamed("loss", "rmse")


def logloss_curve(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the saved classifier's training and validation log loss after each tree.

    The last point of each curve is the loss of the full model.
    """
    classifier = load_model(spark, model_dir or data_dir, CLASSIFIER)
    curve_df = classifier.loss_curve(load_labelled_rows(spark, data_dir, scope).rows)
    return curve_df.withColumnRenamed("loss", "logloss")


def early_stopping(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> DataFrame:
    """Find how many trees of each saved model to serve, using early stopping on validation loss.

    Returns one row per model. Stops after ``patience`` consecutive trees without a new best loss;
    later trees are ignored even if they would improve it.
    """
    release = load_release(spark, model_dir or data_dir)
    validation_df = filter_validation_rows(
        load_labelled_rows(spark, data_dir, scope).rows
    )
    regressor_curve_df, classifier_curve_df = (
        model.loss_curve(validation_df).withColumn("model_name", F.lit(model.task.name))
        for model in release.models
    )
    return find_early_stopping_points(
        regressor_curve_df.unionByName(classifier_curve_df), patience
    )


def _load_explainer_and_rows(
    spark: SparkSession, data_dir: str, scope: Scope, model_dir: str | None
) -> tuple[Explainer, DataFrame]:
    regressor = load_model(spark, model_dir or data_dir, REGRESSOR)
    return regressor.explainer(), filter_validation_rows(
        load_complete_rows(spark, data_dir, scope)
    )
