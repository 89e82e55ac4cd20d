"""Train, save and evaluate the predictive models."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from shopwarden.functions import record
from shopwarden.sources import folders
from shopwarden.sources.sinks import publish
from shopwarden.sources.tables import create_literal_df, union_all

Transform = Callable[[DataFrame], DataFrame]

_SCORE_BINS = 10_000


def build_classifier() -> LogisticRegression:
    return LogisticRegression(regParam=1e-3, tol=1e-4, probabilityCol="class_odds")


def positive_probability() -> Column:
    return vector_to_array(F.col("class_odds"))[1]


def numeric_features(feature_cols: Collection[str]) -> Transform:
    return lambda df: df.withColumn("features", array_to_vector(F.array(*feature_cols)))


def fit_and_reload(
    estimator: Estimator,
    examples: DataFrame,
    featurize: Transform,
    prior_labels: Sequence[float],
    path: str,
) -> Transform:
    """Fit on the labelled examples, save the model under `path`, and return a function that scores with the saved model.

    One synthetic example with all-zero features is added per prior label. These have a negligible effect on real
    training data, but give a market with no history a model that predicts the prior.
    """
    spark = examples.sparkSession
    labelled_df = examples.dropna(subset="label").withColumn(
        "label", F.col("label").cast("double")
    )
    prior_df = create_literal_df(spark, [{"label": label} for label in prior_labels])
    model = estimator.fit(featurize(union_all(labelled_df, prior_df).fillna(0.0)))
    with folders.new_version(spark, path) as version_path:
        model.save(version_path)
    loaded_model = type(model).load(version_path)
    return lambda df: loaded_model.transform(featurize(df))


def write_quality_metrics(
    predictions: DataFrame,
    label_col: str,
    predictors: Mapping[str, str],
    folder: str,
    name: str,
) -> None:
    """Publish evaluation metrics for each predictor column of `predictions`, over rows with a non-null label.

    `constant_error` is the mean squared error of the best constant prediction. For a boolean label, mean squared
    error is the Brier score, and `roc_auc` is also reported. AUC is computed from a histogram to avoid sorting rows.
    """
    is_binary = isinstance(predictions.schema[label_col].dataType, BooleanType)
    label = F.col(label_col).cast("double")
    score_structs = [
        record(predictor=F.lit(predictor), score=F.col(score_col).cast("double"))
        for predictor, score_col in predictors.items()
    ]
    histogram = (
        predictions.dropna(subset=label_col)
        .select(label_col, F.inline(F.array(*score_structs)))
        .groupBy(
            "predictor",
            F.width_bucket("score", F.lit(0), F.lit(1), _SCORE_BINS).alias("bin"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum(label).alias("positives"),
            F.sum(1 - label).alias("negatives"),
            F.sum(label**2).alias("squares"),
            F.sum((F.col("score") - label) ** 2).alias("errors"),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("predictor").orderBy("bin"))
        - F.col("negatives") / 2
    )
    row_count = F.sum("rows")
    auc = F.try_divide(F.sum("pairs_in_order"), F.sum("positives") * F.sum("negatives"))
    metrics = (
        histogram.withColumn("pairs_in_order", F.col("positives") * negatives_below)
        .groupBy("predictor")
        .agg(
            row_count.alias("outcomes"),
            (F.sum("errors") / row_count).alias("mean_squared_error"),
            (
                F.sum("squares") / row_count - (F.sum("positives") / row_count) ** 2
            ).alias("constant_error"),
            F.when(F.lit(is_binary), auc).alias("roc_auc"),
        )
    )
    publish(metrics, folder, f"{name}_quality")
