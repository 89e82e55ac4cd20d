"""Segment sellers with k-means to separate chronic from occasional threshold breaches."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.models.fitting import numeric_features
from shopwarden.operators.snapshots import compute_weekly_flags
from shopwarden.policy import DEFAULT_POLICY, Policy
from shopwarden.session import run_in_parallel, materialize, resolve_output_folder
from shopwarden.sources.schemas import HISTORY
from shopwarden.sources.sinks import publish
from shopwarden.sources.tables import create_literal_df, read_table

# A standard deviation below this is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-12


def seller_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    starts: int = 6,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Cluster sellers by volume and by the share of Monday snapshots in which each metric was in breach.

    The three features are standardised. k-means can converge to a local optimum, so it is run with several
    seeds and the model with the lowest training cost is kept. The centroids and scaling parameters are
    saved as tables.
    """
    folder = resolve_output_folder(spark, output_dir)
    features = {
        f"{metric.name}_share": F.avg(F.col(metric.breach).cast("double"))
        for metric in policy.metrics
    }
    features["log_volume"] = F.log1p(F.greatest(F.avg("delivered"), F.lit(0.0)))
    profiles = materialize(
        compute_weekly_flags(read_table(spark, data_dir, HISTORY), policy)
        .groupBy(*policy.seller_key)
        .agg(*[expr.alias(name) for name, expr in features.items()])
    )
    stat_exprs = [
        F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("spread")).alias(
            name
        )
        for name in features
    ]
    feature_stats = profiles.agg(*stat_exprs).first().asDict()
    if feature_stats["log_volume"].mean is None:
        return profiles.withColumn("segment", F.lit(0))

    scaled_columns = {
        f"scaled_{name}": (
            (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        )
        for name, (mean, stddev) in feature_stats.items()
    }
    training_df = profiles.withColumns(scaled_columns).transform(
        numeric_features(scaled_columns)
    )
    estimators = [
        KMeans(
            k=segments,
            seed=seed,
            solver="row",
            maxIter=100,
            tol=5e-3,
            predictionCol="segment",
        )
        for seed in range(starts)
    ]
    models = run_in_parallel(
        spark, *[partial(estimator.fit, training_df) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroid_rows = [
        {
            "segment": segment,
            **dict(zip(scaled_columns, centroid.tolist(), strict=True)),
        }
        for segment, centroid in enumerate(best_model.clusterCenters())
    ]
    scaling_rows = [
        {"feature": name, **stats.asDict()} for name, stats in feature_stats.items()
    ]
    run_in_parallel(
        spark,
        lambda: publish(
            create_literal_df(spark, centroid_rows), folder, "segment_centres"
        ),
        lambda: publish(
            create_literal_df(spark, scaling_rows), folder, "segment_scaling"
        ),
    )
    return best_model.transform(training_df).select(*profiles.columns, "segment")
