"""Predictive models built on each seller's weekly time series.

Features and training labels come from a series that ends on the run's Monday, so later snapshots cannot
leak into a prediction. Later snapshots are read separately, only to report actual outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column, alias_columns
from shopwarden.functions.dates import WEEK, report_monday
from shopwarden.functions.ladder import any_breach
from shopwarden.models.fitting import (
    build_classifier,
    fit_and_reload,
    numeric_features,
    positive_probability,
    write_quality_metrics,
)
from shopwarden.operators.snapshots import compute_flags_for_date
from shopwarden.operators.streaks import weekly_window, so_far, compute_weekly_streaks
from shopwarden.policy import DEFAULT_POLICY, DEFAULT_RUN_DATE, Policy
from shopwarden.session import materialize, resolve_output_folder
from shopwarden.sources.schemas import HISTORY
from shopwarden.sources.sinks import publish
from shopwarden.sources.tables import read_table

# Rates based on fewer delivered lines than this are too noisy for training or evaluation.
RELIABLE_VOLUME = 100

# The number of delivered lines at which the weekly rate and the seller's long-run rate have equal weight.
_HALF_WEIGHT_VOLUME = 30


def _clip(value: ColumnLike, low: float, high: float) -> Column:
    return F.least(F.greatest(column(value), F.lit(low)), F.lit(high))


def _volume() -> Column:
    return F.greatest("delivered", F.lit(0))


def _next_week_value(value: Column, policy: Policy) -> Column:
    """Return `value` seven days later, or null if the seller has no snapshot on that date."""
    window = weekly_window(*policy.seller_key)
    return F.when(
        F.datediff(F.lead("date_kpi").over(window), "date_kpi") == 7,
        F.lead(value).over(window),
    )


def breach_features(policy: Policy) -> dict[str, Column]:
    """Build features for each metric's current, previous and mean breach margin, and the seller's breach history."""
    window = weekly_window(*policy.seller_key)
    breaching = any_breach(policy).cast("double")
    features = {}
    for metric in policy.metrics:
        breach_threshold = F.greatest(
            _volume() * metric.limit, F.lit(max(policy.min_issues, 1))
        )
        margin = _clip(
            F.log((F.greatest(metric.name, F.lit(0)) + 0.5) / breach_threshold), -2, 2
        )
        features |= {
            f"{metric.name}_margin": margin,
            f"{metric.name}_margin_before": F.coalesce(
                F.lag(margin).over(window), margin
            ),
            f"{metric.name}_margin_mean": F.avg(margin).over(so_far(window)),
            f"{metric.name}_breaching": F.col(metric.breach).cast("double"),
        }
    return features | {
        "worst_margin": F.greatest(
            *[features[f"{metric.name}_margin"] for metric in policy.metrics]
        ),
        "breaching": breaching,
        "breach_share": F.avg(breaching).over(so_far(window)),
        "log_streak": F.log1p("longest_streak"),
        "log_volume": F.log1p(_volume()),
    }


def next_week_breach_model(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict each seller's probability of being in breach next Monday, with the actual outcome where known."""
    name = "next_week_breach"
    monday = report_monday(run_date)
    folder = resolve_output_folder(spark, output_dir)
    history = read_table(spark, data_dir, HISTORY)
    features = breach_features(policy)
    example_cols = {
        "breaching_now": any_breach(policy),
        "label": _next_week_value(any_breach(policy), policy),
        **features,
    }
    examples = materialize(
        compute_weekly_streaks(history, policy, monday)
        .withColumns(example_cols)
        .select(*policy.seller_key, "date_kpi", *example_cols)
    )
    predict = fit_and_reload(
        build_classifier(),
        examples,
        numeric_features(features),
        [0.0, 1.0],
        f"{folder}/{name}_model",
    )
    next_week_flags = compute_flags_for_date(history, monday + WEEK, policy)
    outcomes = next_week_flags.select(
        *policy.seller_key, any_breach(policy).alias("breached_next")
    )
    predictions = (
        predict(examples.filter(F.col("date_kpi") == monday))
        .join(outcomes, policy.seller_key, "left")
        .select(
            *policy.seller_key,
            "breaching_now",
            "breached_next",
            positive_probability().alias("probability"),
        )
    )
    predictions = publish(predictions, folder, name)
    write_quality_metrics(
        predictions,
        "breached_next",
        {"model": "probability", "baseline": "breaching_now"},
        folder,
        name,
    )
    return predictions


def suspension_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE - 3 * WEEK,
    horizon_weeks: int = 4,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict the risk of reaching a suspension streak within the horizon, for sellers not yet at a last warning.

    Training uses only Mondays whose full horizon had elapsed by the run date.
    """
    name = "suspension_risk"
    monday = report_monday(run_date)
    folder = resolve_output_folder(spark, output_dir)
    history = read_table(spark, data_dir, HISTORY)
    features = breach_features(policy)
    horizon = horizon_weeks * WEEK
    at_suspension = F.array_contains(F.array(*policy.streaks), policy.suspension_week)
    horizon_window = (
        Window.partitionBy(*policy.seller_key)
        .orderBy(F.unix_date("date_kpi"))
        .rangeBetween(1, horizon.days)
    )
    label = F.when(
        F.col("date_kpi") <= monday - horizon,
        F.count_if(at_suspension).over(horizon_window) > 0,
    )
    examples = materialize(
        compute_weekly_streaks(history, policy, monday)
        .withColumns({"label": label, **features})
        .filter(F.col("longest_streak").between(1, policy.last_warning_week - 1))
        .select(*policy.seller_key, "date_kpi", "longest_streak", "label", *features)
    )
    predict = fit_and_reload(
        build_classifier(),
        examples,
        numeric_features(features),
        [0.0, 1.0],
        f"{folder}/{name}_model",
    )
    outcomes = (
        compute_weekly_streaks(history, policy, monday + horizon)
        .filter((F.col("date_kpi") > monday) & at_suspension)
        .select(*policy.seller_key, F.lit(True).alias("reached_five"))
        .distinct()
    )
    predictions = (
        predict(examples.filter(F.col("date_kpi") == monday))
        .join(outcomes, policy.seller_key, "left")
        .select(
            *policy.seller_key,
            "longest_streak",
            "reached_five",
            positive_probability().alias("risk"),
        )
        .fillna({"reached_five": False})
    )
    predictions = publish(predictions, folder, name)
    eval_df = predictions.withColumn(
        "ladder_share", F.col("longest_streak") / policy.suspension_week
    )
    write_quality_metrics(
        eval_df,
        "reached_five",
        {"model": "risk", "baseline": "ladder_share"},
        folder,
        name,
    )
    return predictions


def _rate_features(series: DataFrame, policy: Policy) -> tuple[DataFrame, list[str]]:
    """Add the seller's long-run rate and the current and previous deviations from it, shrunk at low volumes."""
    metric = policy.defective
    window = weekly_window(*policy.seller_key)
    issues = F.least(F.greatest(metric.name, F.lit(0)), _volume())
    long_run_rate = (
        F.sum(issues).over(so_far(window)) + metric.limit * _HALF_WEIGHT_VOLUME
    ) / (F.sum(_volume()).over(so_far(window)) + _HALF_WEIGHT_VOLUME)
    # Clip outliers: rates many times the limit are almost always data errors and would dominate a least-squares fit.
    deviation = (
        _clip(metric.rate, 0, 5 * metric.limit) - F.col("long_run_rate")
    ) * F.col("trust")
    derived_features = {
        "departure_before": F.coalesce(F.lag("departure").over(window), F.lit(0.0)),
        "departure_in_streak": F.col("departure") * F.log1p(metric.streak),
        "breaching": F.col(metric.breach).cast("double"),
    }
    base_features = {
        "long_run_rate": long_run_rate,
        "trust": _volume() / (_volume() + _HALF_WEIGHT_VOLUME),
    }
    features_df = (
        series.withColumns(base_features)
        .withColumn("departure", deviation)
        .withColumns(derived_features)
    )
    return features_df, [*base_features, "departure", *derived_features]


def defective_rate_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast each seller's defective rate next Monday, with the actual rate where delivered volume is sufficient."""
    name = "defective_rate_forecast"
    monday = report_monday(run_date)
    folder = resolve_output_folder(spark, output_dir)
    history = read_table(spark, data_dir, HISTORY)
    rate = F.col(policy.defective.rate)
    reliable_rate = F.when(F.col("delivered") >= RELIABLE_VOLUME, rate)
    series, features = _rate_features(
        compute_weekly_streaks(history, policy, monday), policy
    )
    label = _next_week_value(F.when(reliable_rate.between(0, 1), rate), policy)
    examples = materialize(
        series.select(
            *policy.seller_key,
            "date_kpi",
            *alias_columns(rate_now=rate, label=label),
            *features,
        )
    )
    estimator = LinearRegression(regParam=1e-6, solver="normal")
    prior_labels = [0.0, policy.defective.limit]
    predict = fit_and_reload(
        estimator,
        examples,
        numeric_features(features),
        prior_labels,
        f"{folder}/{name}_model",
    )
    outcomes = compute_flags_for_date(history, monday + WEEK, policy).select(
        *policy.seller_key, reliable_rate.alias("rate_next")
    )
    predictions = (
        predict(examples.filter(F.col("date_kpi") == monday))
        .join(outcomes, policy.seller_key, "left")
        .select(
            *policy.seller_key,
            "rate_now",
            "rate_next",
            _clip("prediction", 0.0, 1.0).alias("forecast"),
        )
    )
    predictions = publish(predictions, folder, name)
    write_quality_metrics(
        predictions,
        "rate_next",
        {"model": "forecast", "baseline": "rate_now"},
        folder,
        name,
    )
    return predictions
