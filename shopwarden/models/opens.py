"""Predict the probability that a notice email is opened."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwarden.functions import alias_columns
from shopwarden.functions.dates import WEEK, timestamp_literal
from shopwarden.functions.ids import ledger_key, strip_redundant_zeros, shown_id
from shopwarden.functions.text import is_yes
from shopwarden.models.fitting import (
    build_classifier,
    fit_and_reload,
    positive_probability,
    write_quality_metrics,
)
from shopwarden.operators.joins import skew_join
from shopwarden.operators.snapshots import filter_scored_markets
from shopwarden.policy import DEFAULT_POLICY, DEFAULT_RUN_AT, Policy
from shopwarden.session import materialize, resolve_output_folder
from shopwarden.sources.schemas import SELLERS, TRACKING
from shopwarden.sources.sinks import publish
from shopwarden.sources.tables import read_ledger, read_table

ATTRIBUTES = ["seller_tiering", "type_of_activity"]
HISTORY_FEATURES = ["opened_share", "unopened_share"]
FEATURES = ["email_type", *ATTRIBUTES, *HISTORY_FEATURES]

# Pseudo-count added to the denominator so that a short history does not produce extreme rates.
_HISTORY_SMOOTHING = 4


def _prior_open_history(messages: DataFrame) -> DataFrame:
    """Compute smoothed opened and unopened shares per seller and week from labelled messages in prior weeks."""
    prior_weeks = (
        Window.partitionBy("ledger_key")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opened = F.sum("opened").over(prior_weeks)
    unopened = F.sum("unopened").over(prior_weeks)
    denominator = opened + unopened + _HISTORY_SMOOTHING
    return (
        messages.groupBy("ledger_key", "week")
        .agg(
            F.count_if("label").alias("opened"),
            F.count_if(~F.col("label")).alias("unopened"),
        )
        .select(
            "ledger_key",
            "week",
            *alias_columns(
                opened_share=opened / denominator, unopened_share=unopened / denominator
            ),
        )
    )


def open_propensity_model(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    cutoff: datetime = DEFAULT_RUN_AT - 5 * WEEK,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train on messages sent before `cutoff` and predict the open probability of those sent at or after it.

    The features are the notice type, the seller's attributes and its prior open history. Outcomes after
    the cutoff are included in the output but never used as features or labels, to avoid leakage.
    """
    model_name = "open_propensity"
    folder = resolve_output_folder(spark, output_dir)
    tracking = read_ledger(spark, ledger_dir or data_dir, TRACKING)
    sellers = read_table(spark, data_dir, SELLERS)
    weeks_from_cutoff = (
        F.unix_seconds("sent_at") - F.unix_seconds(timestamp_literal(cutoff))
    ) / WEEK.total_seconds()
    messages = tracking.dropna(subset="sent_at").select(
        "tracking_id",
        "email_type",
        ledger_key("seller_id").alias("ledger_key"),
        F.floor(weeks_from_cutoff).alias("week"),
        is_yes("opened").alias("was_opened"),
        F.when(F.col("sent_at") < timestamp_literal(cutoff), is_yes("opened")).alias(
            "label"
        ),
    )
    attributes = (
        filter_scored_markets(sellers, policy)
        .groupBy(strip_redundant_zeros(shown_id("seller_id")).alias("ledger_key"))
        .agg(*[F.min(attribute).alias(attribute) for attribute in ATTRIBUTES])
    )
    seller_features = _prior_open_history(messages).join(
        attributes, "ledger_key", "left"
    )
    examples = materialize(
        skew_join(messages, seller_features, ["ledger_key", "week"]).fillna(
            0.0, HISTORY_FEATURES
        )
    )

    encoder = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=4096)
    predict = fit_and_reload(
        build_classifier(),
        examples,
        encoder.transform,
        [0.0, 1.0],
        f"{folder}/{model_name}_model",
    )
    baseline_rates = examples.groupBy("email_type").agg(
        F.avg(F.col("label").cast("double")).alias("type_share")
    )
    predictions = skew_join(
        predict(examples.filter(F.isnull("label"))), baseline_rates, ["email_type"]
    ).select(
        "tracking_id",
        "was_opened",
        positive_probability().alias("probability"),
        "type_share",
    )
    predictions = publish(predictions.fillna({"type_share": 0.0}), folder, model_name)
    write_quality_metrics(
        predictions,
        "was_opened",
        {"model": "probability", "baseline": "type_share"},
        folder,
        model_name,
    )
    return predictions.drop("type_share")
