"""Model the escalation ladder as a Markov chain whose states are pairs of streak lengths."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions.dates import report_monday
from shopwarden.operators.streaks import weekly_window, compute_weekly_streaks
from shopwarden.policy import DEFAULT_POLICY, DEFAULT_RUN_DATE, Policy
from shopwarden.session import materialize
from shopwarden.sources.schemas import HISTORY
from shopwarden.sources.tables import read_table


def absorption_probabilities(counts: np.ndarray, steps: int) -> np.ndarray:
    """Return each state's probability of reaching the last state within `steps`, given a transition count matrix.

    The last state is absorbing, as is any state with no observed outgoing transitions.
    """
    counts = counts.astype(float)
    counts[-1] = 0
    counts += np.diag(counts.sum(axis=1) == 0)
    return np.linalg.matrix_power(counts / counts.sum(axis=1, keepdims=True), steps)[
        :, -1
    ]


def ladder_suspension_odds(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    horizon_weeks: int = 12,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate each seller's probability of suspension within the horizon from all sellers' historical transitions.

    Transitions are counted in Spark. The chain has one state per pair of streaks below suspension, so its
    size depends on the policy rather than on the data volume.
    """
    monday = report_monday(run_date)
    suspension_week = policy.suspension_week
    suspended_state = suspension_week * suspension_week
    pair_index = F.col(policy.defective.streak) * suspension_week + F.col(
        policy.appearance.streak
    )
    state = (
        F.when(F.col("longest_streak") < suspension_week, pair_index)
        .otherwise(suspended_state)
        .cast("int")
    )
    # One pass gives both results: earlier Mondays aggregate to transition counts, and the latest keeps its seller keys.
    current_seller_key = [
        F.when(F.col("date_kpi") == monday, F.col(name)).alias(name)
        for name in policy.seller_key
    ]
    counts_df = materialize(
        compute_weekly_streaks(read_table(spark, data_dir, HISTORY), policy, monday)
        .withColumn("state", state)
        .withColumn(
            "next_state", F.lead("state").over(weekly_window(*policy.seller_key))
        )
        .filter(F.col("state") != suspended_state)
        .groupBy(*current_seller_key, *policy.streaks, "state", "next_state")
        .agg(F.count("*").alias("moves"))
    )
    transition_counts = np.zeros((suspended_state + 1, suspended_state + 1))
    for row in (
        counts_df.dropna(subset="next_state")
        .select("state", "next_state", "moves")
        .collect()
    ):
        transition_counts[row.state, row.next_state] = row.moves
    probability = F.get(
        F.lit(absorption_probabilities(transition_counts, horizon_weeks).tolist()),
        "state",
    )
    return counts_df.dropna(subset="seller_id").select(
        *policy.seller_key, *policy.streaks, probability.alias("suspension_odds")
    )
