"""Weekly aggregates for all markets. Counts are never summed across Mondays because their 30-day windows overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwarden.functions.ladder import any_breach
from shopwarden.functions.numbers import QUANTILE_ACCURACY
from shopwarden.operators.directory import deduplicate_sellers
from shopwarden.operators.snapshots import (
    get_count_columns,
    unpivot_metrics,
    compute_weekly_flags,
    compute_weekly_sums,
    with_rates,
)
from shopwarden.policy import DEFAULT_POLICY, Policy
from shopwarden.sources.schemas import HISTORY, SELLERS
from shopwarden.sources.tables import read_table, read_tables, estimate_num_partitions

# 2^14 buckets give distinct counts with a standard error of about 0.8%.
SKETCH_PRECISION = 14


def market_rate_rollup(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Roll up issue rates per Monday by market, tier and activity. `depth` is the number of dimensions grouped by."""
    policy = policy.for_all_markets()
    dimensions = ["market", "seller_tiering", "type_of_activity"]
    history_df, sellers_df = read_tables(spark, data_dir, HISTORY, SELLERS)
    sum_exprs = [F.sum(name).alias(name) for name in get_count_columns(policy)]
    # Pre-aggregate to the finest grain so that seller rows are not duplicated for each grouping set.
    rollup_df = (
        compute_weekly_sums(history_df, policy)
        .join(deduplicate_sellers(sellers_df, policy), policy.seller_key, "left")
        .groupBy("date_kpi", *dimensions)
        .agg(F.count("*").alias("seller_markets"), *sum_exprs)
        .groupingSets(
            [["date_kpi", *dimensions[:depth]] for depth in range(len(dimensions) + 1)],
            "date_kpi",
            *dimensions,
        )
        .agg(
            sum(1 - F.grouping(dimension) for dimension in dimensions).alias("depth"),
            F.sum("seller_markets").alias("seller_markets"),
            *sum_exprs,
        )
    )
    return with_rates(rollup_df, policy).select(
        "date_kpi", "depth", *dimensions, "seller_markets", "delivered", *policy.rates
    )


def top_issue_contributors(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 20,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the top sellers by issue count per market, Monday and metric, with their share of the group total.

    Each task keeps only its top `places` rows per group before the shuffle, so no task ranks a whole market.
    This buffers and sorts all of the task's sums, so the task count scales with the history to bound task size.
    """
    policy = policy.for_all_markets()
    group_columns = ["market", "date_kpi", "metric"]
    weekly_sums_df = compute_weekly_sums(
        read_table(spark, data_dir, HISTORY),
        policy,
        tasks=estimate_num_partitions(spark, data_dir, HISTORY),
    )
    # Unpivot `delivered` too, so that ranks and totals share the same aggregation and Spark computes it once.
    value_columns = {
        "issues": lambda metric: metric.name,
        "delivered": lambda _: "delivered",
    }
    seller_issues_df = unpivot_metrics(
        weekly_sums_df, policy, keep=[*policy.seller_key, "date_kpi"], **value_columns
    ).filter(F.col("issues") > 0)
    rank = F.row_number().over(
        Window.partitionBy(group_columns).orderBy(F.desc("issues"), "seller_id")
    )
    return (
        seller_issues_df.withColumn("place", rank)
        .filter(F.col("place") <= places)
        .join(
            seller_issues_df.groupBy(group_columns).agg(
                F.sum("issues").alias("all_issues")
            ),
            group_columns,
        )
        .withColumn("issue_share", F.col("issues") / F.col("all_issues"))
        .select(
            *group_columns, "place", "seller_id", "issues", "delivered", "issue_share"
        )
    )


def approx_rate_quantiles(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the p50, p90 and p99 seller rates per market, Monday and metric, for comparison with the thresholds."""
    policy = policy.for_all_markets()
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    rates_df = with_rates(
        compute_weekly_sums(read_table(spark, data_dir, HISTORY), policy).filter(
            F.col("delivered") > 0
        ),
        policy,
    )
    quantiles = F.percentile_approx(
        "rate", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        unpivot_metrics(
            rates_df,
            policy,
            keep=["market", "date_kpi"],
            rate=lambda metric: metric.rate,
        )
        .groupBy("market", "date_kpi", "metric")
        .agg(
            F.count("*").alias("n_sellers"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def approx_breaching_sellers(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count sellers in breach per market and Monday, with approximate rolling four-week and cumulative distinct counts.

    Each week is aggregated into one HyperLogLog sketch, so the windows merge sketches instead of seller rows.
    """
    policy = policy.for_all_markets()
    market_window = Window.partitionBy("market").orderBy(F.unix_date("date_kpi"))
    frame_starts = {
        "breaching_4_weeks": -21,
        "breaching_ever": Window.unboundedPreceding,
    }
    # Hash the ID because the sketch ignores empty strings.
    breaching_id_hash = F.when(any_breach(policy), F.xxhash64("seller_id"))
    return (
        compute_weekly_flags(read_table(spark, data_dir, HISTORY), policy)
        .groupBy("market", "date_kpi")
        .agg(
            F.count(breaching_id_hash).alias("breaching_now"),
            F.hll_sketch_agg(breaching_id_hash, SKETCH_PRECISION).alias("sketch"),
        )
        .withColumns(
            {
                name: F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(
                        market_window.rangeBetween(start, Window.currentRow)
                    )
                )
                for name, start in frame_starts.items()
            }
        )
        .drop("sketch")
    )
