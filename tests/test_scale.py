"""Scalability tests for jobs running on large, skewed tables."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopwarden.cli import jobs
from shopwarden.operators import components, links
from shopwarden.operators.joins import skew_left_join, skew_join
from shopwarden.operators.ordering import SLICE_COLUMN, OrderedGroups, add_row_numbers
from shopwarden.operators.report import quality_report
from shopwarden.plans.escalation.replays import (
    late_snapshot_restatement,
    streak_gap_audit,
    threshold_sensitivity,
)
from shopwarden.plans.escalation.series import (
    breach_episodes,
    latest_breach_streaks,
    weekly_breach_flags,
)
from shopwarden.plans.escalation.this_week import (
    over_cap_sellers,
    report_week_over_week,
)
from shopwarden.plans.inputs.loading import history_reload, load_history
from shopwarden.plans.insights.markets import top_issue_contributors
from shopwarden.policy import DEFAULT_RUN_DATE
from shopwarden.session import small_tasks
from shopwarden.sources import tables
from shopwarden.sources.keyed import KeyedTable, LookupKeys
from shopwarden.sources.schemas import (
    CONTACTS,
    HISTORY,
    LOADED_HISTORY,
    LONG,
    REQUESTS,
    SELLERS,
    TRACKING,
    Table,
    build_schema,
)
from shopwarden.sources.tables import read_tables
from shopwarden.statements import load_statement
from tests.builders import (
    FIRST_LOG,
    SENT_AT,
    START_DATE,
    after,
    hit,
    response_update_request,
    message,
    monday,
    notice,
    weekly_snapshot_rows,
    snapshot_row,
)
from tests.support import (
    assert_matches_sql,
    columns,
    counting_rows,
    dealt_rows,
    append_table_file,
    get_executed_plan,
    make_df,
    collect_by_key,
    tuples,
    write_tables,
)

# Lower Spark's thresholds so that a few megabytes get the same query plans as terabytes.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0, with many ties on `time`."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 2000)
    value = F.when(F.col("id") % 7 > 0, F.pmod(F.xxhash64("id"), 10**9))
    return spark.range(90_000, numPartitions=8).withColumns(
        {"key": key, "time": F.col("id") % 2, "value": value}
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(configure, skewed):
    configure(SMALL_CLUSTER_CONF)
    max_per_key_df = skewed.groupBy("key").agg(F.max("value").alias("largest"))

    def count_below_max(joined_df):
        return joined_df.groupBy("key").agg(
            F.count_if(F.col("value") < F.col("largest"))
        )

    plain_join_df = count_below_max(skewed.join(max_per_key_df, "key", "left"))
    skew_join_df = count_below_max(skew_join(skewed, max_per_key_df, ["key"]))
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert tuples(skew_join_df) == tuples(plain_join_df)


def test_skew_left_join_splits_hot_key_on_right_side(spark, configure, skewed):
    configure(SMALL_CLUSTER_CONF)
    keys_df = columns(spark, key=[None, *range(-5, 2000)])
    joined_df = skew_left_join(keys_df, skewed, ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert tuples(joined_df) == tuples(keys_df.join(skewed, "key", "left"))


def test_running_aggregates_match_window_functions_when_hot_key_is_split(
    skewed, many_slices
):
    order_by = [F.desc("time"), "id"]
    groups = OrderedGroups(["key"], order_by)
    window = Window.partitionBy("key").orderBy(order_by)
    sliced_df = groups.split(skewed)
    assert (
        max(size for _, size in tuples(sliced_df.groupBy(SLICE_COLUMN).count()))
        < 20_000
    )
    actual_df = groups.with_earlier_max(
        groups.with_running_sum(sliced_df, "sum", F.col("id")), "max", F.col("value")
    )
    expected_df = skewed.select(
        "id",
        F.sum("id").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert tuples(actual_df, "id", "sum", "max") == tuples(expected_df)


def test_global_row_numbering_avoids_single_partition(skewed, many_slices):
    numbered_df = add_row_numbers(skewed, ["key", F.desc("id")], "number")
    assert (
        "SinglePartition" not in get_executed_plan(numbered_df)
        and numbered_df.rdd.getNumPartitions() > 1
    )
    sorted_rows = sorted(tuples(skewed, "key", "id"), key=lambda row: (row[0], -row[1]))
    assert tuples(numbered_df, "number", "key", "id") == [
        (n, *row) for n, row in enumerate(sorted_rows, start=1)
    ]


def test_report_scans_history_once_with_filter_pushdown_and_column_pruning(
    spark, configure, medium_data
):
    configure({**SMALL_CLUSTER_CONF, "spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        quality_report(
            *read_tables(spark, medium_data, HISTORY, SELLERS, CONTACTS),
            DEFAULT_RUN_DATE,
        )
    )
    (scan,) = re.findall(r"FileScan.*quality_history.*", plan)
    assert (
        "EqualTo(market,JP)" in scan
        and "LessThanOrEqual(date_kpi,2025-09-01)" in scan
        and "loaded_at" not in scan
    )
    assert not re.search("SinglePartition|Python|Cartesian|Broadcast", plan)


def test_scoring_prunes_history_partitions(spark, configure, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    load_history(
        make_df(spark, LOADED_HISTORY, weekly_snapshot_rows("7", "X")), str(tmp_path)
    )
    plan = get_executed_plan(weekly_breach_flags(spark, str(tmp_path)))
    (partition_filters,) = re.findall(r"PartitionFilters: \[(.*?)], Pushed", plan)
    assert "= JP" in partition_filters and "weekday" in partition_filters


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (breach_episodes, 2),
        (late_snapshot_restatement, 2),
        (latest_breach_streaks, 2),
        (over_cap_sellers, 2),
        (report_week_over_week, 2),
        (streak_gap_audit, 2),
        (threshold_sensitivity, 3),
        (top_issue_contributors, 3),
    ],
)
def test_history_jobs_reuse_scan_and_shuffles(
    spark, configure, small_data, job, shuffles
):
    configure(SMALL_CLUSTER_CONF)
    plan = get_executed_plan(job(spark, small_data))
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (1, shuffles)


def test_top_sellers_limit_is_applied_before_shuffle(spark, small_data):
    assert re.search(
        r"WindowGroupLimit.*20, Partial",
        get_executed_plan(top_issue_contributors(spark, small_data)),
    )


@pytest.mark.parametrize("name", ["midweek_breaches", "top_issue_contributors"])
def test_aggregation_partition_count_scales_with_history_size(
    spark, monkeypatch, tmp_path, name
):
    monkeypatch.setattr(tables, "_TASK_BYTES", 200)
    partition_counts = []
    for _ in range(2):
        plan = get_executed_plan(
            jobs()[name](
                spark,
                append_table_file(
                    tmp_path, LOADED_HISTORY, weekly_snapshot_rows("7", "XX.X")
                ),
            )
        )
        # The first shuffle after the scan runs before any aggregation.
        post_scan_plan = plan.split("FileScan")[0].rsplit("HashAggregate", 1)[1]
        partition_counts.append(
            int(re.search(r"(\d+)\), REPARTITION_BY_NUM", post_scan_plan)[1])
        )
    assert partition_counts[1] >= 2 * partition_counts[0] - 1


@pytest.mark.parametrize("name", ["input_validation", "history_partitioned_load"])
def test_rows_per_task_are_bounded_for_large_history(
    spark, configure, many_slices, monkeypatch, tmp_path, name
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(tables, "_TASK_BYTES", 4000)
    monkeypatch.setattr("shopwarden.session._MERGED_BYTES", 16_000)
    invalid_rows = [
        snapshot_row(seller, START_DATE, None, -1) for seller in (None, "", " 7", "7")
    ]
    invalid_rows += [
        snapshot_row("7", START_DATE, **overrides)
        for overrides in ({"market": None}, {"market": ""}, {"date_kpi": None})
    ]
    seller_ids = [None, None, "7 ", *map(str, range(15_990))]
    data_dir = write_tables(
        tmp_path,
        {
            SELLERS: [{"seller_id": seller, "market": "JP"} for seller in seller_ids],
            CONTACTS: [],
        },
    )
    for file_index in range(16):
        append_table_file(
            tmp_path,
            LOADED_HISTORY,
            [snapshot_row(str(n), START_DATE) for n in range(file_index, 16_000, 16)]
            + invalid_rows,
        )
    with dealt_rows(spark) as rows_per_task:
        assert_matches_sql(
            jobs()[name](spark, data_dir), load_statement(name), data_dir
        )
    assert 0 < max(rows_per_task) < 16_000 / 4


def test_distinct_seller_count_avoids_per_seller_sums(spark, tmp_path):
    rows = [
        snapshot_row(seller, START_DATE, 1, None, -2)
        for seller in ("7", "7", " 7", "", None)
    ]
    data_dir = write_tables(tmp_path / "raw", {LOADED_HISTORY: rows})
    totals_df = history_reload(
        spark, data_dir, day=START_DATE, output_dir=tmp_path / "out"
    )
    per_seller_aggs = re.findall(
        r"HashAggregate\(keys=\[[^]]*seller_id[^]]*], functions=\[(.*?)]",
        get_executed_plan(totals_df),
    )
    assert per_seller_aggs == ["", ""]
    assert tuples(totals_df) == [("JP", START_DATE, 4, 2, 4, 0, -8)]


def test_small_tasks_uses_shuffled_hash_join_with_skew_handling(
    spark, configure, skewed
):
    configure(SMALL_CLUSTER_CONF)
    with small_tasks(spark, 40):
        plan = get_executed_plan(
            skew_join(skewed, spark.range(2000).toDF("key"), ["key"], "left_anti")
        )
    assert (
        "ShuffledHashJoin(skew=true)" in plan and "Sort" not in plan and ", 40)" in plan
    )


def test_small_tasks_limits_small_files_per_partition(spark, configure, tmp_path):
    configure({"spark.sql.files.openCostInBytes": "4m"})
    spark.range(40, numPartitions=40).write.parquet(f"{tmp_path}/rows")
    with small_tasks(spark, 2):
        assert spark.read.parquet(f"{tmp_path}/rows").rdd.getNumPartitions() >= 10


def test_small_tasks_restores_session_conf_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError, match="stopped"), small_tasks(spark, 40):
        raise OSError("stopped")
    assert spark.conf.getAll == original_conf


def test_key_lookup_skips_unrelated_files(spark, configure, tmp_path):
    configure(SMALL_CLUSTER_CONF)
    table = KeyedTable(
        spark, str(tmp_path), Table("state", build_schema(id=LONG)), ["id"]
    )
    table.upsert(spark.range(200_000), 0)
    with counting_rows(spark) as row_counts:
        assert tuples(table.rows_for(LookupKeys(spark.range(5, 7)))) == [(5,), (6,)]
    assert row_counts["shuffled"] < 20 and 0 < row_counts["read"] < 40_000


# Number of ledger rows each stream joins with a micro-batch. They are read once and never copied.
LEDGER_ROWS = {
    "open_tracking": 20_000,
    "response_status": 20_000,
    "view_sessions": 0,
    "unopened_notices": 0,
    "streak_state": 0,
}


@pytest.mark.parametrize("name", LEDGER_ROWS)
def test_small_batch_does_not_scan_or_shuffle_full_state(
    spark, configure, tmp_path, name
):
    def ingest_batch(ids: range) -> None:
        hits = [hit(n, str(n), after(days=3)) for n in ids]
        append_table_file(
            tmp_path,
            REQUESTS,
            hits + [response_update_request(-1 - n, SENT_AT, str(n)) for n in ids],
        )
        append_table_file(
            tmp_path, LOADED_HISTORY, [snapshot_row(str(n), START_DATE) for n in ids]
        )
        jobs()[f"stream_{name}"](spark, str(tmp_path), output_dir=tmp_path / "state")

    configure(
        {**SMALL_CLUSTER_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    append_table_file(tmp_path, TRACKING, [message(str(n)) for n in range(20_000)])
    append_table_file(tmp_path, FIRST_LOG, [notice(n, str(n)) for n in range(20_000)])
    ingest_batch(range(20_000))
    with counting_rows(spark) as row_counts:
        ingest_batch(range(1))
    # The logs are deduplicated to first notices before the join, which adds a shuffle.
    ledger_shuffles = 2 if name == "response_status" else 1
    assert (
        row_counts["shuffled"] - ledger_shuffles * LEDGER_ROWS[name] < 50
        and 0 < row_counts["read"] - LEDGER_ROWS[name] < 5000
    )


def test_earlier_mondays_are_scored_only_for_sellers_in_breach(spark, tmp_path):
    rows = [
        row for n in range(100) for row in weekly_snapshot_rows(str(n), 19 * "X" + ".")
    ]
    rows += (
        weekly_snapshot_rows("defective", ".XX_XX")
        + weekly_snapshot_rows("appearance", ".....", "XXXXX")
        + weekly_snapshot_rows(None, "X")
        + weekly_snapshot_rows("", "X")
    )
    rows += [
        *weekly_snapshot_rows("undelivered", "X"),
        snapshot_row("undelivered", monday(2), 50, None, 0),
    ]
    rows += [
        *weekly_snapshot_rows("uncounted", "X"),
        *2 * [snapshot_row("uncounted", monday(2), None, None, None)],
    ]
    data_dir = append_table_file(tmp_path / "data", LOADED_HISTORY, rows)
    with counting_rows(spark) as row_counts:
        state_df = jobs()["stream_streak_state"](
            spark, data_dir, output_dir=tmp_path / "state"
        )
    assert_matches_sql(state_df, load_statement("stream_streak_state"), data_dir)
    assert row_counts["shuffled"] < 1.25 * len(rows)


@pytest.fixture
def stored_passes(monkeypatch) -> list:
    """Record the row count of each intermediate DataFrame materialized by the link operators."""
    row_counts, materialize = [], links.stored

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (components, links):
        monkeypatch.setattr(module, "stored", materialize_and_count)
    return row_counts


def test_seller_grouping_bounds_iterations_and_rows_for_chain_and_star_graphs(
    spark, stored_passes
):
    seller_ids = random.Random(0).sample(range(1000, 9999), 3000)
    chain_contacts = [
        {"seller_id": str(seller), "email": f"{n}@x.example,{n + 1}@x.example"}
        for n, seller in enumerate(seller_ids)
    ]
    agency_contacts = [
        {"seller_id": f"client{n:04d}", "email": "desk@agency.example"}
        for n in range(1500)
    ]
    groups = collect_by_key(
        links.find_seller_groups(
            make_df(spark, CONTACTS, chain_contacts + agency_contacts)
        ),
        "seller_id",
        "group_id",
        "group_size",
    )
    assert (
        set(groups.values()) == {(str(min(seller_ids)), 3000), ("client0000", 1500)}
        and len(groups) == 4500
    )
    assert len(stored_passes) < 35 and max(stored_passes) <= 4500


@pytest.mark.parametrize("hosts", [["x.example"], ["x.example", "y.example"]])
def test_hop_distances_on_long_chain_converge_in_few_iterations(
    spark, stored_passes, hosts
):
    chain_contacts = [
        {"seller_id": f"{n:03d}", "email": f"{n}@{host},{n + 1}@{host}"}
        for n in range(401)
        for host in hosts
    ]
    hops_df = links.compute_hop_distances(
        columns(spark, seller_id=["400", "000"]),
        make_df(spark, CONTACTS, chain_contacts),
    )
    expected = {f"{n:03d}": min((n, "000"), (400 - n, "400")) for n in range(401)}
    assert collect_by_key(hops_df, "seller_id", "hops", "nearest") == expected
    assert len(stored_passes) < 15


def test_distances_match_bellman_ford_on_graph_with_cycles_and_branches(spark):
    rng = random.Random(0)
    edges = {(n, n + 1) for n in range(300) if n % 23} | {
        tuple(sorted(rng.sample(range(300), 2))) for _ in range(25)
    }
    sources = rng.sample(range(300), 4)
    expected = {source: (0, source) for source in sources}
    for _ in edges:
        for src, dst in [*edges, *[edge[::-1] for edge in edges]]:
            if src in expected:
                candidate = (expected[src][0] + 1, expected[src][1])
                expected[dst] = min(candidate, expected.get(dst, candidate))
    nodes, neighbors = zip(*edges, strict=True)
    actual_df = links.find_nearest_sources(
        columns(spark, node=nodes, other=neighbors), columns(spark, node=sources)
    )
    assert collect_by_key(actual_df, "node", "distance", "source") == expected
