"""Jobs that merge opens and status updates into the ledgers.

The source ledgers that a dispatch appends to are never modified. Each batch of events is deduplicated by
event ID and added to a journal in the output folder. The journal's aggregates are then applied to the ledgers
and the result is published to that folder. Reruns are therefore idempotent, batches may overlap or arrive
out of order, and the output folder can be passed to any job that only reads ledgers.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions.text import is_yes
from shopwarden.operators.carriers import notice_progress
from shopwarden.operators.history import get_known_seller_ids
from shopwarden.operators.opens import apply_opens, match_opens
from shopwarden.operators.requests import (
    LOOKUP,
    extract_open_hits,
    compute_request_outcomes,
)
from shopwarden.operators.responses import (
    NOTICE_KEY,
    combine_updates,
    apply_responses,
    get_first_notices,
    extract_link_updates,
    match_responses,
    build_response_targets,
    normalize_staff_updates,
    build_status_timeline,
)
from shopwarden.plans.followup.journals import (
    is_retryable,
    get_opens_journal,
    compute_quarantine_changes,
    rejected_requests,
    get_updates_journal,
)
from shopwarden.policy import DEFAULT_DESK, Desk
from shopwarden.session import run_in_parallel, resolve_output_folder, stored
from shopwarden.sources.keyed import LookupKeys
from shopwarden.sources.schemas import LOGS, MANUAL_UPDATES, REQUESTS, TRACKING, Table
from shopwarden.sources.sinks import publish
from shopwarden.sources.tables import (
    read_all_ledgers,
    read_ledger,
    read_logs,
    read_table,
    read_tables,
    require_unmerged,
    union_logs,
)


def _resolve_merge_folder(
    spark: SparkSession, output_dir: str | None, ledger_dir: str
) -> str:
    require_unmerged(spark, ledger_dir)
    return resolve_output_folder(spark, output_dir, apart_from=ledger_dir)


def merge_opens(hits: DataFrame, tracking: DataFrame, folder: str) -> DataFrame:
    """Add hits to the folder's journal, and publish and return the merged tracking ledger."""
    journal = get_opens_journal(hits.sparkSession, folder)
    journal.merge(hits, lambda events: match_opens(events, tracking))
    return publish(apply_opens(tracking, journal.tallies.read()), folder, TRACKING.name)


def merge_responses(updates: DataFrame, logs: DataFrame, folder: str) -> DataFrame:
    """Add updates to the folder's journal, and publish and return the three merged logs."""
    journal = get_updates_journal(updates.sparkSession, folder)
    journal.merge(
        updates, lambda events: match_responses(events, build_response_targets(logs))
    )
    merged_logs = apply_responses(logs, journal.tallies.read())

    def publish_log(email_type: str, log: Table) -> DataFrame:
        return publish(
            merged_logs.filter(F.col("email_type") == email_type).select(log.columns),
            folder,
            log.name,
        )

    write_tasks = [
        partial(publish_log, notice.email_type, log) for notice, log in LOGS.items()
    ]
    return union_logs(
        dict(
            zip(LOGS, run_in_parallel(updates.sparkSession, *write_tasks), strict=True)
        )
    )


def open_tracking_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge open hits into the tracking ledger, updating the first open time, opened flag and view count."""
    folder = _resolve_merge_folder(spark, output_dir, ledger_dir or data_dir)
    hits = extract_open_hits(read_table(spark, data_dir, REQUESTS))
    return merge_opens(
        hits, read_ledger(spark, ledger_dir or data_dir, TRACKING), folder
    )


def response_status_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Merge link and staff status updates into the three notice logs."""
    folder = _resolve_merge_folder(spark, output_dir, ledger_dir or data_dir)
    updates = combine_updates(
        *read_tables(spark, data_dir, REQUESTS, MANUAL_UPDATES), desk
    )
    return merge_responses(
        updates, read_logs(spark, ledger_dir or data_dir), folder
    ).select(
        *NOTICE_KEY,
        "seller_id",
        "sent_at",
        "responded_at",
        "response_received",
        "resolution_status",
        "notes",
    )


def manual_status_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply staff-entered updates and return the matched log row or rejection reason for each.

    `is_final` marks the latest staff update to a notice.
    """
    folder = _resolve_merge_folder(spark, output_dir, ledger_dir or data_dir)
    updates = normalize_staff_updates(read_table(spark, data_dir, MANUAL_UPDATES))
    merge_responses(updates, read_logs(spark, ledger_dir or data_dir), folder)
    journal = get_updates_journal(spark, folder)
    latest_staff_updates = (
        journal.tallies.read()
        .filter("by_staff")
        .select("last.update_id", F.lit(True).alias("is_final"))
    )
    return (
        journal.outcomes_of(updates)
        .join(latest_staff_updates, "update_id", "left")
        .select(
            "update_id",
            "seller_id",
            "status",
            "log_row",
            "outcome",
            F.isnotnull("is_final").alias("is_final"),
        )
    )


def web_request_handling(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Process the request backlog in `data_dir`: apply opens and updates, and return each request's outcome.

    Rejected requests are quarantined in `rejected_requests` with their outcome and parameters.
    Retryable ones are removed once a later dispatch adds the missing ledger row and they are applied.
    """
    folder = _resolve_merge_folder(spark, output_dir, ledger_dir or data_dir)
    backlog = read_table(spark, data_dir, REQUESTS)
    tracking, logs = read_all_ledgers(spark, ledger_dir or data_dir)
    quarantine = rejected_requests(spark, folder)
    retryable_requests = (
        quarantine.read()
        .filter(is_retryable())
        .join(backlog, "request_id", "left_anti")
    )
    requests = backlog.union(retryable_requests.select(REQUESTS.columns))

    def process_opens() -> DataFrame:
        merge_opens(extract_open_hits(backlog), tracking, folder)
        return get_opens_journal(spark, folder).outcomes_of(extract_open_hits(requests))

    def process_updates() -> DataFrame:
        merge_responses(extract_link_updates(backlog, desk), logs, folder)
        return get_updates_journal(spark, folder).outcomes_of(
            extract_link_updates(requests, desk)
        )

    outcomes = stored(
        compute_request_outcomes(
            requests,
            *run_in_parallel(spark, process_opens, process_updates),
            get_known_seller_ids(tracking, logs),
        )
    )
    previous_rejects = quarantine.rows_for(LookupKeys(outcomes.select("request_id")))
    outcomes_with_previous = outcomes.filter(F.col("kind") != LOOKUP).join(
        previous_rejects.select(
            "request_id", F.col("outcome").alias("earlier_outcome")
        ),
        "request_id",
        "left",
    )
    quarantine.upsert(
        requests.join(compute_quarantine_changes(outcomes_with_previous), "request_id"),
        quarantine.next_revision(),
    )
    return outcomes.join(retryable_requests, "request_id", "left_anti")


def merge_follow_up_events(
    requests: DataFrame,
    manual_updates: DataFrame,
    ledger_dir: str,
    output_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Merge requests and staff updates into the ledgers, and publish every notice's progress as `notice_progress`."""
    spark = requests.sparkSession
    folder = _resolve_merge_folder(spark, output_dir, ledger_dir)
    tracking, logs = read_all_ledgers(spark, ledger_dir)
    merged_ledgers = run_in_parallel(
        spark,
        partial(
            merge_responses,
            combine_updates(requests, manual_updates, desk),
            logs,
            folder,
        ),
        partial(merge_opens, extract_open_hits(requests), tracking, folder),
    )
    return publish(notice_progress(*merged_ledgers), folder, "notice_progress")


def follow_up_run(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Run the follow-up pipeline: apply pending opens and responses, and return each logged notice's progress.

    A notice is resolved, answered, opened or unopened, or untracked if it has no matching message.
    """
    requests, manual_updates = read_tables(spark, data_dir, REQUESTS, MANUAL_UPDATES)
    return merge_follow_up_events(
        requests, manual_updates, ledger_dir or data_dir, output_dir, desk
    ).drop("seller_id", "email")


def notice_log_consolidation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the three logs as one typed table partitioned by notice type, flagging rows a response can update."""
    logs = read_logs(spark, data_dir)
    targets = get_first_notices(logs).withColumn("is_response_target", F.lit(True))
    consolidated_logs = logs.join(targets, NOTICE_KEY, "left").withColumns(
        {
            "response_received": is_yes("response_received"),
            "is_response_target": F.isnotnull("is_response_target"),
        }
    )
    return publish(
        consolidated_logs,
        resolve_output_folder(spark, output_dir),
        "notice_log",
        partition_by=["email_type"],
    )


def resolution_status_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str | None = None,
    output_dir: str | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Rebuild each notice's status history with validity intervals, since the logs keep only the latest status."""
    updates = combine_updates(
        *read_tables(spark, data_dir, REQUESTS, MANUAL_UPDATES), desk
    )
    timeline = build_status_timeline(
        match_responses(
            updates, build_response_targets(read_logs(spark, ledger_dir or data_dir))
        )
    )
    return publish(timeline, resolve_output_folder(spark, output_dir), "status_history")
