"""Check that each job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from inspect import signature
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

import shopwarden
from shopwarden.cli import Job, jobs
from shopwarden.sources.schemas import LOGS, TRACKING
from shopwarden.statements import load_statement
from tests.support import assert_matches_sql

JOBS_WITH_SQL = sorted(
    jobs().keys()
    & {path.stem for path in Path(shopwarden.__file__).parent.rglob("*.sql")}
)

# Columns with implementation-defined values. Other tests cover their invariants.
UNCOMPARED_COLUMNS = {
    "notice_log_append": ["log_row"],
    "notice_outbox": ["tracking_id"],
    "seller_history_digest": ["digest"],
    "stream_notice_dispatch": ["tracking_id"],
    "tracking_ledger_append": ["tracking_id", "pixel_url"],
}

# Simulate large tables on a cluster (no auto-broadcast or partition coalescing), in a time zone with DST.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

SPARK_CONF_BY_DATASET = {
    "medium_data": {},
    "awkward_data": CLUSTER_LIKE_CONF,
    "empty_data": {},
}


def run_with_separate_ledger_dir(
    spark: SparkSession, job: Job, folder: str, scratch: Path
) -> DataFrame:
    """Run a job with the ledgers and other tables in separate directories. It must not write to the ledgers."""
    ledger_names = {table.name for table in (TRACKING, *LOGS.values())}
    for table_path in Path(folder).iterdir():
        link = (
            scratch
            / ("ledgers" if table_path.stem in ledger_names else "others")
            / table_path.name
        )
        link.parent.mkdir(exist_ok=True)
        link.symlink_to(table_path)
    return job(spark, str(scratch / "others"), ledger_dir=str(scratch / "ledgers"))


def split_tables_into_files(folder: str, landing_dir: Path) -> str:
    """Split each table into a directory of three files that a stream can ingest one at a time."""
    for path in Path(folder).glob("*.parquet"):
        table = pq.read_table(path)
        (landing_dir / path.name).mkdir()
        for part in range(3):
            start, end = (boundary * len(table) // 3 for boundary in (part, part + 1))
            pq.write_table(
                table[start:end], landing_dir / path.name / f"{part}.parquet"
            )
    return str(landing_dir)


def compare(
    spark: SparkSession, name: str, folder: str, scratch: Path | None = None
) -> None:
    job = jobs()[name]
    reads_ledgers = (
        "ledger_dir" in signature(job).parameters
        and "dispatch" not in f"{job.__module__}.{name}"
    )
    result_df = (
        run_with_separate_ledger_dir(spark, job, folder, scratch)
        if scratch and reads_ledgers
        else job(spark, folder)
    )
    assert_matches_sql(
        result_df.drop(*UNCOMPARED_COLUMNS.get(name, [])), load_statement(name), folder
    )


@pytest.fixture(scope="module")
def comparisons(
    spark, request, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    sessions = {dataset: spark.newSession() for dataset in SPARK_CONF_BY_DATASET}
    for dataset, settings in SPARK_CONF_BY_DATASET.items():
        for key, value in settings.items():
            sessions[dataset].conf.set(key, value)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    get_landing_dir = cache(
        lambda folder: split_tables_into_files(
            folder, tmp_path_factory.mktemp("landing")
        )
    )
    futures = {}
    for name, dataset in map(itemgetter("name", "tables"), selected_params):
        scratch = tmp_path_factory.mktemp(name) if dataset == "awkward_data" else None
        folder = request.getfixturevalue(dataset)
        folder = get_landing_dir(folder) if name.startswith("stream_") else folder
        futures[name, dataset] = pool.submit(
            compare, sessions[dataset], name, folder, scratch
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SPARK_CONF_BY_DATASET)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
