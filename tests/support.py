"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shopwarden.sources.schemas import Table

Rows = Iterable[Mapping[str, Any]]

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def make_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def columns(spark: SparkSession, **values: Sequence[Any]) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def write_tables(folder: Path, tables: Mapping[Table, Rows]) -> str:
    """Write one Parquet file per table and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), table.path(folder))
    return str(folder)


def append_table_file(folder: Path, table: Table, rows: Rows) -> str:
    """Atomically add a Parquet file to a table directory, simulating a streaming producer."""
    table_dir = Path(table.path(folder))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_dir / ".incoming")
    (table_dir / ".incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_records(rows: DataFrame) -> list[dict[str, Any]]:
    """Collect all rows as dictionaries with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame, *names: str) -> list[tuple]:
    """Collect the named columns (all by default) as a sorted list of tuples."""
    return _sort_rows(collect_records(rows.select(*names) if names else rows))


def collect_by_key(rows: DataFrame, key: str, *names: str) -> dict[Any, Any]:
    """Map each key to its column value, or a tuple for multiple columns. Fail on duplicate keys."""
    collected_rows = tuples(rows, key, *names)
    by_key = {row[0]: row[1] if len(names) == 1 else row[1:] for row in collected_rows}
    assert len(by_key) == len(collected_rows)
    return by_key


def _sort_rows(rows: Rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, f"{value + 0.0:.9f}" if isinstance(value, float) else value)
            for value in row
        ]

    return sorted((tuple(row.values()) for row in rows), key=sort_key)


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result, ignoring row order."""
    relation = connect_duckdb(folder).sql(sql)
    types = [
        _DUCKDB_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in relation.types
    ]
    assert result_df.dtypes == list(zip(relation.columns, types, strict=True))
    actual = tuples(result_df)
    expected = _sort_rows(relation.to_arrow_table().to_pylist())
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, excluding the initial AQE plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's input (`read`) and shuffle write (`shuffled`) row counts, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    counts = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield counts
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            counts.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


@contextmanager
def dealt_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list of shuffle read row counts, one per task run in the block, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    counts = []
    first_stage_id = context.dagScheduler().nextStageId()
    yield counts
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if stage := spark.sparkContext.statusTracker().getStageInfo(stage_id):
            tasks = context.statusStore().taskList(
                stage_id, stage.currentAttemptId, stage.numTasks
            )
            metrics = [tasks.apply(n).taskMetrics().get() for n in range(tasks.size())]
            counts.extend(task.shuffleReadMetrics().recordsRead() for task in metrics)


def read_latest_summary(folder: Path | str, name: str) -> str:
    """Return the text of the latest version of the named summary."""
    latest_version_dir = max(Path(folder, f"{name}.txt").iterdir())
    return "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(latest_version_dir.glob("part-*"))
    )
