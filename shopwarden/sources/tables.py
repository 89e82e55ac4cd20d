"""Table readers and schema validation."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopwarden.policy import NoticeType
from shopwarden.session import run_in_parallel
from shopwarden.sources import folders
from shopwarden.sources.schemas import LOGS, TRACKING, Table, table_path

# Narrow rows expand to roughly 50 times their on-disk size in a task's hash tables.
_TASK_BYTES = 4 << 20


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def check_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Validate `rows` against the table's schema and select the declared columns, dropping any extras."""
    actual_types = dict(rows.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in table.schema
    }
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
    return (
        rows
        if list(actual_types) == table.columns
        else rows.selectExpr(*expected_types)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Build a small DataFrame of settings or fitted values. Unlike `createDataFrame`, this needs no Python workers."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def read_date_partitions(
    spark: SparkSession, folder: str, name: str, only: date | None = None
) -> DataFrame:
    """Read the current version of each date partition. With `only`, other dates are pruned without being listed."""
    path = table_path(folder, name)
    schema_json = folders.read_text(
        spark, f"{folders.get_current_version(spark, path)}/{folders.SCHEMA_FILE}"
    )
    schema = StructType.fromJson(json.loads(schema_json))
    paths = list(
        chain(*folders.list_current_date_partitions(spark, path, only).values())
    )
    return read_folders(spark, paths, schema, basePath=path).select(schema.fieldNames())


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's current data, whether it is plain Parquet, versioned as a whole or versioned by date partition."""
    path = table_path(folder, name)
    current_path = folders.get_current_version(spark, path)
    if current_path != path and folders.exists(
        spark, f"{current_path}/{folders.SCHEMA_FILE}"
    ):
        return read_date_partitions(spark, folder, name)
    return spark.read.parquet(current_path)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a required table and validate its stored schema. An explicit read schema would hide missing columns."""
    return check_schema(read_output(spark, folder, table.name), table)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return run_in_parallel(
        spark, *[partial(read_table, spark, folder, table) for table in tables]
    )


def estimate_num_partitions(spark: SparkSession, folder: str, table: Table) -> int:
    """Return a partition count that bounds the data per task and is at least `spark.sql.shuffle.partitions`."""
    required_partitions = math.ceil(
        folders.size(spark, table.path(folder)) / _TASK_BYTES
    )
    return max(required_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def read_ledger(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read and validate a table, treating it as empty if it has not been written yet. `folder` must exist."""
    if folders.exists(spark, table.path(folder)):
        return read_table(spark, folder, table)
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"no such folder: {folder}")
    return empty_table(spark, table.schema)


def read_internal_table(
    spark: SparkSession, folder: str, table: Table, **options: str
) -> DataFrame:
    """Read an append-only table, empty if missing. Only this library writes it, so schema validation is skipped."""
    if folders.exists(spark, table.path(folder)):
        return (
            spark.read.schema(table.schema)
            .options(**options)
            .parquet(table.path(folder))
        )
    return empty_table(spark, table.schema)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet folders that share a schema. Return an empty DataFrame if `paths` is empty."""
    return (
        spark.read.schema(schema).options(**options).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def read_batches(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all stored micro-batches of a streaming output, such as a quarantine, with each row's `batch_id`."""
    batch_paths = folders.versions(spark, f"{folder}/{name}")
    if not batch_paths:
        raise FileNotFoundError(f"no batch of {name} has been stored in {folder}")
    return spark.read.parquet(*batch_paths.values())


def union_logs(logs: Mapping[NoticeType, DataFrame]) -> DataFrame:
    """Union the given notice logs, tagging each row with its log's `email_type`."""
    return union_all(
        *[
            log.select(F.lit(notice.email_type).alias("email_type"), "*")
            for notice, log in logs.items()
        ]
    )


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the three notice logs into one DataFrame, skipping any that are missing."""
    logs = run_in_parallel(
        spark, *[partial(read_ledger, spark, folder, log) for log in LOGS.values()]
    )
    return union_logs(dict(zip(LOGS, logs, strict=True)))


def read_all_ledgers(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the tracking ledger and the union of the notice logs."""
    return run_in_parallel(
        spark,
        partial(read_ledger, spark, folder, TRACKING),
        partial(read_logs, spark, folder),
    )


def require_unmerged(spark: SparkSession, folder: str) -> None:
    """Raise if `folder` holds merge output instead of the source ledgers, as its events would be applied twice."""
    if any(
        folders.versions(spark, ledger.path(folder))
        for ledger in (TRACKING, *LOGS.values())
    ):
        raise ValueError(
            f"{folder} holds merged ledgers; name the folder that dispatches write to"
        )
