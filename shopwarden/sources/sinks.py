"""Idempotent writes: a rerun, or a retry after an interruption, produces the same table.

No write overwrites or deletes a file. Each table is assumed to have one writer at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.sources import folders
from shopwarden.sources.schemas import Table, table_path
from shopwarden.sources.tables import read_internal_table


def read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet data at `path` using the schema of `df`."""
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def publish(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table version and read it back. Readers see the previous version until the write completes."""
    with folders.new_version(df.sparkSession, table_path(folder, name)) as version_path:
        df.write.partitionBy(*partition_by).parquet(version_path)
    return read_with_same_schema(df, version_path)


def publish_text(df: DataFrame, text: Column, folder: str, name: str) -> None:
    """Write a new version of a human-readable summary."""
    with folders.new_version(df.sparkSession, f"{folder}/{name}.txt") as version_path:
        df.select(text).write.text(version_path)


def append(
    df: DataFrame,
    folder: str,
    table: Table,
    *,
    partition_by: Sequence[str] = (),
    file_name: str = "part",
) -> None:
    """Append `df` using the table's declared columns. A missing table is created, even if `df` is empty."""
    # Jobs share a staging folder unless their attempt IDs differ, and a commit publishes everything in it,
    # including the output of completed tasks from a killed job.
    staging_options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    writer = (
        df.selectExpr(*table.columns).to(table.schema).write.options(**staging_options)
    )
    writer = writer.option("mapreduce.output.basename", file_name).partitionBy(
        *partition_by
    )
    writer.mode("append").parquet(table.path(folder))


def append_new_rows(
    df: DataFrame, folder: str, table: Table, key: Sequence[str]
) -> None:
    """Append the rows whose key is not already in the table."""
    append(
        df.join(
            read_internal_table(df.sparkSession, folder, table).select(*key),
            list(key),
            "left_anti",
        ),
        folder,
        table,
    )


def _write_partitioned_by_date(
    df: DataFrame, version_path: str, then_by: Sequence[str]
) -> None:
    folders.write_text(
        df.sparkSession, f"{version_path}/{folders.SCHEMA_FILE}", df.schema.json()
    )
    # Rebalance on the partition columns to avoid small files and split oversized partitions.
    rebalanced_df = df.hint("rebalance", "date_kpi", *then_by)
    rebalanced_df.write.mode("append").partitionBy("date_kpi", *then_by).parquet(
        version_path
    )


def overwrite_date_partitions(
    df: DataFrame,
    folder: str,
    name: str,
    covers: Callable[[date | None], bool],
    then_by: Sequence[str] = (),
) -> str:
    """Overwrite the `date_kpi` partitions in `df`, clear any others that match `covers`, and keep the rest.

    The new partitions are committed atomically as one version, so a failed write changes nothing.
    Returns that version's path.
    """
    spark = df.sparkSession
    path = table_path(folder, name)
    with folders.new_version(spark, path) as version_path:
        for day in filter(covers, folders.list_current_date_partitions(spark, path)):
            folders.make_folder(
                spark,
                f"{version_path}/{folders.partition_folder_name(spark, 'date_kpi', day or '')}",
            )
        _write_partitioned_by_date(df, version_path, then_by)
    return version_path


def overwrite_market_partition(
    df: DataFrame, folder: str, name: str, day: date, market_column: str, market: str
) -> None:
    """Overwrite only the partition for `day` and `market`. Every row of `df` must belong to that partition."""
    spark = df.sparkSession
    with folders.new_version(spark, table_path(folder, name)) as version_path:
        folders.make_folder(
            spark,
            f"{version_path}/date_kpi={day}/{folders.partition_folder_name(spark, market_column, market)}",
        )
        folders.write_marker(spark, version_path, folders.SINGLE_MARKETS_MARKER)
        _write_partitioned_by_date(df, version_path, [market_column])


def write_batch(df: DataFrame, folder: str, name: str, batch_id: int) -> None:
    """Write a micro-batch under its batch ID, unless an earlier attempt already committed it."""
    spark = df.sparkSession
    path = f"{folder}/{name}"
    if batch_id not in folders.versions(spark, path, number=batch_id):
        with folders.new_version(spark, path, batch_id) as version_path:
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(
                version_path
            )
