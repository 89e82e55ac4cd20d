"""File system and table versioning helpers for any file system Spark is configured to use.

Plain Parquet cannot be updated in place or swapped atomically. A mutable table is therefore a folder
of numbered versions, each visible to readers only once committed with a success marker. This module
never deletes data: superseded and uncommitted versions remain until their owner cleans them up.
"""

from __future__ import annotations

import uuid
from collections import ChainMap
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import date

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Version folders use Hive-style partition names so that Spark can read several versions in one scan.
VERSION_COLUMN = "table_version"

# Marks a version that overwrites individual market partitions, leaving other markets on the same dates unchanged.
SINGLE_MARKETS_MARKER = "_SINGLE_MARKETS"

# Stores a partitioned version's schema, which cannot be inferred from partition paths or from an empty version.
SCHEMA_FILE = "_schema.json"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def size(spark: SparkSession, *paths: str) -> int:
    """Return the total size of the given files and folders in bytes."""
    resolved_paths = [get_filesystem_and_path(spark, path) for path in paths]
    return sum(
        file_system.getContentSummary(hadoop_path).getLength()
        for file_system, hadoop_path in resolved_paths
    )


def is_same_path(spark: SparkSession, first_path: str, second_path: str) -> bool:
    resolved_paths = [
        get_filesystem_and_path(spark, path) for path in (first_path, second_path)
    ]
    return (
        len(
            {
                file_system.makeQualified(hadoop_path).toString()
                for file_system, hadoop_path in resolved_paths
            }
        )
        == 1
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def write_marker(spark: SparkSession, folder: str, marker: str) -> None:
    """Create an empty marker file in a folder."""
    file_system, hadoop_path = get_filesystem_and_path(spark, f"{folder}/{marker}")
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def partition_folder_name(spark: SparkSession, column: str, value: object) -> str:
    """Return the folder name Spark uses for a partition column value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, str(value))


def versions(
    spark: SparkSession,
    path: str,
    marker: str = SUCCESS_MARKER,
    number: int | None = None,
) -> dict[int, str]:
    """Map version numbers to the folders under `path` that contain `marker`, optionally only for version `number`."""
    version_pattern = "*" if number is None else f"{number:08d}"
    names = [
        marker_path.split("/")[-2]
        for marker_path in glob_paths(
            spark, f"{path}/{VERSION_COLUMN}={version_pattern}-*/{marker}"
        )
    ]
    return {
        int(name.partition("=")[2].partition("-")[0]): f"{path}/{name}"
        for name in names
    }


@contextmanager
def new_version(
    spark: SparkSession, path: str, number: int | None = None
) -> Iterator[str]:
    """Yield the path for version `number` (the next one by default), and commit it if the block succeeds.

    Each attempt gets a unique folder, so a retry never sees partial output from a failed attempt.
    """
    if number is None:
        number = max(versions(spark, path), default=0) + 1
    version_path = f"{path}/{VERSION_COLUMN}={number:08d}-{uuid.uuid4().hex[:8]}"
    yield version_path
    write_marker(spark, version_path, SUCCESS_MARKER)


def get_current_version(spark: SparkSession, path: str) -> str:
    """Return the path of the latest committed version, or `path` itself for an unversioned table."""
    committed_versions = versions(spark, path)
    return committed_versions[max(committed_versions)] if committed_versions else path


def _list_market_partitions(spark: SparkSession, date_folder: str) -> dict[str, str]:
    names = [
        partition_path.rpartition("/")[2]
        for partition_path in glob_paths(spark, f"{date_folder}/*=*")
    ]
    return {name: f"{date_folder}/{name}" for name in names}


def list_current_date_partitions(
    spark: SparkSession, path: str, only_date: date | None = None
) -> dict[date | None, list[str]]:
    """Return the current folders for each `date_kpi` partition of a versioned table, or just for `only_date`.

    Each date resolves to its folder in the latest committed version that contains it. If individual markets
    have been overwritten since the date's last full write, it resolves to the latest folder for each market.
    """
    committed_versions, market_overwrites = (
        set(versions(spark, path, marker).values())
        for marker in (SUCCESS_MARKER, SINGLE_MARKETS_MARKER)
    )
    paths_by_partition: dict[str, list[str]] = {}
    for partition_path in (
        glob_paths(spark, f"{path}/{VERSION_COLUMN}=*/date_kpi={only_date or '*'}")
        if committed_versions
        else []
    ):
        version_name, partition = partition_path.split("/")[-2:]
        if (version_path := f"{path}/{version_name}") in committed_versions:
            earlier_paths = (
                paths_by_partition.get(partition, [])
                if version_path in market_overwrites
                else []
            )
            paths_by_partition[partition] = [
                *earlier_paths,
                f"{version_path}/{partition}",
            ]
    paths_by_date = {}
    for partition, paths in paths_by_partition.items():
        if len(paths) > 1:
            paths = list(
                ChainMap(
                    *[
                        _list_market_partitions(spark, date_folder)
                        for date_folder in reversed(paths)
                    ]
                ).values()
            )
        day = partition.partition("=")[2]
        paths_by_date[None if day == _NULL_PARTITION else date.fromisoformat(day)] = (
            paths
        )
    return paths_by_date
