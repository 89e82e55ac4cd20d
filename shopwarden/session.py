"""Helpers for Spark session configuration, shared storage and concurrent Spark actions."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import Any

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shopwarden.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Maximum file or shuffle bytes to coalesce into a small task. The data is many times larger in sorts and hash tables.
_MERGED_BYTES = 16 << 20

# These settings affect performance and disk usage, but not results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and graph iterations repeat their query plans; these two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state grows with sellers and messages, so keep it off-heap and checkpoint only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Without Hadoop's native library, creating or renaming a local file spawns subprocesses. These settings skip
# checksum sidecar files and symlink checks, and let inputs of a few megabytes use more than one core.
LOCAL_MODE_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.files.openCostInBytes": "1m",
}


def _is_local_master(master: str) -> bool:
    return re.fullmatch(r"local(\[.*])?", master) is not None


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("shopwarden").config(map=SESSION_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_MODE_SETTINGS if _is_local_master(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the workers' PYTHONPATH, e.g. to run from a source checkout.

    Remote executors need the package installed, or shipped with `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(paths)))


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def small_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily split scans and shuffles into `tasks` partitions, coalescing only the small ones.

    Unlike `repartition`, this preserves partial aggregation and skew handling for hot keys. If one side of a
    join is small in every partition at runtime, Spark uses a shuffled hash join and avoids sorting the other side.
    """
    split_size_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {
        key: min(parse_bytes(spark.conf.get(key)), _MERGED_BYTES)
        for key in (split_size_key, advisory_size_key)
    }
    settings = {
        **sizes,
        "spark.sql.files.minPartitionNum": tasks,
        "spark.sql.shuffle.partitions": tasks,
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": sizes[
            advisory_size_key
        ],
    }
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def state_off_heap(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store for streams started in this block. Existing session settings take precedence."""
    unset_keys = [
        key
        for key in SESSION_SETTINGS
        if ".stateStore." in key and spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, SESSION_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not _is_local_master(context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shopwarden-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None = None, apart_from: str | None = None
) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder.

    Jobs whose input and output tables share names pass their input folder as `apart_from` to avoid overwriting it.
    """
    if not output_dir:
        return f"{get_shared_folder(spark)}/shopwarden-{uuid.uuid4().hex}"
    if apart_from and folders.is_same_path(spark, output_dir, apart_from):
        raise ValueError(
            f"{output_dir} holds this job's input; choose another output folder"
        )
    return str(output_dir).rstrip("/")


def _release_native_memory(spark: SparkSession) -> None:
    """Trim the driver JVM's native heap, which retains freed memory after compiling hundreds of query plans.

    This is best effort, as not all JVMs support it.
    """
    jvm = spark._jvm
    with suppress(Py4JError):
        # Py4J cannot resolve the method on the MBean server's concrete class, so look it up on the public interface.
        methods = jvm.javax.management.MBeanServer._java_lang_class.getMethods()
        arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
        arguments[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        next(method for method in methods if method.getName() == "invoke").invoke(
            mbean_server, arguments
        )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder in shared storage for a multi-step computation, and delete it on exit."""
    folder = resolve_output_folder(spark)
    file_system, hadoop_path = folders.get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)
        _release_native_memory(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, new_folder: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back.

    Unlike `materialize`, this is compact, supports column pruning and gives later joins accurate size statistics.
    """
    path = resolve_output_folder(rows.sparkSession, new_folder)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so one job's last tasks overlap with another's first.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
