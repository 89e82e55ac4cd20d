"""Stateful streaming helpers. State lives in Spark's state store; results go to a table the stream only writes to."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopwarden.functions import ColumnLike, alias_columns, record
from shopwarden.session import add_package_to_worker_path
from shopwarden.sources import folders
from shopwarden.sources.keyed import KeyedTable
from shopwarden.sources.schemas import Table
from shopwarden.sources.tables import estimate_num_partitions
from shopwarden.streaming.feeds import FileFeed

# Per-key state: a small list of integer rows, e.g. one per Monday.
StateRows = list[list[int]]

_STATE_ROWS_TYPE = "array<array<long>>"

# About 120 keys per shard at one million keys.
DEFAULT_SHARDS = 8192

# Shards are hashed to state store partitions, so too few shards per partition causes skew.
_SHARDS_PER_PARTITION = 256

_SHARDS_PER_TASK = 32
_SHARDS_MARKER = "_SHARDS"


def create_upsert_writer(
    changes_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Create a writer that applies `transform` to each micro-batch and upserts it. Replayed batches are not rewritten."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_revision(batch_id):
            # The result is already stored, but the batch must still be evaluated to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform(batch_df), batch_id)

    return changes_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def preaggregate_within_partitions(
    rows: DataFrame, group_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute a partial "sum", "min" or "max" of long columns within each Arrow batch, without a shuffle.

    Spark does not allow an aggregation before a custom stateful operator. This replaces map-side partial aggregation,
    so a hot key reaches the operator as a few aggregates per task instead of all of its rows.
    """
    rows = rows.select(*group_cols, *aggregates)
    output_cols = rows.columns
    arrow_cols = [
        *group_cols,
        *[f"{name}_{agg_func}" for name, agg_func in aggregates.items()],
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                list(group_cols), use_threads=False
            )
            yield from groups.aggregate(list(aggregates.items())).select(
                arrow_cols
            ).rename_columns(output_cols).to_batches()

    return rows.mapInArrow(aggregate_batches, rows.schema)


def resolve_shard_count(
    spark: SparkSession, feed: FileFeed, table: Table, checkpoint: str
) -> int:
    """Return the checkpoint's shard count. For a new checkpoint, derive it from the table size and save it in a marker.

    Each shard touched by a batch costs one Python call and a full rewrite. A backlog is therefore cheapest with few
    shards, while a long-running query with small batches gets at least the default. A checkpoint without a marker
    uses the default.
    """
    if not folders.exists(spark, checkpoint):
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        min_shards = (
            DEFAULT_SHARDS
            if feed.every
            else min(DEFAULT_SHARDS, _SHARDS_PER_PARTITION * num_partitions)
        )
        num_shards = max(
            min_shards,
            _SHARDS_PER_TASK
            * estimate_num_partitions(spark, feed.folder_of(table), table),
        )
        folders.write_marker(spark, checkpoint, f"{_SHARDS_MARKER}={num_shards}")
    markers = folders.glob_paths(spark, f"{checkpoint}/{_SHARDS_MARKER}=*")
    return int(markers[0].rpartition("=")[2]) if markers else DEFAULT_SHARDS


def update_state_by_key(
    rows: DataFrame,
    key_cols: Sequence[str],
    reduce_func: Callable[[StateRows], StateRows],
    num_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Update the state of each key in a micro-batch and return its `before` and `after` states as arrays of structs.

    The last row of `after` is also returned as top-level columns, for callers that rarely need the rest parsed.

    All non-key columns must be longs. `reduce_func` combines a key's stored and new rows into its new state. It must
    be commutative and associative, so that late data can always be applied and no watermark is needed.

    Transferring state to Python costs far more than reducing it, so keys are hashed into `num_shards` shards. This
    count must not change while a checkpoint is in use. A shard stores each key's entries as JSON, and only those of
    updated keys are parsed.
    """
    add_package_to_worker_path(rows.sparkSession)
    value_cols = [name for name in rows.columns if name not in key_cols]
    value_aliases = {f"value_{i}": name for i, name in enumerate(value_cols)}
    encode_json = json.JSONEncoder(separators=(",", ":"), check_circular=False).encode

    def update_shard(
        _shard: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_by_key = state.get[0] if state.exists else {}
        previous_by_key = {}
        for batch_pdf in batches:
            entries_by_key = defaultdict(list)
            new_entries = (
                batch_pdf[list(value_aliases)].astype("int64").to_numpy().tolist()
            )
            for key, entry in zip(batch_pdf["key"].tolist(), new_entries, strict=True):
                entries_by_key[key].append(entry)
            for key, entries in entries_by_key.items():
                previous_by_key.setdefault(
                    key, previous_json := state_by_key.get(key, "[]")
                )
                state_by_key[key] = encode_json(
                    reduce_func(json.loads(previous_json) + entries)
                )
        state.update((state_by_key,))
        changes = [
            (key, previous_json, state_by_key[key])
            for key, previous_json in previous_by_key.items()
        ]
        yield pd.DataFrame(changes, columns=["key", "before", "after"], dtype=object)

    def parse_state_rows(json_col: ColumnLike) -> Column:
        entries = F.from_json(json_col, _STATE_ROWS_TYPE)
        return F.transform(
            entries,
            lambda entry: record(
                **{name: entry[i] for i, name in enumerate(value_cols)}
            ),
        )

    last_row_json = F.concat(F.lit("[["), F.substring_index("after", "[", -1))
    output_schema = "key string, before string, after string"
    state_schema = "entries map<string, string>"
    return (
        rows.select(
            alias_columns(
                shard=F.pmod(F.xxhash64(*key_cols), F.lit(num_shards)),
                key=F.to_json(F.struct(*key_cols)),
                **value_aliases,
            )
        )
        .groupBy("shard")
        .applyInPandasWithState(
            update_shard,
            output_schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns(
            {
                "key": F.from_json("key", rows.select(*key_cols).schema),
                "last_row": parse_state_rows(last_row_json)[0],
            }
        )
        .select(
            "key.*",
            "last_row.*",
            *alias_columns(
                before=parse_state_rows("before"), after=parse_state_rows("after")
            ),
        )
    )
