"""Bin packing of document pieces into as few training sequences as possible, without splitting any piece.

The driver collects only a histogram of piece lengths and plans how many sequences of each configuration to
build. Each piece's placement is then derived from its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwarden.llm.configurations import Configuration, plan_sequences
from shopwarden.llm.frames import pack_row, staged, unpack_row
from shopwarden.operators.ordering import OrderedGroups

_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "last_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def _build_placement_table(plan: Mapping[Configuration, int]) -> pa.Table:
    """Build one row per configuration and length, with its rank range and its first piece's sequence and offset."""
    rows = []
    placed_counts = Counter()
    sequence_id = 0
    for configuration, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in configuration:
            rows.append(
                (
                    length,
                    placed_counts[length] + 1,
                    placed_counts[length] + count * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            placed_counts[length] += count * copies
            offset += length * copies
        sequence_id += count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        _PLACEMENT_COLUMNS,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, *, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. Sequences have no gaps and are at most `capacity` long.

    Raises a ValueError if any `length` is null or outside 1 to `capacity`. Pieces of equal length are placed by
    `order`, nulls first; duplicate rows are placed separately. Extra columns are preserved, except that existing
    `sequence_id` and `offset` columns are overwritten. Empty input returns no rows.

    The broadcast plan has only a few configurations per distinct length, regardless of the number of pieces.
    """
    pieces = staged(pack_row(pieces, length=F.col("length").cast("long")))
    length_bucket = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    placements_df = pieces.sparkSession.createDataFrame(
        _build_placement_table(plan_sequences(histogram, capacity))
    )
    ranked_df = OrderedGroups(
        ["length"], [F.col("row")[name] for name in order]
    ).numbered(pieces, "rank")
    placed_df = ranked_df.join(F.broadcast(placements_df), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    copies = F.col("copies")
    return unpack_row(
        placed_df,
        sequence_id=F.col("first_sequence")
        + F.call_function("div", relative_rank, copies),
        offset=F.col("first_offset") + relative_rank % copies * F.col("length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the binary `ids` of packed pieces per sequence, keeping `pieces` metadata for attention masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )
