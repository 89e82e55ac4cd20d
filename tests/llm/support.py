"""Small corpora, and plain Python that says what the operators must return. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "doc",
        "size",
        "count",
        "node",
        "component",
        "digest",
        "length",
        "rank",
        "answer",
        "score",
        "block",
    ),
    *(
        "first",
        "removed",
        "part",
        "epoch",
        "spans",
        "copy",
        "rows",
        "group",
        "host",
        "listed",
        "offset",
        "a.b",
    ),
]


def make_document_table(rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)


def documents(
    spark: SparkSession,
    texts: Iterable[tuple[int | None, str | None]],
    partitions: int = 2,
) -> DataFrame:
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    return spark.createDataFrame(make_document_table(rows)).repartition(partitions)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        }
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def edited(
    rng: random.Random, items: Sequence, num_edits: int, alphabet: Sequence
) -> list:
    """Return a copy of `items` with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(num_edits):
        pos = rng.randint(0, len(items))
        items[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return items


def levenshtein(source: str, target: str) -> int:
    """Compute the edit distance by evaluating the full dynamic programming table row by row."""
    target_codes = np.array(list(map(ord, target)), int)
    prev_row = np.arange(len(target) + 1)
    offsets = prev_row
    for i, char in enumerate(source, start=1):
        costs = np.concatenate(
            [
                [i],
                np.minimum(
                    prev_row[:-1] + (target_codes != ord(char)), prev_row[1:] + 1
                ),
            ]
        )
        prev_row = np.minimum.accumulate(costs - offsets) + offsets
    return int(prev_row[-1])


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_runs_brute_force(
    words: list[str], min_length: int = 6, min_exponent: float = 4
) -> tuple[list[tuple], str]:
    """Try every period and return each run's (start, length, period), plus the text with the repetitions removed."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, int(len(words) / min_exponent) + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        spans = np.column_stack(
            [boundaries[::2], boundaries[1::2] - boundaries[::2] + period]
        )
        for start, length in spans[
            spans[:, 1] >= max(min_length, min_exponent * period)
        ].tolist():
            periods.setdefault((start, length), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def sha256_hex(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
