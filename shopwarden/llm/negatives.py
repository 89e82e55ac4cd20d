"""Hard negative mining: find rows with a different label that score nearly as high as one of an anchor's positives.

Scores are exact integers, so ties and score window boundaries are reproducible across machines. Anchors and
candidates are hash-partitioned into bounded blocks, and each task scores one block against another (a tile). Only
the top-k rows per score window are emitted, so neither side is broadcast, vector pairs are never shuffled, and hot
labels or vectors cause no skew. The first pass finds the positives; the second searches the windows below their scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwarden.functions import alias_columns, record
from shopwarden.llm.batches import positions_within_runs
from shopwarden.llm.frames import staged
from shopwarden.llm.residues import (
    MAX_SCORE,
    inner_products,
    select_primes,
    to_residues,
)
from shopwarden.session import add_package_to_worker_path

_BLOCK_COMPONENTS = 1 << 22
_SCORE_BATCH_SIZE = 1 << 18
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "positive_id", "high", "vec_id", "score"], pa.int64())
)


def _to_padded_matrix(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Reshape flat values into a zero-padded matrix whose rows have the given lengths."""
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _quantize(tables: list[pa.Table], scale: int) -> list[np.ndarray]:
    """Quantize each table's embeddings into an integer-valued matrix, padded to a common width."""
    embeddings = [table["embedding"].combine_chunks() for table in tables]
    lengths = [array.value_lengths().to_numpy() for array in embeddings]
    width = max(map(max, lengths))
    max_component = MAX_SCORE / scale
    quantized = [
        np.floor(scale * array.flatten().to_numpy().clip(-max_component, max_component))
        for array in embeddings
    ]
    return [
        _to_padded_matrix(values, sizes, width)
        for values, sizes in zip(quantized, lengths, strict=True)
    ]


def _top_k(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top `k` scores where `mask` is true. Ties go to the lower column."""
    if k < scores.shape[1]:
        kth_score = np.partition(np.where(mask, scores, -MAX_SCORE), -k, axis=1)[
            :, [-k]
        ]
        mask = mask & (scores >= kth_score)
    row_idx, col_idx = np.nonzero(mask)
    top_idx = np.lexsort([-scores[row_idx, col_idx], row_idx])[
        positions_within_runs(np.bincount(row_idx)) < k
    ]
    return row_idx[top_idx], col_idx[top_idx]


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, scale: int, same_label: bool, k: int
) -> pa.Table:
    """Return the top `k` candidates in each score window of each anchor in one tile."""
    if not len(anchors) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    anchors, candidates = anchors.sort_by("label"), candidates.sort_by("vec_id")
    labels = anchors["label"].unique()
    anchor_label, candidate_label = (
        pc.index_in(t["label"], labels).fill_null(-1).to_numpy()
        for t in (anchors, candidates)
    )
    anchor_id, candidate_id = (t["vec_id"].to_numpy() for t in (anchors, candidates))
    windows = anchors["windows"].combine_chunks()
    n_windows = windows.value_lengths().to_numpy()
    positive_id, low, high = (
        _to_padded_matrix(f.to_numpy(), n_windows, n_windows.max())
        for f in windows.flatten().flatten()
    )
    matrices = _quantize([anchors, candidates], scale)
    primes = select_primes(*matrices)
    left, right = (to_residues(matrix, primes) for matrix in matrices)

    hits = []
    batch_size = max(1, _SCORE_BATCH_SIZE // len(candidates))
    for batch in np.split(
        np.arange(len(anchors)), range(batch_size, len(anchors), batch_size)
    ):
        label_filter = (
            np.isin(candidate_label, anchor_label[batch]) if same_label else slice(None)
        )
        scores = inner_products(left[:, batch], right[:, label_filter], primes)
        ids = candidate_id[label_filter]
        eligible = (
            (anchor_label[batch, None] == candidate_label[label_filter]) == same_label
        ) & (anchor_id[batch, None] != ids)
        for window in range(low.shape[1]):
            in_window = (low[batch, window, None] <= scores) & (
                scores <= high[batch, window, None]
            )
            row, col = _top_k(
                scores, eligible & in_window & (window < n_windows[batch, None]), k
            )
            anchor_idx = batch[row]
            hits.append(
                [
                    anchor_id[anchor_idx],
                    positive_id[anchor_idx, window],
                    high[anchor_idx, window],
                    ids[col],
                    scores[row, col],
                ]
            )
    return pa.Table.from_arrays(
        [np.concatenate(values) for values in zip(*hits, strict=True)],
        schema=_HITS_SCHEMA,
    )


@dataclass(frozen=True)
class _TiledSearch:
    rows: DataFrame
    scale: int
    anchor_blocks: int
    row_blocks: int

    def _dealt(self, df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        """Hash each vector to a block and replicate it once per block of the other side."""
        n_blocks = {"anchor_block": self.anchor_blocks, "row_block": self.row_blocks}
        df = df.withColumn(
            hash_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks[hash_col])).cast("int"),
        )
        return df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks[replica_col] - 1))),
        )

    def first_in_windows(
        self, anchors_df: DataFrame, k: int, *, same_label: bool
    ) -> DataFrame:
        """Return the top `k` rows, with `rank`, for each of the anchors' score `windows` (`positive_id`, `low`, `high`)."""
        scale = self.scale
        tile_keys = ["anchor_block", "row_block"]

        def search(tile_anchors: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            return _search_tile(tile_anchors, tile_candidates, scale, same_label, k)

        # Tiles are small but CPU-heavy, so fix the partition count to stop AQE from coalescing them by size.
        max_partitions = 64 * self.rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(2 * self.anchor_blocks * self.row_blocks, max_partitions)
        tiled_dfs = [
            self._dealt(anchors_df, *tile_keys),
            self._dealt(self.rows, *tile_keys[::-1]),
        ]
        left, right = (
            df.toDF(*df.columns)
            .repartition(n_partitions, *tile_keys)
            .groupBy(*tile_keys)
            for df in tiled_dfs
        )
        hits_df = left.cogroup(right).applyInArrow(
            search, ", ".join(f"{name} long" for name in _HITS_SCHEMA.names)
        )
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            F.desc("score"), "vec_id"
        )
        return hits_df.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )


def _get_valid_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Keep rows with an ID, a label and a finite vector, and deduplicate them by ID."""
    cast_columns = alias_columns(
        vec_id=F.col("vec_id").cast("long"),
        embedding=F.col("embedding").cast("array<double>"),
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return (
        vectors.select(
            *cast_columns,
            F.col("label").cast("string"),
            is_anchor.eqNullSafe(True).alias("is_anchor"),
        )
        .filter(F.isnotnull("vec_id") & F.isnotnull("label") & is_finite)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row"))
        .select("vec_id", "row.*")
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    scale: int = 256,
    block_rows: int = 4096,
) -> DataFrame:
    """Build training triplets from rows of `vec_id`, `embedding` and `label`, for the rows matching `is_anchor`.

    Each component x is quantized to floor(`scale` * x). Rows are scored by their inner product with the anchor and
    ranked by descending score, then ascending ID. An anchor's `positives` are the top other rows with the same label.
    Each positive's `negatives` are the top rows with a different label that score between `min_percent` and 100% of
    the positive's score; a positive that scores below zero has none. The search is exhaustive and runs in blocks of
    about `block_rows` rows.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.

    Rows with a null ID, label or vector, or a null or non-finite component, are dropped. Duplicate IDs resolve to the
    row with the smallest label (as a string), then the smallest vector. Short and empty vectors are zero-padded.
    Components and scores saturate at the 64-bit limit. Extra columns are ignored, and empty input returns no rows.
    """
    if min(positives, negatives, scale, block_rows) < 1 or not 0 <= min_percent <= 100:
        raise ValueError(
            "counts and scale must be positive, and min_percent from 0 to 100"
        )
    add_package_to_worker_path(vectors.sparkSession)
    valid_df = staged(_get_valid_vectors(vectors, is_anchor))
    n_rows, n_anchors, width = valid_df.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding"))
    ).first()
    block_size = min(block_rows, math.ceil(_BLOCK_COMPONENTS / (width or 1)))
    anchors_df = valid_df.filter("is_anchor").drop("is_anchor")
    searcher = _TiledSearch(
        valid_df.drop("is_anchor"),
        scale,
        *[max(1, math.ceil(n / block_size)) for n in (n_anchors, n_rows)],
    )

    unbounded_window = record(
        positive_id="vec_id", low=F.lit(-MAX_SCORE), high=F.lit(MAX_SCORE)
    )
    positives_df = searcher.first_in_windows(
        anchors_df.withColumn("windows", F.array(unbounded_window)),
        positives,
        same_label=True,
    )
    min_score = F.ceil(F.col("score").cast("decimal(19)") * min_percent / 100).cast(
        "long"
    )
    score_windows = F.collect_list(
        record(positive_id="vec_id", low=min_score, high="score")
    ).alias("windows")
    windows_df = staged(
        positives_df.filter(F.col("score") >= 0)
        .groupBy(F.col("anchor_id"))
        .agg(score_windows)
    ).toDF("vec_id", "windows")
    return searcher.first_in_windows(
        anchors_df.join(windows_df, "vec_id"), negatives, same_label=False
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        *alias_columns(
            negative_id="vec_id", positive_score="high", negative_score="score"
        ),
    )
