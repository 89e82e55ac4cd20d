"""Near-duplicate detection for embeddings, using an inverted file index with product quantization (IVF-PQ).

Each vector is encoded in its nearest inverted list and probes several lists. Candidates are selected by
lookup-table distance, with a margin for each code's quantization error, so no neighbor in a probed list is missed.
The search shuffles only quantized vectors. Full vectors are joined to the candidates for exact cosine reranking.

Identical vectors are indexed once. Large lists are split into tiles of bounded size. Tiles never emit all matching
pairs: the first pass emits candidate vectors, and the second emits link counts and a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopwarden.functions import alias_columns, record
from shopwarden.llm.frames import indices, staged
from shopwarden.llm.quantizer import ProductQuantizer
from shopwarden.operators.components import connected_components
from shopwarden.operators.joins import skew_join
from shopwarden.session import add_package_to_worker_path

_ROUNDING_TOLERANCE = 2e-3
_SAMPLE_ROWS_PER_LIST = 8
_QUERY_BATCH_SIZE = 256


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which preserves cosines and avoids overflow when squaring."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_binary(matrix: np.ndarray) -> pa.Array:
    rows = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, pa.py_buffer(matrix)]
    )
    return rows.cast(pa.binary())


def _from_binary(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_numpy()), dtype).reshape(len(rows), -1)


def _fit_quantizer(
    distinct_df: DataFrame, sample_size: int, subspaces: int
) -> ProductQuantizer | None:
    """Fit a quantizer on vectors of the largest group's dimension, with up to sqrt(group size) inverted lists."""
    largest_group = (
        distinct_df.groupBy("group").count().orderBy(F.desc("count"), "group").first()
    )
    if largest_group is None:
        return None
    same_dim_df = distinct_df.where(F.col("group.width") == largest_group.group.width)
    sample = (
        same_dim_df.orderBy("digest").limit(sample_size).select("embedding").collect()
    )
    n_lists = max(
        1, min(math.isqrt(largest_group["count"]), len(sample) // _SAMPLE_ROWS_PER_LIST)
    )
    return ProductQuantizer.fit(
        _l2_normalize(np.array([row.embedding for row in sample])), n_lists, subspaces
    )


def _encode(distinct_df: DataFrame, quantizer: Broadcast, probes: int) -> DataFrame:
    """Return each vector's nearest `lists`, its PQ `code` in the nearest one, and an int8 `sketch` for querying."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths()
            for dim in dims.unique():
                rows = batch.filter(pc.equal(dims, dim))
                vectors = _l2_normalize(_to_matrix(rows["embedding"]))
                lists = quantizer.value.nearest_lists(vectors, probes)
                codes, code_errors = quantizer.value.encode(vectors, lists[:, 0])
                sketches = np.rint(
                    127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
                ).astype(np.int8)
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": rows["node"],
                        "group": rows["group"],
                        "lists": pa.ListArray.from_arrays(
                            np.arange(len(rows) + 1) * lists.shape[1], lists.ravel()
                        ),
                        "code": _to_binary(codes),
                        "code_error": code_errors,
                        "sketch": _to_binary(sketches),
                        "sketch_error": np.linalg.norm(
                            _l2_normalize(sketches) - vectors, axis=1
                        ).astype(np.float32),
                    }
                )

    encoded_fields = "code binary, code_error float, sketch binary, sketch_error float"
    vectors_df = distinct_df.select(
        "node", F.xxhash64("group").alias("group"), "embedding"
    )
    return vectors_df.mapInArrow(
        encode_batches, f"node long, group long, lists array<int>, {encoded_fields}"
    )


def _compare_in_tiles(
    entries_df: DataFrame,
    size: int,
    compare: Callable[[pa.Table, pa.Table], dict],
    **output_fields: pa.DataType,
) -> DataFrame:
    """Compare each inverted list's members with its queries, in tiles of at most roughly `size` rows per side."""
    list_key = ["group", "list"]
    is_member = F.col("is_member")
    schema = pa.schema(output_fields)
    splits = {
        "rows": F.ceil(F.count_if(is_member) / size),
        "columns": F.ceil(F.count_if(~is_member) / size),
    }
    oversized_df = staged(
        entries_df.groupBy(list_key)
        .agg(*alias_columns(**splits))
        .where(F.col("rows") * F.col("columns") > 1)
    )
    n_rows, n_columns = (F.coalesce(name, F.lit(1)) for name in splits)
    tile_row, tile_column = (
        F.pmod(F.xxhash64("node"), count) for count in (n_rows, n_columns)
    )
    member_tiles = F.transform(
        indices(n_columns), lambda column: tile_row * n_columns + column
    )
    query_tiles = F.transform(
        indices(n_rows), lambda row: row * n_columns + tile_column
    )
    tile_id = F.explode(F.when(is_member, member_tiles).otherwise(query_tiles)).alias(
        "tile"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        members = tile.filter(tile["is_member"])
        queries = tile.filter(pc.invert(tile["is_member"]))
        if not len(members) or not len(queries):
            return schema.empty_table()
        return pa.table(compare(members, queries), schema=schema)

    tiled_df = skew_join(entries_df, oversized_df, list_key).select(
        *entries_df.columns, tile_id
    )
    return tiled_df.groupBy(*list_key, "tile").applyInArrow(
        compare_tile, from_arrow_schema(schema)
    )


def _find_candidates(
    index_df: DataFrame, quantizer: Broadcast, threshold: float, tile_size: int
) -> DataFrame:
    """Return each `node` that may have a match in a `list`, either as a list member or as a query."""

    def search_tile(members: pa.Table, queries: pa.Table) -> dict:
        codes = _from_binary(members["form"], np.uint8)
        list_id = members["list"][0].as_py()
        radius = (
            math.sqrt(2 - 2 * threshold)
            + _ROUNDING_TOLERANCE
            + members["error"].to_numpy()[:, None]
        )
        member_mask = np.zeros(len(members), bool)
        query_hits = []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            distances = quantizer.value.distances(
                _l2_normalize(_from_binary(batch["form"], np.int8)), list_id, codes
            )
            in_radius = distances <= radius + batch["error"].to_numpy()
            in_radius &= members["node"].to_numpy()[:, None] != batch["node"].to_numpy()
            member_mask |= in_radius.any(axis=1)
            query_hits.append(batch.filter(in_radius.any(axis=0)))
        candidates = pa.concat_tables([members.filter(member_mask), *query_hits])
        return {name: candidates[name] for name in ("node", "list", "is_member")}

    def build_entries(list_id: Column, encoding: str) -> DataFrame:
        columns = alias_columns(
            list=list_id,
            is_member=F.lit(encoding == "code"),
            form=encoding,
            error=f"{encoding}_error",
        )
        return index_df.select("group", "node", *columns)

    df = build_entries(F.col("lists")[0], "code").union(
        build_entries(F.explode("lists"), "sketch")
    )
    return _compare_in_tiles(
        df,
        tile_size,
        search_tile,
        node=pa.int64(),
        list=pa.int32(),
        is_member=pa.bool_(),
    ).distinct()


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply edges to the union-find array `roots` and return the smallest node in each node's component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _rerank(members: pa.Table, queries: pa.Table, threshold: float) -> dict:
    """Return each linked `node` in a tile with its tile-local `links` count (including duplicates) and component `root`."""
    nodes = np.union1d(members["node"], queries["node"])
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    member_vecs = _rescale(_to_matrix(members["embedding"]))
    member_idx = np.searchsorted(nodes, members["node"])
    sq_norms = np.square(member_vecs).sum(axis=1)
    probed_lists = _to_matrix(members["lists"])
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_vecs = _rescale(_to_matrix(batch["embedding"]))
        query_idx = np.searchsorted(nodes, batch["node"])
        is_linked = (
            member_vecs
            @ query_vecs.T
            / np.sqrt(np.outer(sq_norms, np.square(query_vecs).sum(axis=1)))
            >= threshold
        )
        # Vectors that probe each other's lists are compared twice. Count the pair only where the member's node ID is larger.
        is_mutual = (probed_lists[:, :, None] == _to_matrix(batch["lists"])[:, 0]).any(
            axis=1
        )
        is_linked &= ~is_mutual | (member_idx[:, None] > query_idx)
        link_counts[member_idx] += is_linked @ batch["copies"].to_numpy()
        link_counts[query_idx] += members["copies"].to_numpy() @ is_linked
        rows, columns = np.nonzero(
            is_linked & (roots[member_idx][:, None] != roots[query_idx])
        )
        roots = _merge_components(roots, member_idx[rows], query_idx[columns])
    return {
        "node": nodes[link_counts > 0],
        "links": link_counts[link_counts > 0],
        "root": nodes[roots][link_counts > 0],
    }


def dedup_embeddings(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    probes: int = 10,
    subspaces: int = 16,
    sample_size: int = 16_384,
    tile_size: int = 8192,
) -> DataFrame:
    """Link rows that have the same `label` and an `embedding` cosine similarity of at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (the number of directly linked rows), `component_id`
    (the smallest ID in the connected component) and `kept`. Pairs below the threshold are never linked. A pair is
    missed only if neither vector has the other's list among its `probes` nearest lists. The quantizer is fitted on
    at most `sample_size` vectors, which caps the number of lists at one per eight sampled vectors, but all rows
    are indexed. `tile_size` does not affect the result.

    A row is never linked if its ID or label is null, or if its vector is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are linked to each other.
    Other columns are ignored, and empty input produces empty output.
    """
    spark = vectors.sparkSession
    add_package_to_worker_path(spark)
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda v: v != 0)
    )
    digest = record(
        low=F.xxhash64("label", "embedding"),
        high=F.xxhash64(F.lit(1), "embedding", "label"),
    )
    group_key = record(label="label", width=F.size("embedding"))
    hashed_df = vectors.select(
        "vec_id",
        "embedding",
        *alias_columns(group=group_key, digest=F.when(is_valid, digest)),
    )
    aggs = alias_columns(
        group=F.first("group"),
        embedding=F.first("embedding"),
        copies=F.count("*"),
        least=F.min("vec_id"),
    )
    distinct_df = (
        hashed_df.where(F.col("digest").isNotNull()).groupBy("digest").agg(*aggs)
    )
    distinct_df = staged(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )

    quantizer = spark.sparkContext.broadcast(
        _fit_quantizer(distinct_df, sample_size, subspaces)
    )
    index_df = staged(_encode(distinct_df, quantizer, probes))
    candidates_df = staged(_find_candidates(index_df, quantizer, threshold, tile_size))
    full_vectors_df = distinct_df.select("node", "group", "copies", "embedding")
    candidates_df = staged(
        candidates_df.join(index_df.select("node", "lists"), "node").join(
            full_vectors_df, "node"
        )
    )
    rerank_fields = dict.fromkeys(["node", "links", "root"], pa.int64())
    matches_df = staged(
        _compare_in_tiles(
            candidates_df,
            tile_size,
            partial(_rerank, threshold=threshold),
            **rerank_fields,
        )
    )

    components_df = connected_components(
        matches_df.select("node", F.col("root").alias("other")).distinct()
    )
    linked_df = staged(
        distinct_df.join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(components_df, "node", "left")
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .where(F.col("n_links") > 0)
        .select(
            "digest",
            "least",
            "n_links",
            F.coalesce("component", "node").alias("component"),
        )
    )
    component_ids_df = linked_df.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    assignments_df = skew_join(
        linked_df, component_ids_df, ["component"], "inner"
    ).select("digest", "n_links", "component_id")
    component_id = F.coalesce("component_id", "vec_id")
    return skew_join(hashed_df, assignments_df, ["digest"]).select(
        "vec_id",
        *alias_columns(
            n_links=F.coalesce("n_links", F.lit(0)), component_id=component_id
        ),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
