"""Test the product quantization index against exact all-pairs cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopwarden.llm.embeddings import dedup_embeddings
from shopwarden.llm.quantizer import ProductQuantizer
from shopwarden.llm.queries import embedding_duplicates
from tests.llm.support import find_connected_components, with_clashing_columns
from tests.support import columns, collect_by_key, tuples

SCHEMA = "vec_id long, label int, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to `vectors`."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def exact_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def search(spark, vectors: np.ndarray, labels: np.ndarray, **options) -> dict:
    embeddings_df = columns(
        spark, vec_id=np.arange(len(labels)), label=labels, embedding=list(vectors)
    )
    return collect_by_key(
        dedup_embeddings(embeddings_df, **options),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )


def test_distance_error_is_bounded_by_quantization_error():
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(3000, 30)))
    quantizer = ProductQuantizer.fit(vectors[:2000], lists=4, subspaces=8)
    codes, errors = quantizer.encode(vectors[2000:], np.full(1000, 2))
    exact_distances = np.linalg.norm(vectors[2000:, None] - vectors[:50], axis=2)
    assert (
        np.abs(quantizer.distances(vectors[:50], 2, codes) - exact_distances)
        <= errors[:, None] + 1e-4
    ).all()
    assert errors.mean() < 0.4


def test_recall_near_similarity_threshold(spark):
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.normal(size=(2500, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(rng, originals, rng.uniform(0.92, 0.94, 2500))]
    ).astype(np.float32)
    labels = np.zeros(5000, np.int32)
    exact_degrees = exact_adjacency_matrix(vectors, labels).sum(axis=1)
    actual_degrees = np.array(
        [
            n_links
            for _, (n_links, _, _) in sorted(search(spark, vectors, labels).items())
        ]
    )
    assert (
        actual_degrees <= exact_degrees
    ).all() and actual_degrees.sum() >= 0.98 * exact_degrees.sum() > 2000


@pytest.mark.parametrize("tile_size", [100, 1024])
def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(200, 16)))
    cluster = rotate_vectors(rng, base_vectors[[0] * 500], rng.uniform(0.93, 1, 500))
    chain = [base_vectors[1:2]]
    while len(chain) < 60:
        chain.append(rotate_vectors(rng, chain[-1], np.array([0.94])))
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, cluster[[0] * 90], 8 * cluster[:10], *chain])
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(np.int32)
    adjacency = exact_adjacency_matrix(vectors, labels)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = {
        n: (adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    }
    assert search(spark, vectors, labels, probes=30, tile_size=tile_size) == expected
    default_probes_result = search(spark, vectors, labels, tile_size=tile_size)
    assert (
        sum(n_links for n_links, _, _ in default_probes_result.values())
        >= 0.98 * adjacency.sum()
    )


def test_embedding_duplicates_job_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(60, 16)))
    perturbed = [
        rotate_vectors(rng, originals, np.full(60, cosine)) for cosine in (0.999, 0.9)
    ]
    vectors = np.vstack([originals, *perturbed]).astype(np.float32)
    labels = rng.integers(2, size=180, dtype=np.int32)
    table = pa.table(
        {"vec_id": np.arange(180), "label": labels, "embedding": list(vectors)}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    adjacency = exact_adjacency_matrix(vectors, labels)
    component_ids = find_connected_components(
        range(180), np.argwhere(np.triu(adjacency)).tolist()
    )
    actual = collect_by_key(
        embedding_duplicates(spark, str(tmp_path)),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    assert adjacency.any() and actual == {
        n: (adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    }


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, 1, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, None, [1.0, 2.0]),
        (21, None, [1.0, 2.0]),
        (None, 1, [1.0, 2.0]),
        (22, 1, [1.0, 2.0, 0.0]),
    ]
    rows += [
        *[(30, 1, [1.0, 2.0])] * 2,
        (31, 1, [1e300, 2e300]),
        (32, 1, [1e-300, 2e-300]),
        (33, 2, [1.0, 2.0]),
    ]
    rows += [
        (40, 1, [1.0] * 5000),
        (41, 1, [1.0] * 4999 + [2.0]),
        (42, 1, [1.0, 1.0] + [-1.0] * 4998),
    ]
    actual = tuples(
        dedup_embeddings(with_clashing_columns(spark.createDataFrame(rows, SCHEMA)))
    )
    expected_linked = [
        *[(30, 3, 30, True)] * 2,
        (31, 3, 30, False),
        (32, 3, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert [row for row in actual if row[1]] == expected_linked
    assert [row for row in actual if not row[1]] == [
        (n, 0, n, True) for n in [*range(12), 20, 21, 22, 33, 42, None]
    ]


def test_handles_empty_and_null_only_input(spark):
    assert tuples(dedup_embeddings(spark.createDataFrame([], SCHEMA))) == []
    assert tuples(dedup_embeddings(spark.createDataFrame([(1, 1, None)], SCHEMA))) == [
        (1, 0, 1, True)
    ]
