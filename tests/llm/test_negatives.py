"""Tests for hard negative mining, checked against brute-force scoring with exact integer arithmetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwarden.llm.negatives import mine_hard_negatives
from shopwarden.llm.queries import hard_negatives
from shopwarden.llm.residues import (
    MAX_SCORE,
    inner_products,
    select_primes,
    to_residues,
)
from shopwarden.statements import load_statement
from tests.llm.support import with_clashing_columns
from tests.support import assert_matches_sql, get_executed_plan, tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_triplets(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    triplets = []
    for anchor, _, anchor_label in (row for row in rows if row[0] % anchor_stride == 0):
        ranked = sorted(
            (-sum(map(math.prod, zip(quantized[anchor], quantized[n]))), n, label)
            for n, _, label in rows
        )
        for positive_score, positive in [
            (-cost, n)
            for cost, n, label in ranked
            if label == anchor_label and n != anchor
        ][:5]:
            negatives = [
                (n, -cost)
                for cost, n, label in ranked
                if label != anchor_label
                and 80 * positive_score <= -100 * cost <= 100 * positive_score
            ]
            triplets += [
                (anchor, positive, rank, n, positive_score, score)
                for rank, (n, score) in enumerate(negatives[:5], start=1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize(
    ("width", "bits"), [(0, 1), (1, 3), (64, 8), (3000, 7), (5, 29), (5, 32), (9, 63)]
)
def test_inner_products_are_exact_at_any_magnitude(width, bits):
    left, right = np.floor(
        np.random.default_rng(bits).uniform(-(2.0**bits), 2.0**bits, (2, 12, width))
    )
    left[0], right[0], right[1] = 125, 125, -left[1]
    primes = select_primes(left, right)
    actual = inner_products(
        to_residues(left, primes), to_residues(right, primes), primes
    )
    exact_scores = [
        [sum(int(x) * int(y) for x, y in zip(a, b, strict=True)) for b in right]
        for a in left
    ]
    assert actual.tolist() == [
        [max(-MAX_SCORE, min(score, MAX_SCORE)) for score in row]
        for row in exact_scores
    ]


@pytest.mark.parametrize("block_rows", [37, 4096])
def test_triplets_match_brute_force_for_any_block_size(spark, block_rows):
    rng = random.Random(0)
    vector_factories = [
        lambda: [0.25, 0.5, -0.125, 0.0],
        lambda: [rng.randint(-5, 5) / 256 for _ in range(4)],
        lambda: [
            rng.gauss(0, 1) * rng.choice([1, 1, 1e5])
            for _ in range(rng.choice([0, 3, 4, 4, 4]))
        ],
    ]
    rows = [
        (n, rng.choice(vector_factories)(), rng.choice([0, 0, 0, 1, 2, n]))
        for n in range(-100, 300)
    ]
    triplets_df = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA),
        F.col("vec_id") % 4 == 0,
        block_rows=block_rows,
    )
    assert tuples(triplets_df) == reference_triplets(rows, 4) != []
    assert not any(
        name in get_executed_plan(triplets_df)
        for name in ("Cartesian", "NestedLoop", "SinglePartition")
    )


def test_hard_negatives_match_reference_sql(spark, large_data):
    assert_matches_sql(
        hard_negatives(spark, large_data),
        load_statement("hard_negatives_of", "embeddings"),
        large_data,
    )


def test_handles_edge_case_rows_and_score_range_boundaries(spark):
    rows = [
        (0, [1 / 256], 0),
        *[(1, [100 / 256], 0)] * 2,
        (1, [1.0], 7),
        (2, [-1.0], 0),
        (3, [-1.0], 1),
    ]
    rows += [(score, [score / 256], 1) for score in (79, 80, 100, 101)]
    rows += [
        (10 + n, [90 / 256, invalid_value], 1)
        for n, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [
        (20, None, 1),
        (21, [90 / 256], None),
        (None, [90 / 256], 1),
        (22, [1e308], 1),
    ]
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    triplets_df = mine_hard_negatives(vectors_df, F.col("vec_id") == 0)
    assert tuples(triplets_df) == [(0, 1, 1, 100, 100, 100), (0, 1, 2, 80, 100, 80)]
    assert tuples(mine_hard_negatives(vectors_df, F.lit(None))) == []
    assert (
        tuples(mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)))
        == []
    )
