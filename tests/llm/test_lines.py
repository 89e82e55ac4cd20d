"""Tests for line deduplication, with a brute-force pairwise reference implementation."""

from __future__ import annotations

import random
import string
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shopwarden.llm.bloom import PagedBloomFilter
from shopwarden.session import stored
from tests.llm.support import (
    documents,
    levenshtein,
)
from tests.support import columns, tuples

# All lines and their corrupted copies are synthetic test data.
BOILERPLATE_LINE = "Subscribe to our newsletter for weekly offers"
LETTERS = string.ascii_lowercase + "    é"


def random_line(rng: random.Random, length: int, alphabet: str = LETTERS) -> str:
    return "".join(rng.choices(alphabet, k=length))


def make_lines_df(spark, lines: list[str]):
    df = columns(spark, line_id=list(range(len(lines))), line=lines).repartition(4)
    return stored(
        df.withColumns({"length": F.length("line"), "copies": F.lit(1).cast("long")})
    )


def find_near_duplicate_pairs(
    lines: list[str], edit_threshold: int, percent_threshold: int
) -> list[tuple[int, int]]:
    pairs = []
    for (a, first), (b, second) in combinations(enumerate(lines), 2):
        max_distance = max(
            edit_threshold, max(len(first), len(second)) * percent_threshold // 100
        )
        if (
            abs(len(first) - len(second)) <= max_distance
            and levenshtein(first, second) <= max_distance
        ):
            pairs.append((a, b))
    return pairs


@pytest.mark.parametrize(
    ("max_bytes", "pages", "most_errors"), [(1 << 20, 4, 2500), (8, 1, 100_000)]
)
def test_paged_bloom_filter_is_compact_and_has_no_false_negatives(
    spark, max_bytes, pages, most_errors
):
    bloom_filter = PagedBloomFilter.of(spark.range(100_000), "id", 10, max_bytes)
    match_counts = dict(
        tuples(
            bloom_filter.passing(spark.range(200_000), "id")
            .groupBy(F.col("id") < 100_000)
            .count()
        )
    )
    assert (
        bloom_filter.pages.count() == pages
        and match_counts[True] == 100_000
        and match_counts[False] <= most_errors
    )
