"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopwarden.llm import jaccard
from shopwarden.llm.jaccard import drop_near_duplicates, jaccard_groups
from shopwarden.llm.prefixes import signatures
from shopwarden.llm.queries import near_duplicate_groups
from shopwarden.llm.shingles import FREQUENT_LEVEL, LEVEL_SHIFT, VERY_FREQUENT_LEVEL
from shopwarden.session import stored
from tests.llm.support import (
    documents,
    edited,
    find_connected_components,
    generate_random_words,
    with_clashing_columns,
    split_words,
)
from tests.support import columns, counting_rows, collect_by_key, tuples

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def cluster_brute_force(texts: dict, width: int, threshold: Fraction) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text.translate(ASCII_LOWERCASE_MAP))
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap >= threshold * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return {
        doc_id: (len(shingles[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    }


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (1, 5, 7, 8, 9, 10)]
)
def test_similar_sets_share_signature_passing_positional_filter(threshold):
    rng = random.Random(0)
    levels = [0, FREQUENT_LEVEL, FREQUENT_LEVEL + 1, VERY_FREQUENT_LEVEL]

    def generate_tokens(count: int) -> list[int]:
        sampled_levels = rng.choices(
            levels, [rng.random() ** 4 for _ in levels], k=count
        )
        return [
            level << int(LEVEL_SHIFT) | rng.getrandbits(56) for level in sampled_levels
        ]

    for _ in range(1500):
        shared_tokens = generate_tokens(
            rng.choice([rng.randint(1, 20), rng.randint(1, 150)])
        )
        max_unshared = int(len(shared_tokens) / threshold) - len(shared_tokens)
        unshared_counts = (
            left_count := rng.choice([0, rng.randint(0, max_unshared)]),
            max_unshared - left_count,
        )
        eligible_keys = []
        for count in unshared_counts:
            keys, preceding_counts = signatures(
                np.array(sorted(shared_tokens + generate_tokens(count)), np.uint64),
                threshold,
            )
            eligible_keys.append(set(keys[preceding_counts <= count]))
        assert eligible_keys[0] & eligible_keys[1]


def test_frequent_tokens_produce_only_composite_signatures():
    tokens = (
        np.arange(1, 201, dtype=np.uint64) | np.uint64(FREQUENT_LEVEL) << LEVEL_SHIFT
    )
    keys, _ = signatures(tokens, Fraction(9, 10))
    assert 21 <= len(keys) < 100 and not set(keys) & set(tokens)


@pytest.mark.parametrize(("width", "similarity"), [(1, "0.5"), (3, "0.9"), (5, "0.8")])
def test_groups_match_brute_force(spark, width, similarity):
    rng = random.Random(width)
    vocabulary = [*generate_random_words(rng, 300), "É", "é", "The", "the"]
    boilerplate = rng.choices(vocabulary, k=60)
    texts = [rng.choices(vocabulary, k=size) for size in (1, 2, 4, 7, 12, 30, 66, 130)]
    texts += [text + boilerplate for text in texts]
    while len(texts) < 600:
        texts.append(
            edited(rng, rng.choice(texts), rng.choice([0, 1, 2, 3, 6]), vocabulary)
        )
    texts = dict(
        zip(rng.sample(range(-300, 1000), 600), map(" ".join, texts), strict=True)
    )
    groups_df = jaccard_groups(
        documents(spark, texts.items()), width=width, similarity=float(similarity)
    )
    assert collect_by_key(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == cluster_brute_force(texts, width, Fraction(similarity))


def test_corpus_groups_match_brute_force(spark, small_data):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    }
    actual = collect_by_key(
        near_duplicate_groups(spark, small_data), "doc_id", "n_shingles", "component_id"
    )
    assert actual == cluster_brute_force(texts, 3, Fraction(9, 10))


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record how many candidate pairs have their texts fetched for verification in each round."""
    counts, original_verify = [], jaccard._verified

    def count_and_verify(pairs_df, *args):
        pairs_df = stored(pairs_df)
        counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    return counts


@pytest.mark.parametrize("count", [500, 2000])
def test_templated_documents_need_about_one_verification_per_edge(
    spark, verified, count
):
    rng = random.Random(0)
    words = generate_random_words(rng, 300)
    placeholders = {15 * bit + 7: bit for bit in range(20)}
    variant_masks = [rng.getrandbits(20) for _ in range(count)]
    texts = [
        " ".join(
            f"{word}{mask >> placeholders[i] & 1}" if i in placeholders else word
            for i, word in enumerate(words)
        )
        for mask in variant_masks
    ]
    # Each differing placeholder changes three of the 298 shingles, so near-duplicates differ in at most five.
    edges = [
        (a, b)
        for a, b in combinations(range(count), 2)
        if (variant_masks[a] ^ variant_masks[b]).bit_count() <= 5
    ]
    groups_df = jaccard_groups(
        documents(spark, enumerate(texts)), width=3, similarity=0.9
    )
    assert collect_by_key(
        groups_df, "doc_id", "component_id"
    ) == find_connected_components(range(count), edges)
    assert sum(verified) < 2 * (count + len(edges))


def test_large_near_duplicate_cluster_is_verified_at_linear_cost(spark, verified):
    rng = random.Random(0)
    original = generate_random_words(rng, 200)
    texts = [
        " ".join([*original[: n % 200], f"variant{n}", *original[n % 200 :]])
        for n in range(3000)
    ]
    groups_df = jaccard_groups(documents(spark, enumerate(texts)))
    assert set(tuples(groups_df, "component_id", "component_size")) == {(0, 3000)}
    assert sum(verified) < 15 * len(texts)


def make_entries_df(spark, rows: list[tuple]):
    column_names = ("signature", "node", "component", "reach")
    return columns(
        spark,
        **dict(zip(column_names, zip(*rows, strict=True), strict=True)),
        size=[100] * len(rows),
    )


def test_bitmap_filter_prunes_candidate_pairs_in_small_buckets(spark):
    rng = random.Random(0)
    bits = [[rng.getrandbits(64) - 2**63 for _ in range(16)] for _ in range(59)]
    bitmaps_df = columns(
        spark, node=list(range(60)), size=[100] * 60, bits=[*bits, bits[0]]
    )
    bitmaps_df = bitmaps_df.select("node", F.struct("size", "bits").alias("sketch"))
    entries_df = make_entries_df(
        spark,
        [
            (signature, node, node // 3, 125)
            for signature in range(5)
            for node in range(60)
        ],
    )
    assert tuples(
        jaccard._pairs_across_components(entries_df, bitmaps_df, Fraction(4, 5))
    ) == [(0, 59)]


def test_sets_sharing_many_signatures_cooccur_in_few_buckets(spark):
    rng = random.Random(0)
    input_buckets = [sorted(rng.sample(range(20), 16)) for _ in range(300)]
    # Add a set that shares a different passage with each of 50 others. Those 50 must not be paired with each other.
    input_buckets += [[100, other] for other in range(101, 151)] * 3
    entries_df = make_entries_df(
        spark,
        [
            (n, node, node, 100 + n)
            for n, nodes in enumerate(input_buckets)
            for node in nodes
        ],
    )
    buckets = {}
    for signature, node, reach in tuples(
        jaccard._multi_component_buckets(entries_df), "signature", "node", "reach"
    ):
        buckets.setdefault(signature, {})[node] = reach
    pair_counts = Counter(
        pair for bucket in buckets.values() for pair in combinations(bucket, 2)
    )
    assert (
        set(pair_counts)
        == {pair for nodes in input_buckets for pair in combinations(nodes, 2)}
        and max(pair_counts.values()) <= 5
    )
    for n, nodes in enumerate(input_buckets):
        assert any(
            all(bucket.get(node, 0) >= 100 + n for node in nodes)
            for bucket in buckets.values()
        )


@pytest.mark.parametrize(
    ("filter_bytes", "most_shuffled"),
    [(1 << 20, 150), (64, 1200)],
    ids=["roomy", "full"],
)
def test_retained_texts_are_shuffled_only_when_filter_is_saturated(
    spark, monkeypatch, filter_bytes, most_shuffled
):
    monkeypatch.setattr(jaccard, "_FILTER_BYTES", filter_bytes)
    texts = [" ".join(f"word{doc_id}.{i}" for i in range(12)) for doc_id in range(400)]
    duplicates = texts[: most_shuffled // 4]
    docs_df = documents(spark, [*enumerate(texts + duplicates), (7, texts[7])])
    # The earlier text makes the last original a duplicate too, and its doc_id type is wider than the input's.
    earlier_df = docs_df.filter("doc_id = 399").withColumn(
        "earlier_text", F.lit(texts[0])
    )
    deduplicated_df = drop_near_duplicates(
        stored(docs_df.withColumn("doc_id", F.col("doc_id").cast("int"))),
        earlier=earlier_df,
    )
    with counting_rows(spark) as row_counts:
        assert tuples(deduplicated_df, "doc_id", "text") == list(enumerate(texts[:399]))
    assert len(duplicates) < row_counts["shuffled"] <= most_shuffled


def test_handles_edge_case_documents(spark):
    long_text = " ".join(generate_random_words(random.Random(0), 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "Two\x0bwords"),
        (None, "two words"),
        (None, "alone"),
    ]
    rows += [
        *[(5, "a repeated row")] * 2,
        (5, "same ID"),
        (6, long_text),
        (7, f"{long_text} end"),
        (8, "two words two"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert tuples(
        jaccard_groups(docs_df),
        "doc_id",
        "n_shingles",
        "component_id",
        "component_size",
    ) == [
        *[(doc_id, 0, doc_id, 1) for doc_id in (1, 2, 3)],
        (4, 1, 4, 2),
        (5, 1, 5, 1),
        *[(5, 1, 5, 2)] * 2,
        (6, 199_996, 6, 2),
        (7, 199_997, 6, 2),
        (8, 1, 8, 1),
        (None, 1, 4, 2),
        (None, 1, None, 1),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert [doc_id for (doc_id,) in tuples(deduplicated_df, "doc_id")] == [
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        8,
        None,
    ]
    assert deduplicated_df.columns == docs_df.columns


def test_handles_empty_input(spark):
    assert tuples(jaccard_groups(documents(spark, []))) == []
    assert tuples(drop_near_duplicates(documents(spark, []))) == []
