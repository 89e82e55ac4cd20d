"""Tests for source mixing: budget allocation, random sampling and consistency across output views."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopwarden.llm.draws import MixPlan, permute
from shopwarden.llm.mixing import mix_sources, allocate_budget
from shopwarden.llm.queries import cycling_weights, source_mix
from shopwarden.statements import load_statement
from tests.llm.support import make_document_table, with_clashing_columns, split_words
from tests.support import assert_matches_sql, collect_records, tuples


def make_corpus_df(spark, rows):
    column_names = ("doc_id", "source", "text")
    return spark.createDataFrame(
        make_document_table(dict(zip(column_names, row, strict=True)) for row in rows)
    )


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1, max_size=8)
)
def test_budget_allocation_matches_iterative_redistribution(sources):
    sizes, weights = zip(*sources, strict=True)
    expected, uncapped = [3.0 * size for size in sizes], set(range(len(sizes)))
    while uncapped:
        remaining_budget = sum(sizes) - sum(
            3 * size for n, size in enumerate(sizes) if n not in uncapped
        )
        allocations = {
            n: remaining_budget * weights[n] / sum(weights[m] for m in uncapped)
            for n in uncapped
        }
        over_cap = {n for n in uncapped if allocations[n] > 3 * sizes[n]}
        if not over_cap:
            expected = [allocations.get(n, cap) for n, cap in enumerate(expected)]
            break
        uncapped -= over_cap
    assert allocate_budget(sizes, weights, sum(sizes), 3) == pytest.approx(expected)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (5, 77)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 16 or permutations[0] != permutations[1]


def test_shards_are_full_with_multinomial_variance_and_support_random_access():
    quotas = np.array([20_000, 0, 60_000, 120_007])
    plan = MixPlan(quotas, quotas, block_size=1, shard_size=100, seed=3)
    _, offsets, counts = map(
        np.array, zip(*plan.shard_counts(range(plan.n_shards)), strict=True)
    )
    assert (counts.sum(axis=0) == quotas).all() and counts.sum(axis=1).tolist() == [
        100
    ] * 2000 + [7]
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 0.7 < counts[:-1, 0].var() / (100 * 0.1 * 0.9) < 2
    assert [
        source_counts.tolist()
        for *_, source_counts in plan.shard_counts(range(777, 790))
    ] == counts[777:790].tolist()


def test_mix_views_are_consistent_and_meet_targets(spark, many_slices):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "middle", "tiny", "unwanted", None], [30, 8, 1, 3, 6], k=200
    )
    rows = [
        (n, source, " ".join(f"{n}.{k}" for k in range(rng.randint(0, 60))))
        for n, source in enumerate(sources)
    ]
    options = {
        "weights": {"hot": 1, "middle": 2, "tiny": 3, None: 1},
        "block_size": 16,
        "blocks_per_shard": 10,
    }
    mix = mix_sources(make_corpus_df(spark, rows), **options)
    usage = collect_records(mix.usage())
    blocks = collect_records(mix.blocks())

    word_counts = Counter(
        word
        for block in blocks
        for text in block["texts"]
        for word in split_words(text)
    )
    assert word_counts == Counter(
        word
        for row in collect_records(mix.documents())
        for word in split_words(row["text"])
    )
    assert max(word_counts.values()) == 3
    words_per_doc = Counter(
        int(word.partition(".")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == Counter({row["doc_id"]: row["taken"] for row in usage})
    for source, target, size in {
        (row["source"], row["target"], row["source_size"]) for row in usage
    }:
        assert sum(row["taken"] for row in usage if row["source"] == source) == round(
            target
        )
        assert {"tiny": 3 * size, "unwanted": 0}.get(source, target) == target

    length_counts = Counter(
        len(split_words(" ".join(block["texts"]))) for block in blocks
    )
    assert max(length_counts) == 16 and length_counts.total() - length_counts[16] <= 12
    assert sorted((block["shard"], block["slot"]) for block in blocks) == [
        divmod(n, 10) for n in range(len(blocks))
    ]
    spans = tuples(mix.spans())
    assert (
        tuples(
            mix_sources(
                make_corpus_df(spark, rows[::-1]).repartition(5), **options
            ).spans()
        )
        == spans
    )
    assert (
        tuples(mix_sources(make_corpus_df(spark, rows), **options, seed=1).spans())
        != spans
    )


def test_handles_edge_case_documents(spark):
    long_text = " \tword\N{NO-BREAK SPACE}word\x0b" * 50_000
    rows = [
        (1, "a", None),
        (2, "b", " \n"),
        *[(3, "a", "one two")] * 2,
        (3, "a", "x"),
        (None, None, long_text),
    ]
    mix = mix_sources(
        with_clashing_columns(make_corpus_df(spark, rows)), cycling_weights
    )
    assert tuples(mix.usage(), "doc_id", "size", "source_size", "target", "taken") == [
        (1, 0, 5, 15.0, 0),
        (2, 0, 0, 0.0, 0),
        (3, 1, 5, 15.0, 3),
        *[(3, 2, 5, 15.0, 6)] * 2,
        (None, 50_000, 50_000, 49_990.0, 49_990),
    ]
    mixed_docs = collect_records(mix.documents())
    assert Counter(len(split_words(row["text"])) for row in mixed_docs) == {
        1: 3,
        2: 6,
        49_990: 1,
    }
    assert {(row["size"], row["epoch"]) for row in mixed_docs} == {
        ("extra", 0),
        ("extra", 1),
        ("extra", 2),
    }


def test_handles_empty_input_and_rejects_too_many_sources(spark):
    mix = mix_sources(make_corpus_df(spark, []), cycling_weights)
    assert tuples(mix.usage()) == tuples(mix.documents()) == tuples(mix.blocks()) == []
    with pytest.raises(ValueError, match="sources"):
        mix_sources(
            make_corpus_df(spark, [(1, "a", "x"), (2, "b", "y")]),
            cycling_weights,
            max_sources=1,
        )


def test_corpus_sizes_match_reference_sql(spark, small_data):
    usage_df = source_mix(spark, small_data)
    assert_matches_sql(
        usage_df.select("doc_id", "size", "source_size"),
        load_statement("source_sizes"),
        small_data,
    )
    assert all(
        taken == round(target)
        for _, target, taken in tuples(
            usage_df.groupBy("source", "target").sum("taken")
        )
    )
