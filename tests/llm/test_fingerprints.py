"""Tests for fingerprint arithmetic and similarity estimation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopwarden.llm.fingerprints import (
    LANES,
    combine_fingerprints,
    delete,
    fingerprint,
    fingerprint_documents,
    from_hex,
    add_paragraphs,
    estimate_similarity,
    to_hex,
)
from tests.llm.support import documents, generate_random_words, with_clashing_columns
from tests.support import columns, get_executed_plan, collect_by_key, tuples


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices(["a", "b", "a b", "é", " ", ""], k=rng.randint(0, 5)))
        for _ in range(400)
    ]
    result_df = fingerprint_documents(documents(spark, enumerate(texts)))
    actual = tuples(result_df.select("text", to_hex("fingerprint")))
    pairs = {
        (tuple(sorted(filter(None, text.split("\n")))), digest)
        for text, digest in actual
    }
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs}) > 50
    assert "Python" not in get_executed_plan(result_df)


def test_stored_fingerprint_updates_incrementally_without_original_text(spark):
    df = columns(
        spark, before=["one\ntwo\ntwo\nthree"], after=["four\nthree\ntwo\nfour"]
    )
    stored = from_hex(F.lit(tuples(df.select(to_hex(fingerprint("before"))))[0][0]))
    updated = add_paragraphs(delete(stored, F.lit("two\none")), F.lit("four\nfour"))
    assert tuples(
        df.select(updated == fingerprint("after"), stored == fingerprint("after"))
    ) == [(True, False)]


def test_lane_overflow_wraps_and_is_reversible(spark):
    near_overflow = from_hex(F.lit("7fffff" * LANES))
    overflowed = add_paragraphs(near_overflow, F.lit("one more"))
    result_df = spark.range(1).select(
        F.array_min(overflowed) < 0,
        delete(overflowed, F.lit("one more")) == near_overflow,
    )
    assert tuples(result_df) == [(True, True)]


@pytest.mark.parametrize("paragraphs", [4, 2000])
def test_similarity_estimates_paragraph_overlap_at_any_length(spark, paragraphs):
    words = generate_random_words(random.Random(0), 2 * paragraphs)
    overlaps = [0.0, 0.25, 0.5, 0.75, 1.0]
    other_texts = [
        "\n".join(words[round((1 - overlap) * paragraphs) :][:paragraphs])
        for overlap in overlaps
    ]
    df = columns(
        spark,
        share=overlaps,
        other=other_texts,
        text=["\n".join(words[:paragraphs])] * 5,
    )
    estimates = dict(
        tuples(
            df.select(
                "share", estimate_similarity(fingerprint("text"), fingerprint("other"))
            )
        )
    )
    assert estimates.pop(1.0) == 1
    assert all(
        0 <= estimate < 1 and abs(estimate - overlap) < 0.25
        for overlap, estimate in estimates.items()
    )


def test_source_fingerprint_is_invariant_to_resharding(spark):
    df = columns(
        spark,
        source=["x", "x", None, None, "z"],
        text=["a\nb", "c\na", "a\na\nc\nb", None, "a\nb\nc"],
    )
    by_source = collect_by_key(
        combine_fingerprints(fingerprint_documents(df), "source"),
        "source",
        "fingerprint",
    )
    assert by_source["x"] == by_source[None] != by_source["z"]


def test_handles_edge_case_documents(spark):
    long_text = "the same paragraph\n" * 65_536
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, long_text),
        (5, long_text + "."),
        (None, "a"),
        (None, "a"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "fingerprint", F.lit("replaced")
    )
    actual = [
        lanes
        for _, lanes in tuples(fingerprint_documents(docs_df), "doc_id", "fingerprint")
    ]
    assert (
        actual[0] == actual[1] == actual[2] == [0] * LANES != actual[3] != actual[4]
        and actual[5] == actual[6]
    )
    empty = fingerprint(F.lit(None))
    non_empty = fingerprint(F.lit("a"))
    assert tuples(
        spark.range(1).select(
            estimate_similarity(empty, empty), estimate_similarity(empty, non_empty)
        )
    ) == [(1.0, 0.0)]
    assert tuples(fingerprint_documents(documents(spark, []))) == []
