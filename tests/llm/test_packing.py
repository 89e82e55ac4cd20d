"""Test tokenization against the reference tokenizer, and sequence packing against exhaustive search and a lower bound."""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopwarden.llm.configurations import (
    solve_bounded_knapsack,
    find_full_or_best_configuration,
    plan_sequences,
    solve_fractional,
)
from shopwarden.llm.packing import assemble_sequences, pack_pieces
from shopwarden.llm.queries import TOKENIZER_NAME, packed_sequences
from shopwarden.llm.tokens import TextEncoder, tokenize_into_pieces
from tests.llm.support import documents, with_clashing_columns
from tests.support import columns, collect_records, tuples


def get_tokenizer_path(name: str = TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_contiguous_packing(packed_pieces: list[dict], capacity: int) -> None:
    sequences = defaultdict(list)
    for piece in packed_pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity


def count_best_fit_decreasing_bins(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(best_fit_index)
                if best_fit_index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(tokenizer.to_str())
    rng = random.Random(0)
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0\u3000'.,!12JΣİßÉ\u0301\u030c😀\0",
        "the",
        "The",
        "'s",
        "LL",
        "<|endoftext|>",
    ]
    fragments += ["<|ENDOFTEXT|>", "<|startoftext|>", "|>"]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(2000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@given(
    st.lists(
        st.tuples(st.integers(1, 12), st.integers(1, 20), st.integers(0, 4)),
        min_size=1,
        max_size=4,
    )
)
def test_bounded_knapsack_matches_brute_force(items):
    lengths, prices, max_counts = np.array(items).T
    feasible = [
        counts
        for counts in product(*[range(max_count + 1) for max_count in max_counts])
        if counts @ lengths <= 20
    ]
    solution = solve_bounded_knapsack(lengths, prices, max_counts, 20)
    assert tuple(solution) in feasible and solution @ prices == max(
        counts @ prices for counts in feasible
    )


def test_configuration_is_full_or_optimal_over_all_lengths():
    rng = np.random.default_rng(0)
    for _ in range(500):
        lengths = rng.choice(np.arange(20, 200), rng.integers(1, 40), replace=False)
        prices = lengths * rng.uniform(0.95, 1, len(lengths))
        max_counts = rng.integers(0, 3, len(lengths))
        solution = find_full_or_best_configuration(
            lengths, prices, max_counts, 200, np.array([0])
        )
        optimal_value = (
            solve_bounded_knapsack(lengths, prices, max_counts, 200) @ prices
        )
        assert (solution <= max_counts).all() and solution @ lengths <= 200
        assert solution @ lengths == 200 or solution @ prices == pytest.approx(
            optimal_value
        )


def test_finds_rare_length_required_to_fill_sequence():
    demand = np.zeros(1025, np.int64)
    demand[2:400:2] = 10_000
    demand[[101, 623]] = 1
    (config_with_longest,) = [
        config for config in solve_fractional(demand, 1024) if (623, 1) in config
    ]
    assert sum(length * copies for length, copies in config_with_longest) == 1024


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 50), st.integers(1, 9) | st.integers(1, 10**12), max_size=15
    )
)
def test_plan_covers_length_histogram_exactly(counts):
    planned_counts = Counter()
    for configuration, count in plan_sequences(
        np.array([counts.get(n, 0) for n in range(51)]), 50
    ).items():
        assert (
            count > 0
            and 0 < sum(length * copies for length, copies in configuration) <= 50
        )
        planned_counts.update(
            {length: copies * count for length, copies in configuration}
        )
    assert planned_counts == counts


@cache
def fewest_sequences(lengths: tuple[int, ...], capacity: int, room: int = 0) -> int:
    """Return the minimum sequence count by applying next-fit packing to every ordering of the pieces."""

    def count_starting_with(index: int) -> int:
        remaining = lengths[:index] + lengths[index + 1 :]
        needs_new_sequence = lengths[index] > room
        return needs_new_sequence + fewest_sequences(
            remaining,
            capacity,
            (capacity if needs_new_sequence else room) - lengths[index],
        )

    return min(map(count_starting_with, range(len(lengths))), default=0)


def test_small_plans_are_within_one_sequence_of_optimal():
    rng, gap_counts = random.Random(0), Counter()
    for _ in range(60):
        lengths = tuple(sorted(rng.randint(5, 35) for _ in range(rng.randint(4, 10))))
        gap_counts[
            plan_sequences(np.bincount(lengths, minlength=51), 50).total()
            - fewest_sequences(lengths, 50)
        ] += 1
    assert set(gap_counts) <= {0, 1} and gap_counts[0] >= 54


def test_plan_beats_best_fit_decreasing_on_adversarial_input():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert count_best_fit_decreasing_bins(lengths, 100) == 1100
    assert plan_sequences(np.bincount(lengths, minlength=101), 100).total() <= 905


@pytest.mark.parametrize("pieces", [300, 30_000])
def test_realistic_lengths_pack_close_to_lower_bound(pieces):
    lengths = np.random.default_rng(0).lognormal(5, 1, pieces).astype(int) % 1024 + 1
    assert (
        plan_sequences(np.bincount(lengths, minlength=1025), 1024).total()
        <= lengths.sum() / 1024 * 1.002 + 1.5
    )


def test_corpus_is_packed_without_token_loss(spark, small_data):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    4096 * piece_index,
                    len(piece),
                    zlib.crc32(piece),
                )
            )
    packed_df = packed_sequences(spark, small_data)
    assert tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert_contiguous_packing(collect_records(packed_df), 4096)
    assert (
        packed_df.select("sequence_id").distinct().count()
        <= sum(row[3] for row in expected) / 4096 + 2
    )


def test_edge_case_documents_round_trip_through_packing(spark, many_slices):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (None, "b c"),
        (5, "d " * 20_000),
        *[(6, "twice")] * 2,
    ]
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(documents(spark, rows)),
        get_tokenizer_path(),
        max_tokens=16,
        end_id=1,
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), 16)
    assert_contiguous_packing(collect_records(packed_df), 16)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 16, *ids[start : start + 16])
            for start in range(0, len(ids), 16)
        )
    for sequence in collect_records(assemble_sequences(packed_df)):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        actual.update(
            (p["doc_id"], p["piece"], *ids[p["offset"] :][: p["length"]])
            for p in sequence["pieces"]
        )
    assert actual == expected


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        tuples(
            pack_pieces(
                tokenize_into_pieces(
                    documents(spark, []), get_tokenizer_path(), max_tokens=8, end_id=1
                ),
                8,
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            columns(spark, doc_id=[1, 2, 3, 4], length=[8, 9, 0, None]),
            8,
            order=["doc_id"],
        )
