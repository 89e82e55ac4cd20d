"""Hash word shingles to 64 bits and order them by ascending corpus frequency."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from shopwarden.llm.batches import TokenizedTexts, lengths_to_offsets, splitmix64
from shopwarden.llm.counting import aggregate_text_counts

# A token is a shingle hash with its frequency level in the high bits, so sorting tokens puts rare shingles first.
LEVEL_SHIFT = np.uint64(56)
FREQUENT_LEVEL = 192
VERY_FREQUENT_LEVEL = FREQUENT_LEVEL + 12

_WORD_SLOTS = 1 << 20
_SHINGLE_SLOTS = 1 << 22
_MIN_FREQUENT_COUNT = 16
_NOISE_STDDEVS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shingles:
    """Shingles for a batch of texts, including duplicates. A text with fewer than `width` words is one shingle."""

    words: TokenizedTexts
    width: int

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        return cls(TokenizedTexts.of(pc.ascii_lower(texts)), width)

    @property
    def offsets(self) -> np.ndarray:
        lengths = self.words.lengths
        return lengths_to_offsets(np.maximum(lengths - self.width + 1, lengths > 0))

    def word_hashes(self) -> np.ndarray:
        word_bytes = self.words.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def fold(self, word_values: np.ndarray, base: np.integer) -> np.ndarray:
        """Evaluate each shingle's word values as a polynomial in `base`. Short texts are zero-padded."""
        lengths = self.words.lengths
        shingle_counts = np.diff(self.offsets)
        padding = np.where(lengths > 0, np.maximum(self.width - lengths, 0), 0)
        values = np.insert(
            word_values[self.words.ids], np.repeat(self.words.offsets[1:], padding), 0
        )
        acc = np.zeros(max(len(values) - self.width + 1, 0), values.dtype)
        for position in range(self.width):
            acc *= base
            acc += values[position : position + len(acc)]
        offset_shifts = lengths_to_offsets(lengths + padding)[:-1] - self.offsets[:-1]
        return acc[
            np.arange(shingle_counts.sum()) + np.repeat(offset_shifts, shingle_counts)
        ]

    def hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        return splitmix64(self.fold(word_hashes, _HASH_MULTIPLIER))


def _slot_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    return hashes.view(np.int64) & (size - 1)


@dataclass(frozen=True)
class RarityOrder:
    """A global shingle ordering, estimated from fixed-size hashed counters over the whole corpus.

    Shingles whose count exceeds the hash collision noise sort last, by that count. The rest are
    ordered by the frequency of their words, which stays informative at any corpus size. A similarity
    join is exact under any ordering; the ordering only affects performance.
    """

    width: int
    word_levels: np.ndarray
    shingle_levels: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, width: int) -> RarityOrder:
        def update_counts(counts: np.ndarray, texts: pa.Array) -> None:
            shingles = Shingles.of(texts, width)
            word_hashes = shingles.word_hashes()
            np.add.at(
                counts[:_WORD_SLOTS],
                _slot_indices(word_hashes, _WORD_SLOTS),
                shingles.words.counts,
            )
            np.add.at(
                counts[_WORD_SLOTS:],
                _slot_indices(shingles.hashes(word_hashes), _SHINGLE_SLOTS),
                1,
            )

        word_counts, shingle_counts = np.split(
            aggregate_text_counts(docs, _WORD_SLOTS + _SHINGLE_SLOTS, update_counts),
            [_WORD_SLOTS],
        )
        log_counts = np.log1p(word_counts)
        word_levels = log_counts * (
            (FREQUENT_LEVEL - 1) // width / max(log_counts.max(), 1)
        )
        p16, median, p84 = np.quantile(shingle_counts[::16], [0.16, 0.5, 0.84])
        min_excess = max(_MIN_FREQUENT_COUNT, _NOISE_STDDEVS * (p84 - p16) / 2)
        frequent_slots = np.flatnonzero(shingle_counts >= median + min_excess)
        shingle_levels = np.zeros(_SHINGLE_SLOTS, np.uint8)
        log_excess = np.log2((shingle_counts[frequent_slots] - median) / min_excess)
        shingle_levels[frequent_slots] = np.clip(
            FREQUENT_LEVEL + 2 * log_excess, FREQUENT_LEVEL, 255
        )
        return cls(width, word_levels.astype(np.uint8), shingle_levels)

    def token_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct tokens, rarest first."""
        shingles = Shingles.of(texts, self.width)
        word_hashes = shingles.word_hashes()
        shingle_hashes = shingles.hashes(word_hashes)
        word_level_sums = shingles.fold(
            self.word_levels[_slot_indices(word_hashes, _WORD_SLOTS)], np.uint8(1)
        )
        levels = np.maximum(
            word_level_sums,
            self.shingle_levels[_slot_indices(shingle_hashes, _SHINGLE_SLOTS)],
        )
        tokens = (levels.astype(np.uint64) << LEVEL_SHIFT) | (
            shingle_hashes >> (np.uint64(64) - LEVEL_SHIFT)
        )
        for text_tokens in np.split(tokens, shingles.offsets[1:-1]):
            text_tokens.sort()
            is_first = np.ones(len(text_tokens), bool)
            np.not_equal(text_tokens[1:], text_tokens[:-1], out=is_first[1:])
            yield text_tokens[is_first]
