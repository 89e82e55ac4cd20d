"""Restore obfuscated words, such as `1d10t`, `i d i o t` and `idiooot`, with a noisy channel model.

Each character has a few candidate readings: itself, a lookalike letter, a word break, or a deletion. These form a
lattice, and the restored text is its minimum-cost path. A path's cost is the channel cost of each obfuscation it
assumes plus the negative log-likelihood of its output under a character language model. Spacing out or repeating
letters tends to continue within a word, so the full cost applies only where either pattern starts.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopwarden.llm.batches import (
    TokenizedTexts,
    to_code_points,
    lengths_to_offsets,
    positions_within_runs,
)
from shopwarden.llm.counting import aggregate_text_counts

# Leetspeak substitutions: maps each character to the letters it may represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Costs are integers in thousandths of a nat, so that sums are exact.
_COST_PER_NAT = 1000

# Channel cost of each type of reading.
_LOOKALIKE_COST = 2500
_LITERAL_LOOKALIKE_COST = 2500
_SEPARATOR_COST = 3000
_REPEAT_COST = 6000
_REPEATED_OBFUSCATION_COST = 300
_DISALLOWED = -1

# The language model's alphabet: a word break, a to z without accents, any other letter, and any digit.
_BREAK, _OTHER_LETTER, _DIGIT = 0, 27, 28
_SYMBOL_BITS = 5
_NGRAM_ORDER = 4
_CONTEXT_BITS = _SYMBOL_BITS * (_NGRAM_ORDER - 1)
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1

# A state packs the last three emitted symbols and three flags: a separator was just deleted, a separator was deleted
# one symbol ago, and a repeated character was deleted in this word.
_CONTEXT_MASK = (1 << _CONTEXT_BITS) - 1
_JUST_SPACED, _SPACED_BEFORE, _STRETCHED = (
    1 << _CONTEXT_BITS + flag for flag in range(3)
)
_STATE_BITS = _CONTEXT_BITS + 3
_ANY_STATE = -1

# Long words are split into segments of this length and decoded in parallel. This affects speed, never the result.
_STRETCH = 96
_GUESSING_ROUNDS = 8

# Runs of a repeated character are truncated to this length before decoding.
_MAX_RUN_LENGTH = 16

_NO_CHARACTER = 0
_MIN_SPACED_WORD_LENGTH = 3
_SINGLE_CHARACTER_PATTERN = r"""^["'(]?.[.,;:!?"')]*$"""


def _to_symbol(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if unicodedata.category(character)[0] not in "LM":
        return _BREAK
    return (
        string.ascii_lowercase.find(unicodedata.normalize("NFD", character)[0]) + 1
        or _OTHER_LETTER
    )


def _build_alphabet(code_points: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Return the distinct characters and each code point's index into them."""
    is_present = np.bincount(code_points, minlength=1) > 0
    return [chr(point) for point in np.flatnonzero(is_present)], (
        np.cumsum(is_present, dtype=np.int32) - 1
    )[code_points]


def _normalize_words(words: pa.Array) -> pa.Array:
    """Apply NFKC normalization to fold full-width and other compatibility forms, then lowercase."""
    is_ascii = pc.string_is_ascii(words)
    normalized = [
        unicodedata.normalize("NFKC", word)
        for word in words.filter(pc.invert(is_ascii)).to_pylist()
    ]
    return pc.utf8_lower(
        pc.replace_with_mask(
            words, pc.invert(is_ascii), pa.array(normalized, words.type)
        )
    )


def _count_ngrams(counts: np.ndarray, texts: pa.Array) -> None:
    words = TokenizedTexts.of(texts)
    code_points, lengths = to_code_points(
        pc.binary_join_element_wise(_normalize_words(words.vocabulary), "", " ")
    )
    characters, char_ids = _build_alphabet(code_points)
    symbols = np.array([_to_symbol(character) for character in characters], np.int32)[
        char_ids
    ]
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _NGRAM_ORDER):
        lagged_symbols = np.roll(symbols, lag)
        in_word &= lagged_symbols != _BREAK
        ngrams |= (lagged_symbols * in_word) << (_SYMBOL_BITS * lag)
    np.add.at(counts, ngrams, np.repeat(words.counts, lengths))


def _merge_spaced_words(words: TokenizedTexts) -> TokenizedTexts:
    """Merge each sufficiently long run of single-character tokens into one vocabulary entry."""
    is_single = pc.match_substring_regex(
        words.vocabulary, _SINGLE_CHARACTER_PATTERN
    ).to_numpy(zero_copy_only=False)
    positions = np.flatnonzero(is_single[words.ids])
    is_run_start = (np.diff(positions, prepend=-2) > 1) | np.isin(
        positions, words.offsets
    )
    lengths = np.diff(np.flatnonzero(is_run_start), append=len(positions))
    is_long_enough = lengths >= _MIN_SPACED_WORD_LENGTH
    positions = positions[np.repeat(is_long_enough, lengths)]
    offsets = lengths_to_offsets(lengths[is_long_enough])
    runs = pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.vocabulary.take(words.ids[positions])),
        " ",
    )
    ids = words.ids.copy()
    ids[positions[offsets[:-1]]] = len(words.vocabulary) + np.arange(len(runs))
    to_remove = np.delete(positions, offsets[:-1])
    vocabulary = pa.concat_arrays([words.vocabulary, runs])
    return TokenizedTexts(
        vocabulary,
        np.delete(ids, to_remove),
        words.offsets - np.searchsorted(to_remove, words.offsets),
    )


@dataclass(frozen=True)
class _Lattice:
    """The output code point (`spelt`), symbol and cost (or `_DISALLOWED`) for each character and reading.

    The readings are the literal character, up to two lookalike letters, and a deletion. Deletion is discounted
    in states that have one of the character's `habits` flags set.
    """

    spelt: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray
    habits: np.ndarray

    @classmethod
    def of(cls, code_points: np.ndarray, lengths: np.ndarray) -> _Lattice:
        characters, char_ids = _build_alphabet(code_points)
        outputs = np.full((len(characters), 4), _NO_CHARACTER, np.uint32)
        symbols = np.full(outputs.shape, -1, np.int8)
        costs = np.full(outputs.shape, _DISALLOWED, np.int32)
        for row, character in enumerate(characters):
            literal = character if _to_symbol(character) != _BREAK else " "
            for reading, letter in enumerate(literal + LOOKALIKES.get(character, "")):
                outputs[row, reading], symbols[row, reading] = ord(letter), _to_symbol(
                    letter
                )
                costs[row, reading] = _LOOKALIKE_COST
            costs[row, 0] = _LITERAL_LOOKALIKE_COST if character in LOOKALIKES else 0
        outputs, symbols, costs = (
            table.take(char_ids, axis=0) for table in (outputs, symbols, costs)
        )

        has_previous = positions_within_runs(lengths) > 0
        is_break = symbols[:, 0] == _BREAK
        is_repeat = has_previous & (code_points == np.roll(code_points, 1))
        costs[has_previous & is_break & np.roll(has_previous, -1), -1] = _SEPARATOR_COST
        costs[is_repeat & ~is_break, -1] = _REPEAT_COST
        costs[
            is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1) & ~is_break), -1
        ] = _REPEATED_OBFUSCATION_COST
        return cls(
            outputs,
            symbols,
            costs,
            np.where(is_break, _JUST_SPACED | _SPACED_BEFORE, _STRETCHED),
        )


def _truncate_long_runs(
    code_points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(
        (positions_within_runs(lengths) == 0) | (code_points != np.roll(code_points, 1))
    )
    keep_mask = (
        positions_within_runs(np.diff(run_starts, append=len(code_points)))
        < _MAX_RUN_LENGTH
    )
    return code_points[keep_mask], np.diff(
        lengths_to_offsets(keep_mask)[lengths_to_offsets(lengths)]
    )


class _ViterbiPaths(NamedTuple):
    """The minimum-cost path to each state of each segment (`stretch`), with its entry state (`origin`)."""

    stretch: np.ndarray
    state: np.ndarray
    cost: np.ndarray
    origin: np.ndarray

    def take(self, indices: np.ndarray) -> _ViterbiPaths:
        return _ViterbiPaths(*(values[indices] for values in self))


class _ViterbiStep(NamedTuple):
    """The paths after one more character, with its position, the reading, a backpointer and an end-of-segment flag."""

    paths: _ViterbiPaths
    at: np.ndarray
    reading: np.ndarray
    parent: np.ndarray
    is_last: np.ndarray


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of each key's minimum cost, in key order. Ties go to the first occurrence."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    min_costs = np.repeat(
        np.minimum.reduceat(costs[order], group_starts),
        np.diff(group_starts, append=len(keys)),
    )
    min_indices = order[costs[order] == min_costs]
    return min_indices[np.diff(keys[min_indices], prepend=-1) != 0]


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram model holding the cost of each symbol given the previous three in the same word."""

    costs: np.ndarray

    @staticmethod
    def count(docs_df: DataFrame) -> np.ndarray:
        """Count character n-grams over the full `text` of every document."""
        return aggregate_text_counts(
            docs_df, 1 << _SYMBOL_BITS * _NGRAM_ORDER, _count_ngrams
        )

    @classmethod
    def of(
        cls, counts: np.ndarray, prior_words: Sequence[str] = (), share: float = 0
    ) -> CharacterModel:
        """Build a Witten-Bell smoothed model, adding pseudo-counts for `prior_words` scaled to `share` of the total."""
        alphabet_size = 1 << _SYMBOL_BITS
        prior_counts = np.zeros_like(counts)
        _count_ngrams(prior_counts, pa.array([" ".join(prior_words)]))
        counts = counts + prior_counts * (
            share * counts.sum() / max(prior_counts.sum(), 1)
        )
        # Consecutive word breaks count as a single break.
        counts[0] = 0
        likelihood = np.full((1, alphabet_size), 1 / alphabet_size)
        for context_length in range(_NGRAM_ORDER):
            ngram_counts = counts.reshape(
                -1, alphabet_size**context_length, alphabet_size
            ).sum(axis=0)
            n_distinct = np.maximum(
                np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1
            )
            backoff = np.tile(likelihood, (len(ngram_counts) // len(likelihood), 1))
            likelihood = (ngram_counts + n_distinct * backoff) / (
                ngram_counts.sum(axis=1, keepdims=True) + n_distinct
            )
        likelihood[0, 0] = 1
        return cls(
            np.rint(-_COST_PER_NAT * np.log(likelihood)).ravel().astype(np.int32)
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate each text into lowercase, space-separated words without punctuation.

        Decoding finds the minimum-cost path through each whole word, of any length. Ties break deterministically.
        """
        words = self.restore_words(texts)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, words.vocabulary.take(words.ids)),
            " ",
        )

    def restore_words(self, texts: pa.Array) -> TokenizedTexts:
        """Like `restore`, but return tokenized texts. Each distinct word or spaced-out run is decoded and stored once."""
        words = _merge_spaced_words(TokenizedTexts.of(texts))
        code_points, lengths = _truncate_long_runs(
            *to_code_points(_normalize_words(words.vocabulary))
        )
        lattice = _Lattice.of(code_points, lengths)
        decoded = lattice.spelt[
            np.arange(len(code_points)), self._viterbi(lattice, lengths)
        ]
        lines = np.insert(decoded, np.cumsum(lengths), ord("\n"))
        joined = (
            lines[lines != _NO_CHARACTER].astype("<u4").tobytes().decode("utf-32-le")
        )
        restored = pc.ascii_trim_whitespace(
            pc.split_pattern(pa.array([joined]), "\n").flatten()[:-1]
        )
        return TokenizedTexts(restored, words.ids, words.offsets)

    def _steps(
        self,
        lattice: _Lattice,
        starts: np.ndarray,
        ends: np.ndarray,
        paths: _ViterbiPaths,
    ) -> Iterator[_ViterbiStep]:
        """Run the Viterbi forward pass over all segments in lockstep, without pruning any state."""
        for offset in count():
            parent = np.flatnonzero(
                starts[paths.stretch] + offset < ends[paths.stretch]
            )
            if not len(parent):
                return
            position = starts[paths.stretch[parent]] + offset
            path_indices, reading = np.nonzero(
                lattice.costs.take(position, axis=0) != _DISALLOWED
            )
            parent = parent[path_indices]
            position = position[path_indices]
            segment, state, cost, origin = paths.take(parent)
            symbol = lattice.symbols[position, reading]
            discount_flags = lattice.habits[position]
            is_deletion = symbol < 0
            ngram = (state & _CONTEXT_MASK) << _SYMBOL_BITS | (symbol & _SYMBOL_MASK)
            cost += np.where(
                is_deletion & (state & discount_flags > 0),
                _REPEATED_OBFUSCATION_COST,
                lattice.costs[position, reading],
            )
            cost += self.costs[ngram] * ~is_deletion
            flags = state & _STRETCHED | (state & _JUST_SPACED > 0) * _SPACED_BEFORE
            state = np.where(
                is_deletion,
                state | discount_flags & ~_SPACED_BEFORE,
                (ngram & _CONTEXT_MASK | flags) * (symbol != _BREAK),
            )
            best = _argmin_by_key(segment << _STATE_BITS | state, cost)
            paths = _ViterbiPaths(segment, state, cost, origin).take(best)
            yield _ViterbiStep(
                paths,
                position[best],
                reading[best],
                parent[best],
                position[best] + 1 == ends[paths.stretch],
            )

    def _closing_cost(self, state: np.ndarray) -> np.ndarray:
        return self.costs[(state & _CONTEXT_MASK) << _SYMBOL_BITS]

    @cached_property
    def _greatest_lead(self) -> int:
        """Upper bound on how much the cost of any continuation can differ between two states."""
        return _NGRAM_ORDER * int(self.costs.max()) + _SEPARATOR_COST + _REPEAT_COST

    def _contenders(self, costs: dict[int, int]) -> dict[int, int]:
        """Return the states that can still be on an optimal path, with their costs relative to the minimum."""
        min_cost = min(costs.values())
        return {
            state: cost - min_cost
            for state, cost in costs.items()
            if cost
            <= min(min_cost + self._greatest_lead, costs.get(state | _STRETCHED, cost))
        }

    def _entry_states(
        self, lattice: _Lattice, starts: np.ndarray, ends: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        """Return each segment's entry state on the optimal path through its whole `word`.

        Each segment is decoded speculatively from guessed entry costs, then again whenever the previous segment's
        exit costs differ from those. Paths quickly become independent of their start state, so two rounds are usually
        enough (Maleki, Musuvathi and Mytkowicz, 2014). Words that do not converge are finished sequentially.
        """
        has_next = np.diff(word, append=-1) == 0
        stale = set(np.flatnonzero(has_next | np.roll(has_next, 1)).tolist())
        entries, exits = {segment: {0: 0} for segment in stale}, {}
        for iteration in count():
            if not stale:
                break
            first_stale_by_word = {
                word[segment]: segment for segment in sorted(stale, reverse=True)
            }
            to_decode = sorted(
                stale if iteration < _GUESSING_ROUNDS else first_stale_by_word.values()
            )
            initial_paths = np.array(
                [
                    (segment, *entry, entry[0])
                    for segment in to_decode
                    for entry in entries[segment].items()
                ]
            )
            exits |= {segment: {} for segment in to_decode}
            for step in self._steps(
                lattice, starts, ends, _ViterbiPaths(*initial_paths.T)
            ):
                for segment, state, cost, origin in np.column_stack(
                    step.paths.take(step.is_last)
                ).tolist():
                    exits[segment][state] = cost, origin
            stale -= set(to_decode)
            for segment in filter(has_next.__getitem__, to_decode):
                exit_costs = self._contenders(
                    {state: cost for state, (cost, _) in exits[segment].items()}
                )
                if exit_costs != entries[segment + 1]:
                    entries[segment + 1] = exit_costs
                    stale.add(segment + 1)

        entry_states = np.zeros(len(starts), np.int64)
        for segment, exit_paths in sorted(exits.items(), reverse=True):
            final_costs = (
                (cost + self._closing_cost(state), state)
                for state, (cost, _) in exit_paths.items()
            )
            _, entry_states[segment] = exit_paths[
                entry_states[segment + 1] if has_next[segment] else min(final_costs)[1]
            ]
        return entry_states

    def _viterbi(self, lattice: _Lattice, lengths: np.ndarray) -> np.ndarray:
        """Return each character's reading on the minimum-cost path through its word."""
        n_segments = -(-lengths // _STRETCH)
        offsets = lengths_to_offsets(lengths)
        # Skip words in which every character has only one reading.
        n_segments *= (
            np.diff(
                lengths_to_offsets(
                    np.maximum(lattice.costs[:, 1], lattice.costs[:, -1]) >= 0
                )[offsets]
            )
            > 0
        )
        word = np.repeat(np.arange(len(lengths)), n_segments)
        starts = offsets[word] + _STRETCH * positions_within_runs(n_segments)
        ends = np.minimum(starts + _STRETCH, offsets[word + 1])
        entry_states = self._entry_states(lattice, starts, ends, word)
        exit_states = np.where(
            ends < offsets[word + 1], np.roll(entry_states, -1), _ANY_STATE
        )
        initial_paths = _ViterbiPaths(
            np.arange(len(starts)),
            entry_states,
            np.zeros_like(entry_states),
            entry_states,
        )

        readings = np.zeros(len(lattice.costs), np.int8)
        best_paths = np.zeros(0, np.int64)
        for paths, position, reading, parent, is_last in reversed(
            list(self._steps(lattice, starts, ends, initial_paths))
        ):
            target_state = exit_states[paths.stretch]
            completed = np.flatnonzero(
                is_last & ((target_state == paths.state) | (target_state == _ANY_STATE))
            )
            if len(completed):
                segment, state, cost, _ = paths.take(completed)
                best_paths = np.append(
                    best_paths,
                    completed[
                        _argmin_by_key(segment, cost + self._closing_cost(state))
                    ],
                )
            readings[position[best_paths]] = reading[best_paths]
            best_paths = parent[best_paths]
        return readings
