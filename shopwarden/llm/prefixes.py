"""Prefix-filter signatures from token combinations (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).

A set's tokens are sorted rarest first and split into frequency classes. Each rare token is its own signature.
Frequent tokens are combined in pairs and very frequent ones in triples, since a combination is far more selective
than its parts. A group of n tokens combined k at a time has a coverage of n - k + 1: the number of tokens another
set must be missing to share no signature from that group. The prefix is extended until its coverage exceeds the
number of tokens a similar set can be missing, so similar sets always share a signature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np

from shopwarden.llm.batches import positions_within_runs, splitmix64
from shopwarden.llm.shingles import FREQUENT_LEVEL, LEVEL_SHIFT, VERY_FREQUENT_LEVEL

_FREQUENCY_CLASS_STARTS = (
    np.array([FREQUENT_LEVEL, VERY_FREQUENT_LEVEL], np.uint64) << LEVEL_SHIFT
)

# Tokens that add no coverage: the first of a group of pairs and the first two of a group of triples.
_IDLE_TOKENS = 3


@cache
def _group_count(band: int, threshold: Fraction) -> int:
    """Return the number of hash groups per frequent class when the larger set has at least 2^(band - 1) tokens.

    The count must be high enough to keep a prefix's groups small, and low enough that a full set always reaches the
    required coverage. If no count satisfies both, as with tiny sets or a threshold far below 0.7, return 0 to fall
    back to single-token signatures.
    """
    min_size = 1 << band - 1
    min_overlap = math.ceil(threshold * math.ceil(threshold * min_size))
    target_groups = math.ceil((1 - threshold) * min_size)
    max_groups = (min_overlap - 1) // _IDLE_TOKENS
    return min(target_groups, max_groups) if 2 * max_groups >= target_groups else 0


def _combination_signatures(
    tokens: np.ndarray, n_groups: int, coverage: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signatures of the shortest frequent-token prefix that reaches `coverage`, and the coverage before each."""
    if not n_groups:
        yield tokens[:coverage], np.arange(coverage)
        return
    tokens = tokens[: coverage + _IDLE_TOKENS * n_groups]
    token_class = np.searchsorted(_FREQUENCY_CLASS_STARTS, tokens, side="right")
    group_ids = token_class * n_groups + (tokens % np.uint64(n_groups)).astype(np.int64)
    group_order = np.argsort(group_ids, kind="stable")
    rank_in_group = np.empty(len(tokens), np.int64)
    rank_in_group[group_order] = positions_within_runs(np.bincount(group_ids))
    covering_idx = np.flatnonzero(rank_in_group >= token_class)[:coverage]
    positions = np.argsort(group_order)[covering_idx]
    hashes = splitmix64(tokens[group_order])
    class_rank_pairs = list(
        zip(
            token_class[covering_idx].tolist(),
            rank_in_group[covering_idx].tolist(),
            strict=True,
        )
    )
    for n_required, n_available in set(class_rank_pairs):
        prior_coverage = np.flatnonzero(
            (token_class[covering_idx] == n_required)
            & (rank_in_group[covering_idx] == n_available)
        )
        offsets = np.array(
            [
                (0, *combination)
                for combination in combinations(range(1, n_available + 1), n_required)
            ]
        )
        yield hashes[positions[prior_coverage, None, None] - offsets].sum(
            axis=2
        ).ravel(), np.repeat(prior_coverage, len(offsets))


def signatures(
    tokens: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted token set's signatures and a missing-token bound for each.

    The bound is the minimum number of tokens another set is missing if it shares no earlier signature.
    """
    size = len(tokens)
    coverage = min(
        size, size + 1 + size * threshold.numerator // -threshold.denominator
    )
    n_rare = min(coverage, int(tokens.searchsorted(_FREQUENCY_CLASS_STARTS[0])))
    if n_rare == coverage:
        return tokens[:n_rare], np.arange(n_rare)
    # A pair is grouped by the size band of its larger set, so also emit signatures for every band a match could be in.
    bands = range(size.bit_length(), math.floor(size / threshold).bit_length() + 1)
    batches = [(tokens[:n_rare], np.arange(n_rare))]
    for n_groups in {_group_count(band, threshold) for band in bands}:
        batches += [
            (keys, n_rare + prior)
            for keys, prior in _combination_signatures(
                tokens[n_rare:], n_groups, coverage - n_rare
            )
        ]
    keys, min_missing = map(np.concatenate, zip(*batches, strict=True))
    sort_order = np.argsort(min_missing, kind="stable")
    keys, first_idx = np.unique(keys[sort_order], return_index=True)
    return keys, min_missing[sort_order][first_idx]
