"""Random sampling for data mixing. Each draw is a pure function of the seed, so any task can reproduce it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shopwarden.llm.batches import splitmix64

_FAN_OUT = 256
_FEISTEL_ROUNDS = 4


def sample_capped_multinomial(
    rng: np.random.Generator, n_slots: int, remaining: np.ndarray
) -> np.ndarray:
    """Sample per-source counts for `n_slots` slots, weighted and capped by `remaining`. Any excess is resampled."""
    counts = np.zeros_like(remaining)
    while n_unassigned := n_slots - counts.sum():
        available = remaining - counts
        counts += np.minimum(
            rng.multinomial(n_unassigned, available / available.sum()), available
        )
    return counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of [0, size) without materializing the permutation.

    Uses a Feistel network over the next power of four, with cycle walking until the value is in range.
    """
    half_bits = ((np.frexp(sizes.astype(np.float64))[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(right ^ splitmix64(key + np.uint64(round_index))) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending].astype(np.uint64)]
    return values.astype(np.int64)


@dataclass(frozen=True)
class MixPlan:
    """An assignment of source blocks to shard slots, given each source's size and quota in words."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_size: int
    shard_size: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_size)

    @property
    def slots(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self.blocks + -(-remainder // self.block_size)

    @property
    def n_shards(self) -> int:
        return -(-int(self.slots.sum()) // self.shard_size)

    def shard_counts(
        self, shards: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard's index, the per-source slot counts in earlier shards, and those in the shard itself.

        Slots are allocated recursively over a tree of shard ranges, so a task replays only the draws at the
        ancestors of its own shards.
        """

        def allocate_slots(
            shard_range: range, offsets: np.ndarray, remaining: np.ndarray
        ) -> Iterator:
            if len(shard_range) == 1:
                yield shard_range.start, offsets, remaining
                return
            rng = np.random.default_rng(
                [self.seed, shard_range.start, shard_range.stop]
            )
            step = -(-len(shard_range) // _FAN_OUT)
            for start in range(
                shard_range.start, min(shard_range.stop, shards.stop), step
            ):
                child = range(start, min(start + step, shard_range.stop))
                counts = sample_capped_multinomial(
                    rng, min(len(child) * self.shard_size, remaining.sum()), remaining
                )
                if child.stop > shards.start:
                    yield from allocate_slots(child, offsets, counts)
                offsets = offsets + counts
                remaining = remaining - counts

        return allocate_slots(
            range(self.n_shards), np.zeros_like(self.sizes), self.slots
        )

    def fill(
        self, shard: int, offsets: np.ndarray, counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the source, epoch, block and maximum word count for each slot in a shard.

        A source's full blocks are reshuffled every epoch, and its partial block always comes last.
        The source's final slot is truncated to meet the quota exactly.
        """
        source = np.repeat(np.arange(len(counts)), counts)
        index_in_source = (
            np.arange(len(source)) + (offsets + counts - np.cumsum(counts))[source]
        )
        epoch, position = np.divmod(index_in_source, self.blocks[source])
        n_full_blocks = (self.sizes // self.block_size)[source]
        keys = splitmix64(
            splitmix64(source.astype(np.uint64) ^ np.uint64(self.seed << 32))
            + epoch.astype(np.uint64)
        )
        block = position.copy()
        is_full_block = position < n_full_blocks
        block[is_full_block] = permute(
            position[is_full_block], n_full_blocks[is_full_block], keys[is_full_block]
        )
        word_offset = epoch * self.sizes[source] + position * self.block_size
        return {
            "shard": np.full(len(source), shard),
            "slot": np.random.default_rng([self.seed, shard]).permutation(len(source)),
            "source_no": source,
            "epoch": epoch,
            "block": block,
            "words": np.minimum(self.block_size, self.quotas[source] - word_offset),
        }
