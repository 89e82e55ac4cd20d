"""A blocked Bloom filter stored as a DataFrame (Putze, Sanders and Singler, 2007).

Each key hashes to one 512-bit block and sets one bit in each of the block's eight words. Building is an aggregation
by block and probing is a single lookup, so both run as native Spark SQL.

When probes far outnumber keys, the lookup dominates the cost. `PagedBloomFilter` trades accuracy for faster lookups.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.llm.frames import staged

WORD_COLUMNS = [f"word_{index}" for index in range(8)]
BLOCK_BYTES = 8 * len(WORD_COLUMNS)

_WORDS_PER_PAGE = 4096
_BITS_PER_KEY = 5


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_index(key: str, word_index: int) -> Column:
    return (
        F.shiftright(F.xxhash64(F.lit(1), key), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        bits_per_key: int,
        max_bytes: int,
        *,
        few_repeats: bool = False,
    ) -> BlockedBloomFilter:
        """Build a filter of at most `max_bytes`. Excess keys add false positives, but never false negatives.

        Set `few_repeats` when there are no hot keys, to shuffle the keys instead of each task's sparse partial blocks.
        """
        required_blocks = math.ceil(df.count() * bits_per_key / 8 / BLOCK_BYTES)
        n_blocks = max(1, min(required_blocks, max_bytes // BLOCK_BYTES))
        one = F.lit(1).cast("long")
        word_aggs = [
            F.bit_or(F.call_function("shiftleft", one, _bit_index(key, n))).alias(name)
            for n, name in enumerate(WORD_COLUMNS)
        ]
        df = df.repartition(_block_index(key, n_blocks)) if few_repeats else df
        return cls(
            staged(
                df.groupBy(_block_index(key, n_blocks).alias("block")).agg(*word_aggs)
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, key: str, into: str) -> DataFrame:
        """Add a boolean column `into` for keys that may be in the filter. Broadcasting avoids shuffling `df`."""
        all_bits_set = reduce(
            and_,
            [
                F.getbit(name, _bit_index(key, n)) == 1
                for n, name in enumerate(WORD_COLUMNS)
            ],
        )
        joined_df = df.withColumn("block", _block_index(key, self.n_blocks)).join(
            F.broadcast(self.blocks), "block", "left"
        )
        return joined_df.withColumn(into, F.coalesce(all_bits_set, F.lit(False))).drop(
            "block", *WORD_COLUMNS
        )


def _with_word_and_mask(df: DataFrame, key: str, n_words: int) -> DataFrame:
    """Add a `word` index from the upper half of each key's hash and a bit `mask` from the lower half."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key_hash, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    columns = {
        "word": F.shiftright(F.shiftrightunsigned("key_hash", 32) * n_words, 32).cast(
            "int"
        ),
        "mask": F.expr(mask_sql),
    }
    return (
        df.withColumn("key_hash", F.xxhash64(key)).withColumns(columns).drop("key_hash")
    )


@dataclass(frozen=True)
class PagedBloomFilter:
    """A Bloom filter with single-word blocks. Each row of `pages` holds the `words` starting at `first_word`.

    A lookup in a large broadcast table causes several CPU cache misses. There are few enough pages to stay in cache,
    so a probe fetches only its own word and tests it with a single mask.
    """

    pages: DataFrame
    n_words: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, bits_per_key: int, max_bytes: int
    ) -> PagedBloomFilter:
        """Build a filter of at most `max_bytes`, assuming no hot keys. It never gives false negatives."""
        n_words = max(1, min(math.ceil(df.count() * bits_per_key / 64), max_bytes // 8))
        zero_masks_df = df.sparkSession.range(n_words).select(
            F.col("id").cast("int"), F.lit(0)
        )
        masks_df = (
            _with_word_and_mask(df, key, n_words)
            .select("word", "mask")
            .union(zero_masks_df)
        )
        masks_df = masks_df.withColumn(
            "first_word", F.col("word").bitwiseAND(-_WORDS_PER_PAGE)
        ).repartition("first_word")
        words_df = masks_df.groupBy("first_word", "word").agg(
            F.bit_or("mask").alias("bits")
        )
        sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        return cls(
            staged(words_df.groupBy("first_word").agg(sorted_words.alias("words"))),
            n_words,
        )

    def passing(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter. Broadcasting avoids shuffling `df`."""
        all_bits_set = F.expr(
            f"first_word = (word & -{_WORDS_PER_PAGE}) AND (words[word - first_word] & mask) = mask"
        )
        hashed_df = _with_word_and_mask(df, key, self.n_words)
        return hashed_df.join(F.broadcast(self.pages), all_bits_set, "left_semi").drop(
            "word", "mask"
        )
