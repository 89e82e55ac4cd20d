"""Incrementally updatable document fingerprints, based on a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a high-dimensional vector, and the fingerprint is the sum of those vectors modulo a
power of two (Bellare and Micciancio, 1997). It is therefore independent of paragraph order, and a stored
fingerprint can be updated after an edit without reading the rest of the text.

Vector entries are small and zero-centered, so a fingerprint is also a random projection of the paragraph counts
and can be used to estimate the similarity of two texts. Accidental collisions are negligible, but the hash is
not resistant to deliberately crafted collisions.

A paragraph is a non-empty run of text between line feeds. The module uses only built-in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column
from shopwarden.llm.frames import string_or_empty, evaluate_once

LANES = 128
LANE_BITS = 24
ENTRY_BITS = 8

_MODULUS = 1 << LANE_BITS
_HEX_DIGITS = LANE_BITS // 4


def _lane_indices() -> Column:
    return F.sequence(F.lit(0), F.lit(LANES - 1))


def _centered_mod(value: Column) -> Column:
    """Reduce `value` modulo 2^`LANE_BITS` to the signed residue closest to zero."""
    return ((value + _MODULUS // 2).bitwiseAND(_MODULUS - 1) - _MODULUS // 2).cast(
        "int"
    )


def fingerprint(text: ColumnLike) -> Column:
    """Return the fingerprint as an array of `LANES` integers, all zero if the text is null or has no paragraphs."""

    def add_vector(acc: Column, digest: Column) -> Column:
        # Force each entry to be odd so that the distribution is centered on zero.
        return F.transform(
            acc, lambda value, lane: value + hash_lane(digest, lane).bitwiseOR(1)
        )

    def hash_lane(digest: Column, lane: Column) -> Column:
        return F.shiftright(F.xxhash64(lane, digest), 64 - ENTRY_BITS)

    paragraphs = F.array_remove(F.split(string_or_empty(text), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))
    return F.transform(
        F.aggregate(digests, F.array_repeat(F.lit(0).cast("long"), LANES), add_vector),
        _centered_mod,
    )


def add_paragraphs(stored_fingerprint: ColumnLike, paragraphs: ColumnLike) -> Column:
    """Update a stored fingerprint to reflect paragraphs added to its document."""
    return F.zip_with(
        stored_fingerprint,
        fingerprint(paragraphs),
        lambda current, delta: _centered_mod(current + delta),
    )


def delete(stored_fingerprint: ColumnLike, paragraphs: ColumnLike) -> Column:
    """Update a stored fingerprint to reflect paragraphs removed from its document."""
    return F.zip_with(
        stored_fingerprint,
        fingerprint(paragraphs),
        lambda current, delta: _centered_mod(current - delta),
    )


def estimate_similarity(left: ColumnLike, right: ColumnLike) -> Column:
    """Estimate the Dice coefficient (0 to 1) of two texts' paragraphs from their fingerprints.

    The result is 1 only for equal fingerprints. The standard error is at most 1 / sqrt(`LANES`).
    """

    def array_sum(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def dice_coefficient(pair: Column) -> Column:
        numerator = array_sum(F.zip_with(pair[0], pair[1], lambda a, b: 2 * a * b))
        denominator = array_sum(
            F.zip_with(pair[0], pair[1], lambda a, b: a * a + b * b)
        )
        return F.when(pair[0] == pair[1], 1.0).otherwise(
            F.greatest(numerator / denominator, F.lit(0.0))
        )

    return evaluate_once(
        F.array(left, right).cast("array<array<long>>"), dice_coefficient
    )


def to_hex(lanes: ColumnLike) -> Column:
    hex_lanes = F.transform(
        lanes,
        lambda lane: F.lpad(F.hex(lane.bitwiseAND(_MODULUS - 1)), _HEX_DIGITS, "0"),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def from_hex(hex_string: ColumnLike) -> Column:
    def parse_lane(index: Column) -> Column:
        return _centered_mod(
            F.conv(
                column(hex_string).substr(index * _HEX_DIGITS + 1, F.lit(_HEX_DIGITS)),
                16,
                10,
            ).cast("int")
        )

    return F.transform(_lane_indices(), parse_lane)


def fingerprint_documents(
    docs: DataFrame, *, text: str = "text", into: str = "fingerprint"
) -> DataFrame:
    """Add a column with the fingerprint of each row's full text, regardless of length. Requires no shuffle.

    Null and empty texts get the zero fingerprint, and duplicate rows get equal fingerprints. Other columns pass
    through unchanged, except that an existing output column is replaced. Empty input produces empty output.
    """
    return docs.withColumn(into, fingerprint(text))


def combine_fingerprints(fingerprints: DataFrame, *keys: str) -> DataFrame:
    """Aggregate one `fingerprint` per group, independent of how its paragraphs are split across documents.

    Two copies of a source give the same result after any reordering or resharding. Null is a valid grouping key.
    """
    lanes_df = fingerprints.select(
        F.struct(*keys).alias("group"),
        F.posexplode("fingerprint").alias("lane", "value"),
    )
    sums_df = lanes_df.groupBy("group", "lane").agg(
        _centered_mod(F.sum("value")).alias("value")
    )
    ordered_values = F.sort_array(F.collect_list(F.struct("lane", "value")))["value"]
    return (
        sums_df.groupBy("group")
        .agg(ordered_values.alias("fingerprint"))
        .select("group.*", "fingerprint")
    )
