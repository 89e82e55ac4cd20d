"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"
_MATCH_MARKER = "_partner"


def skew_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in `left` across tasks.

    Spark only splits a skewed partition if both inputs come directly from a shuffle and no downstream operator
    relies on the join's partitioning. An aggregation on the join key, before or after the join, silently disables
    this. Adding the key's hash to the join keys forces dedicated shuffles without changing the result.
    The right side is still broadcast if Spark measures it as small enough.
    """
    key_hash = F.xxhash64(*join_keys)
    joined = left.withColumn(_KEY_HASH, key_hash).join(
        right.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *join_keys], how
    )
    return joined.drop(_KEY_HASH)


def skew_left_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join two DataFrames when the right side may be skewed.

    Spark never splits the right side of a left join, but it can split either side of an inner join. The join is
    therefore rewritten as an inner join in which unmatched left rows match a single all-null placeholder row.
    """
    non_null_right = right.dropna(subset=list(join_keys))
    right_keys = (
        non_null_right.select(*join_keys).distinct().withColumn("_known", F.lit(True))
    )
    # Structs of nulls compare equal to each other, unlike bare nulls.
    match_key = F.struct(
        *[F.when(F.col("_known"), F.col(name)).alias(name) for name in join_keys]
    )
    keyed_left = (
        skew_join(left, right_keys, join_keys)
        .withColumn(_MATCH_MARKER, match_key)
        .drop("_known")
    )
    placeholder_row = left.sparkSession.range(1, numPartitions=1).select()
    keyed_right = (
        non_null_right.unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn(_MATCH_MARKER, F.struct(*join_keys))
        .drop(*join_keys)
    )
    return skew_join(keyed_left, keyed_right, [_MATCH_MARKER], "inner").drop(
        _MATCH_MARKER
    )
