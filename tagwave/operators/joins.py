"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot(rows: DataFrame, lookup: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Joins ``rows`` with a ``lookup`` of one row per ``key``, whatever share of ``rows`` one key has.

    Adaptive execution splits a hot key's partition only if both sides were
    shuffled for the join. A lookup that comes from an aggregate on ``key`` is
    already partitioned by it and would get no such shuffle. Joining on the key
    and its hash gives it one; the lookup is the small side, so this costs little.
    """
    hashed = "hash of the join key"
    left = rows.withColumn(hashed, F.xxhash64(key))
    right = lookup.withColumn(hashed, F.xxhash64(key))
    return left.join(right, [key, hashed], how).drop(hashed)
