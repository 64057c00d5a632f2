"""Deterministic train/test assignment by a hash of the post id.

``h`` is Spark's ``hash`` of the id as a long: 32-bit Murmur3 (x86) with seed
42. The fold of a row is ``|h mod 10|``; the one value whose absolute value
overflows, ``h = -2^31``, is put in fold 8 (its remainder is -8); for the 70/30 split
it trains all the same, since ``abs`` of it stays negative. Rows sharing an
id always fall in the same fold. The split is not stratified.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 10
TRAIN_FOLDS = 7


def id_hash(id_col: str | Column = "id") -> Column:
    """Spark's ``hash`` of the id as a long: 32-bit Murmur3 (x86), seed 42."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.hash(c.cast("bigint"))


def fold(id_col: str | Column = "id") -> Column:
    """Bucket 0..9 of an id; the sign of the remainder is dropped, so no overflow."""
    return F.abs(id_hash(id_col) % F.lit(FOLDS)).cast("int")


def is_train(id_col: str | Column = "id", train_folds: int = TRAIN_FOLDS) -> Column:
    """True for the roughly 70% of ids in folds below ``train_folds``, and for ``h = -2^31``."""
    h = id_hash(id_col)
    return (F.abs(h % F.lit(FOLDS)) < F.lit(train_folds)) | (h == F.lit(-(2**31)))
