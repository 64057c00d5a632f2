"""Vector search in blocks: what the exact and the approximate search share.

Queries and candidates carry a bin; only rows of one bin meet. Each bin is dealt
into blocks of bounded size, and every block of queries meets every block of
candidates in a task of its own, so neither side is ever whole in one place.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES = 16_384
QUERIES = 4_096

#: Finds the best candidates of each query: (queries, candidates, own place or -1, k) -> (query, candidate, score) arrays.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(rows: DataFrame, vector: Column, vec_id: str = "vec_id") -> DataFrame:
    """``vec_id`` and ``vector`` as doubles, for vectors whose components are all present and finite.

    Rows without an id are left out. Rows that repeat an id count once, with the smallest vector.
    """
    doubles = vector.cast("array<double>")
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), doubles.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, best first, ties to the smaller id."""
    if scores.size > k:
        open_places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        open_places = np.arange(scores.size)
    return open_places[np.lexsort((ids[open_places], -scores[open_places]))][:k]


def search_blocks(queries: DataFrame, candidates: DataFrame, k: int, search: Search) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best candidates among those that share a bin with it.

    ``queries`` has ``bin, vec_id, vector``, one row for each bin that a query visits;
    ``candidates`` has the same columns, one row each. A query never meets its own id.
    """
    sizes = (
        candidates.groupBy("bin").agg(F.count("*").alias("n"), F.lit(0).cast("long").alias("q"))
        .unionByName(queries.groupBy("bin").agg(F.lit(0).cast("long").alias("n"), F.count("*").alias("q")))
        .groupBy("bin")
        .agg(F.ceil(F.sum("n") / CANDIDATES).alias("parts"), F.ceil(F.sum("q") / QUERIES).alias("query_parts"))
        .where("parts > 0 and query_parts > 0")
    )
    places = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    own = lambda parts: F.pmod(F.xxhash64("vec_id"), F.col(parts))
    # Both sides may come from one table; new names for their columns keep them apart.
    row = [F.col(c).alias(c) for c in ("bin", "vec_id", "vector")]
    left = queries.join(sizes, "bin").select(*row, own("query_parts").alias("query_part"), places("parts").alias("part"))
    right = candidates.join(sizes, "bin").select(*row, places("query_parts").alias("query_part"), own("parts").alias("part"))

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return FOUND.empty_table()
        asking, holding = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        rows, columns, scores = search(_matrix(asked), _matrix(held), asking, holding, k)
        return pa.table([asking[rows], holding[columns], scores], schema=FOUND)

    keys = ("bin", "query_part", "part")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
