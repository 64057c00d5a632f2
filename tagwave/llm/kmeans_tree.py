"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a sample, then every vector is filed in a leaf. A query walks
the tree best bin first: a priority queue holds the open nodes by how well their
centre fits, and each leaf that comes up is visited. How many leaves a query visits
is calibrated: for some queries the exact neighbours are found, and visits widen
until the wanted share of them lies in visited leaves. A query whose leaves hold too
few candidates goes on until it has enough.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tagwave.llm import cover_tree, neighbours, tables

#: The tree is fitted on so many vectors at most, and visits are calibrated on so many queries.
SAMPLE = 20_000
CALIBRATION = 200
BRANCHES = 8
#: Nodes with fewer sampled vectors are leaves.
SPLIT_FROM = 160
RECALL = 0.96


def kmeans(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """The cluster of each point; starts from points spread evenly over the order given."""
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)]
    for _ in range(rounds):
        cluster = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        counts = np.bincount(cluster, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, cluster, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


@dataclass
class Tree:
    """Node 0 is the root; a node without children is a leaf."""

    centres: np.ndarray
    children: list[list[int]] = field(default_factory=list)

    @classmethod
    def fit(cls, points: np.ndarray) -> Tree:
        centres, children, waiting = [points.mean(axis=0)], [[]], [(0, points)]
        while waiting:
            node, own = waiting.pop()
            if len(own) < SPLIT_FROM:
                continue
            cluster = kmeans(own, BRANCHES)
            parts = [own[cluster == c] for c in range(BRANCHES) if (cluster == c).any()]
            if len(parts) == 1:  # equal vectors cannot be parted
                continue
            for part in parts:
                children[node].append(len(centres))
                waiting.append((len(centres), part))
                centres.append(part.mean(axis=0))
                children.append([])
        return cls(np.array(centres), children)

    def file(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point: down the tree, always to the nearest centre."""
        node, squares = np.zeros(len(points), np.int64), (self.centres**2).sum(axis=1)
        moving = np.full(len(points), bool(self.children[0]))
        while moving.any():
            for at in np.unique(node[moving]).tolist():
                rows, below = np.flatnonzero(moving & (node == at)), np.array(self.children[at])
                node[rows] = below[np.argmin(squares[below] - 2 * points[rows] @ self.centres[below].T, axis=1)]
            moving &= np.array([bool(self.children[n]) for n in node.tolist()])
        return node

    def visits(self, queries: np.ndarray, leaves: int | None = None, sizes: dict[int, int] | None = None, least: int = 0) -> list[list[int]]:
        """The leaves that each query visits, best bin first; all of them without a limit.

        A query visits ``leaves`` leaves, and more until they hold ``least`` vectors by their ``sizes``.
        """
        out, sizes = [], sizes or {}
        for fits in -(queries @ self.centres.T):
            fit, heap, seen, held = fits.tolist(), [(0.0, 0)], [], 0
            while heap and (leaves is None or len(seen) < leaves or held < least):
                _, node = heapq.heappop(heap)
                if not self.children[node]:
                    seen.append(node)
                    held += sizes.get(node, 0)
                for child in self.children[node]:
                    heapq.heappush(heap, (fit[child], child))
            out.append(seen)
        return out


def score_leaf(
    queries: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest inner products of each query; equal vectors get equal scores."""
    rows, columns, values = [], [], []
    for at in range(0, len(queries), cover_tree.ROWS):
        scores = queries[at : at + cover_tree.ROWS] @ candidates.T
        scores[query_ids[at : at + cover_tree.ROWS, None] == ids] = -np.inf
        for row, found in enumerate(scores, at):
            # Matrix products round by place, so near-ties are kept and summed again one way.
            limit = np.partition(found, -k)[-k] if found.size > k else -np.inf
            near = np.flatnonzero((found >= limit - 1e-9 * max(1.0, abs(limit))) & (found > -np.inf)) if np.isfinite(limit) else np.flatnonzero(found > -np.inf)
            exact = (candidates[near] * queries[row]).sum(axis=1)
            order = neighbours.best(exact, ids[near], k)
            rows.append(np.full(len(order), row))
            columns.append(near[order])
            values.append(exact[order])
    return tuple(map(np.concatenate, (rows, columns, values)))


def _points(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def nearest(vectors: DataFrame, vector: Column, is_query: Column, k: int, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` largest inner products of every query row of ``vectors``.

    ``is_query`` selects the queries by ``vec_id``; candidates are all other rows. Vectors
    that are NULL, zero, empty or hold NULL or non-finite components take no part, nor do
    vectors of another length than the most common one. On average the share
    ``recall`` of the exact neighbours is found. A query gets fewer than ``k`` rows only if
    there are fewer candidates. An empty table gives no rows.
    """
    rows = neighbours.usable_vectors(vectors, vector).where(F.exists("vector", lambda x: x != 0))
    rows = tables.saved(rows, "vectors")
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (length.length if length else 0))
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
    tree = Tree.fit(_points(sample) if len(sample) else np.zeros((1, 1)))
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    @arrow_udf("bigint")
    def leaf(points: pa.Array) -> pa.Array:
        return pa.array(shared.value.file(_points(points)), pa.int64())

    filed = rows.withColumn("bin", leaf("vector"))
    visits = _calibrated(filed, is_query, k, tree, recall)
    sizes = {r.bin: r.n for r in filed.groupBy("bin").agg(F.count("*").alias("n")).collect()}

    @arrow_udf("array<bigint>")
    def visited(points: pa.Array) -> pa.Array:
        return pa.array(shared.value.visits(_points(points), visits, sizes, k + 1), pa.list_(pa.int64()))

    asked = rows.where(is_query).select(F.explode_outer(visited("vector")).alias("bin"), "vec_id", "vector")
    return neighbours.search_blocks(asked, filed, k, score_leaf)


def _calibrated(filed: DataFrame, is_query: Column, k: int, tree: Tree, recall: float) -> int:
    """The fewest leaves that hold the share ``recall`` of the exact neighbours of some queries."""
    some = filed.where(is_query).orderBy(F.xxhash64("vec_id", F.lit("calibration"))).limit(CALIBRATION).drop("bin")
    asked = some.toArrow()
    if not asked.num_rows:
        return 1
    one_bin = F.lit(0).alias("bin")
    truth = neighbours.search_blocks(
        filed.sparkSession.createDataFrame(asked).select(one_bin, "vec_id", "vector"), filed.select(one_bin, "vec_id", "vector"), k, cover_tree.largest_products
    )
    pairs = truth.join(filed.select("vec_id", "bin"), "vec_id").select("query_id", "bin").toArrow()
    order = dict(zip(asked["vec_id"].to_pylist(), tree.visits(_points(asked["vector"].combine_chunks())), strict=True))
    turn = {query: {node: at for at, node in enumerate(seen, 1)} for query, seen in order.items()}
    needed = sorted(turn[query][node] for query, node in zip(pairs["query_id"].to_pylist(), pairs["bin"].to_pylist(), strict=True))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1
