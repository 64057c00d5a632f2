"""Exact search for the largest inner products with two cover trees.

One tree holds the queries of a block, the other its candidates. Every node has a
centre and a covering radius; by Cauchy and Schwarz no pair below two nodes can score
more than ``<a, b> + |a| s + |b| r + r s`` for centres ``a``, ``b`` and radii ``r``, ``s``.
A pair of nodes is dropped when this bound is below the worst k-th score of all
queries under the query node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwave.llm import neighbours

LEAF = 64
#: A node whose points need more balls of half its radius stays whole: its points have no structure to prune by.
MOST_CHILDREN = 64
#: So many queries are scored against a leaf at once.
ROWS = 256


@dataclass
class Node:
    """A centre, the radius that covers all members, and smaller balls; a leaf has none."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)

    @property
    def norm(self) -> float:
        return float(np.sqrt(self.centre @ self.centre))


def build(points: np.ndarray, members: np.ndarray | None = None) -> Node:
    """The cover tree of ``points``: centres of one node's children are more than half its radius apart."""
    members = np.arange(len(points)) if members is None else members
    centre = points[members[0]]
    distance = np.sqrt(((points[members] - centre) ** 2).sum(axis=1))
    node = Node(centre, float(distance.max()), members)
    if len(members) <= LEAF or node.radius == 0:
        return node
    groups, near = [], distance <= node.radius / 2
    while len(groups) < MOST_CHILDREN:
        groups.append(members[near])
        members = members[~near]
        if not members.size:
            node.children = [build(points, group) for group in groups]
            break
        near = ((points[members] - points[members[0]]) ** 2).sum(axis=1) <= (node.radius / 2) ** 2
    return node


def largest_products(
    queries: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and scores of each query's ``k`` largest inner products, ties to the smaller id."""
    kth = np.full(len(queries), -np.inf)
    kept = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)

    def bound(a: Node, b: Node) -> float:
        top = float(a.centre @ b.centre) + a.norm * b.radius + b.norm * a.radius + a.radius * b.radius
        return top + 1e-9 * (a.norm + a.radius) * (b.norm + b.radius)  # for rounding

    def score(a: Node, b: Node) -> None:
        for at in range(0, len(a.members), ROWS):
            rows = a.members[at : at + ROWS]
            scores = queries[rows] @ candidates[b.members].T
            scores[query_ids[rows][:, None] == ids[b.members]] = -np.inf
            for row, found in zip(rows, scores, strict=True):
                reach = np.flatnonzero((found >= kth[row]) & (found > -np.inf))
                columns = np.concatenate([kept[row][0], b.members[reach]])
                values = np.concatenate([kept[row][1], found[reach]])
                order = neighbours.best(values, ids[columns], k)
                kept[row] = columns[order], values[order]
                if len(order) == k:
                    kth[row] = values[order[-1]]

    waiting = [(build(queries), build(candidates))]
    while waiting:
        a, b = waiting.pop()
        if bound(a, b) < kth[a.members].min():
            continue
        if not a.children and not b.children:
            score(a, b)
        elif a.children and (not b.children or a.radius > b.radius):
            waiting += [(child, b) for child in a.children]
        else:  # the most promising pair is taken first
            waiting += sorted(((a, child) for child in b.children), key=lambda pair: bound(*pair))
    counts = [len(columns) for columns, _ in kept]
    return np.repeat(np.arange(len(queries)), counts), *(np.concatenate([x[i] for x in kept]) for i in (0, 1))


def nearest(vectors: DataFrame, vector: Column, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of every query row of ``vectors``.

    ``is_query`` selects the queries by ``vec_id``; candidates are all other rows. Vectors
    that are NULL, empty or hold NULL or non-finite components take no part, and
    vectors of different length never meet. Fewer candidates than ``k`` give fewer
    rows, an empty table gives none. Products are exact where they are whole numbers below 2^53.
    """
    rows = neighbours.usable_vectors(vectors, vector).withColumn("bin", F.size("vector"))
    return neighbours.search_blocks(rows.where(is_query), rows, k, largest_products)
