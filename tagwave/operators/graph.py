"""Connected components, and clusters of hashtags that appear together in a post.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): every
round is a grouped minimum and an equi-join, and the edge set converges to one
star per component centred on its smallest node.

For the clusters, each post links its distinct tags as a star around its smallest
tag, which keeps the graph connected exactly as the full pairwise graph would
while emitting one edge per tag instead of one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave import session
from tagwave.operators.joins import join_hot


def tag_edges(posts: DataFrame) -> DataFrame:
    """Undirected edges ``(u, v)``, ``u < v``: each tag of a post linked to the post's smallest tag."""
    tags = posts.select(F.array_sort(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull()))).alias("tags")).where(
        F.size("tags") > 1
    )
    star = tags.select(F.get("tags", 0).alias("u"), F.explode(F.slice("tags", 2, 1 << 30)).alias("v"))
    return star.distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = join_hot(d.where(F.col("v") > F.col("u")), m, "u", "inner").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    leaves = join_hot(d, m, "u", "inner").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    out = leaves.unionByName(centre)
    return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).where(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Order-free summary of an edge set: its size and the sum of 64-bit edge hashes.

    One aggregate without a shuffle. Equal sets give equal fingerprints, so the
    exact comparison (two anti-joins) runs only when the fingerprints agree.
    """
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return (row[0], row[1])


def connect(edges: DataFrame, checkpoint=None) -> DataFrame:
    """``(node, component)`` for undirected edges ``(u, v)`` with ``u < v``.

    ``component`` is the smallest node that a node is connected to. Nodes that are
    the smallest of their component, or have no edge, are not listed. Rounds go
    on until nothing changes. Each round's edges are cut from their lineage with
    ``checkpoint`` (by default a reliable checkpoint in the shared folder);
    without it the plan of round ``r`` would nest all earlier rounds.
    """
    cut = checkpoint or session.checkpoint
    edges = cut(edges)
    mark, settled = _fingerprint(edges), False
    while not settled:
        nxt = cut(_small_star(_large_star(edges)))
        nxt_mark = _fingerprint(nxt)
        settled = nxt_mark == mark and nxt.exceptAll(edges).isEmpty() and edges.exceptAll(nxt).isEmpty()
        edges, mark = nxt, nxt_mark
    # Settled: every edge joins a node to the smallest node of its component.
    return edges.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("component"))


def components(posts: DataFrame, checkpoint=None) -> DataFrame:
    """``(hashtag, component, component_size)``; ``component`` is the smallest tag of the cluster."""
    nodes = posts.select(F.explode("hashtags").alias("hashtag")).where(F.col("hashtag").isNotNull()).distinct()
    centre = connect(tag_edges(posts), checkpoint).withColumnRenamed("node", "hashtag")
    labelled = nodes.join(centre, "hashtag", "left").select(
        "hashtag", F.coalesce("component", "hashtag").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return join_hot(labelled, sizes, "component", "inner").select("hashtag", "component", "component_size")
