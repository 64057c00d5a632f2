"""Quote links between posts: counts of quoting posts and chains to their roots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave import session
from tagwave.operators.dedup import latest_per_id
from tagwave.operators.joins import join_hot


def quote_counts(raw: DataFrame) -> DataFrame:
    """``(quoted_id, quotes, present)``: distinct quoting ids per quoted id."""
    quoting = raw.where(F.col("quoted_status_id").isNotNull()).select(
        F.col("quoted_status_id").alias("quoted_id"), "id"
    )
    counts = quoting.groupBy("quoted_id").agg(F.count_distinct("id").alias("quotes"))
    ids = raw.select(F.col("id").alias("quoted_id")).distinct().withColumn("present", F.lit(True))
    return counts.join(ids, "quoted_id", "left").select(
        "quoted_id", "quotes", F.coalesce("present", F.lit(False)).alias("present")
    )


def quote_chains(raw: DataFrame, checkpoint=None) -> DataFrame:
    """``(id, root_id, depth, root_present)`` for every distinct id.

    Each id links to the quoted id of its latest delivery. Chains are followed
    by pointer doubling: every round joins each unresolved id with the state of
    the id it currently points to, so a chain of length L resolves in about
    log2(L) rounds of equi-joins on id. Resolved ids (most posts quote nothing)
    leave the join and are carried over by a union. Ids still unresolved when a round makes
    no progress sit on, or lead into, a cycle; they get NULL root and depth.

    Every round's state is cut from its lineage with ``checkpoint`` (by default
    a reliable checkpoint in the shared folder), so a lost executor does not
    recompute earlier rounds and the plan does not grow with the rounds.
    """
    links = latest_per_id(raw.select("id", "received_at", "quoted_status_id")).select(
        "id", F.col("quoted_status_id").alias("q")
    )
    cut = checkpoint or session.checkpoint
    links = cut(links)
    # Most posts quote nothing. They are their own root and stay out of the join, where they would all share the key NULL.
    alone = links.where(F.col("q").isNull()).select(
        "id",
        F.lit(None).cast("bigint").alias("ptr"),
        F.col("id").alias("root"),
        F.lit(0).cast("bigint").alias("dist"),
        F.lit(True).alias("root_present"),
    )
    # Resolved state: root known. Pending state: (id, ptr, dist) with ptr a present id.
    present = links.select(F.col("id").alias("q"), F.lit(True).alias("q_present"))
    quoting = join_hot(links.where(F.col("q").isNotNull()), present, "q").select(
        "id",
        F.when(F.col("q_present").isNotNull(), F.col("q")).alias("ptr"),
        F.when(F.col("q_present").isNull(), F.col("q")).alias("root"),
        F.lit(1).cast("bigint").alias("dist"),
        F.coalesce("q_present", F.lit(False)).alias("root_present"),
    )
    state = alone.unionByName(quoting)
    state = cut(state)
    pending = state.where(F.col("ptr").isNotNull()).count()
    while pending:
        # Only unresolved ids move; resolved ones are carried over unchanged.
        moving = state.where(F.col("ptr").isNotNull()).alias("s")
        resolved = state.where(F.col("ptr").isNull())
        t = state.select(
            F.col("id").alias("t_id"),
            F.col("ptr").alias("t_ptr"),
            F.col("root").alias("t_root"),
            F.col("dist").alias("t_dist"),
            F.col("root_present").alias("t_present"),
        )
        stepped = moving.join(t, F.col("s.ptr") == F.col("t_id"), "inner").select(
            F.col("s.id").alias("id"),
            F.col("t_ptr").alias("ptr"),
            F.col("t_root").alias("root"),
            (F.col("s.dist") + F.col("t_dist")).alias("dist"),
            F.col("t_present").alias("root_present"),
        )
        state = cut(resolved.unionByName(stepped))
        now = state.where(F.col("ptr").isNotNull()).count()
        if now == pending:
            break
        pending = now
    cyclic = F.col("ptr").isNotNull()
    return state.select(
        "id",
        F.when(cyclic, F.lit(None).cast("bigint")).otherwise(F.col("root")).alias("root_id"),
        F.when(cyclic, F.lit(None).cast("int")).otherwise(F.col("dist")).cast("int").alias("depth"),
        F.when(cyclic, F.lit(False)).otherwise(F.col("root_present")).alias("root_present"),
    )
