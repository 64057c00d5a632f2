"""The prefix trie of conversations: what they share from their first turn on.

Training on conversations that begin alike repeats the shared turns. The trie has one
node for each distinct beginning and says how many conversations have it and how many
tokens are saved if it is read once.

Conversations are dealt to shards by the order of their turn ids, so those that begin
alike are neighbours. Within a shard the ids form padded matrices, one row for each
conversation, that numpy sorts. Going from turn to turn, a mask marks every row that
differs from the one before in any turn so far; there a node starts, and sums over the
rows from start to start describe all nodes of that depth. Each shard also sees the
last row before it and the first row after it. All its sums stay additive that way, and
only nodes that reach across a border are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave.llm import tables
from tagwave.operators.joins import join_hot

ID_BYTES = 16
#: Turns in a shard, and columns of one padded matrix.
SHARD_TURNS = 1 << 19
MATRIX_TURNS = 16

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = f"key binary, parent_key binary, depth bigint, conv_id bigint, parent_conv_id bigint, {', '.join(f'{s} bigint' for s in SUMS)}, ends string, shard bigint"


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as an array of ``turn, role, id, words``.

    ``id`` stands for role and text, of which NULL and empty are the same, and ``words``
    counts what stands between ASCII white space. Turns ascend by number, NULL first,
    then by role and id; repeated rows are turns of their own. Turns without a
    ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn"),
        role.alias("role"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("bigint").alias("words"),
    )
    known = conversations.where(F.col("conv_id").isNotNull())
    return known.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def turn_order(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, convs: np.ndarray, width: int = MATRIX_TURNS) -> np.ndarray:
    """The order of rows by their ids from the first turn on, a beginning before what continues it, then by ``convs``.

    Row ``r`` has ``lengths[r]`` ids from ``starts[r]``. Matrices of ``width`` turns are
    sorted from the last columns to the first, with only the rows that reach them, so one
    very long conversation does not widen all others.
    """
    order = np.argsort(convs, kind="stable")
    for first in range((lengths.max(initial=0) - 1) // width * width, -1, -width):
        reaching = lengths[order] > first
        rows, columns = order[reaching], first + np.arange(width)
        inside = columns < lengths[rows, None]
        matrix = np.where(inside[..., None], ids[np.where(inside, starts[rows, None] + columns, 0)], 0)
        order = np.concatenate([order[~reaching], rows[np.lexsort(matrix.reshape(len(rows), -1).T[::-1])]])
    return order


def _node_starts(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 0: the sorted rows that reach it, and which of them start a node."""
    rows, changed = np.arange(len(lengths)), np.arange(len(lengths)) == 0
    levels = [(rows, changed)]
    for depth in range(1, lengths.max(initial=0) + 1):
        reaching = lengths[rows] >= depth
        column = np.where(reaching[:, None], ids[np.where(reaching, starts[rows] + depth - 1, 0)], 0)
        changed = changed | np.append(True, (column[1:] != column[:-1]).any(axis=1))[: len(rows)]
        rows, changed = rows[reaching], changed[reaching]
        levels.append((rows, changed))
    return levels


def _shard_nodes(shard: pa.Table, borders: pa.Table) -> pa.Table:
    """The nodes of one shard; those that reach into another one get a key, and their sums are partial."""
    before, after = (borders[c][0].as_py() for c in ("before", "after"))
    paths = [*([] if before is None else [before]), *shard["path"].to_pylist(), *([] if after is None else [after])]
    bound = np.iinfo(np.int64)
    convs = np.array([*([] if before is None else [bound.min]), *shard["conv_id"].to_pylist(), *([] if after is None else [bound.max])], np.int64)
    ids = np.frombuffer(b"".join(paths), ">u8").astype(np.uint64).reshape(-1, 2)
    lengths = np.array([len(p) // ID_BYTES for p in paths], np.int64)
    starts = np.cumsum(lengths) - lengths
    words = np.zeros(len(ids), np.int64)
    first_own = 0 if before is None else lengths[0]
    flat = pa.concat_arrays([pa.array([], pa.int64()), *(c.flatten() for c in shard["words"].chunks)]).to_numpy()
    words[first_own : first_own + len(flat)] = flat

    order = turn_order(ids, starts, lengths, convs)
    starts, lengths, convs = starts[order], lengths[order], convs[order]
    levels = _node_starts(ids, starts, lengths)
    shared = np.full(len(order), -1)  # the depth down to which a row equals the one before
    for rows, changed in levels:
        shared[rows[~changed]] += 1
    ends_leaf = np.append(shared[1:], -1) < lengths
    own = np.ones(len(order), bool)
    own[:1], own[-1:] = before is None, after is None

    saved, child = np.zeros(len(order), np.int64), np.zeros(len(order), bool)
    found = []
    for depth, (rows, changed) in reversed(list(enumerate(levels))):
        if depth:
            again = rows[~changed]
            saved[again] += words[starts[again] + depth - 1]
        mine = own[rows]
        into_next = after is not None and lengths[-1] >= depth and not changed[-1]
        new_child = rows[changed]
        rows, changed = rows[mine], changed[mine]
        if len(rows):
            nodes = np.flatnonzero(np.append(True, changed[1:]))
            partial = np.zeros(len(nodes), bool)
            partial[0], partial[-1] = not changed[0] or (len(nodes) == 1 and into_next), into_next or (len(nodes) == 1 and not changed[0])
            sums = [np.add.reduceat(c[rows].astype(np.int64), nodes) for c in (own, child, ends_leaf, saved)]
            members, here = np.minimum.reduceat(convs[rows], nodes), np.add.reduceat((lengths[rows] == depth).astype(np.int64), nodes)
            listed = [",".join(map(str, convs[rows[a : a + n]].tolist())) if n else "" for a, n in zip(nodes.tolist(), here.tolist(), strict=True)]
            keys = [hashlib.md5(paths[order[r]][: depth * ID_BYTES]).digest() if p else None for r, p in zip(rows[nodes].tolist(), partial.tolist(), strict=True)]
            found.append((depth, rows[nodes], keys, members, sums, listed))
        child = np.zeros(len(order), bool)
        child[new_child] = True

    tables_found, above = [], None
    for depth, firsts, keys, members, sums, listed in reversed(found):
        if above is None:
            parents, parent_keys = pa.nulls(len(firsts), pa.int64()), pa.nulls(len(firsts), pa.binary())
        else:
            at = pa.array(np.searchsorted(above[0], firsts, side="right") - 1)
            parent_keys = pa.array(above[1], pa.binary()).take(at)
            parents = pc.if_else(pc.is_null(parent_keys), pa.array(above[2]).take(at), None)
        ends = [ids if key else hashlib.sha256(ids.encode()).hexdigest() for ids, key in zip(listed, keys, strict=True)]
        same = lambda value, n=len(firsts): pa.array(np.full(n, value))
        columns = [pa.array(keys, pa.binary()), parent_keys, same(depth), pa.array(members), parents, *map(pa.array, sums), pa.array(ends, pa.string()), same(shard["shard"][0].as_py())]
        tables_found.append(pa.table(columns, ["key", "parent_key", "depth", "conv_id", "parent_conv_id", *SUMS, "ends", "shard"]))
        above = firsts, keys, members
    return pa.concat_tables(tables_found)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, ends_sha256`` from sorted parts of lists of ids; a list of any length passes through piece by piece."""
    key, state = None, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])
    for batch in batches:
        for row_key, ids in zip(batch["key"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if row_key == key:
                state.update(b"," + ids.encode())
            else:
                if state:
                    yield done()
                key, state = row_key, hashlib.sha256(ids.encode())
    if state:
        yield done()


def prefix_trie(convs: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``convs`` (``conv_id, turns``, see ``turn_lists``).

    ``conv_id`` is the node's smallest member and ``depth`` its number of turns; both
    together name it. ``parent_conv_id`` is NULL for the root. ``n_convs`` counts the
    members, ``n_children`` and ``n_leaves`` the nodes right below and the childless ones
    at or below it. ``saved_tokens`` adds up, at or below it, the words of every turn that a
    further member repeats. ``ends_sha256`` hashes the ids of the members that end here,
    ascending and comma-joined. A conversation without turns belongs to the root, and
    repeated ``conv_id`` rows are members of their own. No conversations, no nodes.
    """
    rows = tables.saved(
        convs.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.words").alias("words")), "conversation-paths"
    )
    size = rows.agg(F.coalesce(F.sum(F.size("words") + 1), F.lit(0))).first()[0]
    dealt = rows.repartitionByRange(1 + size // SHARD_TURNS, "path", "conv_id").withColumn("shard", F.spark_partition_id().cast("bigint"))
    dealt = tables.saved(dealt, "conversation-shards")
    # One row for each shard of half a million turns.
    in_order = Window.orderBy("shard")
    borders = dealt.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    borders = borders.select("shard", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    nodes = tables.saved(dealt.groupBy("shard").cogroup(borders.groupBy("shard")).applyInArrow(_shard_nodes, NODES), "trie-nodes")

    across, whole = nodes.where("key IS NOT NULL"), nodes.where("key IS NULL").withColumnRenamed("ends", "ends_sha256")
    merged = across.groupBy("key").agg(*(F.min(c).alias(c) for c in ("parent_key", "depth", "conv_id")), *(F.sum(c).alias(c) for c in SUMS))
    lists = across.where("ends != ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    hashes = lists.mapInArrow(_hash_lists, "key binary, ends_sha256 string")
    merged = tables.saved(merged.join(hashes, "key", "left").fillna({"ends_sha256": hashlib.sha256(b"").hexdigest()}), "trie-border-nodes")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    below = whole.where("parent_key IS NOT NULL").drop("parent_conv_id").unionByName(merged.withColumn("shard", F.lit(0)))
    return whole.where("parent_key IS NULL").select(columns).union(join_hot(below, parents, "parent_key").select(columns))
