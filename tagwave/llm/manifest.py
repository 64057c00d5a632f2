"""A Merkle manifest of a dataset, with a proof for every row.

The rows of each group (say, a language) are the leaves of a binary tree in key
order, and the roots of the groups are the leaves of one more. Whoever holds the top
digest can check any row by the siblings on its way up, without the other rows.

Nodes are numbered as in a heap: the root is 1, and node ``i`` has parent ``i >> 1``.
Each node first knows its sibling only, the way to its parent. Joining the nodes with
themselves doubles the way that they know, to the ancestor 2, 4, 8 ... levels up, and
the siblings are strung together. A leaf takes those ways that add up to its depth, so
a tree of a billion leaves needs five joins.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tagwave.llm import tables
from tagwave.operators.joins import join_hot
from tagwave.operators.ordering import global_position

#: Levels that one task climbs at a time; it holds up to ``2 ** LEVELS`` digests.
LEVELS = 12
#: A step of a proof: where the sibling stands (none, left or right of the node), then its digest.
NONE, LEFT, RIGHT = b"-", b"L", b"R"
STEP_BYTES = 33

CLIMBED = "id bigint, step binary, digest binary, height int"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and the value; ``-`` for NULL."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def parent_digest(*children: bytes) -> bytes:
    return hashlib.sha256("".join([c.hex() for c in children]).encode()).digest()


def fold(digest: bytes, proof: bytes) -> bytes:
    """The top digest that follows from a leaf and its proof."""
    for at in range(0, len(proof), STEP_BYTES):
        side, sibling = proof[at : at + 1], proof[at + 1 : at + STEP_BYTES]
        digest = parent_digest(*{NONE: [digest], LEFT: [sibling, digest], RIGHT: [digest, sibling]}[side])
    return digest


def folded(digest: str | Column, proof: str | Column) -> Column:
    """``fold`` for columns; NULL where either is."""

    @arrow_udf("binary")
    def fold_all(digests: pa.Array, proofs: pa.Array) -> pa.Array:
        pairs = zip(digests.to_pylist(), proofs.to_pylist(), strict=True)
        return pa.array([None if d is None or p is None else fold(d, p) for d, p in pairs], pa.binary())

    return fold_all(*(F.col(c) if isinstance(c, str) else c for c in (digest, proof)))


def siblings(proof: str | Column) -> Column:
    """The siblings of a proof as one string of hexadecimal digests, from the leaf's to the top's."""

    @arrow_udf("string")
    def listed(proofs: pa.Array) -> pa.Array:
        steps = lambda proof: [proof[at : at + STEP_BYTES] for at in range(0, len(proof), STEP_BYTES)]
        return pa.array([None if p is None else "".join([s[1:].hex() for s in steps(p) if s[:1] != NONE]) for p in proofs.to_pylist()], pa.string())

    return listed(F.col(proof) if isinstance(proof, str) else proof)


def _levels(leaves: Column) -> Column:
    """The height of a binary tree with so many leaves."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _climb_block(nodes: pa.Table, most: int) -> pa.Table:
    """The steps of all nodes below one ancestor, at most ``most`` levels up, and that ancestor's digest."""
    ids, height = nodes["id"].to_numpy(), nodes["height"][0].as_py()
    order = np.argsort(ids)
    first, digests = int(ids[order[0]]), nodes["digest"].take(pa.array(order)).to_pylist()
    rows = []
    for _ in range(min(most, height)):
        pairs = [digests[i : i + 2] for i in range(0, len(digests), 2)]
        for i, pair in enumerate(pairs):
            steps = [RIGHT + pair[1], LEFT + pair[0]] if len(pair) == 2 else [NONE.ljust(STEP_BYTES, b"\0")]
            rows += [(first + 2 * i + k, step, None, None) for k, step in enumerate(steps)]
        first, digests = first >> 1, [parent_digest(*pair) for pair in pairs]
    rows.append((first, None, digests[0], height - min(most, height)))
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int32())
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], ["id", "step", "digest", "height"])


def _climb(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Hashes ``nodes`` (``id, digest, height``) up to where their height is 0: the steps taken, and the tops."""
    steps, tops, most = [], nodes.where("height = 0"), LEVELS
    for _ in range(-(-levels // most)):
        blocks = nodes.where("height > 0").groupBy(F.expr(f"shiftright(id, least({most}, height))"))
        climbed = tables.saved(blocks.applyInArrow(lambda block: _climb_block(block, most), CLIMBED), "merkle-nodes")
        steps.append(climbed.where("step IS NOT NULL").select("id", F.col("step").alias("path")))
        nodes = climbed.where("digest IS NOT NULL").select("id", "digest", "height")
        tops = tops.union(nodes.where("height = 0"))
    return steps, tops


def _proofs(leaves: DataFrame, ways: DataFrame, depth: int) -> DataFrame:
    """``leaves`` with ``proof``, from the ``ways`` (``id, path``) of one step; the deepest leaf has ``depth`` steps."""
    at = leaves.withColumns({"at": F.col("id"), "proof": F.lit(b"")})
    own_depth = F.length(F.bin("id")) - 1
    for power in range(depth.bit_length()):
        length = 1 << power
        # Ways of this length start where depths are its multiples. At odd ones, leaves take them.
        odd = ways.where(own_depth % (2 * length) == length).select(F.col("id").alias("at"), F.col("path").alias("more"))
        if 2 * length <= depth:
            even = ways.where(own_depth % (2 * length) == 0).withColumn("at", F.shiftright("id", length))
            ways = tables.saved(join_hot(even, odd, "at", "inner").select("id", F.concat("path", "more").alias("path")), "merkle-ways")
        at = join_hot(at, odd, "at").withColumns(
            {"at": F.when(F.col("more").isNull(), F.col("at")).otherwise(F.shiftright("at", length)), "proof": F.concat("proof", F.coalesce("more", F.lit(b"")))}
        ).drop("more")
    return at.drop("at")


def manifest(docs: DataFrame, digest: str | Column, group: str | Column = "lang", key: str | Column = "doc_id") -> DataFrame:
    """``row, leaf, subroot, root, proof`` for every row of ``docs``; all but ``row`` are binary.

    ``digest`` (32 bytes, see ``row_digest``) is the leaf, ``subroot`` its group's digest
    and ``root`` that of all. ``proof`` feeds ``folded`` and ``siblings``. ``row`` holds the
    columns of ``docs``, whatever their names; pass only those that should travel along.
    Leaves ascend by ``key``, NULL first, and rows with equal keys by digest, so repeated
    rows are neighbours. Groups ascend bytewise, NULL first. An odd node at the end of a
    level is hashed alone. An empty table gives no rows.
    """
    leaf, member, order = (F.col(c) if isinstance(c, str) else c for c in (digest, group, key))
    rows = docs.select(F.struct(*docs.columns).alias("row"), leaf.alias("leaf"), F.struct(member.alias("name")).alias("group"), order.alias("key"))
    placed = tables.saved(global_position(rows, ["group", "key", "leaf"], "place").drop("key"), "merkle-leaves")
    groups = placed.groupBy("group").agg(F.min("place").alias("first"), _levels(F.count(F.lit(1))).alias("levels"))
    groups = tables.saved(global_position(groups, ["group"], "number"), "merkle-groups")
    count, levels = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("levels"), F.lit(0))).first()
    above = max(count - 1, 0).bit_length()

    top = F.col("number").cast("bigint") + (1 << above)
    leaves = join_hot(placed, groups.select("group", "first", "levels", top.alias("top")), "group", "inner").select(
        "row", "leaf", "top", F.expr("shiftleft(top, levels) + place - first").alias("id"), F.col("levels").alias("height")
    )
    leaves = tables.saved(leaves, "merkle-numbered")
    steps, subroots = _climb(leaves.select("id", F.col("leaf").alias("digest"), "height"), levels)
    steps_above, root = _climb(subroots.withColumn("height", F.lit(above)), above)
    root = root.first()
    ways = leaves.limit(0).select("id", F.col("leaf").alias("path"))
    for some in steps + steps_above:
        ways = ways.union(some)
    proven = _proofs(leaves.drop("height"), ways, levels + above)
    named = join_hot(proven, subroots.select(F.col("id").alias("top"), F.col("digest").alias("subroot")), "top")
    return named.select("row", "leaf", "subroot", F.lit(bytes(root.digest) if root else None).cast("binary").alias("root"), "proof")
