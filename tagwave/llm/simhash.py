"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; two documents are linked when few bits
differ. ``d`` differing bits touch at most ``d`` of the 8 bytes, so linked
fingerprints agree in at least ``8 - d`` bytes at the same positions. An inverted
index over byte positions finds the pairs that can agree so often; the shared bytes
of each pair are counted, and only pairs with the guaranteed number are verified
bit by bit.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tagwave.llm import tables
from tagwave.operators import graph
from tagwave.operators.joins import join_hot

BYTES = 8
SEED = 42
#: Fingerprints that are compared in one piece.
LONGEST_LIST = 1 << 14


def fingerprint_of(text: str | None, shingle: int = 4) -> int:
    """Majority vote, bit by bit, of the XXH64 of all ``shingle``-word runs of a text.

    A to Z are lower-cased; words are separated by ASCII white space. A shorter
    text counts as one run; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, BYTES), axis=1, bitorder="little")
    votes = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: str | Column, shingle: int = 4) -> Column:
    """The fingerprint of a text column as a long with the same 64 bits."""

    @arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint_of(text.as_py(), shingle) for text in texts], np.uint64)
        return pa.array(values.view(np.int64))

    return prints(F.col(text) if isinstance(text, str) else text)


def index_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that fingerprints within ``max_distance`` bits agree on at least one set.

    Linked fingerprints agree in ``8 - max_distance`` positions or more. Lists that
    are keyed by one position less stay short on large corpora and need fewer
    sets: a set is taken when some choice of agreeing positions holds none yet.
    """
    agree = BYTES - max_distance
    if agree < 1:
        raise ValueError("at most 7 differing bits leave a byte in common")
    width = max(1, agree - 1)
    open_choices = {frozenset(c) for c in itertools.combinations(range(BYTES), agree)}
    chosen = []
    while open_choices:
        best = max(
            itertools.combinations(range(BYTES), width), key=lambda s: sum(c.issuperset(s) for c in open_choices)
        )
        chosen.append(best)
        open_choices = {c for c in open_choices if not c.issuperset(best)}
    return chosen


def linked_groups(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """``(smallest, other)`` for every fingerprint linked, directly or through others, to a smaller one.

    The first open fingerprint gathers all that it reaches, so a dense group costs
    few passes and gives one link for each member instead of all pairs.
    """
    left, links = np.sort(prints), []
    while left.size > 1:
        root, waiting, left = left[0], [left[0]], left[1:]
        while waiting and left.size:
            differing = left ^ waiting.pop()
            shared = (differing.view("u1").reshape(-1, BYTES) == 0).sum(axis=1)
            near = shared >= BYTES - max_distance
            near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= max_distance
            found = left[near]
            waiting += list(found)
            links += [(int(root), int(x)) for x in found]
            left = left[~near]
    return links


def fingerprint_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``u < v`` that connect the distinct values of column ``fingerprint`` as all close pairs would."""
    sets = index_positions(max_distance)
    masks = [sum(0xFF << 8 * p for p in positions) for positions in sets]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(k).alias("positions"), F.col("fingerprint").bitwiseAND(m).alias("bytes")) for k, m in enumerate(signed)))
    keyed = prints.select("fingerprint", F.explode(keys).alias("key"))
    # A long list is cut into blocks, and each pair of blocks is searched by itself.
    blocks = F.ceil(F.count(F.lit(1)) / LONGEST_LIST).cast("int").alias("blocks")
    cut = join_hot(keyed, keyed.groupBy("key").agg(blocks).where("blocks > 1"), "key").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    postings = cut.select("fingerprint", "key", F.explode(pair).alias("pair")).groupBy("key", "pair").agg(F.collect_list("fingerprint").alias("prints"))

    @arrow_udf("array<struct<u: bigint, v: bigint>>")
    def links(groups: pa.Array) -> pa.Array:
        values, ends = groups.flatten().to_numpy(), np.cumsum(groups.value_lengths().to_numpy())
        found = [linked_groups(g, max_distance) for g in np.split(values, ends[:-1])]
        return pa.array(found, pa.list_(pa.struct([("u", pa.int64()), ("v", pa.int64())])))

    # A plain explode would add a filter on its input, and with it a second search.
    pairs = postings.where(F.size("prints") > 1).select(F.explode_outer(links("prints")).alias("link"))
    return pairs.select("link.*").where(F.col("u").isNotNull()).distinct()


def near_duplicates(
    docs: DataFrame,
    text: str | Column = "text",
    doc_id: str | Column = "doc_id",
    shingle: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (a long) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own
    included. NULL and empty texts have fingerprint 0 and link like any other.
    Repeated rows each return; a NULL id gets the component of its fingerprint.
    Copies share a fingerprint, so only distinct fingerprints are indexed.
    """
    key, body = (F.col(c) if isinstance(c, str) else c for c in (doc_id, text))
    rows = tables.saved(docs.select(key.alias("doc_id"), fingerprint(body, shingle).alias("fingerprint")), "fingerprints")
    prints = tables.saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    stars = graph.connect(fingerprint_links(prints, max_distance))
    # Signed order differs from id order, so each component's smallest id is looked up afterwards.
    roots = prints.join(stars, prints["fingerprint"] == stars["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(smallest, "root").select("fingerprint", "component_id")
    return join_hot(rows, named, "fingerprint").select("doc_id", "fingerprint", "component_id")
