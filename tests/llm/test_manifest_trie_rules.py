"""The dataset manifest, the conversation trie and the quality rules against direct computation."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwave.llm import manifest, prefix_trie, quality_rules, queries
from tests.llm.odd_tables import odd_conversations, odd_documents


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(level):
    levels = [level]
    while len(level) > 1:
        level = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)]
        levels.append(level)
    return levels


def plain_path(levels, i):
    path = []
    for level in levels[:-1]:
        path.append((i & 1, level[i ^ 1] if i ^ 1 < len(level) else None))
        i >>= 1
    return path


def plain_manifest(docs):
    def leaf(d, more=0):
        values = [d.doc_id, d.source, d.lang, None if d.n_chars is None else d.n_chars + more, d.text]
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {}
    for d in sorted(docs, key=lambda d: d.doc_id):
        groups.setdefault(d.lang, []).append(d)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([leaf(d) for d in groups[name]]) for name in names]
    top = plain_tree([tree[-1][0] for tree in trees])
    for number, name in enumerate(names):
        for i, d in enumerate(groups[name]):
            path = plain_path(trees[number], i) + plain_path(top, number)
            node = leaf(d, int(zlib.crc32(str(d.doc_id).encode()) % 7 == 0))
            for right, other in path:
                node = sha(*([node] if other is None else [other, node] if right else [node, other]))
            root = top[-1][0]
            yield (d.doc_id, leaf(d), trees[number][-1][0], root, sha(*(other for _, other in path if other)), node, node == root)


@pytest.mark.parametrize("levels", [12, 2])
def test_every_proof_leads_to_the_root(spark, scratch_dir, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    docs = odd_documents(spark, scratch_dir)
    got = queries.dataset_manifest(spark, scratch_dir)
    assert sorted(tuple(r) for r in got.collect()) == sorted(plain_manifest(docs))
    assert {r.verified for r in got.collect()} == {True, False}


def test_manifest_of_odd_rows(spark):
    """A lone row, an empty table, repeated rows, missing keys, and columns named like the manifest's own."""
    docs = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, None, None), (None, "en", "b")], "doc_id int, lang string, root string")
    digest = manifest.row_digest("doc_id", "lang", "root")
    rows = manifest.manifest(docs, digest).select("row.*", F.col("leaf"), F.col("root").alias("top"), manifest.folded("leaf", "proof").alias("folded")).collect()
    assert len(rows) == 4 and len({r.top for r in rows}) == 1 and all(r.folded == r.top for r in rows)
    lone = manifest.manifest(docs.limit(1), digest).first()
    assert lone.leaf == lone.subroot == lone.root and lone.proof == b""
    assert manifest.manifest(docs.limit(0), digest).count() == 0


def plain_trie(turns):
    own, conversations, members, below = {}, {}, {}, {}
    for r in turns:
        own.setdefault(r.conv_id, []).append(r)
    for conv, rows in own.items():
        ident = lambda r: hashlib.md5(f"{len((r.role or '').encode())}:{r.role or ''}{r.text or ''}".encode()).hexdigest()
        rows.sort(key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", ident(r)))
        own[conv] = tuple((r.role or "", r.text or "") for r in rows)
    for conv, rows in own.items():
        taken = zlib.crc32(str(conv).encode()) % 4
        conversations[conv] = own.get(conv - conv % 20, ())[:taken] + rows[taken:]
        for depth in range(len(conversations[conv]) + 1):
            members.setdefault(conversations[conv][:depth], []).append(conv)
    for node in sorted(members, key=len, reverse=True):
        children = [below[child] for child in below if child[:-1] == node and child]
        words = len(node[-1][1].encode().split()) if node else 0
        ends = ",".join(map(str, sorted(c for c in members[node] if conversations[c] == node)))
        below[node] = (
            min(members[node]),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(members[node]),
            len(children),
            sum(child[5] for child in children) or 1,
            sum(child[6] for child in children) + (len(members[node]) - 1) * words,
            sha(ends),
        )
    return sorted(below.values(), key=str)


@pytest.mark.parametrize("width", [1, 2, 3, 16])
def test_turn_order_is_that_of_lists(width):
    rng = random.Random(width)
    rows = [([(rng.randint(1, 2), rng.randint(1, 2)) for _ in range(rng.choice([0, 1, 2, 3, 9]))], rng.randint(0, 5)) for _ in range(200)]
    lengths = np.array([len(ids) for ids, _ in rows])
    flat = np.array([pair for ids, _ in rows for pair in ids], np.uint64)
    order = prefix_trie.turn_order(flat, np.cumsum(lengths) - lengths, lengths, np.array([conv for _, conv in rows]), width)
    assert [rows[i] for i in order] == sorted(rows)


@pytest.mark.parametrize("shard", [1 << 19, 40, 6])
def test_trie_is_the_same_for_any_shards(spark, scratch_dir, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    turns = odd_conversations(spark, scratch_dir)
    assert sorted(map(tuple, queries.conversation_trie(spark, scratch_dir).collect()), key=str) == plain_trie(turns)


def test_trie_of_copies_and_of_nothing(spark, monkeypatch):
    """One conversation with a thousand members over many shards, and members without turns."""
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 300)
    turns = "array<struct<id: string, words: bigint>>"
    text = [(hashlib.md5(word).hexdigest(), 2) for word in (b"first", b"second")]
    convs = spark.createDataFrame([(i, text if i % 5 else []) for i in range(1000)], f"conv_id bigint, turns {turns}")
    ids = lambda keep: sha(",".join(str(i) for i in range(1000) if keep(i)))
    got = sorted(map(tuple, prefix_trie.prefix_trie(convs).collect()), key=lambda r: r[1])
    assert got == [
        (0, 0, None, 1000, 1, 1, 2 * 2 * 799, ids(lambda i: i % 5 == 0)),
        (1, 1, 0, 800, 1, 1, 2 * 2 * 799, sha("")),
        (1, 2, 1, 800, 0, 1, 2 * 799, ids(lambda i: i % 5)),
    ]
    assert prefix_trie.prefix_trie(convs.limit(0)).count() == 0
    lost = spark.createDataFrame([(None, 1, "user", "hi")], "conv_id bigint, turn int, role string, text string")
    assert prefix_trie.turn_lists(lost).count() == 0


def plain_counts(text):
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts(spark, scratch_dir):
    docs = {d.doc_id: d.text for d in odd_documents(spark, scratch_dir)}
    rows = queries.rule_verdicts(spark, scratch_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        want = plain_counts(docs[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_rules_compare_with_peers(spark):
    """Symbols are normal in one source and foreign to the others; small and unnamed groups follow their language."""
    plain, code = " ".join(f"word{i}" for i in range(100)), " ".join(f"|{i:04}" for i in range(100))
    rows = [(i, plain, "en", "web") for i in range(300)] + [(1000 + i, code, "en", "code") for i in range(300)]
    rows += [(2000, code, "en", "web"), (2001, plain, "en", "code"), (2002, plain, None, None), (2003, plain, "en", None), (2003, plain, "en", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string").withColumn("kept", F.lit("clash"))
    kept = [r.doc_id for r in quality_rules.judge(docs).where("kept").collect()]
    assert len(kept) == 604 and 2000 not in kept
    assert all(r.kept for r in quality_rules.judge(docs.limit(20)).collect())
    assert quality_rules.judge(docs.limit(0)).count() == 0
