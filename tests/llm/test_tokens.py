"""Token ids: packing, token files and byte-level BPE against the public libraries."""

import functools
import os
import struct
import types

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagwave.llm import byte_bpe, memo, packing, stores, token_files
from tagwave.llm.token_ids import BYTE_LEVEL_PATTERN, text_encoder, tokenizer_file

TEXTS = [
    None,
    "",
    " ",
    "\n",
    "the the the",
    "I'm sure they'd say 'so'  \n\n twice\t done ",
    "a\x1cb \x1c c\x1d\x1d d \x85e\x85f",
    "ΑΣ ΟΔΟΣ Σ. İstanbul é é ́x ﬁ",
    "漢字かな　交じり 😀😀   ​",
    "x" * 5000,
    "ab" * 3000 + " " * 70,
    "1234567 12.5 <|endoftext|> <|startoftext|>",
    "the the the",
]
SCHEMA = "doc_id bigint, text string, ids string, doc_tokens string"


def ints(ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


@functools.cache
def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with extra columns named like those of the results."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return [r.text for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("text").collect()]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_text_encoder_equals_the_library(name, corpus):
    encode = text_encoder(tokenizer_file(name))
    for text in [*TEXTS, *corpus[:300]]:
        assert ints(encode(text)) == library_ids(name, text)


def test_byte_bpe_equals_the_library(corpus):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    encoder = byte_bpe.byte_bpe(path)
    for text in [*TEXTS, *corpus]:
        ids = encoder.encode(text)
        assert ints(ids) == library.encode_ordinary(text or "")
        assert encoder.decode(ids) == (text or "").encode()


def test_byte_bpe_steps_back_where_the_longest_token_misleads():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"cd": 259, b"bcd": 260}
    encoder = byte_bpe.ByteBPE(ranks)
    for text in ("abcd", "abcbcd", "bcdabc", "aabbccdd", "abcdabcd"):
        assert encoder.split(text.encode()) == ([text.encode()] if text.encode() in ranks else byte_bpe.merged(text.encode(), ranks))


def test_byte_bpe_columns(docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = docs.withColumn("ids", byte_bpe.encode_text("text", path)).withColumn("back", byte_bpe.decode_ids("ids", path)).collect()
    assert [bytes(r.back).decode() for r in rows] == [t or "" for t in TEXTS]


def test_piece_lengths():
    for n in range(1, 5000):
        lengths = packing.piece_lengths(n)
        assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)
        assert all(x <= 2048 and x & (x - 1) == 0 for x in lengths)


def test_packing_holds_every_id_once(docs):
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert sum((ints(r.ids) for r in own), []) == [*library_ids("byte_bpe_50k.json", text), 1]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {sum(r.length for r in own)}


def test_packing_hands_over_few_ids_at_a_time(monkeypatch):
    """Memory does not follow the number of documents that come in at once."""
    monkeypatch.setattr(packing, "HELD_BYTES", 1000)
    docs = pa.record_batch([pa.array(range(400)), pa.array(["one two three"] * 400)], ["doc_id", "text"])
    batches = list(packing.sequences(docs, lambda text: bytes(120), 1))
    assert max(b["ids"].nbytes for b in batches) < 2000
    assert sum(sum(b["length"].to_pylist()) for b in batches) == 400 * 31


def test_workers_let_go_of_tools_of_earlier_stages(monkeypatch):
    made, stage = [], types.SimpleNamespace(stageId=lambda: 1)
    monkeypatch.setattr(memo, "_tools", {})
    monkeypatch.setattr(memo, "TaskContext", types.SimpleNamespace(get=lambda: stage))
    tool = memo.for_stage(lambda name: made.append(name) or [name])
    for name in "abab":
        tool(name)
    assert made == ["a", "b"]
    stage.stageId = lambda: 2
    assert tool("b") == ["b"] and made == ["a", "b"]
    assert [args for _, args in memo._tools] == [("b",)]


def test_packing_an_empty_table(spark, docs):
    assert packing.pack_documents(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_token_files_round_trip(spark, docs, scratch_dir):
    more = docs.union(spark.createDataFrame([(3, "again", "", ""), (None, "no id", "", ""), (None, None, "", "")], SCHEMA))
    files = token_files.write_token_files(more.repartition(4), f"file:{scratch_dir}/ids", tokenizer_file("word_bpe_49k.json"))
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    for row in rows[7:]:
        assert ints(row.ids) == [*library_ids("word_bpe_49k.json", TEXTS[row.doc_id]), 2]


def test_an_empty_table_gives_no_token_files(docs, scratch_dir):
    files = token_files.write_token_files(docs.limit(0), f"file:{scratch_dir}/ids", tokenizer_file("word_bpe_49k.json"))
    assert files.count() == 0 and token_files.read_token_files(files).count() == 0


def test_single_documents_are_read_alone_and_damage_is_found(scratch_dir):
    with stores.new_file(f"file:{scratch_dir}", ".ids") as (uri, out):
        writer = token_files.TokenFileWriter(out)
        for k in range(50):
            writer.add(k, struct.pack("<3I", k, k, k))
        writer.close()
    path = uri.removeprefix("file:")

    class Counted:
        def __init__(self, source):
            self.source, self.read_bytes = source, 0

        def read(self, n):
            self.read_bytes += n
            return self.source.read(n)

        def __getattr__(self, name):
            return getattr(self.source, name)

    with open(path, "rb") as source:
        reader = token_files.TokenFileReader(counted := Counted(source))
        before = counted.read_bytes
        assert list(reader.documents([7])) == [(7, struct.pack("<3I", 7, 7, 7))]
        assert counted.read_bytes - before < 50
    data = bytearray(open(path, "rb").read())
    data[14] ^= 1  # corrupted on purpose
    open(f"{path}.bad", "wb").write(data)
    with open(f"{path}.bad", "rb") as source, pytest.raises(Exception):
        list(token_files.TokenFileReader(source).documents())


def test_ids_columns_hold_little_endian_numbers(docs):
    row = packing.pack_documents(docs.where("doc_id = 0"), tokenizer_file("byte_bpe_50k.json")).select(F.hex("ids").alias("h")).first()
    assert row.h == "01000000"
