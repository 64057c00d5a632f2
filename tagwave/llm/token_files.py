"""Token ids in compressed files from which single documents can be read.

A file is a series of independent zstandard frames, one per document, then a
frame with the document ids, then a seek table in a skippable frame, so any
zstandard tool can decompress the whole file. The seek table follows the layout
of zstandard's seekable format: for each frame its compressed size, its
decompressed size and the low 32 bits of its XXH64, then the number of frames, a
flag byte and a magic number. A reader loads the table from the end of the file
and decompresses only the frames that it needs.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwave.llm import stores, tables
from tagwave.llm.token_ids import text_encoder

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
ID_BYTES = 4

MANIFEST = "path string, first_id bigint, docs bigint, tokens bigint"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to a stream; ``close`` adds the document ids and the seek table."""

    def __init__(self, out, level: int = 3):
        self._out, self._entries, self._ids = out, [], []
        self._compress = zstandard.ZstdCompressor(level=level, write_content_size=True).compress
        self.tokens = 0

    def _frame(self, data: bytes) -> None:
        packed = self._compress(data)
        self._out.write(packed)
        self._entries.append((len(packed), len(data), _checksum(data)))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self._ids.append(doc_id)
        self.tokens += len(ids) // ID_BYTES

    def close(self) -> None:
        batch = pa.record_batch([pa.array(self._ids, pa.int64())], names=["doc_id"])
        sink = io.BytesIO()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
        self._frame(sink.getvalue())
        table = np.array(self._entries, ENTRY).tobytes() + FOOTER.pack(len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class TokenFileReader:
    """Random access to the documents of one token file, given as a seekable stream."""

    def __init__(self, source):
        self._source = source
        source.seek(0, io.SEEK_END)
        end = source.tell() - FOOTER.size
        source.seek(end)
        frames, _, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a token file: the seek table is missing")
        source.seek(end - frames * ENTRY.itemsize)
        self._entries = np.frombuffer(source.read(frames * ENTRY.itemsize), ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self._entries["packed"], dtype=np.int64)])
        self._decompress = zstandard.ZstdDecompressor().decompress
        self.doc_ids = pa.ipc.open_stream(self._frame(frames - 1)).read_all()["doc_id"].to_pylist()

    def _frame(self, k: int) -> bytes:
        self._source.seek(int(self._starts[k]))
        data = self._decompress(self._source.read(int(self._entries["packed"][k])))
        if len(data) != self._entries["size"][k] or _checksum(data) != self._entries["checksum"][k]:
            raise ValueError(f"frame {k} is damaged")
        return data

    def ids(self, k: int) -> bytes:
        """The ids of the ``k``-th document, as little-endian unsigned 32-bit numbers."""
        return self._frame(k)

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, bytes]]:
        """``(doc_id, ids)`` in file order; with ``wanted``, only these documents are decompressed."""
        chosen = None if wanted is None else set(wanted)
        for k, doc_id in enumerate(self.doc_ids):
            if chosen is None or doc_id in chosen:
                yield doc_id, self.ids(k)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    text: str | Column = "text",
    doc_id: str | Column = "doc_id",
    end_id: int = 2,
) -> DataFrame:
    """Writes the ids of every text under ``folder`` in ascending ``doc_id`` order; returns the manifest.

    The manifest has one row per file, ``path, first_id, docs, tokens, start``,
    where ``start`` counts the ids in all files before it. It is a Parquet table in
    ``folder`` and names only files of tasks that succeeded: what a lost or
    repeated attempt has written is never read. Every document ends with
    ``end_id``, so a NULL or empty text has one id. NULL document ids come first;
    repeated ids each keep their own frame, side by side.
    """
    key, body = (F.col(c) if isinstance(c, str) else c for c in (doc_id, text))
    end = end_id.to_bytes(ID_BYTES, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_path)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        docs_written = 0
        with stores.new_file(folder, ".ids.zst") as (path, out):
            writer = TokenFileWriter(out)
            batch = first
            while batch is not None:
                for one, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    writer.add(one, encode(words) + end)
                docs_written += batch.num_rows
                batch = next(batches, None)
            writer.close()
        row = {"path": path, "first_id": first.column(0)[0].as_py(), "docs": docs_written, "tokens": writer.tokens}
        yield pa.RecordBatch.from_pylist([row])

    rows = docs.select(key.cast("long").alias("doc_id"), body.alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = tables.saved_at(ordered.mapInArrow(write, MANIFEST), f"{folder}/manifest")
    # One row per file, so the window holds a short list however long the texts are.
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).cast("long"))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files in ``manifest``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it. Each frame's checksum is verified.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = stores.locate(row["path"])
                with store.open_input_file(path) as source:
                    start, rows, held = row["start"], [], 0
                    for doc_id, ids in TokenFileReader(source).documents():
                        n = len(ids) // ID_BYTES
                        rows.append({"doc_id": doc_id, "start": start, "n_tokens": n, "ids": ids})
                        start, held = start + n, held + len(ids)
                        if held > READ_BYTES:
                            yield _documents(rows)
                            rows, held = [], 0
                    if rows:
                        yield _documents(rows)

    files = manifest.count()
    return manifest.repartition(max(1, files)).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


#: About so many bytes of ids are handed to Spark at once.
READ_BYTES = 16 << 20


def _documents(rows: list[dict]) -> pa.RecordBatch:
    kind = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    return pa.RecordBatch.from_pylist(rows, kind)
