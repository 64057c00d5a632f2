"""Packs documents into training sequences without padding and without mixing documents.

Each document's ids are cut into pieces whose lengths are powers of two: as many
of the longest length as fit, then one piece for each binary digit of the rest.
Every piece is a sequence of its own. Sequences of one length form a bucket, from
which a trainer takes whole batches, so nothing is padded and attention never
crosses a document boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tagwave.llm.token_ids import text_encoder

LONGEST = 2048
ID_BYTES = 4
#: About so many bytes of ids are held before they are handed to Spark.
HELD_BYTES = 4 << 20


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two that sum to ``n``, largest first, none above ``longest`` (itself a power of two)."""
    rest = n % longest
    digits = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    return [longest] * (n // longest) + digits


def sequences(docs: pa.RecordBatch, encode: Callable[[str | None], bytes], end_id: int, longest: int = LONGEST) -> Iterator[pa.RecordBatch]:
    """The sequences of a batch of ids and texts, in batches of about ``HELD_BYTES``."""
    end = end_id.to_bytes(ID_BYTES, "little")
    rows, starts, lengths, pieces, totals, held = [], [], [], [], [], 0
    for row, text in enumerate(docs.column(1)):
        ids, start = encode(text.as_py()) + end, 0
        total = len(ids) // ID_BYTES
        for length in piece_lengths(total, longest):
            rows.append(row)
            starts.append(start)
            lengths.append(length)
            pieces.append(ids[start * ID_BYTES : (start + length) * ID_BYTES])
            totals.append(total)
            start += length
        held += len(ids)
        if held >= HELD_BYTES or row == docs.num_rows - 1:
            columns = [docs.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, (starts, lengths, pieces, totals))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens"])
            rows, starts, lengths, pieces, totals, held = [], [], [], [], [], 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    text: str | Column = "text",
    doc_id: str | Column = "doc_id",
    end_id: int = 1,
    longest: int = LONGEST,
) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds little-endian unsigned 32-bit token ids, ``start`` counts the
    document's ids before them and ``doc_tokens`` all its ids, ``end_id`` included.
    ``length`` is a power of two and names the bucket; ``offset`` is always 0,
    because a sequence holds one piece. Sequences of equal length are neighbours
    within a partition. A NULL or empty text gives one sequence with ``end_id``;
    repeated rows are packed once each; other columns of ``docs`` are left out.
    Nothing is shuffled: a document is packed where it is read.
    """
    key, body = (F.col(c) if isinstance(c, str) else c for c in (doc_id, text))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_path)
        for batch in batches:
            yield from sequences(batch, encode, end_id, longest)

    texts = docs.select(key.alias("doc_id"), body.alias("text"))
    own_id = StructField("doc_id", texts.schema["doc_id"].dataType)
    rows = texts.mapInArrow(cut, StructType([own_id, *StructType.fromDDL("start bigint, length bigint, ids binary, doc_tokens bigint")]))
    ordered = rows.sortWithinPartitions("length")
    return ordered.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
