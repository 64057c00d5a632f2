"""Web archives: one gzip member per record, equal payloads stored once.

Records follow WARC 1.1. A page whose payload another page already carries becomes
a ``revisit`` record that names the other one. The reader needs no index and holds
one record at a time: it inflates member after member, frames each record by its
content length and verifies the payload's digest.
"""

from __future__ import annotations

import base64
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwave.llm import stores, tables
from tagwave.operators.joins import join_hot

#: Smaller payloads are always stored, as a revisit record would save nothing.
REVISIT_FROM = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
GZIP = 16 + zlib.MAX_WBITS
CHUNK = 1 << 20


def _head(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def _page_urn(page_id: int | None) -> str:
    return f"<{PAGE_URN}{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _page_id(urn: str | None) -> int | None:
    name = (urn or "").strip("<>")
    return int(name.removeprefix(PAGE_URN)) if name.startswith(PAGE_URN) else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with the page's record; with ``refers_to`` a revisit without the payload.

    The page id is in the record's URN; a page without one gets a random URN.
    Characters that a header cannot hold are percent-encoded in the address, and a
    missing address becomes ``about:blank``.
    """
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _page_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": PROFILE if refers_to is not None else None,
        "WARC-Refers-To": _page_urn(refers_to) if refers_to is not None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(wbits=GZIP)
    return packer.compress(_head("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


def _members(source) -> Iterator[bytes]:
    """The content of each gzip member of a stream, read a chunk at a time."""
    data = source.read(CHUNK)
    while data:
        member, parts = zlib.decompressobj(GZIP), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(data))
            data = member.unused_data if member.eof else source.read(CHUNK)
        yield b"".join(parts)
        data = data or source.read(CHUNK)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def read_records(source) -> Iterator[dict]:
    """The pages of an archive stream in file order; raises on a wrong length or digest.

    ``payload`` is NULL for revisits, whose length and digest come from the stored headers.
    """
    for member in _members(source):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        if not head.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
            raise ValueError("a record does not end where its length says")
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        revisit = fields["warc-type"] == "revisit"
        size = int(_fields(http)["content-length"])
        if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
        yield {
            "page_id": _page_id(fields["warc-record-id"]),
            "url": fields["warc-target-uri"],
            "record_type": fields["warc-type"],
            "refers_to": _page_id(fields.get("warc-refers-to")),
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": None if revisit else payload,
        }


def with_stored_page(pages: DataFrame, least: int = REVISIT_FROM) -> DataFrame:
    """``page_id, url, payload, refers_to``: the page that stores an equal payload, NULL for pages that store their own.

    Of equal payloads of ``least`` bytes or more the largest ``page_id`` stores it.
    Only digests and ids are grouped, so copies collapse before they are shuffled.
    """
    digest = F.when(F.length("payload") >= least, F.sha2("payload", 256))
    # Smaller payloads get a key of their own, which no digest equals.
    rows = pages.withColumn("content", F.coalesce(digest, F.concat(F.lit("page "), F.col("page_id").cast("string")), F.lit("")))
    kept = rows.where(F.length("payload") >= least).groupBy("content").agg(F.max("page_id").alias("kept_id"))
    joined = join_hot(rows, kept, "content")
    return joined.select(
        "page_id", "url", "payload", F.when(~F.col("kept_id").eqNullSafe(F.col("page_id")), F.col("kept_id")).alias("refers_to")
    )


def write_archives(
    pages: DataFrame, folder: str, html: str | Column = "html", date: str = "2024-01-01T00:00:00Z", least: int = REVISIT_FROM
) -> DataFrame:
    """Writes a record for every row of ``pages`` (``page_id, url`` and ``html``); returns the list of archives.

    A NULL ``html`` is an empty payload. Rows with one ``page_id`` each get a record.
    A page without an id stores its own payload unless a page with an id stores it.
    The list, one ``path`` per archive, is a table in ``folder`` and names only
    archives of tasks that succeeded.
    """
    body = F.col(html) if isinstance(html, str) else html

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        with stores.new_file(folder, ".warc.gz") as (path, out):
            batch = first
            while batch is not None:
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    out.write(record(page_id, url, payload, refers_to, date))
                batch = next(batches, None)
        yield pa.RecordBatch.from_pylist([{"path": path}])

    payload = F.coalesce(body, F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    return tables.saved_at(with_stored_page(rows, least).mapInArrow(write, "path string"), f"{folder}/archives")


RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)
RECORD_DDL = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the listed archives; without ``payloads`` that column is NULL (digests are verified all the same)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = stores.locate(path)
                with store.open_input_stream(name, compression=None) as source:
                    rows, held = [], 0
                    for row in read_records(source):
                        held += len(row["payload"] or b"")
                        rows.append(row if payloads else row | {"payload": None})
                        if held > CHUNK * 16 or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    return archives.repartition(max(1, archives.count())).mapInArrow(read, RECORD_DDL)
