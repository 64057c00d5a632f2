"""Finds and masks secrets in texts.

One pass of an Aho-Corasick automaton finds the keywords with which secrets
start; a kind's regular expression is tried only there, anchored at the keyword.
Runs of hexadecimal digits have no keyword and are searched directly. Kinds whose
format embeds a checksum count only if it is right.
"""

from __future__ import annotations

import functools
import hashlib
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def has_crc32(token: str) -> bool:
    """Whether the last 6 characters are the CRC-32 of those between prefix and checksum, in base 62."""
    body, check = token.rpartition("_")[2][:-6], 0
    for letter in token[-6:]:
        check = check * len(BASE62) + BASE62.index(letter)
    return check == zlib.crc32(body.encode())


def has_base58_check(token: str) -> bool:
    """Whether the last 4 bytes are the start of the double SHA-256 of those before (Base58Check)."""
    number = 0
    for letter in token:
        number = number * len(BASE58) + BASE58.index(letter)
    data = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


@dataclass(frozen=True)
class Kind:
    """A kind of secret. ``accept`` drops a match after it has taken its characters."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accept: Callable[[re.Match], bool]


#: In the order in which spans with one start are listed.
KINDS = (
    # A value assigned to a telling name.
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        lambda m: len(m[2]) >= 8,
    ),
    # Cloud access key ids.
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    # Digests and raw keys.
    Kind("hex", (), re.compile(r"[0-9a-f]{32,}"), lambda m: True),
    # Access tokens of code hosts and package registries.
    Kind(
        "host_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        lambda m: has_crc32(m[0]),
    ),
    # Extended private keys of wallets.
    Kind(
        "wallet_key",
        ("xprv",),
        re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![1-9A-HJ-NP-Za-km-z])"),
        lambda m: has_base58_check(m[0]),
    ),
)

_ASCII_LOWER = {ord(a): ord(b) for a, b in zip(string.ascii_uppercase, string.ascii_lowercase, strict=True)}


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for k, kind in enumerate(KINDS):
        for word in kind.keywords:
            found.add_word(word, (k, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret by start, then kind; offsets count code points.

    Matches of one kind do not overlap, leftmost first; those of different kinds may.
    """
    if not text:
        return []
    lower = text.lower()
    if len(lower) != len(text):  # some letters grow in lower case, which would shift the offsets
        lower = text.translate(_ASCII_LOWER)
    spans, free_from = [], [0] * len(KINDS)
    for last, (k, length) in _automaton().iter(lower):
        start = last + 1 - length
        if start >= free_from[k] and (match := KINDS[k].pattern.match(text, start)):
            free_from[k] = match.end()
            if KINDS[k].accept(match):
                spans.append((start, k, match.end()))
    for k, kind in enumerate(KINDS):
        if not kind.keywords:
            spans += [(m.start(), k, m.end()) for m in kind.pattern.finditer(text) if kind.accept(m)]
    return [(KINDS[k].name, start, end) for start, k, end in sorted(spans)]


def masked(text: str | None) -> str | None:
    """The text with every secret replaced by ``[kind]``; overlapping secrets become one mask."""
    out, done = [], 0
    for name, start, end in find_spans(text):
        if start >= done:
            out += [text[done:start], f"[{name}]"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def secret_spans(text: str | Column) -> Column:
    """``array<struct<kind, start, end>>`` of the secrets in a text column; empty for a NULL or empty text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array(map(find_spans, texts.to_pylist()), kind)

    return spans(F.col(text) if isinstance(text, str) else text)


def mask_secrets(text: str | Column) -> Column:
    """A text column with its secrets masked; NULL stays NULL."""

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array((masked(text.as_py()) for text in texts), pa.string())

    return mask(F.col(text) if isinstance(text, str) else text)
