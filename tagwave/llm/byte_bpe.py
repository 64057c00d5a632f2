"""Byte-level BPE encoding in linear time, and decoding.

The usual encoder merges a piece's bytes pair by pair in rank order. This one walks
the piece from left to right and always tries the longest token first, which an
automaton of all tokens finds (bytes stand as Latin-1 characters). Merging gives
exactly the token sequence in which no token would merge across its border with the
next. That depends on two tokens only, follows from the merges that made them, and is
remembered. When no token fits, the walk steps back and never enters that position
again, because a prefix has only one valid encoding.
"""

from __future__ import annotations

import base64
import functools
import math
import re
import struct
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tagwave.llm.memo import Memo
from tagwave.llm.token_ids import BYTE_LEVEL_CHUNKS, BYTE_LEVEL_PATTERN


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each token in a ``.tiktoken`` file: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merged(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Plain BPE: joins the adjacent pair of lowest rank, the leftmost of equals, until none is a token."""
    parts = [data[i : i + 1] for i in range(len(data))]
    while len(parts) > 1:
        pairs = [ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:], strict=False)]
        best = min(pairs)
        if best == math.inf:
            break
        at = pairs.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class ByteBPE:
    """Encodes and decodes with a table of ranks; each match of ``BYTE_LEVEL_PATTERN`` is encoded by itself.

    Words repeat, so the ids of white-space-delimited chunks and of pieces are remembered.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._longest = max(map(len, ranks), default=0)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._automaton.add_word(token)
        self._automaton.make_automaton()
        self._chunks_of, self._pieces_of = re.compile(BYTE_LEVEL_CHUNKS).findall, regex.compile(BYTE_LEVEL_PATTERN).findall
        self._chunks = Memo(lambda chunk: b"".join([self._pieces[piece] for piece in self._pieces_of(chunk)]))
        self._pieces = Memo(self._encode_piece)
        self._fitting = Memo(self._longest_token, longest=self._longest)
        self._edges = Memo(self._edges_of, longest=self._longest)
        self._neighbours = Memo(self._are_neighbours, longest=2)

    def _edges_of(self, token: str) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
        """The parts that stood at the left and at the right edge of a token while it was merged, shortest first.

        With each part goes the rank of the merge that ended it, infinite for the token itself.
        """
        own = [(token, math.inf)]
        if len(token) == 1:
            return own, own
        rank = self._ranks[token]
        left, right = (part.decode("latin-1") for part in merged(token.encode("latin-1"), {t: r for t, r in self._inner(token) if r < rank}))
        ended = lambda edge, part: [*edge[:-1], (part, rank)]
        return ended(self._edges[left][0], left) + own, ended(self._edges[right][1], right) + own

    def _inner(self, token: str) -> Iterator[tuple[bytes, int]]:
        """The tokens within a token, with their ranks."""
        for last, length in self._automaton.iter(token):
            part = token[last + 1 - length : last + 1]
            yield part.encode("latin-1"), self._ranks[part]

    def _are_neighbours(self, pair: tuple[str, str]) -> bool:
        """Whether merging the joint bytes of two tokens gives these two tokens.

        The parts at their common border change merge by merge. The tokens stay apart if
        no two parts that met there would have merged first.
        """
        lefts, rights = iter(self._edges[pair[0]][1]), iter(self._edges[pair[1]][0])
        (left, left_end), (right, right_end) = next(lefts), next(rights)
        while True:
            rank = self._ranks.get(left + right, math.inf)
            # Of equal pairs the leftmost merges first: the one within the left token, then the one across.
            if rank < left_end and rank <= right_end and rank < math.inf:
                return False
            if left_end == right_end == math.inf:
                return True
            if left_end <= right_end:
                left, left_end = next(lefts)
            else:
                right, right_end = next(rights)

    def _longest_token(self, start: str) -> str | None:
        """The longest token that begins ``start``, itself the beginning of a token."""
        return next((start[:n] for n in range(len(start), 0, -1) if start[:n] in self._ranks), None)

    def split(self, piece: bytes) -> list[bytes]:
        """The tokens of one piece, as plain merging gives them; a piece that is a token stays whole."""
        return [token.encode("latin-1") for token in self._split(piece.decode("latin-1"))]

    def _split(self, piece: str) -> list[str]:
        if piece in self._ranks:
            return [piece]
        fitting, neighbours, known, most = self._fitting, self._neighbours, self._automaton.longest_prefix, self._longest
        path: list[str] = []
        at, end, closed, token = 0, len(piece), set(), fitting[piece[: known(piece[:most])]]
        while at < end:
            if token is None:
                if not path:
                    raise ValueError("the vocabulary lacks a byte of this text")
                closed.add(at)
                token = path.pop()
                at -= len(token)
            elif at + len(token) not in closed and (not path or neighbours[path[-1], token]):
                path.append(token)
                at += len(token)
                ahead = piece[at : at + most]
                token = fitting[ahead[: known(ahead)]]
                continue
            token = fitting[token[:-1]]
        return path

    def _encode_piece(self, piece: str) -> bytes:
        return array("I", [self._ranks[token] for token in self._split(piece.encode().decode("latin-1"))]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers; none for a NULL or empty text."""
        return b"".join([self._chunks[chunk] for chunk in self._chunks_of(text or "")])

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that ``ids`` stand for."""
        ids = ids or b""
        return b"".join(map(self._tokens.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids)))


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBPE:
    """The encoder of a rank file, built once per worker."""
    return ByteBPE(read_ranks(path))


def encode_text(text: str | Column, ranks_path: str) -> Column:
    """Binary column with the ids of a text column, little-endian unsigned 32-bit; empty for NULL."""

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(map(byte_bpe(ranks_path).encode, texts.to_pylist()), pa.binary())

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_ids(ids: str | Column, ranks_path: str) -> Column:
    """Binary column with the bytes of an ids column, the inverse of ``encode_text``; empty for NULL."""

    @arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array(map(byte_bpe(ranks_path).decode, rows.to_pylist()), pa.binary())

    return decode(F.col(ids) if isinstance(ids, str) else ids)
