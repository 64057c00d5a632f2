"""Token ids of whole texts, by a vocabulary file of the ``tokenizers`` library.

Most words of a corpus repeat, so each worker remembers the ids of the
white-space-delimited chunks that it has seen, and those of some of the pieces
in them. The result is that of ``Tokenizer.encode(text, add_special_tokens=False)``
with the strings of special tokens read as ordinary text.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import regex
from tokenizers import Tokenizer

from tagwave.llm.memo import Memo, for_stage

#: The split pattern of byte-level vocabularies, as published with them.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Python's ``re`` counts U+001C to U+001F as white space; Unicode and the vocabularies do not.
_WHITE, _BLACK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: Cuts a text where every match of ``BYTE_LEVEL_PATTERN`` must end, so that each chunk can be split by itself.
BYTE_LEVEL_CHUNKS = rf" ?{_BLACK}+|{_WHITE}+(?!{_BLACK})|{_WHITE}+"

#: So many pieces of chunks are remembered at a time.
PIECES = 100_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        steps = spec["pre_tokenizer"]
        splits = [s for s in steps.get("pretokenizers", [steps]) if s["type"] == "Split"]
        self._model, self._normalizer = tokenizer.model, tokenizer.normalizer
        # Normalising changes ASCII chunks by their case at most, which Python does faster.
        self._ascii_case = str.lower if '"Lowercase"' in json.dumps(spec["normalizer"]) else str
        self._letters = dict(enumerate(_byte_letters()))
        self._pieces_of = regex.compile(splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_PATTERN).findall
        # Chunks end where a piece must end. Vocabularies with a Split step drop white space; the others keep it.
        self._chunks_of = re.compile(r"[^ \t\n\r\f\v]+" if splits else BYTE_LEVEL_CHUNKS).findall
        self._chunk_ids = Memo(self._encode_chunk).__getitem__
        # Mostly punctuation and words beside it. A small table has most of what repeats.
        self._piece_ids = Memo(self._encode_piece, size=PIECES).__getitem__

    def _encode_piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        if self._normalizer is not None:
            chunk = self._ascii_case(chunk) if chunk.isascii() else self._normalizer.normalize_str(chunk)
        if chunk.removeprefix(" ").isalpha():
            return self._piece_ids(chunk)
        return b"".join(map(self._piece_ids, self._pieces_of(chunk)))

    def __call__(self, text: str | None) -> bytes:
        return b"".join(map(self._chunk_ids, self._chunks_of(text or "")))


@for_stage
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once per worker."""
    return TextEncoder(path)
