"""An n-gram language model, trained on the corpus and scored with a weighted automaton.

Every n-gram of the training corpus counts, however rare it is. Contexts are the
automaton's states and n-grams its arcs. Probabilities use absolute discounting: an
n-gram gives up a part of its count, and all that its context does not spend passes
to the next shorter context along a failure arc; the last context is the add-one
word distribution, which has one place for unknown words. They sum to 1 over the
vocabulary and that place. Texts are read once from left to right. The state is the
longest known context; where it has no arc for the next word, the walk follows failure
arcs until one has, and adds up the weights on its way.

The automaton grows with the corpus, so it is never whole in one place, and it is not
stored. Texts are read in blocks. Each block sends the distinct word sequences that start
in it to buckets, sorted, so that sequences share their first words; shorter n-grams and
contexts are beginnings of these sequences. A bucket adds up what all blocks have counted
and tells each block the sums for the sequences that it has sent. One exchange thus both
trains and scores, and a text that does both is sent once.
"""

from __future__ import annotations

import functools
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tagwave import session
from tagwave.llm import stores, tables
from tagwave.llm.memo import Memo

#: Ends every text. No word holds a space, so this is none.
END = b" "
DISCOUNT = 0.5
#: Tokens that are read together, and bytes of text whose sequences share a bucket.
BLOCK_TOKENS = 1 << 20
BUCKET_BYTES = 8 << 20
#: Tokens whose arcs are held as Python lists at a time.
WALK_TOKENS = 1 << 16

#: Word keys: nothing (after the end of a text), the end token, then common words by number. Other words go by 64-bit hashes.
NOTHING, END_KEY, FIRST_WORD, RARE = 0, 1, 2, (1 << 16) - 1
#: Sequences that start with a word below this key are dealt by their first two words, since one word may start very many.
HOT = 1 << 12


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, then the end token."""
    return [*(text or "").encode().lower().split(), END]


def _common_words(texts: DataFrame) -> dict[bytes, int]:
    """Short keys for the most common words. They save room; no probability depends on them."""
    room = RARE - FIRST_WORD

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update((text or "").encode().lower().split())
                if len(counts) > 16 * room:
                    counts = Counter(dict(counts.most_common(room)))
        words, n = zip(*counts.most_common(room), strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n, pa.int64())], ["word", "n"])

    counts = texts.select("text").mapInArrow(count, "word binary, n bigint").where(F.length("word") <= 64).groupBy("word").agg(F.sum("n").alias("n"))
    counts = tables.saved(counts.where("n > 1").withColumn("step", F.floor(F.log2("n") * 16)), "repeated-words")
    # The lowest frequency from which on all words find room, so that no task has to sort them all.
    least, words = 0, 0
    for step, more in sorted(counts.groupBy("step").count().collect(), reverse=True):
        words += more
        if words > room:
            least = step + 1
            break
    top = counts.where(F.col("step") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return {END: END_KEY} | {word: key for key, word in enumerate(top["word"].to_pylist(), FIRST_WORD)}


def _squeeze(*columns: np.ndarray) -> bytes:
    """Compressed columns of numbers, byte by byte: the high bytes of small numbers take no room."""
    return zstandard.compress(b"".join(c.view(np.uint8).reshape(-1, c.itemsize).T.tobytes() for c in columns))


def _columns(data: bytes, kinds: list[str], sizes: list[int]) -> list[np.ndarray]:
    """The columns that ``_squeeze`` has compressed."""
    data, at, out = np.frombuffer(zstandard.decompress(data), np.uint8), 0, []
    for kind, size in zip(kinds, sizes, strict=True):
        width = np.dtype(kind).itemsize
        out.append(np.frombuffer(data[at : at + size * width].reshape(width, size).T.tobytes(), kind))
        at += size * width
    return out


def _short(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word keys in 16 bits, and the hashes of those that do not fit."""
    return np.minimum(keys, RARE).astype(np.uint16), keys[keys >= RARE]


def _long(short: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The word keys that ``_short`` has cut."""
    keys = short.astype(np.uint64)
    keys[short == RARE] = hashes
    return keys


def _extended(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """64-bit keys of sequences that go on with one more word each."""
    key = sequences * np.uint64(0x9E3779B97F4A7C15) + words + np.uint64(1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        key = (key ^ (key >> np.uint64(shift))) * np.uint64(factor)
    return key ^ (key >> np.uint64(31))


class Sequences:
    """The sequences of ``order`` words that start at each word of a block, sorted by bucket.

    ``words`` are the keys of whole texts in a row, after one end token. A text follows an
    end token, and no sequence goes on after the next one. ``words[d]`` holds the sequences'
    words at place ``d`` and ``runs[d]`` tells, in sorted order, where their first ``d + 1``
    words change. ``sizes[b][d]`` counts these runs in the ``b``-th bucket that has any.
    """

    def __init__(self, words: np.ndarray, order: int, buckets: int):
        starts = len(words) - 1
        self.words, keys = [words[:-1]], [_extended(np.zeros(starts, np.uint64), words[:-1])]
        for place in range(1, order):
            word = np.append(words[place:], np.zeros(place - 1, np.uint64))[:starts]
            if place > 1:
                word = np.where(self.words[-1] <= END_KEY, np.uint64(NOTHING), word)
            self.words.append(word)
            keys.append(_extended(keys[-1], word))
        dealt_by = np.where(words[:-1] < HOT, keys[:2][-1], keys[0])
        bucket = (dealt_by >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        rank, bits = bucket, (64 - buckets.bit_length()) // order
        for key in keys:
            rank = rank << np.uint64(bits) | key >> np.uint64(64 - bits)
        # A stable order is the same on every machine.
        self.sorted = np.argsort(rank, kind="stable")
        bucket = bucket[self.sorted]
        self.runs, new = [], np.append(True, bucket[1:] != bucket[:-1])
        self.buckets = bucket[new]
        for key in keys:
            ordered = key[self.sorted]
            new = new | np.append(True, ordered[1:] != ordered[:-1])
            self.runs.append(new)
        self.sizes = np.stack([np.unique(bucket[run], return_counts=True)[1] for run in self.runs], axis=1)


def _walk(arcs: list[np.ndarray], failures: list[np.ndarray]) -> np.ndarray:
    """The log-probability of each token along one walk through the automaton.

    A state remembers up to ``len(arcs) - 1`` words before the token. ``arcs[d]`` holds the
    weight of each token's arc from the state of ``d`` words, NaN where there is none, and
    ``failures[d]`` that of the state's failure arc. The state of no words has all arcs.
    """
    state, out = 0, []
    for first in range(0, len(arcs[0]), WALK_TOKENS):
        part = slice(first, first + WALK_TOKENS)
        arc, failure = ([column[part].tolist() for column in columns] for columns in (arcs, failures))
        for i in range(len(arc[0])):
            passed, weight = 0.0, arc[state][i]
            while weight != weight:
                passed += failure[state][i]
                state -= 1
                weight = arc[state][i]
            out.append(passed + weight)
            if state < len(arc) - 1:
                state += 1
    return np.array(out)


def _size(texts: DataFrame) -> int:
    return texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]


@dataclass
class _Counted:
    """Blocks of texts with what the buckets have answered them, and the totals of the training texts.

    ``n`` and ``followers`` count the hot words and the different words after them. Their first
    place, that of no word, holds all tokens that are not hot and the number of their words.
    """

    blocks: DataFrame
    answers: DataFrame
    buckets: int
    n: np.ndarray
    followers: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.n.sum())

    @property
    def vocabulary(self) -> int:
        return int(self.followers[NOTHING] + (self.n[END_KEY:] > 0).sum())


def _read_block(path: str) -> tuple[pa.Table, np.ndarray]:
    """The documents of a block, and the keys of its words after one end token."""
    store, name = stores.locate(path)
    with store.open_input_file(name) as source:
        docs = pa.ipc.open_stream(source).read_all().combine_chunks()
    words, hashes = (docs[c].chunk(0).flatten().to_numpy() for c in ("words", "hashes"))
    return docs, np.append(np.uint64(END_KEY), _long(words, hashes))


def _count(rows: DataFrame, order: int) -> _Counted:
    """Counts the sequences of all ``learned`` rows and answers the blocks; rows are ``doc_id, learned, asked, text``."""
    buckets = 1 + _size(rows) // BUCKET_BYTES
    common, folder = _common_words(rows), session.run_dir(rows.sparkSession, "text-blocks")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Memo(lambda word: common.get(word) or xxhash.xxh64_intdigest(word) | 1 << 63).__getitem__
        first, blocks = TaskContext.get().partitionId() << 32, 0
        held, words, ends = [], array("Q"), [0]

        def written() -> pa.RecordBatch:
            docs = pa.Table.from_batches(held)
            keys = np.array(words, np.uint64)
            rare = np.append(0, np.cumsum(keys >= RARE))[ends]
            for name, offsets, values in zip(("words", "hashes"), (ends, rare), _short(keys), strict=True):
                docs = docs.append_column(name, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)))
            docs = docs.combine_chunks()
            with stores.new_file(folder, ".arrow") as (path, out), pa.ipc.new_stream(out, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(docs)
            return pa.RecordBatch.from_pydict({"block": [first + blocks], "path": [path]})

        for batch in batches:
            start, docs = 0, batch.select(["doc_id", "learned", "asked"])
            for row, text in enumerate(batch.column("text"), 1):
                words.extend(map(known, tokens(text.as_py())))
                ends.append(len(words))
                if len(words) >= BLOCK_TOKENS:
                    held.append(docs.slice(start, row - start))
                    yield written()
                    start, blocks = row, blocks + 1
                    held, words, ends = [], array("Q"), [0]
            held.append(docs.slice(start))
        if words:
            yield written()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, path in (row.values() for batch in batches for row in batch.to_pylist()):
            docs, words = _read_block(path)
            some = Sequences(words, order, buckets)
            learned = np.repeat(docs["learned"].to_numpy(), pc.list_value_length(docs["words"]).to_numpy())[some.sorted]
            n = np.add.reduceat(learned.astype(np.uint32), np.flatnonzero(some.runs[-1]), dtype=np.uint32)
            keys = [word[some.sorted][run] for word, run in zip(some.words, some.runs, strict=True)]
            begins = [before[run] for before, run in zip(some.runs, some.runs[1:], strict=False)]
            ends = np.cumsum(some.sizes, axis=0)
            data, hashes = [], []
            for start, end in zip((ends - some.sizes).tolist(), ends.tolist(), strict=True):
                parts = [slice(*ends) for ends in zip(start, end, strict=True)]
                short, rare = _short(np.concatenate([column[part] for column, part in zip(keys, parts, strict=True)]))
                data.append(_squeeze(short, *(column[part] for column, part in zip(begins, parts[1:], strict=True)), n[parts[-1]]))
                hashes.append(zstandard.compress(rare.tobytes()))
            columns = [some.buckets.astype(np.int64), np.full(len(data), block), some.sizes.tolist(), data, hashes]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["bucket", "block", "sizes", "data", "hashes"])

    def answer(asked: pa.Table) -> pa.Table:
        sizes = np.array(asked["sizes"].to_pylist())
        levels, begins, n = [[] for _ in range(order)], [[] for _ in range(order - 1)], []
        for size, data, hashes in zip(sizes, asked["data"].to_pylist(), asked["hashes"].to_pylist(), strict=True):
            short, *flags, counts = _columns(data, ["u2", *"?" * (order - 1), "u4"], [size.sum(), *size[1:], size[-1]])
            words = _long(short, np.frombuffer(zstandard.decompress(hashes), np.uint64))
            for level, part in zip(levels, np.split(words, np.cumsum(size)[:-1]), strict=True):
                level.append(part)
            for level, part in zip(begins, flags, strict=True):
                level.append(part)
            n.append(counts.astype(np.int64))
        levels, begins = [np.concatenate(level) for level in levels], [np.concatenate(level) for level in begins]
        # How often each run was counted, from the whole sequences to their first words.
        counted = [np.concatenate(n)]
        for begin in reversed(begins):
            counted.insert(0, np.add.reduceat(counted[0], np.flatnonzero(begin)))
        key, sums, followers, before = np.zeros(len(levels[0]), np.uint64), [], [], None
        for depth, words in enumerate(levels):
            parent = np.cumsum(begins[depth - 1]) - 1 if depth else slice(None)
            key = _extended(key[parent], words)
            _, first, same = np.unique(key, return_index=True, return_inverse=True)
            total = np.bincount(same, counted[depth]).astype(np.int64)
            if depth:
                seen = first[total > 0]
                followers.append(np.bincount(before[parent[seen]], minlength=before.max() + 1)[before])
            else:
                word = words[first]
                leading = first
            sums.append(total[same])
            before = same
        ends = np.cumsum(sizes, axis=0)
        data = [
            _squeeze(*(c[s:e] for columns in (sums, followers) for c, s, e in zip(columns, start, end, strict=False)))
            for start, end in zip(ends - sizes, ends, strict=True)
        ]
        # A hot word has sequences in many buckets, so its counts are added up later.
        own, after = sums[0][leading], followers[0][leading] if followers else np.zeros(len(leading), np.int64)
        hot = word < HOT
        totals = {
            "word": [NOTHING, *word[hot].tolist()],
            "n": [own[~hot].sum(), *own[hot]],
            "followers": [(own[~hot] > 0).sum(), *after[hot]],
        }
        rows = len(data)
        return pa.table(
            {
                "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()),
                "bucket": pa.array([*asked["bucket"].to_pylist(), None], pa.int64()),
                "data": pa.array([*data, None], pa.binary()),
                **{name: pa.array([None] * rows + [values], pa.list_(pa.int64())) for name, values in totals.items()},
            }
        )

    blocks = tables.saved(rows.mapInArrow(encode, "block bigint, path string"), "text-block-list")
    asked = blocks.repartition(max(1, blocks.count())).mapInArrow(ask, "bucket bigint, block bigint, sizes array<bigint>, data binary, hashes binary")
    totals = "word array<bigint>, n array<bigint>, followers array<bigint>"
    answered = asked.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(answer, f"block bigint, bucket bigint, data binary, {totals}")
    answers = tables.saved(answered, "sequence-counts")
    hot = answers.where("block IS NULL").select(F.explode(F.arrays_zip("word", "n", "followers")).alias("hot")).groupBy("hot.word")
    n, followers = np.zeros(HOT, np.int64), np.zeros(HOT, np.int64)
    for row in hot.agg(F.sum("hot.n").alias("n"), F.sum("hot.followers").alias("followers")).collect():
        n[row.word], followers[row.word] = row.n, row.followers
    return _Counted(blocks, answers.where("block IS NOT NULL").select("block", "bucket", "data"), buckets, n, followers)


def _score(rows: DataFrame, order: int) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of all ``asked`` rows under a model of all ``learned`` ones."""
    model = _count(rows, order)
    buckets, hot_n, hot_followers, places = model.buckets, model.n, model.followers, model.tokens + model.vocabulary + 1

    def read(block: pa.Table, answers: pa.Table) -> pa.Table:
        docs, words = _read_block(block["path"][0].as_py())
        some = Sequences(words, order, buckets)
        kinds = ["i8"] * (2 * order - 1)
        answered = [_columns(data, kinds, [*size, *size[:-1]]) for data, size in zip(answers.sort_by("bucket")["data"].to_pylist(), some.sizes, strict=True)]
        columns = [np.concatenate(column) for column in zip(*answered, strict=True)]
        hot = words < HOT
        common = words[hot].astype(np.int64)

        def at_ends(depth: int, column: np.ndarray, hot_counts: np.ndarray) -> np.ndarray:
            """A count of each sequence's first words, at the place of the last of these."""
            counts = np.zeros(len(words), np.int64)
            counts[some.sorted] = column[np.cumsum(some.runs[depth]) - 1]
            if not depth:
                counts[hot] = hot_counts[common]
            return np.append(np.zeros(depth, np.int64), counts)[: len(words)]

        exists, inside = np.arange(len(words)) > 0, np.append(False, words[:-1] != END_KEY)
        chance, before, after, arcs, failures = None, None, None, [], []
        for depth in range(order):
            n = at_ends(depth, columns[depth], hot_n)
            follow = at_ends(depth, columns[order + depth], hot_followers) if depth < order - 1 else n
            if not depth:
                seen, chance = n > 0, (n + 1) / places
                base = np.log10(chance)
                arcs.append(base)
                failures.append(np.zeros(len(words)))
            else:
                if depth > 1:
                    exists = np.append(False, exists[:-1]) & inside
                # What the arcs of a known context leave over goes to the shorter one; an unknown context passes everything on.
                state = exists & (before > 0)
                left = np.where(state, DISCOUNT * np.maximum(after, 1) / np.maximum(before, 1), 1)
                chance = np.where(state, np.maximum(n - DISCOUNT, 0) / np.maximum(before, 1), 0) + left * chance
                arcs.append(np.where(state & (n > 0), np.log10(chance), np.nan))
                failures.append(np.log10(left))
            before, after = (np.append(0, c[:-1]) for c in (n, follow))
        sizes = pc.list_value_length(docs["words"]).to_numpy().astype(np.int64)
        starts = 1 + np.cumsum(sizes) - sizes
        known, base, score = (np.add.reduceat(c, starts) for c in (seen.astype(np.int64), base, _walk(arcs, failures)))
        scored = pa.table([docs["doc_id"], *map(pa.array, (sizes, known, base, score))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])
        return scored.filter(docs["asked"])

    sums = StructType([rows.schema["doc_id"], *StructType.fromDDL("n_tokens bigint, n_known bigint, base_score double, score double")])
    blocks, answers = (df.repartition(buckets, "block").groupBy("block") for df in (model.blocks, model.answers))
    scored = blocks.cogroup(answers).applyInArrow(read, sums)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _column(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def train_and_score(docs: DataFrame, learned: Column, text: str | Column = "text", doc_id: str | Column = "doc_id", order: int = 3) -> DataFrame:
    """Scores every row of ``docs`` under a model of those where ``learned`` holds; see ``LanguageModel.score``.

    Each text is sent once, so this takes less room than a model that is trained first.
    """
    learned = F.coalesce(learned, F.lit(False))
    return _score(docs.select(_column(doc_id).alias("doc_id"), learned.alias("learned"), F.lit(True).alias("asked"), _column(text).alias("text")), order)


@dataclass
class LanguageModel:
    """A model of all n-grams of up to ``order`` words in ``texts``, which are counted when the model is used."""

    texts: DataFrame
    order: int

    @functools.cached_property
    def _counted(self) -> _Counted:
        return _count(self._rows("bigint"), self.order)

    def _rows(self, id_type: str | DataType) -> DataFrame:
        return self.texts.select(F.lit(None).cast(id_type).alias("doc_id"), F.lit(True).alias("learned"), F.lit(False).alias("asked"), "text")

    @property
    def tokens(self) -> int:
        return self._counted.tokens

    @property
    def vocabulary(self) -> int:
        return self._counted.vocabulary

    def score(self, docs: DataFrame, text: str | Column = "text", doc_id: str | Column = "doc_id") -> DataFrame:
        """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

        ``n_known`` counts tokens seen in training, which had ``train_tokens`` in all;
        ``base_score`` is the text's log10 probability by word counts alone and ``score``
        that by the automaton. A NULL or empty text is the end token alone. Repeated rows
        are scored once each.
        """
        rows = docs.select(_column(doc_id).alias("doc_id"), F.lit(False).alias("learned"), F.lit(True).alias("asked"), _column(text).alias("text"))
        return _score(rows.union(self._rows(rows.schema["doc_id"].dataType)), self.order)


def train(docs: DataFrame, text: str | Column = "text", order: int = 3) -> LanguageModel:
    """A model of every text of ``docs``."""
    return LanguageModel(docs.select(_column(text).alias("text")), order)
