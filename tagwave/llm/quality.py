"""Text quality by compression.

Two zstandard dictionaries are built from labelled text, one good and one bad. A
text is compressed with each, block by block, so that the dictionaries matter in
every part of it. Text compresses better with the dictionary of its own kind; the
difference of the two sizes over their sum is mapped to a probability by a logistic
curve that is fitted on labelled texts outside the dictionaries.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tagwave.llm import tables
from tagwave.llm.memo import for_stage

BLOCK = 1024
DICTIONARY_BYTES = 112 << 10
LEVEL = 3
#: A dictionary sees so many blocks of its label and the curve so many texts at most, however many labels there are.
SAMPLE_BLOCKS = 12_000
SAMPLE_TEXTS = 20_000


def blocks(text: str | None) -> list[bytes]:
    """The UTF-8 bytes of a whole text in blocks; none for a NULL or empty text."""
    data = (text or "").encode()
    return [data[at : at + BLOCK] for at in range(0, len(data), BLOCK)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


@for_stage
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if len(dictionary) < 8:  # zstandard's least size
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def goodness(text: str | None, good: bytes, bad: bytes) -> float:
    """Between -1 and 1: how much smaller the text gets with the good dictionary; 0 for an empty text."""
    parts = blocks(text)
    if not parts:
        return 0.0
    with_good, with_bad = (sum([len(c.compress(p)) for p in parts]) for c in (_compressor(good), _compressor(bad)))
    return (with_bad - with_good) / (with_bad + with_good)


def fit_curve(values: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``(value, label)``; Newton steps on a lightly damped loss."""
    scale = float(np.std(values)) or 1.0
    x = np.stack([values / scale, np.ones(len(values))], axis=1)
    weights = np.zeros(2)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - 1e-3 * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        weights = weights + np.linalg.solve(curve, slope)
    return float(weights[0]) / scale, float(weights[1])


class QualityModel:
    """Two dictionaries and the curve that turns their difference into a probability."""

    def __init__(self, good: bytes, bad: bytes, slope: float, offset: float):
        self.good, self.bad, self.slope, self.offset = good, bad, slope, offset

    def score(self, text: str | Column = "text") -> Column:
        """Probability, from 0 to 1, that a text is good; NULL counts as an empty text."""
        raw = raw_score(text, self.good, self.bad)
        return 1 / (1 + F.exp(-(raw * self.slope + self.offset)))


def raw_score(text: str | Column, good: bytes, bad: bytes) -> Column:
    """``goodness`` of a text column."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([goodness(text.as_py(), good, bad) for text in texts], pa.float64())

    return score(F.col(text) if isinstance(text, str) else text)


def _sample(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``text, label, hash`` of some labelled documents, evenly chosen by the hash of their id.

    Even hashes are for the dictionaries: as many texts of each label as a dictionary
    takes blocks. Odd ones are for the curve and keep the mix of both labels, since
    the curve's offset is the odds of being good.
    Ids are chosen before texts are read, so the chosen list is short enough to
    send to every task and no text is shuffled.
    """
    key = F.xxhash64("doc_id", F.lit("half"))
    usable = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"), key.alias("hash"))
    even = F.pmod("hash", F.lit(2)) == 0
    good, bad = (usable.where(even & (F.col("label") == kind)).orderBy("hash").limit(SAMPLE_BLOCKS) for kind in (1, 0))
    picked = F.broadcast(good.unionByName(bad).unionByName(usable.where(~even).orderBy("hash").limit(SAMPLE_TEXTS)))
    return tables.saved(docs.join(picked, "doc_id").select("text", "label", "hash"), "labelled-sample")


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Learns from ``docs`` (``doc_id, text``) whose ``labels`` (``doc_id`` and ``label``) are 1, good, or 0, bad.

    Other labels, NULL included, are left out. Half of the documents, chosen by the
    hash of their id, feeds the dictionaries and the other half the curve. Both are
    sampled evenly by hash when they are large.
    """
    rows = _sample(docs.select("doc_id", "text"), labels, label)
    half = F.pmod("hash", F.lit(2))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            parts = [(block, label, key) for text, label, key in rows for block in blocks(text)]
            columns = zip(*parts, strict=True) if parts else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["block", "label", "hash"])

    kinds = (pa.binary(), pa.int32(), pa.int64())
    parts = rows.where(half == 0).mapInArrow(cut, "block binary, label int, hash bigint")
    dictionaries = []
    for kind in (1, 0):
        chosen = parts.where(F.col("label") == kind).orderBy(F.xxhash64("hash", "block"), "block").limit(SAMPLE_BLOCKS)
        samples = [row.block for row in chosen.collect()]
        random.Random(kind).shuffle(samples)
        dictionaries.append(build_dictionary(samples))
    good, bad = dictionaries
    scored = rows.where(half == 1).select(raw_score("text", good, bad).alias("x"), "label").toArrow()
    slope, offset = fit_curve(scored["x"].to_numpy(), scored["label"].to_numpy()) if len(scored) else (0.0, 0.0)
    return QualityModel(good, bad, slope, offset)
