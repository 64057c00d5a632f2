"""Quality rules whose limits follow the data.

Two fixed rules drop texts that are too short or mostly repeat themselves. The
others compare a text with its peers, the texts of the same language and source:
how long its words are, how many of its characters are symbols, how many lines and
words repeat. A value fails if it lies far outside the middle half of its peers.
Quartiles come from KLL sketches, whose size is fixed. Sketches of the sources of a
language merge into that of the language, which stands in for sources with few
texts, and those of all languages into one for everything.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tagwave.llm import tables
from tagwave.operators.joins import join_hot

SYMBOLS = b"#*$%&|<>"
WINDOW = 3
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: How far beyond the quartiles a value may lie: this many times their distance, plus what the metric tolerates.
FENCE = 3.0
#: What any group tolerates, so that a group of all but equal texts does not reject the slightest difference.
TOLERANCE = {"word_length": 1.0, "symbol_share": 0.05, "dup_line_share": 0.35, "repeat_share": 0.3}
#: Groups with fewer texts take their limits from the next larger group.
FEWEST_TEXTS = 200
SKETCH_SIZE = 400

FACTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def facts_of(text: str | None) -> tuple[int, ...]:
    """Counts in the order of ``FACTS``; all are 0 for a NULL or empty text.

    Words stand between ASCII white space. ``n_lines`` counts lines with a word and
    ``n_dup_lines`` those equal to an earlier one. ``n_repeat_words`` counts the words
    that lie in a run of three words found twice or more.
    """
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    found, repeated = Counter(windows), 0
    if len(found) < len(windows):
        again = np.fromiter((found[w] > 1 for w in windows), bool, len(windows))
        inside = np.zeros(len(words), bool)
        for i in range(WINDOW):
            inside[i : i + len(again)] |= again
        repeated = int(inside.sum())
    return (
        len(words),
        len(text or "") - len(raw) + sum(map(len, words)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
    )


def text_facts(text: str | Column) -> Column:
    """``facts_of`` a text column, as a struct."""

    @arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in FACTS)}>")
    def facts(texts: pa.Array) -> pa.Array:
        counts = np.array([facts_of(one) for one in texts.to_pylist()], np.int64).reshape(-1, len(FACTS))
        return pa.StructArray.from_arrays(list(map(pa.array, counts.T)), FACTS)

    return facts(F.col(text) if isinstance(text, str) else text)


def _quartiles(level: str) -> Column:
    """The quartiles of every metric by the sketches in struct ``level``; NULL if it has too few texts."""
    quartile = lambda metric, rank: F.kll_sketch_get_quantile_double(f"{level}.{metric}", F.lit(rank))
    pairs = [F.struct(quartile(m, 0.25).alias("low"), quartile(m, 0.75).alias("high")).alias(m) for m in TOLERANCE]
    return F.when(F.col(f"{level}.texts") >= FEWEST_TEXTS, F.struct(*pairs))


def adaptive_limits(texts: DataFrame) -> DataFrame:
    """``peers, quartiles``: the quartiles of each metric for every group ``peers`` (``lang, source``) of ``texts``.

    ``quartiles`` is NULL if even all texts together are too few to judge by.
    """
    sketched = F.struct(F.count(F.lit(1)).alias("texts"), *(F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in TOLERANCE))
    merged = F.struct(F.sum("own.texts").alias("texts"), *(F.kll_merge_agg_double(f"own.{m}", F.lit(SKETCH_SIZE)).alias(m) for m in TOLERANCE))
    # A language may be missing; within a struct it still equals itself.
    tongue = F.struct("peers.lang").alias("tongue")
    groups = tables.saved(texts.groupBy("peers").agg(sketched.alias("own")), "text-sketches").withColumn("tongue", tongue)
    near = join_hot(groups, groups.groupBy("tongue").agg(merged.alias("whole")), "tongue")
    rest = groups.agg(merged.alias("whole")).select(_quartiles("whole")).first()[0]
    far = [F.struct(F.lit(rest[m].low).alias("low"), F.lit(rest[m].high).alias("high")).alias(m) for m in TOLERANCE] if rest else []
    return near.select("peers", F.coalesce(_quartiles("own"), _quartiles("whole"), *([F.struct(*far)] if far else [])).alias("quartiles"))


def judge(
    docs: DataFrame,
    text: str | Column = "text",
    doc_id: str | Column = "doc_id",
    lang: str | Column = "lang",
    source: str | Column = "source",
) -> DataFrame:
    """One row per document: ``doc_id``, its ``FACTS``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under ``FEWEST_WORDS`` words, NULL and empty ones among
    them, or with more than half their words repeated. The rest is kept unless a metric
    lies outside the limits of its peers. A missing language or source is a group like
    any other. Repeated rows each return; other columns of ``docs`` are left out. Sketches
    are random within their error, so a text right at a limit may change sides between runs.
    """
    key, body, tongue, origin = (F.col(c) if isinstance(c, str) else c for c in (doc_id, text, lang, source))
    facts = docs.select(key.alias("doc_id"), F.struct(tongue.alias("lang"), origin.alias("source")).alias("peers"), text_facts(body).alias("facts"))
    rows = tables.saved(facts.select("doc_id", "peers", "facts.*"), "text-facts").withColumn(
        "base_failed", (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    )
    share = lambda part, whole: F.col(part) / F.greatest(whole, F.lit(1))
    measured = rows.withColumns(
        {
            "word_length": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
        }
    )
    judged = join_hot(measured, adaptive_limits(measured.where(~F.col("base_failed"))), "peers")
    outside = F.lit(False)
    for metric, tolerated in TOLERANCE.items():
        low, high = F.col(f"quartiles.{metric}.low"), F.col(f"quartiles.{metric}.high")
        room = FENCE * (high - low) + tolerated
        outside |= F.col(metric) > high + room
        if metric == "word_length":  # fewer symbols or repeats than usual are no fault
            outside |= F.col(metric) < low - room
    return judged.select("doc_id", *FACTS, "base_failed", (~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))).alias("kept"))
