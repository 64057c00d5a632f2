"""The jobs of this package over a folder of tables, each ``(spark, data_dir)``.

``data_dir`` holds ``documents`` (``doc_id, text``), ``labels`` (``doc_id, quality``),
``embeddings`` (``vec_id, embedding``) and ``pages`` (``page_id, url, html``) as
``<name>.parquet``. Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
Long results (ids, texts, spans) are returned as counts and digests, which compare
two runs cheaply; the functions that these jobs call return them in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave import session
from tagwave.llm import (
    byte_bpe,
    cover_tree,
    kmeans_tree,
    language_model,
    manifest,
    packing,
    prefix_trie,
    quality,
    quality_rules,
    secret_scan,
    simhash,
    tables,
    token_files,
    warc,
)
from tagwave.llm.token_ids import tokenizer_file
from tagwave.sources.tables import table_path

#: Texts count as good from this score on.
GOOD_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def id_remainder(doc_id: str, divisor: int) -> Column:
    """The CRC-32 of an id's decimal digits modulo ``divisor``; deals documents into folds."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor, F.lit(0))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into padding-free training sequences of up to 2048 tokens."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts, and where they stand."""
    spans = _table(spark, data_dir, "documents").select("doc_id", secret_scan.secret_spans("text").alias("spans"))
    basic = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return spans.select(
        "doc_id",
        *map(count, basic),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def whole_steps(vector: str, steps: int) -> Column:
    """A vector's components in whole steps of ``1 / steps``, rounded down; NULL where one is not finite."""
    value = lambda x: x.cast("double") * steps
    return F.transform(vector, lambda x: F.when(F.abs(value(x)) < float("inf"), F.floor(value(x))))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 largest inner products of every hundredth vector, in steps of 1/1024 per component."""
    found = cover_tree.nearest(_table(spark, data_dir, "embeddings"), whole_steps("embedding", 1024), F.col("vec_id") % 100 == 0, k=10)
    return found.withColumn("score", F.col("score").cast("long"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents in id order to compressed files and reads them back."""
    folder = session.run_dir(spark, "token-ids")
    files = token_files.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> quality.QualityModel:
    """A quality model learnt from the labelled ``docs`` outside the held-out fifth."""
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality").where(id_remainder("doc_id", 5) != 0)
    return quality.train(docs, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = _table(spark, data_dir, "documents")
    scored = docs.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), quality_model(spark, data_dir, docs).score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 largest inner products of every twentieth vector."""
    return kmeans_tree.nearest(_table(spark, data_dir, "embeddings"), F.col("embedding"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash group of every document."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under a model of six sevenths of them."""
    held_out = id_remainder("doc_id", 7) == 2
    docs = _table(spark, data_dir, "documents")
    scored = language_model.train_and_score(docs, learned=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to web archives, equal payloads once, and reads the archives back."""
    archives = warc.write_archives(_table(spark, data_dir, "pages"), session.run_dir(spark, "web-archives"))
    return warc.read_archives(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def byte_level_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document with byte-level BPE and decodes the ids again."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = _table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode_text("text", ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids("ids", ranks), 256).alias("decoded_sha256"),
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle proof for every document, tried on a seventh whose ``n_chars`` was changed by one."""
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    changed = manifest.row_digest(*(F.col(c) + 1 if c == "n_chars" else c for c in fields))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "lang", manifest.row_digest(*fields).alias("digest"), F.when(id_remainder("doc_id", 7) == 0, changed).alias("changed")
    )
    proven = manifest.manifest(docs, "digest")
    text = lambda digest: F.lower(F.hex(digest))
    result = proven.select(
        "row.doc_id",
        *(text(c).alias(c) for c in ("leaf", "subroot", "root")),
        F.sha2(manifest.siblings("proof"), 256).alias("proof_sha256"),
        text(manifest.folded(F.coalesce("row.changed", "leaf"), "proof")).alias("folded_root"),
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether they keep it."""
    return quality_rules.judge(_table(spark, data_dir, "documents")).drop("n_lines")


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations; each takes up to 3 first turns from the first conversation of its twenty."""
    own = tables.saved(prefix_trie.turn_lists(_table(spark, data_dir, "conversations")), "turn-lists")
    taken = F.coalesce(F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4, F.lit(0)).cast("int")
    first = own.where(F.col("conv_id") % 20 == 0).select(F.col("conv_id").alias("leader"), F.slice("turns", 1, 3).alias("first_turns"))
    both = own.withColumn("leader", F.col("conv_id") - F.col("conv_id") % 20).join(first, "leader", "left")
    head = F.slice(F.coalesce("first_turns", F.array().cast(own.schema["turns"].dataType)), F.lit(1), taken)
    rest = F.slice("turns", taken + 1, F.size("turns"))
    return prefix_trie.prefix_trie(both.select("conv_id", F.concat(head, rest).alias("turns")))
