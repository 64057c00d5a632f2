"""Turns raw documents into packed training sequences.

Low-quality documents go, one document of each near-duplicate group stays, secrets
are masked, and the rest is tokenised and packed. Each stage reads what the one
before has written, so a run that stops can be taken up at the last stage.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.llm import packing, queries, secret_scan, simhash, tables
from tagwave.llm.token_ids import tokenizer_file
from tagwave.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return docs.where(queries.quality_model(spark, sf_dir, docs).score() >= queries.GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps exactly one row of each group: the one with the smallest id, or any if none has an id.

    Ids may repeat or be missing, so each row is known by a key of its own.
    """
    row = "key of the row"
    keyed = tables.saved(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    by_id = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicates(keyed, doc_id=by_id)
    copies = groups.where(F.col("doc_id.row") != F.col("component_id.row")).select(F.col("doc_id.row").alias(row))
    return keyed.join(copies, row, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces each secret by the name of its kind; every document stays."""
    masked = docs.withColumn("text", secret_scan.mask_secrets("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the documents into training sequences without padding."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = tables.saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
