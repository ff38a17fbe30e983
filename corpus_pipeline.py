"""The corpus pipeline: from raw documents to piece ids for training.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it kept. Between the
stages, documents lie in Parquet files in the shared checkpoint folder, so a stage that fails is
repeated from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestack.llm import piece_codec, queries, quality_rules, secret_scan, simhash_dedup, source_mixing


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality rules accept."""
    # The row travels as one column, so no column of the documents clashes with a result.
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    judged = quality_rules.apply_quality_rules(rows, queries.trusted_documents(spark, sf_dir))
    return judged.where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id are one document, and one of them stays. A document without an id can't be
    told apart from others, so it stays.
    """
    groups = simhash_dedup.group_near_duplicates(docs, shingle=3, max_distance=2)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns)
    return named.union(docs.where("doc_id IS NULL"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking credentials by a mark; every document stays.

    Equal texts have equal findings, so these are looked up by text. That also serves documents without an id.
    """
    marked = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", "text", F.sha2("text", 256).alias("digest"))
    found = secret_scan.scan_secrets(marked, key="digest")
    live = found.where(F.exists("secrets", lambda s: s["live"])).dropDuplicates(["digest"])
    joined = marked.join(live, "digest", "left")
    text = F.when(F.col("secrets").isNull(), F.col("text")).otherwise(secret_scan.redact(F.col("text"), F.col("secrets")))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that a source's share follows the square root of its size."""
    rates = source_mixing.repetition_rates(source_mixing.tempered_weights(source_mixing.source_counts(docs)))
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("document"))
    return source_mixing.mix_sources(rows, rates).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into piece ids."""
    coded = piece_codec.encode_documents(docs, piece_codec.default_vocabulary(), keep_text=False)
    return coded.select("doc_id", "source", "lang", "ids", "restored")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{shared}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
