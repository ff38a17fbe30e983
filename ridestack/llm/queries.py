"""The operators bound to a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestack.llm import exact_topk as search
from ridestack.llm import language_id as languages
from ridestack.llm import minhash_dedup as minhash
from ridestack.llm import pii_surrogates as personal
from ridestack.llm import piece_codec as pieces
from ridestack.llm import quality_rules as quality
from ridestack.llm import secret_scan as secrets
from ridestack.llm import simhash_dedup as simhash
from ridestack.llm import source_mixing as mixing
from ridestack.llm import toxicity, url_filter, vector_codes
from ridestack.llm.labelled import in_fold, sample_keys


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """About 20,000 documents that people judged to be of good quality."""
    good = _table(spark, folder, "labels").where(F.col("quality") == 1)
    return sample_keys(good, "doc_id", "quality", quality.TRUSTED_DOCUMENTS).select(F.col("key").alias("doc_id"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Surface statistics and the keep-or-drop verdict of every document."""
    judged = quality.apply_quality_rules(_table(spark, folder, "documents"), trusted_documents(spark, folder))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential-like span of every document, and how many of them look live."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"))
    base = secrets.KINDS[:3]

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{name}") for kind, name in enumerate(base)),
        F.sha2(secrets.describe_spans(F.col("secrets"), base), 256).alias("base_sha256"),
        secrets.describe_spans(F.col("secrets"), secrets.KINDS).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).alias("n_live"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, replicated so that a source's share follows the square root of its size."""
    docs = _table(spark, folder, "documents")
    rates = mixing.repetition_rates(mixing.tempered_weights(mixing.source_counts(docs)))
    return mixing.mix_sources(docs, rates, copy="copy")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them restores the text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = pieces.encode_documents(docs, pieces.default_vocabulary(), keep_text=False)
    return coded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "restored")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic. A fifth of the documents is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document. A quarter of the documents is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = languages.fit(docs.where(~held_out))
    found = languages.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return simhash.group_near_duplicates(_table(spark, folder, "documents"), shingle=3, max_distance=2)


URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product, for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), search.quantize(F.col("embedding")).alias("vector"))
    return search.top_k(vectors.where(F.col("id") % 50 == 0), vectors, k=5)


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with surrogates for all personal data. The key comes from the setting
    `spark.ridestack.surrogateKey`, so that it can stay secret; by default it is a fixed word."""
    key = spark.conf.get("spark.ridestack.surrogateKey", "surrogates")
    return personal.replace_personal_data(_table(spark, folder, "documents"), key)


def vector_codes_with_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The four-byte code of each vector, its error, and the error of all vectors with its label."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), "label", vector_codes.whole_numbers(F.col("embedding"), 1024).alias("vector"))
    coded, books = vector_codes.compress_vectors(vectors, parts=4, entries=256, rounds=4)
    coded = coded.checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in books for entry in book.tolist() for x in entry)
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to, and whether it stands for the group."""
    groups = minhash.group_similar_documents(_table(spark, folder, "documents"), shingle=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
