"""Bounded, repeatable samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(key, folds: int, fold: int):
    """Whether crc32 of the key, written as text, falls in the given fold. A null key is in fold
    0, so every row belongs to exactly one fold."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0)) == fold


def sample_keys(labels: DataFrame, key: str, label: str, per_label: int, seed: int = 17) -> DataFrame:
    """About `per_label` keys of each label value, or all keys of a smaller class.

    A key is chosen if its hash, as a number from 0 to 1, is below the share that is wanted of its
    class. So no class is gathered or sorted anywhere, and a re-run or a lost executor gives the
    same sample. Rows with a null key or label take no part; a repeated key counts once, with its
    smallest label. Labels are classes, so there are few of them, and their sizes are broadcast.
    """
    known = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.min(label).alias("label"))
    )
    sizes = known.groupBy(F.col("label").alias("class")).agg(F.count("*").alias("size"))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11).cast("double") / float(1 << 53)
    sized = known.join(F.broadcast(sizes), F.col("label") == F.col("class"))
    return sized.where(place * F.col("size") < per_label).select("key", "label")
