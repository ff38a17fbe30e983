"""Readers for the parsed change logs and landed batches stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PARSED_TABLES = {"trips": "trip_log", "users": "riders", "drivers": "drivers", "cars": "cars"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_parsed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four parsed change logs (one row per exported line, with ``line_no``), by entity."""
    return {entity: read_table(spark, folder, name) for entity, name in PARSED_TABLES.items()}


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A landed batch of NDJSON lines: (file, line_number, text)."""
    return read_table(spark, folder, "landing_lines")


def read_landing_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Landed zip archives as a binary file scan returns them."""
    return read_table(spark, folder, "landing_archives")
