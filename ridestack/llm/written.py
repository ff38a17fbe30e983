"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def written(rows: DataFrame) -> DataFrame:
    """The rows, stored as Parquet and read again.

    Unlike a checkpoint, this also forgets what Spark has inferred about the columns, which in a loop
    grows with every step and slows down planning. It needs a shared checkpoint folder.
    """
    spark = rows.sparkSession
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{shared}/written-{uuid.uuid4()}"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
