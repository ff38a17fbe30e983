"""NDJSON files on shared storage: laid out byte for byte, and read as numbered lines.

Spark splits large text files across tasks, so a line's number in its file is rebuilt from
the split it was read in: every split counts its lines (one small aggregate row per split),
a running sum over the splits of each file gives each split's first line number, and a
line's number is that offset plus its position inside the split. No file is read by a
single task unless it is compressed with a codec that cannot be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def lay_out_files(files: DataFrame, path: str) -> None:
    """Write each file (file, content) unchanged into a folder ``file=<its name>`` under ``path``.

    The executors write through Spark, so any storage that it knows will do. Its text writer ends every
    row with a separator; a file's own last character serves as that. An empty file leaves no folder.
    """
    texts = files.select("file", F.col("content").cast("string").alias("text")).where("text <> ''")
    # Files end in a line feed or, without one, in one of few characters.
    for (last,) in texts.select(F.right("text", F.lit(1))).distinct().collect():
        own = texts.where(F.right("text", F.lit(1)) == last)
        body = F.expr("substring(text, 1, char_length(text) - 1)")
        own.select("file", body.alias("value")).write.mode("append").partitionBy("file").option("lineSep", last).text(path)


def read_ndjson_files(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Every line of the matching files under ``path`` as (file, line_number, text).

    ``file`` is the base name, or the name that :func:`lay_out_files` gave the folder. ``line_number`` is
    1-based and counts blank lines, and ``text`` is the line without its terminator (``\\n``, ``\\r\\n``
    or ``\\r``).
    """
    read = spark.read.option("pathGlobFilter", glob).text(path)
    lines = (
        read.select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("file" if "file" in read.columns else "_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("_block"),
            # Increases with the read order inside each task, and is the same when a lost
            # task is read again, since splits are assigned to tasks deterministically.
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("text"),
        )
    )
    splits = lines.groupBy("_path", "_block").agg(
        F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path",
        "_block",
        "_first_pos",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    numbered = lines.join(offsets, ["_path", "_block"])
    return numbered.select(
        "file",
        (F.col("_offset") + (F.col("_pos") - F.col("_first_pos")) + 1).cast("long").alias("line_number"),
        "text",
    )
