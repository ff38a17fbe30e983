"""Structured Streaming job that appends landed trip lines to the raw trip table.

Each micro-batch is handled by ``foreachBatch``: lines are classified and parsed, rejects
are quarantined, and unseen (id, updated_at) keys are appended, the earliest (file,
line_number) of the micro-batch winning and keys stored by earlier micro-batches keeping their
first values. Spark's checkpoint records which input files were read; every write of a
micro-batch is committed to the tables together with the micro-batch id, so a micro-batch that
is replayed after a stop is recognised and not applied twice. Stopping the query at any point
and starting it again with the same checkpoint location therefore gives the same table as one
uninterrupted run.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridestack import config, schemas
from ridestack.plans.warehouse import Warehouse, append_versions
from ridestack.sources.ndjson import conform_records, parse_lines, quarantine_rejects

STREAM_REJECTS = "stream_rejects"


def landing_line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines (file, line_number, text) as a stream of the Parquet file or folder at ``path``.

    A file stream reads folders, so a single file is streamed as its folder, filtered by the file's name.
    All files that have landed since the last micro-batch make up the next one, so that the first
    line of a key is found in whatever file it lies; ``files_per_trigger`` bounds their number.
    """
    stream = spark.readStream.schema(schemas.LANDING_LINES)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(location) and files.getFileStatus(location).isFile():
        return stream.option("pathGlobFilter", location.getName()).parquet(location.getParent().toString())
    return stream.parquet(path)


def _apply_batch(wh: Warehouse, token_prefix: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        token = f"{token_prefix}-{batch_id}"
        parsed = parse_lines(batch, schemas.LINE_TRIPS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            wh.store.append(STREAM_REJECTS, quarantine_rejects(parsed), token, schemas.REJECTS, "csv", ["file"])
            append_versions(wh, "trips", conform_records(parsed, "trips"), token)
        finally:
            parsed.unpersist()

    return apply


def start_trip_landing(
    wh: Warehouse,
    lines: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending the trip lines of a line stream to ``raw_trips`` of ``wh``.

    ``available_now`` processes what has landed and stops; otherwise the query keeps running
    with the given processing-time trigger.
    """
    trips = lines.filter(F.col("file").endswith(config.ENTITY_FILE_SUFFIX["trips"]))
    # Micro-batch ids restart with every new checkpoint, so the tokens are scoped by it.
    prefix = "stream-" + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]
    writer = trips.writeStream.foreachBatch(_apply_batch(wh, prefix)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
