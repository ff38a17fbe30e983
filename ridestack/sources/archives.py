"""Zip archives of NDJSON members, read as numbered text lines on the executors.

A zip file cannot be split, so the unit of parallelism is the archive: each task opens the
archives of its input partition with ``zipfile`` and streams out bounded chunks of lines. The
archives are spread over tasks by a hash of their path before unpacking, so many archives load
in parallel. ``binaryFile`` sources cap one archive at 2 GB.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestack import config, schemas

# The unpacking function ships to the Python workers with its code, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_PREFIX = "dataset/"
RESOURCE_FORK_PREFIX = "__MACOSX/"

# Rows handed back to Spark per Arrow batch while unpacking one archive.
_CHUNK_ROWS = 50_000


def member_lines(data: bytes) -> Iterator[tuple[str, int, str]]:
    """(member name without 'dataset/', 1-based line number, text) for the data members.

    Folder entries and resource-fork members are skipped; a final terminator does not start
    an extra line; blank lines are counted. A member is unpacked as its lines are read, so it
    may be much larger than the archive.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        for info in archive.infolist():
            name = info.filename
            if info.is_dir() or name.startswith(RESOURCE_FORK_PREFIX) or not name.startswith(MEMBER_PREFIX):
                continue
            member = name[len(MEMBER_PREFIX):]
            # The wrapper reads \r\n, a lone \r and \n as line ends, and hands all of them on as \n.
            with io.TextIOWrapper(archive.open(info), encoding="utf-8", errors="replace") as lines:
                for number, line in enumerate(lines, start=1):
                    yield member, number, line.removesuffix("\n")


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows: list[tuple[str, str, int, str]] = []
            for member, number, line in member_lines(bytes(content)):
                rows.append((path, member, number, line))
                if len(rows) >= _CHUNK_ROWS:
                    yield pd.DataFrame(rows, columns=["path", "file", "line_number", "text"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["path", "file", "line_number", "text"])


def archive_lines(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every line of the data members of every archive: (path, file, line_number, text).

    ``archives`` has the columns of a ``binaryFile`` scan (``path``, ``content``, ...).
    """
    src = archives.select("path", "content")
    n = partitions or archives.sparkSession.sparkContext.defaultParallelism
    src = src.repartition(n, "path")
    return src.mapInPandas(_unpack, schema=schemas.ARCHIVE_LINES)


def read_archives(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Scan a folder of landed zip archives."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)


def archive_entity(file_col: str = "file") -> F.Column:
    """The entity of an archive member, from its name (trip.json, users.json, ...)."""
    c = F.col(file_col)
    expr = None
    for entity, member in config.ENTITY_MEMBER_NAME.items():
        expr = F.when(c == F.lit(member), F.lit(entity)) if expr is None else expr.when(c == F.lit(member), F.lit(entity))
    return expr
