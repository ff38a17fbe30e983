"""The tables of a warehouse, in a database of Spark's catalog.

A write goes to a fresh folder first. The catalog then points the table there, or adds the folder as a
partition, in one statement. So a job that stops anywhere leaves the old table, and files that readers still
use are never removed. Appended rows are partitioned by batch, and a batch that the table already has is
not added again.

A table can keep the rows of a key together, in buckets. Windows, groups and joins over the key then read it
without a shuffle.

The tables outlive the session if its catalog does, as with a Hive metastore
(``spark.sql.catalogImplementation=hive``). All sessions of one application share the catalog in any case.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every field is quoted, so blanks at the ends and line breaks inside a text survive.
_CSV = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_COMPRESSED = {"compression": "zstd"}  # ids are random text, which only an entropy coder shortens
_BATCH = T.StructType([T.StructField("_batch", T.StringType()), T.StructField("_piece", T.IntegerType())])


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


class Buckets(NamedTuple):
    """Rows of the same ``key`` lie in the same of ``number`` buckets."""

    number: int
    key: str


class TableStore:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "ridestack_" + hashlib.sha256(self.root.encode()).hexdigest()[:16]
        self._held: dict[str, tuple[str, T.StructType, Buckets | None]] | None = None
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_text(self.root)}")

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}"

    @contextmanager
    def together(self) -> Iterator[None]:
        """Hold back the tables replaced inside the block, and publish them when it ends well.

        Reads through this store see the new content at once; all others see the old tables
        until then. If the block fails, the new content is given up.
        """
        self._held = {}
        try:
            yield
            held, self._held = self._held, None
            for name, content in held.items():
                self._publish(name, *content)
        finally:
            self._held = None

    def exists(self, name: str) -> bool:
        return bool(self._held and name in self._held) or self.spark.catalog.tableExists(self._name(name))

    def read(self, name: str) -> DataFrame:
        if self._held and name in self._held:
            return self._read_content(*self._held[name])
        if not self.exists(name):
            raise KeyError(f"table {name!r} does not exist under {self.root}")
        return self.spark.table(self._name(name)).drop(*_BATCH.names)

    def read_folder(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def _read_content(self, path: str, schema: T.StructType, buckets: Buckets | None) -> DataFrame:
        """The files of a folder; only a table tells Spark of their buckets, so there is one while they are looked up."""
        if buckets is None:
            return self.read_folder(path, schema)
        draft = f"draft_{uuid.uuid4().hex}"
        self._create(draft, schema, "parquet", path, partitioned=False, buckets=buckets)
        rows = self.spark.table(self._name(draft))
        self.spark.sql(f"DROP TABLE {self._name(draft)}")  # the files stay
        return rows

    def buckets(self, name: str) -> Buckets | None:
        """How the table keeps rows together, if it does."""
        about = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE EXTENDED {self._name(name)}").collect()}
        number = int(about.get("Num Buckets", 0))
        return Buckets(number, about["Bucket Columns"].strip("[]`")) if number > 0 else None

    def _write(self, df: DataFrame, path: str, buckets: Buckets | None, order: Sequence[str] = ()) -> None:
        """Parquet files in a new folder, each bucket sorted by ``order``."""
        if buckets is None:
            df.write.options(**_COMPRESSED).parquet(path)
            return
        draft = self._name(f"draft_{uuid.uuid4().hex}")  # Spark writes buckets only to tables
        rows = df.repartition(buckets.number, buckets.key).write.format("parquet").options(path=path, **_COMPRESSED)
        rows = rows.bucketBy(buckets.number, buckets.key)
        (rows.sortBy(*order) if order else rows).saveAsTable(draft)
        self.spark.sql(f"DROP TABLE {draft}")  # the files stay

    def _create(self, name: str, schema: T.StructType, source: str, path: str, partitioned: bool, buckets: Buckets | None = None) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        options = ", ".join(f"{_text(k)} {_text(v)}" for k, v in _CSV.items()) if source == "csv" else ""
        parts = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in _BATCH)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(name)} ({columns}{', ' + parts if partitioned else ''}) USING {source}"
            + (f" OPTIONS ({options})" if options else "")
            + (f" PARTITIONED BY ({', '.join(_BATCH.names)})" if partitioned else "")
            + (f" CLUSTERED BY (`{buckets.key}`) INTO {buckets.number} BUCKETS" if buckets else "")
            + f" LOCATION {_text(path)}")

    def _publish(self, name: str, path: str, schema: T.StructType, buckets: Buckets | None) -> None:
        if self.spark.catalog.tableExists(self._name(name)):
            same = [(f.name, f.dataType) for f in self.spark.table(self._name(name)).schema] == [(f.name, f.dataType) for f in schema]
            if same and self.buckets(name) == buckets:
                self.spark.sql(f"ALTER TABLE {self._name(name)} SET LOCATION {_text(path)}")
                return
            self.spark.sql(f"DROP TABLE {self._name(name)}")  # the files of a table with a location stay
        self._create(name, schema, "parquet", path, partitioned=False, buckets=buckets)

    def replace(self, name: str, df: DataFrame, buckets: Buckets | None = None) -> DataFrame:
        """Write ``df`` as the whole new content of the table and return it read back."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        self._write(df, path, buckets)
        if self._held is None:
            self._publish(name, path, df.schema, buckets)
        else:
            self._held[name] = (path, df.schema, buckets)
        return self._read_content(path, df.schema, buckets)

    def set_aside(self, name: str, df: DataFrame, buckets: Buckets | None = None) -> DataFrame:
        """Write ``df`` beside the table's files, without changing the table, and return it read back."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        self._write(df, path, buckets)
        return self._read_content(path, df.schema, buckets)

    def has_batch(self, name: str, batch: str) -> bool:
        if not self.exists(name):
            return False
        return not self.spark.sql(f"SHOW PARTITIONS {self._name(name)} PARTITION (_batch = {_text(batch)})").isEmpty()

    def read_batch(self, name: str, batch: str) -> DataFrame:
        """The rows of one batch; none if the table doesn't have it."""
        return self.spark.table(self._name(name)).where(F.col("_batch") == batch).drop(*_BATCH.names)

    def create(self, name: str, schema: T.StructType, source: str = "parquet", buckets: Buckets | None = None) -> None:
        """An empty table for batches, unless it exists."""
        self._create(name, schema, source, f"{self.root}/{name}/batches", partitioned=True, buckets=buckets)

    def append(self, name: str, df: DataFrame, batch: str, schema: T.StructType | None = None, source: str = "parquet",
               files_by: Sequence[str] = (), order: Sequence[str] = ()) -> str | None:
        """Add ``df`` as a batch. Returns its folder, or None if the table already has the batch.

        The folder may hold columns beyond ``schema`` (for instance provenance); readers of the table
        see only the schema's columns. With ``files_by``, each combination of those columns gets a file
        in a folder named after it; the columns stay in the file. In a table with buckets, each is sorted by
        ``order``.
        """
        self.create(name, schema or df.schema, source)
        if self.has_batch(name, batch):
            return None
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        copies = {f"of_{c}": F.col(c) for c in files_by}
        if copies:
            df = df.withColumns(copies).repartition(*copies)
        if source == "csv":
            df.write.partitionBy(*copies).options(**_CSV).csv(path)
        elif copies:
            df.write.partitionBy(*copies).options(**_COMPRESSED).parquet(path)
        else:
            self._write(df, path, self.buckets(name), order)
        folders = [path]
        if copies:  # one short name for each file of the batch
            listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            folders += sorted({os.path.dirname(f) for f in listed.inputFiles()})
        pieces = " ".join(f"PARTITION (_batch = {_text(batch)}, _piece = {n}) LOCATION {_text(f)}" for n, f in enumerate(folders))
        self.spark.sql(f"ALTER TABLE {self._name(name)} ADD {pieces}")
        return path
