"""The warehouse jobs: load change logs, land batches, rebuild history and the fact, check
keys and publish the reports.

Tables of one database, with their files under one root folder (see :mod:`ridestack.plans.store`):

* ``raw_trips``, ``raw_users``, ``raw_drivers``, ``raw_cars`` - append-only change logs, by batch;
  the files of a batch also carry the landed file and line each row came from;
* ``scd2_*``, ``staging_trips`` - staging tables, replaced on every rebuild;
* ``dim_*``, ``fact_trips`` - core tables, replaced on every rebuild;
* one table for each report, replaced on every full refresh;
* ``rejects``, ``archive_rejects`` - quarantined lines, CSV, one file per landed file;
* ``ingest_report`` - line counts per landed batch (``batch_id``) and file, one set per run.

Every step is idempotent: the initial load only fills missing raw tables, appends skip keys
already stored (and whole batches already committed), and rebuilds recompute from the raw
tables. A job stopped anywhere and started again therefore ends in the same state.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestack import config, schemas
from ridestack.operators.history import partitions_for, together_by, unseen_versions
from ridestack.plans import checks, core, reports, staging
from ridestack.plans.raw import RAW_KEYS, initial_raw
from ridestack.plans.store import Buckets, TableStore
from ridestack.sources.ndjson import conform_records, parse_lines, quarantine_rejects, status_counts

RAW_TABLES = {"trips": "raw_trips", "users": "raw_users", "drivers": "raw_drivers", "cars": "raw_cars"}
DIMENSIONS = ("dim_users", "dim_drivers", "dim_cars")
REPORTS_AT_ONCE = 4
MOST_DAY_RANGES = 50  # a longer filter would cost more than it saves
TARGETS = ("all", *config.ENTITIES)


class MissingTableError(RuntimeError):
    """A table the job depends on has not been built."""


class Warehouse:
    """The stored tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root
        self.store = TableStore(spark, root, database)

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def has(self, name: str) -> bool:
        return self.store.exists(name)

    def tables(self, names: Sequence[str]) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}


# ---------------------------------------------------------------------------- roots


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh local folder, which is also
    made its checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ridestack-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """An empty warehouse in a fresh folder under the shared root."""
    app = spark.sparkContext.applicationId
    return Warehouse(spark, f"{shared_root(spark)}/ridestack-{app}/{purpose}-{uuid.uuid4().hex[:12]}")


# ---------------------------------------------------------------------------- loading


def load_initial(wh: Warehouse, parsed: Mapping[str, DataFrame], entities: Sequence[str] = config.ENTITIES) -> None:
    """Initial load of parsed change logs into the raw tables that do not exist yet."""
    for entity in entities:
        name = RAW_TABLES[entity]
        if not wh.has(name):
            keys, buckets = RAW_KEYS[entity], partitions_for(parsed[entity])
            wh.store.create(name, schemas.RAW_SCHEMAS[entity], buckets=Buckets(buckets, keys[0]))
            wh.store.append(name, initial_raw(entity, parsed[entity], buckets), "initial", schemas.RAW_SCHEMAS[entity], order=keys)


def create_missing_raw_tables(wh: Warehouse, entities: Sequence[str] = config.ENTITIES) -> None:
    """Create an empty raw table for each entity that has none, so that a warehouse can be
    started from landed files alone."""
    buckets = wh.spark.sparkContext.defaultParallelism
    for entity in entities:
        wh.store.create(RAW_TABLES[entity], schemas.RAW_SCHEMAS[entity], buckets=Buckets(buckets, RAW_KEYS[entity][0]))


def entity_by_suffix(file_col: str = "file") -> Column:
    """Entity of a landed file from its name suffix (_trip.json, _users.json, ...)."""
    c = F.col(file_col)
    expr = None
    for entity, suffix in config.ENTITY_FILE_SUFFIX.items():
        cond = c.endswith(suffix)
        expr = F.when(cond, F.lit(entity)) if expr is None else expr.when(cond, F.lit(entity))
    return expr


def stored_near(stored: DataFrame, batch: DataFrame, at: str = "updated_at") -> DataFrame:
    """The stored rows of the days that a batch touches.

    Only those are shuffled for the comparison. The files of landed batches are sorted by ``at``, so Parquet
    also skips their pages of other days. Neighbouring days make one range; if a batch touches very many days, the narrowest gaps are read too.
    """
    days = sorted(r[0] for r in batch.select(F.to_date(at).alias("day")).where("day IS NOT NULL").distinct().collect())
    starts = days[:1] + [b for a, b in sorted(
        sorted(zip(days, days[1:]), key=lambda gap: gap[1] - gap[0], reverse=True)[: MOST_DAY_RANGES - 1]) if (b - a).days > 1]
    near = F.lit(False)
    for first, after in zip(starts, [*starts[1:], None]):
        last = max(d for d in days if after is None or d < after)
        near = near | ((F.col(at) >= F.lit(_midnight(first))) & (F.col(at) < F.lit(_midnight(last + dt.timedelta(days=1)))))
    return stored.where(near)


def _midnight(day: dt.date) -> Column:
    return F.lit(day).cast(T.TimestampNTZType())


def append_versions(
    wh: Warehouse,
    entity: str,
    records: DataFrame,
    batch_id: str,
    source: Sequence[str] = ("file",),
) -> DataFrame | None:
    """Append the batch records whose (id, updated_at) is not stored yet to the entity's raw
    table, the earliest (source, line_number) per key winning. Returns the appended rows (raw
    columns followed by their source columns and line number), or None when this batch id
    was already committed to the table."""
    raw_name = RAW_TABLES[entity]
    if not wh.has(raw_name):
        raise MissingTableError(f"{raw_name} must be loaded before batches are landed")
    order = [*source, "line_number"]
    keys = RAW_KEYS[entity]
    if wh.store.has_batch(raw_name, batch_id):
        return None
    buckets = wh.store.buckets(raw_name)
    stored = stored_near(wh.table(raw_name).select(*keys), records)
    fresh = unseen_versions(records, stored, keys, order, buckets.number if buckets else None)
    raw_schema = schemas.RAW_SCHEMAS[entity]
    folder = wh.store.append(
        raw_name, fresh.select(*raw_schema.fieldNames(), *order), batch_id, raw_schema, order=["updated_at"]
    )
    full = T.StructType(
        raw_schema.fields + [T.StructField(c, records.schema[c].dataType) for c in order]
    )
    return wh.store.read_folder(folder, full)


def ingest_lines(
    wh: Warehouse,
    lines: DataFrame,
    batch_id: str,
    source: Sequence[str] = ("file",),
    entity: Column | None = None,
    entities: Sequence[str] = config.ENTITIES,
    rejects_table: str = "rejects",
) -> DataFrame:
    """Land a batch of lines: quarantine bad lines, append unseen versions, report per file.

    ``lines`` has the ``source`` columns (which name a landed file), ``line_number`` and
    ``text``; ``entity`` names each line's entity (by default from the file-name suffix).
    Only lines of ``entities`` are landed. Returns, per landed file, the valid (repaired
    included), repaired and invalid line counts and the rows appended to its raw table.
    Within the batch the earliest (source, line_number) of a key wins; keys already stored
    are skipped, and a batch id already committed to a table is not applied again.
    """
    source = list(source)
    order = [*source, "line_number"]
    tagged = lines.withColumn("_entity", entity if entity is not None else entity_by_suffix(source[-1]))
    parsed_frames: list[DataFrame] = []
    appended_frames: list[DataFrame] = []
    persisted: list[DataFrame] = []
    reject_schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in source]
        + [T.StructField("line_number", T.LongType()), T.StructField("raw_text", T.StringType())]
    )

    def keep(name: str, parsed: DataFrame) -> None:
        """Count the lines, and store the rejects unless this batch already did for this entity."""
        kept = parsed.select(*source, "line_number", "stripped", "status")
        parsed_frames.append(kept)
        wh.store.append(rejects_table, quarantine_rejects(kept, source), f"{batch_id}:{name}", reject_schema, "csv", source)

    if set(entities) == set(config.ENTITIES):
        # Files of no known entity can't be loaded, but their lines are counted and judged.
        keep("other", parse_lines(tagged.filter(F.col("_entity").isNull())))
    for name in entities:
        parsed = (
            parse_lines(tagged.filter(F.col("_entity") == F.lit(name)), schemas.LINE_SCHEMAS[name])
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        persisted.append(parsed)
        keep(name, parsed)
        records = conform_records(parsed, name, source)
        written = append_versions(wh, name, records, batch_id, source)
        if written is not None:
            appended_frames.append(written.groupBy(*source).agg(F.count(F.lit(1)).alias("appended")))

    parsed_all = parsed_frames[0]
    for p in parsed_frames[1:]:
        parsed_all = parsed_all.unionByName(p)
    counts = status_counts(parsed_all, source)
    if appended_frames:
        appended = appended_frames[0]
        for a in appended_frames[1:]:
            appended = appended.unionByName(a)
        report = counts.join(appended, source, "left")
    else:
        report = counts.withColumn("appended", F.lit(None).cast(T.LongType()))
    report = report.withColumn("appended", F.coalesce(F.col("appended"), F.lit(0).cast(T.LongType())))
    # The report is written so that it survives the persisted parses being released.
    report = report.select(F.lit(batch_id).alias("batch_id"), *source, "valid", "repaired", "invalid", "appended")
    folder = wh.store.append("ingest_report", report, uuid.uuid4().hex)
    for p in persisted:
        p.unpersist()
    return wh.store.read_folder(folder, report.schema).drop("batch_id")


# ---------------------------------------------------------------------------- rebuilding


def rebuild_entity(wh: Warehouse, entity: str) -> DataFrame:
    """Replace the staging and core tables of one entity from its raw table; return the
    rebuilt core table (the dimension, or the fact for trips)."""
    if entity == "users":
        s = wh.store.replace("scd2_users", staging.scd2_users(wh.table("raw_users")))
        return wh.store.replace("dim_users", core.dim_users(s))
    if entity == "drivers":
        s = wh.store.replace("scd2_drivers", staging.scd2_drivers(wh.table("raw_drivers")))
        return wh.store.replace("dim_drivers", core.dim_drivers(s))
    if entity == "cars":
        s = wh.store.replace("scd2_cars", staging.scd2_cars(wh.table("raw_cars")))
        return wh.store.replace("dim_cars", core.dim_cars(s))
    if entity == "trips":
        missing = [d for d in DIMENSIONS if not wh.has(d)]
        if missing:
            raise MissingTableError(f"the trip fact needs the dimensions {missing}")
        raw, buckets = wh.table("raw_trips"), wh.store.buckets("raw_trips")
        needed = partitions_for(raw)
        if buckets is None or 2 * buckets.number < needed:  # the log has outgrown its buckets
            raw, buckets = together_by(raw, "id", needed), Buckets(needed, "id")
        by_trip = buckets._replace(key="trip_id")
        staged = wh.store.replace("staging_trips", staging.staging_trips(raw), by_trip)
        dims = wh.tables(DIMENSIONS)
        return wh.store.replace("fact_trips", core.fact_trips(staged, *dims.values()), by_trip)
    raise ValueError(f"unknown entity {entity!r}")


def rebuild_all(wh: Warehouse) -> DataFrame:
    for entity in ("users", "drivers", "cars", "trips"):
        fact = rebuild_entity(wh, entity)
    return fact


ENTITY_TABLES = {
    "users": ("scd2_users", "dim_users"),
    "drivers": ("scd2_drivers", "dim_drivers"),
    "cars": ("scd2_cars", "dim_cars"),
    "trips": ("staging_trips", "fact_trips"),
}


def check(wh: Warehouse, entities: Sequence[str] = config.ENTITIES) -> None:
    """Run the data tests on the staging and core tables of ``entities``."""
    names = [n for e in entities for n in ENTITY_TABLES[e]]
    checks.enforce(wh.tables(names))


# ---------------------------------------------------------------------------- views


def report_views(wh: Warehouse, as_of=None) -> dict[str, DataFrame]:
    """The nineteen analytics reports over the stored fact and dimensions."""
    fact = wh.table("fact_trips")
    users, drivers, cars = (wh.table(d) for d in DIMENSIONS)
    as_of = as_of or dt.date.today()
    return {
        "business_overview": reports.business_overview(fact),
        "revenue_by_country": reports.revenue_by_country(fact),
        "revenue_over_time": reports.revenue_over_time(fact),
        "driver_performance": reports.driver_performance(fact),
        "driver_changes_summary": reports.driver_changes_summary(fact),
        "car_type_performance": reports.car_type_performance(fact),
        "user_behavior": reports.user_behavior(fact),
        "user_distribution": reports.user_distribution(users, fact),
        "trips_by_hour": reports.trips_by_hour(fact),
        "trips_by_weekday": reports.trips_by_weekday(fact),
        "top_routes_by_country": reports.top_routes_by_country(fact),
        "hotspots_start": reports.hotspots_start(fact),
        "hotspots_end": reports.hotspots_end(fact),
        "price_distribution": reports.price_distribution(fact),
        "trip_completion_stats": reports.trip_completion_stats(fact),
        "effective_duration_distribution": reports.effective_duration_distribution(fact),
        "country_summary": reports.country_summary(fact, users, drivers),
        "tenure_distribution": reports.tenure_distribution(users, drivers, cars, as_of),
        "trips_with_reason": reports.trips_with_reason(fact),
    }


def publish_reports(wh: Warehouse, as_of=None) -> list[str]:
    """Store the reports as tables of the warehouse's database, all at once.

    Any session that uses the database can query them by name; this one can do so right away. They
    are rebuilt with every full refresh.
    """
    views = report_views(wh, as_of)
    with wh.store.together():
        # The reports are small and independent, so several are computed at a time.
        with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
            list(pool.map(wh.store.replace, views, views.values()))
    for name in views:
        wh.table(name).createOrReplaceTempView(name)
    return list(views)


def open_session(wh: Warehouse) -> SparkSession:
    """A new session in which the warehouse's tables and reports go by their plain names."""
    session = wh.spark.newSession()
    session.sql(f"USE {wh.store.database}")
    return session


# ---------------------------------------------------------------------------- refresh


def refresh(
    wh: Warehouse,
    lines: DataFrame,
    batch_id: str,
    target: str = "all",
    as_of=None,
    **landing,
) -> DataFrame:
    """Land a batch and rebuild what depends on it.

    ``landing`` is passed on to :func:`ingest_lines` (for instance the source columns and
    entity of archive members).

    ``all`` lands every entity, rebuilds every staging and core table, runs the data tests and
    publishes the reports; it returns the fact. A single entity lands only its own lines
    and rebuilds only its own tables, returning its dimension (or the fact for ``trips``,
    which needs the dimensions to exist). An unknown target, or a missing dimension, fails
    before anything is written.
    """
    if target not in TARGETS:
        raise ValueError(f"unknown refresh target {target!r}; expected one of {TARGETS}")
    if target == "trips":
        missing = [d for d in DIMENSIONS if not wh.has(d)]
        if missing:
            raise MissingTableError(f"refreshing trips needs the dimensions {missing}")
    entities = config.ENTITIES if target == "all" else (target,)
    ingest_lines(wh, lines, batch_id, entities=entities, **landing)
    # A failed check leaves every rebuilt table as it was.
    with wh.store.together():
        result = rebuild_all(wh) if target == "all" else rebuild_entity(wh, target)
        check(wh, entities)
    if target == "all":
        publish_reports(wh, as_of)
    return result


def batch_id_for(*parts: str) -> str:
    """A stable id for a landed batch from what identifies it (paths, sizes, times)."""
    return hashlib.sha256("\x1f".join(parts).encode("utf-8")).hexdigest()[:24]


def input_signature(spark: SparkSession, paths: Sequence[str]) -> str:
    """Stable signature of input files: path, length and modification time of each."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        for st in fs.listStatus(hp):
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return batch_id_for(*sorted(parts))


def parquet_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")
