"""Incremental upkeep of the trip fact: recompute only the trips that a landed batch can change.

A batch changes a trip in two ways. It brings events of the trip, or it brings a version of its rider,
driver or car that holds at the trip's start. A new version takes its time from its neighbours and from
nothing else, so only trips that start within its own validity have to be looked at.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack import config
from ridestack.operators.history import same_key
from ridestack.plans import checks, core, staging
from ridestack.plans.warehouse import (
    DIMENSIONS,
    ENTITY_TABLES,
    RAW_TABLES,
    Warehouse,
    ingest_lines,
    publish_reports,
    rebuild_entity,
)

KEY = ("trip_id", "updated_at")
# Drivers and cars are looked up at local times, which are less than a day away from UTC.
MARGIN = dt.timedelta(days=1)


def changed_validity(dim: DataFrame, added: DataFrame, key: str) -> DataFrame:
    """(key, since, until): when the added versions of an entity hold; NULL is open.

    The first version of an entity holds since the entity's creation, which versions state
    differently, so its time is open to the past.
    """
    new = added.select(F.col(added.columns[0]).alias(key), "updated_at")
    first = F.col("valid_from").eqNullSafe(F.col("created_at"))
    return dim.join(new, [key, "updated_at"], "left_semi").select(
        F.col(key).alias("changed"), F.when(~first, F.col("valid_from")).alias("since"), F.col("valid_to").alias("until"))


def touched_trips(staged: DataFrame, dims: dict[str, DataFrame], added: dict[str, DataFrame]) -> DataFrame:
    """The ids of all trips that the added raw rows can change."""
    touched = [added["trips"].select(F.col("id").alias("trip_id"))]
    for entity, dim in dims.items():
        key = f"{entity.removesuffix('s')}_id"
        spans = changed_validity(dim, added[entity], key)
        near = (F.col("since").isNull() | (F.col("start_at") >= F.col("since") - F.lit(MARGIN))) & (
            F.col("until").isNull() | (F.col("start_at") < F.col("until") + F.lit(MARGIN)))
        touched.append(staged.join(spans, (F.col(key) == F.col("changed")) & near, "left_semi").select("trip_id"))
    return reduce(DataFrame.union, touched).distinct()


def compare(before: DataFrame, after: DataFrame, key: tuple[str, ...] = KEY) -> DataFrame:
    """The rows that differ, with ``change``: 'insert', 'update' or 'delete'.

    A deleted row has its earlier values, all others the later ones. NULL equals NULL.
    """
    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*(F.col(c).alias(f"{name}_{c}") for c in key), F.struct(*rows.columns).alias(name))

    change = (
        F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~F.col("old").eqNullSafe(F.col("new")), "update")
    )
    both = packed(before, "old").join(packed(after, "new"), same_key([(f"old_{c}", f"new_{c}") for c in key]), "full_outer")
    return both.select(F.coalesce("new", "old").alias("row"), change.alias("change")).where("change IS NOT NULL").select("row.*", "change")


def apply_batch(wh: Warehouse, lines: DataFrame, batch_id: str, as_of=None) -> DataFrame:
    """Land a batch, bring the stored fact up to date, and return the fact rows that changed.

    The rows are also kept as the table ``fact_changes``. The result equals a full rebuild. Landing a batch
    twice changes nothing the second time, also if the first run stopped half way: the batch's raw rows
    are looked up in the raw tables, whichever run stored them. A failed check leaves the fact, the
    dimensions and the reports as they were. Stored reports follow the fact.
    """
    ingest_lines(wh, lines, batch_id)
    added = {e: wh.store.read_batch(RAW_TABLES[e], batch_id) for e in config.ENTITIES}
    with wh.store.together():
        for entity in ("users", "drivers", "cars"):
            rebuild_entity(wh, entity)
        dims = wh.tables(DIMENSIONS)
        staged, fact = wh.table("staging_trips"), wh.table("fact_trips")
        buckets = wh.store.buckets("fact_trips")  # all that follows lies together by trip, and so isn't shuffled again
        touched = touched_trips(staged, dict(zip(("users", "drivers", "cars"), dims.values(), strict=True)), added)
        touched = wh.store.set_aside("fact_changes", touched, buckets)
        raw = wh.table("raw_trips").join(touched.withColumnRenamed("trip_id", "id"), "id", "left_semi")
        new_staged = wh.store.set_aside("staging_trips", staging.staging_trips(raw), buckets)
        new_fact = wh.store.set_aside("fact_trips", core.fact_trips(new_staged, *dims.values()), buckets)
        core_tables = {n: wh.table(n) for e in ("users", "drivers", "cars") for n in ENTITY_TABLES[e]}
        checks.enforce({**core_tables, "staging_trips": new_staged, "fact_trips": new_fact})
        changes = wh.store.replace("fact_changes", compare(fact.join(touched, "trip_id", "left_semi"), new_fact))
        changed = not changes.isEmpty()
        if changed:
            for name, old, new in (("staging_trips", staged, new_staged), ("fact_trips", fact, new_fact)):
                wh.store.replace(name, old.join(touched, "trip_id", "left_anti").select(*new.columns).union(new), buckets)
    if changed and wh.has("business_overview"):
        publish_reports(wh, as_of)
    return changes
