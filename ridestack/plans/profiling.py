"""Profiling of the parsed change logs, before any deduplication.

``parsed`` maps entity to DataFrame: trips -> trip_log, users -> riders, drivers -> drivers,
cars -> cars (one row per exported line, with ``line_no``).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestack import config
from ridestack.functions import has_text, round2
from ridestack.operators import profile
from ridestack.operators.history import first_per_key, first_together

TABLE_NAMES = {"trips": "trip_log", "users": "riders", "drivers": "drivers", "cars": "cars"}
ID_COLUMNS = {"trips": "id", "users": "id", "drivers": "id", "cars": "_id"}
ORDER = ("trips", "users", "drivers", "cars")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_overview(parsed: Mapping[str, DataFrame]) -> DataFrame:
    return _union([profile.column_fill(parsed[e], TABLE_NAMES[e]) for e in ORDER])


def key_quality(parsed: Mapping[str, DataFrame]) -> DataFrame:
    return _union([profile.key_quality(parsed[e], TABLE_NAMES[e], ID_COLUMNS[e]) for e in ORDER])


def null_counts(parsed: Mapping[str, DataFrame]) -> DataFrame:
    return _union([profile.missing_counts(parsed[e], TABLE_NAMES[e], exclude=("line_no",)) for e in ORDER])


def duplicate_keys(parsed: Mapping[str, DataFrame]) -> DataFrame:
    return _union(
        [profile.duplicate_key_rows(parsed[e], TABLE_NAMES[e], [ID_COLUMNS[e], "updated_at"]) for e in ORDER]
    )


def created_date_range(parsed: Mapping[str, DataFrame]) -> DataFrame:
    return _union([profile.value_range(parsed[e], TABLE_NAMES[e], "created_at") for e in ORDER])


def quality_summary(parsed: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for e in ORDER:
        df = parsed[e]
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                profile.missing_total(df, exclude=("line_no",)).alias("nulls_total"),
                F.min("created_at").alias("date_min"),
                F.max("created_at").alias("date_max"),
            ).select(F.lit(TABLE_NAMES[e]).alias("table_name"), "rows", "nulls_total", "date_min", "date_max")
        )
    return _union(frames)


def foreign_key_coverage(parsed: Mapping[str, DataFrame]) -> DataFrame:
    trips = parsed["trips"]
    return _union(
        [
            profile.key_coverage(trips.select("driver"), parsed["drivers"].select("id"), "driver"),
            profile.key_coverage(trips.select("car"), parsed["cars"].select("_id"), "car"),
            profile.key_coverage(trips.select("user"), parsed["users"].select("id"), "user"),
        ]
    )


def orphan_trip_drivers(trip_log: DataFrame, drivers: DataFrame) -> DataFrame:
    return profile.orphan_values(trip_log.select("driver"), drivers.select("id")).toDF("driver")


def distinct_reasons(trip_log: DataFrame) -> DataFrame:
    return trip_log.select("reason").distinct()


def busiest_trip_id(trip_log: DataFrame) -> DataFrame:
    """One-row frame with the id of the trip with most logged events (smallest id on ties)."""
    counts = trip_log.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min_by("id", F.struct((-F.col("_n")).alias("_neg"), F.col("id").alias("_id"))).alias("id"))


def entity_history(trip_log: DataFrame, trip_id: str | DataFrame) -> DataFrame:
    """Every logged event of one trip (exact id), by update time (NULL last), then line.

    ``trip_id`` is a string, or a one-row frame with an ``id`` column chosen by Spark.
    """
    if isinstance(trip_id, str):
        rows = trip_log.filter(F.col("id") == F.lit(trip_id))
    else:
        rows = trip_log.join(F.broadcast(trip_id.select("id")), "id", "left_semi")
    return rows.select(*trip_log.columns).orderBy(F.col("updated_at").asc_nulls_last(), "line_no")


def sample_trip_per_reason(trip_log: DataFrame, reasons=config.FAILURE_REASONS) -> DataFrame:
    """One example trip id per failure reason: the smallest, pre-aggregated per partition."""
    return (
        trip_log.filter(F.col("reason").isin(*reasons) & F.col("id").isNotNull())
        .groupBy("reason")
        .agg(F.min("id").alias("id"))
        .orderBy("reason")
    )


def _priced_trips(trip_log: DataFrame) -> DataFrame:
    price = F.col("price")
    return (
        trip_log.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.bool_or(price.isNotNull() & ~F.isnan(price)).alias("_priced"))
    )


def price_coverage(trip_log: DataFrame) -> DataFrame:
    per_trip = _priced_trips(trip_log)
    agg = per_trip.agg(F.count(F.lit(1)).alias("total_trips"), F.count_if("_priced").alias("trips_with_price"))
    pct = F.when(
        F.col("total_trips") > 0,
        round2(F.col("trips_with_price").cast(T.DecimalType(20, 0)) * F.lit(100) / F.col("total_trips").cast(T.DecimalType(20, 0))),
    )
    return agg.select(
        "total_trips",
        "trips_with_price",
        (F.col("total_trips") - F.col("trips_with_price")).alias("trips_without_price"),
        pct.alias("pct_with_price"),
    )


def unpriced_reasons(trip_log: DataFrame) -> DataFrame:
    unpriced = _priced_trips(trip_log).filter(~F.col("_priced")).select("id")
    rows = trip_log.filter(F.length("reason") > 0).join(unpriced, "id", "left_semi")
    grouped = rows.groupBy("reason").agg(F.countDistinct("id").alias("trips_count"))
    # The total is a scalar subquery: Spark runs the one-row aggregate once and inlines it.
    total = grouped.agg(F.sum("trips_count")).scalar()
    pct = round2(F.col("trips_count").cast(T.DecimalType(20, 0)) * F.lit(100) / total.cast(T.DecimalType(20, 0)))
    return (
        grouped.select("reason", "trips_count", pct.alias("pct"))
        .orderBy(F.col("trips_count").desc(), "reason")
    )


def latest_trip_event(trip_log: DataFrame) -> DataFrame:
    """Newest event per trip (NULL time ranks lowest); ties are broken by line number."""
    events = trip_log.filter(F.col("id").isNotNull()).select(
        "id", "updated_at", "line_no", "reason", "driver", "car", "price", F.array_size("stops").alias("num_stops"))
    newest = first_together(events, ["id"], [F.col("updated_at").desc_nulls_last(), F.col("line_no").desc_nulls_last()])
    return newest.drop("line_no")


def stop_count_distribution(trip_log: DataFrame) -> DataFrame:
    return (
        latest_trip_event(trip_log)
        .groupBy("num_stops")
        .agg(F.count(F.lit(1)).alias("trips_count"))
        .orderBy(F.col("num_stops").asc_nulls_last())
    )


def driver_state_counts(drivers: DataFrame) -> DataFrame:
    return profile.value_counts(drivers, "state")


def locale_counts(riders: DataFrame) -> DataFrame:
    return profile.value_counts(riders, "locale")


def first_price_per_driver(trip_log: DataFrame, riders: DataFrame) -> DataFrame:
    """Each driver's earliest positively priced closing event, joined to every version of its
    rider. The per-driver pick is a grouped ``min_by`` with a map-side partial phase, so the
    placeholder driver's many rows do not meet in one task."""
    price = F.col("price")
    rows = trip_log.filter(has_text("reason") & price.isNotNull() & ~F.isnan(price) & (price > 0)).select(
        "driver", "user", "price", "updated_at", "line_no"
    )
    first = first_per_key(rows, ["driver"], ["updated_at", "line_no"])
    users = riders.select(F.col("id").alias("_rid"), "locale")
    joined = first.join(users, first["user"] == users["_rid"], "left")
    return joined.select(
        "driver",
        F.col("price").cast(T.DoubleType()).alias("price"),
        F.split_part(F.col("locale"), F.lit("-"), F.lit(2)).alias("locale_country"),
    )
