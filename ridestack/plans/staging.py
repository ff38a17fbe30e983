"""Staging: entity history and trip-event compaction.

All trip-level work is keyed by trip id. The ordered window (lag of driver and car) and the
unordered one (closing time) share one shuffle and one sort, and the compaction filter runs in
the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestack import schemas
from ridestack.functions import has_text, micros_between
from ridestack.operators.history import scd2_intervals


def flag_trip_events(raw_trips: DataFrame) -> DataFrame:
    """Raw trip events with the four compaction flags and the trip's closing time.

    ``is_first_row`` is true when the previous event's driver is NULL, which also fires after a
    NULL driver; ``is_change_event`` compares driver and car with the previous event
    null-safely; ``has_reason`` ignores NULL, '' and spaces; ``has_price`` means non-NULL.
    ``final_event_time`` is the earliest event with reason and price, else the earliest with a
    reason, else NULL.
    """
    ordered = Window.partitionBy("id").orderBy(F.col("updated_at").asc())
    whole = Window.partitionBy("id")
    prev_driver = F.lag("driver").over(ordered)
    prev_car = F.lag("car").over(ordered)
    flagged = raw_trips.select(
        "*",
        prev_driver.isNull().alias("is_first_row"),
        (~F.col("driver").eqNullSafe(prev_driver) | ~F.col("car").eqNullSafe(prev_car)).alias(
            "is_change_event"
        ),
        has_text("reason").alias("has_reason"),
        F.col("price").isNotNull().alias("has_price"),
    )
    closing = F.coalesce(
        F.min(F.when(F.col("has_reason") & F.col("has_price"), F.col("updated_at"))).over(whole),
        F.min(F.when(F.col("has_reason"), F.col("updated_at"))).over(whole),
    )
    return flagged.withColumn("final_event_time", closing)


def trip_event_flags(raw_trips: DataFrame) -> DataFrame:
    return flag_trip_events(raw_trips).select(
        F.col("id").alias("trip_id"),
        "updated_at",
        "is_first_row",
        "is_change_event",
        "has_reason",
        "has_price",
    )


def trip_closing_event(raw_trips: DataFrame) -> DataFrame:
    """One row per trip that ever got a reason, with the time of its closing event."""
    flags = trip_event_flags(raw_trips)
    return flags.groupBy("trip_id").agg(
        F.coalesce(
            F.min(F.when(F.col("has_reason") & F.col("has_price"), F.col("updated_at"))),
            F.min(F.when(F.col("has_reason"), F.col("updated_at"))),
        ).alias("final_event_time")
    ).filter(F.col("final_event_time").isNotNull())


def compact_trip_events(raw_trips: DataFrame) -> DataFrame:
    """Keep the first event, driver or car changes, and the closing event of each trip."""
    f = flag_trip_events(raw_trips)
    kept = f.filter(
        F.col("is_first_row")
        | F.col("is_change_event")
        | (F.col("final_event_time").isNotNull() & (F.col("updated_at") == F.col("final_event_time")))
    )
    return kept.select(
        F.col("id").alias("trip_id"),
        "user_id",
        "reason",
        F.col("driver").alias("driver_id"),
        F.col("car").alias("car_id"),
        "stops",
        "price",
        "created_at",
        "updated_at",
        "start_at",
    )


def event_gaps(raw_trips: DataFrame) -> DataFrame:
    """(user_id, start_at, id, updated_at, v): seconds since the trip's previous event; none for its first."""
    before = F.lag("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    gaps = raw_trips.select("user_id", "start_at", "id", "updated_at", (micros_between(before, "updated_at") / F.lit(1e6)).alias("v"))
    return gaps.where("v IS NOT NULL")


def staging_trips(raw_trips: DataFrame) -> DataFrame:
    """Compacted events with exactly two stops; the test drops rows, not whole trips."""
    return compact_trip_events(raw_trips).filter(F.array_size("stops") == 2).select(
        *schemas.STAGING_TRIP_COLUMNS
    )


def scd2_users(raw_users: DataFrame) -> DataFrame:
    versions = raw_users.withColumnRenamed("id", "user_id")
    return scd2_intervals(versions, "user_id").select(
        "user_id",
        "name",
        "mobile_num",
        "email",
        "locale",
        "created_at",
        "updated_at",
        "valid_from",
        "valid_to",
        "is_valid",
    )


def scd2_drivers(raw_drivers: DataFrame) -> DataFrame:
    versions = raw_drivers.withColumnRenamed("id", "driver_id")
    return scd2_intervals(versions, "driver_id").select(
        "driver_id", "name", "state", "created_at", "updated_at", "valid_from", "valid_to", "is_valid"
    )


def scd2_cars(raw_cars: DataFrame) -> DataFrame:
    versions = raw_cars.withColumnRenamed("_id", "car_id")
    return scd2_intervals(versions, "car_id").select(
        "car_id",
        "licensed",
        "disabled",
        "icon",
        "reg_plate",
        "product_ids",
        "created_at",
        "updated_at",
        "valid_from",
        "valid_to",
        "is_valid",
    )
