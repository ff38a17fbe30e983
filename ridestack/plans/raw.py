"""Raw change logs: the stored tables that landed batches are appended to.

An initial load turns the parsed export (one row per line, with ``line_no``) into one row per
(id, updated_at), the row of the smallest line winning. Later batches go through
:func:`ridestack.operators.history.unseen_versions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack import schemas
from ridestack.functions import nan_to_null
from ridestack.operators.history import first_together

RAW_KEYS = {
    "trips": ("id", "updated_at"),
    "users": ("id", "updated_at"),
    "drivers": ("id", "updated_at"),
    "cars": ("_id", "updated_at"),
}


def conform_parsed_trips(trip_log: DataFrame) -> DataFrame:
    """Parsed trip rows in raw form: ``user`` becomes ``user_id``, NaN price NULL and decimal,
    NULL stops an empty list. ``line_no`` is kept for ordering."""
    return trip_log.select(
        "line_no",
        "id",
        "created_at",
        "updated_at",
        F.col("user").alias("user_id"),
        "reason",
        "start_at",
        "driver",
        "car",
        F.coalesce(F.col("stops"), F.array().cast(schemas.STOPS_TYPE)).alias("stops"),
        nan_to_null("price").cast(schemas.PRICE_TYPE).alias("price"),
    )


def conform_parsed_users(riders: DataFrame) -> DataFrame:
    return riders.select("line_no", *schemas.RAW_USERS.fieldNames())


def conform_parsed_drivers(drivers: DataFrame) -> DataFrame:
    return drivers.select("line_no", *schemas.RAW_DRIVERS.fieldNames())


def conform_parsed_cars(cars: DataFrame) -> DataFrame:
    return cars.select(
        "line_no",
        *[c for c in schemas.RAW_CARS.fieldNames() if c != "product_ids"],
        F.coalesce(F.col("product_ids"), F.array().cast(schemas.PRODUCT_IDS_TYPE)).alias("product_ids"),
    )


CONFORM_PARSED = {
    "trips": conform_parsed_trips,
    "users": conform_parsed_users,
    "drivers": conform_parsed_drivers,
    "cars": conform_parsed_cars,
}


def initial_raw(entity: str, parsed: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (id, updated_at) of a parsed change log; the smallest line_no wins."""
    conformed = CONFORM_PARSED[entity](parsed)
    keys = RAW_KEYS[entity]
    loaded = first_together(conformed.dropna(subset=list(keys)), keys, [F.col("line_no").asc_nulls_last()], partitions)
    return loaded.select(*schemas.RAW_SCHEMAS[entity].fieldNames())


def raw_trips(trip_log: DataFrame) -> DataFrame:
    return initial_raw("trips", trip_log)


def raw_users(riders: DataFrame) -> DataFrame:
    return initial_raw("users", riders)


def raw_drivers(drivers: DataFrame) -> DataFrame:
    return initial_raw("drivers", drivers)


def raw_cars(cars: DataFrame) -> DataFrame:
    return initial_raw("cars", cars)
