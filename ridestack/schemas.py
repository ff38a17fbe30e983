"""Declared schemas: nothing in the pipeline infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

STOPS_TYPE = T.ArrayType(T.StructType([T.StructField("loc", T.ArrayType(T.DoubleType()))]))
PRODUCT_IDS_TYPE = T.ArrayType(T.StringType())
PRICE_TYPE = T.DecimalType(18, 4)
RATE_TYPE = T.DecimalType(9, 6)
EUR_TYPE = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


# Stored raw change logs, one row per (id, updated_at).
RAW_TRIPS = _struct(
    ("id", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("updated_at", T.TimestampNTZType()),
    ("user_id", T.StringType()),
    ("reason", T.StringType()),
    ("start_at", T.TimestampNTZType()),
    ("driver", T.StringType()),
    ("car", T.StringType()),
    ("stops", STOPS_TYPE),
    ("price", PRICE_TYPE),
)
RAW_USERS = _struct(
    ("id", T.StringType()),
    ("name", T.StringType()),
    ("mobile_num", T.StringType()),
    ("email", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("updated_at", T.TimestampNTZType()),
    ("locale", T.StringType()),
)
RAW_DRIVERS = _struct(
    ("id", T.StringType()),
    ("name", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("updated_at", T.TimestampNTZType()),
    ("state", T.StringType()),
)
RAW_CARS = _struct(
    ("_id", T.StringType()),
    ("licensed", T.BooleanType()),
    ("disabled", T.BooleanType()),
    ("icon", T.StringType()),
    ("reg_plate", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("updated_at", T.TimestampNTZType()),
    ("product_ids", PRODUCT_IDS_TYPE),
)
RAW_SCHEMAS = {"trips": RAW_TRIPS, "users": RAW_USERS, "drivers": RAW_DRIVERS, "cars": RAW_CARS}
RAW_ID_COLUMN = {"trips": "id", "users": "id", "drivers": "id", "cars": "_id"}

# Shapes of one exported JSON line per entity. Timestamps arrive as text with a ' UTC' suffix and
# price as a number; both are read as text and typed afterwards so that nothing is rounded twice.
LINE_TRIPS = _struct(
    ("id", T.StringType()),
    ("created_at", T.StringType()),
    ("updated_at", T.StringType()),
    ("user", T.StringType()),
    ("reason", T.StringType()),
    ("start_at", T.StringType()),
    ("driver", T.StringType()),
    ("car", T.StringType()),
    ("stops", STOPS_TYPE),
    ("price", T.StringType()),
)
LINE_USERS = _struct(
    ("id", T.StringType()),
    ("name", T.StringType()),
    ("mobile_num", T.StringType()),
    ("email", T.StringType()),
    ("created_at", T.StringType()),
    ("updated_at", T.StringType()),
    ("locale", T.StringType()),
)
LINE_DRIVERS = _struct(
    ("id", T.StringType()),
    ("name", T.StringType()),
    ("created_at", T.StringType()),
    ("updated_at", T.StringType()),
    ("state", T.StringType()),
)
LINE_CARS = _struct(
    ("_id", T.StringType()),
    ("licensed", T.BooleanType()),
    ("disabled", T.BooleanType()),
    ("icon", T.StringType()),
    ("reg_plate", T.StringType()),
    ("created_at", T.StringType()),
    ("updated_at", T.StringType()),
    ("product_ids", PRODUCT_IDS_TYPE),
)
LINE_SCHEMAS = {"trips": LINE_TRIPS, "users": LINE_USERS, "drivers": LINE_DRIVERS, "cars": LINE_CARS}

# Landed batches.
LANDING_LINES = _struct(("file", T.StringType()), ("line_number", T.LongType()), ("text", T.StringType()))
ARCHIVE_LINES = _struct(
    ("path", T.StringType()),
    ("file", T.StringType()),
    ("line_number", T.LongType()),
    ("text", T.StringType()),
)
REJECTS = _struct(("file", T.StringType()), ("line_number", T.LongType()), ("raw_text", T.StringType()))

# Columns of the trip fact, in order.
FACT_COLUMNS = (
    "trip_id",
    "created_at",
    "updated_at",
    "start_at",
    "week_day",
    "start_day",
    "start_date",
    "start_month",
    "start_year",
    "start_hour",
    "driver_id",
    "car_id",
    "user_id",
    "reason",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
    "trip_duration_minutes",
    "effective_trip_duration_minutes",
    "waiting_time_minutes",
    "price",
    "exchange_rate",
    "price_eur",
    "user_country",
    "driver_state",
    "car_type",
)
STAGING_TRIP_COLUMNS = (
    "trip_id",
    "user_id",
    "reason",
    "driver_id",
    "car_id",
    "stops",
    "price",
    "created_at",
    "updated_at",
    "start_at",
)
