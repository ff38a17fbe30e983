"""Small hand-made inputs in the shapes of the parsed change logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridestack import schemas

PH = "1B2M2Y8AsgTpgAmY7PhCfg=="

TRIP_LOG = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("user", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("start_at", T.TimestampNTZType()),
        T.StructField("driver", T.StringType()),
        T.StructField("car", T.StringType()),
        T.StructField("stops", schemas.STOPS_TYPE),
        T.StructField("price", T.DoubleType()),
    ]
)
RIDERS = T.StructType([T.StructField("line_no", T.LongType()), *schemas.RAW_USERS.fields])
DRIVERS = T.StructType([T.StructField("line_no", T.LongType()), *schemas.RAW_DRIVERS.fields])
CARS = T.StructType([T.StructField("line_no", T.LongType()), *schemas.RAW_CARS.fields])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def two_stops(a=(40.0, -3.7), b=(40.1, -3.6)):
    return [{"loc": list(a)}, {"loc": list(b)}]


def trip_log(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Trip-log rows from dicts; missing keys are NULL, line numbers follow the list order."""
    defaults = {"stops": two_stops()}
    out = []
    for i, r in enumerate(rows, start=1):
        full = {**defaults, **r}
        out.append(tuple([full.get("line_no", i)] + [full.get(f.name) for f in TRIP_LOG.fields[1:]]))
    return spark.createDataFrame(out, TRIP_LOG)


def table(spark: SparkSession, schema: T.StructType, rows: list[dict]) -> DataFrame:
    out = []
    for i, r in enumerate(rows, start=1):
        full = {"line_no": i, **r}
        out.append(tuple(full.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)
