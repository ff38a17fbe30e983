"""Data tests run before reports are published."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Core tables and their id column.
CORE_IDS = {"dim_users": "user_id", "dim_drivers": "driver_id", "dim_cars": "car_id", "fact_trips": "trip_id"}

# Staging and core tables and their (id, version) key.
PRIMARY_KEYS = {
    "scd2_users": ("user_id", "updated_at"),
    "scd2_drivers": ("driver_id", "updated_at"),
    "scd2_cars": ("car_id", "updated_at"),
    "staging_trips": ("trip_id", "updated_at"),
    "dim_users": ("user_id", "updated_at"),
    "dim_drivers": ("driver_id", "updated_at"),
    "dim_cars": ("car_id", "updated_at"),
    "fact_trips": ("trip_id", "updated_at"),
}


class DataCheckError(RuntimeError):
    """A data test failed; nothing downstream of it is published."""


def check_core_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per core table: violations = rows whose id is NULL."""
    frames = [
        tables[name].agg(F.count_if(F.col(col).isNull()).alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("id_column"), "violations"
        )
        for name, col in CORE_IDS.items()
        if name in tables
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per key value that has a NULL part or occurs more than once."""
    frames = []
    for name, (id_col, ts_col) in PRIMARY_KEYS.items():
        if name not in tables:
            continue
        per_key = tables[name].groupBy(id_col, ts_col).agg(F.count(F.lit(1)).alias("n"))
        bad = per_key.filter((F.col("n") > 1) | F.col(id_col).isNull() | F.col(ts_col).isNull())
        frames.append(
            bad.select(
                F.lit(name).alias("table_name"),
                F.col(id_col).cast(T.StringType()).alias("id"),
                F.col(ts_col).alias("updated_at"),
                "n",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def enforce(tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`DataCheckError` when a core id is NULL or a key repeats in any of the
    given tables (a subset is fine). At most ten example violations reach the driver."""
    if any(name in tables for name in CORE_IDS):
        nulls = check_core_not_null(tables).filter(F.col("violations") > 0)
        bad_nulls = nulls.limit(10).collect()
        if bad_nulls:
            raise DataCheckError(f"NULL ids in core tables: {[r.asDict() for r in bad_nulls]}")
    if not any(name in tables for name in PRIMARY_KEYS):
        return
    bad_keys = check_primary_keys(tables).limit(10).collect()
    if bad_keys:
        raise DataCheckError(f"repeated or NULL keys: {[r.asDict() for r in bad_keys]}")
