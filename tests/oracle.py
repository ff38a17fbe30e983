"""Compare a Spark result with the reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from ridestack.plans.sql import reference_sql

SOURCE_TABLES = ("trip_log", "riders", "drivers", "cars", "landing_lines", "landing_archives",
                 "fleet_log", "fleet_drivers", "fleet_cars")


def duckdb_result(folder: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    return v


def compare(spark_df, folder: str, name: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the reference rows (empty when equal)."""
    cols, ref_rows = duckdb_result(folder, name)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} vs reference {cols}")
        return problems
    got = Counter(normalize(tuple(r)) for r in spark_df.collect())
    want = Counter(normalize(tuple(r)) for r in ref_rows)
    if got != want:
        extra = list((got - want).elements())[:limit]
        missing = list((want - got).elements())[:limit]
        problems.append(
            f"{sum((got - want).values())} rows only in Spark, {sum((want - got).values())} only in reference;"
            f" spark-only {extra}; reference-only {missing}"
        )
    return problems
