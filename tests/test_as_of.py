"""The bucketed point-in-time lookup gives the rows of the residual-condition join."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestack import catalog
from ridestack.operators.history import bucketed_as_of_join, grouped_point_in_time_join, point_in_time_join
from tests.oracle import normalize

DIM = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("state", T.StringType()),
    ]
)
LEFT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("k", T.StringType()),
        T.StructField("at", T.TimestampNTZType()),
    ]
)


def _rows(df):
    return Counter(normalize(tuple(r)) for r in df.collect())


def _history(key, start, steps):
    """Back-to-back intervals, as SCD2 history builds them, the last one open."""
    rows, t = [], start
    for i, step in enumerate(steps):
        end = None if i == len(steps) - 1 else t + step
        rows.append((key, t, end, f"{key}-{i}"))
        t = end
    return rows


def test_busy_key_matches_the_residual_join(spark):
    rng = random.Random(5)
    base = dt.datetime(2021, 9, 1)
    dim = _history("hot", base, [dt.timedelta(minutes=rng.randint(1, 600)) for _ in range(300)])
    dim += _history("calm", base + dt.timedelta(days=2), [dt.timedelta(days=1), dt.timedelta(days=3)])
    # Versions that can never match: an empty interval and one without a start.
    dim += [("odd", base + dt.timedelta(days=1), base, "empty"), ("odd", None, None, "no-start")]
    boundaries = [r[1] for r in dim if r[0] == "hot"]
    left = []
    for i in range(2000):
        key = rng.choice(["hot", "hot", "hot", "calm", "odd", "absent", None])
        at = base + dt.timedelta(minutes=rng.randint(-600, 60 * 24 * 90))
        left.append((i, key, at))
    # Rows exactly on interval boundaries, and rows without a time.
    left += [(10_000 + i, "hot", b) for i, b in enumerate(boundaries[:50])]
    left += [(20_000, "hot", None), (20_001, None, None)]
    ldf = spark.createDataFrame(left, LEFT).repartition(7)
    ddf = spark.createDataFrame(dim, DIM)
    attrs = {"state": "state_at"}
    residual = point_in_time_join(ldf, ddf, "k", "k", "at", attrs)
    bucketed = bucketed_as_of_join(ldf, ddf, "k", "k", "at", attrs)
    assert bucketed.columns == residual.columns == ["id", "k", "at", "state_at"]
    got, want = _rows(bucketed), _rows(residual)
    assert got == want
    assert sum(1 for r in want if r[3] is not None) > 1000


def test_rows_of_a_group_ask_once_and_stay(spark):
    base = dt.datetime(2021, 9, 1)
    dim = spark.createDataFrame(_history("a", base, [dt.timedelta(hours=1)] * 50) + _history("b", base, [dt.timedelta(hours=7)] * 5), DIM)
    rows = [(n // 6, "ab"[n % 6 // 4], base + dt.timedelta(minutes=20 * (n // 3))) for n in range(900)] + [(1, None, base), (2, "a", None), (3, "gone", base)]
    left = spark.createDataFrame(rows, LEFT).repartition(5, "id")
    found = grouped_point_in_time_join(left, dim, "id", "k", "k", "at", {"state": "state_at"})
    assert found.columns == ["id", "k", "at", "state_at"]
    assert _rows(found) == _rows(point_in_time_join(left, dim, "k", "k", "at", {"state": "state_at"}))


def test_planning_a_lookup_starts_no_job(spark):
    base = dt.datetime(2021, 9, 1)
    dim = spark.createDataFrame(_history("a", base, [dt.timedelta(hours=1)] * 100), DIM)
    left = spark.createDataFrame([(1, "a", base + dt.timedelta(minutes=90)), (2, "a", base - dt.timedelta(minutes=1))], LEFT)
    spark.sparkContext.setJobGroup("planning", "planning a lookup")
    found = point_in_time_join(left, dim, "k", "k", "at", {"state": "s"})
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    assert sorted(tuple(r) for r in found.select("id", "s").collect()) == [(1, "a-1"), (2, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_lookups_agree_on_the_test_tables(spark, data_root, folder):
    wh = catalog.built_warehouse(spark, f"{data_root}/{folder}")
    staged = wh.table("staging_trips")
    users, drivers = wh.table("dim_users"), wh.table("dim_drivers")
    for dim, key, at, attrs in (
        (users, "user_id", "start_at", {"locale_country": "c"}),
        (drivers, "driver_id", "updated_at", {"state": "s"}),
    ):
        residual = point_in_time_join(staged, dim, key, key, at, attrs)
        bucketed = bucketed_as_of_join(staged, dim, key, key, at, attrs)
        assert _rows(bucketed) == _rows(residual)


def test_small_dimensions_keep_the_hash_join(spark, data_root):
    wh = catalog.built_warehouse(spark, f"{data_root}/sf0.001")
    staged = wh.table("staging_trips")
    df = point_in_time_join(staged, wh.table("dim_drivers"), "driver_id", "driver_id", "start_at", {"state": "s"})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Window" not in plan
