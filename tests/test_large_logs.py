"""Long change logs: each row is sorted once, in partitions that don't grow with the log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridestack.operators import history
from ridestack.plans import core, corrections, profiling, raw, reports, staging
from ridestack.plans.store import Buckets
from ridestack.plans.warehouse import Warehouse, append_versions, load_initial
from ridestack.schemas import LANDING_LINES
from ridestack.sources.tables import PARSED_TABLES
from tests.builders import TRIP_LOG

START = dt.datetime(2021, 9, 1)


@pytest.fixture(scope="module")
def trip_log(spark):
    """Ten events for each of 100 trips, every event written twice with different reasons."""
    rows = [
        (n, f"trip{n % 1000 // 10}", START, START + dt.timedelta(minutes=n % 10), "u", "first" if n < 1000 else "second", START, "d", "c", None, 1.0)
        for n in range(2000)
    ]
    return spark.createDataFrame(rows[::-1], TRIP_LOG)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_loading_sorts_once_after_the_shuffle(trip_log):
    loaded = raw.initial_raw("trips", trip_log)
    assert "SortAggregate" not in _plan(loaded) and _plan(loaded).count("Exchange") == 1
    assert {(r["reason"], r["count"]) for r in loaded.groupBy("reason").count().collect()} == {("first", 1000)}


def test_newest_events_are_sorted_after_the_shuffle(trip_log):
    newest = profiling.latest_trip_event(trip_log)
    assert "SortAggregate" not in _plan(newest)
    assert {(r["reason"], r["updated_at"].minute) for r in newest.collect()} == {("second", 9)} and newest.count() == 100


def test_longer_logs_get_more_partitions(trip_log, monkeypatch):
    monkeypatch.setattr(history, "ROWS_TOGETHER", 100)
    for rows in (raw.initial_raw("trips", trip_log), profiling.latest_trip_event(trip_log)):
        assert rows.rdd.getNumPartitions() == 20


def test_corrections_are_found_without_a_join(spark, trip_log):
    found = corrections._of_entity("trips", trip_log, PARSED_TABLES["trips"], spark.createDataFrame([], LANDING_LINES))
    assert "Join" not in _plan(found)
    assert {tuple(r["changed_columns"]) for r in found.collect()} == {("reason",)} and found.count() == 1000


def test_versions_valid_onward_leave_the_busiest_driver_divisible(spark):
    # Spark splits a large partition only if nothing but a sort stands between the shuffle and the join.
    staged = spark.range(2000).select(
        F.col("id").cast("string").alias("trip_id"), F.lit("u").alias("user_id"), F.lit("d").alias("driver_id"), F.lit("c").alias("car_id"),
        F.lit("x").alias("reason"), F.expr("array(named_struct('loc', array(1D, 2D)), named_struct('loc', array(1D, 2D)))").alias("stops"),
        F.lit(1).cast("decimal(18,4)").alias("price"), *(F.lit(START).cast("timestamp_ntz").alias(c) for c in ("created_at", "updated_at", "start_at")))
    version = spark.range(1).select(
        *(F.lit(k[0]).alias(k) for k in ("user_id", "driver_id", "car_id")), F.lit("ES").alias("locale_country"), F.lit("on").alias("state"),
        F.lit("van").alias("icon"), *(F.lit(START).cast("timestamp_ntz").alias(c) for c in ("created_at", "updated_at", "valid_from", "valid_to")))
    fact = core.fact_trips_restated(staged, version, version, version, core.FactSettings(forward_validity=True))
    joined = _plan(fact)
    assert joined.count("Window") - joined.count("WindowGroup") <= 2  # the windows over trips only
    assert fact.where("user_country = 'ES' AND driver_state = 'on' AND car_type = 'van'").count() == 2000


def test_stored_trips_are_read_without_a_shuffle(spark, trip_log, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    load_initial(wh, {"trips": trip_log}, ("trips",))
    later = wh.table("raw_trips").where("id = 'trip7'").select(
        "*", F.lit("f").alias("file"), F.lit(1).alias("line_number")).withColumn("updated_at", F.expr("updated_at + INTERVAL 1 DAY"))
    append_versions(wh, "trips", later, "second")
    with wh.store.together():
        staged = wh.store.replace("staging_trips", staging.compact_trip_events(wh.table("raw_trips")), wh.store.buckets("raw_trips")._replace(key="trip_id"))
        for rows in (staging.flag_trip_events(wh.table("raw_trips")), core.with_trip_durations(staged), core.trip_timeline(wh.table("staging_trips"))):
            assert "Exchange" not in _plan(rows)
    assert "Exchange" not in _plan(core.trip_timeline(wh.table("staging_trips")))
    events = staging.trip_event_flags(wh.table("raw_trips"))
    assert events.count() == 1010 and events.where("is_first_row").count() == 100
    assert not [t.name for t in spark.catalog.listTables(wh.store.database) if t.name.startswith("draft_")]


@pytest.mark.parametrize("partitions", [2, 4, 9])
def test_landing_shuffles_only_stored_versions_of_the_same_trips(spark, trip_log, tmp_path, partitions):
    wh = Warehouse(spark, str(tmp_path))
    load_initial(wh, {"trips": trip_log}, ("trips",))
    stored = wh.table("raw_trips").select("id", "updated_at")
    known = stored.where("id = 'trip7'")
    batch = known.union(known.selectExpr("id", "updated_at + INTERVAL 1 DAY")).withColumn("line_number", F.lit(1)).localCheckpoint()
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    try:
        for key, value in zip(before, ("-1", str(partitions)), strict=True):
            spark.conf.set(key, value)
        same = history.of_same_entities(stored, batch, "id")
        assert _plan(same).count("Exchange") == 1  # the batch's ids
        assert same.count() == 10
        assert history.unseen_versions(batch, stored, ["id", "updated_at"], ["line_number"]).count() == 10
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_riders_are_looked_up_once_per_trip_for_event_gaps(spark, trip_log):
    version = spark.range(1).select(
        F.lit("u").alias("user_id"), F.lit("ES").alias("locale_country"),
        *(F.lit(at).cast("timestamp_ntz").alias(c) for c, at in (("valid_from", START), ("valid_to", None))))
    gaps = core.event_gaps_by_country(raw.initial_raw("trips", trip_log), version)
    assert "keys=[id" in _plan(gaps)  # the riders meet the distinct trips
    assert {tuple(r) for r in gaps.groupBy("user_country", "v").count().collect()} == {("ES", 60.0, 900)}


@pytest.fixture
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_a_landed_batch_goes_to_the_stored_trips_in_one_shuffle(spark, trip_log, tmp_path, no_broadcast):
    wh = Warehouse(spark, str(tmp_path))
    load_initial(wh, {"trips": trip_log}, ("trips",))
    stored = wh.table("raw_trips").select("id", "updated_at")
    later = stored.where("id = 'trip7'").selectExpr("id", "updated_at + INTERVAL 5 MINUTES AS updated_at")
    batch = later.withColumn("line_number", F.lit(1)).union(later.withColumn("line_number", F.lit(2))).localCheckpoint()
    fresh = history.unseen_versions(batch, stored, ["id", "updated_at"], ["line_number"], wh.store.buckets("raw_trips").number)
    assert _plan(fresh).count("Exchange") == 1
    assert sorted((r["updated_at"].minute, r["line_number"]) for r in fresh.collect()) == [(n, 1) for n in range(10, 15)]


def test_only_known_values_come_back_from_a_lookup(spark, trip_log):
    times = [F.lit(at).cast("timestamp_ntz").alias(c) for c, at in (("valid_from", START), ("valid_to", None))]
    drivers = spark.createDataFrame([("d", None), ("e", "on")], "driver_id string, state string").select("*", *times)
    trips = trip_log.select("id", "start_at", F.when(F.col("id") == "trip7", "e").otherwise("d").alias("driver"))
    found = history.grouped_point_in_time_join(trips, drivers, "id", "driver", "driver_id", "start_at", {"state": "driver_state"})
    assert "Inner" in _plan(found)
    assert {tuple(r) for r in found.groupBy("driver_state").count().collect()} == {(None, 1980), ("on", 20)}


def test_reports_count_stored_trips_in_place(spark, tmp_path, no_broadcast):
    # Two priced events for each of 100 trips, on two days.
    fact = spark.range(200).select(
        F.expr("string(id % 100)").alias("trip_id"), F.expr("date_add(DATE'2021-09-30', int(id % 2))").alias("start_day"), F.lit("x").alias("reason"),
        F.lit("ES").alias("user_country"), *(F.lit(1).cast("decimal(18,2)").alias(c) for c in ("price", "price_eur")),
        *(F.lit(1.0).alias(c) for c in ("effective_trip_duration_minutes", "waiting_time_minutes")))
    stored = Warehouse(spark, str(tmp_path)).store.replace("fact_trips", fact, Buckets(4, "trip_id"))
    found = [reports.business_overview(stored), reports.revenue_over_time(stored), reports.price_distribution(stored)]
    for report in found:
        assert not [line for line in _plan(report).splitlines() if "Exchange" in line and "trip_id" in line]
    overview, periods, prices = (df.collect() for df in found)
    assert (overview[0]["total_trips"], overview[0]["valid_trips"], prices[0]["trips_with_price_positive"], prices[0]["trips_with_price_zero"]) == (100, 100, 100, 0)
    assert [(r["aggregation_level"], r["num_trips"], int(r["total_revenue_eur"])) for r in periods] == [
        ("daily", 50, 100), ("monthly", 50, 100), ("daily", 50, 100), ("monthly", 50, 100), ("yearly", 100, 200), ("total", 100, 200)]
