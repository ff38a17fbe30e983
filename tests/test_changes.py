"""Incremental upkeep of the fact, stored reports, and the fate of landed lines."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridestack import catalog, schemas
from ridestack.plans import changes, lineage
from ridestack.plans import warehouse as jobs
from ridestack.plans.checks import DataCheckError
from ridestack.sources.tables import read_landing_lines, read_parsed
from tests.oracle import normalize


def _rows(df):
    return Counter(normalize(tuple(r)) for r in df.collect())


@pytest.fixture(scope="module")
def updated(spark, data_root):
    """A warehouse before and after a landed batch, with the changes of two runs."""
    folder = os.path.join(data_root, "sf0.001")
    wh = jobs.new_warehouse(spark, "changes-test")
    jobs.load_initial(wh, read_parsed(spark, folder))
    jobs.rebuild_all(wh)
    jobs.publish_reports(wh, dt.date(2024, 1, 1))
    before = wh.table("fact_trips")
    lines = read_landing_lines(spark, folder)
    first = changes.apply_batch(wh, lines, "batch", dt.date(2024, 1, 1))
    second = changes.apply_batch(wh, lines, "batch", dt.date(2024, 1, 1))
    return wh, before, first, second


def test_stored_fact_and_feed_equal_a_full_rebuild(spark, data_root, updated):
    wh, before, feed, again = updated
    rebuilt = catalog.refresh_warehouse(spark, os.path.join(data_root, "sf0.001"))
    assert _rows(wh.table("fact_trips")) == _rows(rebuilt)
    rows = {(r["trip_id"], r["updated_at"]): tuple(r) for r in before.collect()}
    kinds = Counter()
    for r in feed.collect():
        kinds[r["change"]] += 1
        key, values = (r["trip_id"], r["updated_at"]), tuple(r)[:-1]
        assert (key in rows) == (r["change"] != "insert")
        if r["change"] == "delete":
            assert normalize(rows.pop(key)) == normalize(values)
        else:
            assert normalize(rows.get(key)) != normalize(values)
            rows[key] = values
    assert Counter(normalize(v) for v in rows.values()) == _rows(rebuilt)
    assert kinds["insert"] and kinds["update"] and again.isEmpty()


def test_an_updated_fact_keeps_the_rows_of_a_trip_together(updated):
    wh, *_ = updated
    for name in ("staging_trips", "fact_trips"):
        assert wh.store.buckets(name).key == "trip_id"
        assert "Exchange" not in wh.table(name).groupBy("trip_id").count()._jdf.queryExecution().executedPlan().toString()


def test_reports_are_found_by_name_in_a_new_session_and_follow_the_fact(updated):
    wh, *_ = updated
    session = jobs.open_session(wh)
    for name, live in jobs.report_views(wh, dt.date(2024, 1, 1)).items():
        assert _rows(session.sql(f"SELECT * FROM {name}")) == _rows(live)


def _event(updated_at, user="u", start="2021-09-10 12:00:00", **more):
    """A made-up trip line."""
    stops = [{"loc": [1.0, 2.0]}, {"loc": [3.0, 4.0]}]
    return json.dumps({"id": "t", "created_at": f"{start} UTC", "updated_at": f"{updated_at} UTC", "user": user, "reason": "",
                       "start_at": f"{start} UTC", "driver": "d", "car": "c", "stops": stops, **more})


def _rider(updated_at, locale):
    return json.dumps({"id": "u", "created_at": "2021-01-01 00:00:00 UTC", "updated_at": f"{updated_at} UTC", "locale": locale})


def test_a_late_rider_version_moves_old_trips_and_a_failed_check_changes_nothing(spark, tmp_path):
    wh = jobs.Warehouse(spark, str(tmp_path / "wh"))
    jobs.create_missing_raw_tables(wh)

    def land(*rows):
        return spark.createDataFrame([(f"x_{kind}.json", n, text) for n, (kind, text) in enumerate(rows, start=1)], schemas.LANDING_LINES)

    jobs.refresh(wh, land(("trip", _event("2021-09-10 12:05:00")), ("users", _rider("2021-09-01 00:00:00", "es-ES")),
                          ("users", _rider("2021-10-01 00:00:00", "es-CL"))), "first")
    assert [r["user_country"] for r in wh.table("fact_trips").collect()] == ["CL"]
    found = changes.apply_batch(wh, land(("users", _rider("2021-09-20 00:00:00", "es-MX"))), "late").collect()
    assert sorted((r["change"], r["user_country"], r["updated_at"].hour) for r in found) == [("delete", "CL", 8), ("insert", "MX", 6)]
    # The trip's events have riders in two countries, and both happened at 06:05 local time.
    other = _rider("2021-12-01 00:00:00", "es-ES").replace('"u"', '"v"')
    fact = _rows(wh.table("fact_trips"))
    with pytest.raises(DataCheckError):
        changes.apply_batch(wh, land(("users", other), ("trip", _event("2021-09-10 05:05:00", user="v", driver="e"))), "clash")
    assert _rows(wh.table("fact_trips")) == fact and wh.table("dim_users").where("user_id = 'v'").isEmpty()


def test_every_line_has_one_fate(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = read_landing_lines(spark, folder)
    fates = catalog.landed_line_fate(spark, folder).withColumn("kind", F.regexp_extract("file", "_([a-z]+).json$", 1))
    assert _rows(fates.select("file", "line_number")) == _rows(lines.select("file", "line_number"))
    counts = Counter({(r["kind"], r["fate"]): r["count"] for r in fates.groupBy("kind", "fate").count().collect()})
    ingested = {r["file"]: r for r in catalog.ingest_landing_lines(spark, folder).collect()}
    added = ("version", "compacted", "stops", "fact")
    per_file = Counter(r["file"] for r in fates.where(F.col("fate").isin(*added)).collect())
    assert per_file == Counter({f: r["appended"] for f, r in ingested.items() if r["appended"]})
    assert sum(n for (_, fate), n in counts.items() if fate == "rejected") == sum(r["invalid"] for r in ingested.values())
    assert all(counts["trip", fate] for fate in ("blank", "rejected", "stored_before", "repeated", "compacted", "fact"))


def test_fates_of_made_up_lines(spark):
    texts = [("a_trip.json", " "), ("a_trip.json", "{broken"), ("a.json", "{}"), ("a.json", "{broken"), ("a_trip.json", "{}"),
             ("b_trip.json", _event("2021-09-10 12:05:00")), ("a_trip.json", _event("2021-09-10 12:05:00")),
             ("a_trip.json", _event("2021-09-10 12:06:00")), ("a_trip.json", _event("2021-09-10 12:07:00", driver="e", stops=[])),
             ("a_trip.json", _event("2021-09-10 12:04:00")), ("a_users.json", _rider("2021-09-01 00:00:00", None))]
    lines = spark.createDataFrame([(f, n, t) for n, (f, t) in enumerate(texts, start=1)], schemas.LANDING_LINES)
    stored = {e: spark.createDataFrame([], s) for e, s in schemas.RAW_SCHEMAS.items()}
    old = "CAST('2021-09-10 12:04:00' AS TIMESTAMP_NTZ)"
    stored["trips"] = spark.sql(f"SELECT 't' id, {old} created_at, {old} updated_at, 'u' user_id, '' reason, {old} start_at, 'x' driver, 'c' car").select(
        "*", F.array().cast(schemas.STOPS_TYPE).alias("stops"), F.lit(None).cast(schemas.PRICE_TYPE).alias("price"))
    got = {r["line_number"]: r["fate"] for r in lineage.line_fates(lines, stored).collect()}
    assert [got[n] for n in sorted(got)] == ["blank", "rejected", "no_entity", "rejected", "no_key", "repeated", "fact", "compacted",
                                             "stops", "stored_before", "version"]
