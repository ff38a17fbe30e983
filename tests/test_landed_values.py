"""Values of landed records, archives and single-entity refreshes, from lines made up for the tests."""

import datetime as dt
import io
import json
import zipfile
from decimal import Decimal

import pytest

from ridestack import schemas
from ridestack.plans import dashboard
from ridestack.plans.warehouse import Warehouse, create_missing_raw_tables, ingest_lines, refresh
from ridestack.sources import archives, ndjson

OLD, NEW = "2021-09-10 03:00:00 UTC", "2021-09-11 04:30:00.5 UTC"


def _landed(spark, file, records):
    rows = [(file, number, json.dumps(record)) for number, record in enumerate(records, start=1)]
    return spark.createDataFrame(rows, schemas.LANDING_LINES)


def _warehouse(spark, path):
    wh = Warehouse(spark, str(path / "warehouse"))
    create_missing_raw_tables(wh)
    return wh


def test_user_lines_keep_their_values(spark):
    lines = _landed(spark, "x_users.json", [
        {"id": "u", "name": " Ana ", "mobile_num": "m", "email": "e", "created_at": OLD, "updated_at": NEW, "locale": "es-AR", "age": 3},
        {"id": "v", "created_at": "bad"},
    ])
    first, second = ndjson.conform_lines(lines, "users").orderBy("line_number").collect()
    assert tuple(first) == ("x_users.json", 1, "u", " Ana ", "m", "e", dt.datetime(2021, 9, 10, 3),
                            dt.datetime(2021, 9, 11, 4, 30, 0, 500000), "es-AR")
    assert tuple(second) == ("x_users.json", 2, "v", *[None] * 6)


def test_driver_lines_keep_their_values(spark):
    lines = _landed(spark, "x_drivers.json", [
        {"id": "d", "name": "Bo", "created_at": OLD, "updated_at": NEW, "state": "active"}, {"id": "f", "state": ""}])
    first, second = ndjson.conform_lines(lines, "drivers").orderBy("line_number").collect()
    assert tuple(first) == ("x_drivers.json", 1, "d", "Bo", dt.datetime(2021, 9, 10, 3),
                            dt.datetime(2021, 9, 11, 4, 30, 0, 500000), "active")
    assert tuple(second) == ("x_drivers.json", 2, "f", None, None, None, "")


def _entity_lines(spark):
    return (
        _landed(spark, "x_users.json", [{"id": "u", "created_at": OLD, "updated_at": OLD, "locale": "es-ES"}])
        .union(_landed(spark, "x_drivers.json", [
            {"id": "d", "created_at": OLD, "updated_at": OLD, "state": "active"},
            {"id": "d", "created_at": OLD, "updated_at": NEW, "state": "inactive"}]))
        .union(_landed(spark, "x_cars.json", [
            {"_id": "c", "icon": "van", "created_at": OLD, "updated_at": OLD, "product_ids": ["p", "p", "q"]}]))
        .union(_landed(spark, "x_trip.json", [
            {"id": "t", "created_at": "2021-09-10 05:00:00 UTC", "updated_at": "2021-09-10 05:20:00 UTC", "user": "u",
             "reason": "drop_off", "start_at": "2021-09-10 05:05:00 UTC", "driver": "d", "car": "c",
             "stops": [{"loc": [1.0, 2.0]}, {"loc": [3.0, 4.0]}], "price": 1250}]))
    )


def test_entities_refreshed_one_by_one_give_the_fact(spark, tmp_path):
    wh, lines = _warehouse(spark, tmp_path), _entity_lines(spark)
    drivers = refresh(wh, lines, "b", target="drivers").orderBy("valid_from").collect()
    assert [(r["state"], r["is_valid"]) for r in drivers] == [("active", False), ("inactive", True)]
    assert not wh.has("dim_cars") and wh.table("raw_cars").count() == 0
    cars = refresh(wh, lines, "b", target="cars").collect()
    assert [(r["car_id"], r["icon"]) for r in cars] == [("c", "van")]
    refresh(wh, lines, "b", target="users")
    (trip,) = refresh(wh, lines, "b", target="trips").collect()
    # A version covers the time before its own update, so the driver's later version covers the trip.
    assert (trip["trip_id"], trip["user_country"], trip["driver_state"], trip["car_type"]) == ("t", "ES", "inactive", "van")
    assert (trip["start_at"], trip["price_eur"]) == (dt.datetime(2021, 9, 10, 6, 5), Decimal("12.50"))


def _archive(path, name):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        z.writestr("dataset/users.json", json.dumps({"id": "u", "name": name, "updated_at": OLD}) + "\n{broken\n")
    return path, dt.datetime(2021, 10, 8), len(content.getvalue()), bytearray(content.getvalue())


def test_the_earlier_archive_wins_and_a_reload_adds_nothing(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    landed = spark.createDataFrame([_archive("b.zip", "late"), _archive("a.zip", "early")],
                                   "path string, modification_time timestamp_ntz, length bigint, content binary")

    def load(batch):
        counts = ingest_lines(wh, archives.archive_lines(landed), batch, source=("path", "file"),
                              entity=archives.archive_entity("file"), rejects_table="archive_rejects")
        return {r["path"]: (r["valid"], r["invalid"], r["appended"]) for r in counts.collect()}

    assert load("one") == {"a.zip": (1, 1, 1), "b.zip": (1, 1, 0)}
    assert [r["name"] for r in wh.table("raw_users").collect()] == ["early"]
    assert load("one") == load("two") == {"a.zip": (1, 1, 0), "b.zip": (1, 1, 0)}
    assert wh.table("raw_users").count() == 1


def test_approximate_waiting_box(spark):
    waits = [*range(1, 10), 50, 75]  # the last is a reservation
    fact = spark.createDataFrame([("drop_off", 8, float(w)) for w in waits] + [(None, 8, 2.0), ("drop_off", None, 2.0)],
                                 "reason string, start_hour int, waiting_time_minutes double")
    (box,) = dashboard.waiting_box_by_hour_approx(fact).collect()
    assert [box[c] for c in ("start_hour", "n", "whisker_low", "whisker_high", "n_outliers")] == [8, 10, 1.0, 9.0, 1]
    assert [box[c] for c in ("q1", "median", "q3")] == pytest.approx([3.0, 5.0, 8.0])
