"""Landed lines and archives: classification, typing, quarantine, ingestion and refresh."""

import datetime as dt
import io
import json
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridestack import config, schemas
from ridestack.plans import warehouse as wh_mod
from ridestack.sources import archives, ndjson
from ridestack.sources.tables import read_landing_lines, read_parsed


def _reject_constant(name):
    raise ValueError(name)


def python_status(text: str):
    """Brute-force classification with Python's strict JSON parser."""
    stripped = text.strip()
    if not stripped:
        return None
    for status, candidate in (("valid", stripped), ("repaired", stripped.replace("]}}]}", "]}]}"))):
        try:
            json.loads(candidate, parse_constant=_reject_constant)
            return status
        except ValueError:
            continue
    return "invalid"


def _lines(spark, texts, file="b_trip.json"):
    return spark.createDataFrame([(file, i, t) for i, t in enumerate(texts, start=1)], schemas.LANDING_LINES)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_line_status_matches_python_parser(spark, data_root, folder):
    lines = read_landing_lines(spark, os.path.join(data_root, folder))
    got = {(r.file, r.line_number): r.status for r in ndjson.line_status(lines).collect()}
    want = {}
    for r in lines.collect():
        s = python_status(r.text)
        if s is not None:
            want[(r.file, r.line_number)] = s
    assert got == want


def test_hand_made_lines(spark):
    # Made-up lines exercising each rule of the classifier.
    texts = [
        '{"id":"a","stops":[{"loc":[1,2]},{"loc":[3,4]}}]}',
        '{"id":"a","reason":"text with ]}}]} inside"}',
        '{"id":"a"}}',
        '{"id":"a","created_at":"2021-09-10 03:0',
        "{'id':'a'}",
        "",
        "   \t\r",
        '  {"id":"b"}\r',
        '{"id":"c","price":NaN}',
        '"just a string"',
    ]
    got = [r.status for r in ndjson.line_status(_lines(spark, texts)).orderBy("line_number").collect()]
    assert got == ["repaired", "valid", "invalid", "invalid", "invalid", "valid", "invalid", "valid"]


def test_quarantine_keeps_500_characters_and_blank_lines_count(spark):
    bad = "{" + "x" * 599
    rejects = ndjson.quarantine_rejects(ndjson.parse_lines(_lines(spark, ["", bad]))).collect()
    assert [(r.line_number, len(r.raw_text)) for r in rejects] == [(2, 500)]


def test_audit_counts_repaired_as_valid(spark):
    texts = ['{"a":1}', '{"s":[{"loc":[1]}}]}', "{", "", "  "]
    rows = ndjson.ingest_audit(_lines(spark, texts)).collect()
    assert [(r.valid, r.repaired, r.invalid) for r in rows] == [(2, 1, 1)]
    only_blank = ndjson.ingest_audit(_lines(spark, ["", " "], file="empty_cars.json")).collect()
    assert [(r.file, r.valid, r.repaired, r.invalid) for r in only_blank] == [("empty_cars.json", 0, 0, 0)]


def test_conform_trip_lines_types_values(spark):
    texts = [
        '{"id":"a","created_at":"2021-09-10 03:00:05.25 UTC","updated_at":"2021-09-10 03:01:00 UTC",'
        '"user":"u","reason":" drop_off ","start_at":"bad","driver":"d","car":"c",'
        '"stops":[{"loc":[-34.6,-58.4]},{"loc":[-34.7,-58.5]}],"price":12500,"extra":"ignored"}',
        '{"id":"b","updated_at":"2021-09-10 03:01:00 UTC","stops":{"loc":[1,2]}}',
        '{"id":"c","updated_at":"2021-09-10 03:01:00 UTC","stops":"none","price":null}',
        '{"id":"d","updated_at":"2021-09-10 03:01:00 UTC","stops":5}',
        '{"id":"e","updated_at":"2021-09-10 03:01:00 UTC","stops":[{"loc":[1,2]}}]}',
    ]
    rows = {r.id: r for r in ndjson.conform_lines(_lines(spark, texts), "trips").collect()}
    a = rows["a"]
    assert a.created_at == dt.datetime(2021, 9, 10, 3, 0, 5, 250000)
    assert a.start_at is None and a.user_id == "u" and a.reason == " drop_off "
    assert a.price == Decimal("12500.0000") and [s.loc for s in a.stops] == [[-34.6, -58.4], [-34.7, -58.5]]
    assert rows["b"].stops == [] and rows["c"].stops == [] and rows["d"].stops == []
    assert rows["c"].price is None and rows["b"].created_at is None
    assert [s.loc for s in rows["e"].stops] == [[1.0, 2.0]]


def test_conform_car_lines_products(spark):
    texts = [
        '{"_id":"k","licensed":true,"disabled":false,"icon":"van","product_ids":["p","p"]}',
        '{"_id":"m","product_ids":{"p":1}}',
        '{"_id":"n"}',
    ]
    rows = {r._id: r for r in ndjson.conform_lines(_lines(spark, texts, "x_cars.json"), "cars").collect()}
    assert rows["k"].product_ids == ["p", "p"] and rows["k"].licensed is True
    assert rows["m"].product_ids == [] and rows["n"].product_ids == []


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buf.getvalue()


def test_archive_lines_round_trip(spark):
    content = _zip(
        {
            "dataset/": b"",
            "dataset/trip.json": b'{"id":"a"}\r\n\r\n{"id":"b"}\r{"id":"c"}\n',
            "dataset/users.json": "{\"id\":\"é\"}".encode("utf-8"),
            "__MACOSX/dataset/._trip.json": b"\x00\x05junk",
        }
    )
    df = spark.createDataFrame(
        [("landing/a.zip", dt.datetime(2021, 10, 8), len(content), bytearray(content))],
        "path string, modification_time timestamp_ntz, length bigint, content binary",
    )
    rows = sorted(tuple(r) for r in archives.archive_lines(df).collect())
    assert rows == [
        ("landing/a.zip", "trip.json", 1, '{"id":"a"}'),
        ("landing/a.zip", "trip.json", 2, ""),
        ("landing/a.zip", "trip.json", 3, '{"id":"b"}'),
        ("landing/a.zip", "trip.json", 4, '{"id":"c"}'),
        ("landing/a.zip", "users.json", 1, '{"id":"é"}'),
    ]


def test_archive_lines_of_landed_archives(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    arch = spark.read.parquet(os.path.join(folder, "landing_archives.parquet"))
    rows = archives.archive_lines(arch).collect()
    expected = 0
    for r in arch.collect():
        with zipfile.ZipFile(io.BytesIO(bytes(r.content))) as z:
            for info in z.infolist():
                if info.filename.startswith("dataset/") and not info.is_dir():
                    expected += len(z.read(info).decode("utf-8").splitlines())
    assert len(rows) == expected
    assert {r.file for r in rows} <= set(config.ENTITY_MEMBER_NAME.values())


@pytest.fixture()
def loaded(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    wh = wh_mod.new_warehouse(spark, "test")
    wh_mod.load_initial(wh, read_parsed(spark, folder))
    return wh, read_landing_lines(spark, folder)


def test_ingest_is_idempotent(spark, loaded):
    wh, lines = loaded
    before = wh.table("raw_trips").count()
    first = {r.file: r for r in wh_mod.ingest_lines(wh, lines, "batch-1").collect()}
    after = wh.table("raw_trips").count()
    trip_file = [f for f in first if f.endswith("_trip.json")][0]
    assert after - before == first[trip_file].appended > 0
    # The same rows under another batch id: every key is stored, nothing is added.
    again = wh_mod.ingest_lines(wh, lines, "batch-2").collect()
    assert all(r.appended == 0 for r in again)
    # The same batch id again: the append is recognised and skipped.
    third = wh_mod.ingest_lines(wh, lines, "batch-1").collect()
    assert all(r.appended == 0 for r in third)
    assert wh.table("raw_trips").count() == after
    # Every run's counts stay on record under its batch.
    report = wh.table("ingest_report").filter(F.col("file") == trip_file)
    runs = sorted((r.batch_id, r.appended) for r in report.collect())
    assert runs == [("batch-1", 0), ("batch-1", first[trip_file].appended), ("batch-2", 0)]
    keys = wh.table("raw_trips").groupBy("id", "updated_at").count().filter("count > 1").count()
    assert keys == 0


def test_appended_rows_follow_first_line_rule(spark, loaded):
    wh, lines = loaded
    stored = wh.table("raw_trips").select("id", "updated_at")
    records = ndjson.conform_lines(lines, "trips").filter(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    # Brute force: smallest line per key, then keys not stored.
    expected = {}
    for r in records.orderBy("file", "line_number").collect():
        expected.setdefault((r.id, r.updated_at), r.line_number)
    stored_keys = {(r.id, r.updated_at) for r in stored.collect()}
    expected = {k: v for k, v in expected.items() if k not in stored_keys}
    appended = wh_mod.append_versions(wh, "trips", ndjson.conform_lines(lines, "trips"), "b")
    got = {(r.id, r.updated_at): r.line_number for r in appended.collect()}
    assert got == expected


def test_refresh_rejects_unknown_target_before_writing(spark, loaded):
    wh, lines = loaded
    with pytest.raises(ValueError):
        wh_mod.refresh(wh, lines, "b", target="everything")
    assert not wh.has("dim_users")


def test_refresh_trips_needs_dimensions(spark, loaded):
    wh, lines = loaded
    stored = wh.table("raw_trips").count()
    with pytest.raises(wh_mod.MissingTableError):
        wh_mod.refresh(wh, lines, "b", target="trips")
    assert wh.table("raw_trips").count() == stored
    assert not wh.has("staging_trips")


def test_single_entity_refresh_leaves_fact_alone(spark, loaded):
    wh, lines = loaded
    wh_mod.rebuild_all(wh)
    fact_files = wh.table("fact_trips").inputFiles()
    dim = wh_mod.refresh(wh, lines, "users-batch", target="users")
    assert dim.columns[:2] == ["user_id", "name"]
    assert wh.table("fact_trips").inputFiles() == fact_files
    again = wh_mod.refresh(wh, lines, "users-batch", target="users")
    assert again.count() == dim.count()


def test_full_refresh_publishes_views_and_writes_rejects(spark, loaded):
    wh, lines = loaded
    fact = wh_mod.refresh(wh, lines, "full", target="all")
    assert fact.count() == wh.table("staging_trips").count()
    assert spark.sql("SELECT count(*) FROM revenue_by_country").collect()[0][0] > 0
    rejects = wh.table("rejects")
    expected = ndjson.quarantine_rejects(ndjson.parse_lines(lines)).count()
    assert rejects.count() == expected
