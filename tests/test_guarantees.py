"""Promises that hold across steps: strict lines, single rounding, whole refreshes, whole streams."""

import json
import random

import pytest
from pyspark.sql import functions as F

from ridestack import schemas
from ridestack.functions import ratio_round2
from ridestack.plans.store import TableStore
from ridestack.sources.ndjson import is_single_json_value
from ridestack.plans.warehouse import Warehouse, create_missing_raw_tables, ingest_lines
from ridestack.streaming.landing import landing_line_stream, start_trip_landing


def test_lines_are_valid_exactly_when_a_strict_parser_takes_them(spark):
    # Lines cut and joined at random for the test.
    rng = random.Random(8)
    whole = ['{"id":"a"}', '{"a":[1,{"b":null}],"c":"]}"}', "[1,2]", '"x"', "0"]
    pieces = [*whole, ",", "]", "}", "[", "{", ',"end":0', " junk", ":1"]
    lines = {'{"id":"a"},{"id":"b"}]', '{"id":"a"},0] junk', *whole} | {"".join(rng.choices(pieces, k=rng.randint(1, 4))) for _ in range(400)}

    def strict(line):
        try:
            json.loads(line)
            return True
        except ValueError:
            return False

    got = spark.createDataFrame([(x,) for x in sorted(lines)], "t string").select("t", is_single_json_value(F.col("t")).alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in got} == {x: strict(x) for x in lines}


def test_ratios_are_rounded_once(spark):
    rows = spark.sql("SELECT CAST(a AS DECIMAL(38,2)) a, CAST(b AS DECIMAL(38,15)) b FROM VALUES (1.00, 200.02), (0.5, 100), (-1, 8), (1, 0) t(a, b)")
    assert [r[0] for r in rows.select(ratio_round2(F.col("a"), F.col("b"))).collect()] == [0.0, 0.01, -0.13, None]


def test_tables_replaced_together_change_together_or_not_at_all(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for name in ("one", "two"):
        store.replace(name, spark.range(1))
    with pytest.raises(RuntimeError, match="check"), store.together():
        store.replace("one", spark.range(5))
        assert store.read("one").count() == 5
        raise RuntimeError("check failed")
    assert store.read("one").count() == 1
    with store.together():
        store.replace("one", spark.range(2))
        store.replace("two", spark.range(3))
        assert TableStore(spark, str(tmp_path)).read("one").count() == 1
    assert [TableStore(spark, str(tmp_path)).read(n).count() for n in ("one", "two")] == [2, 3]


def _line(price):
    return json.dumps({"id": "t1", "updated_at": "2021-09-10 03:00:05 UTC", "created_at": "2021-09-10 03:00:00 UTC", "price": price})


def test_a_stream_takes_the_first_line_of_a_key_from_any_file(spark, tmp_path):
    lands = str(tmp_path / "lines")
    for number in (2, 1):  # the later line lies in the file that is written first
        rows = [("x_trip.json", number, _line(number * 100.0))]
        spark.createDataFrame(rows, schemas.LANDING_LINES).coalesce(1).write.mode("append").parquet(lands)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    create_missing_raw_tables(wh)
    start_trip_landing(wh, landing_line_stream(spark, lands), str(tmp_path / "checkpoint")).awaitTermination()
    assert [r["price"] for r in wh.table("raw_trips").collect()] == [100.0]


def test_rejects_survive_a_second_run_with_the_same_batch(spark, tmp_path):
    # Broken lines made up for the test.
    rows = [("x_users.json", 1, "{broken"), ("x_trip.json", 1, "{broken"), ("x_trips.json", 1, "{broken"), ("x_trips.json", 2, "{}")]
    lines = spark.createDataFrame(rows, schemas.LANDING_LINES)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    create_missing_raw_tables(wh)
    ingest_lines(wh, lines, "batch", entities=("users",))
    counts = {r["file"]: (r["valid"], r["invalid"]) for r in ingest_lines(wh, lines, "batch").collect()}
    assert counts == {"x_users.json": (0, 1), "x_trip.json": (0, 1), "x_trips.json": (1, 1)}
    assert sorted(r["file"] for r in wh.table("rejects").collect()) == ["x_trip.json", "x_trips.json", "x_users.json"]
