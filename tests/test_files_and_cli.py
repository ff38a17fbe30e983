"""NDJSON files on disk: line numbering across splits, and the command-line refresh."""

import os
import random
import tempfile

from pyspark.sql import functions as F

from ridestack.__main__ import main
from ridestack.plans.warehouse import Warehouse
from ridestack.sources import ndjson
from ridestack.sources.files import lay_out_files, read_ndjson_files
from ridestack.sources.tables import read_landing_lines


def _write_files(folder, files):
    for name, content in files.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
            f.write(content)


def test_lines_are_numbered_per_file_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="ridestack-files-")
    rng = random.Random(7)
    files = {}
    for name in ("a_trip.json", "b_users.json", "c_cars.json"):
        rows = ["" if rng.random() < 0.1 else '{"i":%d,"p":"%s"}' % (i, "x" * rng.randint(0, 40)) for i in range(rng.randint(1, 200))]
        sep = rng.choice(["\n", "\r\n"])
        files[name] = sep.join(rows) + rng.choice(["", sep])
    files["notes.txt"] = "not a change log\n"
    _write_files(folder, files)
    expected = sorted(
        (name, n, text)
        for name, content in files.items()
        if name.endswith(".json")
        for n, text in enumerate(content.splitlines(), start=1)
    )
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        df = read_ndjson_files(spark, folder)
        assert df.rdd.getNumPartitions() > 10
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_laid_out_files_give_the_same_lines_at_any_split_size(spark, tmp_path):
    # Line ends and texts mixed at random for the test.
    rng = random.Random(11)
    made = {f"{n}_trip.json": "".join(rng.choice(["", " ", "é{}", "x" * 30]) + rng.choice(["\n", "\r\n", "\r\r\n", "\r"]) for _ in range(300)) for n in range(4)}
    made |= {"end_cars.json": "a\nb}", "é_users.json": "ü\nß", "one.json": "x", "empty_cars.json": ""}
    rows = [(name, bytearray(text.encode())) for name, text in made.items()]
    lay_out_files(spark.createDataFrame(rows, "file string, content binary"), str(tmp_path / "landed"))
    written = {p.parent.name: p.read_bytes() for p in (tmp_path / "landed").rglob("part-*")}
    assert sorted(written.values()) == sorted(t.encode() for t in made.values() if t)
    want = []
    for name, text in made.items():
        lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        want += [(name, n, line) for n, line in enumerate(lines[:-1] if not lines[-1] else lines, start=1)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("97", "1000", "1000000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert sorted(map(tuple, read_ndjson_files(spark, str(tmp_path / "landed"), "*").collect())) == sorted(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_refresh_from_files_starts_an_empty_warehouse_and_is_idempotent(spark, sf0001):
    landed = read_landing_lines(spark, sf0001)
    by_file = {}
    for r in landed.orderBy("file", "line_number").collect():
        by_file.setdefault(r["file"], []).append(r["text"])
    folder = tempfile.mkdtemp(prefix="ridestack-landed-")
    _write_files(folder, {name: "\n".join(lines) + "\n" for name, lines in by_file.items()})

    # A landed line ending in a carriage return was a CRLF line in its file; the text reader
    # takes the whole CRLF as the terminator.
    read_back = sorted(map(tuple, read_ndjson_files(spark, folder).collect()))
    assert read_back == sorted((r["file"], r["line_number"], r["text"].removesuffix("\r")) for r in landed.collect())

    root = tempfile.mkdtemp(prefix="ridestack-wh-")
    main(["refresh", root, folder])
    wh = Warehouse(spark, root)
    counts = {t: wh.table(t).count() for t in ("raw_trips", "raw_users", "raw_drivers", "raw_cars", "fact_trips")}
    expected_trips = (
        ndjson.conform_lines(landed, "trips").select("id", "updated_at").filter(F.col("id").isNotNull()).distinct().count()
    )
    assert counts["raw_trips"] == expected_trips > 0
    assert counts["fact_trips"] > 0

    main(["refresh", root, folder])
    assert {t: wh.table(t).count() for t in counts} == counts

    out = os.path.join(tempfile.mkdtemp(prefix="ridestack-report-"), "overview")
    main(["report", root, "business_overview", out, "--as-of", "2024-01-01"])
    assert spark.read.parquet(out).count() == 1
