"""Streaming landing of trip lines: restart from saved progress, replayed micro-batches."""

import os
from collections import Counter

from pyspark.sql import functions as F

from ridestack import catalog, schemas
from ridestack.plans import warehouse as wh_mod
from ridestack.sources import ndjson
from ridestack.sources.tables import read_landing_lines, read_parsed
from ridestack.streaming import landing
from tests.oracle import normalize


def _rows(df):
    return Counter(normalize(tuple(r)) for r in df.collect())


def _fresh(spark, folder):
    wh = wh_mod.new_warehouse(spark, "stream-test")
    wh_mod.load_initial(wh, read_parsed(spark, folder), entities=("trips",))
    return wh


def test_restart_gives_the_same_table_as_one_batch(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    lines = read_landing_lines(spark, folder).filter(F.col("file").endswith("_trip.json"))
    n = lines.count()
    landing_dir = str(tmp_path / "landing")
    cuts = [(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n + 1)]

    def land(i):
        lo, hi = cuts[i]
        part = lines.filter((F.col("line_number") > lo) & (F.col("line_number") <= hi))
        part.coalesce(1).write.parquet(os.path.join(landing_dir, f"part-{i}"))

    streamed = _fresh(spark, folder)
    checkpoint = f"{streamed.root}/_checkpoints/trips"
    land(0)
    source = landing.landing_line_stream(spark, landing_dir + "/*")
    landing.start_trip_landing(streamed, source, checkpoint).awaitTermination()
    after_first = streamed.table("raw_trips").count()
    land(1)
    land(2)
    # A new query on the same checkpoint resumes after the files already read.
    source = landing.landing_line_stream(spark, landing_dir + "/*")
    landing.start_trip_landing(streamed, source, checkpoint).awaitTermination()

    batch = _fresh(spark, folder)
    wh_mod.append_versions(batch, "trips", ndjson.conform_lines(lines, "trips"), "all-at-once")
    assert after_first <= streamed.table("raw_trips").count()
    assert _rows(streamed.table("raw_trips")) == _rows(batch.table("raw_trips"))
    expected_rejects = ndjson.quarantine_rejects(ndjson.parse_lines(lines)).count()
    assert streamed.table(landing.STREAM_REJECTS).count() == expected_rejects


def test_replayed_micro_batch_is_not_applied_twice(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lines = read_landing_lines(spark, folder).filter(F.col("file").endswith("_trip.json"))
    wh = _fresh(spark, folder)
    apply = landing._apply_batch(wh, "replay")
    apply(lines, 0)
    first = wh.table("raw_trips").count()
    rejects = wh.table(landing.STREAM_REJECTS).count()
    apply(lines, 0)
    assert wh.table("raw_trips").count() == first
    assert wh.table(landing.STREAM_REJECTS).count() == rejects
    assert wh.table("raw_trips").schema == schemas.RAW_TRIPS


def test_a_landed_file_streams_into_the_stored_trips(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    streamed = _rows(catalog.stream_landing_trips(spark, folder))
    assert streamed == _rows(catalog.raw_trips(spark, folder)) + _rows(catalog.append_new_versions(spark, folder))
