"""Every job of the library as a function of (spark, folder).

``folder`` holds the parsed change logs (``trip_log``, ``riders``, ``drivers``, ``cars``) and
the landed batch (``landing_lines``, ``landing_archives``) as Parquet tables.

Staging and core tables are materialised once per session and input: :func:`built_warehouse`
loads the change logs, rebuilds history, staging, dimensions and the fact, runs the data tests
and keeps the warehouse for the reports that read it, as views over stored tables. Jobs that
change stored tables (refreshes, ingestion, streaming) each work on a fresh warehouse of their
own under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestack import config, schemas
from ridestack.operators import stats
from ridestack.plans import (
    changes,
    checks,
    core,
    corrections,
    dashboard,
    fleet,
    forecast,
    lineage,
    profiling,
    reports,
    retention,
    staging,
    utilisation,
)
from ridestack.plans.warehouse import (
    DIMENSIONS,
    RAW_TABLES,
    Warehouse,
    append_versions,
    batch_id_for,
    check,
    ingest_lines,
    input_signature,
    load_initial,
    new_warehouse,
    open_session,
    parquet_path,
    publish_reports,
    rebuild_all,
    rebuild_entity,
    refresh,
)
from ridestack.sources import archives, files, ndjson
from ridestack.sources.tables import PARSED_TABLES, read_landing_archives, read_landing_lines, read_parsed, read_table
from ridestack.streaming.landing import landing_line_stream, start_trip_landing

# Reference date of the tenure report.
TENURE_AS_OF = dt.date(2024, 1, 1)

# First day of the week that demand is forecast for.
FORECAST_FROM = dt.date(2021, 10, 1)

_BUILT: dict[tuple[str, str, str], Warehouse] = {}
_LOCK = threading.Lock()


def built_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse built from the change logs in ``folder``, once per session and input."""
    signature = input_signature(spark, [parquet_path(folder, t) for t in PARSED_TABLES.values()])
    key = (spark.sparkContext.applicationId, folder, signature)
    with _LOCK:
        wh = _BUILT.get(key)
        if wh is None:
            wh = new_warehouse(spark, "build")
            load_initial(wh, read_parsed(spark, folder))
            rebuild_all(wh)
            check(wh)
            _BUILT[key] = wh
    return wh


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder).table("fact_trips")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return built_warehouse(spark, folder).table(name)


def _landing_batch_id(spark: SparkSession, folder: str, name: str) -> str:
    return batch_id_for(input_signature(spark, [parquet_path(folder, name)]))


# ---------------------------------------------------------------------------- raw and staging


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "raw_trips")


def raw_users(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "raw_users")


def raw_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "raw_drivers")


def raw_cars(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "raw_cars")


def scd2_users(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "scd2_users")


def scd2_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "scd2_drivers")


def scd2_cars(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "scd2_cars")


def trip_event_flags(spark: SparkSession, folder: str) -> DataFrame:
    return staging.trip_event_flags(_table(spark, folder, "raw_trips"))


def trip_closing_event(spark: SparkSession, folder: str) -> DataFrame:
    return staging.trip_closing_event(_table(spark, folder, "raw_trips"))


def compact_trip_events(spark: SparkSession, folder: str) -> DataFrame:
    return staging.compact_trip_events(_table(spark, folder, "raw_trips"))


def staging_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "staging_trips")


# ---------------------------------------------------------------------------- core


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_users")


def dim_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_drivers")


def dim_cars(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_cars")


def trip_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return core.trip_timeline(_table(spark, folder, "staging_trips"))


def trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    return core.trip_durations(_table(spark, folder, "staging_trips"))


def trip_user_country(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return core.trip_user_country(wh.table("staging_trips"), wh.table("dim_users"))


def trip_local_calendar(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return core.trip_local_calendar(wh.table("staging_trips"), wh.table("dim_users"))


def trip_price_eur(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return core.trip_price_eur(wh.table("staging_trips"), wh.table("dim_users"))


def trip_driver_car(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return core.trip_driver_car(
        wh.table("staging_trips"), wh.table("dim_users"), wh.table("dim_drivers"), wh.table("dim_cars")
    )


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder)


def check_core_not_null(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return checks.check_core_not_null(wh.tables(list(checks.CORE_IDS)))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return checks.check_primary_keys(wh.tables(list(checks.PRIMARY_KEYS)))


# ---------------------------------------------------------------------------- reports


def business_overview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.business_overview(_fact(spark, folder))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_country(_fact(spark, folder))


def revenue_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_over_time(_fact(spark, folder))


def driver_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.driver_performance(_fact(spark, folder))


def driver_changes_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.driver_changes_summary(_fact(spark, folder))


def car_type_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.car_type_performance(_fact(spark, folder))


def user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_behavior(_fact(spark, folder))


def user_distribution(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return reports.user_distribution(wh.table("dim_users"), wh.table("fact_trips"))


def trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trips_by_hour(_fact(spark, folder))


def trips_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trips_by_weekday(_fact(spark, folder))


def top_routes_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_routes_by_country(_fact(spark, folder))


def hotspots_start(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hotspots_start(_fact(spark, folder))


def hotspots_end(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hotspots_end(_fact(spark, folder))


def price_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_distribution(_fact(spark, folder))


def trip_completion_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trip_completion_stats(_fact(spark, folder))


def effective_duration_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.effective_duration_distribution(_fact(spark, folder))


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return reports.country_summary(wh.table("fact_trips"), wh.table("dim_users"), wh.table("dim_drivers"))


def tenure_distribution(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return reports.tenure_distribution(
        wh.table("dim_users"), wh.table("dim_drivers"), wh.table("dim_cars"), TENURE_AS_OF
    )


def trips_with_reason(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trips_with_reason(_fact(spark, folder))


# ---------------------------------------------------------------------------- dashboard


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.daily_revenue(_fact(spark, folder))


def top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_drivers(driver_performance(spark, folder))


def drivers_by_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.drivers_by_trip_count(driver_performance(spark, folder))


def waiting_box_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.waiting_box_by_hour(_fact(spark, folder))


def waiting_box_by_hour_approx(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.waiting_box_by_hour_approx(_fact(spark, folder))


def reservations_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.reservations_by_hour(_fact(spark, folder))


def price_box_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.price_box_by_country(_fact(spark, folder))


def hour_intensity(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.hour_intensity(trips_by_hour(spark, folder))


def weekday_intensity(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.weekday_intensity(trips_by_weekday(spark, folder))


def route_map_lines(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.route_map_lines(top_routes_by_country(spark, folder))


def map_center(spark: SparkSession, folder: str) -> DataFrame:
    fact = _fact(spark, folder)
    return dashboard.map_center(reports.top_routes_by_country(fact), reports.hotspots_start(fact))


def heatmap_points(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.heatmap_points(_fact(spark, folder))


# ---------------------------------------------------------------------------- profiling


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.table_overview(read_parsed(spark, folder))


def key_quality(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.key_quality(read_parsed(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(read_parsed(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_keys(read_parsed(spark, folder))


def created_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.created_date_range(read_parsed(spark, folder))


def foreign_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.foreign_key_coverage(read_parsed(spark, folder))


def orphan_trip_drivers(spark: SparkSession, folder: str) -> DataFrame:
    parsed = read_parsed(spark, folder)
    return profiling.orphan_trip_drivers(parsed["trips"], parsed["drivers"])


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.quality_summary(read_parsed(spark, folder))


def distinct_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.distinct_reasons(read_parsed(spark, folder)["trips"])


def entity_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of the trip with the most logged events."""
    trip_log = read_parsed(spark, folder)["trips"]
    return profiling.entity_history(trip_log, profiling.busiest_trip_id(trip_log))


def sample_trip_per_reason(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.sample_trip_per_reason(read_parsed(spark, folder)["trips"])


def price_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.price_coverage(read_parsed(spark, folder)["trips"])


def unpriced_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.unpriced_reasons(read_parsed(spark, folder)["trips"])


def latest_trip_event(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.latest_trip_event(read_parsed(spark, folder)["trips"])


def stop_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.stop_count_distribution(read_parsed(spark, folder)["trips"])


def driver_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.driver_state_counts(read_parsed(spark, folder)["drivers"])


def locale_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.locale_counts(read_parsed(spark, folder)["users"])


def first_price_per_driver(spark: SparkSession, folder: str) -> DataFrame:
    parsed = read_parsed(spark, folder)
    return profiling.first_price_per_driver(parsed["trips"], parsed["users"])


# ---------------------------------------------------------------------------- landed lines


def line_status(spark: SparkSession, folder: str) -> DataFrame:
    return ndjson.line_status(read_landing_lines(spark, folder))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of the landed batch; they are also written, one CSV folder per landed
    file, to a fresh warehouse, and the written rows are returned."""
    lines = read_landing_lines(spark, folder)
    wh = new_warehouse(spark, "quarantine")
    rejects = ndjson.quarantine_rejects(ndjson.parse_lines(lines))
    wh.store.append("rejects", rejects, _landing_batch_id(spark, folder, "landing_lines"), source="csv", files_by=["file"])
    return wh.table("rejects").select("file", "line_number", "raw_text")


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ndjson.ingest_audit(read_landing_lines(spark, folder))


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return archives.archive_lines(read_landing_archives(spark, folder))


def conform_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ndjson.conform_lines(read_landing_lines(spark, folder), "trips")


def conform_user_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ndjson.conform_lines(read_landing_lines(spark, folder), "users")


def conform_driver_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ndjson.conform_lines(read_landing_lines(spark, folder), "drivers")


def conform_car_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ndjson.conform_lines(read_landing_lines(spark, folder), "cars")


def _loaded_warehouse(
    spark: SparkSession, folder: str, purpose: str, entities: Sequence[str] = config.ENTITIES
) -> Warehouse:
    """A new warehouse with the change logs of the entities that the job needs."""
    wh = new_warehouse(spark, purpose)
    load_initial(wh, read_parsed(spark, folder), entities)
    return wh


def append_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed trip lines to a freshly loaded raw trip table; return the rows added."""
    wh = _loaded_warehouse(spark, folder, "append", ("trips",))
    records = ndjson.conform_lines(read_landing_lines(spark, folder), "trips")
    appended = append_versions(wh, "trips", records, _landing_batch_id(spark, folder, "landing_lines"))
    return appended.select(*schemas.RAW_TRIPS.fieldNames())


def ingest_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    wh = _loaded_warehouse(spark, folder, "ingest")
    return ingest_lines(wh, read_landing_lines(spark, folder), _landing_batch_id(spark, folder, "landing_lines"))


def ingest_landing_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack the landed archives and land their members; earlier archive paths win."""
    wh = _loaded_warehouse(spark, folder, "archives")
    lines = archives.archive_lines(read_landing_archives(spark, folder))
    return ingest_lines(
        wh,
        lines,
        _landing_batch_id(spark, folder, "landing_archives"),
        source=("path", "file"),
        entity=archives.archive_entity("file"),
        rejects_table="archive_rejects",
    )


def _refreshed(spark: SparkSession, folder: str, target: str, prebuilt: tuple[str, ...]) -> DataFrame:
    needed = config.ENTITIES if target == "all" else (*prebuilt, target)
    wh = _loaded_warehouse(spark, folder, f"refresh-{target}", needed)
    for entity in prebuilt:
        rebuild_entity(wh, entity)
    lines = read_landing_lines(spark, folder)
    return refresh(wh, lines, _landing_batch_id(spark, folder, "landing_lines"), target, as_of=TENURE_AS_OF)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed(spark, folder, "all", ())


def refresh_users(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed(spark, folder, "users", ())


def refresh_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed(spark, folder, "drivers", ())


def refresh_cars(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed(spark, folder, "cars", ())


def refresh_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed(spark, folder, "trips", ("users", "drivers", "cars"))


def fact_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a built warehouse up to date with the landed batch; return the fact rows that changed."""
    wh = _loaded_warehouse(spark, folder, "changes")
    rebuild_all(wh)
    return changes.apply_batch(wh, read_landing_lines(spark, folder), _landing_batch_id(spark, folder, "landing_lines"), TENURE_AS_OF)


def publish_stored_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Store the reports by name; return the columns and rows of each, as a new session finds them."""
    wh = built_warehouse(spark, folder)
    names = publish_reports(wh, TENURE_AS_OF)
    session = open_session(wh)
    found = [
        session.table(name).agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("report"), F.lit(len(session.table(name).columns)).alias("n_columns"), "n_rows")
        for name in names
    ]
    return reduce(DataFrame.union, found)


def fact_trips_restated(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact in real time zones, at restated rates, with versions valid from their update onward."""
    wh = built_warehouse(spark, folder)
    settings = core.FactSettings(config.RESTATED_EUR_RATE, config.COUNTRY_TIME_ZONE, forward_validity=True)
    return core.fact_trips_restated(wh.table("staging_trips"), *wh.tables(DIMENSIONS).values(), settings)


def country_report_restated(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_report(fact_trips_restated(spark, folder))


def driver_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return utilisation.driver_utilisation(_table(spark, folder, "raw_trips"))


def exact_box_stats_skewed(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of the time between a trip's events per rider country; the outlier events are
    written to the table ``event_gap_outliers``."""
    wh = built_warehouse(spark, folder)
    gaps = core.event_gaps_by_country(_table(spark, folder, "raw_trips"), wh.table("dim_users"))
    found = wh.store.replace("event_gap_stats", stats.box_stats(gaps, ["user_country"], "v", follow_values=True))
    wh.store.replace("event_gap_outliers", stats.outliers(gaps, found, "user_country", "v"))
    return found


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.demand_forecast(_fact(spark, folder), FORECAST_FROM)


def rider_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.rider_retention(_fact(spark, folder))


def discarded_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stored or landed records that repeat a stored version with other values."""
    return corrections.discarded_corrections(read_parsed(spark, folder), PARSED_TABLES, read_landing_lines(spark, folder))


def landed_line_fate(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return lineage.line_fates(read_landing_lines(spark, folder), {e: wh.table(t) for e, t in RAW_TABLES.items()})


def ndjson_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lay the landed files out on shared storage, and read their numbered lines from there."""
    landed = f"{new_warehouse(spark, 'files').root}/landed"
    files.lay_out_files(read_table(spark, folder, "landing_files"), landed)
    return files.read_ndjson_files(spark, landed, "*")


def stream_landing_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed trip lines into a freshly loaded raw trip table until all landed
    lines are read; return the stored table."""
    wh = new_warehouse(spark, "stream")
    load_initial(wh, read_parsed(spark, folder), entities=("trips",))
    lines = landing_line_stream(spark, f"{folder}/landing_lines.parquet")
    query = start_trip_landing(wh, lines, f"{wh.root}/_checkpoints/landing_trips")
    query.awaitTermination()
    return wh.table("raw_trips")



def fleet_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Driver state and car type of every fleet trip event, as they were when the trip started."""
    return fleet.fleet_attributes(*(read_table(spark, folder, t) for t in ("fleet_log", "fleet_drivers", "fleet_cars")))
