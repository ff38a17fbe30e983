"""Physical plans: built-in expressions only, no cartesian joins, filters pushed to the scan,
and the trip windows sharing one shuffle."""

import pytest

from ridestack import catalog
from ridestack.plans import staging

# Queries that unpack zip archives in Python on the executors.
PYTHON_ON_PURPOSE = {"archive_lines", "ingest_landing_archives"}

LAZY_QUERIES = [
    "staging_trips", "trip_event_flags", "trip_closing_event", "compact_trip_events", "trip_timeline",
    "trip_durations", "trip_user_country", "trip_local_calendar", "trip_price_eur", "trip_driver_car",
    "business_overview", "revenue_by_country", "revenue_over_time", "driver_performance",
    "driver_changes_summary", "car_type_performance", "user_behavior", "user_distribution", "trips_by_hour",
    "trips_by_weekday", "top_routes_by_country", "hotspots_start", "hotspots_end", "price_distribution",
    "trip_completion_stats", "effective_duration_distribution", "country_summary", "tenure_distribution",
    "daily_revenue", "top_drivers", "drivers_by_trip_count", "waiting_box_by_hour", "waiting_box_by_hour_approx",
    "reservations_by_hour", "price_box_by_country", "hour_intensity", "weekday_intensity", "route_map_lines",
    "map_center", "heatmap_points", "table_overview", "key_quality", "null_counts", "duplicate_keys",
    "created_date_range", "foreign_key_coverage", "orphan_trip_drivers", "quality_summary", "entity_history",
    "price_coverage", "unpriced_reasons", "latest_trip_event", "stop_count_distribution",
    "first_price_per_driver", "line_status", "ingest_audit", "conform_trip_lines", "archive_lines",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_shape(spark, sf0001, name):
    plan = _plan(getattr(catalog, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ON_PURPOSE:
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan


def test_priced_filter_reaches_the_fact_scan(spark, sf0001):
    df = catalog.revenue_by_country(spark, sf0001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(reason), IsNotNull(price)]" in plan


def test_compaction_windows_share_one_shuffle(spark, sf0001):
    raw = catalog.raw_trips(spark, sf0001)
    plan = _plan(staging.staging_trips(raw))
    assert plan.count("Exchange hashpartitioning(id") == 0  # the stored rows of a trip lie together
    scattered = _plan(staging.staging_trips(raw.repartition(3)))
    assert scattered.count("Exchange hashpartitioning(id") == 1


def test_report_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(catalog.trips_by_hour(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "stops" not in scan and "driver_state" not in scan
