"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

Each ``<name>.sql`` file defines one relation over the parsed tables (``trip_log``,
``riders``, ``drivers``, ``cars``) or over relations defined before it in
:data:`RELATIONS`. :func:`reference_sql` assembles a self-contained query for one name.
Money and minutes are averaged and rounded in integer cents and microseconds, since DuckDB's
decimal averages and divisions return doubles.
"""

from __future__ import annotations

from importlib import resources

# Relations in dependency order: a file may refer to any relation listed before it.
RELATIONS = (
    "raw_trips",
    "raw_users",
    "raw_drivers",
    "raw_cars",
    "flagged_trip_events",
    "trip_event_flags",
    "trip_closing_event",
    "compact_trip_events",
    "staging_trips",
    "scd2_users",
    "scd2_drivers",
    "scd2_cars",
    "dim_users",
    "dim_drivers",
    "dim_cars",
    "trip_timeline",
    "trip_durations",
    "trip_user_country",
    "trip_local_calendar",
    "trip_price_eur",
    "trip_driver_car",
    "fact_trips",
    "fact_measures",
    "check_core_not_null",
    "check_primary_keys",
    "business_overview",
    "revenue_by_country",
    "revenue_over_time",
    "driver_performance",
    "driver_changes_summary",
    "car_type_performance",
    "user_behavior",
    "user_distribution",
    "trips_by_hour",
    "trips_by_weekday",
    "route_groups",
    "top_routes_by_country",
    "hotspots_start",
    "hotspots_end",
    "price_distribution",
    "trip_completion_stats",
    "effective_duration_distribution",
    "country_summary",
    "tenure_distribution",
    "trips_with_reason",
    "daily_revenue",
    "top_drivers",
    "drivers_by_trip_count",
    "waiting_box_by_hour",
    "reservations_by_hour",
    "price_box_by_country",
    "hour_intensity",
    "weekday_intensity",
    "route_map_lines",
    "map_center",
    "heatmap_points",
    "table_overview",
    "key_quality",
    "null_counts",
    "duplicate_keys",
    "created_date_range",
    "foreign_key_coverage",
    "orphan_trip_drivers",
    "quality_summary",
    "distinct_reasons",
    "entity_history",
    "sample_trip_per_reason",
    "trip_priced",
    "price_coverage",
    "unpriced_reasons",
    "latest_trip_event",
    "stop_count_distribution",
    "driver_state_counts",
    "locale_counts",
    "first_price_per_driver",
    "fleet_attributes",
)

# Internal relations that are building blocks, not queries of their own.
BUILDING_BLOCKS = frozenset({"flagged_trip_events", "fact_measures", "route_groups", "trip_priced"})

QUERIES = tuple(n for n in RELATIONS if n not in BUILDING_BLOCKS)


def relation_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def reference_sql(name: str) -> str:
    """A self-contained DuckDB query for ``name`` over the parsed tables."""
    upto = RELATIONS[: RELATIONS.index(name)]
    ctes = ",\n".join(f"{dep} AS (\n{relation_sql(dep)}\n)" for dep in upto)
    body = relation_sql(name)
    if not ctes:
        return body
    if body.upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS result"
    return f"WITH {ctes}\n{body}"
