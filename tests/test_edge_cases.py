"""Edge cases of compaction, lookups, money and the reports, on small hand-made inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridestack.plans import core, dashboard, raw, reports, staging
from tests.builders import CARS, DRIVERS, PH, RIDERS, table, trip_log, ts, two_stops

START = ts("2021-09-10 03:00:00")


def _trip(i, minute, **kw):
    base = {
        "id": kw.pop("id", "t"),
        "created_at": START,
        "updated_at": START + dt.timedelta(minutes=minute),
        "user": "u",
        "reason": "",
        "start_at": START,
        "driver": "d",
        "car": "c",
    }
    base.update(kw)
    return base


def _empty_dims(spark):
    riders = table(spark, RIDERS, [])
    drivers = table(spark, DRIVERS, [])
    cars = table(spark, CARS, [])
    return (
        core.dim_users(staging.scd2_users(raw.raw_users(riders))),
        core.dim_drivers(staging.scd2_drivers(raw.raw_drivers(drivers))),
        core.dim_cars(staging.scd2_cars(raw.raw_cars(cars))),
    )


def _fact(spark, rows, users=None):
    dims = list(_empty_dims(spark))
    if users is not None:
        dims[0] = core.dim_users(staging.scd2_users(raw.raw_users(table(spark, RIDERS, users))))
    return core.fact_trips(staging.staging_trips(raw.raw_trips(trip_log(spark, rows))), *dims)


def test_first_line_wins_and_null_keys_are_dropped(spark):
    log = trip_log(
        spark,
        [
            _trip(0, 1, driver="first"),
            _trip(0, 1, driver="second"),
            _trip(0, 2, id=None),
            _trip(0, 3, updated_at=None),
        ],
    )
    rows = raw.raw_trips(log).collect()
    assert [(r.id, r.driver) for r in rows] == [("t", "first")]


def test_nan_price_and_null_stops(spark):
    rows = raw.raw_trips(trip_log(spark, [_trip(0, 1, price=float("nan"), stops=None)])).collect()
    assert rows[0].price is None and rows[0].stops == []


def test_consecutive_null_drivers_keep_rows(spark):
    log = trip_log(
        spark,
        [_trip(0, 1, driver=None, car="c"), _trip(0, 2, driver=None, car="c"), _trip(0, 3, driver="d", car="c"),
         _trip(0, 4, driver="d", car="c")],
    )
    kept = [r.updated_at.minute for r in staging.compact_trip_events(raw.raw_trips(log)).orderBy("updated_at").collect()]
    assert kept == [1, 2, 3]


def test_blank_reason_does_not_close_and_is_null_in_fact(spark):
    fact = _fact(spark, [_trip(0, 1, reason="   "), _trip(0, 2, reason="   ", price=100.0)])
    closing = staging.trip_closing_event(raw.raw_trips(trip_log(spark, [_trip(0, 1, reason="   ")]))).collect()
    assert closing == []
    rows = fact.collect()
    assert all(r.reason is None and r.price is None for r in rows)
    # The raw reason is not NULL, so durations are still there.
    assert all(r.trip_duration_minutes is not None for r in rows)


def test_reasons_without_price_close_at_first_reason(spark):
    log = trip_log(spark, [_trip(0, 1), _trip(0, 2, reason="rider_cancel"), _trip(0, 3, reason="rider_cancel")])
    closing = staging.trip_closing_event(raw.raw_trips(log)).collect()
    assert closing[0].final_event_time == START + dt.timedelta(minutes=2)
    fact = _fact(spark, [_trip(0, 1), _trip(0, 2, reason="rider_cancel"), _trip(0, 3, reason="rider_cancel")])
    stats = reports.trip_completion_stats(fact).collect()
    assert [(r.reason, r.num_trips, r.avg_price_eur, r.pct_total) for r in stats] == [("rider_cancel", 1, None, 100.0)]


def test_driver_change_after_closing_counts_once(spark):
    rows = [
        _trip(0, 1, driver="d1"),
        _trip(0, 5, driver="d1", reason="drop_off", price=1000.0),
        _trip(0, 6, driver="d2", reason="drop_off", price=1000.0),
    ]
    fact = _fact(spark, rows)
    priced = reports.priced_rows(fact).collect()
    assert len(priced) == 2
    out = reports.revenue_by_country(fact).collect()
    assert (out[0].num_trips, out[0].total_revenue_eur) == (1, 20.0)


def test_stop_filter_drops_rows_not_trips(spark):
    three = two_stops() + [{"loc": [1.0, 2.0]}]
    log = trip_log(spark, [_trip(0, 1, driver="d1", stops=three), _trip(0, 2, driver="d2")])
    staged = staging.staging_trips(raw.raw_trips(log)).collect()
    assert [r.driver_id for r in staged] == ["d2"]


def test_single_event_has_no_waiting(spark):
    fact = _fact(spark, [_trip(0, 7, reason="drop_off", price=100.0)])
    r = fact.collect()[0]
    assert r.trip_duration_minutes == r.effective_trip_duration_minutes == 7.0
    assert r.waiting_time_minutes == 0.0


def test_start_at_on_a_boundary_matches_next_version(spark):
    boundary = ts("2021-09-05 00:00:00")
    users = [
        {"id": "u", "created_at": ts("2020-01-01 00:00:00"), "updated_at": boundary, "locale": "es-AR"},
        {"id": "u", "created_at": ts("2020-01-01 00:00:00"), "updated_at": ts("2021-09-20 00:00:00"), "locale": "es-CO"},
    ]
    fact = _fact(spark, [_trip(0, 1, start_at=boundary, reason="drop_off", price=100.0)], users=users)
    assert fact.collect()[0].user_country == "CO"


@pytest.mark.parametrize(
    "locale,country,offset_hours",
    [(None, None, 0), ("es", "", 0), ("pt-BR", "BR", 0), ("es-ar", "ar", 0), ("es-CL", "CL", -4)],
)
def test_unknown_countries_use_neutral_offset_and_rate(spark, locale, country, offset_hours):
    users = [{"id": "u", "created_at": ts("2020-01-01 00:00:00"), "updated_at": ts("2021-12-01 00:00:00"), "locale": locale}]
    r = _fact(spark, [_trip(0, 1, reason="drop_off", price=100.0)], users=users).collect()[0]
    assert r.user_country == country
    assert r.start_at == START + dt.timedelta(hours=offset_hours)
    if country != "CL":
        assert r.exchange_rate == Decimal("1.000000")


def test_unknown_user_has_null_country(spark):
    r = _fact(spark, [_trip(0, 1, user="nobody", reason="drop_off", price=100.0)]).collect()[0]
    assert r.user_country is None and r.exchange_rate == Decimal("1.000000") and r.start_at == START


def test_tiny_price_is_zero_in_euros_but_positive_locally(spark):
    users = [{"id": "u", "created_at": ts("2020-01-01 00:00:00"), "updated_at": ts("2021-12-01 00:00:00"), "locale": "es-CO"}]
    fact = _fact(spark, [_trip(0, 1, reason="drop_off", price=1.0)], users=users)
    assert fact.collect()[0].price_eur == Decimal("0.00")
    dist = reports.price_distribution(fact).collect()[0]
    assert (dist.trips_with_price_zero, dist.trips_with_price_positive) == (1, 0)
    box = {r.measure: r for r in dashboard.price_box_by_country(fact).collect()}
    assert box["price"].n == 1 and box["price_eur"].median == 0.0


def test_duration_buckets():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(5.0,), (40.0,), (None,), (4.99,), (19.999,)], "m double")
    got = [r[0] for r in df.select(reports.duration_bucket(F.col("m"))).collect()]
    assert got == ["5-10 min", "40+ min", "40+ min", "<5 min", "10-20 min"]


def test_waiting_exactly_an_hour_is_in_neither_chart(spark):
    fact = _fact(spark, [_trip(0, 1, reason="drop_off", price=100.0)])
    exact = fact.withColumn("waiting_time_minutes", F.lit(60.0))
    assert dashboard.waiting_box_by_hour(exact).count() == 0
    assert dashboard.reservations_by_hour(exact).count() == 0
    longer = fact.withColumn("waiting_time_minutes", F.lit(60.5))
    assert [r.n_reservations for r in dashboard.reservations_by_hour(longer).collect()] == [1]


def test_coordinates_round_half_away_from_zero(spark):
    stops = [{"loc": [-33.4155, -70.6]}, {"loc": [-33.4, -70.5]}]
    fact = _fact(spark, [_trip(0, 1, reason="drop_off", price=100.0, stops=stops)])
    cell = reports.hotspots_start(fact).collect()[0]
    assert (cell.lat, cell.lon) == (-33.416, -70.6)


def test_top_routes_keep_19_in_coordinate_order(spark):
    rows = []
    for k in range(25):
        stops = [{"loc": [40.0 + k / 100, -3.7]}, {"loc": [41.0, -3.0]}]
        rows.append(_trip(0, 1, id=f"t{k}", reason="drop_off", price=100.0, stops=stops))
    top = reports.top_routes_by_country(_fact(spark, rows)).collect()
    assert len(top) == 19
    assert [r.start_lat for r in top] == [round(40.0 + k / 100, 2) for k in range(19)]
    assert [r.route_rank for r in top] == list(range(1, 20))


def test_tenure_counts_anniversaries_with_time_of_day(spark):
    users = core.dim_users(
        staging.scd2_users(
            raw.raw_users(
                table(spark, RIDERS, [{"id": "u", "created_at": ts("2020-03-01 08:00:00"), "updated_at": ts("2021-01-01 00:00:00")}])
            )
        )
    )
    d, c = _empty_dims(spark)[1:]
    assert reports.tenure_distribution(users, d, c, dt.date(2021, 3, 1)).collect()[0].years_registered == 0
    assert reports.tenure_distribution(users, d, c, dt.date(2024, 1, 1)).collect()[0].years_registered == 3


def test_no_priced_rows_gives_one_total_row(spark):
    fact = _fact(spark, [_trip(0, 1)])
    rows = reports.revenue_over_time(fact).collect()
    assert [(r.aggregation_level, r.num_trips, r.total_revenue_eur) for r in rows] == [("total", 0, None)]


def test_business_overview_on_no_closed_rows(spark):
    rows = reports.business_overview(_fact(spark, [_trip(0, 1)])).collect()
    assert (rows[0].total_trips, rows[0].valid_trips, rows[0].avg_trip_price_eur) == (0, 0, None)


def test_placeholder_is_an_ordinary_driver(spark):
    fact = _fact(spark, [_trip(0, 1, driver=PH, car=PH, reason="drop_off", price=100.0)])
    perf = reports.driver_performance(fact).collect()
    assert [(r.driver_id, r.driver_state) for r in perf] == [(PH, None)]
