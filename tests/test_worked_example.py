"""The worked trip: every expected value below was computed by hand from the rules."""

import datetime as dt
from decimal import Decimal

import pytest

from ridestack.plans import core, dashboard, raw, reports, staging
from tests.builders import CARS, DRIVERS, PH, RIDERS, table, trip_log, ts


@pytest.fixture(scope="module")
def example(spark):
    created = ts("2020-01-01 00:00:00")
    riders = table(
        spark,
        RIDERS,
        [
            {"id": "u1", "created_at": created, "updated_at": ts("2021-09-05 00:00:00"), "locale": "es-ES"},
            {"id": "u1", "created_at": created, "updated_at": ts("2021-09-20 00:00:00"), "locale": "es-MX"},
        ],
    )
    drivers = table(
        spark,
        DRIVERS,
        [
            {"id": "d2", "created_at": created, "updated_at": ts("2021-09-10 00:00:00"), "state": "old"},
            {"id": "d2", "created_at": created, "updated_at": ts("2021-09-15 00:00:00"), "state": "new"},
        ],
    )
    cars = table(
        spark,
        CARS,
        [{"_id": "c2", "created_at": created, "updated_at": ts("2021-08-01 00:00:00"), "icon": "van", "product_ids": ["p"]}],
    )
    start = ts("2021-09-10 03:00:00")
    events = [
        ("03:00:05", PH, PH, "", None),
        ("03:00:30", PH, PH, "", None),
        ("03:01:00", "d1", "c1", "", None),
        ("03:02:00", PH, PH, "", None),
        ("03:04:00", "d2", "c2", "", None),
        ("03:20:00", "d2", "c2", "drop_off", None),
        ("03:22:00", "d2", "c2", "drop_off", 12500.0),
        ("03:25:00", "d2", "c2", "drop_off", 12500.0),
    ]
    trips = trip_log(
        spark,
        [
            {
                "id": "t1",
                "created_at": start,
                "updated_at": ts(f"2021-09-10 {t}"),
                "user": "u1",
                "reason": reason,
                "start_at": start,
                "driver": d,
                "car": c,
                "price": price,
            }
            for t, d, c, reason, price in events
        ],
    )
    raw_trips = raw.raw_trips(trips)
    users = core.dim_users(staging.scd2_users(raw.raw_users(riders)))
    dim_drivers = core.dim_drivers(staging.scd2_drivers(raw.raw_drivers(drivers)))
    dim_cars = core.dim_cars(staging.scd2_cars(raw.raw_cars(cars)))
    staged = staging.staging_trips(raw_trips)
    fact = core.fact_trips(staged, users, dim_drivers, dim_cars)
    return {"users": users, "drivers": dim_drivers, "cars": dim_cars, "staged": staged, "fact": fact}


def test_user_history_looks_backward(example):
    rows = example["users"].orderBy("updated_at").collect()
    assert [(r.valid_from, r.valid_to, r.is_valid) for r in rows] == [
        (ts("2020-01-01 00:00:00"), ts("2021-09-05 00:00:00"), False),
        (ts("2021-09-05 00:00:00"), None, True),
    ]
    assert [r.locale_country for r in rows] == ["ES", "MX"]


def test_compaction_keeps_first_changes_and_closing(example):
    kept = [r.updated_at.strftime("%H:%M:%S") for r in example["staged"].orderBy("updated_at").collect()]
    assert kept == ["03:00:05", "03:01:00", "03:02:00", "03:04:00", "03:22:00"]


def test_fact_rows(example):
    rows = example["fact"].orderBy("updated_at").collect()
    assert len(rows) == 5
    for r in rows:
        assert r.user_country == "MX"
        assert r.start_at == ts("2021-09-09 21:00:00")
        assert (r.week_day, r.start_day, r.start_date, r.start_hour) == (4, dt.date(2021, 9, 9), 9, 21)
        assert r.exchange_rate == Decimal("0.051000")
        assert (r.trip_duration_minutes, r.effective_trip_duration_minutes, r.waiting_time_minutes) == (22.0, 18.0, 4.0)
    last = rows[-1]
    assert (last.reason, last.price, last.price_eur) == ("drop_off", Decimal("12500.0000"), Decimal("6.38"))
    assert all(r.reason is None and r.price is None and r.price_eur is None for r in rows[:-1])
    assert [(r.driver_state, r.car_type) for r in rows] == [(None, None)] * 3 + [("old", "van")] * 2


def test_reports(example):
    fact, users = example["fact"], example["users"]
    assert [tuple(r) for r in reports.revenue_by_country(fact).collect()] == [("MX", 1, 6.38, 6.38, 18.0, 0.35)]
    assert [tuple(r) for r in reports.driver_changes_summary(fact).collect()] == [(3.0, 3, 3)]
    assert [tuple(r) for r in reports.effective_duration_distribution(fact).collect()] == [("10-20 min", 1, 6.38)]
    assert sorted(tuple(r) for r in reports.user_distribution(users, fact).collect()) == [
        ("ES", 1, 1.0, 6.38),
        ("MX", 1, 1.0, 6.38),
    ]


def test_revenue_rollup_levels(example):
    rows = reports.revenue_over_time(example["fact"]).collect()
    assert [r.aggregation_level for r in rows] == ["daily", "monthly", "yearly", "total"]
    assert all(r.num_trips == 1 and r.total_revenue_eur == 6.38 for r in rows)
    daily = dashboard.daily_revenue(example["fact"]).collect()
    assert [tuple(r) for r in daily] == [(dt.date(2021, 9, 9), 1, 6.38, 6.38)]
