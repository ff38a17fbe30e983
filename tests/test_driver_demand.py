"""Driver utilisation, demand forecast and the restated fact against plain computations."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest

from ridestack import catalog, config
from ridestack.operators.history import forward_intervals
from ridestack.plans import core, forecast
from ridestack.plans.utilisation import driver_utilisation
from tests.builders import PH
from tests.oracle import normalize


def test_utilisation_equals_a_count_of_every_minute(spark):
    rng = random.Random(4)
    start = dt.datetime(2021, 9, 1)
    trips = [(rng.choice("abc"), f"t{i}", s := rng.randrange(4320), s + rng.choice([0, 1, 30, 400, 2000])) for i in range(60)]
    trips += [("n", "x", 600, 1440), ("n", "y", 1440, 1440), ("m", "z", 100, 2880)]  # ends at midnight
    rows = [(d, i, start + dt.timedelta(minutes=m)) for d, i, *both in trips for m in both]
    rows += [(PH, "p", start), (None, "q", start)]
    got = {(r["driver_id"], r["day"]): tuple(r)[2:] for r in driver_utilisation(
        spark.createDataFrame(rows, "driver string, id string, updated_at timestamp_ntz")).collect()}
    want = {}
    for driver in "abcnm":
        for day in range(6):
            low, high = day * 1440, day * 1440 + 1440
            own = [(max(s, low), min(e, high)) for d, _, s, e in trips if d == driver and s < high and (e > low or s == e == low)]
            if own:
                open_trips = Counter(m for s, e in own for m in range(s, e))
                busy, span = len(open_trips), max(e for _, e in own) - min(s for s, _ in own)
                want[driver, (start + dt.timedelta(days=day)).date()] = (
                    len(own), busy, sum(n > 1 for n in open_trips.values()), span, busy / span if span else None)
    assert {k: normalize(v) for k, v in got.items()} == {k: normalize(v) for k, v in want.items()}


def _fact(spark, trips):
    return spark.createDataFrame(trips, "user_country string, start_at timestamp_ntz, trip_id string")


def test_forecast_beats_last_week_and_never_looks_ahead(spark):
    rng = random.Random(9)
    first = dt.date(2021, 10, 1)
    begin = dt.datetime(2021, 8, 30)
    trips = []
    for hour in range(24 * 39):
        at = begin + dt.timedelta(hours=hour)
        busy = 6 if at.weekday() < 5 and at.hour in (8, 18) else 1
        trips += [("ES", at, f"{hour}-{n}") for n in range(rng.randrange(2 * busy + 1))]
    trips += [("", begin, "old"), (None, begin, "lost"), ("MX", dt.datetime(2021, 10, 2), "new country"), ("ES", None, "never")]
    rows = forecast.demand_forecast(_fact(spark, trips), first).collect()
    assert Counter(r["user_country"] for r in rows) == {"ES": 168, "": 168}
    counts = Counter(t[1] for t in trips if t[0] == "ES")
    own = [r for r in rows if r["user_country"] == "ES"]
    assert all(r["actual_trips"] == counts[r["hour"]] for r in own)
    naive = sum((counts[r["hour"] - dt.timedelta(days=7)] - r["actual_trips"]) ** 2 for r in own)
    assert sum((r["forecast_trips"] - r["actual_trips"]) ** 2 for r in own) < naive
    earlier = [t for t in trips if t[1] and t[1].date() < first]
    changed = forecast.demand_forecast(_fact(spark, earlier + [("ES", dt.datetime(2021, 10, 3), "late")] * 2), first).collect()
    assert {(r["user_country"], r["hour"]): r["forecast_trips"] for r in rows} == {
        (r["user_country"], r["hour"]): r["forecast_trips"] for r in changed}


def test_forecast_on_the_given_tables_beats_last_week(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = dt.datetime.combine(catalog.FORECAST_FROM, dt.time())
    rows = catalog.demand_forecast(spark, folder).collect()
    trips = defaultdict(set)
    for r in catalog.fact_trips(spark, folder).where("start_at IS NOT NULL AND user_country IS NOT NULL").collect():
        trips[r["user_country"], r["start_at"].replace(minute=0, second=0, microsecond=0)].add(r["trip_id"])
    recent = {t for (_, h), ids in trips.items() if first - dt.timedelta(days=28) <= h < first for t in ids}
    naive = sum((len(trips[r["user_country"], r["hour"] - dt.timedelta(days=7)]) - r["actual_trips"]) ** 2 for r in rows)
    assert len(recent) > 1000 and sum((r["forecast_trips"] - r["actual_trips"]) ** 2 for r in rows) < naive


def test_default_settings_give_the_fact_and_rates_may_be_a_table(spark, data_root):
    wh = catalog.built_warehouse(spark, os.path.join(data_root, "sf0.001"))
    tables = wh.table("staging_trips"), *wh.tables(("dim_users", "dim_drivers", "dim_cars")).values()
    rates = spark.createDataFrame(list(config.COUNTRY_EUR_RATE.items()), "user_country string, rate string")
    fact = Counter(normalize(tuple(r)) for r in wh.table("fact_trips").collect())
    for settings in (core.FactSettings(), core.FactSettings(rates=rates)):
        restated = core.fact_trips_restated(*tables, settings).drop("updated_at_utc")
        assert Counter(normalize(tuple(r)) for r in restated.collect()) == fact


def test_versions_hold_from_their_own_update_onward(spark):
    rows = [("a", 5, 3), ("a", 9, 2), ("b", 4, 6), ("c", 4, None)]
    dims = spark.createDataFrame(rows, "k string, updated_at int, created_at int")
    got = sorted(tuple(r) for r in forward_intervals(dims, "k").select("k", "updated_at", "valid_from", "valid_to").collect())
    assert got == [("a", 5, 3, 9), ("a", 9, 9, None), ("b", 4, 4, None), ("c", 4, 4, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_fact_equals_a_plain_lookup(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    versions = {}
    for name, table, key, value in (("user_id", "dim_users", "user_id", "locale_country"), ("driver_id", "dim_drivers", "driver_id", "state"),
                                    ("car_id", "dim_cars", "car_id", "icon")):
        of = versions[name] = defaultdict(list)
        for r in getattr(catalog, table)(spark, path).collect():
            of[r[key]].append((r["updated_at"], r["created_at"], r[value]))

    def at(name, key, when):
        found = sorted(versions[name].get(key, []), key=lambda v: v[0]) if when else []
        if found and found[0][1]:
            found[0] = (min(found[0][:2]), None, found[0][2])
        return next((v[2] for v in reversed(found) if v[0] <= when), None)

    def local(when, country):
        zone = ZoneInfo(config.COUNTRY_TIME_ZONE.get(country, "UTC"))
        return when and when.replace(tzinfo=dt.timezone.utc).astimezone(zone).replace(tzinfo=None)

    staged = {(r["trip_id"], r["updated_at"]): r for r in catalog.staging_trips(spark, path).collect()}
    restated = catalog.fact_trips_restated(spark, path).collect()
    assert len(restated) == len(staged)
    for r in restated:
        s = staged[r["trip_id"], r["updated_at_utc"]]
        country = at("user_id", s["user_id"], s["start_at"])
        assert (r["user_country"], r["driver_state"], r["car_type"]) == (
            country, at("driver_id", s["driver_id"], s["start_at"]), at("car_id", s["car_id"], s["start_at"]))
        assert [r[c] for c in ("created_at", "updated_at", "start_at")] == [local(s[c], country) for c in ("created_at", "updated_at", "start_at")]
        assert float(r["exchange_rate"]) == float(config.RESTATED_EUR_RATE.get(country, 1))
