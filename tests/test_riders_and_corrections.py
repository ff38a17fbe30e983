"""Ignored corrections and rider retention against plain computations."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ridestack import catalog
from ridestack.plans.corrections import discarded_corrections
from ridestack.plans.retention import rider_retention
from tests import builders
from tests.builders import ts


def test_only_later_records_with_other_values_are_listed(spark):
    at = ts("2021-09-01T10:00")
    parsed = {
        "trips": builders.trip_log(spark, [
            {"id": "t", "updated_at": at, "reason": "", "price": float("nan")},
            {"id": "t", "updated_at": at, "reason": ""},
            {"id": "t", "updated_at": at, "reason": "stop", "price": 5.0},
            {"id": "t", "reason": "no time"}, {"id": "t", "reason": "no time either"}]),
        "users": builders.table(spark, builders.RIDERS, [{"id": "u", "updated_at": at, "locale": "es-MX"}]),
        "drivers": builders.table(spark, builders.DRIVERS, []),
        "cars": builders.table(spark, builders.CARS, []),
    }
    when = '"updated_at": "2021-09-01 10:00:00 UTC"'
    lines = spark.createDataFrame([
        ("b_users.json", 1, '{"id": "u", %s, "locale": "es-MX"}' % when),
        ("b_users.json", 2, '{"id": "u", %s, "locale": "es-AR", "name": "x"}' % when),
        ("b_cars.json", 7, '{"_id": "c", %s, "icon": "van"}' % when),
        ("a_cars.json", 9, '{"_id": "c", %s, "icon": "moto"}' % when),
    ], "file string, line_number long, text string")
    names = {"trips": "trip_log", "users": "riders", "drivers": "drivers", "cars": "cars"}
    got = sorted(tuple(r) for r in discarded_corrections(parsed, names, lines).collect())
    assert got == [("cars", "b_cars.json", 7, "c", at, ["icon"]), ("trips", "trip_log", 3, "t", at, ["price", "reason"]),
                   ("users", "b_users.json", 2, "u", at, ["locale", "name"])]


def test_corrections_of_a_whole_batch_have_one_row_per_line(spark, sf0001):
    found = catalog.discarded_corrections(spark, sf0001)
    assert found.count() == found.select("source", "line_number").distinct().count() > 0


def test_retention_equals_a_plain_count(spark):
    rng = random.Random(3)
    begin = dt.datetime(2021, 8, 30)
    rides = [(f"r{rng.randrange(40)}", rng.choice(["ES", "MX", "", None]), begin + dt.timedelta(hours=rng.randrange(24 * 35)), "stop",
              Decimal(rng.randrange(1, 900)) / 100) for _ in range(200)]
    rides += [("r0", c, begin - dt.timedelta(days=1), "stop", Decimal(1)) for c in (None, "MX", "ES")]  # three first rides at once
    others = [(None, "ES", begin, "stop", Decimal(1)), ("x", "ES", None, "stop", Decimal(1)), ("x", "ES", begin, None, Decimal(1)),
              ("x", "ES", begin, "stop", None)]
    schema = "user_id string, user_country string, start_at timestamp_ntz, reason string, price decimal(18,2)"
    fact = spark.createDataFrame(rides + others, schema).withColumn("price_eur", F.col("price"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rider_retention(fact).collect()}

    def monday(at):
        return (at - dt.timedelta(days=at.weekday())).date()

    first = {}
    for user, country, at, *_ in rides:
        first[user] = min(first.get(user, (dt.datetime.max,)), (at, country is None, country or ""))
    cohorts = {u: (None if unknown else c, monday(at)) for u, (at, unknown, c) in first.items()}
    active, spent = defaultdict(set), defaultdict(Decimal)
    for user, _, at, _, price in rides:
        week = (monday(at) - cohorts[user][1]).days // 7
        active[*cohorts[user], week].add(user)
        spent[*cohorts[user], week] += price
    assert got.keys() == active.keys()
    for (country, start, week), values in got.items():
        size = list(cohorts.values()).count((country, start))
        total = sum(p for (c, s, w), p in spent.items() if (c, s) == (country, start) and w <= week)
        here = len(active[country, start, week])
        assert values[:2] == (size, here) and abs(values[2] - here / size) < 1e-12 and abs(values[3] - float(total) / size) < 1e-9
