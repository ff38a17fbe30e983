"""The nineteen analytics reports over the trip fact.

Every report is a lazy DataFrame; grouped measures use Spark's two-phase aggregation, so only
partial aggregates cross the network. Shared conventions:

* closed rows carry a reason; priced rows also carry a price;
* ``num_trips``-style counts are distinct trip ids, while sums and averages run over rows, so a
  trip with two priced rows counts once in the former and twice in the latter;
* sums, averages and ratios are computed exactly in decimal and rounded half away from zero to
  two places; an average over no values is NULL;
* NULL group keys form their own group; sort orders state where NULLs go.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestack import config
from ridestack.functions import avg_round2, exact_decimal, ratio_round2, round2
from ridestack.operators.stats import exact_quantiles

# ---------------------------------------------------------------------------- row sets


def closed_rows(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("reason").isNotNull())


def priced_rows(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("reason").isNotNull() & F.col("price").isNotNull())


def _trips() -> F.Column:
    return F.countDistinct("trip_id")


def trips_where(rows: DataFrame, conditions: dict[str, F.Column], *group: str) -> DataFrame:
    """Per group and condition, the number of trips with a row that meets it.

    Counted trip by trip, so rows that lie together by trip stay where they are.
    """
    per_trip = rows.groupBy(*group, "trip_id").agg(*(F.bool_or(c).alias(name) for name, c in conditions.items()))
    return per_trip.groupBy(*group).agg(*(F.count_if(F.col("trip_id").isNotNull() & F.col(name)).alias(name) for name in conditions))


def _revenue_per_minute(price_eur: F.Column, minutes: F.Column) -> F.Column:
    return ratio_round2(F.sum(price_eur), F.sum(exact_decimal(minutes)))


_EFF = "effective_trip_duration_minutes"
_WAIT = "waiting_time_minutes"

# ---------------------------------------------------------------------------- reports


def business_overview(fact: DataFrame) -> DataFrame:
    """One row over closed rows: trips, priced trips, revenue, averages, revenue per minute and
    the number of countries. Money uses priced rows; minutes use every closed row."""
    priced = F.col("price").isNotNull()
    eur = F.when(priced, F.col("price_eur"))
    closed = closed_rows(fact)
    trips = trips_where(closed, {"total_trips": F.lit(True), "valid_trips": priced})
    return closed.agg(
        round2(F.sum(eur)).alias("total_revenue_eur"),
        avg_round2(eur).alias("avg_trip_price_eur"),
        avg_round2(_EFF).alias("avg_effective_trip_duration_min"),
        avg_round2(_WAIT).alias("avg_waiting_time_min"),
        _revenue_per_minute(eur, F.col(_EFF)).alias("revenue_per_minute_eur"),
        F.countDistinct("user_country").alias("num_countries"),
    ).select(*(trips.select(c).scalar().alias(c) for c in trips.columns), "*")


def revenue_by_country(fact: DataFrame) -> DataFrame:
    return (
        priced_rows(fact)
        .groupBy("user_country")
        .agg(
            _trips().alias("num_trips"),
            round2(F.sum("price_eur")).alias("total_revenue_eur"),
            avg_round2("price_eur").alias("avg_trip_price_eur"),
            avg_round2(_EFF).alias("avg_effective_trip_duration_min"),
            _revenue_per_minute(F.col("price_eur"), F.col(_EFF)).alias("revenue_per_minute_eur"),
        )
        .orderBy(F.col("total_revenue_eur").desc_nulls_first(), F.col("user_country").asc_nulls_last())
    )


def revenue_measures() -> list[F.Column]:
    """Priced trips, their revenue and average price."""
    return [
        _trips().alias("num_trips"),
        round2(F.sum("price_eur")).alias("total_revenue_eur"),
        avg_round2("price_eur").alias("avg_trip_price_eur"),
    ]


def revenue_over_time(fact: DataFrame) -> DataFrame:
    """Priced trips and revenue per local day, month and year, with subtotals and a grand total.

    Each level is a group of its own: a rollup would shuffle every row once per level. The grand total is a
    global aggregate, which always yields one row, so an empty fact still reports a 'total' row with 0 trips.
    """
    priced = priced_rows(fact).select(
        F.trunc("start_day", "year").alias("trip_year"),
        F.trunc("start_day", "month").alias("trip_month"),
        F.col("start_day").alias("trip_date"),
        "trip_id",
        "price_eur",
    )
    periods = ["trip_year", "trip_month", "trip_date"]
    no_period = {c: F.lit(None).cast(T.DateType()) for c in periods}
    levels = [
        priced.groupBy(*periods[:n]).agg(*revenue_measures()).withColumns({c: no_period[c] for c in periods[n:]})
        for n in range(len(periods) + 1)
    ]
    rows = reduce(DataFrame.unionByName, levels).select(*periods, "num_trips", "total_revenue_eur", "avg_trip_price_eur")
    level = (
        F.when(F.col("trip_date").isNotNull(), F.lit("daily"))
        .when(F.col("trip_month").isNotNull(), F.lit("monthly"))
        .when(F.col("trip_year").isNotNull(), F.lit("yearly"))
        .otherwise(F.lit("total"))
    )
    return (
        rows.withColumn("aggregation_level", level)
        .orderBy(
            F.col("trip_year").asc_nulls_last(),
            F.col("trip_month").asc_nulls_last(),
            F.col("trip_date").asc_nulls_last(),
        )
    )


def driver_performance(fact: DataFrame) -> DataFrame:
    """Per driver and the driver state valid at the local start time (the fact's
    ``driver_state``); the placeholder id is an ordinary driver."""
    return (
        priced_rows(fact)
        .groupBy("driver_id", "driver_state")
        .agg(
            _trips().alias("num_trips"),
            round2(F.sum("price_eur")).alias("total_revenue_eur"),
            avg_round2("price_eur").alias("avg_trip_price_eur"),
            avg_round2(_EFF).alias("avg_effective_trip_duration_min"),
            _revenue_per_minute(F.col("price_eur"), F.col(_EFF)).alias("revenue_per_minute_eur"),
        )
        .orderBy(
            F.col("total_revenue_eur").desc_nulls_first(),
            F.col("driver_id").asc_nulls_last(),
            F.col("driver_state").asc_nulls_last(),
        )
    )


def driver_changes_summary(fact: DataFrame) -> DataFrame:
    """Average, minimum and maximum number of distinct drivers per trip, over all fact rows."""
    per_trip = fact.groupBy("trip_id").agg(F.countDistinct("driver_id").alias("n"))
    return per_trip.agg(
        avg_round2("n").alias("avg_driver_changes"),
        F.min("n").alias("min_driver_changes"),
        F.max("n").alias("max_driver_changes"),
    )


def car_type_performance(fact: DataFrame) -> DataFrame:
    return (
        priced_rows(fact)
        .groupBy("car_type")
        .agg(
            _trips().alias("num_trips"),
            round2(F.sum("price_eur")).alias("total_revenue_eur"),
            avg_round2("price_eur").alias("avg_price_eur"),
            avg_round2(_EFF).alias("avg_effective_trip_duration_min"),
        )
        .orderBy(F.col("total_revenue_eur").desc_nulls_first(), F.col("car_type").asc_nulls_last())
    )


def user_behavior(fact: DataFrame) -> DataFrame:
    return (
        priced_rows(fact)
        .groupBy("user_id", "user_country")
        .agg(
            _trips().alias("total_trips"),
            round2(F.sum("price_eur")).alias("total_spent_eur"),
            avg_round2("price_eur").alias("avg_spent_per_trip_eur"),
            F.min("created_at").alias("first_trip_date"),
            F.max("updated_at").alias("last_trip_date"),
        )
        .orderBy(
            F.col("total_spent_eur").desc_nulls_first(),
            F.col("user_id").asc_nulls_last(),
            F.col("user_country").asc_nulls_last(),
        )
    )


def user_distribution(dim_users: DataFrame, fact: DataFrame) -> DataFrame:
    """Riders per locale country with average trips and spend per rider.

    Every user version joins all of that user's priced rows regardless of validity, so spend
    is multiplied by the number of the user's versions in that country. Both sides are reduced
    to one row per user (and country) before the join, which keeps the join user-sized.
    """
    spend = priced_rows(fact).groupBy("user_id").agg(
        F.countDistinct("trip_id").alias("_trips"),
        F.sum("price_eur").alias("_spend"),
    )
    versions = dim_users.groupBy("user_id", "locale_country").agg(F.count(F.lit(1)).alias("_versions"))
    per_user = versions.join(spend, "user_id", "left").select(
        "user_id",
        "locale_country",
        F.coalesce(F.col("_trips"), F.lit(0)).alias("total_trips"),
        (F.col("_spend") * F.col("_versions")).alias("total_spent"),
    )
    return (
        per_user.groupBy("locale_country")
        .agg(
            F.countDistinct("user_id").alias("num_users"),
            avg_round2("total_trips").alias("avg_trips_per_user"),
            avg_round2("total_spent").alias("avg_spent_per_user_eur"),
        )
        .orderBy(F.col("num_users").desc_nulls_first(), F.col("locale_country").asc_nulls_last())
    )


def trips_by_hour(fact: DataFrame) -> DataFrame:
    return (
        priced_rows(fact)
        .groupBy("start_hour")
        .agg(
            _trips().alias("num_trips"),
            avg_round2("price_eur").alias("avg_price_eur"),
            avg_round2(_EFF).alias("avg_effective_trip_duration_min"),
            avg_round2(_WAIT).alias("avg_waiting_time_min"),
        )
        .orderBy(F.col("start_hour").asc_nulls_last())
    )


def trips_by_weekday(fact: DataFrame) -> DataFrame:
    return (
        priced_rows(fact)
        .groupBy(
            F.date_format("start_at", "EEEE").alias("weekday"),
            F.col("week_day").alias("weekday_number"),
        )
        .agg(
            _trips().alias("num_trips"),
            avg_round2("price_eur").alias("avg_price_eur"),
            avg_round2(_EFF).alias("avg_effective_trip_duration_min"),
            avg_round2(_WAIT).alias("avg_waiting_time_min"),
        )
        .orderBy(F.col("weekday_number").asc_nulls_last())
    )


def top_routes_by_country(fact: DataFrame, k: int = config.TOP_ROUTES_PER_COUNTRY) -> DataFrame:
    """The k most frequent routes per rider country on a two-decimal grid.

    Ties are broken by the coordinates, so the result is deterministic. The rank filter is
    planned as a window group limit, which keeps only the top k per country inside each
    partition before the shuffle.
    """
    coords = ["start_lat", "start_lon", "end_lat", "end_lon"]
    routes = (
        priced_rows(fact)
        .groupBy("user_country", *[F.round(c, 2).alias(c) for c in coords])
        .agg(
            F.count(F.lit(1)).alias("num_trips"),
            avg_round2(_EFF).alias("avg_effective_trip_duration_min"),
            avg_round2(_WAIT).alias("avg_waiting_time_min"),
        )
    )
    w = Window.partitionBy("user_country").orderBy(
        F.col("num_trips").desc(), *[F.col(c).asc_nulls_last() for c in coords]
    )
    return (
        routes.withColumn("route_rank", F.row_number().over(w))
        .filter(F.col("route_rank") <= k)
        .orderBy(F.col("user_country").asc_nulls_last(), F.col("num_trips").desc(), F.col("route_rank"))
    )


def trips_by_cell(fact: DataFrame, end: str) -> DataFrame:
    """Priced trips per country and cell of the `start` or `end` of the trip, in no order."""
    return (
        priced_rows(fact)
        .groupBy("user_country", F.round(f"{end}_lat", 3).alias("lat"), F.round(f"{end}_lon", 3).alias("lon"))
        .agg(F.count(F.lit(1)).alias("num_trips"))
    )


def _busiest_first(cells: DataFrame) -> DataFrame:
    return cells.orderBy(
        F.col("num_trips").desc(),
        F.col("user_country").asc_nulls_last(),
        F.col("lat").asc_nulls_last(),
        F.col("lon").asc_nulls_last(),
    )


def hotspots_start(fact: DataFrame) -> DataFrame:
    return _busiest_first(trips_by_cell(fact, "start"))


def hotspots_end(fact: DataFrame) -> DataFrame:
    return _busiest_first(trips_by_cell(fact, "end"))


def _median_eur(rows: DataFrame, group: str, eur: F.Column) -> DataFrame:
    """Exact continuous median of two-place euro amounts per group, as ``median_price_eur``.

    The quantile runs on integer cents, whose midpoints are exact in binary, with the
    distributed :func:`exact_quantiles`; the result is rounded in decimal.
    """
    cents = rows.select(F.col(group), (eur * F.lit(100)).cast(T.LongType()).alias("_cents"))
    mid = exact_quantiles(cents, [group], "_cents", [0.5], ["_mid"])
    return mid.select(
        F.col(group).alias("_m_group"),
        round2(F.col("_mid").cast(T.DecimalType(38, 1)) / F.lit(100)).alias("median_price_eur"),
    )


def price_distribution(fact: DataFrame) -> DataFrame:
    priced = F.col("price").isNotNull()
    positive_rows = priced & (F.col("price_eur") > 0)
    positive = F.when(positive_rows, F.col("price_eur"))
    closed = closed_rows(fact)
    trips = trips_where(closed, {
        "total_trips": F.lit(True),
        "trips_with_price": priced,
        "trips_with_price_zero": priced & (F.col("price_eur") == 0),
        "trips_with_price_positive": positive_rows,
    }, "user_country")
    measures = closed.groupBy(F.col("user_country").alias("_country")).agg(
        avg_round2(positive).alias("avg_price_eur"),
        round2(F.min(positive)).alias("min_price_eur"),
        round2(F.max(positive)).alias("max_price_eur"),
        round2(F.stddev_samp(positive)).alias("stddev_price_eur"),
    )
    median = _median_eur(closed.filter(positive_rows), "user_country", F.col("price_eur"))
    return (
        trips.join(measures, F.col("user_country").eqNullSafe(F.col("_country")))
        .join(median, F.col("user_country").eqNullSafe(F.col("_m_group")), "left")
        .select(
            "user_country",
            "total_trips",
            "trips_with_price",
            "trips_with_price_zero",
            "trips_with_price_positive",
            "avg_price_eur",
            "min_price_eur",
            "max_price_eur",
            "median_price_eur",
            "stddev_price_eur",
        )
        .orderBy(F.col("total_trips").desc_nulls_first(), F.col("user_country").asc_nulls_last())
    )


def trip_completion_stats(fact: DataFrame) -> DataFrame:
    """Per closing reason: trips, average euro price (NULL when any row of the group lacks a
    price) and the share of closed rows. The total is a scalar subquery over the grouped
    result, computed once and inlined into every group's row."""
    grouped = closed_rows(fact).groupBy("reason").agg(
        _trips().alias("num_trips"),
        F.when(F.count_if(F.col("price_eur").isNull()) == 0, avg_round2("price_eur")).alias("avg_price_eur"),
        F.count(F.lit(1)).alias("_rows"),
    )
    total = grouped.agg(F.sum("_rows")).scalar()
    share = F.col("_rows").cast(T.DecimalType(20, 0)) * F.lit(100) / total.cast(T.DecimalType(20, 0))
    return (
        grouped.select("reason", "num_trips", "avg_price_eur", round2(share).alias("pct_total"))
        .orderBy(F.col("num_trips").desc_nulls_first(), F.col("reason").asc_nulls_last())
    )


def duration_bucket(minutes: F.Column) -> F.Column:
    buckets = config.DURATION_BUCKETS
    expr = F.when(minutes < buckets[0][1], F.lit(buckets[0][0]))
    for label, upper in buckets[1:]:
        expr = expr.when(minutes < upper, F.lit(label))
    return expr.otherwise(F.lit(config.DURATION_BUCKET_REST))


def effective_duration_distribution(fact: DataFrame) -> DataFrame:
    return (
        priced_rows(fact)
        .groupBy(duration_bucket(F.col(_EFF)).alias("duration_bucket"))
        .agg(_trips().alias("num_trips"), avg_round2("price_eur").alias("avg_price_eur"))
        .orderBy(F.col("num_trips").desc_nulls_first(), F.col("duration_bucket"))
    )


def country_summary(fact: DataFrame, dim_users: DataFrame, dim_drivers: DataFrame) -> DataFrame:
    """Per rider country with priced rows: riders of that locale country, drivers whose state
    equals it exactly, and trip measures. All three sides are aggregated before the joins."""
    trips = priced_rows(fact).groupBy(F.col("user_country").alias("country")).agg(
        _trips().alias("num_trips"),
        round2(F.sum("price_eur")).alias("total_revenue_eur"),
        avg_round2("price_eur").alias("avg_trip_price_eur"),
        avg_round2(_EFF).alias("avg_effective_trip_duration_min"),
        avg_round2(_WAIT).alias("avg_waiting_time_min"),
    )
    users = dim_users.groupBy(F.col("locale_country").alias("_u_country")).agg(
        F.countDistinct("user_id").alias("_num_users")
    )
    drivers = dim_drivers.groupBy(F.col("state").alias("_d_state")).agg(
        F.countDistinct("driver_id").alias("_num_drivers")
    )
    joined = trips.join(users, trips["country"] == users["_u_country"], "left").join(
        drivers, trips["country"] == drivers["_d_state"], "left"
    )
    return joined.select(
        "country",
        F.coalesce(F.col("_num_users"), F.lit(0).cast(T.LongType())).alias("num_users"),
        F.coalesce(F.col("_num_drivers"), F.lit(0).cast(T.LongType())).alias("num_drivers"),
        "num_trips",
        "total_revenue_eur",
        "avg_trip_price_eur",
        "avg_effective_trip_duration_min",
        "avg_waiting_time_min",
    )


def tenure_distribution(
    dim_users: DataFrame,
    dim_drivers: DataFrame,
    dim_cars: DataFrame,
    as_of: dt.date | dt.datetime,
) -> DataFrame:
    """Versions of each entity by whole years from creation to ``as_of`` (taken at midnight);
    a year counts once its anniversary, time of day included, is reached."""
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_of, dt.time())
    # From text, so that neither the Python nor the session time zone can shift it.
    at = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())
    versions = (
        dim_users.select(F.lit("user").alias("entity_type"), "created_at")
        .unionByName(dim_drivers.select(F.lit("driver").alias("entity_type"), "created_at"))
        .unionByName(dim_cars.select(F.lit("car").alias("entity_type"), "created_at"))
    )
    years = F.timestamp_diff("YEAR", F.col("created_at"), at).cast(T.IntegerType())
    return (
        versions.groupBy("entity_type", years.alias("years_registered"))
        .agg(F.count(F.lit(1)).alias("num_entities"))
        .orderBy("entity_type", F.col("years_registered").asc_nulls_last())
    )


def trips_with_reason(fact: DataFrame) -> DataFrame:
    return closed_rows(fact)


def country_report(fact: DataFrame) -> DataFrame:
    """Per rider country: trips, revenue, spend per rider and real drivers per trip.

    The first three count rows with a reason and a price; a row counts once, however many versions its
    rider has. Drivers per trip are averaged over all trips; a trip without a real driver counts 0.
    """
    priced = F.col("reason").isNotNull() & F.col("price").isNotNull()
    paid = F.when(priced, F.col("price_eur"))
    money = fact.groupBy("user_country").agg(
        F.count_distinct(F.when(priced, F.col("trip_id"))).alias("num_trips"),
        F.sum(paid).alias("_revenue"),
        F.count_distinct(F.when(priced, F.col("user_id"))).alias("num_riders"),
        F.sum(F.when(F.col("user_id").isNotNull(), paid)).alias("_spent"),
    )
    real = F.when(F.col("driver_id") != config.PLACEHOLDER_ID, F.col("driver_id"))
    drivers = (
        fact.groupBy(F.col("user_country").alias("_country"), "trip_id").agg(F.count_distinct(real).alias("_drivers"))
        .groupBy("_country").agg(F.sum("_drivers").alias("_drivers"), F.count("*").alias("_trips"))
    )
    return money.join(drivers, F.col("user_country").eqNullSafe(F.col("_country"))).select(
        "user_country",
        "num_trips",
        round2("_revenue").alias("total_revenue_eur"),
        "num_riders",
        ratio_round2(F.col("_spent"), F.col("num_riders")).cast("double").alias("avg_spent_per_rider_eur"),
        ratio_round2(F.col("_drivers"), F.col("_trips")).cast("double").alias("avg_drivers_per_trip"),
    )
