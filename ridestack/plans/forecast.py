"""Demand forecast: trips per rider country and local hour of the coming week.

An hour's forecast mixes two means of the last four weeks: that of the same hour of the week, which
follows the weekly rhythm but rests on few values, and that of the same hour of the day, which rests on many.
The mix is fitted on the last week before the forecast, predicted from the weeks before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = dt.timedelta(days=7)
WEEKS = 4
WEEKLY_SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)


def hourly_trips(fact: DataFrame) -> DataFrame:
    """(user_country, hour, trips): distinct trips that start in each local hour."""
    known = fact.where("user_country IS NOT NULL AND start_at IS NOT NULL")
    return known.groupBy("user_country", F.date_trunc("hour", "start_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count_distinct("trip_id").alias("trips"))


def _hours(spark, first: dt.date, days: int) -> DataFrame:
    """Every hour of some days."""
    return spark.range(24 * days).select(
        (F.lit(first).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour"))


def seasonal_means(hourly: DataFrame, first_day: dt.date) -> DataFrame:
    """(user_country, hour, weekly, daily): both means for each hour of the week from ``first_day``.

    They come from the four weeks before; hours without trips count as zero, from the first day with any trip.
    """
    spark = hourly.sparkSession
    start = first_day - WEEKS * WEEK
    past = hourly.where((F.col("hour") < F.lit(first_day)) & (F.col("hour") >= F.lit(start)))
    begun = past.agg(F.min(F.to_date("hour"))).first()[0] or start
    days = _hours(spark, begun, (first_day - begun).days)
    place = (F.weekday("hour") * 24 + F.hour("hour")).alias("place")
    sizes = days.groupBy(place).agg(F.count("*").alias("n"))
    sums = past.groupBy("user_country", place).agg(F.sum("trips").alias("trips"))
    total = sums.groupBy("user_country", (F.col("place") % 24).alias("of_day")).agg(F.sum("trips").alias("day_trips"))
    countries = hourly.where(F.col("hour") < F.lit(first_day)).select("user_country").distinct()
    # 168 hours and one short table of sizes: neither grows with the trips.
    week = _hours(spark, first_day, 7).select("hour", place).join(sizes, "place", "left")
    grid = countries.withColumn("slots", F.sequence(F.lit(0), F.lit(167))).select("user_country", F.explode("slots").alias("slot")).join(
        F.broadcast(week.withColumnRenamed("place", "slot")), "slot")
    return (
        grid.join(sums.withColumnRenamed("place", "slot"), ["user_country", "slot"], "left")
        .withColumn("of_day", F.col("slot") % 24).join(total, ["user_country", "of_day"], "left")
        .select("user_country", "hour", F.coalesce(F.col("trips") / F.col("n"), F.lit(0.0)).alias("weekly"),
                F.coalesce(F.col("day_trips") / (first_day - begun).days, F.lit(0.0)).alias("daily"))
    )


def _mixed(share: float):
    return share * F.col("weekly") + (1 - share) * F.col("daily")


def fit_weekly_share(hourly: DataFrame, first_day: dt.date) -> float:
    """The share of the weekly mean with the least squared error in the week before ``first_day``."""
    last_week = hourly.where((F.col("hour") >= F.lit(first_day - WEEK)) & (F.col("hour") < F.lit(first_day)))
    held_out = seasonal_means(hourly, first_day - WEEK).join(last_week, ["user_country", "hour"], "left").fillna(0, ["trips"])
    errors = held_out.agg(*(F.sum(F.pow(_mixed(s) - F.col("trips"), F.lit(2))).alias(str(n)) for n, s in enumerate(WEEKLY_SHARES))).first()
    return min(zip((e if e is not None else 0.0 for e in errors), WEEKLY_SHARES, strict=True))[1]


def demand_forecast(fact: DataFrame, first_day: dt.date) -> DataFrame:
    """(user_country, hour, actual_trips, forecast_trips) for the week from ``first_day``.

    There is a row for each hour and each country with an earlier trip. Only trips that start before
    ``first_day`` are learned from.
    """
    hourly = hourly_trips(fact).checkpoint()
    forecast = seasonal_means(hourly, first_day).withColumn("forecast_trips", _mixed(fit_weekly_share(hourly, first_day)))
    return forecast.join(hourly, ["user_country", "hour"], "left").select(
        "user_country", "hour", F.coalesce("trips", F.lit(0)).alias("actual_trips"), "forecast_trips")
