"""How busy drivers are: minutes on trips, on several trips at once, and the busy share of the day's span."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestack import config
from ridestack.functions import micros_between, minutes_from_micros


def trip_intervals(raw_trips: DataFrame) -> DataFrame:
    """(driver_id, trip_id, since, until): from the first to the last event of a trip with a driver."""
    real = raw_trips.where(F.col("driver").isNotNull() & (F.col("driver") != config.PLACEHOLDER_ID))
    return real.groupBy(F.col("driver").alias("driver_id"), F.col("id").alias("trip_id")).agg(
        F.min("updated_at").alias("since"), F.max("updated_at").alias("until"))


def cut_at_midnight(intervals: DataFrame) -> DataFrame:
    """One row per interval and day, with the part of the interval in that day.

    An interval that ends at midnight doesn't reach the new day, unless it has no length.
    """
    last = F.greatest(F.to_date("since"), F.to_date(F.col("until") - F.expr("INTERVAL 1 MICROSECOND")))
    days = intervals.withColumn("day", F.explode(F.sequence(F.to_date("since"), last)))
    begin = F.col("day").cast("timestamp_ntz")
    return days.withColumns({"since": F.greatest("since", begin), "until": F.least("until", begin + F.expr("INTERVAL 1 DAY"))})


def driver_utilisation(raw_trips: DataFrame) -> DataFrame:
    """One row per driver and UTC day with a trip.

    A sweep over the day counts the trips that are open between two neighbouring starts or ends. It is
    keyed by driver and day, so an account that many drivers share is spread over its days, and equal
    times are added up before they are sorted.
    """
    parts = cut_at_midnight(trip_intervals(raw_trips))
    turns = parts.select("driver_id", "day", F.inline(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("trip")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("trip")))))
    times = turns.groupBy("driver_id", "day", "at").agg(F.sum("step").alias("step"), F.sum("trip").alias("trips"))
    ordered = Window.partitionBy("driver_id", "day").orderBy("at")
    swept = times.select(
        "driver_id", "day", "at", "trips",
        F.sum("step").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("open"),
        micros_between("at", F.lead("at").over(ordered)).alias("micros"))

    def minutes_with(least: int) -> Column:
        return minutes_from_micros(F.coalesce(F.sum(F.when(F.col("open") >= least, F.col("micros"))), F.lit(0)))

    span = minutes_from_micros(micros_between(F.min("at"), F.max("at")))
    return swept.groupBy("driver_id", "day").agg(
        F.sum("trips").alias("num_trips"), minutes_with(1).alias("busy_minutes"), minutes_with(2).alias("overlap_minutes"),
        span.alias("span_minutes"),
    ).withColumn("utilisation", F.when(F.col("span_minutes") > 0, F.col("busy_minutes") / F.col("span_minutes")))
