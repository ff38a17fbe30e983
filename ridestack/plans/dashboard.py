"""Datasets behind the dashboard charts and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestack import config
from ridestack.operators.stats import box_stats, minmax_scale
from ridestack.plans.reports import closed_rows, priced_rows, revenue_measures, trips_by_cell

# Accuracy of the approximate quartiles: rank error at most n / accuracy.
APPROX_QUARTILE_ACCURACY = 10_000


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Priced trips and revenue per local day, without the subtotals of the full report."""
    dated = priced_rows(fact).filter(F.col("start_day").isNotNull())
    return dated.groupBy(F.col("start_day").alias("trip_date")).agg(*revenue_measures()).orderBy("trip_date")


def top_drivers(driver_performance: DataFrame, n: int = config.TOP_DRIVERS) -> DataFrame:
    """The n driver rows with the most priced trips (a distributed top-k)."""
    return driver_performance.orderBy(
        F.col("num_trips").desc(),
        F.col("driver_id").asc_nulls_last(),
        F.col("driver_state").asc_nulls_last(),
    ).limit(n)


def drivers_by_trip_count(driver_performance: DataFrame) -> DataFrame:
    """Histogram of driver rows by their number of priced trips."""
    return (
        driver_performance.groupBy("num_trips")
        .agg(F.count(F.lit(1)).alias("n_trips"))
        .orderBy("num_trips")
    )


def _short_waits(fact: DataFrame) -> DataFrame:
    w = F.col("waiting_time_minutes")
    return closed_rows(fact).filter(
        (w < config.RESERVATION_WAIT_MINUTES) & F.col("start_hour").isNotNull()
    )


def waiting_box_by_hour(fact: DataFrame) -> DataFrame:
    """Box statistics of waiting minutes per local start hour, closed rows waiting under an hour."""
    return box_stats(_short_waits(fact), ["start_hour"], "waiting_time_minutes").orderBy("start_hour")


def waiting_box_by_hour_approx(fact: DataFrame, accuracy: int = APPROX_QUARTILE_ACCURACY) -> DataFrame:
    """As :func:`waiting_box_by_hour` with approximate quartiles of bounded memory per hour."""
    return box_stats(_short_waits(fact), ["start_hour"], "waiting_time_minutes", accuracy).orderBy("start_hour")


def reservations_by_hour(fact: DataFrame) -> DataFrame:
    """Closed rows waiting over an hour, per local start hour."""
    return (
        closed_rows(fact)
        .filter(F.col("waiting_time_minutes") > config.RESERVATION_WAIT_MINUTES)
        .groupBy("start_hour")
        .agg(F.count(F.lit(1)).alias("n_reservations"))
        .orderBy(F.col("start_hour").asc_nulls_last())
    )


def price_box_by_country(fact: DataFrame) -> DataFrame:
    """Box statistics of local and euro prices per rider country, closed rows with a positive
    local price. The two measures are unpivoted into one value column first."""
    rows = closed_rows(fact).filter((F.col("price") > 0) & F.col("user_country").isNotNull())
    long = rows.select(
        "user_country",
        F.explode(
            F.array(
                F.struct(F.lit("price").alias("measure"), F.col("price").cast(T.DoubleType()).alias("v")),
                F.struct(F.lit("price_eur").alias("measure"), F.col("price_eur").cast(T.DoubleType()).alias("v")),
            )
        ).alias("_m"),
    ).select("user_country", "_m.measure", "_m.v")
    return box_stats(long, ["user_country", "measure"], "v").orderBy("user_country", "measure")


def hour_intensity(trips_by_hour: DataFrame) -> DataFrame:
    return minmax_scale(trips_by_hour.select("start_hour", "num_trips"), "num_trips").orderBy(
        F.col("start_hour").asc_nulls_last()
    )


def weekday_intensity(trips_by_weekday: DataFrame) -> DataFrame:
    return minmax_scale(trips_by_weekday.select("weekday_number", "num_trips"), "num_trips").orderBy(
        F.col("weekday_number").asc_nulls_last()
    )


def route_map_lines(top_routes: DataFrame) -> DataFrame:
    """Top routes with a line weight of twice their count and a min-max scaled intensity."""
    lines = top_routes.select(
        "user_country",
        "start_lat",
        "start_lon",
        "end_lat",
        "end_lon",
        "num_trips",
        "route_rank",
        (F.col("num_trips") * 2).alias("weight"),
    )
    return minmax_scale(lines, "num_trips").orderBy(F.col("user_country").asc_nulls_last(), "route_rank")


def map_center(top_routes: DataFrame, hotspots_start: DataFrame) -> DataFrame:
    """Unweighted mean position of the route origins and of the origin hotspot cells."""
    routes = top_routes.agg(
        F.lit("routes").alias("kind"),
        F.avg("start_lat").alias("center_lat"),
        F.avg("start_lon").alias("center_lon"),
    )
    spots = hotspots_start.agg(
        F.lit("hotspots").alias("kind"),
        F.avg("lat").alias("center_lat"),
        F.avg("lon").alias("center_lon"),
    )
    return routes.unionByName(spots)


def heatmap_points(fact: DataFrame) -> DataFrame:
    """Origin and destination cells in one weighted set; cells without coordinates dropped."""
    cols = ["user_country", "lat", "lon", "num_trips"]
    starts, ends = (trips_by_cell(fact, end).select(F.lit(end).alias("kind"), *cols) for end in ("start", "end"))
    both = starts.unionByName(ends)
    return both.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
