"""How many riders come back in the weeks after their first ride, and what they have spent by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rider_retention(fact: DataFrame) -> DataFrame:
    """One row per country and week of first ride, and week in which riders of that cohort rode again.

    A ride is a closed, priced trip of a known rider. Weeks start on Monday in local time. Riders stay in the
    cohort of their first ride, wherever they ride later; of several first rides at one time, the one with
    the smallest country counts. Rides are summed up by rider and week before riders are looked at as a whole.
    """
    rides = fact.where("reason IS NOT NULL AND price IS NOT NULL AND user_id IS NOT NULL AND start_at IS NOT NULL")
    country = F.col("user_country")
    weekly = rides.groupBy("user_id", F.to_date(F.date_trunc("week", "start_at")).alias("week")).agg(
        F.sum("price_eur").alias("spent"),
        F.min(F.struct("start_at", country.isNull().alias("unknown"), country.alias("country"))).alias("first"))
    cohorts = weekly.groupBy(F.col("user_id").alias("rider")).agg(F.min("first").alias("joined")).select(
        "rider", F.col("joined.country").alias("user_country"), F.to_date(F.date_trunc("week", "joined.start_at")).alias("cohort_week"))
    active = weekly.join(cohorts, F.col("user_id") == F.col("rider")).groupBy("user_country", "cohort_week", "week").agg(
        F.count("*").alias("active_riders"), F.sum("spent").alias("spent"))
    so_far = Window.partitionBy("user_country", "cohort_week").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Every rider of a cohort rides in its first week.
    riders = F.first("active_riders").over(so_far)
    return active.select(
        "user_country", "cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        riders.alias("cohort_riders"), "active_riders", (F.col("active_riders") / riders).alias("retention"),
        (F.sum("spent").over(so_far).cast("double") / riders).alias("spent_per_rider_eur"))
