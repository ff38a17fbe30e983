"""Core: dimensions and the trip fact.

The fact keeps one row per staged trip event. It is built as a chain of column-adding steps,
each of which is also exposed on its own (timeline, durations, rider country, local calendar,
euro price, driver and car attributes). The per-trip measures use windows keyed by trip id,
so they cost one shuffle and no join; the three point-in-time lookups are equi-joins on the
entity id with the validity interval as a residual condition.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestack import config, schemas
from ridestack.functions import (
    blank_to_null,
    lookup,
    micros_between,
    minutes_from_micros,
    shift_hours,
)
from ridestack.operators.history import forward_intervals, grouped_point_in_time_join, point_in_time_join
from ridestack.plans import staging


@dataclass(frozen=True)
class FactSettings:
    """How the trip fact is stated.

    ``rates`` gives the euros per unit of a rider country's currency, as a mapping or as a table
    (user_country, rate) with one row per country. ``time_zones`` maps rider countries to named zones,
    with daylight saving; None means the fixed offsets. Countries in neither are at rate 1 and in UTC.
    With ``forward_validity`` a rider, driver or car version holds from its own update onward, instead
    of up to it, and drivers and cars are looked up at the UTC start, not at the local one.
    """

    rates: Mapping[str, str] | DataFrame = field(default_factory=lambda: config.COUNTRY_EUR_RATE)
    time_zones: Mapping[str, str] | None = None
    forward_validity: bool = False


DEFAULT_SETTINGS = FactSettings()

# --------------------------------------------------------------------------- dimensions


def dim_users(scd2_users: DataFrame) -> DataFrame:
    """User history with the locale split into language and country ('' without a hyphen)."""
    return scd2_users.select(
        "user_id",
        "name",
        "mobile_num",
        "email",
        "locale",
        F.split_part(F.col("locale"), F.lit("-"), F.lit(1)).alias("locale_language"),
        F.split_part(F.col("locale"), F.lit("-"), F.lit(2)).alias("locale_country"),
        "created_at",
        "updated_at",
        "valid_from",
        "valid_to",
        "is_valid",
    )


def dim_drivers(scd2_drivers: DataFrame) -> DataFrame:
    return scd2_drivers.select(
        "driver_id", "name", "state", "created_at", "updated_at", "valid_from", "valid_to", "is_valid"
    )


def dim_cars(scd2_cars: DataFrame) -> DataFrame:
    """Car history with the number of products offered (repeats counted)."""
    return scd2_cars.select(
        "car_id",
        "licensed",
        "disabled",
        "icon",
        "reg_plate",
        "product_ids",
        F.coalesce(F.array_size("product_ids"), F.lit(0)).cast(T.IntegerType()).alias("num_products"),
        "created_at",
        "updated_at",
        "valid_from",
        "valid_to",
        "is_valid",
    )


# --------------------------------------------------------------------------- per-trip measures


def trip_timeline(staged: DataFrame) -> DataFrame:
    """Per trip: its staged update times in order, first creation, last update, greatest reason."""
    return staged.groupBy("trip_id").agg(
        F.sort_array(F.collect_list("updated_at")).alias("updated_list"),
        F.min("created_at").alias("first_created_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.max(blank_to_null("reason")).alias("final_reason"),
    )


def _duration_columns(first_created, last_updated, second_last, n_events):
    """Total, effective and waiting time in exact microseconds."""
    total_us = micros_between(first_created, last_updated)
    eff_us = F.when(n_events >= 2, micros_between(second_last, last_updated)).otherwise(total_us)
    # GREATEST skips NULL, so a NULL total gives a waiting time of 0.
    wait_us = F.greatest(total_us - eff_us, F.lit(0).cast(T.LongType()))
    return total_us, eff_us, wait_us


def trip_durations(staged: DataFrame) -> DataFrame:
    """Per trip: total, effective (last minus second-last update) and waiting minutes."""
    ordered = Window.partitionBy("trip_id").orderBy("updated_at")
    per_trip = (
        staged.select("trip_id", "created_at", "updated_at", F.lag("updated_at").over(ordered).alias("_prev"))
        .groupBy("trip_id")
        .agg(
            F.min("created_at").alias("_first"),
            F.max("updated_at").alias("_last"),
            F.max_by("_prev", "updated_at").alias("_second_last"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    total_us, eff_us, wait_us = _duration_columns(
        F.col("_first"), F.col("_last"), F.col("_second_last"), F.col("_n")
    )
    return per_trip.select(
        "trip_id",
        minutes_from_micros(total_us).alias("trip_duration_minutes"),
        minutes_from_micros(eff_us).alias("effective_trip_duration_minutes"),
        minutes_from_micros(wait_us).alias("waiting_time_minutes"),
    )


def with_trip_durations(staged: DataFrame) -> DataFrame:
    """Staged rows with their trip's durations as columns ``_total_min``, ``_eff_min``, ``_wait_min``.

    Computed with windows over the trip, so the rows never leave their partition for a join.
    """
    ordered = Window.partitionBy("trip_id").orderBy("updated_at")
    whole = Window.partitionBy("trip_id")
    step = staged.withColumn("_prev", F.lag("updated_at").over(ordered))
    step = step.select(
        *staged.columns,
        F.min("created_at").over(whole).alias("_first"),
        F.max("updated_at").over(whole).alias("_last"),
        F.max_by("_prev", "updated_at").over(whole).alias("_second_last"),
        F.count(F.lit(1)).over(whole).alias("_n"),
    )
    total_us, eff_us, wait_us = _duration_columns(
        F.col("_first"), F.col("_last"), F.col("_second_last"), F.col("_n")
    )
    return step.select(
        *staged.columns,
        minutes_from_micros(total_us).alias("_total_min"),
        minutes_from_micros(eff_us).alias("_eff_min"),
        minutes_from_micros(wait_us).alias("_wait_min"),
    )


# --------------------------------------------------------------------------- lookups and localisation


def with_user_country(staged: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Rider's country from the user version valid at the UTC start time."""
    return point_in_time_join(
        staged, dim_users, "user_id", "user_id", "start_at", {"locale_country": "user_country"}
    )


def event_gaps_by_country(raw_trips: DataFrame, dim_users: DataFrame) -> DataFrame:
    """(user_country, id, updated_at, v): seconds between a trip's events, where the rider's country is known."""
    gaps = grouped_point_in_time_join(
        staging.event_gaps(raw_trips), dim_users, "id", "user_id", "user_id", "start_at", {"locale_country": "user_country"})
    return gaps.where("user_country IS NOT NULL").select("user_country", "id", "updated_at", "v")


def utc_offset_hours(country) -> F.Column:
    return lookup(country, config.COUNTRY_UTC_OFFSET_HOURS, config.DEFAULT_UTC_OFFSET_HOURS, T.IntegerType())


def with_eur_rate(df: DataFrame, rates: Mapping[str, str] | DataFrame) -> DataFrame:
    """Add ``exchange_rate`` of the rider's country."""
    if not isinstance(rates, DataFrame):
        return df.withColumn("exchange_rate", lookup("user_country", rates, config.DEFAULT_EUR_RATE, schemas.RATE_TYPE))
    table = rates.select(F.col("user_country").alias("_rate_country"), F.col("rate").alias("_rate"))
    rate = F.coalesce(F.col("_rate"), F.lit(config.DEFAULT_EUR_RATE)).cast(schemas.RATE_TYPE)
    return df.join(table, F.col("user_country") == F.col("_rate_country"), "left").select(*df.columns, rate.alias("exchange_rate"))


def local_time(time: str, time_zones: Mapping[str, str] | None) -> Column:
    """A UTC time on the clocks of the rider's country."""
    if time_zones is None:
        return shift_hours(time, utc_offset_hours(F.col("user_country")))
    zone = lookup("user_country", time_zones, "UTC", T.StringType())
    return F.convert_timezone(F.lit("UTC"), zone, F.col(time))


def with_local_calendar(df: DataFrame, time_zones: Mapping[str, str] | None = None) -> DataFrame:
    """Local times in the rider's country, and calendar parts of the local start."""
    return df.select(
        "*", *(local_time(c, time_zones).alias(f"{c}_local") for c in ("created_at", "updated_at", "start_at"))
    ).select(
        "*",
        (F.weekday("start_at_local") + 1).cast(T.IntegerType()).alias("week_day"),
        F.to_date("start_at_local").alias("start_day"),
        F.dayofmonth("start_at_local").alias("start_date"),
        F.month("start_at_local").alias("start_month"),
        F.year("start_at_local").alias("start_year"),
        F.hour("start_at_local").alias("start_hour"),
    )


def with_price_eur(df: DataFrame, rates: Mapping[str, str] | DataFrame = config.COUNTRY_EUR_RATE) -> DataFrame:
    """Closing reason (trimmed, '' as NULL), the price kept with it, the rate and the euro price.

    The euro price is rounded half away from zero per row from the exact decimal product.
    """
    reason = blank_to_null("reason")
    price = F.when(reason.isNotNull(), F.col("price"))
    return with_eur_rate(df, rates).select(
        "*",
        reason.alias("reason_clean"),
        price.alias("price_kept"),
        F.round(price * F.col("exchange_rate") / F.lit(100), 2).cast(schemas.EUR_TYPE).alias("price_eur"),
    )


def with_driver_car(df: DataFrame, dim_drivers: DataFrame, dim_cars: DataFrame, at: str | Column = "start_at_local") -> DataFrame:
    """Driver state and car type from the versions valid at ``at`` (the local start by default,
    compared as is with the UTC validity intervals)."""
    step = point_in_time_join(df, dim_drivers, "driver_id", "driver_id", at, {"state": "driver_state"})
    return point_in_time_join(step, dim_cars, "car_id", "car_id", at, {"icon": "car_type"})


def trip_user_country(staged: DataFrame, dim_users: DataFrame) -> DataFrame:
    return with_user_country(staged, dim_users).select("trip_id", "updated_at", "user_id", "user_country")


def trip_local_calendar(staged: DataFrame, dim_users: DataFrame) -> DataFrame:
    return with_local_calendar(with_user_country(staged, dim_users)).select(
        "trip_id",
        "updated_at",
        "created_at_local",
        "updated_at_local",
        "start_at_local",
        "week_day",
        "start_day",
        "start_date",
        "start_month",
        "start_year",
        "start_hour",
    )


def trip_price_eur(staged: DataFrame, dim_users: DataFrame) -> DataFrame:
    return with_price_eur(with_user_country(staged, dim_users)).select(
        "trip_id",
        "updated_at",
        F.col("reason_clean").alias("reason"),
        F.col("price_kept").alias("price"),
        "exchange_rate",
        "price_eur",
    )


def trip_driver_car(
    staged: DataFrame, dim_users: DataFrame, dim_drivers: DataFrame, dim_cars: DataFrame
) -> DataFrame:
    local = with_local_calendar(with_user_country(staged, dim_users))
    return with_driver_car(local, dim_drivers, dim_cars).select(
        "trip_id", "updated_at", "driver_state", "car_type"
    )


# --------------------------------------------------------------------------- fact


def _stop_coordinate(stop: int, axis: int) -> F.Column:
    return F.get(F.get(F.col("stops"), stop).getField("loc"), axis)


def fact_trips(
    staged: DataFrame, dim_users: DataFrame, dim_drivers: DataFrame, dim_cars: DataFrame
) -> DataFrame:
    """The trip fact: one row per staged event, in the rider's local time, with durations,
    coordinates, euro price and point-in-time driver and car attributes."""
    return fact_trips_restated(staged, dim_users, dim_drivers, dim_cars, DEFAULT_SETTINGS).drop("updated_at_utc")


def fact_trips_restated(
    staged: DataFrame, dim_users: DataFrame, dim_drivers: DataFrame, dim_cars: DataFrame, settings: FactSettings
) -> DataFrame:
    """The trip fact under the given settings, with the event's UTC update time as ``updated_at_utc``.

    That time identifies an event together with its trip; local times may repeat when clocks go back.
    """
    lookup_at = local_time("start_at", settings.time_zones)
    if settings.forward_validity:
        lookup_at = F.col("start_at")
        # Stored first: Spark splits a driver with very many trips only if no window stands between shuffle and join.
        dim_users, dim_drivers, dim_cars = (
            forward_intervals(dim, key).checkpoint() for dim, key in ((dim_users, "user_id"), (dim_drivers, "driver_id"), (dim_cars, "car_id")))
    closed = F.col("reason").isNotNull()
    # Only what the fact keeps goes through the lookups.
    step = with_trip_durations(staged).select(
        *(c for c in staged.columns if c != "stops"),
        _stop_coordinate(0, 0).alias("start_lat"),
        _stop_coordinate(0, 1).alias("start_lon"),
        _stop_coordinate(1, 0).alias("end_lat"),
        _stop_coordinate(1, 1).alias("end_lon"),
        F.when(closed, F.col("_total_min")).alias("trip_duration_minutes"),
        F.when(closed, F.col("_eff_min")).alias("effective_trip_duration_minutes"),
        F.when(closed, F.col("_wait_min")).alias("waiting_time_minutes"),
    )
    step = grouped_point_in_time_join(step, dim_users, "trip_id", "user_id", "user_id", "start_at", {"locale_country": "user_country"})
    step = grouped_point_in_time_join(step, dim_drivers, "trip_id", "driver_id", "driver_id", lookup_at, {"state": "driver_state"})
    step = grouped_point_in_time_join(step, dim_cars, "trip_id", "car_id", "car_id", lookup_at, {"icon": "car_type"})
    step = with_local_calendar(step, settings.time_zones)
    step = with_price_eur(step, settings.rates)
    return step.select(
        "trip_id",
        F.col("created_at_local").alias("created_at"),
        F.col("updated_at_local").alias("updated_at"),
        F.col("start_at_local").alias("start_at"),
        "week_day",
        "start_day",
        "start_date",
        "start_month",
        "start_year",
        "start_hour",
        "driver_id",
        "car_id",
        "user_id",
        F.col("reason_clean").alias("reason"),
        "start_lat",
        "start_lon",
        "end_lat",
        "end_lon",
        "trip_duration_minutes",
        "effective_trip_duration_minutes",
        "waiting_time_minutes",
        F.col("price_kept").alias("price"),
        "exchange_rate",
        "price_eur",
        "user_country",
        "driver_state",
        "car_type",
        F.col("updated_at").alias("updated_at_utc"),
    )
