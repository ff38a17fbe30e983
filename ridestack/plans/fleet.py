"""Attributes of taxi fleets' drivers and cars at the time of each trip event."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridestack.operators.history import bucketed_as_of_join, load_first_wins, scd2_intervals


def fleet_attributes(log: DataFrame, drivers: DataFrame, cars: DataFrame) -> DataFrame:
    """Every event with the driver state and car type valid when the trip started.

    Fleets share accounts, so one driver or car can hold most versions and a large share of the
    events. Events meet the versions of their key and day only, never all versions of a key.
    """
    def history(versions: DataFrame, key: str) -> DataFrame:
        return scd2_intervals(load_first_wins(versions, [key, "updated_at"], ["line_no"]), key)

    events = log.select("line_no", "id", "driver", "car", "start_at")
    with_state = bucketed_as_of_join(events, history(drivers, "id"), "driver", "id", "start_at", {"state": "driver_state"})
    found = bucketed_as_of_join(with_state, history(cars, "_id"), "car", "_id", "start_at", {"icon": "car_type"})
    return found.select("line_no", "id", "driver", "car", "driver_state", "car_type")
