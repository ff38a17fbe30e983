"""What became of every landed line: rejected, already stored, repeated, dropped on the way, or in the fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack import config, schemas
from ridestack.functions import utc_text_to_timestamp
from ridestack.operators.history import of_same_entities
from ridestack.plans import staging
from ridestack.plans.raw import RAW_KEYS
from ridestack.plans.warehouse import entity_by_suffix
from ridestack.sources.ndjson import INVALID, conform_records, parse_lines


def _keyed(lines: DataFrame, entity: str) -> DataFrame:
    """Lines of an entity with their status and the key of their record."""
    id_column, _ = RAW_KEYS[entity]
    record = F.col("record")
    return parse_lines(lines, schemas.LINE_SCHEMAS[entity]).select(
        "file", "line_number", "status", record[id_column].alias("id"), utc_text_to_timestamp(record["updated_at"]).alias("updated_at"))


def trip_fates(new: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """(id, updated_at, fate) of new raw trip rows, once they are among the stored ones.

    Events are compacted within their trip, so only the stored events of the same trips are read.
    """
    same = of_same_entities(raw_trips, new, "id").select(*raw_trips.columns)
    compact = staging.compact_trip_events(same.unionByName(new))
    two_stops = F.coalesce(F.array_size("stops") == 2, F.lit(False))
    kept = compact.select(F.col("trip_id").alias("id"), "updated_at", F.when(two_stops, "fact").otherwise("stops").alias("kept"))
    return new.select("id", "updated_at").join(kept, ["id", "updated_at"], "left").select(
        "id", "updated_at", F.coalesce("kept", F.lit("compacted")).alias("fate"))


def line_fates(lines: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """One row per landed line (file, line_number) with its ``fate``, the first that applies:

    'blank', 'rejected' (no valid JSON, even after repair), 'no_entity' (the file's name tells none),
    'no_key' (id or update time missing), 'stored_before', 'repeated' (an earlier line of the entity has
    the key), 'version' (a new rider, driver or car version); and for new trip events 'compacted', 'stops'
    (not exactly two) or 'fact'. ``stored`` holds the raw table of each entity before the batch.
    """
    tagged = lines.withColumn("entity", entity_by_suffix())
    other = parse_lines(tagged.where("entity IS NULL")).select("file", "line_number", _first_fates(F.lit("no_entity")).alias("fate"))
    fates = [other]
    for entity in config.ENTITIES:
        own = tagged.where(F.col("entity") == entity)
        keyed = _keyed(own, entity)
        place = F.struct("file", "line_number")
        known = F.col("id").isNotNull() & F.col("updated_at").isNotNull()
        # Copies of a key are reduced to their first line before anything is joined.
        firsts = keyed.where(known).groupBy("id", "updated_at").agg(F.min(place).alias("first_place"))
        before = stored[entity].select(*(F.col(c).alias(n) for c, n in zip(RAW_KEYS[entity], ("id", "updated_at"), strict=True)))
        fresh = firsts.join(of_same_entities(before, firsts, "id"), ["id", "updated_at"], "left_anti")
        if entity == "trips":
            records = conform_records(parse_lines(own, schemas.LINE_SCHEMAS[entity]), entity).select(place.alias("place"), "*")
            new = records.join(fresh, ["id", "updated_at"]).where("place = first_place").select(*schemas.RAW_TRIPS.fieldNames())
            named = fresh.join(trip_fates(new, stored[entity]), ["id", "updated_at"])
        else:
            named = fresh.withColumn("fate", F.lit("version"))
        fate = F.when(F.col("fate").isNull(), "stored_before").when(place != F.col("first_place"), "repeated").otherwise(F.col("fate"))
        fates.append(keyed.join(named, ["id", "updated_at"], "left").select(
            "file", "line_number", _first_fates(F.when(~known, "no_key").otherwise(fate)).alias("fate")))
    return reduce(DataFrame.union, fates)


def _first_fates(later):
    """The fates that need no record, else ``later``."""
    return F.when(F.col("status").isNull(), "blank").when(F.col("status") == INVALID, "rejected").otherwise(later)
