"""Records that loading ignores, although they say something else than the record stored under their key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestack import config, schemas
from ridestack.operators.history import partitions_for, together_by
from ridestack.plans.raw import CONFORM_PARSED, RAW_KEYS
from ridestack.sources.ndjson import conform_lines


def discarded_corrections(parsed: dict[str, DataFrame], names: dict[str, str], lines: DataFrame) -> DataFrame:
    """(entity, source, line_number, id, updated_at, changed_columns), one row per ignored record with other values.

    Loading keeps the first record of a key: the parsed change logs (``parsed``, called ``names`` in the result)
    come before the landed lines. Records without a full key are never loaded and don't count; equal repeats are no
    corrections.
    """
    return reduce(DataFrame.union, (_of_entity(entity, parsed[entity], names[entity], lines) for entity in config.ENTITIES))


def _of_entity(entity: str, parsed: DataFrame, name: str, lines: DataFrame) -> DataFrame:
    keys = RAW_KEYS[entity]
    values = [c for c in schemas.RAW_SCHEMAS[entity].fieldNames() if c not in keys]

    def records(rows: DataFrame, landed: bool, source, line: str) -> DataFrame:
        place = F.struct(F.lit(landed).alias("landed"), source.alias("source"), F.col(line).cast("long").alias("line_number"))
        return rows.select(F.col(keys[0]).alias("id"), "updated_at", place.alias("place"), F.struct(*values).alias("now"))

    everything = records(CONFORM_PARSED[entity](parsed), False, F.lit(name), "line_no").union(
        records(conform_lines(lines, entity), True, F.col("file"), "line_number")).where("id IS NOT NULL AND updated_at IS NOT NULL")
    earlier = Window.partitionBy("id", "updated_at").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    compared = together_by(everything, "id", partitions_for(parsed)).withColumn("kept", F.first("now").over(earlier))
    changed = F.array_compact(F.array(*(
        F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"kept.{c}")), F.lit(c)) for c in sorted(values))))
    return compared.select(
        F.lit(entity).alias("entity"), "place.source", "place.line_number", "id", "updated_at", changed.alias("changed_columns"),
    ).where(F.size("changed_columns") > 0)
