"""Profiling operators for any DataFrame.

Each one is a single aggregate over its input; where the result has one row per column, the
one aggregate row is turned into rows with ``inline`` on the executors, so nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestack.functions import is_missing


def _present(df: DataFrame, name: str) -> Column:
    return F.count_if(~is_missing(F.col(name), df.schema[name].dataType))


def column_fill(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, ordinal, data_type, num_rows, num_columns,
    non_null (NULL and floating NaN are missing; '' and empty arrays are present)."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[_present(df, f.name).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).cast(T.IntegerType()).alias("ordinal"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("num_rows"),
                F.lit(len(fields)).cast(T.IntegerType()).alias("num_columns"),
                F.col(f"_c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.inline(rows))


def missing_counts(df: DataFrame, table_name: str, exclude: Sequence[str] = ()) -> DataFrame:
    """One row per column: table_name, column_name, nulls (NULL or floating NaN)."""
    fields = [f for f in df.schema.fields if f.name not in exclude]
    agg = df.agg(*[F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.col(f"_m{i}").alias("nulls"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.inline(rows))


def missing_total(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """Aggregate: missing cells over all columns but ``exclude``."""
    fields = [f for f in df.schema.fields if f.name not in exclude]
    total = F.lit(0).cast(T.LongType())
    for f in fields:
        total = total + F.count_if(is_missing(F.col(f.name), f.dataType))
    return total


def key_quality(df: DataFrame, table_name: str, id_column: str) -> DataFrame:
    """Rows, distinct non-NULL ids, NULL ids and duplicated ids (rows − distinct − NULL)."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct(id_column).alias("distinct_ids"),
        F.count_if(F.col(id_column).isNull()).alias("null_ids"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.lit(id_column).alias("id_column"),
        "total_rows",
        "distinct_ids",
        "null_ids",
        (F.col("total_rows") - F.col("distinct_ids") - F.col("null_ids")).alias("duplicated_ids"),
    )


def duplicate_key_rows(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Rows beyond the first per key; NULL is an ordinary key value."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0).cast(T.LongType())).alias("duplicate_rows")).select(
        F.lit(table_name).alias("table_name"), "duplicate_rows"
    )


def value_range(df: DataFrame, table_name: str, column: str) -> DataFrame:
    return df.agg(F.min(column).alias("date_min"), F.max(column).alias("date_max")).select(
        F.lit(table_name).alias("table_name"), "date_min", "date_max"
    )


def key_coverage(values: DataFrame, reference: DataFrame, entity: str) -> DataFrame:
    """Distinct non-NULL values of a one-column frame, how many occur in the one-column
    ``reference``, and the percentage. Both sides are made distinct before the join, so a
    value repeated by many rows costs one row per partition."""
    v = values.toDF("_k").filter(F.col("_k").isNotNull()).distinct()
    r = reference.toDF("_r").filter(F.col("_r").isNotNull()).distinct()
    matched = v.join(r, v["_k"] == r["_r"], "left").select(F.col("_r").isNotNull().alias("_hit"))
    agg = matched.agg(F.count(F.lit(1)).alias("distinct_in_trips"), F.count_if("_hit").alias("with_dim"))
    pct = F.when(
        F.col("distinct_in_trips") > 0,
        F.round(
            F.col("with_dim").cast(T.DecimalType(20, 0)) * F.lit(100) / F.col("distinct_in_trips").cast(T.DecimalType(20, 0)),
            2,
        ).cast(T.DoubleType()),
    )
    return agg.select(F.lit(entity).alias("entity"), "distinct_in_trips", "with_dim", pct.alias("pct_with_dim"))


def orphan_values(values: DataFrame, reference: DataFrame) -> DataFrame:
    """Distinct values (NULL included once) that equal no reference value."""
    v = values.toDF("_k").distinct()
    r = reference.toDF("_r").filter(F.col("_r").isNotNull()).distinct()
    return v.join(r, v["_k"] == r["_r"], "left_anti")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value, NULL as one group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col(column).asc_nulls_first())
