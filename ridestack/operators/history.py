"""Versioned-record operators: first-write-wins loads, SCD2 intervals, point-in-time joins
and newest-version selection.

Every operator is a composition of built-in DataFrame operations. The grouped ones use
aggregates with a map-side partial phase, so a key holding a large share of the rows is
reduced inside each input partition before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Rows that one task sorts at a time, a few hundred bytes each.
ROWS_TOGETHER = 500_000


def partitions_for(df: DataFrame) -> int:
    """Partitions in which the rows sorted by one task don't grow with the table and needn't be spilled."""
    return max(-(-df.count() // ROWS_TOGETHER), df.sparkSession.sparkContext.defaultParallelism)


def together_by(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Bring all rows of a key into one partition, for windows over it."""
    return df.repartition(partitions or partitions_for(df), key)


def first_together(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Keep the row of each key that sorts first, for logs in which few keys repeat.

    Unlike :func:`first_per_key`, it sorts the rows once, after the shuffle. The rows come together by
    ``keys[0]``, so those of one entity stay neighbours.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return together_by(df, keys[0], partitions).withColumn("_place", place).where("_place = 1").drop("_place")


def same_key(pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition: the columns of every pair are equal, for rows that lie together by the first pair.

    The later equalities are put as ranges: with them as such, Spark would shuffle the rows by all columns.
    """
    (a, b), *others = pairs
    return reduce(lambda found, pair: found & F.col(pair[0]).between(F.col(pair[1]), F.col(pair[1])), others, F.col(a) == F.col(b))


def _ordering_struct(order_by: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # Rows whose ordering value is NULL rank after every non-NULL value.
    parts = []
    for i, c in enumerate(cols):
        parts.append(c.isNull().alias(f"_n{i}"))
        parts.append(c.alias(f"_v{i}"))
    return F.struct(*parts)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep, for each key, the row that sorts first by ``order_by`` (ascending, NULLs last).

    Implemented as ``min_by`` over a grouped aggregate: the partial aggregate collapses repeats
    of a key inside each partition before the shuffle, so hot keys cost one row per partition.
    Rows of the result keep the input column order.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = _ordering_struct(order_by)
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*others), ordering).alias("_row"))
    return agg.select(*[F.col(k) for k in keys], "_row.*").select(*df.columns)


def load_first_wins(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Initial load of a change log: drop rows with a NULL key part, then first row per key wins."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return first_per_key(df.filter(cond), keys, order_by)


def unseen_versions(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], order_by: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet, the earliest batch row per key winning.

    Stored rows are never updated: a batch row under a stored key is ignored whatever its
    values. Only the key columns of the stored table are read. If that has ``partitions`` buckets by
    ``keys[0]``, the batch goes there in one shuffle, and the stored rows stay where they are.
    """
    first = first_together(batch.dropna(subset=list(keys)), keys, [F.col(c).asc_nulls_last() for c in order_by], partitions)
    seen = stored.select(*(F.col(k).alias(f"_seen_{k}") for k in keys))
    return first.join(seen, same_key([(k, f"_seen_{k}") for k in keys]), "left_anti")


def of_same_entities(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The stored rows whose ``key`` occurs in ``batch``.

    Only the batch's keys go to the stored rows, if those lie in buckets by ``key``.
    """
    return stored.join(batch.select(key), key, "left_semi")


def scd2_intervals(
    df: DataFrame,
    key: str,
    updated: str = "updated_at",
    created: str = "created_at",
) -> DataFrame:
    """Backward-looking validity intervals for a versioned entity.

    Within a key, ordered by ``updated``: ``valid_from`` is the previous version's update time,
    or ``created`` on the first version; ``valid_to`` is the version's own update time, NULL on
    the last; ``is_valid`` marks the last version. A version thus covers the time before its own
    update. Versions with unchanged attributes are kept.
    """
    w = Window.partitionBy(key).orderBy(F.col(updated).asc())
    prev_updated = F.lag(updated).over(w)
    next_updated = F.lead(updated).over(w)
    first = F.row_number().over(w) == 1
    is_last = next_updated.isNull()
    return df.select(
        "*",
        F.when(first, F.col(created)).otherwise(prev_updated).alias("valid_from"),
        F.when(is_last, F.lit(None)).otherwise(F.col(updated)).alias("valid_to"),
        is_last.alias("is_valid"),
    )


def forward_intervals(
    df: DataFrame,
    key: str,
    updated: str = "updated_at",
    created: str = "created_at",
) -> DataFrame:
    """Set ``valid_from`` and ``valid_to`` so that a version holds from its own update until the next one's.

    The last version has no end, and the first also covers the time since ``created``.
    """
    w = Window.partitionBy(key).orderBy(F.col(updated).asc())
    start = F.when(F.row_number().over(w) == 1, F.least(created, updated)).otherwise(F.col(updated))
    return df.withColumns({"valid_from": start, "valid_to": F.lead(updated).over(w)})


def point_in_time_join(
    left: DataFrame,
    dim: DataFrame,
    left_key: str,
    dim_key: str,
    at: str | Column,
    attributes: dict[str, str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Left join each row to the dimension version valid at ``at``.

    The version matches when ``valid_from <= at < valid_to``, a NULL ``valid_to`` being open.
    ``attributes`` maps dimension columns to output names; the result has the left columns
    followed by the attributes.

    The lookup is an equi-join on the key with the interval as a residual condition, so adaptive
    execution splits a left key holding many rows. Each row is compared with the versions of its
    key; for keys with very many versions, :func:`bucketed_as_of_join` avoids that.
    """
    at_col = F.col(at) if isinstance(at, str) else at
    prefix = "_dim_"
    d = dim.select(
        F.col(dim_key).alias(prefix + "key"),
        F.col(valid_from).alias(prefix + "from"),
        F.col(valid_to).alias(prefix + "to"),
        *[F.col(src).alias(prefix + "a_" + out) for src, out in attributes.items()],
    )
    cond = (
        (F.col(left_key) == F.col(prefix + "key"))
        & (F.col(prefix + "from") <= at_col)
        & (F.col(prefix + "to").isNull() | (at_col < F.col(prefix + "to")))
    )
    joined = left.join(d, cond, "left")
    return joined.select(
        *[left[c] for c in left.columns],
        *[F.col(prefix + "a_" + out).alias(out) for out in attributes.values()],
    )


def grouped_point_in_time_join(
    left: DataFrame, dim: DataFrame, group: str, left_key: str, dim_key: str, at: str | Column, attributes: dict[str, str]
) -> DataFrame:
    """As :func:`point_in_time_join`, for rows that lie together by ``group``, such as the events of a trip.

    The rows of a group mostly share their key and time. Only the distinct ones go to the dimension, and only
    those that find a value come back; the rows themselves stay where they are. Rows without a group find nothing.
    The versions of a key must not overlap in time.
    """
    rows = left.withColumn("_at", F.col(at) if isinstance(at, str) else at)
    asked = rows.select(group, left_key, "_at").dropna().distinct()
    any_value = reduce(Column.__or__, (F.col(c).isNotNull() for c in attributes.values()))
    found = point_in_time_join(asked, dim, left_key, dim_key, "_at", attributes).where(any_value).select(
        F.col(group).alias("_found_group"), F.col(left_key).alias("_found_key"), F.col("_at").alias("_found_at"), *attributes.values())
    same = same_key([(group, "_found_group"), (left_key, "_found_key"), ("_at", "_found_at")])
    return rows.join(found, same, "left").select(*left.columns, *attributes.values())


# Sort ranks of the rows sharing a (key, day) group in the bucketed lookup: at the same time, the
# version carried in from an earlier day comes first, then a version starting then, then events.
_CARRIED, _VERSION, _EVENT = 0, 1, 2


def bucketed_as_of_join(
    left: DataFrame,
    dim: DataFrame,
    left_key: str,
    dim_key: str,
    at: str | Column,
    attributes: dict[str, str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Point-in-time lookup in linear work, for dimensions whose non-empty validity intervals
    do not overlap within a key.

    The version valid at ``at`` is then the one that started last at or before ``at``,
    provided ``at`` is before its end. Left rows and versions are grouped by key and calendar
    day, so a key with many rows spreads over as many tasks as it has days; inside a group a
    running "last version seen" window in time order finds each row's version. The version
    in force when a day begins is carried into that day's group from a small table built
    from the distinct (key, day) pairs of the left rows and the versions alone, so the left
    rows cross the network once.
    """
    at_col = F.col(at) if isinstance(at, str) else at
    version = F.struct(
        F.col(valid_from).alias("from"),
        F.col(valid_to).alias("to"),
        *[F.col(src).alias(f"a_{out}") for src, out in attributes.items()],
    )
    versions = dim.filter(
        F.col(dim_key).isNotNull()
        & F.col(valid_from).isNotNull()
        & (F.col(valid_to).isNull() | (F.col(valid_from) < F.col(valid_to)))
    ).select(
        F.col(dim_key).alias("_k"),
        F.to_date(F.col(valid_from)).alias("_b"),
        F.col(valid_from).cast(T.TimestampNTZType()).alias("_t"),
        version.alias("_ver"),
    )
    events = left.select(
        F.struct(*[left[c] for c in left.columns]).alias("_row"),
        F.col(left_key).alias("_k"),
        F.to_date(at_col).alias("_b"),
        at_col.cast(T.TimestampNTZType()).alias("_t"),
    )
    ver_type = versions.schema["_ver"].dataType
    row_type = events.schema["_row"].dataType

    # The version in force at the start of each day that has left rows: the last one that
    # started on an earlier day. Markers sort before the versions of their own day.
    days = events.filter(F.col("_k").isNotNull() & F.col("_b").isNotNull()).select("_k", "_b").distinct()
    marks = days.select("_k", "_b", F.lit(None).cast(T.TimestampNTZType()).alias("_t"), F.lit(0).alias("_o"),
                        F.lit(None).cast(ver_type).alias("_ver"))
    starts = versions.select("_k", "_b", "_t", F.lit(1).alias("_o"), "_ver")
    so_far = Window.partitionBy("_k").orderBy("_b", "_o", "_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (
        marks.unionByName(starts)
        .select("_k", "_b", "_o", F.last("_ver", ignorenulls=True).over(so_far).alias("_ver"))
        .filter((F.col("_o") == 0) & F.col("_ver").isNotNull())
        .select(
            F.lit(None).cast(row_type).alias("_row"),
            "_k",
            "_b",
            F.col("_b").cast(T.TimestampNTZType()).alias("_t"),
            F.lit(_CARRIED).alias("_kind"),
            "_ver",
        )
    )
    rows = (
        events.select("_row", "_k", "_b", "_t", F.lit(_EVENT).alias("_kind"), F.lit(None).cast(ver_type).alias("_ver"))
        .unionByName(versions.select(F.lit(None).cast(row_type).alias("_row"), "_k", "_b", "_t",
                                     F.lit(_VERSION).alias("_kind"), "_ver"))
        .unionByName(carried)
    )
    in_time = Window.partitionBy("_k", "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.select("_row", "_kind", "_t", F.last("_ver", ignorenulls=True).over(in_time).alias("_m")).filter(
        F.col("_kind") == _EVENT
    )
    valid = (
        F.col("_m").isNotNull()
        & (F.col("_m.from") <= F.col("_t"))
        & (F.col("_m.to").isNull() | (F.col("_t") < F.col("_m.to")))
    )
    return found.select(
        *[F.col("_row").getField(c).alias(c) for c in left.columns],
        *[F.when(valid, F.col("_m").getField(f"a_{out}")).alias(out) for out in attributes.values()],
    )
