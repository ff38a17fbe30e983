"""Statistical operators: box-plot statistics and min-max scaling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.5, 0.75)
BOUNDS = 256  # buckets of a group whose bounds follow its values


def _value_bucket(value: Column) -> Column:
    """A whole number that never falls as the value rises. Finer than 0.4 % of large values, so
    even a group of many distinct values spreads over many buckets."""
    x = value.cast(T.DoubleType())
    size = F.floor(F.log1p(F.abs(x)) * 256)
    # NaN sorts after infinity, whose bucket is the largest number.
    return F.when(F.isnan(x), F.lit((1 << 63) - 1)).when(x < 0, -size).otherwise(size)


def _bounded_bucket(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``_b``: how many of its group's bounds lie at or below a value. The bounds are approximate
    quantiles of the group's distinct values, so buckets are about equally full wherever the values lie."""
    probs = F.array(*[F.lit(i / BOUNDS) for i in range(1, BOUNDS)])
    bounds = counts.groupBy(*[F.col(g).alias(f"_b_{g}") for g in group]).agg(F.percentile_approx("_v", probs, 10 * BOUNDS).alias("_bounds"))
    same = reduce(lambda a, b: a & b, (F.col(g).eqNullSafe(F.col(f"_b_{g}")) for g in group), F.lit(True))
    bucket = F.size(F.filter("_bounds", lambda bound: bound <= F.col("_v"))).cast(T.LongType())
    return counts.join(bounds, same).select(*counts.columns, bucket.alias("_b"))


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    follow_values: bool = False,
) -> DataFrame:
    """Per group: ``n`` and the exact quantiles of ``value`` at ``probs``, NULLs ignored.

    A quantile is interpolated linearly between the values at ranks floor(h) and ceil(h),
    h = p·(n−1), as Spark's ``percentile`` does. Unlike that aggregate, no group's values are
    gathered in one task, so one group may hold any share of the rows:

    1. equal values are counted, combined map-side, so repeats cost nothing downstream;
    2. the counted values of a group are split into buckets in value order, so a large group
       spans many tasks; the bucket depends on the value alone, or, with ``follow_values``, on where the
       group's values lie, which also splits groups whose values are close together;
    3. a running count inside each bucket plus the counts of the group's earlier buckets (one
       small row per bucket) gives each value its rank range;
    4. a grouped aggregate picks the values whose rank range holds the ranks wanted.
    """
    group = list(group)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*group, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    counts = _bounded_bucket(counts, group) if follow_values else counts.withColumn("_b", _value_bucket(F.col("_v")))
    running = Window.partitionBy("_b", *group).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = counts.select("_b", *group, "_v", "_c", F.sum("_c").over(running).alias("_run"))
    totals = counts.groupBy("_b", *group).agg(F.sum("_c").alias("_pt"))
    earlier = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_o_{c}") for c in ["_b", *group]],
        F.coalesce(F.sum("_pt").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_pt").over(Window.partitionBy(*group)).alias("_n"),
    )
    cond = local["_b"] == offsets["_o__b"]
    for g in group:
        cond = cond & local[g].eqNullSafe(offsets[f"_o_{g}"])
    ranked = local.join(offsets, cond, "inner").select(
        *group,
        "_v",
        "_n",
        (F.col("_off") + F.col("_run") - F.col("_c")).alias("_lo"),
        (F.col("_off") + F.col("_run")).alias("_hi"),
    )
    picks = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1).cast(T.DoubleType()) * F.lit(float(p))
        for side, k in (("a", F.floor(h)), ("b", F.ceil(h))):
            inside = (k >= F.col("_lo")) & (k < F.col("_hi"))
            picks.append(F.max(F.when(inside, F.col("_v"))).alias(f"_{side}{i}"))
    chosen = ranked.groupBy(*group).agg(F.max("_n").alias("n"), *picks)
    out = [*[F.col(g) for g in group], F.col("n")]
    for i, (p, name) in enumerate(zip(probs, names)):
        h = (F.col("n") - 1).cast(T.DoubleType()) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        a, b = F.col(f"_a{i}").cast(T.DoubleType()), F.col(f"_b{i}").cast(T.DoubleType())
        q = F.when((lo == hi) | (a == b), a).otherwise((hi - h) * a + (h - lo) * b)
        out.append(q.alias(name))
    return chosen.select(*out)


def box_stats(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    approx_accuracy: int | None = None,
    follow_values: bool = False,
) -> DataFrame:
    """Per group: n, q1, median, q3, whiskers and the number of outliers.

    Quartiles are exact (:func:`exact_quantiles`, which spreads a large group over many
    tasks), or come from ``percentile_approx`` with the given accuracy, which keeps a
    bounded sketch per group in a single aggregate. Whiskers are the
    most extreme values within 1.5 IQR of the quartiles and outliers are the values beyond
    them; both come from a second aggregate over the values joined to their group's fences
    (one row per group, so Spark broadcasts it when small).
    """
    group = list(group)
    values = df.select(*group, F.col(value).cast(T.DoubleType()).alias("_v")).filter(F.col("_v").isNotNull())
    if approx_accuracy is None:
        quart = exact_quantiles(values, group, "_v", QUARTILES, ["q1", "median", "q3"], follow_values)
    else:
        q = F.percentile_approx(F.col("_v"), F.array(*[F.lit(p) for p in QUARTILES]), approx_accuracy)
        quart = values.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
            *group,
            "n",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        *[F.col(g).alias(f"_g_{g}") for g in group],
        (F.col("q1") - F.lit(1.5) * iqr).alias("_lo"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("_hi"),
    )
    cond = None
    for g in group:
        c = values[g].eqNullSafe(fences[f"_g_{g}"])
        cond = c if cond is None else cond & c
    v = F.col("_v")
    whiskers = (
        values.join(fences, cond, "inner")
        .groupBy(*group)
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
            F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"),
        )
    )
    wcond = None
    for g in group:
        c = quart[g].eqNullSafe(whiskers[g])
        wcond = c if wcond is None else wcond & c
    return quart.join(whiskers, wcond, "inner").select(
        *[quart[g] for g in group],
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def outliers(df: DataFrame, stats: DataFrame, group: str, value: str) -> DataFrame:
    """The rows whose value lies outside the whiskers that :func:`box_stats` found for their group."""
    fences = stats.select(F.col(group).alias("_group"), "whisker_low", "whisker_high")
    beyond = (F.col(value) < F.col("whisker_low")) | (F.col(value) > F.col("whisker_high"))
    return df.join(fences, F.col(group).eqNullSafe(F.col("_group"))).where(beyond).select(*df.columns)


def minmax_scale(df: DataFrame, value: str, out: str = "intensity") -> DataFrame:
    """Add ``(value − min) / (max − min)`` over all rows, 0 everywhere when max = min.

    The rows are few (hours, weekdays, top routes), so both bounds come from one window over all of
    them, and the report is computed once.
    """
    everything = Window.partitionBy(F.lit(1))
    v = F.col(value).cast(T.DoubleType())
    mn, mx = F.min(v).over(everything), F.max(v).over(everything)
    scaled = F.when(mx == mn, F.lit(0.0)).otherwise((v - mn) / (mx - mn))
    return df.select(*df.columns, scaled.alias(out))
