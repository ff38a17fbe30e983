"""Exact quantiles and box statistics against a brute-force computation in Python."""

import math
import random

import pytest
from pyspark.sql import types as T

from ridestack.operators import stats
from ridestack.operators.stats import box_stats, exact_quantiles

SCHEMA = T.StructType([T.StructField("g", T.StringType()), T.StructField("v", T.DoubleType())])


def _quantile(sorted_values, p):
    h = (len(sorted_values) - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    a, b = sorted_values[lo], sorted_values[hi]
    return a if lo == hi or a == b else (hi - h) * a + (h - lo) * b


def _rows():
    rng = random.Random(11)
    rows = []
    # One group holds most rows; values repeat, and some are NULL.
    rows += [("hot", float(rng.randint(0, 400)) / 4) for _ in range(3000)]
    rows += [("hot", None) for _ in range(50)]
    rows += [("spread", rng.uniform(-5, 5)) for _ in range(300)]
    rows += [(None, float(rng.randint(0, 9))) for _ in range(40)]
    rows += [("single", 7.25), ("pair", 1.0), ("pair", 2.0), ("same", 3.0), ("same", 3.0), ("same", 3.0)]
    rows += [("only_null", None)]
    rng.shuffle(rows)
    return rows


def _expected(rows, probs):
    by_group = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    return {g: (len(vs), [_quantile(sorted(vs), p) for p in probs]) for g, vs in by_group.items()}


@pytest.mark.parametrize("partitions", ["1", "7", "64"])
def test_exact_quantiles_match_brute_force(spark, partitions):
    rows = _rows()
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.createDataFrame(rows, SCHEMA).repartition(5)
        got = {r["g"]: (r["n"], [r[f"q{i}"] for i in range(len(probs))]) for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = _expected(rows, probs)
    assert set(got) == set(want)
    for g, (n, qs) in want.items():
        assert got[g][0] == n
        assert got[g][1] == pytest.approx(qs, rel=1e-12, abs=1e-12)


def test_box_stats_whiskers_and_outliers(spark):
    rows = [("a", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]] + [("b", 5.0)]
    got = {r["g"]: r.asDict() for r in box_stats(spark.createDataFrame(rows, SCHEMA), ["g"], "v").collect()}
    a = got["a"]
    assert (a["n"], a["q1"], a["median"], a["q3"]) == (10, 3.25, 5.5, 7.75)
    # Fences are 3.25 - 6.75 and 7.75 + 6.75; only 100 lies beyond them.
    assert (a["whisker_low"], a["whisker_high"], a["n_outliers"]) == (1.0, 9.0, 1)
    b = got["b"]
    assert (b["n"], b["q1"], b["median"], b["q3"], b["whisker_low"], b["whisker_high"], b["n_outliers"]) == (
        1, 5.0, 5.0, 5.0, 5.0, 5.0, 0
    )


def test_exact_quantiles_of_many_values_without_exchange_reuse(spark):
    # A permutation of 0 to 100002, so every quantile is known. Without reuse, the values are
    # partitioned anew for each side of the rank lookup.
    values = spark.range(100_003).selectExpr("'all' AS g", "CAST(pmod(id * 7919, 100003) - 50001 AS DOUBLE) AS v")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        row = exact_quantiles(values, ["g"], "v", [0.0, 0.25, 0.5, 1.0]).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(row) == ("all", 100_003, -50001.0, -25000.5, 0.0, 50001.0)


def test_exact_quantiles_order_infinities_and_nan(spark):
    inf, nan = float("inf"), float("nan")
    values = spark.createDataFrame([("a", v) for v in (nan, inf, -inf, 0.5, -0.5)], SCHEMA)
    row = exact_quantiles(values, ["g"], "v", [0.0, 0.25, 0.5, 0.75, 1.0]).first()
    assert tuple(row)[1:6] == (5, -inf, -0.5, 0.5, inf) and math.isnan(row[6])


def test_values_close_together_are_split_and_every_outlier_is_found(spark):
    rng = random.Random(5)
    # Half of the rows lie within 1 % of each other, and the large group has far outliers.
    rows = [("hot", 1000 + rng.random() * 10) for _ in range(3000)] + [("hot", 10.0**n) for n in range(8)] + [("cold", rng.gauss(0, 9)) for _ in range(2500)]
    df = spark.createDataFrame(rows, SCHEMA)
    counts = df.select("g", df["v"].alias("_v"))
    sizes = [r["count"] for r in stats._bounded_bucket(counts, ["g"]).where("g = 'hot'").groupBy("_b").count().collect()]
    assert max(sizes) < 40
    found = box_stats(df, ["g"], "v", follow_values=True)
    got = {r["g"]: r for r in found.collect()}
    beyond = []
    for g, (n, (q1, median, q3)) in _expected(rows, [0.25, 0.5, 0.75]).items():
        values = [v for h, v in rows if h == g]
        inside = [v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
        assert tuple(got[g])[1:] == pytest.approx((n, q1, median, q3, min(inside), max(inside), n - len(inside)))
        beyond += [(g, v) for v in values if v not in inside]
    assert sorted(map(tuple, stats.outliers(df, found, "g", "v").collect())) == sorted(beyond)
