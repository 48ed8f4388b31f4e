"""Global index, bucketed rolling window and statistics against brute force."""

import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.ordering import global_index
from quarry.operators.stats import box_summary, histogram, moments, rolling_extrema


def test_global_index_is_dense_and_ordered(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, id int")
    got = {r["id"]: r["idx"] for r in global_index(df, ["k", "id"], "idx", partitions=7).collect()}
    expected = {id_: i for i, (_, id_) in enumerate(sorted(rows))}
    assert got == expected


def test_rolling_blocks_equal_plain_window(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        a = rnd.random() if rnd.random() < 0.4 else None
        b = rnd.random() if rnd.random() < 0.2 else None
        rows.append((i, rnd.randint(0, 80), a, b))
    df = spark.createDataFrame(rows, "rid long, ts long, a double, b double")
    got = rolling_extrema(df, ["ts", "rid"], ["a", "b"], following=3, block=7, keep=["rid", "ts"])
    frame = Window.orderBy("ts", "rid").rowsBetween(0, 3)
    plain = df.select(
        "rid", "ts",
        *[F.min(c).over(frame).alias(f"{c}_min") for c in ("a", "b")],
        *[F.max(c).over(frame).alias(f"{c}_max") for c in ("a", "b")],
    ).where(F.col("a_min").isNotNull() & F.col("b_min").isNotNull())
    cols = ["rid", "ts", "a_min", "a_max", "b_min", "b_max"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))


def test_rolling_example_single_channel(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (2, 2, None), (3, 3, None), (4, 4, 2.0)], "rid long, ts long, a double")
    got = rolling_extrema(df, ["ts", "rid"], ["a"], following=1, block=2, keep=["rid"]).orderBy("rid").collect()
    assert [(r.rid, r.a_min, r.a_max) for r in got] == [(1, 5.0, 5.0), (3, 2.0, 2.0), (4, 2.0, 2.0)]


def test_moments_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,)], "x double")
    r = moments(df, ["x"]).first()
    assert math.isclose(r.skewness, 0.499102, abs_tol=1e-6)
    assert math.isclose(r.kurtosis, 1.125, abs_tol=1e-9)


def test_moments_constant_and_single(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    r = moments(df, ["x"]).first()
    assert r.skewness is None and r.kurtosis is None


def test_histogram_edges(spark):
    values = [0.0, 1.0, 2.5, 10.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = {r.bin: r for r in histogram(df, "x", 4).collect()}
    assert [rows[b]["count"] for b in range(1, 5)] == [2, 1, 0, 2]
    assert rows[4].upper == 10.0
    same = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    assert [(r.bin, r["count"]) for r in histogram(same, "x", 3).orderBy("bin").collect()] == [(1, 2), (2, 0), (3, 0)]
    empty = spark.createDataFrame([(None,)], "x double")
    assert histogram(empty, "x", 3).count() == 0


def test_box_summary_matches_numpy(spark):
    rnd = np.random.default_rng(1)
    xs = list(rnd.normal(size=401)) + [15.0, -12.0]
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    r = box_summary(df, "x").first()
    q1, med, q3 = np.quantile(xs, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    inside = [x for x in xs if q1 - 1.5 * iqr <= x <= q3 + 1.5 * iqr]
    assert math.isclose(r.q1, q1) and math.isclose(r.median, med) and math.isclose(r.q3, q3)
    assert r.lower_whisker == min(inside) and r.upper_whisker == max(inside)
    assert r.n_outliers == len(xs) - len(inside)
    empty = box_summary(spark.createDataFrame([(None,)], "x double"), "x").first()
    assert empty.q1 is None and empty.n_outliers == 0


def test_carry_matches_window_with_hot_key(spark):
    from pyspark.sql import Window

    from quarry.operators.ordering import carry

    rnd = random.Random(11)
    rows = [("hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None]), i, rnd.choice([None, None, rnd.randint(0, 9)]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    fwd = carry(df, "k", ["t"], F.col("v"), "prev_v", partitions=9)
    bwd = carry(df, "k", ["t"], F.col("v"), "next_v", forward=False, partitions=9)
    before = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("k").orderBy("t").rowsBetween(1, Window.unboundedFollowing)
    plain = df.select(
        "t", F.last("v", ignorenulls=True).over(before).alias("p"), F.first("v", ignorenulls=True).over(after).alias("n")
    )
    expected = {r.t: (r.p, r.n) for r in plain.collect()}
    got_f = {r.t: r.prev_v for r in fwd.collect()}
    got_b = {r.t: r.next_v for r in bwd.collect()}
    assert {t: (got_f[t], got_b[t]) for t in expected} == expected
    split = df.repartitionByRange(9, "k", "t").where(F.col("k") == "hot").select(F.spark_partition_id()).distinct()
    assert split.count() > 1
