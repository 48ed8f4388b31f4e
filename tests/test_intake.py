"""Landed text feeds and change audits against plain Python.  All rows here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F
from quarry.operators.ordering import running_total
from quarry.operators.profiling import profile_text
from quarry.plans.product_feed import RECORD_END, feed_header, take_in_products
from quarry.plans.sensors import load_station_days


def test_types_are_found_from_text(spark):
    rows = [("1", "007", "2147483648", "1.5", "2020-01-01T10:00:00", "x", None, "1d"), ("2", "7", "1", "-0.0", "2020-01-01 10:00:00", "", "", "2"),
            ("2", "7", None, "0.0", None, "X", None, "3")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, `g.h` string, i string").repartition(3)
    found = {r.column_name: tuple(r)[2:] for r in profile_text(df, exact=["b"]).collect()}
    assert found == {"a": ("int", 0, 2, 2), "b": ("int", 0, 2, 2), "c": ("bigint", 1, 2, 1), "d": ("double", 0, 2, 2), "e": ("timestamp", 1, 2, 1),
                     "f": ("string", 1, 2, 1), "g.h": (None, 3, 0, 0), "i": ("string", 0, 3, 1)}
    assert profile_text(df, exact=[]).where("column_name = 'b'").first().n_distinct == 1


def test_feed_values_come_back_unchanged(spark, tmp_path):
    good = [(i, "v", text, "t", "l", 1.5, 0.0, 1, 1) for i, text in enumerate(
        ['a,b', 'say "hi"', '"', 'two\nlines', 'two\r\nlines', '  outer ', 'back\\slash\\', '\\"', feed_header(), "NULL", "ünï"])]
    bad = [(50, None, "", "t", "l", -1.0, -2.0, -3, 1), (50, "v", "n", "t", "l", 1.0, 101.0, 3, -1), (None, "v", "n", "t", "l", 1.0, 1.0, 3, 1)]
    products = spark.createDataFrame(good + bad, "id long, vendor_code string, name string, type string, label string, price double, "
                                     "discount double, available_count int, preorder_count int").repartition(3)
    feed = str(tmp_path / "feed")
    options = {"header": True, "lineSep": RECORD_END, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    products.write.options(**options).csv(feed)
    database = f"intake_{random.randrange(10**12)}"
    for _ in range(2):
        rows = take_in_products(spark, feed, database, str(tmp_path / "tables")).collect()
        assert {r.id: r.name for r in rows if r.broken_rules == []} == {r[0]: r[2] for r in good}
        rules = {(r.id, r.discount): r.broken_rules for r in rows if r.broken_rules}
        assert rules == {
            (50, -2.0): ["missing vendor_code", "missing name", "repeated id", "discount less than 0", "available_count less than 0"],
            (50, 101.0): ["repeated id", "discount more than 100", "preorder_count less than 0"], (None, 1.0): ["missing id"]}
    assert spark.table(f"{database}.accepted_products").count() == len(good)


@pytest.mark.parametrize("partitions", [1, 7])
def test_running_totals_restart_within_a_hot_key(spark, partitions):
    rng = random.Random(partitions)
    rows = [("hot" if rng.random() < 0.8 else rng.choice("ab"), i, rng.randrange(5), rng.random() < 0.02) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, i int, v int, r boolean")
    want, totals = {}, {}
    for k, i, v, r in rows:
        want[i] = totals.get(k, 0)
        totals[k] = 0 if r else want[i] + v
    got = running_total(df, "k", ["i"], F.when(F.col("r"), 0).otherwise(F.col("v")), F.col("r"), "t", partitions)
    assert got.columns == ["k", "i", "v", "r", "t"] and {r.i: r.t for r in got.collect()} == want


def test_reloading_a_date_leaves_the_others_alone(spark, tmp_path):
    docs, out = tmp_path / "docs", str(tmp_path / "series")
    docs.mkdir()

    def land(value):
        lines = [f'{{"dt": "2023-03-0{d}", "items": [{{"timestamp": "2023-03-0{d}T10:00:00", "readings": [{{"station_id": "b", "value": 9}}, '
                 f'{{"station_id": "a", "value": {value}}}, {{"station_id": "a", "value": 8}}]}}, '
                 f'{{"timestamp": "2023-03-0{d}T10:01:00", "readings": []}}]}}' for d in (1, 2)]
        (docs / "days.json").write_text("\n".join(lines))

    def temperatures(dates):
        return [r.temp for r in load_station_days(spark, str(docs), "a", out, dates).orderBy("time").collect()]

    land(1)
    assert temperatures(None) == [1, None, 1, None]
    land(2)
    assert temperatures(["2023-03-02"]) == [1, None, 2, None]
