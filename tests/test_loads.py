"""Incremental and partition-replacing loads, and single-file reports, on rows built by the test."""

import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F

from quarry.plans.sensors import incremental_ingest
from quarry.plans.taxi import TRIPS_SCHEMA, load_fact, reload_dates
from quarry.sources.sinks import write_report

DAY_MS = 86_400_000
MARCH_1 = 1677628800000  # 2023-03-01T00:00:00Z


def test_incremental_ingest_ledger(spark):
    # Made-up sensor readings for the test.
    rows = [(i, "dev-a", MARCH_1 + d * DAY_MS + 1000 * i, float(i)) for i, d in enumerate([0, 0, 1, 3, 3, 5])]
    rows += [(100, "dev-b", MARCH_1 + 2 * DAY_MS, 1.0)]
    readings = spark.createDataFrame(rows, "reading_id long, device_id string, ts long, temperature double")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = incremental_ingest(readings, root, f"{root}/ledger", "2023-03-01", "2023-03-04")
    assert sorted(r.reading_id for r in first.collect()) == [0, 1, 2, 3, 4]
    assert incremental_ingest(readings, root, f"{root}/ledger", "2023-03-01", "2023-03-04").count() == 0
    third = incremental_ingest(readings, root, f"{root}/ledger", "2023-03-01", "2023-03-06")
    assert sorted(r.reading_id for r in third.collect()) == [5]
    ledger = sorted(str(r.dt) for r in spark.read.parquet(f"{root}/ledger").collect())
    assert ledger == ["2023-03-01", "2023-03-02", "2023-03-04", "2023-03-06"]
    assert incremental_ingest(readings, root, f"{root}/ledger", "2023-03-09", "2023-03-02").count() == 0


def _trip(day: int, fare: float):
    t = dt.datetime(2020, 3, day, 12)
    return ("1", t, t, 1, 1.0, 1, "N", 1, 2, 1, fare, 0.0, 0.5, 1.0, 0.0, 0.3, fare + 1.8, 2.5)


def test_reload_replaces_only_chosen_dates(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = spark.createDataFrame([_trip(1, 5.0), _trip(2, 6.0), _trip(3, 7.0)], TRIPS_SCHEMA)
    load_fact(before, root)
    after = spark.createDataFrame([_trip(1, 50.0), _trip(2, 60.0), _trip(2, 61.0), _trip(3, 70.0)], TRIPS_SCHEMA)
    reload_dates(after, root, "2020-03-02", "2020-03-02")
    reload_dates(after, root, "2020-03-02", "2020-03-02")
    got = sorted((str(r.dt), r.fare_amount) for r in spark.read.parquet(root).collect())
    assert got == [("2020-03-01", 5.0), ("2020-03-02", 60.0), ("2020-03-02", 61.0), ("2020-03-03", 7.0)]


def test_reload_empties_dates_without_trips(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    load_fact(spark.createDataFrame([_trip(1, 5.0), _trip(2, 6.0), _trip(3, 7.0)], TRIPS_SCHEMA), root)
    after = spark.createDataFrame([_trip(3, 70.0)], TRIPS_SCHEMA)
    for _ in range(2):
        reload_dates(after, root, "2020-03-02", "2020-03-03")
        got = sorted((str(r.dt), r.fare_amount) for r in spark.read.parquet(root).collect())
        assert got == [("2020-03-01", 5.0), ("2020-03-03", 70.0)]


def test_report_is_one_sorted_file(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.range(200).select((F.col("id") % 7).alias("k"), F.col("id").alias("v")).repartition(5)
    write_report(df, f"{root}/report", ["k", "v"])
    files = glob.glob(f"{root}/report/part-*.csv")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()[1:]
    keys = [tuple(map(int, line.split(","))) for line in lines]
    assert keys == sorted(keys) and len(keys) == 200
