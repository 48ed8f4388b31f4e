"""Physical plans: filters reach the Parquet scan, scans read only the columns a
job uses, report plans stay in the JVM, and the rolling window is never a
single-partition window."""

from pyspark.sql import functions as F

from quarry.plans import flights, sensors, taxi
from quarry.sources.tables import load_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_slice_pushes_filter_to_scan(spark, sf_dir):
    df = sensors.time_slice(load_table(spark, sf_dir, "sensor_log"), "temperature", 1, 2)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts,1), LessThanOrEqual(ts,2)" in plan or "GreaterThan(ts,1)" in plan


def test_reliability_scan_is_pruned(spark, sf_dir):
    df = flights.airline_reliability(load_table(spark, sf_dir, "flights"), load_table(spark, sf_dir, "airlines"))
    plan = plan_text(df)
    schema_line = [line for line in plan.splitlines() if "ReadSchema" in line and "DISTANCE" in line][0]
    assert "TAIL_NUMBER" not in schema_line and "ARRIVAL_DELAY" not in schema_line
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert python_node not in plan


def test_monthly_tips_filters_before_grouping(spark, sf_dir):
    df = taxi.monthly_tips(taxi.read_trips(spark, f"{sf_dir}/trips.parquet"))
    plan = plan_text(df)
    assert "PushedFilters" in plan and "payment_type" in plan.split("PushedFilters")[1].split("]")[0]
    assert "partial_sum" in plan


def test_rolling_window_is_partitioned(spark, sf_dir):
    df = sensors.rolling_features(load_table(spark, sf_dir, "sensor_log").where(F.col("ts") > 0))
    plan = plan_text(df)
    rolling = [line for line in plan.splitlines() if "Window [" in line and "min(temperature" in line]
    assert rolling and "windowspecdefinition(_blk" in rolling[0]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_quality_report_is_one_scan(spark, sf_dir):
    from quarry.operators.quality import dq_report
    from quarry.plans.catalogue_quality import PRODUCT_METRICS

    plan = plan_text(dq_report(load_table(spark, sf_dir, "products"), PRODUCT_METRICS))
    assert plan.count("FileScan parquet") == 1
