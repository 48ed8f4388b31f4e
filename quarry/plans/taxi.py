"""Taxi trips: a date-partitioned fact table with its dimensions, a vendor
summary view, monthly tip means, calendar keys, correlations and a reload of
chosen dates.

Raw trips arrive with a declared schema (no inference pass over the data).
The fact table is partitioned by pickup date so date filters prune files;
reloading a few dates rewrites only their partitions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.calendar import calendar_keys
from quarry.functions.stats import safe_corr
from quarry.session import run_path
from quarry.sources.sinks import create_dimension, materialize_view, write_partitioned, write_report
from quarry.sources.tables import read_stored, table_path

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.StringType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecode_id", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pulocation_id", T.IntegerType()),
        T.StructField("dolocation_id", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)

# Dimension rows of the trip record layout: vendors, rate codes, payment types.
VENDORS = [(1, "Creative Mobile Technologies"), (2, "VeriFone Inc")]
RATE_CODES = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
]
PAYMENT_TYPES = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

MEASURES = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trips with the declared schema."""
    return spark.read.schema(TRIPS_SCHEMA).parquet(path)


def fact_rows(trips: DataFrame) -> DataFrame:
    """Trip columns unchanged, payment_type renamed, plus the pickup date ``dt``."""
    return trips.withColumnRenamed("payment_type", "payment_type_id").withColumn(
        "dt", F.to_date("tpep_pickup_datetime")
    )


def load_fact(trips: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write the fact rows partitioned by pickup date."""
    return write_partitioned(fact_rows(trips), path, "dt", mode=mode)


def store_dimensions(spark: SparkSession, root: str, prefix: str = "taxi") -> list[str]:
    return [
        create_dimension(spark, f"{prefix}_dim_vendor", f"{root}/dim_vendor", VENDORS),
        create_dimension(spark, f"{prefix}_dim_rates", f"{root}/dim_rates", RATE_CODES),
        create_dimension(spark, f"{prefix}_dim_payment", f"{root}/dim_payment", PAYMENT_TYPES),
    ]


def taxi_trips_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load raw trips into a date-partitioned fact table plus three dimension tables."""
    root = target or run_path(spark, "taxi")
    trips = read_trips(spark, table_path(data_dir, "trips"))
    fact_path = load_fact(trips, f"{root}/fact_trips")
    store_dimensions(spark, root)
    return spark.read.schema(fact_rows(trips).schema).parquet(fact_path)


def reload_dates(trips: DataFrame, fact_path: str, start: str, end: str) -> DataFrame:
    """Rewrite the fact partitions of pickup dates in [start, end]; others stay as they are.

    A date in the range that no longer has trips is rewritten without rows.
    """
    in_range = F.col("dt").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    rows = fact_rows(trips).where(in_range)
    held = read_stored(trips.sparkSession, fact_path, rows.schema).where(in_range).select("dt").distinct()
    emptied = [r["dt"] for r in held.join(rows.select("dt"), "dt", "left_anti").collect()]
    write_partitioned(rows, fact_path, "dt", mode="overwrite")
    for day in emptied:
        rows.limit(0).drop("dt").write.mode("overwrite").parquet(f"{fact_path}/dt={day}")
    return rows


def trips_day_reload(
    spark: SparkSession, data_dir: str, start: str = "2020-03-01", end: str = "2020-03-07", target: str | None = None
) -> DataFrame:
    """Reload chosen pickup dates of the fact table and return the rows written.

    Without a target, the fact table is first built in a fresh folder so the
    reload has a table to act on.
    """
    trips = read_trips(spark, table_path(data_dir, "trips"))
    if target is None:
        target = run_path(spark, "taxi", "fact_trips")
        load_fact(trips, target)
    reload_dates(trips, target, start, end)
    return (
        spark.read.schema(fact_rows(trips).schema)
        .parquet(target)
        .where((F.col("dt") >= F.to_date(F.lit(start))) & (F.col("dt") <= F.to_date(F.lit(end))))
    )


def vendor_summary(trips: DataFrame) -> DataFrame:
    """Per non-empty vendor: mean passengers, trip distance range, mean total."""
    return (
        trips.where(F.col("vendor_id").isNotNull() & (F.col("vendor_id") != ""))
        .groupBy("vendor_id")
        .agg(
            F.avg("passenger_count").alias("avg_passenger_count"),
            F.min("trip_distance").alias("min_trip_distance"),
            F.max("trip_distance").alias("max_trip_distance"),
            F.avg("total_amount").alias("avg_total_amount"),
        )
    )


def vendor_summary_view(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The vendor summary as a named view and as a table copied from it."""
    root = target or run_path(spark, "taxi", "vendor_summary")
    summary = vendor_summary(read_trips(spark, table_path(data_dir, "trips")))
    table = materialize_view(summary, "taxi_vendor_summary_view", "taxi_vendor_summary", root)
    return spark.table(table)


def decode_payment(col) -> F.Column:
    """Payment code to name; NULL for codes outside the dimension."""
    mapping = F.create_map(*[x for code, name in PAYMENT_TYPES for x in (F.lit(code), F.lit(name))])
    return F.try_element_at(mapping, col)


def monthly_tips(trips: DataFrame, year: int = 2020) -> DataFrame:
    """Mean tip per pickup month and payment name, rounded half-up from exact cents."""
    cents = F.round(F.col("tip_amount") * 100).cast("long")
    grouped = (
        trips.where(
            (F.col("tpep_pickup_datetime") >= F.lit(f"{year}-01-01"))
            & (F.col("tpep_pickup_datetime") < F.lit(f"{year + 1}-01-01"))
            & F.col("payment_type").between(1, 6)
        )
        .groupBy(
            F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("month"),
            decode_payment(F.col("payment_type")).alias("payment_type"),
        )
        .agg(F.sum(cents).alias("cents"), F.count("tip_amount").alias("n"))
        .where(F.col("n") > 0)
    )
    # Whole numbers throughout: a quotient rounded on the way could tip a mean just under half a cent.
    mean_cents = F.signum("cents") * F.expr("(2 * abs(cents) + n) div (2 * n)")
    return grouped.select(
        "month", "payment_type", (mean_cents.cast("double") / 100).alias("tips_average_amount")
    )


def monthly_tips_report(spark: SparkSession, data_dir: str, result_path: str | None = None, year: int = 2020) -> DataFrame:
    """Monthly tip means written as one CSV file sorted by month, then payment type."""
    path = result_path or run_path(spark, "taxi", "monthly_tips")
    write_report(monthly_tips(read_trips(spark, table_path(data_dir, "trips")), year), path, ["month", "payment_type"])
    schema = "month string, payment_type string, tips_average_amount double"
    return spark.read.schema(schema).option("header", True).csv(path)


def trip_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_trips(spark, table_path(data_dir, "trips"))
    return calendar_keys(trips.select("tpep_pickup_datetime"), "tpep_pickup_datetime", "pickup")


def measure_correlations(trips: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Pearson correlation of every measure pair in one aggregate pass."""
    pairs = list(combinations(measures, 2))
    row = trips.agg(*[safe_corr(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)])
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"c{i}").alias("corr"))
                    for i, (a, b) in enumerate(pairs)
                ]
            )
        )
    )


def trip_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_correlations(read_trips(spark, table_path(data_dir, "trips")))


def population_covariance(df: DataFrame, x: str, y: str, names: tuple[str, str]) -> DataFrame:
    """Means, covariance and standard deviations, all divided by n, over complete pairs."""
    a, b = names
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias(f"mean_{a}"),
        F.avg(y).alias(f"mean_{b}"),
        F.covar_pop(x, y).alias("covariance"),
        F.stddev_pop(x).alias(f"std_{a}"),
        F.stddev_pop(y).alias(f"std_{b}"),
    )


def fare_tip_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_trips(spark, table_path(data_dir, "trips"))
    return population_covariance(trips, "fare_amount", "tip_amount", ("fare", "tip"))


def trip_vendor_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vendor values, NULL counting as one value."""
    trips = read_trips(spark, table_path(data_dir, "trips"))
    return trips.select("vendor_id").distinct().agg(F.count(F.lit(1)).alias("n_distinct"))


TRIP_FACT_SQL = """
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       ratecode_id, store_and_fwd_flag, pulocation_id, dolocation_id, payment_type AS payment_type_id,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, CAST(tpep_pickup_datetime AS DATE) AS dt
FROM trips
"""

TRIPS_DAY_RELOAD_SQL = TRIP_FACT_SQL + """
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-03-07'
"""

VENDOR_SUMMARY_SQL = """
SELECT vendor_id, AVG(passenger_count) AS avg_passenger_count, MIN(trip_distance) AS min_trip_distance,
       MAX(trip_distance) AS max_trip_distance, AVG(total_amount) AS avg_total_amount
FROM trips WHERE vendor_id IS NOT NULL AND vendor_id <> ''
GROUP BY vendor_id
"""

MONTHLY_TIPS_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type,
       ROUND(CAST(SUM(CAST(ROUND(tip_amount * 100) AS BIGINT)) AS DECIMAL(38,0)) / COUNT(tip_amount), 0) / 100.0
         AS tips_average_amount
FROM trips
WHERE year(tpep_pickup_datetime) = 2020 AND payment_type BETWEEN 1 AND 6
GROUP BY 1, 2 HAVING COUNT(tip_amount) > 0
"""

TRIP_CALENDAR_KEYS_SQL = """
SELECT tpep_pickup_datetime, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(dayofweek(tpep_pickup_datetime) AS INTEGER) AS weekday
FROM trips
"""

FARE_TIP_COVARIANCE_SQL = """
SELECT COUNT(*) AS n, AVG(fare_amount) AS mean_fare, AVG(tip_amount) AS mean_tip,
       COVAR_POP(fare_amount, tip_amount) AS covariance,
       STDDEV_POP(fare_amount) AS std_fare, STDDEV_POP(tip_amount) AS std_tip
FROM trips WHERE fare_amount IS NOT NULL AND tip_amount IS NOT NULL
"""

TRIP_VENDOR_DISTINCT_COUNT_SQL = """
SELECT COUNT(*) AS n_distinct FROM (SELECT DISTINCT vendor_id FROM trips)
"""

TRIP_MEASURE_CORRELATIONS_SQL = """
WITH pairs(col_a, col_b, x, y) AS (
  SELECT 'passenger_count', 'trip_distance', passenger_count, trip_distance FROM trips UNION ALL
  SELECT 'passenger_count', 'fare_amount', passenger_count, fare_amount FROM trips UNION ALL
  SELECT 'passenger_count', 'tip_amount', passenger_count, tip_amount FROM trips UNION ALL
  SELECT 'passenger_count', 'total_amount', passenger_count, total_amount FROM trips UNION ALL
  SELECT 'trip_distance', 'fare_amount', trip_distance, fare_amount FROM trips UNION ALL
  SELECT 'trip_distance', 'tip_amount', trip_distance, tip_amount FROM trips UNION ALL
  SELECT 'trip_distance', 'total_amount', trip_distance, total_amount FROM trips UNION ALL
  SELECT 'fare_amount', 'tip_amount', fare_amount, tip_amount FROM trips UNION ALL
  SELECT 'fare_amount', 'total_amount', fare_amount, total_amount FROM trips UNION ALL
  SELECT 'tip_amount', 'total_amount', tip_amount, total_amount FROM trips),
g AS (
  SELECT col_a, col_b, COUNT(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
         COVAR_POP(x, y) AS cv,
         STDDEV_POP(CASE WHEN y IS NOT NULL THEN x END) AS sx,
         STDDEV_POP(CASE WHEN x IS NOT NULL THEN y END) AS sy
  FROM pairs GROUP BY col_a, col_b)
SELECT col_a, col_b, CASE WHEN n >= 2 AND sx * sy > 0 THEN cv / (sx * sy) END AS corr FROM g
"""


def zone_hourly_demand(trips: DataFrame) -> DataFrame:
    """Pickups, mean distance and mean fare per pickup zone, date and hour (as written)."""
    t = F.col("tpep_pickup_datetime")
    return trips.where(t.isNotNull()).groupBy(
        "pulocation_id", F.to_date(t).alias("pickup_date"), F.hour(t).alias("pickup_hour")
    ).agg(
        F.count(F.lit(1)).alias("pickups"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def taxi_zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_hourly_demand(read_trips(spark, table_path(data_dir, "trips")))


TAXI_ZONE_HOURLY_DEMAND_SQL = """
SELECT pulocation_id, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       COUNT(*) AS pickups, AVG(trip_distance) AS avg_distance, AVG(fare_amount) AS avg_fare
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""
