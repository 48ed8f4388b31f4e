"""Pump sensor statistics: summaries, moments, correlations, rolling extrema
and their principal components, histogram and box-plot data, samples, time
slices, hourly means, incremental daily loads and the table shape."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import date_spine, utc_date, utc_hour_key
from quarry.operators import stats
from quarry.session import run_path
from quarry.sources.sinks import write_daily_csv
from quarry.sources.tables import load_table, read_stored

CHANNELS = ["temperature", "voltage", "flowrate", "frequency", "hardness", "speed"]


def _sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sensor_log")


def sensor_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sensor(spark, data_dir)
    cols = {c: F.col(c) for c in CHANNELS}
    cols["ts"] = F.col("ts").cast("double")
    return stats.column_stats(df, cols)


def sensor_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.moments(_sensor(spark, data_dir), CHANNELS)


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(_sensor(spark, data_dir), CHANNELS)


def rolling_features(df: DataFrame, following: int = 10) -> DataFrame:
    return stats.rolling_extrema(df, ["ts", "reading_id"], CHANNELS, following, keep=["reading_id", "ts"])


def sensor_rolling_extrema(spark: SparkSession, data_dir: str, following: int = 10) -> DataFrame:
    return rolling_features(_sensor(spark, data_dir), following)


def principal_components(features: DataFrame, cols: list[str], k: int = 3) -> np.ndarray:
    """Unit eigenvectors of the sample covariance with the k largest eigenvalues, each
    signed so its largest-magnitude entry is positive (a cols x k matrix).

    Spark ML computes the covariance distributedly; only the small
    cols x k component matrix reaches the driver.
    """
    vec = VectorAssembler(inputCols=cols, outputCol="_f").transform(features.select(*cols))
    model = PCA(k=k, inputCol="_f").fit(vec)
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        if pc[np.argmax(np.abs(pc[:, j])), j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def project(features: DataFrame, cols: list[str], pc: np.ndarray, id_cols: list[str], prefix: str = "pc") -> DataFrame:
    """Uncentered projection on the components as native column arithmetic."""
    outs = []
    for j in range(pc.shape[1]):
        expr = F.lit(0.0)
        for i, c in enumerate(cols):
            expr = expr + F.col(c) * float(pc[i, j])
        outs.append(expr.alias(f"{prefix}{j + 1}"))
    return features.select(*id_cols, *outs)


def sensor_pca(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Rolling features projected on their first three principal components.

    The rolling features are checkpointed so the fit and the projection share
    one computation (and the plan's lineage is cut).
    """
    feats = rolling_features(_sensor(spark, data_dir)).checkpoint()
    cols = [c for c in feats.columns if c.endswith("_min") or c.endswith("_max")]
    return project(feats, cols, principal_components(feats, cols, k), ["reading_id"])


def sensor_histogram(spark: SparkSession, data_dir: str, column: str = "temperature", bins: int = 10) -> DataFrame:
    return stats.histogram(_sensor(spark, data_dir), column, bins)


def sensor_box_summary(spark: SparkSession, data_dir: str, column: str = "temperature", whisker: float = 1.5) -> DataFrame:
    return stats.box_summary(_sensor(spark, data_dir), column, whisker)


def sensor_box_summary_approx(spark: SparkSession, data_dir: str, column: str = "temperature", whisker: float = 1.5) -> DataFrame:
    return stats.box_summary_approx(_sensor(spark, data_dir), column, whisker)


def sensor_run_series(spark: SparkSession, data_dir: str, column: str = "temperature", fraction: float = 0.1,
                      seed: int = 42) -> DataFrame:
    """A keyed sample of non-missing readings, in time order."""
    df = _sensor(spark, data_dir).where(F.col(column).isNotNull())
    return (
        stats.keyed_sample(df, "reading_id", fraction, seed)
        .select("reading_id", "ts", F.col(column).cast("double").alias("value"))
        .orderBy("ts", "reading_id")
    )


def time_slice(df: DataFrame, column: str, lo: int, hi: int) -> DataFrame:
    """Non-missing readings with lo < ts <= hi, in time order (filter pushed to the scan)."""
    return (
        df.where((F.col("ts") > lo) & (F.col("ts") <= hi) & F.col(column).isNotNull())
        .select("reading_id", "ts", F.col(column).cast("double").alias("value"))
        .orderBy("ts", "reading_id")
    )


def sensor_time_slice(spark: SparkSession, data_dir: str, column: str = "temperature",
                      lo: int = 1678406400000, hi: int = 1678492800000) -> DataFrame:
    return time_slice(_sensor(spark, data_dir), column, lo, hi)


def hourly_means(df: DataFrame, value: str = "temperature") -> DataFrame:
    return df.groupBy("device_id", utc_hour_key(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg(value).alias(f"mean_{value}")
    )


def sensor_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_means(_sensor(spark, data_dir))


def sensor_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sensor(spark, data_dir)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


def incremental_ingest(readings: DataFrame, target: str, ledger: str, start: str, end: str, device=None) -> DataFrame:
    """Load one device's readings for unseen dates in [start, end] into date partitions.

    Candidate dates are the spine minus the ledger (an anti-join); rows of
    those dates are written with dynamic partition overwrite, and only dates
    actually written are appended to the ledger.  Returns the rows written.
    """
    spark = readings.sparkSession
    spine = date_spine(spark, start, end)
    todo = spine.join(read_stored(spark, ledger, "dt date"), "dt", "left_anti")
    dev = device if device is not None else readings.agg(F.min("device_id")).scalar()
    rows = (
        readings.where(F.col("device_id") == dev)
        .select(utc_date(F.col("ts")).alias("dt"), "reading_id", "ts", "temperature")
        .join(F.broadcast(todo), "dt", "left_semi")
    )
    staged_path = f"{target}/_staging/{run_path(spark, 'x').rsplit('/', 1)[-1]}"
    rows.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(f"{target}/data")
    staged.select("dt").distinct().write.mode("append").parquet(ledger)
    return staged.select("dt", "reading_id", "ts", "temperature")


def sensor_incremental_ingest(spark: SparkSession, data_dir: str, start: str = "2023-03-05", end: str = "2023-03-20",
                              root: str | None = None) -> DataFrame:
    """One run from an empty ledger; a second run with the same range writes nothing."""
    root = root or run_path(spark, "sensor_ingest")
    return incremental_ingest(_sensor(spark, data_dir), root, f"{root}/ledger", start, end)


# DuckDB statements for the sensor jobs that SQL can state.

SENSOR_COLUMN_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, COUNT({e}) AS n, MIN({e}) AS min, AVG({e}) AS mean, MAX({e}) AS max, "
    f"CASE WHEN COUNT({e}) >= 2 THEN STDDEV_SAMP({e}) END AS stddev FROM sensor_log"
    for c, e in [(c, f"CAST({c} AS DOUBLE)") for c in CHANNELS] + [("ts", "CAST(ts AS DOUBLE)")]
)

SENSOR_MOMENTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, COUNT(x) AS n,
       CASE WHEN COUNT(x) >= 2 AND STDDEV_SAMP(x) > 0 THEN SUM(POWER(x - m, 3)) / (COUNT(x) * POWER(STDDEV_SAMP(x), 3)) END AS skewness,
       CASE WHEN COUNT(x) >= 2 AND STDDEV_SAMP(x) > 0 THEN SUM(POWER(x - m, 4)) / (COUNT(x) * POWER(STDDEV_SAMP(x), 4)) END AS kurtosis
FROM (SELECT {c} AS x, AVG({c}) OVER () AS m FROM sensor_log)"""
    for c in CHANNELS
)

SENSOR_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND STDDEV_POP(CASE WHEN {b} IS NOT NULL THEN {a} END) * STDDEV_POP(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
            THEN COVAR_POP({a}, {b}) / (STDDEV_POP(CASE WHEN {b} IS NOT NULL THEN {a} END) * STDDEV_POP(CASE WHEN {a} IS NOT NULL THEN {b} END))
       END AS corr FROM sensor_log"""
    for i, a in enumerate(CHANNELS) for b in CHANNELS[i + 1:]
)

_FRAME = "OVER (ORDER BY ts, reading_id ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING)"
SENSOR_ROLLING_EXTREMA_SQL = (
    "SELECT * FROM (SELECT reading_id, ts, "
    + ", ".join(f"MIN({c}) {_FRAME} AS {c}_min, MAX({c}) {_FRAME} AS {c}_max" for c in CHANNELS)
    + " FROM sensor_log) WHERE "
    + " AND ".join(f"{c}_min IS NOT NULL" for c in CHANNELS)
)

SENSOR_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(temperature AS DOUBLE) AS x FROM sensor_log WHERE temperature IS NOT NULL),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM v HAVING COUNT(*) > 0),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE LEAST(CAST(FLOOR((x - b.lo) / ((b.hi - b.lo) / 10)) AS INTEGER) + 1, 10) END AS bin,
             COUNT(*) AS n FROM v, b GROUP BY 1)
SELECT CAST(s.bin AS INTEGER) AS bin, b.lo + (s.bin - 1) * ((b.hi - b.lo) / 10) AS lower, b.lo + s.bin * ((b.hi - b.lo) / 10) AS upper,
       COALESCE(c.n, 0) AS count
FROM (SELECT range AS bin FROM range(1, 11)) s CROSS JOIN b LEFT JOIN c ON c.bin = s.bin
"""

SENSOR_BOX_SUMMARY_SQL = """
WITH v AS (SELECT CAST(temperature AS DOUBLE) AS x FROM sensor_log WHERE temperature IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT q1, median, q3, iqr,
       (SELECT MIN(x) FROM v WHERE x >= lo_f) AS lower_whisker,
       (SELECT MAX(x) FROM v WHERE x <= hi_f) AS upper_whisker,
       (SELECT COUNT(*) FROM v WHERE x < lo_f OR x > hi_f) AS n_outliers
FROM f
"""

SENSOR_TIME_SLICE_SQL = """
SELECT reading_id, ts, CAST(temperature AS DOUBLE) AS value FROM sensor_log
WHERE ts > 1678406400000 AND ts <= 1678492800000 AND temperature IS NOT NULL
"""

SENSOR_HOURLY_MEANS_SQL = """
SELECT device_id, strftime(make_timestamp(ts * 1000), '%Y-%m-%dT%H') AS hour, COUNT(*) AS n_readings,
       AVG(temperature) AS mean_temperature
FROM sensor_log GROUP BY 1, 2
"""

SENSOR_TABLE_SHAPE_SQL = """
SELECT COUNT(*) AS n_rows, 9 AS n_columns,
       ['reading_id', 'device_id', 'ts', 'temperature', 'voltage', 'flowrate', 'frequency', 'hardness', 'speed'] AS column_names
FROM sensor_log
"""

SENSOR_INCREMENTAL_INGEST_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS dt, reading_id, ts, temperature FROM sensor_log
WHERE device_id = (SELECT MIN(device_id) FROM sensor_log)
  AND CAST(make_timestamp(ts * 1000) AS DATE) BETWEEN DATE '2023-03-05' AND DATE '2023-03-20'
"""


READING_DOCUMENT = (
    "dt date, items array<struct<timestamp: timestamp_ntz, readings: array<struct<station_id: string, value: double>>>>"
)


def station_series(docs: DataFrame, station: str) -> DataFrame:
    """(dt, time, temp) per item of nested reading documents, from the station's first reading;
    an item without a reading for the station keeps a NULL temperature.
    """
    items = docs.select("dt", F.explode("items").alias("item"))
    first = F.get(F.filter("item.readings", lambda r: r["station_id"] == station), 0)
    return items.select("dt", F.col("item.timestamp").alias("time"), first["value"].alias("temp"))


def load_station_days(spark: SparkSession, documents_dir: str, station: str, out: str, dates: list[str] | None = None) -> DataFrame:
    """Write the station's series as one CSV partition per date, and read all dates back.

    With ``dates`` only those are loaded; the partitions of all others stay as they are.
    """
    docs = spark.read.schema(READING_DOCUMENT).json(documents_dir)
    if dates is not None:
        docs = docs.where(F.col("dt").cast("string").isin(dates))
    write_daily_csv(station_series(docs, station), out)
    return spark.read.schema("time timestamp_ntz, temp double, dt date").option("header", True).csv(out).select("dt", "time", "temp")
