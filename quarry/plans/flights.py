"""Flight reports: busiest aircraft and routes, airport delays, a dashboard
table of flights with both airports, and per-airline reliability.

Each report aggregates the fact table before touching a dimension, so the
join sees one row per group; dimensions (airlines, airports) are broadcast
only after a bounded count proves them small.  The hub airport that carries a
tenth of all departures therefore never concentrates a shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.stats import safe_corr
from quarry.operators.ordering import bounded_broadcast
from quarry.session import run_path
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import load_table

DIMENSION_ROWS = 100_000


def top_aircraft(flights: DataFrame, k: int = 10) -> DataFrame:
    """Tail numbers ranked by the number of flights with a flight number."""
    return (
        flights.where(F.col("TAIL_NUMBER").isNotNull())
        .groupBy("TAIL_NUMBER")
        .agg(F.count("FLIGHT_NUMBER").alias("count"))
        .orderBy(F.col("count").desc(), F.col("TAIL_NUMBER").asc())
        .limit(k)
    )


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """Origin/destination pairs ranked by flights with a known aircraft."""
    return (
        flights.where(F.col("TAIL_NUMBER").isNotNull())
        .groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
        .agg(F.count(F.lit(1)).alias("tail_count"), F.avg("AIR_TIME").alias("avg_air_time"))
        .orderBy(
            F.col("tail_count").desc(),
            F.col("ORIGIN_AIRPORT").asc_nulls_first(),
            F.col("DESTINATION_AIRPORT").asc_nulls_first(),
        )
        .limit(k)
    )


def airport_delays(flights: DataFrame, worst: int = 1000) -> DataFrame:
    """Per origin: delay mean, min, max and the delay/weekday correlation."""
    return (
        flights.groupBy("ORIGIN_AIRPORT")
        .agg(
            F.avg("DEPARTURE_DELAY").alias("avg_delay"),
            F.min("DEPARTURE_DELAY").alias("min_delay"),
            F.max("DEPARTURE_DELAY").alias("max_delay"),
            safe_corr("DEPARTURE_DELAY", "DAY_OF_WEEK").alias("corr_delay2day_of_week"),
        )
        .where(F.col("max_delay") >= worst)
    )


def flight_details(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with airline name and both airports' country, name and coordinates."""
    airline_dim = bounded_broadcast(
        airlines.select(F.col("IATA_CODE").alias("AIRLINE"), F.col("AIRLINE").alias("AIRLINE_NAME")),
        DIMENSION_ROWS,
    )

    def airport_role(prefix: str, key: str) -> DataFrame:
        return bounded_broadcast(
            airports.select(
                F.col("IATA_CODE").alias(key),
                F.col("COUNTRY").alias(f"{prefix}_COUNTRY"),
                F.col("AIRPORT").alias(f"{prefix}_AIRPORT_NAME"),
                F.col("LATITUDE").alias(f"{prefix}_LATITUDE"),
                F.col("LONGITUDE").alias(f"{prefix}_LONGITUDE"),
            ),
            DIMENSION_ROWS,
        )

    return (
        flights.select("AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
        .join(airline_dim, "AIRLINE")
        .join(airport_role("ORIGIN", "ORIGIN_AIRPORT"), "ORIGIN_AIRPORT")
        .join(airport_role("DESTINATION", "DESTINATION_AIRPORT"), "DESTINATION_AIRPORT")
        .select(
            "AIRLINE_NAME",
            "TAIL_NUMBER",
            "ORIGIN_COUNTRY",
            "ORIGIN_AIRPORT_NAME",
            "ORIGIN_LATITUDE",
            "ORIGIN_LONGITUDE",
            "DESTINATION_COUNTRY",
            "DESTINATION_AIRPORT_NAME",
            "DESTINATION_LATITUDE",
            "DESTINATION_LONGITUDE",
        )
    )


def airline_reliability(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline: completed, diverted and cancelled counts, means and cancellation reasons.

    The aggregate runs first (partial per task, one row per airline after the
    shuffle), then joins the bounded airline dimension.
    """
    reason = F.col("CANCELLATION_REASON")
    per_code = flights.groupBy("AIRLINE").agg(
        F.count_if(~F.coalesce(F.col("CANCELLED") == 1, F.lit(False)) & ~F.coalesce(F.col("DIVERTED") == 1, F.lit(False))).alias("correct_count"),
        F.count_if(F.col("DIVERTED") == 1).alias("diverted_count"),
        F.count_if(F.col("CANCELLED") == 1).alias("cancelled_count"),
        F.avg("DISTANCE").alias("avg_distance"),
        F.avg("AIR_TIME").alias("avg_air_time"),
        F.count_if(reason == "A").alias("airline_issue_count"),
        F.count_if(reason == "B").alias("weather_issue_count"),
        F.count_if(reason == "C").alias("nas_issue_count"),
        F.count_if(reason == "D").alias("security_issue_count"),
    )
    names = bounded_broadcast(
        airlines.select(F.col("IATA_CODE").alias("AIRLINE"), F.col("AIRLINE").alias("AIRLINE_NAME")),
        DIMENSION_ROWS,
    )
    return per_code.join(names, "AIRLINE").select(
        "AIRLINE_NAME",
        "correct_count",
        "diverted_count",
        "cancelled_count",
        "avg_distance",
        "avg_air_time",
        "airline_issue_count",
        "weather_issue_count",
        "nas_issue_count",
        "security_issue_count",
    )


def _publish(spark: SparkSession, df: DataFrame, name: str, result_path: str | None) -> DataFrame:
    path = result_path or run_path(spark, "flights", name)
    write_parquet(df, path, mode="overwrite")
    return spark.read.parquet(path)


def top_aircraft_report(spark: SparkSession, data_dir: str, result_path: str | None = None, k: int = 10) -> DataFrame:
    """Read flights from Parquet, rank aircraft, replace the result Parquet."""
    return _publish(spark, top_aircraft(load_table(spark, data_dir, "flights"), k), "top_aircraft", result_path)


def top_routes_report(spark: SparkSession, data_dir: str, result_path: str | None = None, k: int = 10) -> DataFrame:
    return _publish(spark, top_routes(load_table(spark, data_dir, "flights"), k), "top_routes", result_path)


def airport_delay_report(spark: SparkSession, data_dir: str, result_path: str | None = None, worst: int = 1000) -> DataFrame:
    return _publish(spark, airport_delays(load_table(spark, data_dir, "flights"), worst), "airport_delays", result_path)


def flight_details_report(spark: SparkSession, data_dir: str, result_path: str | None = None) -> DataFrame:
    df = flight_details(
        load_table(spark, data_dir, "flights"),
        load_table(spark, data_dir, "airlines"),
        load_table(spark, data_dir, "airports"),
    )
    return _publish(spark, df, "flight_details", result_path)


def airline_reliability_report(spark: SparkSession, data_dir: str, result_path: str | None = None) -> DataFrame:
    df = airline_reliability(load_table(spark, data_dir, "flights"), load_table(spark, data_dir, "airlines"))
    return _publish(spark, df, "airline_reliability", result_path)


# DuckDB statements that state each report's result over the raw tables.

TOP_AIRCRAFT_SQL = """
SELECT TAIL_NUMBER, COUNT(FLIGHT_NUMBER) AS count
FROM flights WHERE TAIL_NUMBER IS NOT NULL
GROUP BY TAIL_NUMBER ORDER BY count DESC, TAIL_NUMBER LIMIT 10
"""

TOP_ROUTES_SQL = """
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, COUNT(*) AS tail_count, AVG(AIR_TIME) AS avg_air_time
FROM flights WHERE TAIL_NUMBER IS NOT NULL
GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT
ORDER BY tail_count DESC, ORIGIN_AIRPORT NULLS FIRST, DESTINATION_AIRPORT NULLS FIRST LIMIT 10
"""

AIRPORT_DELAYS_SQL = """
WITH g AS (
  SELECT ORIGIN_AIRPORT,
         AVG(DEPARTURE_DELAY) AS avg_delay,
         MIN(DEPARTURE_DELAY) AS min_delay,
         MAX(DEPARTURE_DELAY) AS max_delay,
         COUNT(*) FILTER (WHERE DEPARTURE_DELAY IS NOT NULL AND DAY_OF_WEEK IS NOT NULL) AS n,
         COVAR_POP(DEPARTURE_DELAY, DAY_OF_WEEK) AS cv,
         STDDEV_POP(CASE WHEN DAY_OF_WEEK IS NOT NULL THEN DEPARTURE_DELAY END) AS sx,
         STDDEV_POP(CASE WHEN DEPARTURE_DELAY IS NOT NULL THEN DAY_OF_WEEK END) AS sy
  FROM flights GROUP BY ORIGIN_AIRPORT)
SELECT ORIGIN_AIRPORT, avg_delay, min_delay, max_delay,
       CASE WHEN n >= 2 AND sx * sy > 0 THEN cv / (sx * sy) END AS corr_delay2day_of_week
FROM g WHERE max_delay >= 1000
"""

FLIGHT_DETAILS_SQL = """
SELECT a.AIRLINE AS AIRLINE_NAME, f.TAIL_NUMBER,
       o.COUNTRY AS ORIGIN_COUNTRY, o.AIRPORT AS ORIGIN_AIRPORT_NAME,
       o.LATITUDE AS ORIGIN_LATITUDE, o.LONGITUDE AS ORIGIN_LONGITUDE,
       d.COUNTRY AS DESTINATION_COUNTRY, d.AIRPORT AS DESTINATION_AIRPORT_NAME,
       d.LATITUDE AS DESTINATION_LATITUDE, d.LONGITUDE AS DESTINATION_LONGITUDE
FROM flights f
JOIN airlines a ON f.AIRLINE = a.IATA_CODE
JOIN airports o ON f.ORIGIN_AIRPORT = o.IATA_CODE
JOIN airports d ON f.DESTINATION_AIRPORT = d.IATA_CODE
"""

AIRLINE_RELIABILITY_SQL = """
SELECT a.AIRLINE AS AIRLINE_NAME,
       COUNT(*) FILTER (WHERE COALESCE(f.CANCELLED = 1, FALSE) = FALSE AND COALESCE(f.DIVERTED = 1, FALSE) = FALSE) AS correct_count,
       COUNT(*) FILTER (WHERE f.DIVERTED = 1) AS diverted_count,
       COUNT(*) FILTER (WHERE f.CANCELLED = 1) AS cancelled_count,
       AVG(f.DISTANCE) AS avg_distance,
       AVG(f.AIR_TIME) AS avg_air_time,
       COUNT(*) FILTER (WHERE f.CANCELLATION_REASON = 'A') AS airline_issue_count,
       COUNT(*) FILTER (WHERE f.CANCELLATION_REASON = 'B') AS weather_issue_count,
       COUNT(*) FILTER (WHERE f.CANCELLATION_REASON = 'C') AS nas_issue_count,
       COUNT(*) FILTER (WHERE f.CANCELLATION_REASON = 'D') AS security_issue_count
FROM flights f JOIN airlines a ON f.AIRLINE = a.IATA_CODE
GROUP BY f.AIRLINE, a.AIRLINE
"""


DELAY_CAUSES = ["AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY"]


def delay_causes(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline: delayed arrivals (15+ minutes) and the minutes attributed to each cause."""
    per_code = flights.groupBy("AIRLINE").agg(
        F.count_if(F.col("ARRIVAL_DELAY") >= 15).alias("delayed_arrivals"),
        *[F.sum(c).cast("long").alias(f"{c.lower()}_minutes") for c in DELAY_CAUSES],
    )
    names = bounded_broadcast(
        airlines.select(F.col("IATA_CODE").alias("AIRLINE"), F.col("AIRLINE").alias("AIRLINE_NAME")), DIMENSION_ROWS
    )
    return per_code.join(names, "AIRLINE").select(
        "AIRLINE_NAME", "delayed_arrivals", *[f"{c.lower()}_minutes" for c in DELAY_CAUSES]
    )


def airline_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_causes(load_table(spark, data_dir, "flights"), load_table(spark, data_dir, "airlines"))


AIRLINE_DELAY_CAUSES_SQL = """
SELECT a.AIRLINE AS AIRLINE_NAME, COUNT(*) FILTER (WHERE f.ARRIVAL_DELAY >= 15) AS delayed_arrivals,
       CAST(SUM(f.AIR_SYSTEM_DELAY) AS BIGINT) AS air_system_delay_minutes,
       CAST(SUM(f.SECURITY_DELAY) AS BIGINT) AS security_delay_minutes,
       CAST(SUM(f.AIRLINE_DELAY) AS BIGINT) AS airline_delay_minutes,
       CAST(SUM(f.LATE_AIRCRAFT_DELAY) AS BIGINT) AS late_aircraft_delay_minutes,
       CAST(SUM(f.WEATHER_DELAY) AS BIGINT) AS weather_delay_minutes
FROM flights f JOIN airlines a ON f.AIRLINE = a.IATA_CODE GROUP BY f.AIRLINE, a.AIRLINE
"""
