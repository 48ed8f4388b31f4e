"""Landed API and XML feeds: paged JSON results, currency-rate documents in a
legacy charset, and a weekday lookup of article headings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.calendar import date_spine_between
from quarry.operators.relational import count_matching, top_by_array_size, weekday_lookup
from quarry.sources.files import read_json_pages, read_xml_rows
from quarry.sources.sinks import append_table, refresh_table

LOCATION_PAGE = T.StructType([
    T.StructField("info", T.StructType([T.StructField("count", T.LongType()), T.StructField("pages", T.LongType())])),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("residents", T.ArrayType(T.StringType())),
    ]))),
])

CHARACTER_PAGE = T.StructType([
    T.StructField("info", T.StructType([T.StructField("count", T.LongType()), T.StructField("pages", T.LongType())])),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("species", T.StringType()),
    ]))),
])

RATES_DOCUMENT = T.StructType([
    T.StructField("_Date", T.StringType()),
    T.StructField("Valute", T.ArrayType(T.StructType([
        T.StructField("_ID", T.StringType()),
        T.StructField("NumCode", T.StringType()),
        T.StructField("CharCode", T.StringType()),
        T.StructField("Nominal", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Value", T.StringType()),
    ]))),
])


def top_locations(spark: SparkSession, pages_dir: str, table: str, table_path: str, k: int = 3) -> DataFrame:
    """The k most populated locations from landed pages, reloaded into ``table`` (rerun-safe)."""
    locations = read_json_pages(spark, pages_dir, LOCATION_PAGE)
    top = top_by_array_size(locations, "residents", k, ["id", "name", "type"])
    refresh_table(top, table, table_path)
    return spark.table(table)


def api_status_count(spark: SparkSession, pages_dir: str, attribute: str = "status", value: str = "Dead") -> DataFrame:
    """Records of landed character pages whose attribute equals the value."""
    chars = read_json_pages(spark, pages_dir, CHARACTER_PAGE)
    return count_matching(chars, attribute, value).select(
        F.lit(attribute).alias("attribute"), F.lit(value).alias("value"), "n_matching"
    )


def parse_rates(spark: SparkSession, xml_dir: str, encoding: str = "windows-1251") -> DataFrame:
    """One row per currency: document date and the rate with its decimal comma made a dot."""
    docs = read_xml_rows(spark, xml_dir, "ValCurs", RATES_DOCUMENT, encoding)
    return docs.select(F.to_date("_Date", "dd.MM.yyyy").alias("rate_date"), F.explode("Valute").alias("v")).select(
        "rate_date",
        F.col("v._ID").alias("valute_id"),
        F.col("v.NumCode").try_cast("int").alias("num_code"),
        F.col("v.CharCode").alias("char_code"),
        F.col("v.Nominal").try_cast("int").alias("nominal"),
        F.col("v.Name").alias("name"),
        F.translate(F.col("v.Value"), ",", ".").try_cast("double").alias("value"),
    )


def xml_rates_load(spark: SparkSession, xml_dir: str, table: str, table_path: str) -> DataFrame:
    """Parse the landed rate documents and append them to a table; returns this run's rows."""
    rows = parse_rates(spark, xml_dir)
    append_table(rows, table, table_path)
    return rows


def weekday_headings(dates_bounds: DataFrame, articles: DataFrame) -> DataFrame:
    """Every date between the bounds except Sundays, with the heading whose id is the weekday."""
    return weekday_lookup(date_spine_between(dates_bounds, "start", "end"), articles)
