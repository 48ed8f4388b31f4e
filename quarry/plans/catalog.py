"""Jobs over the order, customer and part tables: positional pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.relational import zip_by_position
from quarry.sources.tables import load_table


def customer_part_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The i-th customer (by key) paired with the i-th part (by key)."""
    return zip_by_position(
        load_table(spark, data_dir, "customer"), load_table(spark, data_dir, "part"), ["c_custkey"], ["p_partkey"]
    )


ZIP_BY_POSITION_SQL = """
SELECT a.pos, a.c_custkey, b.p_partkey FROM
  (SELECT c_custkey, row_number() OVER (ORDER BY c_custkey) - 1 AS pos FROM customer) a
  JOIN (SELECT p_partkey, row_number() OVER (ORDER BY p_partkey) - 1 AS pos FROM part) b USING (pos)
"""


LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of line-item measures over complete pairs, one pass."""
    from quarry.operators.stats import correlation_matrix

    return correlation_matrix(load_table(spark, data_dir, "lineitem"), LINEITEM_MEASURES)


def part_name_word_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the part names (split on single spaces) with the sorted list of its lengths,
    one entry per occurrence."""
    from pyspark.sql import functions as F

    from quarry.functions.text import split_spaces
    from quarry.operators.relational import group_collect

    words = load_table(spark, data_dir, "part").select(F.explode(split_spaces(F.col("p_name"))).alias("word"))
    return group_collect(words.select("word", F.char_length("word").alias("length")), "word", "length")


def customer_csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write customers as header CSV and read them back with the declared schema."""
    from quarry.session import run_path
    from quarry.sources.files import read_csv_typed
    from quarry.sources.sinks import write_csv

    customers = load_table(spark, data_dir, "customer")
    target = path or run_path(spark, "catalog", "customer_csv")
    write_csv(customers, target, header=True)
    return read_csv_typed(spark, target, customers.schema, header=True)


LINEITEM_CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND STDDEV_POP(CASE WHEN {b} IS NOT NULL THEN {a} END) * STDDEV_POP(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
            THEN COVAR_POP({a}, {b}) / (STDDEV_POP(CASE WHEN {b} IS NOT NULL THEN {a} END) * STDDEV_POP(CASE WHEN {a} IS NOT NULL THEN {b} END))
       END AS corr FROM lineitem"""
    for i, a in enumerate(LINEITEM_MEASURES) for b in LINEITEM_MEASURES[i + 1:]
)

PART_NAME_WORD_LENGTHS_SQL = """
SELECT word, list(CAST(length(word) AS INTEGER) ORDER BY length(word)) AS lengths
FROM (SELECT unnest(string_split(p_name, ' ')) AS word FROM part WHERE p_name IS NOT NULL) GROUP BY word
"""

CUSTOMER_CSV_ROUND_TRIP_SQL = "SELECT * FROM customer"
