"""Intake of the supplier's product feed: good rows into the catalogue, the others into quarantine.

The feed comes as text files, one record per line, each file with a header line.  A
record may hold line breaks, so records end with a character of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.files import external_csv_table, lines_to_table, read_text
from quarry.sources.sinks import refresh_table

PRODUCT_COLUMNS = (
    "id bigint, vendor_code string, name string, type string, label string, price double, discount double, "
    "available_count int, preorder_count int"
)
#: The ASCII record separator.
RECORD_END = "\x1e"


def feed_header(schema: str = PRODUCT_COLUMNS) -> str:
    return ",".join(T.StructType.fromDDL(schema).names)


def broken_rules(repeated: Column, names: list[str]) -> Column:
    """The rules that a row breaks, in a fixed order; a missing value breaks no other rule."""
    rules = [(f"missing {c}", F.col(c).isNull()) for c in names]
    rules += [("repeated id", repeated), ("discount less than 0", F.col("discount") < 0), ("discount more than 100", F.col("discount") > 100),
              ("available_count less than 0", F.col("available_count") < 0), ("preorder_count less than 0", F.col("preorder_count") < 0)]
    return F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules]))


def take_in_products(spark: SparkSession, feed_dir: str, database: str, tables_dir: str, schema: str = PRODUCT_COLUMNS) -> DataFrame:
    """Check the landed feed and store it as ``accepted_products`` and ``quarantined_products`` of the database.

    Returns every row of the feed with the rules it breaks.  Empty text is a missing
    value.  ``database`` names one intake; a rerun of it gives the same tables.
    """
    header = feed_header(schema)
    names = header.split(",")
    options = {"lineSep": RECORD_END, "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    external_csv_table(spark, database, "product_feed", schema, feed_dir, options)
    repeated = spark.sql(f"SELECT id AS repeated_id FROM {database}.product_feed WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1")
    rows = lines_to_table(read_text(spark, feed_dir, RECORD_END), header, schema)
    texts = {f.name for f in T.StructType.fromDDL(schema) if f.dataType == T.StringType()}
    filled = rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c) for c in names])
    checked = filled.join(repeated, F.col("id") == F.col("repeated_id"), "left").withColumn(
        "broken_rules", broken_rules(F.col("repeated_id").isNotNull(), names)).drop("repeated_id")
    good = F.size("broken_rules") == 0
    accepted = refresh_table(checked.where(good).drop("broken_rules"), f"{database}.accepted_products", f"{tables_dir}/accepted_products")
    quarantined = refresh_table(checked.where(~good), f"{database}.quarantined_products", f"{tables_dir}/quarantined_products")
    return spark.table(accepted).withColumn("broken_rules", F.array().cast("array<string>")).unionByName(spark.table(quarantined))
