"""What a landed text feed holds, before anyone declares its schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import read_csv_inferred

_WHOLE = r"^[+-]?\d+$"
_NUMBER = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity|Inf)$"
_TIME = r"^\d{4,}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}"


def _fits(value: Column) -> dict[str, Column]:
    """The types that can hold a text value, narrowest first."""
    whole = value.rlike(_WHOLE)
    return {
        "int": whole & value.try_cast("int").isNotNull(),
        "bigint": whole & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(_NUMBER),
        "timestamp": value.rlike(_TIME) & value.try_cast("timestamp_ntz").isNotNull(),
    }


def _as_number(value: Column) -> Column:
    """One spelling per number: 7, 07 and 7.0 are the same, and so are 0.0 and -0.0."""
    number = value.try_cast("double")
    small = F.abs(number) < 2.0**53
    whole = F.when(small & (number == F.floor(number)), number.cast("bigint").cast("string"))
    return F.when(value.rlike(_NUMBER), F.coalesce(whole, value.try_cast("bigint").cast("string"), number.cast("string"))).otherwise(value)


def profile_text(rows: DataFrame, exact: list[str] = ()) -> DataFrame:
    """One row per text column: type found, missing values, distinct values and rows with the most frequent one.

    The type is the first of int, bigint, double and timestamp that fits every value,
    else string, and NULL for a column without values.  Empty text counts as missing.
    Numbers are told apart by value, except in the columns named in ``exact``.

    The rows are read once.  Each task adds up its own values first, so a frequent value
    crosses the network once per task, and types are found from the different values.
    """
    cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                               F.nullif(F.col(f"`{c}`"), F.lit("")).alias("text"), F.lit(c in exact).alias("exact"))
                      for i, c in enumerate(rows.columns)])
    counted = rows.select(F.inline(cells)).groupBy("position", "column_name", "exact", "text").agg(F.count(F.lit(1)).alias("n"))
    checks = _fits(F.col("text"))
    same = counted.withColumn("value", F.when(F.col("exact"), F.col("text")).otherwise(_as_number(F.col("text")))).groupBy(
        "position", "column_name", "value").agg(F.sum("n").alias("n"), *[F.min(F.when(F.col("text").isNotNull(), fit)).alias(name) for name, fit in checks.items()])
    found = F.coalesce(*[F.when(F.min(name), F.lit(name)) for name in checks], F.when(F.count("value") > 0, "string"))
    known = F.col("value").isNotNull()
    return same.groupBy("position", "column_name").agg(
        found.alias("found_type"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("n_missing"),
        F.count("value").alias("n_distinct"), F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).alias("top_count"))


def profile_csv(spark: SparkSession, path: str, exact: list[str] = ()) -> DataFrame:
    """``profile_text`` of landed CSV files with a header line."""
    return profile_text(read_csv_inferred(spark, path, infer=False), exact)
