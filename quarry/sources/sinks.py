"""Writers: Parquet, CSV, text, partitioned loads, catalog tables and JDBC.

Every writer returns the path or table it wrote so a job can read its own
output back (which also cuts the lineage of long plans).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Parquet sink; ``mode`` is overwrite, append, ignore or error."""
    df.write.mode(mode).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True) -> str:
    """CSV sink that keeps leading and trailing spaces and tells NULL from ''."""
    (
        df.write.mode(mode)
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_text(df: DataFrame, path: str, fmt: str | None = None, cols: list | None = None, mode: str = "overwrite") -> str:
    """One line per row, one file per partition; ``fmt`` formats ``cols`` with format_string."""
    if fmt is not None:
        df = df.select(F.format_string(fmt, *[F.col(c) for c in cols]).alias("value"))
    df.write.mode(mode).text(path)
    return path


def write_report(df: DataFrame, path: str, order: list, header: bool = True) -> str:
    """A small aggregate as exactly one sorted CSV file.

    Only for results whose size is bounded by their grouping keys (reports);
    the single partition is the point of the sink.
    """
    write_csv(df.repartition(1).sortWithinPartitions(*order), path, header=header)
    return path


def write_partitioned(df: DataFrame, path: str, partition_col: str, mode: str = "overwrite") -> str:
    """Write Parquet partitioned by ``partition_col``.

    The REBALANCE hint clusters rows by the partition value so each value is
    written by few tasks (few files), while adaptive execution splits a value
    that holds a large share of the rows across several tasks.  With dynamic
    overwrite only the partitions present in ``df`` are replaced.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return path


def save_table(df: DataFrame, table: str, path: str, mode: str = "overwrite") -> str:
    """A catalog table stored as Parquet at ``path``."""
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(table)
    return table


def refresh_table(df: DataFrame, table: str, path: str) -> str:
    """Create the table if missing, empty it and reload it; a rerun gives the same table."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], df.schema).write.format("parquet").option("path", path).saveAsTable(table)
    df.write.mode("overwrite").insertInto(table, overwrite=True)
    return table


def append_table(df: DataFrame, table: str, path: str) -> str:
    """Append rows to a catalog table, creating it on first use (append is the real save mode)."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.write.mode("append").insertInto(table)
    else:
        df.write.mode("append").format("parquet").option("path", path).saveAsTable(table)
    return table


def create_dimension(spark: SparkSession, table: str, path: str, rows: list[tuple[int, str]]) -> str:
    """Store a literal (id, name) dimension as a table."""
    dim = spark.createDataFrame(rows, "id int, name string")
    return save_table(dim, table, path)


def materialize_view(df: DataFrame, view: str, table: str, path: str) -> str:
    """Register ``df`` as a named view, then copy the view into a separate table."""
    spark = df.sparkSession
    df.createOrReplaceTempView(view)
    spark.table(view).write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)
    return table


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> str:
    """Bulk append to a database table through JDBC, with append as the save mode."""
    df.write.jdbc(url=url, table=table, mode="append", properties=properties or {})
    return table


def refresh_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> str:
    """Truncate and reload a database table, keeping its definition."""
    df.write.option("truncate", True).jdbc(url=url, table=table, mode="overwrite", properties=properties or {})
    return table


def write_daily_csv(df: DataFrame, path: str, dt: str = "dt") -> str:
    """One CSV partition per date; dates absent from ``df`` are left untouched."""
    (
        df.hint("rebalance", dt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy(dt)
        .csv(path)
    )
    return path
