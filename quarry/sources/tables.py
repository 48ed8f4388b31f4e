"""Loading the Parquet tables a job reads, one folder per dataset."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; a declared schema skips footer inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether anything was written at ``path``; a storage error is raised, never taken for "nothing"."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet rows at ``path``, or none if nothing was written there yet."""
    return spark.read.schema(schema).parquet(path) if is_stored(spark, path) else spark.createDataFrame([], schema)
