"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_path

#: Characters that separate words: ASCII blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: The folder of each table that ``staged`` wrote.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The reread table has no lineage, so a lost executor never repeats the work
    behind it, it is computed once however often it is used, and its file size
    lets the planner choose the join strategy.  Its shuffle files go as soon as it is
    written, so the disks hold those of one step at a time.  ``batch_bytes`` bounds the
    batches that Python functions get meanwhile; by default the session's setting does.
    """
    spark = df.sparkSession
    path = run_path(spark, "llm", name)
    meanwhile = {_REMOVE_SHUFFLES: "true"} | ({_BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {key: spark.conf.get(key) for key in meanwhile}
    for key, value in meanwhile.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``staged`` wrote, once all that is made of them is written itself."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_training_part(doc_id: str | Column) -> Column:
    """True for the four fifths of the ids from which labels may be learnt."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % 5 != 0, F.lit(False))


def partitions_for(spark: SparkSession, rows: int, rows_each: int) -> int:
    """Partitions that hold about ``rows_each`` rows, and no fewer than the session's setting."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_each))


def labelled_sample(labels: DataFrame, key: str, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids of the training part, as (_key, _label).

    The same ids come back on every run: those with the smallest hashes.  An id with
    several labels counts with the smallest, and NULL ids and labels are left out.
    """
    known = labels.where(in_training_part(key) & F.col(key).isNotNull() & F.col(label).isNotNull())
    return (
        known.groupBy(F.col(key).alias("_key")).agg(F.min(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key").limit(max_rows)
    )


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The batches of a partition sorted by ``keys``, cut anew so that no group spans two."""
    held = None
    for batch in batches:
        if batch.empty:
            continue
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = np.logical_and.reduce([(held[k] == held[k].iloc[-1]).to_numpy() for k in keys])
        if not last.all():
            yield held[~last].reset_index(drop=True)
            held = held[last].reset_index(drop=True)
    if held is not None:
        yield held
