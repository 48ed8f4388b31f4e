"""Structured Streaming line counts over arriving text files.

Running counts keep per-line state in the checkpoint (complete output mode),
so a restart resumes without losing or double-counting input.  Per-batch
counts carry no state; each micro-batch writes its counts to a folder named
by its batch id, so a retried batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def running_counts(lines: DataFrame) -> DataFrame:
    """Count per whole line (not per word) over the stream."""
    return lines.groupBy("value").agg(F.count(F.lit(1)).alias("count"))


def stream_running_counts(spark: SparkSession, source: str, out: str, checkpoint: str):
    """Start the running count; after each batch the complete table replaces ``out``."""
    lines = spark.readStream.text(source)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (
        running_counts(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_batch_counts(spark: SparkSession, source: str, out: str, checkpoint: str, schema: str,
                        key: str, files_per_batch: int = 1):
    """Count each distinct line within each micro-batch, tagged with the batch's ``key`` value."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).format("text").load(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(key, "value").agg(F.count(F.lit(1)).alias("count"))
        counts.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
