"""Streams over small files written by the test: restarts neither lose nor repeat input."""

import datetime as dt
import os
import tempfile

import pytest

from quarry.sources.tables import read_stored
from quarry.streaming.counts import stream_batch_counts, stream_running_counts


def _write(path: str, name: str, lines: list[str]) -> None:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_running_counts_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, cp = f"{root}/in", f"{root}/out", f"{root}/cp"
    _write(src, "a.txt", ["click", "view", "click", "Click "])
    stream_running_counts(spark, src, out, cp).awaitTermination()
    _write(src, "b.txt", ["view", "click"])
    stream_running_counts(spark, src, out, cp).awaitTermination()
    stream_running_counts(spark, src, out, cp).awaitTermination()
    got = {r.value: r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {"click": 3, "view": 2, "Click ": 1}


def test_batch_counts_keep_batches_apart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{root}/in"
    _write(f"{src}/batch_day=2024-01-01", "d1.txt", ["x", "x", "y"])
    _write(f"{src}/batch_day=2024-01-02", "d2.txt", ["x"])
    stream_batch_counts(spark, src, f"{root}/out", f"{root}/cp", "value string, batch_day date", "batch_day").awaitTermination()
    got = sorted((str(r.batch_day), r.value, r["count"]) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [("2024-01-01", "x", 2), ("2024-01-01", "y", 1), ("2024-01-02", "x", 1)]


def test_only_a_missing_path_counts_as_empty(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert read_stored(spark, f"{root}/none", "a int").count() == 0
    with pytest.raises(Exception, match="nosuchstore"):
        read_stored(spark, "nosuchstore://bucket/log", "a int")
