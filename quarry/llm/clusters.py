"""Centroid clustering of vectors whose columns are dealt over the tasks.

A task holds one block of columns of many vectors and the same columns of the
centroids.  It works out its part of each distance; adding the parts by vector gives
the whole distance and so the nearest centroid.  The choice goes back to the column
blocks, and each updates its own columns of the centroids.  So neither the vectors nor
the centroids ever have to fit into one task with all their columns.

Components are whole numbers, so sums don't depend on their order and every run gives
the same clusters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import staged
from quarry.sources.tables import load_table

#: Larger components count as this one; squares then still add up exactly in 64 bits.
LARGEST = 1 << 27
_CELLS = 1 << 19
_BLOCK = "block long, columns int, ids array<string>, cells binary"


@dataclass
class Clusters:
    """``assigned`` has (key, cluster, distance) of every vector that took part; ``centroids`` one row per cluster."""

    assigned: DataFrame
    centroids: np.ndarray


def usable(vectors: DataFrame, vector: str, size: int) -> DataFrame:
    """The rows whose vector has ``size`` components, none of them NULL, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) == size) & finite)


def whole_numbers(rows: np.ndarray, scale: float) -> np.ndarray:
    return np.clip(np.floor(scale * rows.astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)


def _column_blocks(vectors: DataFrame, size: int, width: int, scale: float) -> DataFrame:
    """(block, columns, ids, cells): some hundred or thousand vectors by ``width`` of their columns.

    Only the first columns of a block carry the ids.
    """
    each = max(1, _CELLS // size)

    def cut(batches):
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, len(batch), each):
                part = batch.iloc[at : at + each]
                cells = whole_numbers(np.stack(part["v"].to_numpy()), scale).astype(np.int32)
                yield pd.DataFrame({
                    "block": block, "columns": range(0, size, width),
                    "ids": [part["id"].tolist()] + [None] * ((size - 1) // width),
                    "cells": [np.ascontiguousarray(cells[:, c : c + width]).tobytes() for c in range(0, size, width)],
                })
                block += 1

    return vectors.mapInPandas(cut, _BLOCK)


def _cells(data: bytes, size: int, width: int, columns: int) -> np.ndarray:
    return np.frombuffer(data, np.int32).reshape(-1, min(width, size - columns)).astype(np.int64)


def _nearest(blocks: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """(block, ids, cluster, distance) with one array entry per vector; ties go to the smaller cluster."""
    k, size = centroids.shape

    def partial(batches):
        for batch in batches:
            parts = []
            for columns, data in zip(batch["columns"], batch["cells"], strict=True):
                x, c = _cells(data, size, width, columns), centroids[:, columns : columns + width]
                parts.append(np.stack([np.square(x - row).sum(axis=1) for row in c]).tobytes())
            yield batch[["block", "ids"]].assign(part=parts)

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, np.int64) for p in group["part"]).reshape(k, -1)
        cluster = total.argmin(axis=0)
        ids = next(x for x in group["ids"] if x is not None)
        return pd.DataFrame({"block": group["block"].iloc[:1], "ids": [ids], "cluster": [cluster.astype(np.int32)],
                             "distance": [total[cluster, np.arange(total.shape[1])]]})

    parts = blocks.mapInPandas(partial, "block long, ids array<string>, part binary")
    return parts.groupBy("block").applyInPandas(add, "block long, ids array<string>, cluster array<int>, distance array<long>")


def _moved(blocks: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """The centroids after one round; those without vectors stay where they are."""
    k, size = centroids.shape
    chosen = _nearest(blocks, centroids, width).select(F.col("block").alias("_block"), "cluster")

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for columns, data, cluster in zip(batch["columns"], batch["cells"], batch["cluster"], strict=True):
                x = _cells(data, size, width, columns)
                total = sums.setdefault(columns, np.zeros((k, x.shape[1] + 1), np.int64))
                np.add.at(total, np.asarray(cluster), np.c_[x, np.ones(len(x), np.int64)])
        if sums:
            yield pd.DataFrame({"columns": list(sums), "total": [t.tobytes() for t in sums.values()]})

    def update(group: pd.DataFrame) -> pd.DataFrame:
        columns = int(group["columns"].iloc[0])
        total = sum(np.frombuffer(t, np.int64) for t in group["total"]).reshape(k, -1)
        old, count = centroids[:, columns : columns + width], total[:, -1:]
        new = np.where(count > 0, total[:, :-1] // np.maximum(count, 1), old)
        return pd.DataFrame({"columns": [columns], "part": [np.ascontiguousarray(new).tobytes()]})

    sums = blocks.join(chosen, F.col("block") == F.col("_block")).select("columns", "cells", "cluster").mapInPandas(
        add, "columns int, total binary")
    parts = sums.groupBy("columns").applyInPandas(update, "columns int, part binary").orderBy("columns").collect()
    return np.concatenate([np.frombuffer(p["part"], np.int64).reshape(k, -1) for p in parts], axis=1)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: float = 64, width: int = 16,
                    key: str = "vec_id", vector: str = "embedding", seed: int = 1) -> Clusters:
    """Put every vector into one of ``k`` clusters.

    Components are scaled and rounded down to whole numbers.  The first centroids are the
    vectors whose keys have the smallest hashes with ``seed``; of rows with one key the
    smallest vector comes first, and NULL keys come last.  Vectors of another size than
    ``size``, or with a NULL or non-finite component, take no part.  With fewer than
    ``k`` vectors there are as many clusters as vectors, and none without any.  Repeated
    rows count each time.  ``width`` columns are held by one task at a time.
    """
    rows = usable(vectors, vector, size).select(F.col(key).cast("string").alias("id"), F.col(vector).alias("v"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), "id"), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "v").limit(k).select("v").collect()
    spark, kind = vectors.sparkSession, vectors.schema[key].dataType
    if not first:
        none = spark.createDataFrame([], "cluster int, distance long").select(F.lit(None).cast(kind).alias(key), "cluster", "distance")
        return Clusters(none, np.zeros((0, size), np.int64))
    centroids = whole_numbers(np.array([r["v"] for r in first]), scale)
    blocks = staged(_column_blocks(rows, size, width, scale), "column_blocks")
    for _ in range(rounds):
        centroids = _moved(blocks, centroids, width)
    found = _nearest(blocks, centroids, width).select(F.explode(F.arrays_zip("ids", "cluster", "distance")).alias("x"))
    assigned = found.select(F.col("x.ids").cast(kind).alias(key), F.col("x.cluster").alias("cluster"), F.col("x.distance").alias("distance"))
    return Clusters(staged(assigned, "clusters"), centroids)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it is from the centroid, and how tight its cluster and the whole are."""
    found = cluster_vectors(load_table(spark, data_dir, "embeddings"))
    names = [(i, ",".join(map(str, c))) for i, c in enumerate(found.centroids.tolist())]
    centroids = spark.createDataFrame(names, "cluster int, components string")
    spread = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = found.assigned.agg(F.sum("distance").alias("inertia"))
    facts = centroids.join(spread, "cluster").join(F.broadcast(whole)).select(
        "cluster", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
    return found.assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
