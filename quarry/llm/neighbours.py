"""Approximate nearest neighbours by multiprobe hashing.

A hash function projects a vector on a random direction and cuts the line into
slices; Gaussian directions keep near vectors near.  Several functions make a table.
A near vector often lies one slice off, so a query also visits the buckets beside its
own, in the order in which they are likely to hold a near vector: by the sum of the
squared distances to the borders that have to be crossed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import staged
from quarry.operators.ordering import top_k_per_key
from quarry.sources.tables import load_table


@dataclass(frozen=True)
class Hashing:
    """Tables, functions per table, slice width for unit vectors, and the buckets visited per table.

    On evenly spread vectors, whose fifth neighbour is hardly nearer than the
    hundredth, these find over nine tenths of the true neighbours.
    """

    tables: int = 8
    functions: int = 8
    width: float = 1.5
    probes: int = 656
    seed: int = 7


def _candidates(rows: np.ndarray, queries: np.ndarray, how: Hashing) -> np.ndarray:
    """For unit vectors, True where any table leads query i to row j."""
    steps = np.array(list(product((0, -1, 1), repeat=how.functions)))
    place = 64 ** np.arange(how.functions)
    random = np.random.default_rng((how.seed, rows.shape[1]))
    found = np.zeros((len(queries), len(rows)), bool)
    for _ in range(how.tables):
        directions, shift = random.standard_normal((rows.shape[1], how.functions)), random.random(how.functions)
        buckets, member = np.unique((np.floor(rows @ directions / how.width + shift).astype(np.int64) + 32) @ place, return_inverse=True)
        at = queries @ directions / how.width + shift
        home = np.floor(at)
        below, above = (at - home) ** 2, (home + 1 - at) ** 2
        cost = below @ (steps == -1).T + above @ (steps == 1).T
        visited = np.argsort(cost, axis=1, kind="stable")[:, : how.probes]
        codes = (home.astype(np.int64) + 32) @ place
        shifts = steps @ place
        for i, probes in enumerate(visited):
            near = np.searchsorted(buckets, wanted := codes[i] + shifts[probes])
            near = near[buckets[np.minimum(near, len(buckets) - 1)] == wanted] if len(buckets) else near
            hit = np.zeros(len(buckets), bool)
            hit[near[near < len(buckets)]] = True
            found[i] |= hit[member]
    return found


def _nearest(rows: pd.DataFrame, queries: pd.DataFrame, k: int, how: Hashing) -> pd.DataFrame:
    """The k nearest candidates of each query among some rows, by cosine in double precision."""
    x, q = (np.vstack(d["v"].to_numpy()).astype(np.float64) for d in (rows, queries))
    unit, unit_q = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (x, q))
    ids, query_ids, out = rows["id"].to_numpy(), queries["id"].to_numpy(), []
    norms = np.sqrt((x * x).sum(1))
    for start in range(0, len(q), 256):
        found = _candidates(unit, unit_q[start : start + 256], how)
        for i, row in enumerate(found, start):
            near = np.flatnonzero(row & (ids != query_ids[i]))
            rough = unit[near] @ unit_q[i]
            if len(near) > k:  # with all that may tie for the last place
                near = near[rough >= np.partition(rough, -k)[-k] - 1e-9]
            exact = (x[near] * q[i]).sum(1) / (norms[near] * np.sqrt((q[i] * q[i]).sum()))
            best = np.lexsort((ids[near], -exact))[:k]
            out.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(out, ignore_index=True)


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v) of the rows with a key and a vector of finite numbers, not all zero."""
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0)
    )


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5,
                       how: Hashing = Hashing(), rows_each: int = 10_000, queries_each: int = 4_000) -> DataFrame:
    """The ``k`` nearest other rows of each query row: (query_id, rank, vec_id, score).

    Rows and queries are dealt at random to blocks of bounded size, and each task looks
    up one block of queries in the hash tables of one block of rows; only its ``k`` best
    per query leave it.  Equal scores rank by the smaller id.  Vectors that are NULL,
    zero or hold NULL or non-finite numbers take no part, and vectors of different
    length are never compared.  Rows that repeat an id are all candidates.
    """
    valid = staged(usable_vectors(vectors, key, vector).withColumn("dim", F.size("v")), "vectors")
    ids = vectors.where(is_query).select(F.col(key).cast("long").alias("id")).distinct()
    queries = staged(valid.join(ids, "id", "left_semi").dropDuplicates(["id", "v"]), "queries")
    row_blocks = max(1, -(-valid.count() // rows_each))
    query_blocks = max(1, -(-queries.count() // queries_each))

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id", "v"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def meet(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return _nearest(rows, asked, k, how)

    blocks = ["dim", "r", "q"]
    found = dealt(valid, "r", row_blocks, "q", query_blocks).groupBy(*blocks).cogroup(
        dealt(queries, "q", query_blocks, "r", row_blocks).groupBy(*blocks)
    ).applyInPandas(meet, "query_id long, vec_id long, score double")
    ranked = top_k_per_key(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    return nearest_neighbours(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
