"""Nearest neighbours of dense embeddings: exact (blocked matrix products) and
approximate (cells around fitted centres, searched as far as measured recall asks)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import top_k_per_key
from quarry.operators.ranking import block_top_k, dense_top_k
from quarry.sources.tables import load_table


def valid_vectors(df: DataFrame, id_col: str, vec: str) -> DataFrame:
    """Vectors that are present, non-empty, free of NULLs and of non-zero length, as doubles."""
    v = F.col(vec).cast("array<double>")
    return df.select(F.col(id_col).alias("id"), v.alias("v")).where(
        F.col("v").isNotNull()
        & (F.size("v") > 0)
        & ~F.exists("v", lambda x: x.isNull())
        & (F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x * x)) > 0)
    )


def neighbours(vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k most cosine-similar other vectors of every vector."""
    top = dense_top_k(vectors, "id", "v", vectors, "id", "v", k, exclude_self=True)
    return top.select(F.col("q").alias("vec_id"), "rank", F.col("item").alias("neighbour_id"), "score")


def _unit(v: Column) -> Column:
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.transform(v, lambda x: x / norm)


def _nearest_cells(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """For each vector the ``n`` cells with the most similar centres, nearest first."""
    return np.argsort(-(vectors @ centres.T), axis=1, kind="stable")[:, :n]


def cells_to_search(unit: DataFrame, centres: np.ndarray, k: int, recall: float, checked: int) -> int:
    """How many cells a query must visit so that ``recall`` of all true neighbours lie in them,
    measured on ``checked`` queries that are scored against every vector."""
    asked = unit.orderBy(F.xxhash64("id"), "id").limit(checked)
    true = dense_top_k(asked, "id", "u", unit, "id", "u", k, exclude_self=True)
    pairs = true.join(asked.select(F.col("id").alias("q"), F.col("u").alias("a")), "q").join(
        unit.select(F.col("id").alias("item"), F.col("u").alias("b")), "item").select("a", "b").toPandas()
    if pairs.empty:
        return 1
    near = np.vstack(pairs["a"]) @ centres.T
    cell = _nearest_cells(np.vstack(pairs["b"]), centres, 1)
    nearer = (near > np.take_along_axis(near, cell, axis=1)).sum(axis=1)
    return int(np.quantile(nearer, recall, method="higher")) + 1


def neighbours_approx(vectors: DataFrame, k: int = 10, recall: float = 0.95, fit_rows: int = 100_000, checked: int = 300,
                      block: int = 2048, seed: int = 11) -> DataFrame:
    """Approximate k nearest neighbours by cosine.

    Vectors are grouped into cells around centres fitted on at most ``fit_rows`` of them,
    and each is compared with the vectors of its nearest cells.  The number of cells to
    visit comes from measured recall, so it follows the data: few where vectors cluster,
    many where they are spread evenly.  A cell of over ``block`` vectors is cut into parts
    and its queries into slices, so no task holds more than a part.
    """
    spark = vectors.sparkSession
    unit = vectors.select("id", _unit(F.col("v")).alias("u"))
    kind = unit.schema["id"].dataType.simpleString()
    n = unit.count()
    if n == 0:
        return spark.createDataFrame([], f"vec_id {kind}, rank int, neighbour_id {kind}, score double")
    sample = unit.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(fit_rows).select(array_to_vector("u").alias("features"))
    model = KMeans(k=max(2, round(n**0.5 / 2)), seed=seed, maxIter=10, distanceMeasure="cosine").fit(sample)
    centres = np.vstack(model.clusterCenters())
    visited = cells_to_search(unit, centres, k, recall, checked)

    def place(n_cells: int):
        def assign(batches):
            for batch in batches:
                if len(batch):
                    yield batch.assign(cells=list(_nearest_cells(np.vstack(batch["u"]), centres, n_cells)))
        return unit.mapInPandas(assign, f"id {kind}, u array<double>, cells array<int>").select("id", "u", F.explode("cells").alias("cell"))

    own = place(1)
    parts = own.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    slices = -(-n * visited // (len(centres) * 50 * block))
    items = own.join(parts, "cell").select(
        "cell", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
        F.lit(False).alias("asks"), "id", "u")
    queries = place(visited).join(parts, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias("slice"), F.lit(True).alias("asks"), "id", "u")
    group = ["cell", "part", "slice"]

    def search(batches):
        current, ids, held = None, [], []
        for batch in batches:
            for key, rows in batch.groupby(group, sort=False):
                if key != current:
                    current, ids, held = key, [], []
                stored, asked = rows[~rows["asks"]], rows[rows["asks"]]
                if len(stored):
                    ids.extend(stored["id"])
                    held.append(np.vstack(stored["u"]))
                if len(asked):
                    found = block_top_k(asked["id"].tolist(), np.vstack(asked["u"]), None, ids, np.vstack(held), k, True)
                    yield pd.DataFrame(found, columns=["vec_id", "neighbour_id", "score"])

    # The vectors of a part come before the queries that are compared with them.
    met = items.unionByName(queries).repartition(*group).sortWithinPartitions(*group, "asks")
    found = met.mapInPandas(search, f"vec_id {kind}, neighbour_id {kind}, score double")
    ranked = top_k_per_key(found, ["vec_id"], [F.round("score", 6).desc(), F.col("neighbour_id").asc()], k)
    return ranked.select("vec_id", F.col("rank").cast("int"), "neighbour_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return neighbours(valid_vectors(load_table(spark, data_dir, "embeddings"), "vec_id", "embedding"), k)


def embedding_neighbours_approx(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return neighbours_approx(valid_vectors(load_table(spark, data_dir, "embeddings"), "vec_id", "embedding"), k)


EMBEDDING_NEIGHBOURS_SQL = """
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) > 0 AND list_count(embedding) = len(embedding)),
u AS (SELECT vec_id, e, sqrt(list_sum([x * x FOR x IN e])) AS n FROM v),
w AS (SELECT * FROM u WHERE n > 0),
s AS (SELECT a.vec_id, b.vec_id AS neighbour_id, list_dot_product(a.e, b.e) / (a.n * b.n) AS score
      FROM w a JOIN w b ON a.vec_id <> b.vec_id),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 6) DESC, neighbour_id) AS rank FROM s)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbour_id, score FROM r WHERE rank <= 10
"""
