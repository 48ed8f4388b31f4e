"""Connected components of a graph of any size, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node on an edge of (a, b); the component is its smallest node.

    Each round points a node's larger neighbours at its smallest one, and then its
    smaller neighbours too, until every component is a star.  A node with very many
    neighbours is only ever reduced to a minimum and joined, never gathered.
    """
    stars = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("_n")).agg(F.least("_n", F.min("b")).alias("m"))
        far = both.join(least, F.col("a") == F.col("_n")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = far.groupBy(F.col("a").alias("_n")).agg(F.min("b").alias("m"))
        near = far.join(down, F.col("a") == F.col("_n")).select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        stars = staged(near.select("e.*").where("a <> b").distinct(), "links")
