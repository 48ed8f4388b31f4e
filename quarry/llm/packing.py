"""Packing documents into training sequences of several permitted lengths.

Best fit, longest piece first: a piece goes where it leaves the least room.  When it
fits nowhere, a sequence is opened in the permitted length that will cost least per
token, given how many shorter tokens are still to come for the room it leaves.  At
the end each sequence shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import partitions_for, staged
from quarry.sources.tables import load_table

SIZES = (512, 1024, 2048, 4096)


def sequence_cost(size: int, fixed: float = 64.0, attention: float = 8192.0) -> float:
    """Relative cost of training on one sequence: a fixed part, a linear part and attention's square."""
    return fixed + size + size * size / attention


def best_fit(lengths: np.ndarray, sizes: Sequence[int] = SIZES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number, offset in the bin and final bin size of each length; lengths lie between 1 and the largest size."""
    sizes = sorted(sizes)
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # below[x]: tokens in pieces of at most x tokens.  All of them are still to come while longer ones are placed.
    below = np.bincount(lengths, lengths, sizes[-1] + 1).cumsum()
    rest, room = float(lengths.sum()), 0.0
    cost = {c: sequence_cost(c) for c in sizes}
    free: list[list[int]] = [[] for _ in range(sizes[-1] + 1)]
    occupied = 0  # bit x is set while a bin has exactly x tokens of room
    capacity: list[int] = []
    used: list[int] = []
    for i in order.tolist():
        n = int(lengths[i])
        rest -= n
        if fitting := occupied >> n:
            gap = n + (fitting & -fitting).bit_length() - 1
            b = free[gap].pop()
            if not free[gap]:
                occupied ^= 1 << gap
            room -= n
        else:

            def per_token(c: int, n: int = n, rest: float = rest, room: float = room) -> float:
                coming = max(0.0, min(rest, below[min(c - n, n)]) - room)
                return cost[c] / (n + min(c - n, coming))

            size = min((c for c in sizes if c >= n), key=per_token)
            b, gap = len(capacity), size
            capacity.append(size)
            used.append(0)
            room += size - n
        bins[i], offsets[i] = b, used[b]
        used[b] += n
        if left := gap - n:
            free[left].append(b)
            occupied |= 1 << left
    final = np.asarray(sizes)[np.searchsorted(sizes, used)] if used else np.zeros(0, np.int64)
    return bins, offsets, final[bins] if used else final


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def pack(docs: DataFrame, key: str = "doc_id", tokens: Column | None = None, sizes: Sequence[int] = SIZES,
         end_tokens: int = 1, pieces_each: int = 100_000) -> DataFrame:
    """Where each piece of each document goes: one row per piece.

    ``tokens`` is the length of a document (words of ``text`` by default), to which
    ``end_tokens`` are added.  Documents over the largest size are cut into pieces of
    that size and a remainder.  Pieces are dealt at random to groups of about
    ``pieces_each``, each packed by one task, so memory stays bounded at any input
    size; a group that large wastes next to nothing.

    Columns: the key, piece, first_token, n_tokens, bin_id, bin_offset, bin_size.  A
    document without tokens has one row without a bin.  Repeated rows are packed as
    often as they occur, and NULL keys like any other.
    """
    spark, largest = docs.sparkSession, max(sizes)
    n = tokens if tokens is not None else word_count(F.col("text"))
    measured = docs.select(F.col(key).alias("_key"), F.coalesce(n, F.lit(0)).cast("long").alias("_n"))
    last = F.floor((F.col("_total") - 1) / largest)
    pieces = staged(
        measured.withColumn("_total", F.when(F.col("_n") > 0, F.col("_n") + end_tokens).otherwise(0))
        .select("_key", "_total", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(last, F.lit(0)))).alias("piece"))
        .select("_key", "piece", (F.col("piece") * largest).alias("first_token"),
                F.least(F.col("_total") - F.col("piece") * largest, F.lit(largest)).alias("n_tokens"),
                F.monotonically_increasing_id().alias("_row")),
        "pieces",
    )
    groups = partitions_for(spark, pieces.count(), pieces_each)
    dealt = pieces.where("n_tokens > 0").withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row")
        bins, offsets, size = best_fit(group["n_tokens"].to_numpy(), sizes)
        return group.assign(bin_id=group["_group"] * (1 << 32) + bins, bin_offset=offsets, bin_size=size)[columns]

    columns = ["_key", "piece", "first_token", "n_tokens", "bin_id", "bin_offset", "bin_size"]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"_key {kind}, " + ", ".join(f"{c} long" for c in columns[1:])
    packed = dealt.groupBy("_group").applyInPandas(place, schema)
    nothing = pieces.where("n_tokens = 0").select("_key", "piece", "first_token", "n_tokens",
                                                  *[F.lit(None).cast("long").alias(c) for c in columns[4:]])
    return packed.unionByName(nothing).withColumnRenamed("_key", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document placed in training sequences, its length counted in words."""
    return pack(load_table(spark, data_dir, "documents"))
