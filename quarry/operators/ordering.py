"""Global row order, bounded broadcasts and top-k helpers.

Spark has no distributed ``ROW_NUMBER() OVER (ORDER BY ...)`` without a
partition clause: the plain window moves every row into one task.  Here the
order is range-partitioned instead, each partition numbers its own rows, and a
tiny table of per-partition counts (one row per partition, so its size is
bounded by the partition count, not by the data) turns local numbers into
global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def global_index(df: DataFrame, order: list, index_col: str = "idx", partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row in ``order`` (which must be total).

    One range shuffle sorts the data and each partition numbers its rows.  The
    sorted partitions are checkpointed to the shared checkpoint folder, so the
    per-partition counts and the rows come from the same materialized split
    (a recomputed range shuffle could sample different bounds), and a lost
    executor never forces the shuffle to be redone.  A one-row-per-partition
    table of offsets, bounded by the partition count, is broadcast.
    """
    n_parts = partitions or default_partitions(df)
    ordered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_qpid", F.spark_partition_id())
        .withColumn(
            "_qlocal",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_qpid").cast("long"), _LOCAL_BITS),
        )
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_qpid").agg(F.count(F.lit(1)).alias("_qn"))
    offsets = counts.select(
        "_qpid",
        (F.sum("_qn").over(Window.orderBy("_qpid").rowsBetween(Window.unboundedPreceding, -1))).alias("_qoff"),
    ).fillna(0, subset=["_qoff"])
    return (
        ordered.join(F.broadcast(offsets), "_qpid")
        .withColumn(index_col, F.col("_qoff") + F.col("_qlocal"))
        .drop("_qpid", "_qlocal", "_qoff")
    )


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only when a cheap bounded count proves it small.

    ``limit(max_rows + 1).count()`` stops reading once the bound is passed, so
    the check costs at most ``max_rows`` rows; otherwise the join is left to
    the planner (sort-merge with adaptive skew splitting).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def top_k_per_key(df: DataFrame, keys: list, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per key in ``order`` with ranks 1..k.

    Planned as a window-group limit: each task keeps at most k rows per key
    before the shuffle, so a hot key does not ship all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rounded_desc(col: str | Column, places: int = 6) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places).desc()


def carry(df: DataFrame, key: str, order: list[str], value: Column, out: str, forward: bool = True,
          partitions: int | None = None) -> DataFrame:
    """Add ``out``: the nearest non-NULL ``value`` strictly before (``forward``) or strictly
    after each row within its key, in ``order``.

    A window partitioned by the key alone puts a hot key in one task.  Here
    rows are range-partitioned on (key, order), so a key holding a large share
    of the rows spreads over many partitions.  Each (key, partition) segment
    is scanned on its own; a small table with one row per segment supplies the
    value carried in from earlier segments of the same key.  The staged rows
    are checkpointed so every branch sees the same split.
    """
    n_parts = partitions or default_partitions(df)
    direction = [F.col(c).asc_nulls_first() if forward else F.col(c).desc_nulls_last() for c in order]
    staged = (
        df.withColumn("_cv", value)
        .repartitionByRange(n_parts, F.col(key).asc_nulls_first(), *direction)
        .withColumn("_cp", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_segment = Window.partitionBy(key, "_cp").orderBy(*direction).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("_local", F.last("_cv", ignorenulls=True).over(in_segment))
    marker = F.struct(*[F.col(c) for c in order])
    pick = F.max if forward else F.min
    segments = staged.groupBy(key, "_cp").agg(
        pick(F.when(F.col("_cv").isNotNull(), F.struct(marker.alias("o"), F.col("_cv").alias("v")))).alias("_m")
    )
    earlier = Window.partitionBy(key).orderBy("_cp").rowsBetween(Window.unboundedPreceding, -1)
    incoming = segments.select(
        F.col(key).alias("_ck"), F.col("_cp").alias("_ccp"), F.last(F.col("_m.v"), ignorenulls=True).over(earlier).alias("_prior")
    )
    joined = local.join(incoming, F.col(key).eqNullSafe(F.col("_ck")) & (F.col("_cp") == F.col("_ccp")), "left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_prior"))).drop(
        "_cv", "_cp", "_local", "_ck", "_ccp", "_prior"
    )


def running_total(df: DataFrame, key: str, order: list[str], value: Column, restart: Column, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before each row within its key, counted anew after every ``restart``.

    Rows are range-partitioned on (key, order), as in :func:`carry`, so one key may fill
    many tasks.  Each segment is summed on its own, and a table with one row per segment
    says what the earlier segments of the key pass on.
    """
    staged = (
        df.withColumn("_rv", value).withColumn("_rr", F.coalesce(restart, F.lit(False)))
        .repartitionByRange(partitions or default_partitions(df), key, *order)
        .withColumn("_rp", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before = (Window.unboundedPreceding, -1)
    in_segment = Window.partitionBy(key, "_rp").orderBy(*order).rowsBetween(*before)
    stretches = staged.withColumn("_rg", F.coalesce(F.sum(F.col("_rr").cast("int")).over(in_segment), F.lit(0)))
    in_stretch = Window.partitionBy(key, "_rp", "_rg").orderBy(*order).rowsBetween(*before)
    local = stretches.withColumn("_rl", F.coalesce(F.sum("_rv").over(in_stretch), F.lit(0)))
    ends = stretches.groupBy(key, "_rp", "_rg").agg(F.sum("_rv").alias("_rs"), F.max("_rr").alias("_re")).groupBy(key, "_rp").agg(
        F.sum(F.when(~F.col("_re"), F.col("_rs")).otherwise(0)).alias("_tail"), F.max(F.col("_re").cast("int")).alias("_any"))
    by_key = Window.partitionBy(key).orderBy("_rp")
    since = Window.partitionBy(key, "_since").orderBy("_rp")
    passed = (
        ends.withColumn("_since", F.sum("_any").over(by_key)).withColumn("_sum", F.sum("_tail").over(since))
        .select(F.col(key).alias("_rk"), F.col("_rp").alias("_rq"), F.lag("_sum", 1, 0).over(by_key).alias("_passed"))
    )
    joined = local.join(passed, F.col(key).eqNullSafe(F.col("_rk")) & (F.col("_rp") == F.col("_rq")))
    return joined.withColumn(out, F.col("_rl") + F.when(F.col("_rg") == 0, F.col("_passed")).otherwise(0)).drop(
        "_rv", "_rr", "_rp", "_rg", "_rl", "_rk", "_rq", "_passed")
