"""Statistics over columns: summaries, moments, correlation matrices,
histograms, box-plot summaries, samples and rolling extrema.

Scalars that a later step needs (min and max, quartiles, fences) stay in the
plan as one-row aggregates or scalar subqueries rather than being collected
and pasted back.  Exact quantiles avoid the one-buffer ``percentile``
aggregate: values are globally ordered by a range shuffle and the few ranks
needed are picked by position.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.stats import moment_kurtosis, moment_skewness, pair_count, safe_corr
from quarry.operators.ordering import global_index


def _stack(row: DataFrame, structs: list[Column]) -> DataFrame:
    return row.select(F.inline(F.array(*structs)))


def column_stats(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """n, min, mean, max and sample standard deviation per named column expression."""
    aggs = []
    for i, (_, c) in enumerate(cols.items()):
        x = c.cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.min(x).alias(f"lo{i}"),
            F.avg(x).alias(f"mu{i}"),
            F.max(x).alias(f"hi{i}"),
            F.when(F.count(x) >= 2, F.stddev_samp(x)).alias(f"sd{i}"),
        ]
    row = df.agg(*aggs)
    return _stack(
        row,
        [
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"n{i}").alias("n"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"mu{i}").alias("mean"),
                F.col(f"hi{i}").alias("max"),
                F.col(f"sd{i}").alias("stddev"),
            )
            for i, name in enumerate(cols)
        ],
    )


def moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """Moment skewness and (non-excess) kurtosis scaled by the sample deviation."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(c).alias(f"n{i}"),
            moment_skewness(c).alias(f"s{i}"),
            moment_kurtosis(c).alias(f"k{i}"),
        ]
    return _stack(
        df.agg(*aggs),
        [
            F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n"), F.col(f"s{i}").alias("skewness"), F.col(f"k{i}").alias("kurtosis"))
            for i, c in enumerate(cols)
        ],
    )


def correlation_matrix(df: DataFrame, cols: list[str], with_n: bool = True) -> DataFrame:
    """Pearson correlation of every column pair over complete pairs, in one aggregate."""
    pairs = list(combinations(cols, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs.append(safe_corr(a, b).alias(f"c{i}"))
        if with_n:
            aggs.append(pair_count(a, b).alias(f"n{i}"))
    fields = lambda i, a, b: [F.lit(a).alias("col_a"), F.lit(b).alias("col_b")] + (
        [F.col(f"n{i}").alias("n")] if with_n else []
    ) + [F.col(f"c{i}").alias("corr")]
    return _stack(df.agg(*aggs), [F.struct(*fields(i, a, b)) for i, (a, b) in enumerate(pairs)])


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts between min and max; the maximum falls in the last bin.

    min and max are scalar subqueries of one aggregate; empty bins are filled
    from a spine of ``bins`` rows; no value gives no rows.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = values.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi")).alias("b"))
    b = bounds.scalar()
    lo, hi = b["lo"], b["hi"]
    width = (hi - lo) / bins
    binned = values.select(
        F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((F.col("x") - lo) / width) + 1, F.lit(bins))).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).where(lo.isNotNull())
    return spine.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"),
    )


def _box_from_quartiles(values: DataFrame, quartiles: DataFrame, whisker: float) -> DataFrame:
    """Whiskers and outliers from quartiles given as a one-row frame (used as scalar subqueries)."""
    q = quartiles.select(F.struct("q1", "median", "q3").alias("q")).scalar()
    q1, med, q3 = q["q1"], q["median"], q["q3"]
    iqr = q3 - q1
    lo_f, hi_f = q1 - whisker * iqr, q3 + whisker * iqr
    x = F.col("x")
    return values.agg(
        F.min(F.when(x >= lo_f, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi_f, x)).alias("upper_whisker"),
        F.count_if((x < lo_f) | (x > hi_f)).cast("long").alias("n_outliers"),
    ).select(
        q1.alias("q1"), med.alias("median"), q3.alias("q3"), iqr.alias("iqr"),
        "lower_whisker", "upper_whisker", "n_outliers",
    )


def exact_quantiles(values: DataFrame, probs: list[float], names: list[str]) -> DataFrame:
    """Linear-interpolated quantiles at 0-based position p * (n - 1), from a global order.

    Only the two neighbouring ranks of each quantile are kept after the
    ordering, so the final aggregate touches at most 2 * len(probs) rows.
    """
    indexed = global_index(values, ["x"], "pos")
    n = values.agg(F.count(F.lit(1))).scalar()
    picks = []
    for p, name in zip(probs, names):
        at = (n - 1) * p
        lo, hi, frac = F.floor(at), F.ceil(at), at - F.floor(at)
        picks.append(
            (
                F.max(F.when(F.col("pos") == lo, F.col("x"))) * (1 - frac)
                + F.max(F.when(F.col("pos") == hi, F.col("x"))) * frac
            ).alias(name)
        )
    wanted = F.lit(False)
    for p in probs:
        at = (n - 1) * p
        wanted = wanted | (F.col("pos") == F.floor(at)) | (F.col("pos") == F.ceil(at))
    return indexed.where(wanted).agg(*picks)


def box_summary(df: DataFrame, col: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles (exact, interpolated), whiskers and the outlier count; one row, NULLs and
    zero outliers when there is no value."""
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    quartiles = exact_quantiles(values, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return _box_from_quartiles(values, quartiles, whisker)


def box_summary_approx(df: DataFrame, col: str, whisker: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from ``percentile_approx`` (rank error about n / accuracy), then exact whiskers."""
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    qs = values.agg(F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("q")).select(
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )
    return _box_from_quartiles(values, qs, whisker)


def hash_fraction(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) determined by the key and the seed only."""
    return F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample decided by the key and seed, so reruns and new rows keep membership."""
    return df.where(hash_fraction(F.col(key), seed) < fraction)


def rolling_extrema(df: DataFrame, order: list[str], cols: list[str], following: int = 10,
                    block: int = 100_000, keep: list[str] | None = None) -> DataFrame:
    """Min and max of each column over the current and next ``following`` rows of one
    global series; rows whose frame has no value for some column are dropped.

    The series is globally indexed, cut into blocks of ``block`` rows, and each
    block receives a copy of the first ``following`` rows of the next block, so
    every frame lies inside one block.  The window then runs per block in
    parallel instead of in a single task.
    """
    assert block >= following
    keep = keep or order
    indexed = global_index(df.select(*dict.fromkeys(keep + order + cols)), list(order), "_pos")
    own = indexed.withColumn("_blk", F.floor(F.col("_pos") / block)).withColumn("_copy", F.lit(False))
    halo = (
        indexed.where(F.pmod(F.col("_pos"), F.lit(block)) < following)
        .withColumn("_blk", F.floor(F.col("_pos") / block) - 1)
        .where(F.col("_blk") >= 0)
        .withColumn("_copy", F.lit(True))
    )
    rows = own.unionByName(halo)
    frame = Window.partitionBy("_blk").orderBy("_pos").rowsBetween(0, following)
    out = rows.select(
        *keep,
        "_copy",
        *[F.min(c).over(frame).alias(f"{c}_min") for c in cols],
        *[F.max(c).over(frame).alias(f"{c}_max") for c in cols],
    ).where(~F.col("_copy"))
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(f"{c}_min").isNotNull()
    ordered_cols = [x for c in cols for x in (f"{c}_min", f"{c}_max")]
    return out.where(complete).select(*keep, *ordered_cols)
