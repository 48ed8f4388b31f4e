"""Relational building blocks: projection, filters, grouping, ordering, set
operations and lookups, each a thin composition of DataFrame operations so
Catalyst keeps predicates at the scan and partial aggregation in each task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import bounded_broadcast, global_index


def select_columns(df: DataFrame, cols) -> DataFrame:
    """Projection by names, ``"*"``, or a slice of positions."""
    if isinstance(cols, slice):
        return df.select(*df.columns[cols])
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def derive_columns(df: DataFrame, exprs: list[tuple[str, Column]]) -> DataFrame:
    """Add or replace columns in order, so later expressions see earlier ones."""
    for name, expr in exprs:
        df = df.withColumn(name, expr)
    return df


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = True) -> DataFrame:
    """Cast columns; ``strict=False`` turns unparsable values into NULL instead of failing."""
    return df.withColumns({c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()})


def filter_compare(df: DataFrame, cond: Column) -> DataFrame:
    return df.where(cond)


def filter_in(df: DataFrame, col: str, values: list) -> DataFrame:
    return df.where(F.col(col).isin(values))


def filter_pattern(df: DataFrame, col: str, kind: str, pattern: str) -> DataFrame:
    """Case-sensitive prefix, suffix, substring or LIKE match."""
    c = F.col(col)
    cond = {
        "prefix": c.startswith(pattern),
        "suffix": c.endswith(pattern),
        "contains": c.contains(pattern),
        "like": c.like(pattern),
    }[kind]
    return df.where(cond)


def drop_nulls(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return df.na.drop(how="any", subset=cols)


def sample_rows(df: DataFrame, fraction: float = 0.1, key: str | None = None, seed: int = 42) -> DataFrame:
    """Bernoulli sample; with a key, membership depends only on the key and seed."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    h = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return df.where(h < fraction)


def sql_over_view(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def enrich_left(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left equi-join keeping one copy of the key."""
    return facts.join(dim, key, "left")


def pending_dates(wanted: DataFrame, ledger: DataFrame, col: str = "dt") -> DataFrame:
    """Requested dates not yet in the ledger."""
    return wanted.join(ledger, col, "left_anti")


def merge_ledger(ledger: DataFrame, loaded: DataFrame) -> DataFrame:
    """Set union of earlier and newly loaded dates."""
    return ledger.unionByName(loaded).distinct()


def union_all(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def count_distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Exact distinct count in which NULL counts as a value."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias("n_distinct"))


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """One whole row per key: any row, or the first by ``order``."""
    if not order:
        return df.dropDuplicates(keys)
    best = F.min_by(F.struct(*df.columns), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_r")).select("_r.*")


def group_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_sum(df: DataFrame, keys: list[str], value: str, name: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value).alias(name or f"sum_{value}"))


def group_mean(df: DataFrame, keys: list[str], value: str, name: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(F.avg(value).alias(name or f"mean_{value}"))


def group_range(df: DataFrame, keys: list[str], value: str, names=("min", "max")) -> DataFrame:
    return df.groupBy(*keys).agg(F.min(value).alias(names[0]), F.max(value).alias(names[1]))


def group_summary(df: DataFrame, keys: list[str], value: str, prefix: str) -> DataFrame:
    """Count, sum, min, max and mean in one aggregate."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"n_{prefix}s"),
        F.sum(value).alias(f"total_{value}"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
        F.avg(value).alias(f"mean_{value}"),
    )


def group_having(df: DataFrame, where: Column, keys: list[str], above: int, name: str = "count") -> DataFrame:
    """Filter, count per group, keep counts strictly above ``above``."""
    return df.where(where).groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > above)


def group_collect(df: DataFrame, key: str, value: str) -> DataFrame:
    """All values per key, duplicates kept, sorted."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(f"{value}s"))


def pass_fail_counts(df: DataFrame, value: str, cut: float = 50) -> DataFrame:
    return df.agg(
        F.count_if(F.col(value) > cut).alias("passed"), F.count_if(F.col(value) <= cut).alias("failed")
    )


def count_matching(df: DataFrame, col: str, value) -> DataFrame:
    return df.agg(F.count_if(F.col(col) == value).alias("n_matching"))


def above_average(df: DataFrame, scope: str, scope_value, subset: str, subset_value, value: str) -> DataFrame:
    """Rows of one scope and subset whose value is at least the scope-wide mean.

    The mean is a one-row aggregate evaluated as a scalar subquery.
    """
    avg_value = df.where(F.col(scope) == scope_value).agg(F.avg(value)).scalar()
    return (
        df.where((F.col(scope) == scope_value) & (F.col(subset) == subset_value))
        .withColumn(f"avg_{value}", avg_value)
        .where(F.col(value) >= F.col(f"avg_{value}"))
    )


def total_compensation(df: DataFrame, salary: str = "salary", bonus: str = "bonus") -> Column:
    return (F.col(salary) + F.col(bonus)).alias("total_compensation")


def conditional_raise(df: DataFrame, over_age: int = 45, amount: int = 500, salary: str = "salary", age: str = "age") -> Column:
    """Salary plus ``amount`` for ages above ``over_age``; other salaries unchanged."""
    return F.when(F.col(age) > over_age, F.col(salary) + amount).otherwise(F.col(salary)).alias("new_salary")


def sort_rows(df: DataFrame, keys: list[Column]) -> DataFrame:
    return df.orderBy(*keys)


def first_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    return df.orderBy(*order).limit(n)


def top_by_array_size(df: DataFrame, array_col: str, k: int, cols: list[str], id_col: str = "id",
                      count_name: str = "resident_cnt") -> DataFrame:
    """The k rows with the largest arrays (ties by id)."""
    return (
        df.select(*cols, F.coalesce(F.size(array_col), F.lit(0)).cast("long").alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(id_col).asc())
        .limit(k)
    )


def zip_by_position(left: DataFrame, right: DataFrame, left_order: list[str], right_order: list[str]) -> DataFrame:
    """Pair the i-th row of each side (0-based, each in its order) up to the shorter side."""
    a = global_index(left.select(*left_order), list(left_order), "pos")
    b = global_index(right.select(*right_order), list(right_order), "pos")
    return a.join(b, "pos").select("pos", *left_order, *right_order)


def weekday_lookup(dates: DataFrame, articles: DataFrame, col: str = "dt") -> DataFrame:
    """For every date except Sundays, the heading of the article whose id is the
    Sunday-zero weekday number (NULL when none)."""
    days = dates.select(col, (F.dayofweek(col) - 1).alias("weekday")).where(F.col("weekday") != 0)
    lookup = bounded_broadcast(articles.select(F.col("id").alias("weekday"), "heading"))
    return days.join(lookup, "weekday", "left").select(
        col, "weekday", "heading"
    )


def hourly_mean(df: DataFrame, time_col: str, value: str, keys: list[str] | None = None) -> DataFrame:
    """Mean of ``value`` per local hour, keyed by the first 13 characters of a time string
    ('yyyy-MM-ddTHH'); NULL values are skipped."""
    hour = F.substring(F.col(time_col).cast("string"), 1, 13).alias("hour")
    return df.groupBy(*(keys or []), hour).agg(F.avg(value).alias(f"mean_{value}"))
