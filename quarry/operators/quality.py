"""Data-quality metrics and constraint verification with native aggregates.

All metrics of a report are computed in a single aggregate over the table
(one scan, partial aggregation per task).  Uniqueness needs counts per value,
so it is one extra grouped aggregate whose one-row result joins the report
as a scalar subquery.  Metric rows are (entity, instance, name, value).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Metric:
    entity: str
    instance: str
    name: str
    kind: str  # size, completeness, distinctness, compliance, maximum, uniqueness
    column: str | None = None
    predicate: str | None = None


def size() -> Metric:
    return Metric("Dataset", "*", "Size", "size")


def completeness(col: str) -> Metric:
    return Metric("Column", col, "Completeness", "completeness", col)


def distinctness(col: str) -> Metric:
    return Metric("Column", col, "Distinctness", "distinctness", col)


def compliance(instance: str, predicate: str) -> Metric:
    """Share of all rows where the SQL predicate holds; NULL does not hold."""
    return Metric("Column", instance, "Compliance", "compliance", None, predicate)


def maximum(col: str) -> Metric:
    return Metric("Column", col, "Maximum", "maximum", col)


def uniqueness(col: str) -> Metric:
    """Values seen exactly once over rows with a non-NULL value."""
    return Metric("Column", col, "Uniqueness", "uniqueness", col)


def _expr(df: DataFrame, m: Metric) -> Column:
    total = F.count(F.lit(1))
    if m.kind == "size":
        return total.cast("double")
    if m.kind == "completeness":
        return F.try_divide(F.count(m.column).cast("double"), total)
    if m.kind == "distinctness":
        return F.try_divide(F.count_distinct(m.column).cast("double"), F.count(m.column))
    if m.kind == "compliance":
        return F.try_divide(F.count_if(F.coalesce(F.expr(m.predicate), F.lit(False))).cast("double"), total)
    if m.kind == "maximum":
        return F.max(m.column).cast("double")
    raise ValueError(m.kind)


def _uniqueness(df: DataFrame, col: str) -> Column:
    per_value = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ratio = per_value.agg(F.try_divide(F.count_if(F.col("_n") == 1).cast("double"), F.sum("_n")))
    return ratio.scalar()


def metric_values(df: DataFrame, metrics: list[Metric]) -> DataFrame:
    """One row with a column m0, m1, ... per metric, from one aggregate."""
    row = df.agg(
        F.count(F.lit(1)).alias("_size"),
        *[_expr(df, m).alias(f"m{i}") for i, m in enumerate(metrics) if m.kind != "uniqueness"],
    )
    for i, m in enumerate(metrics):
        if m.kind == "uniqueness":
            row = row.withColumn(f"m{i}", _uniqueness(df, m.column))
    return row.drop("_size")


def dq_report(df: DataFrame, metrics: list[Metric]) -> DataFrame:
    """Long metric table (entity, instance, name, value)."""
    row = metric_values(df, metrics)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m.entity).alias("entity"),
                        F.lit(m.instance).alias("instance"),
                        F.lit(m.name).alias("name"),
                        F.col(f"m{i}").alias("value"),
                    )
                    for i, m in enumerate(metrics)
                ]
            )
        )
    )


@dataclass(frozen=True)
class Constraint:
    name: str
    metric: Metric
    test: Callable[[Column], Column]  # true when the constraint holds for the metric value
    message: str


@dataclass(frozen=True)
class Check:
    name: str
    level: str  # Warning or Error
    constraints: list[Constraint] = field(default_factory=list)


def _all_rows(share: Column) -> Column:
    """A share of 1; a table without rows has no share, and no row that breaks the rule."""
    return share.isNull() | (share == 1.0)


def has_max(col: str, at_most: float) -> Constraint:
    return Constraint(f"hasMax({col})", maximum(col), lambda v: v <= at_most, f"Maximum of {col} is above {at_most}")


def is_non_negative(col: str) -> Constraint:
    return Constraint(
        f"isNonNegative({col})",
        compliance(f"{col} is non-negative", f"{col} >= 0 OR {col} IS NULL"),
        _all_rows,
        f"{col} has negative values",
    )


def is_complete(col: str) -> Constraint:
    return Constraint(f"isComplete({col})", completeness(col), _all_rows, f"{col} has NULL values")


def is_contained_in(col: str, values: list[str]) -> Constraint:
    allowed = ",".join(values)
    listed = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
    return Constraint(
        f"isContainedIn({col})",
        compliance(f"{col} contained in {allowed}", f"{col} IS NULL OR {col} IN ({listed})"),
        _all_rows,
        f"{col} has values outside {allowed}",
    )


def has_size(at_least: int) -> Constraint:
    return Constraint("hasSize", size(), lambda v: v >= at_least, f"Size is below {at_least}")


def is_unique(col: str) -> Constraint:
    return Constraint(f"isUnique({col})", uniqueness(col), _all_rows, f"{col} has repeated values")


def _distinct_metrics(checks: list[Check]) -> list[Metric]:
    seen: list[Metric] = []
    for check in checks:
        for c in check.constraints:
            if c.metric not in seen:
                seen.append(c.metric)
    return seen


def dq_verify(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One row per constraint with its status and its check's status."""
    metrics = _distinct_metrics(checks)
    row = metric_values(df, metrics)
    entries = []
    for check in checks:
        oks = [
            (c, F.coalesce(c.test(F.col(f"m{metrics.index(c.metric)}")), F.lit(False)))
            for c in check.constraints
        ]
        check_ok = F.lit(True)
        for _, ok in oks:
            check_ok = check_ok & ok
        for c, ok in oks:
            entries.append(
                F.struct(
                    F.lit(check.name).alias("check"),
                    F.lit(check.level).alias("check_level"),
                    F.when(check_ok, F.lit("Success")).otherwise(F.lit(check.level)).alias("check_status"),
                    F.lit(c.name).alias("constraint"),
                    F.when(ok, F.lit("Success")).otherwise(F.lit("Failure")).alias("constraint_status"),
                    F.when(ok, F.lit("")).otherwise(F.lit(c.message)).alias("constraint_message"),
                )
            )
    return row.select(F.inline(F.array(*entries)))


def dq_verify_metrics(df: DataFrame, checks: list[Check]) -> DataFrame:
    """The metric values behind a verification, one row per distinct metric."""
    return dq_report(df, _distinct_metrics(checks))
