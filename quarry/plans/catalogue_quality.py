"""Quality reports of the product catalogue and the shop customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import quality as q
from quarry.session import run_path
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import load_table

PRODUCT_COLUMNS = [
    "id", "vendor_code", "name", "type", "label", "price", "discount", "available_count", "preorder_count",
]

PRODUCT_METRICS = (
    [q.size()]
    + [q.completeness(c) for c in PRODUCT_COLUMNS]
    + [
        q.distinctness("id"),
        q.compliance("discount less than 0", "discount < 0"),
        q.compliance("discount more than 100", "discount > 100"),
        q.compliance("available_count less than 0", "available_count < 0"),
        q.compliance("preorder_count less than 0", "preorder_count < 0"),
    ]
)

SHOPPER_METRICS = (
    [q.size()]
    + [q.completeness(c) for c in ["name", "surname", "second_name", "passport_num", "city"]]
    + [
        q.compliance("age less than 0", "age < 0"),
        q.compliance("age great than 100", "age > 100"),
        q.compliance("orders less than 0", "total_orders < 0"),
    ]
)

SHOPPER_CHECKS = [
    q.Check("Users Age Check", "Warning", [q.has_max("age", 100), q.is_non_negative("age"), q.is_complete("age")]),
    q.Check("Users FIO Check", "Warning", [q.is_complete("name"), q.is_complete("surname"), q.is_complete("second_name")]),
    q.Check("Users Sex Check", "Warning", [q.is_contained_in("sex", ["male", "female"])]),
    q.Check("Users Dataset Check", "Error", [q.has_size(20000), q.is_unique("id")]),
]


def products_quality_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Fifteen product metrics from one pass, written as Parquet to the report path."""
    path = report_path or run_path(spark, "quality", "products")
    write_parquet(q.dq_report(load_table(spark, data_dir, "products"), PRODUCT_METRICS), path)
    return spark.read.parquet(path)


def shoppers_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.dq_report(load_table(spark, data_dir, "shoppers"), SHOPPER_METRICS)


def shoppers_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.dq_verify(load_table(spark, data_dir, "shoppers"), SHOPPER_CHECKS)


def shoppers_verification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.dq_verify_metrics(load_table(spark, data_dir, "shoppers"), SHOPPER_CHECKS)


def shoppers_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole row per customer id (which of several is kept is not fixed)."""
    return load_table(spark, data_dir, "shoppers").dropDuplicates(["id"])


def _share(pred: str) -> str:
    return f"CAST(COUNT(*) FILTER (WHERE {pred}) AS DOUBLE) / NULLIF(COUNT(*), 0)"


PRODUCTS_QUALITY_SQL = "\nUNION ALL\n".join(
    ["SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(COUNT(*) AS DOUBLE) AS value FROM products"]
    + [
        f"SELECT 'Column', '{c}', 'Completeness', CAST(COUNT({c}) AS DOUBLE) / NULLIF(COUNT(*), 0) FROM products"
        for c in PRODUCT_COLUMNS
    ]
    + ["SELECT 'Column', 'id', 'Distinctness', CAST(COUNT(DISTINCT id) AS DOUBLE) / NULLIF(COUNT(id), 0) FROM products"]
    + [
        f"SELECT 'Column', '{name}', 'Compliance', {_share(pred)} FROM products"
        for name, pred in [
            ("discount less than 0", "discount < 0"),
            ("discount more than 100", "discount > 100"),
            ("available_count less than 0", "available_count < 0"),
            ("preorder_count less than 0", "preorder_count < 0"),
        ]
    ]
)

SHOPPERS_QUALITY_SQL = "\nUNION ALL\n".join(
    ["SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(COUNT(*) AS DOUBLE) AS value FROM shoppers"]
    + [
        f"SELECT 'Column', '{c}', 'Completeness', CAST(COUNT({c}) AS DOUBLE) / NULLIF(COUNT(*), 0) FROM shoppers"
        for c in ["name", "surname", "second_name", "passport_num", "city"]
    ]
    + [
        f"SELECT 'Column', '{name}', 'Compliance', {_share(pred)} FROM shoppers"
        for name, pred in [
            ("age less than 0", "age < 0"),
            ("age great than 100", "age > 100"),
            ("orders less than 0", "total_orders < 0"),
        ]
    ]
)

SHOPPERS_VERIFICATION_METRICS_SQL = """
SELECT 'Column' AS entity, 'age' AS instance, 'Maximum' AS name, CAST(MAX(age) AS DOUBLE) AS value FROM shoppers
UNION ALL SELECT 'Column', 'age is non-negative', 'Compliance',
  CAST(COUNT(*) FILTER (WHERE age >= 0 OR age IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) FROM shoppers
UNION ALL SELECT 'Column', 'age', 'Completeness', CAST(COUNT(age) AS DOUBLE) / NULLIF(COUNT(*), 0) FROM shoppers
UNION ALL SELECT 'Column', 'name', 'Completeness', CAST(COUNT(name) AS DOUBLE) / NULLIF(COUNT(*), 0) FROM shoppers
UNION ALL SELECT 'Column', 'surname', 'Completeness', CAST(COUNT(surname) AS DOUBLE) / NULLIF(COUNT(*), 0) FROM shoppers
UNION ALL SELECT 'Column', 'second_name', 'Completeness', CAST(COUNT(second_name) AS DOUBLE) / NULLIF(COUNT(*), 0) FROM shoppers
UNION ALL SELECT 'Column', 'sex contained in male,female', 'Compliance',
  CAST(COUNT(*) FILTER (WHERE sex IS NULL OR sex IN ('male', 'female')) AS DOUBLE) / NULLIF(COUNT(*), 0) FROM shoppers
UNION ALL SELECT 'Dataset', '*', 'Size', CAST(COUNT(*) AS DOUBLE) FROM shoppers
UNION ALL SELECT 'Column', 'id', 'Uniqueness',
  CAST(COUNT(*) FILTER (WHERE n = 1) AS DOUBLE) / NULLIF(SUM(n), 0)
  FROM (SELECT id, COUNT(*) AS n FROM shoppers WHERE id IS NOT NULL GROUP BY id)
"""

SHOPPERS_VERIFICATION_SQL = """
WITH m AS (
  SELECT MAX(age) AS max_age, COUNT(*) FILTER (WHERE age < 0) AS neg_age, COUNT(age) AS n_age,
         COUNT(name) AS n_name, COUNT(surname) AS n_surname, COUNT(second_name) AS n_second, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE sex IS NOT NULL AND sex NOT IN ('male', 'female')) AS bad_sex,
         (SELECT COUNT(*) FROM (SELECT id FROM shoppers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS repeated_ids
  FROM shoppers),
c AS (
  SELECT 'Users Age Check' AS "check", 'Warning' AS check_level, 'hasMax(age)' AS "constraint", COALESCE(max_age <= 100, FALSE) AS ok, 'Maximum of age is above 100' AS msg FROM m
  UNION ALL SELECT 'Users Age Check', 'Warning', 'isNonNegative(age)', n > 0 AND neg_age = 0, 'age has negative values' FROM m
  UNION ALL SELECT 'Users Age Check', 'Warning', 'isComplete(age)', n > 0 AND n_age = n, 'age has NULL values' FROM m
  UNION ALL SELECT 'Users FIO Check', 'Warning', 'isComplete(name)', n > 0 AND n_name = n, 'name has NULL values' FROM m
  UNION ALL SELECT 'Users FIO Check', 'Warning', 'isComplete(surname)', n > 0 AND n_surname = n, 'surname has NULL values' FROM m
  UNION ALL SELECT 'Users FIO Check', 'Warning', 'isComplete(second_name)', n > 0 AND n_second = n, 'second_name has NULL values' FROM m
  UNION ALL SELECT 'Users Sex Check', 'Warning', 'isContainedIn(sex)', n > 0 AND bad_sex = 0, 'sex has values outside male,female' FROM m
  UNION ALL SELECT 'Users Dataset Check', 'Error', 'hasSize', n >= 20000, 'Size is below 20000' FROM m
  UNION ALL SELECT 'Users Dataset Check', 'Error', 'isUnique(id)', repeated_ids = 0, 'id has repeated values' FROM m)
SELECT "check", check_level,
       CASE WHEN bool_and(ok) OVER (PARTITION BY "check") THEN 'Success' ELSE check_level END AS check_status,
       "constraint", CASE WHEN ok THEN 'Success' ELSE 'Failure' END AS constraint_status,
       CASE WHEN ok THEN '' ELSE msg END AS constraint_message
FROM c
"""
