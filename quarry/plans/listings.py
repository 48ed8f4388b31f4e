"""Shuttle price model: clean listing text (flags, percents, money), join
shuttles, companies and reviews into one model input table, and fit a
least-squares price model scored by R squared on a hold-out."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import ml

log = logging.getLogger("quarry.listings")

PRICE_FEATURES = [
    "engines", "passenger_capacity", "crew", "d_check_complete", "moon_clearance_complete",
    "iata_approved", "company_rating", "review_scores_rating",
]


def flag(c: str) -> Column:
    """'t' is true; anything else, NULL included, is false."""
    return F.col(c).eqNullSafe("t")


def percent(c: str) -> Column:
    """'90%' becomes 0.9."""
    return F.regexp_replace(F.col(c), "%", "").try_cast("double") / 100


def money(c: str) -> Column:
    """'$1,325.0' becomes 1325.0."""
    return F.regexp_replace(F.col(c), "[$,]", "").try_cast("double")


def clean_companies(companies: DataFrame) -> DataFrame:
    return companies.withColumn("iata_approved", flag("iata_approved")).withColumn("company_rating", percent("company_rating"))


def clean_shuttles(shuttles: DataFrame) -> DataFrame:
    return (
        shuttles.withColumn("d_check_complete", flag("d_check_complete"))
        .withColumn("moon_clearance_complete", flag("moon_clearance_complete"))
        .withColumn("price", money("price"))
    )


def model_input_table(shuttles: DataFrame, companies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Inner joins on shuttle id and company id, then rows with any NULL are dropped."""
    s = clean_shuttles(shuttles).withColumnRenamed("id", "shuttle_id")
    c = clean_companies(companies).withColumnRenamed("id", "company_id")
    return s.join(reviews, "shuttle_id").join(c, "company_id").na.drop()


def price_regression(table: DataFrame, key: str = "shuttle_id", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Least squares with intercept on the eight features; returns R squared and RMSE on the hold-out."""
    data = table.select(key, "price", *[F.col(c).cast("double").alias(c) for c in PRICE_FEATURES])
    train, hold = ml.hash_split(data, key, test, seed)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=PRICE_FEATURES, outputCol="features"),
        LinearRegression(labelCol="price", regParam=0.0, solver="normal"),
    ]).fit(train)
    metrics = ml.regression_metrics(model.transform(hold), "price", "prediction")
    lr = model.stages[-1]
    coefs = F.array(*[F.lit(float(x)) for x in lr.coefficients])
    return metrics.select(
        "r2", "rmse", F.lit(float(lr.intercept)).alias("intercept"), coefs.alias("coefficients"),
        F.array(*[F.lit(c) for c in PRICE_FEATURES]).alias("features"),
    )
