"""Credit applicants: a deterministic hold-out split, a random-forest credit
scoring classifier and a random-forest credit limit regressor, each tuned on
one validation split of the training rows and refitted."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.sources.tables import load_table

log = logging.getLogger("quarry.credit")

SCORING_FEATURES = [
    "age", "sex_idx", "married_int", "salary", "successfully_credit_completed", "credit_completed_amount",
    "active_credits", "active_credits_amount", "credit_amount",
]
LIMIT_FEATURES = SCORING_FEATURES[:-1]
RAW = ["age", "sex", "married", "salary", "successfully_credit_completed", "credit_completed_amount",
       "active_credits", "active_credits_amount"]
SPLIT_SEED = 42


def borrowers_split(df: DataFrame, test: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    return ml.split_labels(df, "client_id", test, seed)


def borrowers_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return borrowers_split(load_table(spark, data_dir, "borrowers"))


def _prepared(df: DataFrame, label: str, extra: list[str]) -> DataFrame:
    cols = RAW + extra + [label]
    return df.na.drop(subset=cols).withColumn("married_int", F.col("married").cast("int"))


def _pipeline(estimator, features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="sex", outputCol="sex_idx"),
        VectorAssembler(inputCols=features, outputCol="features"),
        estimator,
    ])


def _grid(est, depths, bins) -> list[dict]:
    return [{est.maxDepth: d, est.maxBins: b} for d in depths for b in bins]


def tune_scoring(borrowers: DataFrame, seed: int = SPLIT_SEED):
    data = _prepared(borrowers, "is_credit_closed", ["credit_amount"])
    train, test = ml.hash_split(data, "client_id", 0.2, seed)
    rf = RandomForestClassifier(labelCol="is_credit_closed", featuresCol="features", seed=seed)
    result = ml.tune_holdout(
        _pipeline(rf, SCORING_FEATURES), _grid(rf, range(2, 6), range(2, 5)), ["max_depth", "max_bins"], train,
        "client_id", lambda p: ml.accuracy(p, "is_credit_closed"), True, 0.8, seed,
    )
    return result, test


def credit_scoring_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test clients with their label and the tuned forest's prediction."""
    result, test = tune_scoring(load_table(spark, data_dir, "borrowers"))
    scored = result.model.transform(test).select(
        "client_id", "is_credit_closed", F.col("prediction").cast("int").alias("prediction")
    )
    log.info("credit scoring: test accuracy %.4f, parameters %s", ml.accuracy(scored, "is_credit_closed"), result.best_params)
    return scored


def credit_scoring_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    result, _ = tune_scoring(load_table(spark, data_dir, "borrowers"))
    return result.table.select(
        F.col("max_depth").cast("int"), F.col("max_bins").cast("int"), F.col("score").alias("accuracy"), "is_best"
    )


def credit_limit_model(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Test clients with their credit amount and the tuned forest's prediction."""
    data = _prepared(load_table(spark, data_dir, "borrowers"), "credit_amount", [])
    train, test = ml.hash_split(data, "client_id", 0.2, seed)
    rf = RandomForestRegressor(labelCol="credit_amount", featuresCol="features", seed=seed)
    result = ml.tune_holdout(
        _pipeline(rf, LIMIT_FEATURES), _grid(rf, range(5, 10), range(4, 8)), ["max_depth", "max_bins"], train,
        "client_id", lambda p: ml.rmse(p, "credit_amount"), False, 0.8, seed,
    )
    scored = result.model.transform(test).select("client_id", "credit_amount", F.col("prediction").cast("double"))
    log.info("credit limit: test RMSE %.4f, parameters %s", ml.rmse(scored, "credit_amount"), result.best_params)
    return scored
