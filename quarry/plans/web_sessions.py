"""Bot detection on web shop sessions: feature vectors, a tuned boosted-tree
detector saved as one pipeline (category indexes included), batch scoring of
the saved model, and metrics of a fixed speed rule."""

from __future__ import annotations

import hashlib
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.operators.ordering import bounded_broadcast
from quarry.session import run_path, stable_path
from quarry.sources.tables import is_stored, load_table

log = logging.getLogger("quarry.sessions")

NUMERIC = ["duration", "item_info_events", "select_item_events", "make_order_events", "events_per_min"]
FEATURES = ["user_type_idx", "duration", "platform_idx", "item_info_events", "select_item_events",
            "make_order_events", "events_per_min"]
SEED = 1234


def feature_vectors(sessions: DataFrame) -> DataFrame:
    """Category indexes (frequency order, ties by value, NULL last) and numeric features
    as an array of doubles; NULL numbers stay NULL."""
    out = sessions
    for c in ["user_type", "platform"]:
        idx = ml.category_index(sessions, c)
        n_values = idx.agg(F.count(F.lit(1)).cast("double")).scalar()
        out = out.join(bounded_broadcast(idx), c, "left").withColumn(
            f"{c}_idx", F.coalesce(F.col(f"{c}_idx"), n_values)
        )
    return out.select("session_id", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"))


def bot_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_vectors(load_table(spark, data_dir, "web_sessions"))


def detector_pipeline() -> tuple[Pipeline, GBTClassifier]:
    gbt = GBTClassifier(labelCol="is_bot", featuresCol="features", seed=SEED)
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="user_type", outputCol="user_type_idx", handleInvalid="keep"),
        StringIndexer(inputCol="platform", outputCol="platform_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        gbt,
    ])
    return pipe, gbt


def train_detector(sessions: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame]:
    """Tune depth and bins on a validation split of the training sessions, refit, save."""
    train, test = ml.hash_split(sessions, "session_id", 0.2, SEED)
    pipe, gbt = detector_pipeline()
    grid = [{gbt.maxDepth: d, gbt.maxBins: b} for d in (2, 4, 6, 8) for b in (16, 32, 64)]
    result = ml.tune_holdout(pipe, grid, ["max_depth", "max_bins"], train, "session_id",
                             lambda p: ml.weighted_f1(p, "is_bot"), True, 0.8, SEED)
    result.model.write().overwrite().save(model_path)
    scored = result.model.transform(test).select("session_id", "is_bot", F.col("prediction").cast("int").alias("prediction"))
    log.info("bot detector: test F1 %.4f, parameters %s", ml.weighted_f1(scored, "is_bot"), result.best_params)
    return result.model, scored


def model_location(spark: SparkSession, data_dir: str) -> str:
    return stable_path(spark, "models", "bot_detector", hashlib.sha1(data_dir.encode()).hexdigest()[:12])


def bot_detection_training(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    _, scored = train_detector(load_table(spark, data_dir, "web_sessions"), model_path or model_location(spark, data_dir))
    return scored


def bot_detection_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          result_path: str | None = None) -> DataFrame:
    """Score every session with the saved detector (trained first if no model exists yet)."""
    path = model_path or model_location(spark, data_dir)
    sessions = load_table(spark, data_dir, "web_sessions")
    if not is_stored(spark, f"{path}/metadata"):
        train_detector(sessions, path)
    return ml.batch_score(path, sessions, "session_id", result_path or run_path(spark, "sessions", "scores"))


def rule_metrics(sessions: DataFrame, threshold: float = 5) -> DataFrame:
    predicted = sessions.select(
        "is_bot", F.when(F.col("events_per_min") > threshold, 1).otherwise(0).alias("prediction")
    )
    return ml.classification_metrics(predicted, "is_bot", "prediction")


def bot_rule_metrics(spark: SparkSession, data_dir: str, threshold: float = 5) -> DataFrame:
    return rule_metrics(load_table(spark, data_dir, "web_sessions"), threshold)


BOT_FEATURE_VECTORS_SQL = """
WITH ut AS (SELECT user_type AS v, row_number() OVER (ORDER BY COUNT(*) DESC, user_type) - 1 AS i
            FROM web_sessions WHERE user_type IS NOT NULL GROUP BY user_type),
pf AS (SELECT platform AS v, row_number() OVER (ORDER BY COUNT(*) DESC, platform) - 1 AS i
       FROM web_sessions WHERE platform IS NOT NULL GROUP BY platform)
SELECT s.session_id,
  [CAST(COALESCE(ut.i, (SELECT COUNT(*) FROM ut)) AS DOUBLE), CAST(s.duration AS DOUBLE),
   CAST(COALESCE(pf.i, (SELECT COUNT(*) FROM pf)) AS DOUBLE), CAST(s.item_info_events AS DOUBLE),
   CAST(s.select_item_events AS DOUBLE), CAST(s.make_order_events AS DOUBLE), CAST(s.events_per_min AS DOUBLE)] AS features
FROM web_sessions s LEFT JOIN ut ON s.user_type = ut.v LEFT JOIN pf ON s.platform = pf.v
"""

BOT_RULE_METRICS_SQL = """
WITH d AS (SELECT CAST(is_bot AS DOUBLE) AS y, CASE WHEN events_per_min > 5 THEN 1.0 ELSE 0.0 END AS p
           FROM web_sessions WHERE is_bot IS NOT NULL),
c AS (SELECT y AS c, COUNT(*) AS n_label, COUNT(*) FILTER (WHERE p = y) AS tp FROM d GROUP BY y),
pr AS (SELECT p AS c, COUNT(*) AS n_pred FROM d GROUP BY p),
m AS (SELECT c.*, COALESCE(pr.n_pred, 0) AS n_pred,
             CASE WHEN COALESCE(pr.n_pred, 0) > 0 THEN tp / pr.n_pred ELSE 0 END AS P, tp / n_label AS R
      FROM c LEFT JOIN pr USING (c))
SELECT SUM(tp) / SUM(n_label) AS accuracy, SUM(P * n_label) / SUM(n_label) AS weighted_precision,
       SUM(R * n_label) / SUM(n_label) AS weighted_recall,
       SUM(CASE WHEN P + R > 0 THEN 2 * P * R / (P + R) ELSE 0 END * n_label) / SUM(n_label) AS weighted_f1
FROM m
"""
