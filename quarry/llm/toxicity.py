"""Toxic text from confirmed examples and unlabelled text.

Nobody confirms that a text is harmless, so the classifier learns from positives and
unlabelled texts alone.  With the share of toxic texts known, the risk on negatives
is the risk on unlabelled texts less the positives' part in it.  That difference is
held at zero or more; otherwise the model would learn the positives by heart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import in_training_part, labelled_sample, staged
from quarry.sources.tables import load_table

#: ASCII letters in lower case; ASCII marks, digits and control characters split words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32
    for b in range(256)
)


def distinct_words(text: str | None) -> set[bytes]:
    """The different words of a whole text and, marked with ``*``, how the longer ones begin; none for NULL.

    Beginnings carry what was learnt from one form of a word to its other forms.
    """
    words = set(text.encode("utf-8", "replace").translate(_FOLD).split()) if isinstance(text, str) else set()
    return words | {w[:n] + b"*" for w in words for n in (4, 5) if len(w) > n}


@dataclass
class WordModel:
    """A bias and a weight per word."""

    bias: float
    weights: dict[bytes, float]

    def score(self, texts: pd.Series) -> np.ndarray:
        known, w = frozenset(self.weights), self.weights
        z = np.array([self.bias + sum(w[x] for x in known & distinct_words(t)) for t in texts])
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(rows: np.ndarray, cols: np.ndarray, positive: np.ndarray, n_words: int, prior: float, steps: int = 600,
        rate: float = 0.05, decay: float = 2e-4) -> tuple[float, np.ndarray]:
    """Bias and weights that minimise the non-negative risk.

    ``rows`` and ``cols`` are the (text, word) pairs that occur; ``positive`` marks the
    confirmed texts, the others are unlabelled.  When the corrected risk on negatives
    falls below zero, the step climbs out of it instead of going on.
    """
    n, n_pos = len(positive), max(1, int(positive.sum()))
    n_un = max(1, n - int(positive.sum()))
    w, m, v = (np.zeros(n_words + 1) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(rows, w[cols], n)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        loss_neg = np.logaddexp(0, z)
        negative = loss_neg[~positive].sum() / n_un - prior * loss_neg[positive].sum() / n_pos
        on_negative = np.where(positive, -prior * p / n_pos, p / n_un)
        slope = on_negative + np.where(positive, -prior * (1 - p) / n_pos, 0) if negative >= 0 else -on_negative
        g = np.r_[np.bincount(cols, slope[rows], n_words) + decay * w[:-1], slope.sum()]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return float(w[-1]), w[:-1]


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          max_positive: int = 6_000, max_unlabelled: int = 12_000, max_words: int = 20_000, min_texts: int = 4, sure: float = 3.0) -> WordModel:
    """Learn from at most ``max_positive`` confirmed and ``max_unlabelled`` unlabelled texts of the training part.

    The share of toxic texts is taken from the labels of the training part.  The words
    are those of at least ``min_texts`` confirmed texts that are more frequent there than
    in unlabelled texts by over ``sure`` standard errors, the surest first.  With no
    confirmed text every document gets the same low score.
    """
    share = labels.where(in_training_part(key) & F.col(label).isNotNull()).agg(F.avg(F.col(label).cast("double"))).first()[0]
    prior = float(np.clip(share or 0.0, 0.001, 0.9))
    confirmed = labelled_sample(labels.where(F.col(label) == 1), key, label, max_positive)
    # Drawn from all texts, the confirmed ones included: only then is the share right for the sample.
    others = (
        docs.where(in_training_part(key)).groupBy(F.col(key).alias("_key")).agg(F.lit(0).alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key").limit(max_unlabelled)
    )

    def words(batches):
        for batch in batches:
            found = [sorted(distinct_words(t)) for t in batch["_text"]]
            yield pd.DataFrame({"_key": batch["_key"], "_label": batch["_label"], "words": found})

    schema = T.StructType([
        T.StructField("_key", docs.schema[key].dataType), T.StructField("_label", T.IntegerType()),
        T.StructField("words", T.ArrayType(T.BinaryType())),
    ])
    sample = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(
        F.broadcast(confirmed.unionByName(others)), "_key"
    )
    seen = staged(sample.mapInPandas(words, schema).select("_key", "_label", F.explode_outer("words").alias("word")).distinct(),
                  "sample_words")
    n_pos, n_un = (seen.where(F.col("_label") == x).select("_key").distinct().count() for x in (1, 0))
    pos, un = F.sum("_label"), F.count(F.lit(1)) - F.sum("_label")
    vocabulary = (
        seen.where(F.col("word").isNotNull()).groupBy("word").agg(pos.alias("p"), un.alias("u")).where(F.col("p") >= min_texts)
        .withColumn("apart", F.log((F.col("p") + 0.5) / max(1, n_pos)) - F.log((F.col("u") + 0.5) / max(1, n_un))
                    - sure * F.sqrt(1 / (F.col("p") + 0.5) + 1 / (F.col("u") + 0.5)))
        .where(F.col("apart") > 0)
        .orderBy(F.desc("apart"), "word").limit(max_words)
    )
    chosen = [bytes(r["word"]) for r in vocabulary.select("word").collect()]
    if not chosen or not n_un:
        return WordModel(float(np.log(prior / (1 - prior))) if n_pos else -5.0, {})
    numbered = docs.sparkSession.createDataFrame([(w, i) for i, w in enumerate(chosen)], "word binary, number int")
    # The driver gets the numbers of the known words of each sampled text, never the words.
    texts = (
        seen.join(F.broadcast(numbered), "word", "left").groupBy("_label", "_key")
        .agg(F.array_sort(F.collect_list("number")).alias("numbers")).orderBy("_label", "_key").select("_label", "numbers").toPandas()
    )
    rows = np.repeat(np.arange(len(texts)), texts["numbers"].map(len))
    cols = np.concatenate(texts["numbers"].tolist()).astype(np.int64)
    bias, weights = fit(rows, cols, texts["_label"].to_numpy() == 1, len(chosen), prior)
    return WordModel(bias, {w: float(x) for w, x in zip(chosen, weights, strict=True) if abs(x) > 1e-3})


def score_texts(docs: DataFrame, model: WordModel, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the likelihood that a text is toxic; NULL and empty texts get the score of a text without known words."""

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return docs.withColumn(out, score(F.col(text)))


def document_toxicity_scores(spark: SparkSession, data_dir: str, least: float = 0.5) -> DataFrame:
    """Toxicity score and verdict of every document; ``held_out`` marks those whose labels were never read."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, load_table(spark, data_dir, "labels"))
    return score_texts(docs, model).select(
        "doc_id", (~in_training_part("doc_id")).alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )
