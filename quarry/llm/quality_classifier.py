"""Text quality by an additive model with pairwise interactions.

Every feature has a lookup table over its bins, and chosen pairs of features have
a small table over both; a score is the sum of the entries that a text falls into,
so each verdict can be read off the tables.  Boosting learns the tables: it goes
round the features, and each step adds a small regression tree over the bins of one.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import in_training_part, labelled_sample
from quarry.sources.tables import load_table

FEATURES = (
    "log_words", "chars_per_word", "mark_share", "symbol_share", "digit_share", "upper_share",
    "distinct_word_share", "distinct_line_share", "log_words_per_line", "non_ascii_share", "longest_word",
)
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>{}[]=_~^\\/@+"
_MARKS = b"!\"'(),-.:;?`" + _SYMBOLS


def text_features(texts: pd.Series) -> np.ndarray:
    """One row of ``FEATURES`` per whole text; NULL counts as empty, and an empty text gives zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        words = data.split()
        if not words:
            continue
        lines = [x for x in data.split(b"\n") if x.strip()]
        chars = sum(map(len, words))

        def share(of: bytes, data: bytes = data, chars: int = chars) -> float:
            return (len(data) - len(data.translate(None, of))) / chars

        out[i] = (
            np.log1p(len(words)), chars / len(words), share(_MARKS), share(_SYMBOLS), share(_DIGITS), share(_UPPER),
            len(set(words)) / len(words), len(set(lines)) / len(lines), np.log1p(len(words) / len(lines)),
            0.0 if data.isascii() else (len(data) - len(text)) / chars, min(200, max(map(len, words))),
        )
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """Values per bin of a regression tree that splits the bins into at most ``leaves`` ranges."""
    ranges, cg, ch = [(0, len(g))], np.r_[0, g.cumsum()], np.r_[0, h.cumsum()]
    while len(ranges) < leaves:
        best = (1e-9, None, None)
        for a, b in ranges:
            if b - a < 2:
                continue
            at = np.arange(a + 1, b)
            left_g, left_h, all_g, all_h = cg[at] - cg[a], ch[at] - ch[a], cg[b] - cg[a], ch[b] - ch[a]
            gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (gain[k], (a, b), int(at[k]))
        if best[1] is None:
            break
        (a, b), cut = best[1], best[2]
        ranges = [r for r in ranges if r != (a, b)] + [(a, cut), (cut, b)]
    out = np.zeros(len(g))
    for a, b in ranges:
        out[a:b] = _leaf(cg[b] - cg[a], ch[b] - ch[a])
    return out


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree with one cut on either axis of a grid of bins: its gain and its values."""
    cg, ch = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h))
    r, c = np.meshgrid(np.arange(1, g.shape[0]), np.arange(1, g.shape[1]), indexing="ij")
    parts = []
    for x in (cg, ch):
        corner, top, left, full = x[r, c], x[r, -1], x[-1, c], x[-1, -1]
        parts.append((corner, top - corner, left - corner, full - top - left + corner))
    gain = sum(a**2 / (b + 1) for a, b in zip(*parts, strict=True)) - cg[-1, -1] ** 2 / (ch[-1, -1] + 1)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    value = [_leaf(a[i, j], b[i, j]) for a, b in zip(*parts, strict=True)]
    out = np.empty(g.shape)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = value
    return float(gain[i, j]), out


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``score`` adds up the entries of each row."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], x[:, f], side="right")]
        for (a, b), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.coarse[f], x[:, f], side="right") for f in (a, b))]
        return _sigmoid(total)


def fit(x: np.ndarray, y: np.ndarray, bins: int = 48, rounds: int = 150, rate: float = 0.15, leaves: int = 3,
        n_pairs: int = 6, pair_bins: int = 8) -> AdditiveModel:
    """Boost the tables of single features, then those of the ``n_pairs`` pairs that explain most of what is left.

    Without examples of both classes the model gives every text the smoothed share of class 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base, none = float(np.log(share / (1 - share))), np.zeros(0)
    if len(np.unique(y)) < 2:
        return AdditiveModel(base, [none] * x.shape[1], [np.zeros(1)] * x.shape[1], [none] * x.shape[1], {})
    edges, coarse = ([np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) for c in x.T] for n in (bins, pair_bins))
    fine_at, coarse_at = ([np.searchsorted(e, c, side="right") for e, c in zip(es, x.T, strict=True)] for es in (edges, coarse))
    tables, total = [np.zeros(len(e) + 1) for e in edges], np.full(len(y), base)
    for _ in range(rounds):
        for f, at in enumerate(fine_at):
            p = _sigmoid(total)
            n = len(tables[f])
            step = rate * _tree(np.bincount(at, y - p, n), np.bincount(at, p * (1 - p), n), leaves)
            tables[f] += step
            total += step[at]

    def grid(a: int, b: int) -> tuple[tuple[int, int], np.ndarray, np.ndarray, np.ndarray]:
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        at, p = coarse_at[a] * shape[1] + coarse_at[b], _sigmoid(total)
        g, h = (np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p)))
        return shape, at, g, h

    usable = [f for f in range(x.shape[1]) if len(coarse[f])]
    gains = {(a, b): _quadrants(*grid(a, b)[2:])[0] for a, b in combinations(usable, 2)}
    pairs = {}
    for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]:
        pairs[pair] = np.zeros(grid(*pair)[0])
    for _ in range(rounds // 3):
        for pair, table in pairs.items():
            _, at, g, h = grid(*pair)
            step = rate * _quadrants(g, h)[1]
            table += step
            total += step.ravel()[at]
    return AdditiveModel(base, edges, tables, coarse, pairs)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents of the training part; only their features reach the driver."""
    sample = labelled_sample(labels, key, label, max_rows)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample), "_key")

    def measure(batches):
        for batch in batches:
            x = pd.DataFrame(text_features(batch["_text"]), columns=list(FEATURES))
            yield x.assign(_key=batch["_key"].to_numpy(), _label=batch["_label"].to_numpy())

    fields = [T.StructField(c, T.DoubleType()) for c in FEATURES]
    schema = T.StructType([*fields, T.StructField("_key", docs.schema[key].dataType), T.StructField("_label", T.IntegerType())])
    one_each = rows.mapInPandas(measure, schema).groupBy("_key").agg(F.min(F.struct("_label", *FEATURES)).alias("r"))
    data = one_each.orderBy("_key").select("r.*").toPandas()
    return fit(data[list(FEATURES)].to_numpy(dtype=float), data["_label"].to_numpy(dtype=float))


def score_texts(docs: DataFrame, model: AdditiveModel, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the likelihood of class 1; every row gets a score, NULL and empty texts too."""

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_features(texts)))

    return docs.withColumn(out, score(F.col(text)))


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, with the columns they came with."""
    scored = score_texts(docs, train(docs, labels, key, text), text, "_score")
    return scored.where(F.col("_score") >= least).drop("_score")


def document_quality_scores(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """Quality score and verdict of every document; ``held_out`` marks those whose labels were never read."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, load_table(spark, data_dir, "labels"))
    return score_texts(docs, model).select(
        "doc_id", (~in_training_part("doc_id")).alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )
