"""Which languages a text is written in, and how much of it in each.

A text is taken as a mixture: every run of three letters comes from one of its
languages.  Expectation-maximisation finds the shares that make the text likeliest.
More languages always fit a little better, so each further one has to raise the
likelihood by more than a penalty.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load_table

#: Runs of three letters are counted in this many buckets.
BUCKETS = 1 << 14
UNKNOWN = "und"
_AT_ONCE = 64


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of the three-letter runs of a whole text, in lower case; a word's ends count as letters.

    Both are empty exactly if the text is NULL or has no letter.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint32)
    codes = np.r_[np.uint32(0), codes, np.uint32(0)]
    codes = codes[np.r_[True, (codes[1:] > 0) | (codes[:-1] > 0)]]
    before, here, after = codes[:-2], codes[1:-1], codes[2:]
    mixed = (before * np.uint32(0x9E3779B1) ^ here * np.uint32(0x85EBCA77)) + after * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    counts = np.bincount((mixed >> np.uint32(18))[here > 0], minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at, counts[at].astype(float)


@dataclass
class LanguageModel:
    """Names of the languages and, per bucket and language, the likelihood of a run."""

    names: list[str]
    likelihood: np.ndarray

    def mixture(self, text: str | None, penalty: float = 3.0, steps: int = 20) -> list[tuple[str, float]]:
        """The languages of a text with their shares, the largest first; none without a letter.

        A language joins only if it adds over ``penalty`` times the logarithm of the text's
        length to the log-likelihood.  The slope towards a language bounds what it can add,
        so most texts are done after one look.
        """
        at, n = letter_runs(text)
        if not len(at) or not self.names:
            return []
        p, total = self.likelihood[at], n.sum()
        least = penalty * np.log(total + 1)
        single = n @ np.log(p)
        chosen, shares = [int(single.argmax())], np.ones(1)
        value = single[chosen[0]]
        while len(chosen) < len(self.names):
            slope = (n / (p[:, chosen] @ shares)) @ p - total
            slope[chosen] = -np.inf
            if slope.max() <= least:
                break
            wider = [*chosen, int(slope.argmax())]
            q, parts = p[:, wider], np.r_[shares * 0.8, 0.2]
            for _ in range(steps):
                parts = parts * ((n / (q @ parts)) @ q) / total
            better = n @ np.log(q @ parts)
            if better - value <= least:
                break
            chosen, shares, value = wider, parts, better
        return sorted(((self.names[i], float(s)) for i, s in zip(chosen, shares, strict=True)), key=lambda x: (-x[1], x[0]))


def train(docs: DataFrame, text: str = "text", lang: str = "lang", smooth: float = 0.5) -> LanguageModel:
    """Count the runs of all given texts whose language is known.

    The driver gets one number per bucket and language.  Without such texts the model
    knows no language.
    """
    def count(batches):
        sums: dict[str, np.ndarray] = {}

        def table() -> pd.DataFrame:
            rows = [(name, *np.nonzero(c), c[c > 0]) for name, c in sums.items()]
            sums.clear()
            return pd.concat([pd.DataFrame({"lang": name, "bucket": at, "n": n}) for name, at, n in rows])

        for batch in batches:
            for name, t in zip(batch["lang"], batch["text"], strict=True):
                at, n = letter_runs(t)
                sums.setdefault(name, np.zeros(BUCKETS))[at] += n
                if len(sums) == _AT_ONCE:
                    yield table()
        if sums:
            yield table()

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = known.mapInPandas(count, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    sums = np.zeros((BUCKETS, len(names)))
    sums[counts["bucket"], np.searchsorted(names, counts["lang"]) if names else []] = counts["n"]
    return LanguageModel(names, (sums + smooth) / (sums.sum(axis=0) + smooth * BUCKETS))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "languages") -> DataFrame:
    """``docs`` with the languages of each text as (lang, share), the largest first; empty for NULL and without a letter."""

    @F.pandas_udf("array<struct<lang:string,share:double>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"lang": name, "share": share} for name, share in model.mixture(t)] for t in texts])

    return docs.withColumn(out, find(F.col(text)))


def held_out(doc_id: str) -> Column:
    """True for the fourth of the ids whose texts and languages are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, its share, and all languages found."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out("doc_id")))
    main = F.get("languages", F.lit(0))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(F.least(main["share"], F.lit(1.0)), F.lit(0.0)).alias("score"), "languages",
    )
