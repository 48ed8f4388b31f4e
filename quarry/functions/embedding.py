"""Batched text embedding through a caller-supplied encoder.

The encoder is any callable from a list of strings to a list of vectors; it
runs inside an iterator pandas UDF, so it is created once per task and fed
Arrow batches of ``batch_size`` texts, never one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hashed_trigram_encoder(dim: int = 64) -> Callable[[list[str]], list[list[float]]]:
    """A deterministic stand-in encoder: unit-length counts of hashed character trigrams."""
    import zlib

    def encode(texts: list[str]) -> list[list[float]]:
        out = []
        for t in texts:
            v = np.zeros(dim, dtype=np.float64)
            s = f"  {t or ''}  "
            for i in range(len(s) - 2):
                v[zlib.crc32(s[i:i + 3].encode("utf-8")) % dim] += 1.0
            n = np.linalg.norm(v)
            out.append((v / n if n else v).astype(np.float32).tolist())
        return out

    return encode


def embed_text(text: Column, encoder_factory: Callable[[], Callable[[list[str]], list]], batch_size: int = 20) -> Column:
    """An array<float> embedding column computed in batches of ``batch_size`` texts."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_factory()
        for batch in batches:
            texts = batch.fillna("").tolist()
            vectors = []
            for start in range(0, len(texts), batch_size):
                vectors.extend(encoder(texts[start:start + batch_size]))
            yield pd.Series(vectors)

    return _embed(text)
