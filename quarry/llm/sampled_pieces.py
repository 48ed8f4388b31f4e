"""Sampled subword pieces of a SentencePiece vocabulary, and the way back.

A text has many segmentations into pieces.  Training on samples of them makes a model
robust, as long as a run can be repeated.  The pieces that fit a text form a lattice; a
forward pass sums the weight of all paths to each point, and walking back from the end
draws one path with its exact probability.  The draws depend on the row's key and the
place in the text alone.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load_table

#: No piece joins letters with anything but blanks before them, so a text falls into parts
#: that have lattices of their own.  Parts of over 32 characters are cut.
_PARTS = re.compile(r" {0,16}(?:[^\W\d_]{1,32}|(?:[^\w ]|_){1,32}|\d{1,32})| {1,32}")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PARTS_AT_ONCE = 800_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Vocabulary:
    """The pieces of a model file with sampling weights.

    Models with piece probabilities use them.  Merge models only rank their pieces; there
    a piece's weight falls with its rank, as frequencies of words do.  ``sharpness`` is the
    power of the weights: at one nearly all common words stay whole, near zero all
    segmentations are alike.
    """

    def __init__(self, model_file: str, sharpness: float = 0.3) -> None:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        self.bytes_of = [b""] * len(model.pieces)
        self.byte_id = np.zeros(256, np.int64)
        ranked = model.trainer_spec.model_type == 2
        pieces, ids, logs = [], [], []
        for i, p in enumerate(model.pieces):
            if p.type == 6:
                self.bytes_of[i] = bytes([int(p.piece[3:5], 16)])
                self.byte_id[self.bytes_of[i][0]] = i
            elif p.type in (1, 4):
                text = p.piece.replace("▁", " ")
                self.bytes_of[i] = text.encode()
                pieces.append(text)
                ids.append(i)
                logs.append(-np.log(i + 10.0) - 2.4 if ranked else p.score)
        # Every beginning of a piece has a code; -1 marks those that aren't pieces themselves.
        found: dict[int, int] = {}
        for n, text in enumerate(pieces):
            code = 0
            for k, c in enumerate(text):
                code = (code + ord(c) + 1) * int(_STEP) % (1 << 64)
                if k == len(text) - 1:
                    found[code] = n
                else:
                    found.setdefault(code, -1)
        self.codes = np.array(sorted(found), np.uint64)
        self.piece = np.array([found[int(c)] for c in self.codes], np.int64)
        self.ids, self.weights = np.array(ids), np.exp(sharpness * np.array(logs))
        self.rare = float(self.weights.min()) * 1e-2

    def _edges(self, chars: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in the parts: point before, point after, id and weight, by the point after.

        A character that no piece covers alone gets an edge of its own, whose id is
        minus one less its code point; it is written as bytes.
        """
        at, code, out, length = np.arange(len(chars)), np.zeros(len(chars), np.uint64), [], 0
        alone = np.zeros(len(chars), bool)
        while len(at):
            code = (code + chars[at + length].astype(np.uint64) + np.uint64(1)) * _STEP
            length += 1
            i = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            known = self.codes[i] == code
            at, code, i = at[known], code[known], self.piece[i[known]]
            whole = i >= 0
            out.append((at[whole], np.full(whole.sum(), length), self.ids[i[whole]], self.weights[i[whole]]))
            if length == 1:
                alone[at[whole]] = True
            more = room[at] > length
            at, code = at[more], code[more]
        bare = np.flatnonzero(~alone)
        out.append((bare, np.ones(len(bare), np.int64), -1 - chars[bare].astype(np.int64), np.full(len(bare), self.rare)))
        start, size, piece, weight = (np.concatenate(x) for x in zip(*out, strict=True))
        order = np.lexsort((start, start + size))
        return start[order], (start + size)[order], piece[order], weight[order]

    def sample(self, parts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all parts in order, and the number of pieces of each part."""
        which, index = pd.factorize(np.array(parts, dtype=object))
        size = np.fromiter(map(len, index), np.int64, len(index))
        last = size.cumsum()
        chars = np.frombuffer("".join(index).encode("utf-32-le", "surrogatepass"), np.uint32)
        room = np.repeat(last, size) - np.arange(len(chars))
        start, end, piece, weight = self._edges(chars, room)
        # Points are numbered by the character before them; the first point of a part is its own, of weight one.
        first = np.repeat(last - size, size)
        depth = end - first[end - 1]
        forward = np.zeros(len(chars) + 1)
        share = np.zeros(len(end))
        by_depth = np.argsort(depth, kind="stable")
        cuts = np.searchsorted(depth[by_depth], np.arange(1, depth.max() + 2))
        for a, b in zip(cuts, cuts[1:], strict=False):
            e = by_depth[a:b]
            from_start = start[e] == first[start[e]]
            share[e] = np.where(from_start, 1.0, forward[start[e]]) * weight[e]
            low = end[e].min()
            sums = np.bincount(end[e] - low, share[e])
            hit = np.flatnonzero(sums)
            forward[hit + low] = sums[hit]
        # Whole numbers make the draw independent of what else is in the batch.
        portion = np.maximum(1, (share / forward[end] * (1 << 30)).astype(np.int64))
        upto = np.r_[0, portion.cumsum()]
        opens = np.r_[0, np.bincount(end, minlength=len(chars) + 1).cumsum()]
        point, begins, active, step = last[which], (last - size)[which], np.arange(len(parts)), 0
        taken, owners = [], []
        while len(active):
            low, high = upto[opens[point]], upto[opens[point + 1]]
            draw = _mix(seeds[active] + np.uint64(step * int(_STEP) % (1 << 64))) >> np.uint64(33)
            goal, e, on = low + (draw.astype(np.int64) * (high - low) >> 31), opens[point], np.arange(len(point))
            while len(on := on[upto[e[on] + 1] <= goal[on]]):
                e[on] += 1
            taken.append(piece[e])
            owners.append(active)
            point = start[e]
            going = point > begins[active]
            active, point, step = active[going], point[going], step + 1
        count = np.bincount(np.concatenate(owners), minlength=len(parts))
        ends, out = count.cumsum(), np.empty(count.sum(), np.int64)
        for k, (owner, ids) in enumerate(zip(owners, taken, strict=True)):
            out[ends[owner] - 1 - k] = ids
        return out, count

    def _with_bytes(self, ids: np.ndarray) -> np.ndarray:
        """Characters without a piece written out as the pieces of their bytes."""
        bare = np.flatnonzero(ids < 0)
        if not len(bare):
            return ids
        kinds, kind = np.unique(ids[bare], return_inverse=True)
        encoded = [np.frombuffer(chr(-1 - int(c)).encode("utf-8", "replace"), np.uint8) for c in kinds]
        width = np.ones(len(ids), np.int64)
        width[bare] = np.array([len(x) for x in encoded])[kind]
        out, at = np.repeat(ids, width), width.cumsum() - width
        for k, x in enumerate(encoded):
            where = at[bare[kind == k]]
            for j, b in enumerate(x):
                out[where + j] = self.byte_id[b]
        return out

    def encode(self, texts: list[str | None], keys: list) -> list[np.ndarray]:
        """One sampled segmentation per text; NULL and empty texts have no pieces."""
        done: list[list[np.ndarray]] = [[] for _ in texts]
        parts: list[str] = []
        seeds: list[np.ndarray] = []
        owners: list[tuple[int, int]] = []

        def flush() -> None:
            if parts:
                ids, count = self.sample(parts, np.concatenate(seeds))
                ends, at, begin = count.cumsum(), 0, 0
                for i, n in owners:
                    at += n
                    done[i].append(self._with_bytes(ids[begin : ends[at - 1]]))
                    begin = ends[at - 1]
            parts.clear(), seeds.clear(), owners.clear()

        for i, (text, key) in enumerate(zip(texts, keys, strict=True)):
            found = _PARTS.findall(" " + text) if text else []
            seed = np.uint64(xxhash.xxh64_intdigest(str(key), 1))
            for a in range(0, len(found), _PARTS_AT_ONCE):
                some = found[a : a + _PARTS_AT_ONCE]
                parts += some
                seeds.append(_mix(seed + np.arange(a, a + len(some), dtype=np.uint64)))
                owners.append((i, len(some)))
                if len(parts) >= _PARTS_AT_ONCE:
                    flush()
        flush()
        return [np.concatenate(x) if x else np.zeros(0, np.int64) for x in done]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces were made from."""
        table = self.bytes_of
        return b"".join([table[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(model_file: str, sharpness: float = 0.3) -> Vocabulary:
    """Read once per process; the file must lie under the same path on every worker."""
    return Vocabulary(model_file, sharpness)


def sample_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text", sharpness: float = 0.3) -> DataFrame:
    """(key, pieces, n_pieces, lossless): sampled piece ids, and whether decoding them gives the text back.

    The same key and text give the same pieces on every run, however Spark deals out the
    rows.  NULL and empty texts have an empty list.
    """

    def encode(batches):
        own = vocabulary(model_file, sharpness)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at : at + 2000]
                ids = own.encode(part["_text"].tolist(), part["_seed"].tolist())
                same = [own.decode(x) == (t or "") for x, t in zip(ids, part["_text"], strict=True)]
                yield pd.DataFrame({"_key": part["_key"], "pieces": [x.astype(np.int32) for x in ids],
                                    "n_pieces": [len(x) for x in ids], "lossless": same})

    rows = docs.select(F.col(key).alias("_key"), F.col(key).cast("string").alias("_seed"), F.col(text).alias("_text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInPandas(encode, f"_key {kind}, pieces array<int>, n_pieces long, lossless boolean").withColumnRenamed("_key", key)


def decode_pieces(encoded: DataFrame, model_file: str, pieces: str = "pieces", out: str = "text") -> DataFrame:
    """``encoded`` with the text of each list of pieces; NULL lists give NULL."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        own = vocabulary(model_file)
        return pd.Series([None if x is None else own.decode(np.asarray(x)) for x in lists], dtype=object)

    return encoded.withColumn(out, decode(pieces))


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """One sampled segmentation of every document; the model lies in the folder of ``TOKENIZER_DIR`` by default."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_pieces(load_table(spark, data_dir, "documents"), path)
