"""Byte-exact removal of long strings that an earlier document holds.

A string of ``LENGTH`` bytes repeats if and only if two suffixes agree in their first
``LENGTH`` bytes, so suffixes are kept as arrays sorted by fingerprints of that depth.
Not every suffix is needed.  Each window of ``LENGTH`` bytes has an anchor, its byte run
with the least hash; neighbouring windows share it, and equal windows have the same one.
So neighbouring windows with one anchor travel as one entry.

Every batch of documents brings its sorted array.  An index keeps arrays in levels and
merges those of like size, so each entry is moved only a logarithmic number of times.
Repeats are read off once all levels are joined; the index ends with its task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import discard, partitions_for, staged
from quarry.sources.tables import load_table

LENGTH = 50
_ANCHOR = 24
_CHUNK = 1 << 18
_PORTION = 8 << 20
_LAST = np.iinfo(np.int64).max
_RANDOM = np.random.default_rng(50)
_BYTE = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_BY = _RANDOM.integers(0, 1 << 64, 9, dtype=np.uint64) | np.uint64(1)
#: Bits of the table that says which anchors are worth another look; its size never changes.
_FILTER_BITS, _PART_BITS = 27, 18
#: Bytes of a text, given by its id and hash.
_PLACE = np.dtype([("id", "i8"), ("hash", "i8"), ("start", "u4"), ("stop", "u4")])
_VALUES, _PLACED, _AGAIN = range(3)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Runs(NamedTuple):
    """Neighbouring windows with one anchor: text number, first byte in it, number of windows, fingerprints."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray
    first: np.ndarray
    windows: np.ndarray

    def each_window(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, start and fingerprint of every single window of the chosen runs."""
        count = self.count[chosen]
        step = np.arange(count.sum()) - np.repeat(count.cumsum() - count, count)
        return (np.repeat(self.text[chosen], count), np.repeat(self.start[chosen], count) + step,
                self.windows[np.repeat(self.first[chosen], count) + step])


def runs(texts: list[bytes]) -> Iterator[Runs]:
    """The runs of all texts; no window reaches over the end of a text.

    Long input is taken in chunks.  A run cut at a chunk's edge has another fingerprint
    than its copies, which then are compared window by window.
    """
    ends = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    for base in range(0, len(data) - LENGTH + 1, _CHUNK):
        one = _BYTE[data[base : base + _CHUNK + LENGTH - 1]]
        n = len(one) - LENGTH + 1
        two = one[:-1] * _BY[0] + one[1:]
        four = two[:-2] * _BY[1] + two[2:]
        eight = four[:-4] * _BY[2] + four[4:]
        sixteen = eight[:-8] * _BY[3] + eight[8:]
        anchors = _mix(sixteen[:-8] * _BY[4] + eight[16:])
        windows = _mix((sixteen[:n] * _BY[5] + sixteen[16 : 16 + n]) * _BY[6] + sixteen[32 : 32 + n] * _BY[2] + two[48 : 48 + n])
        least = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
        width, wanted = 1, LENGTH - _ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        edges = np.r_[ends, ends[1:] - LENGTH + 1] - base
        start = np.unique(np.r_[0, np.flatnonzero(at[1:] != at[:-1]) + 1, edges[(edges > 0) & (edges < n)]])
        stop = np.r_[start[1:], n]
        text = np.searchsorted(ends, start + base, side="right") - 1
        inside = start + base + LENGTH <= ends[text + 1]
        start, stop, text = start[inside], stop[inside], text[inside]
        whole = _mix(windows[start] * _BY[7] + windows[stop - 1] * _BY[8] + (stop - start).astype(np.uint64))
        # Least hashes crowd near zero; mixed again they spread evenly over the shards.
        yield Runs(text, start + base - ends[text], stop - start, _mix(anchors[at[start]]), whole, start, windows)


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches, as many at a time as hold about ``_PORTION`` bytes of text."""
    for batch in batches:
        for _, part in batch.groupby(batch["text"].map(len).cumsum() // _PORTION, sort=False):
            yield part


class Level(NamedTuple):
    """A sorted array of fingerprints, each with its smallest value and whether others occur."""

    codes: np.ndarray
    least: np.ndarray
    several: np.ndarray

    def before(self, codes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Whether each fingerprint, all of them known here, has a smaller value too."""
        return self.least[np.searchsorted(self.codes, codes)] < values


def level(codes: np.ndarray, values: np.ndarray, several: np.ndarray | None = None) -> Level:
    """Sort and keep one entry per fingerprint."""
    if not len(codes):
        return Level(codes, values, np.zeros(0, bool))
    order = np.argsort(codes, kind="stable")
    codes, values = codes[order], values[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    least = np.minimum.reduceat(values, first)
    other = np.maximum.reduceat(values, first) != least
    if several is not None:
        other |= np.logical_or.reduceat(several[order], first)
    return Level(codes[first], least, other)


class SuffixIndex:
    """Levels of sorted arrays, each over twice as large as the next."""

    def __init__(self) -> None:
        self.levels: list[Level] = []

    def add(self, new: Level) -> None:
        while self.levels and len(self.levels[-1].codes) <= 2 * len(new.codes):
            old = self.levels.pop()
            new = level(*(np.concatenate(x) for x in zip(old, new, strict=True)))
        self.levels.append(new)

    def all(self) -> Level:
        """All levels as one."""
        return level(*(np.concatenate(x) for x in zip(*self.levels, strict=True)))


def _first_bit(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of a fingerprint and its value in a bit table, near the place of the fingerprint alone."""
    return (codes >> np.uint64(64 - _FILTER_BITS)) ^ (_mix(values.astype(np.uint64)) & np.uint64(1023))


def _places(ids: np.ndarray, hashes: np.ndarray, text: np.ndarray, start: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """The bytes that ``count`` windows from ``start`` on cover, each with the id and the hash of its text."""
    out = np.empty(len(text), _PLACE)
    out["id"], out["hash"], out["start"], out["stop"] = ids[text], hashes[text], start, start + count + LENGTH - 1
    return out


def _joined(places: np.ndarray) -> np.ndarray:
    """The places of each text, with those that touch or overlap made one."""
    if not len(places):
        return places
    places = places[np.lexsort((places["start"], places["hash"], places["id"]))]
    same_text = (places["id"][1:] == places["id"][:-1]) & (places["hash"][1:] == places["hash"][:-1])
    # Set one after the other, far enough apart, the texts' places need one running maximum.
    shift = np.cumsum(np.r_[True, ~same_text]) * (int(places["stop"].max()) + 2)
    reached = np.maximum.accumulate(places["stop"] + shift)
    first = np.flatnonzero(np.r_[True, (places["start"] + shift)[1:] > reached[:-1]])
    out = places[first]
    out["stop"] = (reached - shift)[np.r_[first[1:], len(places)] - 1]
    return out


def _by_text(places: np.ndarray, shards: int) -> Iterator[tuple[int, bytes]]:
    """The places dealt by their texts; copies of one text are spread by their ids."""
    shard = _shard(_mix(places["hash"].view(np.uint64) ^ _mix(places["id"].view(np.uint64) * _BY[0])), shards)
    order = np.argsort(shard, kind="stable")
    for i, part in _cut(shard[order], shards):
        yield i, places[order[part]].tobytes()


def _shard(codes: np.ndarray, shards: int) -> np.ndarray:
    return ((codes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _cut(shard: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Each shard that occurs in the ascending numbers, and where."""
    cuts = np.searchsorted(shard, np.arange(shards + 1))
    return ((i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a)


def _shared(texts: DataFrame, entries, shards: int, code_bytes: int = 8) -> DataFrame:
    """(kind, code, data): what the joined arrays of all portions say about the fingerprints.

    ``entries`` turns the runs of a portion into (kind, fingerprints, values).  Of kind
    ``_VALUES`` come the fingerprints that occur with several values.  Of kind ``_PLACED``,
    whose values are places, comes a bit table of all fingerprints with the smallest ids
    they occur with, in pieces; ``code`` is the first byte of a piece.  The places where a
    fingerprint stands again, in a text with a larger id, come as kind ``_AGAIN``, dealt by
    texts.

    A portion itself knows the repeats inside it and sends only the first places on, so a
    fingerprint in a third of all documents is as cheap as any.
    """

    def arrays(batches):
        for batch in _portions(batches):
            parts: dict[int, list] = {}
            ids, hashes = batch["id"].to_numpy(), batch["code"].to_numpy()
            for r in runs(batch["text"].tolist()):
                for kind, codes, values in entries(r, ids, hashes):
                    parts.setdefault(kind, []).append((codes, values))
            rows = []
            for kind, found in parts.items():
                codes, values = (np.concatenate(x) for x in zip(*found, strict=True))
                if kind == _PLACED:
                    order = np.argsort(codes, kind="stable")
                    codes, values = codes[order], values[order]
                    again = level(codes, values["id"]).before(codes, values["id"])
                    rows += [(_AGAIN, i, b"", x, b"") for i, x in _by_text(_joined(values[again]), shards)]
                    sent = Level(codes[~again], values[~again], np.zeros(0, bool))
                else:
                    sent = level(codes, values)
                short = (sent.codes >> np.uint64(64 - 8 * code_bytes)).astype(f"u{code_bytes}")
                rows += [(kind, i, short[x].tobytes(), sent.least[x].tobytes(), sent.several[x].tobytes())
                         for i, x in _cut(_shard(sent.codes, shards), shards)]
            if rows:
                yield pd.DataFrame(rows, columns=["kind", "shard", "codes", "values", "several"])

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        kind, shard = part["kind"].iloc[0], part["shard"].iloc[0]
        if kind == _AGAIN:
            return pd.DataFrame({"kind": [kind], "code": [shard], "data": [b"".join(part["values"])]})
        index, placed = SuffixIndex(), []
        for r in part.itertuples(index=False):
            codes = np.frombuffer(r.codes, f"u{code_bytes}").astype(np.uint64) << np.uint64(64 - 8 * code_bytes)
            if kind == _PLACED:
                placed.append((codes, np.frombuffer(r.values, _PLACE)))
                index.add(level(codes, placed[-1][1]["id"]))
            else:
                index.add(Level(codes, np.frombuffer(r.values, np.int64), np.frombuffer(r.several, bool)))
        every = index.all()
        if kind == _VALUES:
            return pd.DataFrame({"kind": kind, "code": every.codes[every.several].view(np.int64), "data": None})
        again = np.concatenate([places[every.before(codes, places["id"])] for codes, places in placed])
        bit = _first_bit(every.codes, every.least).astype(np.int64)
        begin = int(bit.min()) >> 3
        table = np.zeros((int(bit.max()) >> 3) + 1 - begin << 3, bool)
        table[bit - (begin << 3)] = True
        rows = [(_PLACED, begin, np.packbits(table).tobytes()), *((_AGAIN, i, x) for i, x in _by_text(again, shards))]
        return pd.DataFrame(rows, columns=["kind", "code", "data"])

    sent = texts.mapInPandas(arrays, "kind int, shard int, codes binary, values binary, several binary")
    return staged(sent.groupBy("kind", "shard").applyInPandas(merge, "kind int, code long, data binary"), "shared", _PORTION)


class BitTable:
    """Bits that are sent compressed, so a table with few bits set is small on every disk it passes."""

    def __init__(self, data: bytes) -> None:
        self.bits = np.frombuffer(data, np.uint8)

    def __reduce__(self):
        return _unpacked, (zlib.compress(self.bits, 1),)


def _unpacked(packed: bytes) -> BitTable:
    return BitTable(zlib.decompress(packed))


def _filter(codes: DataFrame) -> BitTable:
    """A bit table of fixed size with the bits of all fingerprints set; stray hits cost time, never a result."""
    bits = codes.where(F.col("kind") == _VALUES).select(F.shiftrightunsigned("code", 64 - _FILTER_BITS).alias("bit")).distinct()

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros(1 << _PART_BITS, bool)
        table[part["bit"].to_numpy() & ((1 << _PART_BITS) - 1)] = True
        return pd.DataFrame({"part": [int(part["bit"].iloc[0]) >> _PART_BITS], "bits": [np.packbits(table).tobytes()]})

    table = np.zeros((1 << (_FILTER_BITS - _PART_BITS), 1 << (_PART_BITS - 3)), np.uint8)
    for row in bits.groupBy(F.shiftright("bit", _PART_BITS)).applyInPandas(pack, "part int, bits binary").collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return BitTable(table.tobytes())


def _first_filter(found: DataFrame) -> BitTable:
    """A bit table with the bits of all fingerprints and their smallest values set."""
    table = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    for row in found.where(F.col("kind") == _PLACED).select("code", "data").toLocalIterator():
        table[row["code"] : row["code"] + len(row["data"])] |= np.frombuffer(row["data"], np.uint8)
    return BitTable(table.tobytes())


def _in(table: BitTable, codes: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    bit = codes >> np.uint64(64 - _FILTER_BITS) if values is None else _first_bit(codes, values)
    return (table.bits[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 == 1


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, code, start, stop): bytes covered by strings of ``LENGTH`` bytes that start in a document with a smaller key too.

    Documents with equal keys never count as earlier than one another, and rows without a
    key count as the last.  ``code`` tells apart different texts with one key.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("id"), F.xxhash64(text).alias("code"),
                        F.col(text).cast("binary").alias("text")).where(F.octet_length(text) >= LENGTH)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = partitions_for(spark, total, 2 * _PORTION)
    anchors = _shared(texts, lambda r, ids, _: [(_VALUES, r.anchor, ids[r.text])], shards, code_bytes=4)
    in_several = spark.sparkContext.broadcast(_filter(anchors))
    discard(anchors)

    def runs_and_anchors(r: Runs, ids: np.ndarray, hashes: np.ndarray):
        near = _in(in_several.value, r.anchor)
        yield _PLACED, r.whole[near], _places(ids, hashes, r.text[near], r.start[near], r.count[near])
        yield _VALUES, r.anchor[near], r.whole[near].view(np.int64)

    wholes = _shared(texts, runs_and_anchors, shards)
    # An anchor with different runs: their windows may still be equal in part.  Only the first
    # document with a run has to look at its windows; to the others all of them are repeats.
    in_part = spark.sparkContext.broadcast(_filter(wholes))
    first_with = spark.sparkContext.broadcast(_first_filter(wholes))

    def single_windows(r: Runs, ids: np.ndarray, hashes: np.ndarray):
        several = _in(in_several.value, r.anchor) & _in(in_part.value, r.anchor)
        text, start, windows = r.each_window(several & _in(first_with.value, r.whole, ids[r.text]))
        yield _PLACED, windows, _places(ids, hashes, text, start, 1)

    parts = _shared(texts, single_windows, shards)

    def spans(part: pd.DataFrame) -> pd.DataFrame:
        places = _joined(np.frombuffer(b"".join(part["data"]), _PLACE))
        return pd.DataFrame({"id": places["id"], "code": places["hash"], "start": places["start"].astype(np.int64), "stop": places["stop"].astype(np.int64)})

    again = wholes.unionByName(parts).where(F.col("kind") == _AGAIN)
    found = staged(again.groupBy("code").applyInPandas(spans, "id long, code long, start long, stop long"), "repeats", _PORTION)
    discard(wholes, parts)
    return found


def _merged(ranges) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted((r["start"], r["stop"]) for r in ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``_spans``, the removed byte ranges, and ``_rest``, the remaining bytes.

    NULL texts count as empty; texts under ``LENGTH`` bytes stay whole.
    """
    spans = repeated_spans(docs, key, text).groupBy(F.col("id").alias("_id"), F.col("code").alias("_code")).agg(
        F.collect_set(F.struct("start", "stop")).alias("_ranges"))

    @F.pandas_udf("_spans array<struct<start: long, stop: long>>, _rest binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        spans, rest = [], []
        for t, ranges in zip(texts, found, strict=True):
            data, merged = t or b"", _merged(ranges if ranges is not None else [])
            kept = [0, *(x for span in merged for x in span), len(data)]
            spans.append([{"start": a, "stop": b} for a, b in merged])
            rest.append(b"".join(data[a:b] for a, b in zip(kept[::2], kept[1::2], strict=True)))
        return pd.DataFrame({"_spans": spans, "_rest": rest})

    own = docs.withColumn("_own", F.coalesce(F.col(key).cast("long"), F.lit(_LAST))).withColumn("_hash", F.xxhash64(text))
    joined = own.join(spans, (F.col("_own") == F.col("_id")) & (F.col("_hash") == F.col("_code")), "left")
    return joined.withColumn("_cut", cut(F.col(text).cast("binary"), "_ranges")).select(*docs.columns, "_cut._spans", "_cut._rest")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, those removed, the removed runs, and the hash of what remains."""
    done = without_repeats(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("_spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"]).alias("n_removed"),
        F.size("_spans").cast("long").alias("n_spans"), F.sha2("_rest", 256).alias("kept_sha256"),
    )
