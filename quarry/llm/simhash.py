"""Near duplicates by 64-bit fingerprints of word shingles.

Texts that share most shingles have fingerprints that differ in few bits.  Candidates
share some blocks of bits, which no pair within the radius can avoid.  Inside a group
of candidates the fingerprints are stored by bit plane, 64 of them to a machine word,
so one operation on words compares 64 pairs: the planes' differences go into bitwise
counters, and a word is dropped once all its pairs have passed the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import partitions_for, staged, whole_groups
from quarry.llm.components import connected_components
from quarry.sources.tables import load_table

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, words_each: int = 4, seed: int = 42) -> int:
    """Bits set in over half of the shingles' hashes.

    ASCII letters are lower-cased.  A text shorter than a shingle is one shingle, and a
    text without words, or NULL, has the fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split() if isinstance(text, str) else []
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - words_each)].tolist()]
    stops = (ends[min(words_each, len(words)) - 1 :] - 1).tolist()
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in zip(starts, stops, strict=True)), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        counts += np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", out: str = "_print", words_each: int = 4) -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed long."""

    @F.pandas_udf(T.LongType())
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words_each) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(out, prints(F.col(text)))


def _planes(prints: np.ndarray) -> np.ndarray:
    """Row p holds bit p of all fingerprints, 64 to a word, and one word more for shifting."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    words = np.zeros((64, -(-len(prints) // 64) + 1), np.uint64)
    words.view(np.uint8)[:, : -(-len(prints) // 8)] = np.packbits(bits, axis=1, bitorder="little")
    return words


def _near_at(planes: np.ndarray, step: int, open_pairs: np.ndarray, radius: int) -> np.ndarray:
    """Positions i with fingerprints i and i + step within the radius; ``open_pairs`` marks those to look at."""
    over = ~np.packbits(open_pairs, bitorder="little")
    over = np.pad(over, (0, -len(over) % 8), constant_values=255).view(np.uint64)
    at, width = np.flatnonzero(over != _ALL), planes.shape[1]
    over = over[at]
    skip, shift = divmod(step, 64)
    n_bits = max(1, radius.bit_length())
    start = (1 << n_bits) - 1 - radius  # so that a counter overflows at radius + 1
    counters = [np.full(len(at), _ALL if start >> k & 1 else 0, np.uint64) for k in range(n_bits)]
    for p in range(0, 64, 2):
        if not len(at):
            break
        changed = []
        for plane in planes[p : p + 2]:
            other = plane[np.minimum(at + skip, width - 1)]
            if shift:
                other = (other >> np.uint64(shift)) | (plane[np.minimum(at + skip + 1, width - 1)] << np.uint64(64 - shift))
            changed.append(plane[at] ^ other)
        x, y = changed
        carry = (x & y) | ((x ^ y) & counters[0])
        counters[0] ^= x ^ y
        for k in range(1, n_bits):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if p % 8 == 6:
            alive = over != _ALL
            if not alive.all():
                at, over, counters = at[alive], over[alive], [c[alive] for c in counters]
    found = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
    return (at[:, None] * 64 + np.arange(64))[found]


def near_links(groups: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Links (a, b) that connect all fingerprints of a group that chains within the radius connect.

    ``groups`` is sorted.  Pairs already connected aren't compared again, so the links
    number less than the fingerprints, however many pairs are close.
    """
    group = np.unique(groups, return_inverse=True)[1]
    root = np.arange(len(prints))
    here, step, links = root.copy(), 1, []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    while len(here):
        g = group[here]
        planes, until = _planes(prints[here]), 2 * step
        while step < until and step < len(here):
            pairs = np.zeros(len(here), bool)
            pairs[:-step] = (g[:-step] == g[step:]) & (root[here[:-step]] != root[here[step:]])
            if not pairs.any():
                if not (g[:-step] == g[step:]).any():
                    step = len(here)
                    break
                step += 1
                continue
            near = _near_at(planes, step, pairs, radius)
            for i, j in zip(here[near].tolist(), here[near + step].tolist(), strict=True):
                a, b = find(i), find(j)
                if a != b:
                    root[max(a, b)] = min(a, b)
                    links.append((i, j))
            if len(near):
                while not np.array_equal(up := root[root], root):
                    root[:] = up
            step += 1
        if step >= len(here):
            break
        # On with the groups that are larger than the step and still in parts.
        size, last = np.bincount(g), np.zeros(g.max() + 1, np.int64)
        last[g] = root[here]
        parted = np.zeros(len(size), bool)
        parted[g[root[here] != last[g]]] = True
        here = here[(parted & (size > step))[g]]
    return np.array([(prints[i], prints[j]) for i, j in links], dtype=np.uint64).reshape(-1, 2)


def link_fingerprints(prints: DataFrame, column: str, radius: int = 4, block_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that join every two fingerprints which chains of at most ``radius`` differing bits connect.

    The 64 bits are cut into ``radius`` blocks and a few more; two fingerprints within
    the radius agree in those few, whichever they are.  More rows need longer keys, so
    the number of blocks follows the row count; it changes the work, never the result.
    A group of over ``block_rows`` fingerprints is cut into blocks, and each pair of
    blocks is compared in a task of its own.
    """
    spark = prints.sparkSession
    distinct = staged(prints.select(F.col(column).alias("p")).distinct(), "fingerprints")
    rows = distinct.count()
    agree = next(k for k in range(1, 61) if 64 * k / (radius + k) >= min(40, np.log2(max(rows, 2)) - 2))
    cuts = np.linspace(0, 64, radius + agree + 1).round().astype(int)
    blocks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [np.array([sum(x)], np.uint64).view(np.int64)[0] for x in combinations(blocks, agree)]
    keyed = distinct.select("p", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("p").bitwiseAND(F.lit(int(m)))) for i, m in enumerate(masks)])).alias("key"))
    shared = keyed.groupBy(F.col("key").alias("_key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / block_rows)
    own = F.pmod(F.xxhash64("p"), F.col("parts"))
    meeting = (
        keyed.join(shared, F.col("key") == F.col("_key")).withColumn("parts", parts).withColumn("own", own)
        .select("p", "key", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
        .select("p", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    )

    def compare(batches):
        for part in whole_groups(batches, ["key"]):
            found = near_links(part["key"].to_numpy(), part["p"].to_numpy().view(np.uint64), radius).view(np.int64)
            yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    tasks = partitions_for(spark, rows * len(masks), 4_000_000)
    return meeting.select("key", "p").repartition(tasks, "key").sortWithinPartitions("key").mapInPandas(compare, "a long, b long").distinct()


def with_components(docs: DataFrame, key: str, radius: int = 4, column: str = "_print", out: str = "_component") -> DataFrame:
    """``docs`` with the smallest key among the documents whose fingerprints chains of links connect.

    NULL keys are never the smallest; a group of NULL keys only has a NULL component.
    """
    groups = staged(connected_components(link_fingerprints(docs, column, radius)), "fingerprint_groups")
    least = docs.groupBy(F.col(column).alias("_p")).agg(F.min(key).alias("_k"))
    found = least.join(groups, F.col("_p") == F.col("node"), "left").withColumn("_g", F.coalesce("component", "_p"))
    first = found.groupBy(F.col("_g").alias("_h")).agg(F.min("_k").alias(out))
    by_print = staged(found.join(first, F.col("_g") == F.col("_h")).select("_p", "_g", out), "fingerprint_components")
    return docs.join(by_print, F.col(column) == F.col("_p")).drop("_p")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words_each: int = 4, radius: int = 4) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest key, with the columns it came with.

    Of repeated rows one stays.  All texts without words form one group.
    """
    def keys(df: DataFrame, key: str, text: str) -> DataFrame:
        return df.withColumn("_text_code", F.xxhash64(text)).withColumn("_row_code", F.xxhash64(F.lit(1), key, text))

    rows = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    prints = staged(keys(with_fingerprints(rows, "_text", words_each=words_each), "_id", "_text").drop("_text"), "fingerprints")
    best = with_components(prints, "_id", radius).groupBy("_g").agg(
        F.min(F.struct(F.col("_id").isNull(), F.col("_id"), F.col("_text_code"), F.col("_row_code"))).alias("b"))
    stays = staged(best.select("b._text_code", "b._row_code"), "representatives")
    # As many rows as documents: never one to broadcast, however small the input.
    kept = keys(docs, key, text).join(stays.hint("merge"), ["_text_code", "_row_code"], "left_semi")
    return kept.dropDuplicates(["_text_code", "_row_code"]).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    prints = staged(with_fingerprints(docs).select("doc_id", "_print"), "fingerprints")
    return with_components(prints, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), F.col("_component").alias("component_id")
    )
