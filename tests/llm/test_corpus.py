"""Corpus operators against brute force, round trips and held-out labels.

All texts, labels, vectors and chat turns here are made up for the tests.
"""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat, neighbours, packing, quality_classifier, quality_rules, repeats, sampled_pieces, simhash, toxicity

WORDS = [f"w{i}" for i in range(3000)]


def words(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, a shared passage, NULLs, empty and repeated rows, and a clashing extra column."""
    rng = random.Random(5)
    whole, passage = words(rng, 120), words(rng, 60)
    near = whole.split()
    near[60] = "changed"
    rows = [(1, whole), (2, whole), (3, " ".join(near)), (4, words(rng, 40) + " " + passage), (5, passage + " " + words(rng, 200)),
            (6, None), (7, ""), (8, " \n\t "), (9, "one"), (9, "one"), (None, words(rng, 30)), (10, "same line here\n" * 40),
            (11, "a b c d e f a b c d e"), (12, words(rng, 6000))]
    return spark.createDataFrame([(k, t, "en", "s", 1) for k, t in rows], "doc_id long, text string, lang string, source string, n long").cache()


def empty(df):
    return df.where("false")


def test_text_counts_match_a_plain_count(spark, corpus):
    def plain(text):
        w = (text or "").split()
        runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        again = {i + k for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        return len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again)

    m = F.col("_measures")
    rows = quality_rules.with_measures(corpus, "text").select(
        "text", m["n_words"], m["word_chars"], m["n_dup_lines"], m["n_repeat_words"]).collect()
    assert all(tuple(r)[1:] == plain(r[0]) for r in rows)


def test_rules_follow_the_group(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, 50), "en", "plain", 0) for i in range(150)] + [(500 + i, words(rng, 50).replace(" ", " # "), "en", "code", 0) for i in range(150)]
    rows.append((999, words(rng, 50).replace(" ", " # "), "en", "plain", 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long")
    kept = {r.doc_id for r in quality_rules.quality_filter(docs).collect()}
    assert 999 not in kept and len(kept) == 300
    assert quality_rules.quality_filter(empty(docs)).count() == 0


def test_near_links_connect_what_pairs_connect():
    rng = np.random.default_rng(2)

    def parts(edges, nodes):
        root = {n: n for n in nodes}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in edges:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        return {n: find(n) for n in nodes}

    base = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)) for _ in base for n in (1, 3, 4, 5)]
    prints = np.unique(np.concatenate([base, np.repeat(base, 4) ^ np.array(flips)]))
    rng.shuffle(prints)
    groups = np.sort(rng.integers(0, 3, len(prints)))
    pairs = [(int(a), int(b)) for p in (prints[groups == g] for g in range(3)) for i, a in enumerate(p) for b in p[i + 1 :] if (int(a) ^ int(b)).bit_count() <= 4]
    found = [(int(a), int(b)) for a, b in simhash.near_links(groups, prints, 4)]
    assert parts(found, prints.tolist()) == parts(pairs, prints.tolist())


def test_one_near_duplicate_stays(corpus):
    kept = simhash.drop_near_duplicates(corpus)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == corpus.columns
    assert ids.count(9) == 1 and 1 in ids and 2 not in ids and 6 in ids and 7 not in ids
    assert simhash.drop_near_duplicates(empty(corpus)).count() == 0
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0


def test_byte_repeats_match_brute_force(corpus):
    rows = corpus.where("doc_id is not null").select("doc_id", "text").distinct().orderBy("doc_id").collect()
    first, want = {}, {}
    for k, t in rows:
        data = (t or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], k)
        gone = {i + j for i in range(len(data) - 49) if first[data[i : i + 50]] < k for j in range(50)}
        want[k] = bytes(b for i, b in enumerate(data) if i not in gone)
    got = {r.doc_id: bytes(r._rest) for r in repeats.without_repeats(corpus).collect() if r.doc_id is not None}
    assert got == want
    assert repeats.without_repeats(empty(corpus)).count() == 0


def test_a_copied_text_is_one_repeated_range(spark):
    # Made-up text: numbers in a row, so that no part of it stands twice.
    text = " ".join(str(n) for n in range(1000, 1400))
    docs = spark.createDataFrame([(1, text), (2, "before it " + text), (3, text)], "doc_id long, text string")
    spans = sorted((r.id, r.start, r.stop) for r in repeats.repeated_spans(docs).collect())
    assert spans == [(2, 10, 10 + len(text)), (3, 0, len(text))]


def test_repeated_strings_are_not_joined_one_by_one(spark, monkeypatch):
    # Made-up text: numbers in a row, so that no part of it stands twice.
    text = " ".join(str(n) for n in range(1000, 1400))
    docs = spark.createDataFrame([(1, text), (2, text[:700] + " other " + text[700:]), (3, text[:700])], "doc_id long, text string")
    plans, staged = [], repeats.staged
    monkeypatch.setattr(repeats, "staged", lambda df, *more: plans.append(df._jdf.queryExecution().toString()) or staged(df, *more))
    spans = sorted((r.id, r.start, r.stop) for r in repeats.repeated_spans(docs).collect())
    assert spans == [(2, 0, 700), (2, 706, 7 + len(text)), (3, 0, 700)]
    assert plans and not any("Join" in plan for plan in plans)


def test_packing_places_every_token_once(corpus):
    rows = packing.pack(corpus, sizes=(128, 256, 512)).collect()
    bins = {}
    for r in rows:
        if r.bin_id is not None:
            bins.setdefault(r.bin_id, []).append((r.bin_offset, r.n_tokens, r.bin_size))
    for parts in bins.values():
        parts.sort()
        assert all(a + n == b for (a, n, _), (b, _, _) in zip(parts, parts[1:], strict=False))
        used = parts[-1][0] + parts[-1][1]
        assert parts[0][0] == 0 and parts[0][2] == min(s for s in (128, 256, 512) if s >= used)
    total = sum(len((r.text or "").split()) + bool((r.text or "").split()) for r in corpus.collect())
    assert sum(r.n_tokens for r in rows) == total
    assert packing.pack(empty(corpus)).count() == 0


def test_neighbours_reach_most_of_the_true_ones(spark):
    x = np.random.default_rng(3).standard_normal((3000, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5050, [0.0] * 32), (5100, [float("nan")] * 32), (5150, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(np.argsort(-near)[:5]) & {r.vec_id for r in found if r.query_id == q})
    assert hits / 300 >= 0.9 and max(r.query_id for r in found) < 3000
    assert neighbours.nearest_neighbours(df.where("false"), F.col("vec_id") % 50 == 0).count() == 0


def test_only_maximal_conversations_are_rendered(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "<|im_end|>")]
    rows = [(c, i, *t) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for i, t in enumerate(talk[:n])] + [(5, 0, "user", "other"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = {r.conv_id: r.text for r in chat.format_conversations(turns).collect()}
    assert set(out) == {2, 5} and out[2].count("<|im_end|>") == 4
    assert chat.format_conversations(turns.where("false")).count() == 0


def test_sampled_pieces_decode_to_the_text(corpus):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    one, two = (sampled_pieces.sample_pieces(corpus, model).orderBy("doc_id", "n_pieces").collect() for _ in range(2))
    assert one == two and all(r.lossless for r in one)
    v = sampled_pieces.vocabulary(model)
    odd = ["", " a  b ", "▁x", "日本🙂", "\n\t", "<s>", "x" * 500]
    assert [v.decode(x) for x in v.encode(odd, [1] * len(odd))] == odd
    assert not np.array_equal(*v.encode(["some longer text to cut up" * 40] * 2, [1, 2]))


def test_classifiers_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for job, label, least in ((quality_classifier.document_quality_scores, "quality", 0.97), (toxicity.document_toxicity_scores, "toxic", 0.95)):
        rows = job(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
        assert sum(r[0] == r[1] for r in rows) / len(rows) >= least


def test_classifiers_without_labels(spark, corpus):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_classifier.keep_good(corpus, none).count() == corpus.count()
    scored = toxicity.score_texts(corpus, toxicity.train(corpus, none))
    assert scored.where("score >= 0.5 or score is null").count() == 0
