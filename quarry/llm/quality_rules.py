"""Quality rules whose cutoffs come from the data.

A cutoff such as "at most two symbols per word" suits one language or source and
not the next.  Here every text gets a few measures; a mergeable quantile sketch
per language and source describes each measure, and a text is an outlier when a
measure lies far outside the quartiles of its own group.  Everything is Spark SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import SPACES, let, staged
from quarry.sources.tables import load_table

#: Measure -> least distance from the upper quartile that counts as an outlier.  Half of the
#: groups' measures are constant (no symbol, no repeated line), where quartiles alone would
#: reject every text that differs at all.
MEASURES = {
    "marks_per_word": 0.45,
    "symbols_per_word": 0.25,
    "repeated_line_share": 0.4,
    "repeated_word_share": 0.2,
    "upper_share": 0.35,
}


def _repeated_words(words: Column, window: int = 5) -> Column:
    """Words that lie in a run of ``window`` words found at least twice in the text."""

    def covered(sorted_codes: Column) -> Column:
        twice = F.filter(
            sorted_codes,
            lambda x, i: (F.get(sorted_codes, i + 1)["h"] == x["h"]) | (F.get(sorted_codes, i - 1)["h"] == x["h"]),
        )
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            starts,
            start,
            lambda acc, s: F.struct(
                (s + window).alias("end"), (acc["n"] + s + window - F.greatest(acc["end"], s)).alias("n")
            ),
            lambda acc: acc["n"],
        )

    def runs(h: Column) -> Column:
        # A run cut short by the end of the text hashes fewer words and equals no other run.
        return F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, window)]))

    return let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: let(
            runs(h),
            lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(
                let(F.array_sort(F.transform(g, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered)
            ),
        ),
    )


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; a NULL text counts as empty."""
    whole = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "")
    return F.struct(
        let(F.array_remove(F.split(whole, SPACES), ""), counts).alias("w"),
        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(whole, F.lit(r"[!-/:-@\[-`{-~]")).cast("long").alias("n_marks"),
        F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                      (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
    )


def with_measures(docs: DataFrame, text: str, out: str = "_measures") -> DataFrame:
    """``docs`` with the counts and the shares that the thresholds judge, in one struct column."""
    counted = docs.withColumn(out, text_measures(F.col(text)))
    m = F.col(out)
    words, chars = F.greatest(m["w"]["n_words"], F.lit(1)), F.greatest(m["w"]["word_chars"], F.lit(1))
    return counted.withColumn(
        out,
        F.struct(
            *[m["w"][c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words")],
            m["n_symbols"].alias("n_symbols"),
            m["l"]["n_dup_lines"].alias("n_dup_lines"),
            (m["n_marks"] / words).alias("marks_per_word"),
            (m["n_symbols"] / words).alias("symbols_per_word"),
            (m["l"]["n_dup_lines"] / F.greatest(m["l"]["n_lines"], F.lit(1))).alias("repeated_line_share"),
            (m["w"]["n_repeat_words"] / words).alias("repeated_word_share"),
            (m["n_upper"] / chars).alias("upper_share"),
        ),
    )


def thresholds(measured: DataFrame, lang: str, source: str, column: str = "_measures", spread: float = 4.0,
               min_rows: int = 100) -> DataFrame:
    """Upper limits per language and source: (lang, source, limits).

    One sketch per group and measure is built with partial aggregation, so a source
    that holds a third of the rows costs no more than a small one.  Groups under
    ``min_rows`` rows take the sketches of their language merged over all sources,
    and languages under it those of the whole table.
    """
    m = F.col(column)
    groups = staged(
        measured.where(m["n_words"] > 0)
        .groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m[k].cast("double")).alias(k) for k in MEASURES]),
        "measure_sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in MEASURES]]

    def limits(row: DataFrame, name: str) -> Column:
        def limit(k: str, least: float) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(k, F.lit(q)) for q in (0.25, 0.75))
            return (high + F.greatest(spread * (high - low), F.lit(least))).alias(k)

        return F.when(F.col("n") >= min_rows, F.struct(*[limit(k, x) for k, x in MEASURES.items()])).alias(name)

    own = groups.select("lang", "source", limits(groups, "own"))
    by_lang = groups.groupBy(F.col("lang").alias("_l")).agg(*merged).select("_l", limits(groups, "by_lang"))
    overall = groups.agg(*merged).select(limits(groups, "overall"))
    return (
        own.join(by_lang, F.col("lang").eqNullSafe(F.col("_l")), "left")
        .withColumn("overall", overall.scalar())
        .select("lang", "source", F.coalesce("own", "by_lang", "overall").alias("limits"))
    )


def judge(measured: DataFrame, lang: str, source: str, limits: DataFrame, column: str = "_measures") -> DataFrame:
    """``measured`` with ``_base_failed`` and ``_kept``, by a join with the thresholds.

    Texts under 10 words, or with over a fifth of their words in repeated runs, fail
    before any threshold.  Where a table is too small for thresholds, only that counts.
    """
    m = F.col(column)
    table = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("limits").alias("_limits"))
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    over = reduce(lambda a, b: a | b, [m[k] > F.col("_limits")[k] for k in MEASURES])
    return (
        measured.join(table, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
        .withColumn("_base_failed", failed)
        .withColumn("_kept", ~failed & ~F.coalesce(over, F.lit(False)))
        .drop("_lang", "_source", "_limits")
    )


def quality_filter(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The documents that pass the rules, with the columns they came with.

    NULL and empty texts have no words and go.  A NULL language or source is a group of
    its own.  Repeated rows are judged alike, so all stay or all go.
    """
    measured = with_measures(docs, text)  # counted twice, which is cheaper than writing all texts once more
    limits = staged(thresholds(staged(measured.select(lang, source, "_measures"), "measures"), lang, source), "thresholds")
    return judge(measured, lang, source, limits).where("_kept").select(*docs.columns)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules and verdict of every document."""
    docs = load_table(spark, data_dir, "documents")
    measured = staged(with_measures(docs, "text").select("doc_id", "lang", "source", "_measures"), "measures")
    limits = staged(thresholds(measured, "lang", "source"), "thresholds")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(measured, "lang", "source", limits).select(
        "doc_id", *[F.col("_measures")[c].alias(c) for c in counts],
        F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"),
        *[F.col("_measures")[k].alias(k) for k in MEASURES],
    )
