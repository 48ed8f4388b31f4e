"""Word counts, token lengths and prefix filters over the document corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import drop_prefixed_tokens, split_spaces, token_lengths
from quarry.session import run_path
from quarry.sources.sinks import append_table
from quarry.sources.tables import load_table


def word_count(df: DataFrame, text: str) -> DataFrame:
    """Token frequencies after splitting on single spaces (empty tokens and case kept)."""
    return (
        df.select(F.explode(split_spaces(F.col(text))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def text_word_count_load(spark: SparkSession, data_dir: str, table: str = "document_word_counts",
                         path: str | None = None) -> DataFrame:
    """Count words of every document and append the counts to a catalog table.

    Returns this run's counts (the table accumulates one batch per run).
    """
    counts = word_count(load_table(spark, data_dir, "documents"), "text")
    staged = run_path(spark, "documents", "word_counts_batch")
    counts.write.parquet(staged)
    batch = spark.read.parquet(staged)
    append_table(batch, table, path or run_path(spark, "documents", "word_counts_table"))
    return batch


def document_token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = load_table(spark, data_dir, "documents")
    return docs.select("doc_id", token_lengths(F.col("text")).alias("lengths"))


def tokens_without_prefixes(spark: SparkSession, data_dir: str, prefixes=("a", "c")) -> DataFrame:
    return drop_prefixed_tokens(load_table(spark, data_dir, "documents"), "doc_id", "text", prefixes)


WHITESPACE_SQL = r"[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

TEXT_WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""

TOKEN_LENGTHS_SQL = f"""
SELECT doc_id, [CAST(length(t) AS INTEGER) FOR t IN regexp_extract_all(COALESCE(text, ''), '{WHITESPACE_SQL}')] AS lengths
FROM documents
"""

TOKENS_WITHOUT_PREFIXES_SQL = f"""
SELECT doc_id, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT doc_id, unnest(toks) AS token, unnest(range(0, len(toks))) AS pos
  FROM (SELECT doc_id, regexp_extract_all(COALESCE(text, ''), '{WHITESPACE_SQL}') AS toks FROM documents))
WHERE NOT starts_with(token, 'a') AND NOT starts_with(token, 'c')
"""
