"""Text expressions: token splitting, token lengths, numeric tokens, composed
descriptions and token counts.  All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode White_Space characters, written so both Java and RE2 regex engines read them.
WHITESPACE_CLASS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
TOKEN_PATTERN = "[^" + WHITESPACE_CLASS + "]+"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def split_spaces(text) -> Column:
    """Split at every U+0020 only; empty tokens from repeated or edge spaces are kept."""
    return F.split(_c(text), " ", -1)


def whitespace_tokens(text) -> Column:
    """Maximal runs of non-whitespace characters; NULL text gives an empty list."""
    return F.regexp_extract_all(F.coalesce(_c(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def count_tokens(text) -> Column:
    return F.size(whitespace_tokens(text)).cast("int")


def token_lengths(text) -> Column:
    """Code-point length of each whitespace token, in order."""
    return F.transform(whitespace_tokens(text), lambda t: F.char_length(t).cast("int"))


def shift_numbers(text, add: int = 10) -> Column:
    """Each space-separated token parsed as an integer plus ``add``; NULL when it is not one."""
    return F.transform(F.split(_c(text), " ", -1), lambda t: F.try_add(t.try_cast("bigint"), F.lit(add).cast("bigint")))


def explode_tokens(df: DataFrame, id_col: str, tokens: Column) -> DataFrame:
    """One row per token with its 0-based position."""
    return df.select(id_col, F.posexplode(tokens).alias("pos", "token"))


def drop_prefixed_tokens(df: DataFrame, id_col: str, text: str, prefixes=("a", "c")) -> DataFrame:
    """Token occurrences (with position) that start with none of the prefixes, case-sensitively."""
    exploded = explode_tokens(df, id_col, whitespace_tokens(F.col(text)))
    keep = F.lit(True)
    for p in prefixes:
        keep = keep & ~F.startswith(F.col("token"), F.lit(p))
    return exploded.where(keep).select(id_col, F.col("pos").cast("int"), "token")


def _newlines_to_spaces(c: Column) -> Column:
    return F.translate(c, "\n\r", "  ")


def compose_text(df: DataFrame) -> DataFrame:
    """'keywords: ...; description: ...; genre: ...; date: ...' from non-NULL fields.

    Lists are joined by ', ' (NULL elements skipped), description and date
    lose surrounding spaces, then every LF or CR becomes a space.
    """
    present = df.where(
        F.col("keywords").isNotNull() & F.col("description").isNotNull() & F.col("genre").isNotNull() & F.col("date").isNotNull()
    )
    text = F.concat(
        F.lit("keywords: "),
        F.array_join(F.col("keywords"), ", "),
        F.lit("; description: "),
        F.trim(F.col("description")),
        F.lit("; genre: "),
        F.array_join(F.col("genre"), ", "),
        F.lit("; date: "),
        F.trim(F.col("date")),
    )
    return present.select("title_id", _newlines_to_spaces(text).alias("text"))


def normalize_tags(df: DataFrame, col: str) -> DataFrame:
    """Replace ``col`` by a list of tags: a scalar becomes a one-element list, nested
    lists are flattened, NULL elements are dropped and NULL becomes an empty list."""
    from pyspark.sql import types as T

    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.ArrayType):
        c = F.flatten(F.transform(c, lambda x: F.coalesce(x, F.array().cast(dtype.elementType))))
    elif not isinstance(dtype, T.ArrayType):
        c = F.when(c.isNotNull(), F.array(c.cast("string")))
    return df.withColumn(col, F.coalesce(F.array_compact(c), F.array().cast("array<string>")))
