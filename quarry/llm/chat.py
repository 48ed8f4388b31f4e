"""Chat logs as training text, without the snapshots that later logs contain.

A service that logs the whole conversation after every turn leaves each one many
times over, as a prefix of the next.  The hash of every prefix is found while walking
the turns; a conversation whose last hash is another's inner hash is only a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import staged
from quarry.operators.ordering import global_index
from quarry.sources.tables import load_table


def prefix_hashes(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                  block: int = 10_000) -> DataFrame:
    """(conv, pos, role, text, size, prefix): each turn with the hash of its conversation up to it.

    A prefix's hash combines one hash per turn and position.  Long conversations are
    walked in blocks of ``block`` turns that different tasks hold, and the blocks'
    own hashes then carry over.  Turns with the same number keep the order of role and
    text; rows without a conversation are left out.
    """
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    placed = global_index(rows, ["conv", "turn", "role", "text"])
    spans = placed.groupBy(F.col("conv").alias("_c")).agg(F.min("idx").alias("first"), F.count(F.lit(1)).alias("size"))
    own = staged(
        placed.join(spans, F.col("conv") == F.col("_c")).withColumn("pos", F.col("idx") - F.col("first"))
        .select("conv", "pos", "role", "text", "size", F.xxhash64("pos", "role", "text").alias("own"),
                F.floor(F.col("pos") / block).alias("block")),
        "turns",
    )
    inside = Window.partitionBy("conv", "block").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("_c").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        own.groupBy(F.col("conv").alias("_c"), F.col("block").alias("_b")).agg(F.bit_xor("own").alias("x"))
        .select("_c", "_b", F.coalesce(F.bit_xor("x").over(before), F.lit(0).cast("long")).alias("carried"))
    )
    return (
        own.withColumn("here", F.bit_xor("own").over(inside))
        .join(carried, (F.col("conv") == F.col("_c")) & (F.col("block") == F.col("_b")))
        .select("conv", "pos", "role", "text", "size", F.col("here").bitwiseXOR(F.col("carried")).alias("prefix"))
    )


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """(conv) of the conversations that no longer one begins with; of equal ones the smallest stays."""
    whole = hashed.where("pos = size - 1").groupBy("size", "prefix").agg(F.min("conv").alias("conv"))
    inner = hashed.where("pos < size - 1").select((F.col("pos") + 1).alias("size"), "prefix").distinct()
    return whole.join(inner, ["size", "prefix"], "left_anti").select("conv")


def render(hashed: DataFrame, turns_each: int = 500) -> DataFrame:
    """(conv, part, n_turns, text): conversations as marked-up text.

    A part holds at most ``turns_each`` turns, so a conversation of any length stays
    whole over several rows.  Marks that occur inside a text are broken up by a blank,
    so no message can pose as a turn.
    """
    said = F.concat(F.lit("<|im_start|>"), F.replace("role", F.lit("<|"), F.lit("< |")), F.lit("\n"),
                    F.replace("text", F.lit("<|"), F.lit("< |")), F.lit("<|im_end|>\n"))
    parts = hashed.groupBy("conv", F.floor(F.col("pos") / turns_each).alias("part")).agg(
        F.count(F.lit(1)).alias("n_turns"), F.array_sort(F.collect_list(F.struct("pos", said.alias("said")))).alias("all"))
    return parts.select("conv", "part", "n_turns", F.array_join(F.transform("all", lambda x: x["said"]), "").alias("text"))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Every maximal conversation once, as text for training."""
    hashed = staged(prefix_hashes(turns, conversation, turn, role, text), "prefix_hashes")
    kept = maximal_conversations(hashed)
    return render(hashed.join(kept, "conv", "left_semi")).withColumnRenamed("conv", conversation)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversations of the table, without snapshots, as text for training."""
    return format_conversations(load_table(spark, data_dir, "conversations"))
