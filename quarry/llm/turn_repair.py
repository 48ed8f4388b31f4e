"""Conversations with lost, empty, repeated or mislabelled turns, repaired at least cost.

A proper conversation has an optional system turn and then pairs of a user and an
assistant turn.  The repair grammar derives any list of turns from that, with a price
for every turn that is deleted, gets another role or has to be put in.  Its nonterminals
say what a span of turns does to the conversation: from which point of the pattern it
leads to which other point.  A cell keeps the cheapest (cost, audit) of a span and
nonterminal, and the cells of two neighbouring spans give those of the span over both.
Cells are closed under insertion, so turns can be put in at every border.

All rules that join two spans have the form (a, c) -> (a, b) (b, c), so every cut of a
span gives the same cells.  One cut is enough then, and a conversation of n turns takes
n - 1 joins, from short spans to long ones.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import SPACES, staged
from quarry.operators.ordering import global_index

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a kept turn costs that ends in the middle of a sentence.
TRUNCATED_COST = 3
#: The pattern by what was said last: nothing yet, the system turn, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": ((START, SYSTEM),), "u": ((START, USER), (SYSTEM, USER), (ASSISTANT, USER)), "a": ((USER, ASSISTANT),)}
COMPLETE = (START, ASSISTANT)
_ADDED = STEPS["u"] + STEPS["a"]

Cells = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of a span from those of its two parts; equal costs go to the audit that sorts first.

    Among audits of one span and cost none begins another, so the first parts that sort
    first also give the whole that does.
    """
    out: Cells = {}
    for ((a, b), (cost, audit)), ((c, d), (more, rest)) in product(left.items(), right.items()):
        if b == c:
            cell = (cost + more, audit + rest)
            out[a, d] = min(out.get((a, d), cell), cell)
    return out


def _insertions() -> Cells:
    """What turns that are only put in can do, from none on."""
    cells: Cells = {(p, p): (0, "") for p in range(4)}
    one = cells | {step: (COSTS[INSERT], INSERT) for step in _ADDED}
    while (more := joined(cells, one)) != cells:
        cells = more
    return cells


_CLOSURE = _insertions()


@lru_cache(maxsize=256)
def turn_cells(role: str, fault: str) -> Cells:
    """The cells of one turn: ``role`` is the initial of its role, ``fault`` that of what is wrong with it."""
    cells: Cells = {(p, p): (COSTS[DELETE], DELETE) for p in range(4)}
    if fault not in "bd":
        extra = TRUNCATED_COST if fault == "t" else 0
        for edit, steps in ((REROLE, _ADDED), (KEEP, STEPS.get(role, ()))):
            cells |= {step: (COSTS[edit] + extra, edit) for step in steps}
    return joined(joined(_CLOSURE, cells), _CLOSURE)


@lru_cache(maxsize=50_000)
def cheapest(roles: str, faults: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; both strings have one letter per turn."""
    spans = [turn_cells(r, f) for r, f in zip(roles, faults, strict=True)]
    while len(spans) > 1:
        rest = spans[len(spans) & ~1 :]
        spans = [joined(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)] + rest
    cells = spans[0] if spans else _CLOSURE
    return min(cells[START, end] for end in COMPLETE if (START, end) in cells)


def edited(roles: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The repaired conversation: per turn which one it was (None: put in) and its new role (None: as it was)."""
    out, at, place = [], 0, START
    for edit in audit:
        source = None if edit == INSERT else at
        at += edit != INSERT
        if edit == DELETE:
            continue
        if edit == KEEP:
            place = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[roles[source]]
            out.append((source, None))
        else:
            place = ASSISTANT if place == USER else USER
            out.append((source, "assistant" if place == ASSISTANT else "user"))
    return out


def _marked(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(idx, conv, turn, role, text, blank, repeated, truncated), ``idx`` counting on through all conversations."""
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    placed = staged(global_index(rows, ["conv", "turn", "role", "text"]), "placed_turns")
    firsts = placed.groupBy("conv", "role", F.md5("text")).agg(F.min("idx").alias("_first")).select("_first")
    end = F.right(F.regexp_replace(F.right("text", F.lit(64)), SPACES + r"\z", ""), F.lit(1))
    whole = F.right(F.regexp_replace("text", SPACES + r"\z", ""), F.lit(1))
    last = F.when(end != "", end).otherwise(whole)
    return (
        placed.withColumn("last", last).join(firsts, F.col("idx") == F.col("_first"), "left")
        .select("idx", "conv", "turn", "role", "text", (F.col("last") == "").alias("blank"),
                F.col("_first").isNull().alias("repeated"), (~F.col("last").isin(".", "!", "?")).alias("truncated"))
    )


def _plans(marked: DataFrame, block: int = 4096) -> DataFrame:
    """One row per conversation with its faults and its cheapest repair.

    A turn is two letters from here on.  They are put together in blocks first, so no
    task holds more than a conversation's letters at once.
    """
    fault = F.when(F.col("blank"), "b").when(F.col("repeated"), "d").when(F.col("truncated"), "t").otherwise("-")
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    rows = marked.select("idx", "conv", "turn", initial.alias("initial"), fault.alias("fault"))

    def text(of: str) -> F.Column:
        return F.array_join(F.transform("all", lambda x: x[of]), "").alias(of)

    blocks = rows.groupBy("conv", F.floor(F.col("idx") / block)).agg(
        F.array_sort(F.collect_list(F.struct("idx", "initial", "fault"))).alias("all")
    ).select("conv", F.get("all", F.lit(0))["idx"].alias("idx"), text("initial"), text("fault"))
    whole = blocks.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("idx", "initial", "fault"))).alias("all")).select(
        "conv", F.get("all", F.lit(0))["idx"].alias("first"), text("initial"), text("fault"))
    numbers = rows.groupBy("conv").agg(
        F.min("idx").alias("_first"), F.min("turn").alias("_low"), F.max("turn").alias("_high"), F.count_distinct("turn").alias("_different")
    ).drop("conv")

    @F.pandas_udf("struct<illegal:long,cost:long,audit:string,edits:array<struct<source:int,role:string>>>")
    def repair(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
        out = []
        for r, f in zip(roles, faults, strict=True):
            cost, audit = cheapest(r, f)
            edits = [{"source": source, "role": role} for source, role in edited(r, audit)]
            out.append((sum(r[i : i + 2] not in ("su", "ua", "au") for i in range(len(r) - 1)), cost, audit, edits))
        return pd.DataFrame(out, columns=["illegal", "cost", "audit", "edits"])

    def count(letter: str) -> F.Column:
        return F.char_length(F.regexp_replace("fault", f"[^{letter}]", "")).cast("long")

    return whole.join(numbers, F.col("first") == F.col("_first")).withColumn("r", repair("initial", "fault")).select(
        "conv", "first", F.coalesce(F.col("_high") - F.col("_low") + 1 - F.col("_different"), F.lit(0)).cast("long").alias("gaps"),
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"), "r.*")


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and the repaired turns.

    The first table has one row per conversation: missing turn numbers (``gaps``), its
    blank, repeated (``duplicate``) and ``truncated`` turns, neighbours whose roles don't
    follow each other (``illegal``), and cost and ``audit`` of the repair, one letter per
    edit.  The second has (conversation, position, role, text), positions from 0.

    Turns with the same number are taken in the order of role and text, and NULL numbers
    come first.  NULL roles and texts count as empty, a NULL conversation as one of its
    own, and rows that repeat as repeated turns.  Other columns are left out.
    """
    marked = staged(_marked(turns, conversation, turn, role, text), "marked_turns")
    plans = staged(_plans(marked), "repairs")
    edits = plans.select(F.col("conv").alias(conversation), "first", F.posexplode("edits").alias("position", "edit")).select(
        conversation, "position", (F.col("first") + F.col("edit.source")).alias("_source"), F.col("edit.role").alias("_role"))
    said = marked.select("idx", F.col("role").alias("_was"), F.col("text").alias("_text"))
    repaired = edits.join(said, F.col("_source") == F.col("idx"), "left").select(
        conversation, "position", F.coalesce("_role", "_was").alias("role"), F.coalesce("_text", F.lit("")).alias("text"))
    return plans.drop("first", "edits").withColumnRenamed("conv", conversation), repaired
