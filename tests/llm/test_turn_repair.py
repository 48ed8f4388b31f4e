"""Repaired conversations against a search over all edits.  All turns here are made up for the tests."""

import heapq
import random
from itertools import pairwise

from quarry.llm import turn_repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        said = (text or "").split()
        out.append("b" if not said else "d" if (role, text) in seen else "-" if said[-1][-1] in ".!?" else "t")
        seen.add((role, text))
    return out


def cheapest_repair(rows):
    """Walks through all edits in the order of cost and audit: (cost, audit, repaired turns)."""
    faults, done, heap = faults_of(rows), set(), [(0, "", 0, "", ())]
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, out
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in FOLLOWS[last]:
            if role in FULL:
                heapq.heappush(heap, (cost + 3, audit + "I", i, role, (*out, (FULL[role], ""))))
            if i < len(rows) and faults[i] not in "bd":
                more = cost + 3 * (faults[i] == "t")
                if (rows[i][0] or "")[:1] == role:
                    heapq.heappush(heap, (more, audit + "K", i + 1, role, (*out, rows[i])))
                if role in FULL:
                    heapq.heappush(heap, (more + 3, audit + "R", i + 1, role, (*out, (FULL[role], rows[i][1]))))
        if i < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))


def test_every_repair_is_the_cheapest(spark):
    rng = random.Random(3)
    talks = {None: [("user", "Hi."), ("user", "Hi."), (None, None)], -1: [("", " \n")], 7_000_000_000_000_001: [("assistant", "Only this!")]}
    talks |= {
        c: [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), rng.choice(["", "Yes. ", "No", f"{c} {i}?", f"{i}!"]))
            for i in range(rng.randrange(1, 13))]
        for c in range(150)
    }
    rows = [(c, i if i else None, role, text, "x") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(5)
    report, repaired = turn_repair.repair_conversations(turns)
    out = {}
    for r in repaired.orderBy("position").collect():
        out.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: r for r in report.collect()}
    assert found.keys() == talks.keys()
    for c, talk in talks.items():
        r, faults = found[c], faults_of(talk)
        cost, audit, turns_left = cheapest_repair(talk)
        assert (r.cost, r.audit, out.get(c, [])) == (cost, audit, list(turns_left))
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, "bdt"))
        assert r.illegal == sum((a or "")[:1] + (b or "")[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(talk))
    report, repaired = turn_repair.repair_conversations(turns.where("false"))
    assert report.count() == repaired.count() == 0


def test_gaps_are_missing_turn_numbers(spark):
    rows = [(1, t, "user", "Hi.") for t in (None, 3, 3, 7)] + [(2, None, "user", "Hi.")]
    report, _ = turn_repair.repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert {r.conv_id: r.gaps for r in report.collect()} == {1: 3, 2: 0}


def test_one_cut_of_a_span_is_as_good_as_all():
    rng = random.Random(4)
    for _ in range(60):
        roles, faults = ("".join(rng.choice(x) for _ in range(11)) for x in ("suax", "--tbd"))
        spans = {(i, i + 1): turn_repair.turn_cells(r, f) for i, (r, f) in enumerate(zip(roles, faults, strict=True))}
        for n in range(2, 12):
            for i in range(12 - n):
                cells = {}
                for cut in range(i + 1, i + n):
                    for key, cell in turn_repair.joined(spans[i, cut], spans[cut, i + n]).items():
                        cells[key] = min(cells.get(key, cell), cell)
                spans[i, i + n] = cells
        whole = spans[0, 11]
        assert turn_repair.cheapest(roles, faults) == min(whole[key] for key in ((0, 0), (0, 3)) if key in whole)


def test_a_very_long_conversation_is_split_over_blocks(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(9999)]
    report, repaired = turn_repair.repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    r = report.first()
    assert (r.cost, len(r.audit), r.illegal, repaired.count()) == (3, 10000, 0, 10000)
