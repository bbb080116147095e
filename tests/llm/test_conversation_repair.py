"""Conversation repair against a search over all edit lists, and the repaired turns themselves."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from attendance.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, position string"


def _search(turns: str) -> tuple[int, str]:
    """The least (cost, edits) by trying every edit list in order of cost."""
    best = {("", 0): (0, "")}
    todo, done = [(0, "", "", 0)], {}
    while todo:
        todo.sort()
        cost, edits, last, at = todo.pop(0)
        if (last, at) in done:
            continue
        done[last, at] = cost, edits
        if at == len(turns) and last in ("", "a"):
            best["end", 0] = min(best.get(("end", 0), (cost, edits)), (cost, edits))
            continue
        nxt = "a" if last == "u" else "u"
        todo.append((cost + 5, edits + "I", nxt, at))
        if at < len(turns):
            t = turns[at]
            todo.append((cost + 2, edits + "D", last, at + 1))
            if t != "-":
                extra = 5 if t.isupper() else 0
                if t.lower() == nxt or (t.lower() == "s" and last == ""):
                    todo.append((cost + extra, edits + "K", t.lower(), at + 1))
                todo.append((cost + extra + 1, edits + "R", nxt, at + 1))
    return best["end", 0]


def test_edits_are_the_cheapest_and_first_of_all():
    rng = random.Random(5)
    for _ in range(600):
        turns = "".join(rng.choices("suaxSUA-", weights=[1, 4, 4, 1, 1, 2, 2, 2], k=rng.randint(0, 21)))
        assert cr.cheapest_edits(turns) == _search(turns), turns


def test_a_very_long_conversation_takes_linear_time():
    cost, edits = cr.cheapest_edits("ua" * 50_000 + "a")
    assert cost == 2 and len(edits) == 100_001


# Conversations made up for the test.
ROWS = [
    (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Yes.", "x"),
    (2, None, "user", "One.", "x"), (2, 3, "user", "One.", "x"), (2, 6, "assistant", "  ", "x"), (2, 6, "user", "Two.", "x"),
    (3, 0, "user", None, "x"), (4, 0, None, "Who?", "x"), (4, 1, "assistant", "No end ", "x"), (5, 9, "system", "Alone.", "x"),
]


def test_audits_and_repaired_turns(spark):
    turns = spark.createDataFrame(ROWS, SCHEMA)
    audits = {r.conv_id: r for r in cr.repair_audits(turns).collect()}
    assert tuple(audits[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK")
    assert (audits[2].gaps, audits[2].blank, audits[2].duplicate, audits[2].illegal) == (2, 1, 1, 1)
    assert (audits[2].cost, audits[2].audit) == (5, "KDDR")
    assert (audits[3].cost, audits[3].audit, audits[3].blank) == (2, "D", 1)
    assert audits[4].truncated == 1 and audits[4].audit == "DD"
    assert audits[5].audit == "D"
    got = {}
    for r in cr.repaired_turns(turns, cr.repair_audits(turns)).orderBy("conv_id", "position").collect():
        got.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert got == {1: ["system:Be brief.", "user:Hello?", "assistant:Yes."], 2: ["user:One.", "assistant:Two."]}
    report = {r.conv_id: r for r in cr.repair_report(turns, turns.where("conv_id <> 1")).collect()}
    assert report[2].repaired_sha256 == hashlib.sha256("\n".join(got[2]).encode()).hexdigest()
    assert report[1].repaired_sha256 == report[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert (report[1].cost, report[1].audit) == (0, "")


def test_real_conversations_end_well_formed(spark, sf_small):
    turns = spark.read.parquet(f"{sf_small}/conversations.parquet")
    roles = {}
    for r in cr.repaired_turns(turns, cr.repair_audits(turns)).orderBy("conv_id", "position").collect():
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert roles and all(re.fullmatch("s?(ua)+", r) for r in roles.values())


def test_an_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cr.repair_report(none, none).collect() == []


@pytest.mark.parametrize("fault", ["", "b"])
def test_order_of_rows_and_partitions_does_not_matter(spark, fault):
    turns = spark.createDataFrame(ROWS * 2 if fault else ROWS, SCHEMA)
    one = sorted(map(tuple, cr.repair_audits(turns.coalesce(1)).collect()))
    assert one == sorted(map(tuple, cr.repair_audits(turns.repartition(5)).collect()))
