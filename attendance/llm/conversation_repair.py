"""Repairing the order of speakers in conversations with the fewest edits.

A conversation should hold an optional system turn and then user and assistant
in turn. Edits keep a turn, change its speaker, delete it or insert an empty
one. The turns are aligned, as strings are, to each feasible length of the
alternating pattern: cells too far from the diagonal to beat the best cost so
far are never filled, and among equally cheap edit lists the first in ASCII
order wins.

Long conversations are aligned a few turns at a time, for every speaker that
may come before, and the pieces are joined by their cheapest path. Only short
codes of the turns are held for that. Texts stream by in order when the
repaired conversation is written, so no conversation has to fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from attendance.llm.shared import SLICE, in_slices, map_batches, stored

RETAG, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5   # costs; keeping a turn is free
PIECE = 8                                        # turns aligned at a time
BLANKS = " \t\n\v\f\r"
FAR = 1 << 60
SPEAKERS = {"u": "user", "a": "assistant"}
NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, position long, role string, text string"


def alternating(before: str, length: int) -> str:
    """``length`` speakers that may follow ``before``."""
    out = ""
    while len(out) < length:
        before = NEXT[before]
        out += before
    return out


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cheapest cost and ASCII-least edits from ``turns`` to ``target``, or None above ``limit``.

    A turn is its speaker's initial, upper-case when truncated, or ``-`` when
    it must be deleted. Nothing is inserted after the last turn.
    """
    n, m = len(turns), len(target)
    rows = [[FAR] * (m + 1) for _ in range(n + 1)]
    rows[n][m] = 0
    for i in range(n - 1, -1, -1):
        row, below, turn = rows[i], rows[i + 1], turns[i]
        for j in range(min(m, i + limit // INSERT), max(0, i - limit // DELETE) - 1, -1):
            best = below[j] + DELETE
            if j < m:
                best = min(best, row[j + 1] + INSERT)
                if turn != "-":
                    best = min(best, below[j + 1] + _fit(turn, target[j]))
            row[j] = best
    if rows[0][0] > limit:
        return None
    edits, i, j = [], 0, 0
    while i < n:
        rest, turn = rows[i][j], turns[i]
        if rows[i + 1][j] + DELETE == rest:
            edits.append("D")
            i += 1
        elif j < m and rows[i][j + 1] + INSERT == rest:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turn.lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return rows[0][0], "".join(edits)


def _fit(turn: str, wanted: str) -> int:
    """Cost of using a turn as one of ``wanted``; a system turn can only be kept."""
    cost = TRUNCATED if turn.isupper() else 0
    if turn.lower() == wanted:
        return cost
    return FAR if wanted == "s" else cost + RETAG


@lru_cache(maxsize=200_000)
def paths(turns: str, before: str) -> dict[str, tuple[int, str]]:
    """For each last speaker after these turns, the cheapest cost and edits, given the speaker before them."""
    best: dict[str, tuple[int, str]] = {}
    usable = sum(t != "-" for t in turns)
    lengths = sorted(range(usable + len(turns) + 3), key=lambda m: (abs(m - usable), m))
    for m in lengths:
        targets = [alternating(before, m)]
        if before == "" and m:
            targets.append("s" + alternating("s", m - 1))
        for target in targets:
            last = target[-1:] or before
            limit = best[last][0] if last in best else FAR
            # At least this much is deleted and inserted to reach the length.
            least = DELETE * (len(turns) - min(m, usable)) + INSERT * max(0, m - usable)
            if least <= limit:
                found = align(turns, target, min(limit, (DELETE + INSERT + TRUNCATED) * (len(turns) + m)))
                if found is not None and (last not in best or found < best[last]):
                    best[last] = found
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits that make whole turns follow the pattern; ties go to the ASCII-least edits.

    No piece's edits begin another's, so lists compare as their pieces do, and
    it is enough to remember which of the few lists so far comes first.
    """
    reached = {"": (0, 0)}   # last speaker -> cost and rank of the edits so far
    trail = []
    for start in range(0, len(turns), PIECE):
        further: dict[str, tuple[int, int, str, str]] = {}
        for before, (cost, rank) in reached.items():
            for last, (more, own) in paths(turns[start:start + PIECE], before).items():
                found = (cost + more, rank, own, before)
                further[last] = min(found, further.get(last, found))
        trail.append({last: (own, before) for last, (_, _, own, before) in further.items()})
        order = sorted(further, key=lambda last: further[last][1:3])
        reached = {last: (further[last][0], rank) for rank, last in enumerate(order)}
    ends = {"": "", "a": "", "u": "I", "s": "II"}   # an open exchange gets its missing turns
    results = []
    for last, (cost, _) in reached.items():
        total, edits, at = cost + INSERT * len(ends[last]), [ends[last]], last
        if results and total > results[0][0]:
            continue
        for step in reversed(trail):
            own, at = step[at]
            edits.append(own)
        results.append((total, "".join(reversed(edits))))
        results.sort()
    return results[0]


def _ordered(turns: DataFrame) -> tuple[DataFrame, list[F.Column]]:
    """The turns with a digest of speaker and text, and the order of a conversation's turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn(
        "print", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    return named, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("print")]


def repair_audits(turns: DataFrame) -> DataFrame:
    """Per conversation its faults and the cheapest edits that repair it.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.
    Turns come in the order of ``turn``, nulls first, then of role and a digest
    of the text. A null role is an unknown speaker, a null text blank. Each
    turn's first fault counts: blank, duplicate of an earlier turn's role and
    text, or truncated (the last visible character ends no sentence).
    ``gaps`` counts the turn numbers missing between the least and the
    greatest, ``illegal`` the neighbours that may not follow each other.
    ``audit`` has one letter an edit: Keep, Rerole, Delete, Insert. A
    conversation without turns has no row, so an empty table gives none.
    """
    named, order = _ordered(turns)
    body = F.rtrim("text", F.lit(BLANKS))
    # The first of equal turns is no duplicate; only codes are shuffled, and never by text.
    first = Window.partitionBy("conv_id", "print").orderBy("turn")
    codes = named.select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "print", (body == "").alias("blank"),
                         (~F.right(body, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    codes = codes.withColumn("copy", F.row_number().over(first) > 1)
    state = F.when(F.col("blank"), "b").when(F.col("copy"), "d").when(F.col("cut"), "t").otherwise("")
    sorted_codes = codes.select("conv_id", "turn", "role", "print", state.alias("fault")).repartition("conv_id").sortWithinPartitions(
        "conv_id", *order)
    schema = to_arrow_schema(StructType.fromDDL(AUDIT))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((c, t, r, f) for b in batches for c, t, r, f in zip(*(b.column(n).to_pylist() for n in range(4))))
        found = []
        for conv_id, own in groupby(rows, itemgetter(0)):
            found.append({"conv_id": conv_id} | describe(own))
            if len(found) == SLICE:
                yield pa.RecordBatch.from_pylist(found, schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    return map_batches(sorted_codes.select("conv_id", "turn", "role", "fault"), audit, AUDIT)


def describe(rows: Iterator[tuple]) -> dict:
    """Fault counts and edits of one conversation's (conv_id, turn, role initial, fault) rows in order."""
    counts = {"b": 0, "d": 0, "t": 0, "": 0}
    codes, illegal, distinct, low, high, before = [], 0, 0, None, None, None
    for _, turn, role, fault in rows:
        counts[fault] += 1
        illegal += before is not None and before + role not in ("su", "ua", "au")
        before = role
        if turn is not None and turn != high:
            distinct, low, high = distinct + 1, turn if low is None else low, turn
        speaker = role if role in ("s", "u", "a") else "x"
        codes.append("-" if fault in ("b", "d") else speaker.upper() if fault == "t" else speaker)
    cost, edits = cheapest_edits("".join(codes))
    return {"gaps": 0 if low is None else high - low + 1 - distinct, "blank": counts["b"], "duplicate": counts["d"],
            "truncated": counts["t"], "illegal": illegal, "cost": cost, "audit": edits}


def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(conv_id, role, text) of repaired turns from (conv_id, audit, role, text) rows.

    A conversation's audit comes first, in a row of its own, then its turns in order.
    """
    for conv_id, own in groupby(rows, itemgetter(0)):
        last = ""
        for edit in next(own)[1]:
            if edit == "I":
                role, text = SPEAKERS[NEXT[last]], ""
            else:
                _, _, role, text = next(own)
                if edit == "D":
                    continue
                role = SPEAKERS[NEXT[last]] if edit == "R" else role
            last = role[:1]
            yield conv_id, role, text


def _edited_turns(turns: DataFrame, audits: DataFrame, schema: str, write: Callable[[Iterator[tuple]], Iterator[tuple]]
                  ) -> DataFrame:
    """Rows that ``write`` makes of the repaired turns, which stream by conversation by conversation."""
    named, order = _ordered(turns)
    nothing = F.lit(None).cast("string")
    both = named.select("conv_id", "turn", "role", "print", nothing.alias("audit"), "text").unionByName(
        audits.select("conv_id", F.lit(None).cast("long").alias("turn"), nothing.alias("role"), nothing.alias("print"),
                      "audit", nothing.alias("text")))
    lined_up = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in in_slices(batches) for row in zip(*(batch.column(n).to_pylist() for n in range(4))))
        made = write(edited(rows))
        while part := list(islice(made, SLICE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow_schema)],
                                             schema=arrow_schema)

    return map_batches(lined_up.select("conv_id", "audit", "role", "text"), run, schema)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of every repaired conversation, from its turns and ``repair_audits``."""
    def number(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            for position, (_, role, text) in enumerate(own):
                yield conv_id, position, role, text

    return _edited_turns(turns, audits, TURNS, number)


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): digest of the repaired ``role:text`` lines; none for a conversation left empty."""
    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            seen, between = hashlib.sha256(), ""
            for _, role, text in own:
                seen.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, seen.hexdigest()

    return _edited_turns(turns, audits, "conv_id long, repaired_sha256 string", digest)


def repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """One row for every conv_id of ``conversations``: its audit and the digest of its repaired turns.

    A conversation that has no row in ``turns`` has no faults, no edits and the digest of no text.
    """
    audits = stored(repair_audits(turns), "audits")
    found = audits.join(repaired_digests(turns, audits), "conv_id", "left")
    counts = [c.split()[0] for c in AUDIT.split(", ")[1:-1]]
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
