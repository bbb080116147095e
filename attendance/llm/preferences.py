"""Preference examples: one prompt with a chosen and a rejected completion.

The turns a chosen and a rejected conversation share from the start are the
prompt and are rendered once; what follows is rendered for each side, cut into
segments that say whether a trainer learns from them. All of it is DataFrame
expressions over one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNT_ROLE = "assistant"


def _side(name: str) -> F.Column:
    """One conversation's turns in order; a turn given twice with the same role and text counts once."""
    turn = F.when(F.col("side") == name, F.struct("turn", "role", "text"))
    return F.array_sort(F.collect_set(turn)).alias(name)


def _header(turn: F.Column) -> F.Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(turn: F.Column) -> F.Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _completion(turns: F.Column, shared: F.Column) -> F.Column:
    """Segments of the turns after the shared ones; only the assistant's own words are learnt."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("learn")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == LEARNT_ROLE, F.lit(False)).alias("learn")))))


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per pair: pair_id, shared_turns, prompt, chosen, rejected.

    ``turns`` has pair_id, side (``chosen`` or ``rejected``), turn, role and
    text. ``chosen`` and ``rejected`` are arrays of (text, learn) segments; the
    prompt followed by one side's segments is that whole conversation. Turns
    are equal when role and text are, nulls included. Identical conversations
    have empty completions; a missing side has an empty one and an empty
    prompt. Several texts for one turn follow each other in the order of role
    and text; a null role is written ``unknown`` and a null text is empty. Rows
    with another side, and other columns, are ignored.
    """
    pairs = turns.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(
        _side("chosen"), _side("rejected"))
    equal = F.zip_with("chosen", "rejected", lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"])
                       & a["text"].eqNullSafe(b["text"]))
    first_other = F.array_position(equal, False).cast("int")
    shared = pairs.withColumn("shared_turns", F.when(first_other > 0, first_other - 1).otherwise(F.size(equal)))
    n = F.col("shared_turns")
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), n), lambda t: F.concat(_header(t), _body(t))), "")
    return shared.select("pair_id", "shared_turns", prompt.alias("prompt"),
                         _completion(F.col("chosen"), n).alias("chosen"), _completion(F.col("rejected"), n).alias("rejected"))
