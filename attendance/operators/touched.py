"""Telling the rows that a change may touch from the rest of a large table, without shuffling the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = 6                    # 64 bits, held in one long, are one row of the set
BITS_PER_KEY = 16           # about one row in sixteen is then taken for touched without being so
MOST_BITS = 1 << 27         # two million rows to broadcast; beyond eight million keys more rows are taken for touched


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` may be among ``keys``, rows whose key certainly is not).

    The keys are hashed to places in a set of bits, small enough to broadcast.
    Different keys may share a place, so the first part still needs an exact
    join, but only that part is shuffled for it. ``keys`` is read twice.
    """
    size = min(MOST_BITS, 1 << max(WORD, (keys.count() * BITS_PER_KEY).bit_length()))
    place = F.xxhash64(F.col(key)).bitwiseAND(F.lit(size - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    word = F.shiftright(place, WORD).alias("_word")
    bits = keys.select(word, bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    hit = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    marked = rows.select("*", word, bit.alias("_bit")).join(F.broadcast(bits), "_word", "left")
    return marked.where(hit).select(*rows.columns), marked.where(~hit).select(*rows.columns)


def with_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is among ``keys``."""
    return split_by_keys(rows, key, keys)[0].join(keys, key, "left_semi").select(*rows.columns)


def all_distinct(rows: DataFrame, key: str) -> bool:
    """Whether no whole number in ``key`` is missing or comes twice.

    Neighbouring numbers are counted together in one word of bits, so far fewer rows than numbers are shuffled.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(key).bitwiseAND(F.lit(63)).cast("int"))
    words = rows.groupBy(F.shiftright(key, WORD).alias("_word")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_count(F.bit_or(bit)).alias("numbers"))
    return words.where("_word IS NULL OR rows > numbers").isEmpty()
