"""Exact de-duplication of an incoming batch against an immutable snapshot.

The snapshot's text digests are held in static binary-fuse filters, one per
hash shard. Each distinct incoming digest is screened by its shard's filter:
a miss is certainly new, and only the few hits are joined with the snapshot's
exact buckets, where the texts themselves are compared. Duplicates inside the
batch are grouped on their own.

Everything is grouped by digest before it meets a filter, so a text that makes
up a third of the batch is one row by then, and shards are even.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.llm import fuse_filter
from attendance.llm.shared import drop_rows, sized, stored, unused_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DIGESTS_PER_FILTER = 1_000_000


def normalised(text: F.Column) -> F.Column:
    """The text with A-Z lower-cased and nothing else changed; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _digest(text: F.Column) -> F.Column:
    return F.unhex(F.sha2(normalised(text).cast("binary"), 256))


def _grouped(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest doc_id and the number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
                                         F.xxhash64("digest").alias("key"))


def build_filters(groups: DataFrame, shards: int) -> DataFrame:
    """One binary-fuse filter per shard of the snapshot's digests."""
    def build(part: pd.DataFrame) -> pd.DataFrame:
        seed, segment, count, prints = fuse_filter.build(part["key"].to_numpy())
        return pd.DataFrame({"shard": part["shard"].iloc[:1], "seed": seed, "segment": segment,
                             "segments": count, "prints": [prints]})

    return (groups.select(F.pmod("key", F.lit(shards)).alias("shard"), "key").groupBy("shard")
            .applyInPandas(build, "shard long, seed long, segment long, segments long, prints binary"))


def screen(groups: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The incoming digests that their shard's filter may hold; all others are new."""
    def test(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or held.empty:
            return rows[["digest", "keep_id", "group_size"]].iloc[:0]
        f = held.iloc[0]
        hit = fuse_filter.contains(rows["key"].to_numpy(), int(f["seed"]), int(f["segment"]),
                                   int(f["segments"]), f["prints"])
        return rows.loc[hit, ["digest", "keep_id", "group_size"]]

    sharded = groups.withColumn("shard", F.pmod("key", F.lit(shards)))
    return (sharded.groupBy("shard").cogroup(filters.groupBy("shard"))
            .applyInPandas(test, "digest binary, keep_id long, group_size long"))


def _texts_of(hits: DataFrame, documents: DataFrame, id_column: str, name: str) -> DataFrame:
    """(digest, normalised text) of the documents that ``id_column`` names.

    Hits are few beside the documents, so while they are small only their
    texts leave the scan.
    """
    listed = sized(hits.select("digest", id_column))
    texts = documents.select(F.col("doc_id").alias("_id"), _digest(F.col("text")).alias("_digest"),
                             normalised(F.col("text")).alias(name))
    return texts.join(listed, (F.col("digest") == F.col("_digest")) & F.col(id_column).eqNullSafe(F.col("_id"))
                      ).select("digest", name)


def duplicate_groups(snapshot: DataFrame, incoming: DataFrame,
                     digests_per_filter: int = DIGESTS_PER_FILTER) -> DataFrame:
    """One row per document of both inputs with the row that stays for its text.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty, and the empty text is a text like any other. Of equal texts the
    largest doc_id stays. Columns: doc_id, keep_id, group_size (rows with
    that text), kept, text_sha256. A row repeated whole appears, and counts,
    as often as it is given. Other columns of the inputs are ignored.
    """
    def digests(docs: DataFrame, batch: str) -> DataFrame:
        return docs.select("doc_id", _digest(F.col("text")).alias("digest"), F.lit(batch).alias("batch"))

    rows = stored(digests(snapshot, "snapshot").unionByName(digests(incoming, "incoming")), "digests")
    old = stored(_grouped(rows.where("batch = 'snapshot'")), "snapshot_index")
    new = stored(_grouped(rows.where("batch = 'incoming'")), "incoming_groups")
    shards = max(1, math.ceil(max(old.count(), new.count()) / digests_per_filter))
    filters = stored(build_filters(old, shards), "filters")

    hits = screen(new, filters, shards).join(
        old.select("digest", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size")), "digest")
    hits = stored(hits.withColumnRenamed("keep_id", "new_id").withColumnRenamed("group_size", "new_size"), "hits")
    checked = _texts_of(hits, incoming, "new_id", "new_text").join(
        _texts_of(hits, snapshot, "old_id", "old_text"), "digest").join(hits, "digest")
    # A row repeated whole brings its text more than once; one equal pair settles it.
    same = stored(checked.where("new_text = old_text").select(
        "digest", F.greatest("new_id", "old_id").alias("keep_id"),
        (F.col("new_size") + F.col("old_size")).alias("group_size")).dropDuplicates(["digest"]), "matched")

    def settled(groups: DataFrame, batch: str) -> DataFrame:
        both = same.select("digest", F.col("keep_id").alias("_id"), F.col("group_size").alias("_size"))
        return groups.join(both, "digest", "left").select(
            "digest", F.lit(batch).alias("batch"), F.coalesce("_id", "keep_id").alias("keep_id"),
            F.coalesce("_size", "group_size").alias("group_size"))

    groups = settled(old, "snapshot").unionByName(settled(new, "incoming"))
    return rows.join(groups, ["digest", "batch"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def split_by_age(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot, incoming): the older and newer half of the id range; rows without an id are incoming."""
    low, high = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = None if low is None else (low + high) // 2
    old = F.coalesce(F.col("doc_id") <= F.lit(middle).cast("long"), F.lit(False))
    return documents.where(old), documents.where(~old)


def keep_one_of_each_text(documents: DataFrame) -> DataFrame:
    """The documents whose text no kept document repeats, with all their columns.

    A row that is repeated whole stays once.
    """
    digest = unused_name(documents, "digest")
    found = stored(duplicate_groups(*split_by_age(documents.select("doc_id", "text"))).select(
        "doc_id", F.unhex("text_sha256").alias(digest), "kept"), "verdicts")
    repeated = found.where("kept").groupBy("doc_id", digest).count().where("count > 1")
    return drop_rows(documents.withColumn(digest, _digest(F.col("text"))), ["doc_id", digest],
                     found.where("not kept"), repeated).select(*documents.columns)
