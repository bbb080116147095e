"""URL verdicts from path rules and an exact host block list held in a Bloom filter cascade.

A Bloom filter has false positives, but over a known set of keys they can be
listed. The first level encodes the listed hosts, the second the other known
hosts that the first one lets through, the third the listed hosts that the
second one catches, and so on until nothing is left to correct. The answer is
exact for every key of that universe, takes a few bits a key, and needs no
join: pages of one very frequent host stay where they are.

Hosts are split into shards by hash, and each shard has its own cascade, so
building one never takes more than a bounded number of distinct hosts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.llm.shared import stored
from attendance.llm.word_hashes import mix

Rule = tuple[str, str, str]     # host, path, verdict
KEYS_PER_SHARD = 1_000_000
BROADCAST_BYTES = 128_000_000
Level = tuple[int, int, bytes]  # bits, hash functions, packed bits


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """(host with A-Z lower-cased, path): both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matched_rule(host: F.Column, path: F.Column, rules: list[Rule]) -> tuple[F.Column, F.Column]:
    """(rule as text, its verdict) of the longest rule for the host or a parent domain whose path begins the url's."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, says).otherwise(verdict)
    return name, verdict


def _places(keys: np.ndarray, level: int, bits: int, hashes: int) -> Iterator[np.ndarray]:
    """Bit positions of (n, 2) 64-bit keys, one array for each hash function."""
    with np.errstate(over="ignore"):
        first = mix(keys[:, 0] + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15))
        second = mix(keys[:, 1] ^ first) | np.uint64(1)
        for n in range(hashes):
            yield ((first + np.uint64(n) * second) % np.uint64(bits)).astype(np.int64)


def _held(keys: np.ndarray, level: int, stored_level: Level) -> np.ndarray:
    bits, hashes, packed = stored_level
    table = np.frombuffer(packed, np.uint8)
    hit = np.ones(len(keys), bool)
    for at in _places(keys, level, bits, hashes):
        hit &= (table[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
    return hit


def build_cascade(listed: np.ndarray, others: np.ndarray) -> list[Level]:
    """Levels that tell the listed keys from all others; both are (n, 2) arrays of 64-bit hashes."""
    levels: list[Level] = []
    inside, outside = listed, others
    while len(inside):
        # The first level thins the usually far more numerous others; later levels halve what is left.
        rate = min(0.5, 0.7 * len(inside) / max(1, len(outside))) if not levels else 0.5
        hashes = max(1, round(-math.log2(rate)))
        bits = max(8, math.ceil(len(inside) * hashes / math.log(2)))
        table = np.zeros(bits, np.uint8)
        for at in _places(inside, len(levels), bits, hashes):
            table[at] = 1
        levels.append((bits, hashes, np.packbits(table, bitorder="little").tobytes()))
        if len(levels) > 200:
            raise ValueError("a listed and an unlisted key have the same hash")
        inside, outside = outside[_held(outside, len(levels) - 1, levels[-1])], inside
    return levels


def in_cascade(keys: np.ndarray, levels: list[Level]) -> np.ndarray:
    """True for the listed keys; exact for every key the cascade was built over."""
    listed = np.zeros(len(keys), bool)
    left = np.arange(len(keys))
    for n, level in enumerate(levels):
        left = left[_held(keys[left], n, level)]
        listed[left] = n % 2 == 0
    return listed


def _hashed(host: F.Column) -> list[F.Column]:
    return [F.xxhash64(host).alias("a"), F.xxhash64(host, F.lit("second")).alias("b")]


def _pairs(frame: pd.DataFrame | pa.RecordBatch) -> np.ndarray:
    return np.stack([np.asarray(frame[c]).astype(np.int64) for c in "ab"], 1).view(np.uint64)


def build_cascades(hosts: DataFrame, shards: int) -> DataFrame:
    """(shard, level, bits, hashes, packed) from distinct (host, listed) rows."""
    def build(part: pd.DataFrame) -> pd.DataFrame:
        keys, listed = _pairs(part), part["listed"].to_numpy(bool)
        rows = [(part["shard"].iloc[0], n, *level) for n, level in enumerate(build_cascade(keys[listed], keys[~listed]))]
        return pd.DataFrame(rows, columns=["shard", "level", "bits", "hashes", "packed"])

    keyed = hosts.select(*_hashed(F.col("host")), "listed").withColumn("shard", F.pmod("a", F.lit(shards)))
    return keyed.groupBy("shard").applyInPandas(
        build, "shard long, level long, bits long, hashes long, packed binary")


def hosts_with_terms(hosts: DataFrame, terms: list[str]) -> DataFrame:
    """The hosts one of whose name parts (between dots and hyphens) is a listed term."""
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, terms)))).select("host")


def url_verdicts(pages: DataFrame, rules: list[Rule], blocked_terms: list[str],
                 keys_per_shard: int = KEYS_PER_SHARD) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for each page.

    The longest matching rule decides; without one, hosts on the block list
    are blocked. The list holds every host of the corpus with a blocked term in
    its name. A null url, or one without ``://``, has empty parts and is
    allowed unless a rule says otherwise. Other columns are ignored; repeated
    rows give repeated results.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = urls.select("host").distinct()
    listed = hosts_with_terms(known, blocked_terms).withColumn("listed", F.lit(True))
    universe = stored(known.join(listed, "host", "left").select("host", F.coalesce("listed", F.lit(False)).alias("listed")),
                      "hosts")
    shards = max(1, math.ceil(universe.count() / keys_per_shard))
    cascades = stored(build_cascades(universe, shards), "cascades")

    rule, says = matched_rule(F.col("host"), F.col("path"), rules)
    keyed = urls.select("*", rule.alias("rule"), says.alias("says"), *_hashed(F.col("host")))
    keyed = keyed.withColumn("shard", F.pmod("a", F.lit(shards)))
    # Cascades usually fit one broadcast; a longer list is read in parts, each for its own shards.
    size = cascades.agg(F.sum(F.length("packed"))).first()[0] or 0
    parts = min(shards, max(1, math.ceil(size / BROADCAST_BYTES)))
    done = []
    for part in range(parts):
        held: dict[int, list[Level]] = {}
        for r in cascades.where(F.col("shard") % parts == part).orderBy("shard", "level").collect():
            held.setdefault(r["shard"], []).append((r["bits"], r["hashes"], bytes(r["packed"])))
        own = keyed.where(F.col("shard") % parts == part) if parts > 1 else keyed
        done.append(own.mapInArrow(_judge(spark.sparkContext.broadcast(held)),
                                   "page_id long, host string, path string, rule string, verdict string"))
    verdicts = done[0]
    for more in done[1:]:
        verdicts = verdicts.unionByName(more)
    return verdicts


def _judge(held):
    """Fill in the verdict of rows without a rule from their shard's cascade."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, shard = _pairs(batch), np.asarray(batch["shard"])
            blocked = np.zeros(len(keys), bool)
            for s in np.unique(shard):
                blocked[shard == s] = in_cascade(keys[shard == s], held.value.get(int(s), []))
            verdict = [says or ("block" if b else "allow")
                       for says, b in zip(batch["says"].to_pylist(), blocked, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("page_id", "host", "path", "rule")), pa.array(verdict, pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"])
    return run
