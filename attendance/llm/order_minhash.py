"""Near-duplicate documents by order MinHash and banded alignment.

A sketch samples, under one random order, the few smallest runs of five words
of a text, each labelled with its number of occurrence, and keeps them in text
order. Two texts agree on a sketch when they share these runs in the same
order, so agreement follows edit similarity rather than mere overlap.

Texts that agree on any sketch share a bucket. Each bucket is compared with a
leader instead of pair by pair: its best connected text, which in a family of
copies is the original. A few further rounds take the next leaders.

That joins families of copies cheaply, but leaves unlike texts of one bucket
untested against each other. They are split by their rarest runs: similar texts
differ in so few runs that they must share one of these, so every pair without
one can be passed over safely, and all others are compared.

A comparison aligns both texts' runs in a band just wide enough for the
similarity asked for.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.llm.components import components
from attendance.llm.shared import (drop_rows, in_slices, map_batches, map_texts, sized, stored, texts_of)
from attendance.llm.word_hashes import hashed_texts, mix, runs

RUN = 5
SIMILARITY = 0.8
SKETCHES = 20
SAMPLED = 5              # runs in a sketch: two texts of similarity s agree on one with a chance of about s ** 5
OFTEN = 64               # places from which a run's column is kept, not made again; few runs of a text have so many
LEADERS = 4              # rounds of leaders before what is left is split by rare runs
CHUNK = 1 << 18          # runs sampled at a time, which bounds memory for long texts
_ODD = np.random.default_rng(11).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def labelled(found: np.ndarray) -> np.ndarray:
    """Tell repeated runs apart by their number of occurrence."""
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]]
    if first.all():
        return found
    place = np.arange(len(found))
    number = np.empty(len(found), np.uint64)
    number[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return np.where(number > 0, mix(found + number), found)


def sketches(found: np.ndarray) -> np.ndarray:
    """The order MinHash sketches of a text's labelled runs, one 64-bit value each."""
    out = np.empty(SKETCHES, np.uint64)
    with np.errstate(over="ignore"):
        step = max(1, CHUNK // max(1, len(found)))
        for start in range(0, SKETCHES, step):
            ranks = found * _ODD[start:start + step, None]
            if len(found) > SAMPLED:
                least = np.sort(np.argpartition(ranks, SAMPLED, axis=1)[:, :SAMPLED], axis=1)
                chosen = found[least]
            else:
                chosen = np.broadcast_to(found, ranks.shape)
            out[start:start + step] = _combined(chosen)
        if len(found) == SAMPLED:
            # One run less leaves a text similar, but too short to sample from: it has one sketch, of all its runs.
            shorter = _combined(np.array([np.delete(found, n) for n in range(SAMPLED)]))
            return np.r_[mix(out + np.arange(SKETCHES, dtype=np.uint64)), mix(shorter)]
        return mix(out + np.arange(SKETCHES, dtype=np.uint64))


def _combined(chosen: np.ndarray) -> np.ndarray:
    """One value for each row of runs, which depends on their order."""
    value = np.full(len(chosen), 17, np.uint64)
    for column in chosen.T:
        value = mix(value * _ODD[0] + column)
    return value


def text_sketches(documents: DataFrame) -> DataFrame:
    """(doc_id, print, sketches): print identifies the sequence of words; a text without words has no sketch."""
    def work(batch: pa.RecordBatch) -> dict:
        texts = texts_of(batch)
        prints, found = [], []
        for text, tokens in zip(texts, hashed_texts(texts), strict=True):
            prints.append(_print(text, tokens))
            found.append(sketches(labelled(runs(tokens, RUN))).view(np.int64) if len(tokens) else [])
        return {"doc_id": batch.column("doc_id"), "print": prints, "sketches": found}

    return map_texts(documents, ["doc_id", "text"], "doc_id long, print binary, sketches array<long>", lambda: work,
                     sliced=True)


def _print(text: str, tokens: np.ndarray) -> bytes:
    content = tokens.tobytes() if len(tokens) else b"text" + text.encode("utf-8", "surrogatepass")
    return hashlib.blake2b(content, digest_size=16).digest()


def _mask(places: list[int]) -> int:
    """A number with the bits at ``places`` set."""
    if len(places) == 1:
        return 1 << places[0]
    bits = np.zeros(places[-1] + 1, np.uint8)
    bits[places] = 1
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def similar(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether the runs that both texts have in the same order are at least ``least`` of all their runs.

    The longest common subsequence is found bit-parallel: one whole column of
    the alignment is a number. Matches outside the band cannot belong to an
    alignment that good and are masked.
    """
    total = len(a) + len(b)
    needed = math.ceil(least * total / (1 + least) - 1e-9)
    if min(len(a), len(b)) < needed or min(np.isin(a, b).sum(), np.isin(b, a).sum()) < needed:
        return False
    band = total - 2 * needed
    n = min(len(a), len(b))
    unequal = np.flatnonzero(a[:n] != b[:n])
    head = int(unequal[0]) if len(unequal) else n
    a, b, n = a[head:], b[head:], n - head
    unequal = np.flatnonzero(a[len(a) - n:][::-1] != b[len(b) - n:][::-1])
    tail = int(unequal[0]) if len(unequal) else n
    a, b = a[:len(a) - tail].tolist(), b[:len(b) - tail].tolist()
    places: dict[int, list[int]] = {}
    for i, value in enumerate(a):
        places.setdefault(value, []).append(i)
    often = {value: _mask(at) for value, at in places.items() if len(at) > OFTEN}
    every = (1 << len(a)) - 1
    window = (1 << 2 * band + 1) - 1
    open_rows = every
    for j, value in enumerate(b):
        if value in places:
            at = often.get(value) or _mask(places[value])
            at &= window << j - band if j > band else window >> band - j
            hit = open_rows & at
            open_rows = (open_rows + hit | open_rows - hit) & every
    return head + tail + len(a) - open_rows.bit_count() >= needed


def _texts(prints: DataFrame, documents: DataFrame, owners: DataFrame) -> DataFrame:
    """(print, text) of each of ``prints``; an id used for several texts brings texts that were not asked for."""
    listed = sized(stored(prints.join(owners, "print"), "wanted"))
    return documents.select("doc_id", "text").join(listed, documents["doc_id"].eqNullSafe(listed["doc_id"])
                                                   ).select("print", "text")


def aligned(pairs: DataFrame, documents: DataFrame, owners: DataFrame) -> DataFrame:
    """Those of the (a, b) prints whose texts are similar. ``owners`` names one doc_id for each print."""
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("print")).distinct(), documents, owners)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            first, second = texts_of(batch, "text_a"), texts_of(batch, "text_b")
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            good = []
            for n, (x, y) in enumerate(zip(hashed_texts(first), hashed_texts(second), strict=True)):
                asked = _print(first[n], x) == a[n] and _print(second[n], y) == b[n]
                good.append(asked and similar(runs(x, RUN), runs(y, RUN)))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    both = pairs.join(texts.select(F.col("print").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("print").alias("b"), F.col("text").alias("text_b")), "b")
    return map_batches(both.select("a", "b", "text_a", "text_b"), check, "a binary, b binary").distinct()


def classes(documents: DataFrame, sketched: DataFrame) -> DataFrame:
    """(node, root) for every text with a near copy: root names the class of similar texts it belongs to."""
    owners = stored(sketched.groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.first("sketches").alias("sketches")),
                    "owners")
    exploded = owners.select("print", F.explode("sketches").alias("bucket"))
    shared = exploded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(exploded.join(shared, "bucket"), "buckets")
    company = members.groupBy("print").agg(F.sum("members").alias("company"))
    members = stored(members.join(company, "print").select("bucket", "print", "company"), "members")
    owners = owners.select("print", "doc_id")
    roots = tested = None
    for _ in range(LEADERS):
        leaders = members.groupBy("bucket").agg(F.max(F.struct("company", "print"))["print"].alias("b"),
                                                F.count(F.lit(1)).alias("left")).where("left > 1")
        against = stored(members.join(leaders, "bucket").select(
            "bucket", "company", F.col("print").alias("a"), "b"), "leaders")
        members = against.where("a <> b").select("bucket", F.col("a").alias("print"), "company")
        pairs = against.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if roots is not None:
            pairs = _between_classes(pairs.join(tested, ["a", "b"], "left_anti"), roots).select("a", "b")
        pairs = stored(pairs, "pairs")
        found = stored(aligned(pairs, documents, owners), "found")
        if roots is None:
            roots, tested = components(found), pairs
        elif found.isEmpty():
            tested = tested.unionByName(pairs)
            break
        else:
            roots, tested = _joined(roots, found), tested.unionByName(pairs)
    rest = stored(_undecided(members, roots), "rest")
    if rest.isEmpty():
        return roots
    pairs = stored(sharing_rare_runs(rest, documents, owners).join(tested, ["a", "b"], "left_anti"), "pairs")
    found = stored(aligned(pairs, documents, owners), "found")
    return roots if found.isEmpty() else _joined(roots, found)


def _undecided(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(print, root) of the texts in buckets that hold several classes; a text without links is its own root."""
    rooted = members.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "bucket", "print", F.coalesce("root", "print").alias("root"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("first"), F.max("root").alias("last")).where("first <> last")
    return rooted.join(mixed, "bucket", "left_semi").select("print", "root").distinct()


def sharing_rare_runs(rest: DataFrame, documents: DataFrame, owners: DataFrame) -> DataFrame:
    """The (a, b) prints of ``rest`` (print, root) in different classes that can be similar by their rarest runs.

    All texts list their runs in one order, rare ones first. The first run that
    two similar texts share is followed, in either list, by the others they
    share; so it stands near the head of both lists, nearer the more alike the
    texts must be in size. A family's common runs stand there only in texts
    that hold little else, and those are in one class already.
    """
    def work(batch: pa.RecordBatch) -> dict:
        given, prints = texts_of(batch), batch.column("print").to_pylist()
        found = [labelled(runs(tokens, RUN)).view(np.int64) if _print(text, tokens) == wanted else None
                 for text, tokens, wanted in zip(given, hashed_texts(given), prints, strict=True)]
        return {"print": prints, "runs": found}

    texts = map_texts(_texts(rest.select("print"), documents, owners), ["print", "text"], "print binary, runs array<long>",
                      lambda: work, sliced=True).where("runs is not null").dropDuplicates(["print"])
    held = stored(texts.join(rest, "print").select("print", "root", F.size("runs").alias("size"), "runs"), "runs")
    each = held.select("print", "root", "size", F.explode("runs").alias("run"))
    # A run of one class only joins no classes. Such runs come first in the order, so their number is all that matters.
    common = each.groupBy("run", "root").agg(F.count(F.lit(1)).alias("texts"), F.min("size").alias("least")).groupBy(
        "run").agg(F.sum("texts").alias("texts"), F.min("least").alias("least"), F.count(F.lit(1)).alias("classes")
                   ).where("classes > 1")
    ordered = each.join(common, "run").groupBy("print", "root", "size").agg(
        F.sort_array(F.collect_list(F.struct("texts", "run", "least"))).alias("shared"))
    placed = ordered.select("print", "root", "size", F.size("shared").alias("number"), F.posexplode("shared")).select(
        "print", "root", "size", (F.col("size") - F.col("number") + F.col("pos")).alias("place"), "col.run", "col.least")
    heads = stored(placed.where(_near_head("place", "size", "least")), "heads")
    # Two texts of different classes are not both in a run's largest class, so one side of the join can leave it out.
    largest = heads.groupBy("run", "root").agg(F.count(F.lit(1)).alias("texts")).groupBy("run").agg(
        F.max(F.struct("texts", "root"))["root"].alias("largest"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    heads = stored(heads.join(largest, "run"), "shared")
    x, y = heads.where("root <> largest").alias("x"), heads.alias("y")
    return x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.root") != F.col("y.root"))
                  & _near_head("x.place", "x.size", "y.size") & _near_head("y.place", "y.size", "x.size")).select(
        F.least("x.print", "y.print").alias("a"), F.greatest("x.print", "y.print").alias("b")).distinct()


def _near_head(place: str, size: str, other: str) -> F.Column:
    """Whether enough runs are left from ``place`` on for a text of ``size`` runs to be similar to one of ``other``."""
    needed = SIMILARITY / (1 + SIMILARITY) * (F.col(size) + F.col(other))
    return F.col(size) - F.col(place) >= needed - 1e-6


def _between_classes(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose two texts are in different classes, with both roots; a text without links is its own root."""
    named = pairs.join(roots.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a", "left").join(
        roots.select(F.col("node").alias("b"), F.col("root").alias("root_b")), "b", "left")
    return named.select("a", "b", F.coalesce("root_a", "a").alias("root_a"),
                        F.coalesce("root_b", "b").alias("root_b")).where("root_a <> root_b")


def _joined(roots: DataFrame, found: DataFrame) -> DataFrame:
    """``roots`` after the links ``found`` between classes; only the classes they touch are labelled anew."""
    merged = components(_between_classes(found, roots).select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    moved = roots.join(merged.select(F.col("node").alias("root"), F.col("root").alias("to")), "root", "left")
    fresh = merged.join(roots.select("node"), "node", "left_anti")
    return stored(moved.select("node", F.coalesce("to", "root").alias("root")).unionByName(fresh), "classes")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document with the class of texts it belongs to: doc_id, print, class_id, class_size.

    Two texts are linked when their runs of five words, in order, agree to 0.8
    or more; classes are what links connect, named by their smallest doc_id.
    Texts that differ in case or punctuation only are the same text. A text of
    fewer than five words, or none, is linked to its equals only; null counts as
    empty. A repeated row appears, and counts, as often as it is given. Other
    columns are ignored.
    """
    sketched = stored(text_sketches(documents), "sketches")
    roots = classes(documents, sketched)
    prints = sketched.groupBy("print").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("rows"))
    rooted = stored(prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")), "rooted")
    sizes = rooted.groupBy("root").agg(F.min("least").alias("class_id"), F.sum("rows").alias("class_size"))
    return sketched.select("doc_id", "print").join(rooted.select("print", "root"), "print").join(sizes, "root").select(
        "doc_id", "print", "class_id", "class_size")


def keep_one_of_each_class(documents: DataFrame) -> DataFrame:
    """The documents without near copies of a kept one, with all their columns; the smallest doc_id stays."""
    found = stored(near_duplicates(documents).select("doc_id", "class_id"), "classes")
    stays = F.col("doc_id").eqNullSafe(F.col("class_id"))
    repeated = found.where(stays).groupBy("doc_id").count().where("count > 1")
    return drop_rows(documents, ["doc_id"], found.where(~stays).join(
        found.where(stays).select("doc_id"), "doc_id", "left_anti").distinct(), repeated)
