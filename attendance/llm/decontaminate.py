"""Find benchmark items inside training documents.

The benchmark is a BM25 inverted index whose terms are pairs of neighbouring
words, which unlike single words are rare outside copies. Every document is
cut into overlapping passages, and each passage is a query against the index.
Score bounds decide what a passage can reach: running sums of each pair's
largest weight settle it for all passages of a document at once, and for the
passages left, block-max bounds (one maximum per pair and block of items)
choose the blocks worth scoring exactly. A clean document costs little more
than its split into words.

An item that scores above the threshold must then also share its question and
its answer with the passage, word by word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.llm.shared import in_slices, map_batches, map_texts, texts_of
from attendance.llm.word_hashes import hashed_texts, runs, word_hashes

K1, B = 1.2, 0.75
ITEMS_PER_BLOCK = 16
SCORE = 0.5            # share of the score an item gives itself
OVERLAP = 0.6          # share of the question's and of the answer's word groups
QUESTION_RUN, ANSWER_RUN = 5, 3   # words in a group
INDEX_CHARS = 20_000_000
FOUND = ("doc_id long, item_id long, passage long, score double, question_overlap double, "
         "answer_overlap double")


@dataclass
class Index:
    """Postings of one part of the benchmark, sorted by term; weights are shares of an item's own score."""

    item_ids: list[int]
    terms: np.ndarray       # sorted hashes of word pairs
    start: np.ndarray       # first posting of each term, and the end
    item: np.ndarray
    weight: np.ndarray
    block_start: np.ndarray  # the same for (term, block of items), with the block's largest weight
    block: np.ndarray
    block_max: np.ndarray
    term_max: np.ndarray
    longest: int
    questions: list[np.ndarray]   # hashes of the item's runs of question words, and the run's length
    answers: list[np.ndarray]
    lengths: list[tuple[int, int]]


def split_item(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(question words, answer words): the answer is the last sentence, or the last third of a single one."""
    sentences = [w for w in map(word_hashes, re.split(r"(?<=[.?!])\s+|\n+", text)) if len(w)]
    if len(sentences) > 1:
        return np.concatenate(sentences[:-1]), sentences[-1]
    every = sentences[0]
    cut = len(every) - max(1, len(every) // 3)
    return every[:cut], every[cut:]


def build_index(rows_of_items: list[tuple[int, str]]) -> Index | None:
    """The index of (item_id, text) rows; items without a word are left out."""
    kept = [(i, t, w) for i, t in sorted(rows_of_items, key=lambda x: (x[0], x[1] or "")) if len(w := word_hashes(t or ""))]
    if not kept:
        return None
    counts = [Counter(runs(w, 2).tolist()) for _, _, w in kept]
    found_in = Counter(t for c in counts for t in c)
    terms = np.array(sorted(found_in), np.uint64)
    mean = sum(len(w) for _, _, w in kept) / len(kept)
    rows = []
    for n, (c, (_, _, w)) in enumerate(zip(counts, kept, strict=True)):
        norm = K1 * (1 - B + B * len(w) / mean)
        scores = {t: math.log(1 + (len(kept) - found_in[t] + 0.5) / (found_in[t] + 0.5)) * f * (K1 + 1) / (f + norm)
                  for t, f in c.items()}
        own = sum(scores.values())
        rows += [(t, n, s / own) for t, s in scores.items()]
    rows.sort()
    pairs, items, weights = zip(*rows, strict=True)
    term, item, weight = np.searchsorted(terms, np.array(pairs, np.uint64)), np.array(items), np.array(weights)
    # One entry for each (term, block) with the block's maximum.
    key = term * (len(kept) // ITEMS_PER_BLOCK + 1) + item // ITEMS_PER_BLOCK
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    edges = np.arange(len(terms) + 1)
    parts = [split_item(t) for _, t, _ in kept]
    start = np.searchsorted(term, edges)
    return Index(
        item_ids=[i for i, _, _ in kept], terms=terms, start=start, item=item,
        weight=weight, block_start=np.searchsorted(term[first], edges), block=(item // ITEMS_PER_BLOCK)[first],
        block_max=np.maximum.reduceat(weight, first), term_max=np.maximum.reduceat(weight, start[:-1]),
        longest=max(len(w) for _, _, w in kept),
        questions=[np.unique(runs(q, QUESTION_RUN)) if len(q) else q for q, _ in parts],
        answers=[np.unique(runs(a, ANSWER_RUN)) for _, a in parts],
        lengths=[(min(QUESTION_RUN, max(1, len(q))), min(ANSWER_RUN, len(a))) for q, a in parts])


def _postings(start: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Positions of all postings of the given terms."""
    sizes = start[terms + 1] - start[terms]
    offsets = np.repeat(start[terms] - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
    return offsets + np.arange(sizes.sum())


def retrieve(index: Index, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
    """All (item number, score) at or above the threshold for one passage's distinct terms."""
    at = _postings(index.block_start, terms)
    bounds = np.bincount(index.block[at], index.block_max[at])
    open_blocks = bounds >= threshold - 1e-9
    if not open_blocks.any():
        return []
    at = _postings(index.start, terms)
    at = at[open_blocks[index.item[at] // ITEMS_PER_BLOCK]]
    scores = np.bincount(index.item[at], index.weight[at])
    return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= threshold - 1e-9)]


def known_pairs(index: Index, tokens: np.ndarray) -> np.ndarray:
    """The index's number of each pair of neighbouring words; -1 for pairs it lacks."""
    pairs = runs(tokens, 2)
    at = np.minimum(np.searchsorted(index.terms, pairs), len(index.terms) - 1)
    return np.where(index.terms[at] == pairs, at, -1)


def search_all(index: Index, texts: list[str], threshold: float = SCORE, overlap: float = OVERLAP) -> list[list]:
    """``search`` for each text; a text whose pairs cannot add up to the threshold is passed over at once."""
    tokens = hashed_texts(texts)
    found: list[list] = [[] for _ in texts]
    some = [n for n, t in enumerate(tokens) if len(t) > 1]
    if some:
        # One look-up for all texts; a pair that spans two texts only makes a bound larger.
        ids = known_pairs(index, np.concatenate([tokens[n] for n in some]))
        starts = np.cumsum([0, *(len(tokens[n]) for n in some[:-1])])
        most = np.add.reduceat(np.where(ids >= 0, index.term_max[ids], 0.0), starts)
        for place in np.flatnonzero(most >= threshold - 1e-6):
            n = some[place]
            own = ids[starts[place]:starts[place] + len(tokens[n]) - 1]
            found[n] = search(index, tokens[n], own, threshold, overlap)
    for n, t in enumerate(tokens):
        if len(t) == 1:
            found[n] = search(index, t, known_pairs(index, t), threshold, overlap)
    return found


def search(index: Index, tokens: np.ndarray, ids: np.ndarray, threshold: float, overlap: float) -> list[tuple]:
    """Items found in a text's words, given its ``known_pairs``: (item_id, passage, score, question overlap, answer overlap), best passage each.

    Passages are twice as long as the longest item and start every half of
    that, so one of them holds any item whole.
    """
    step = index.longest
    bound = np.r_[0.0, np.cumsum(np.where(ids >= 0, index.term_max[ids], 0.0))]
    starts = np.arange(0, max(1, len(tokens) - step), step)
    ends = np.minimum(starts + 2 * step, len(ids))
    best: dict[int, tuple] = {}
    for p in np.flatnonzero(bound[ends] - bound[starts] >= threshold - 1e-6):
        span = ids[starts[p]:ends[p]]
        for item, score in retrieve(index, np.unique(span[span >= 0]), threshold):
            if item in best and best[item][2] >= score:
                continue
            passage = tokens[starts[p]:ends[p] + 1]
            wanted = zip((index.questions[item], index.answers[item]), index.lengths[item], strict=True)
            shares = [float(np.isin(w, runs(passage, size)).mean()) if len(w) else 1.0 for w, size in wanted]
            if min(shares) >= overlap:
                best[item] = (index.item_ids[item], int(p), score, *shares)
    return [best[i] for i in sorted(best)]


def index_parts(benchmark: DataFrame, index_chars: int = INDEX_CHARS) -> list:
    """The benchmark as one or more broadcast indexes, each over about ``index_chars`` characters at most."""
    spark = benchmark.sparkSession
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, math.ceil(total / index_chars))
    parts = []
    for n in range(count):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == n).select("item_id", "text")
        index = build_index([(r["item_id"], r["text"]) for r in rows.where("item_id is not null").distinct().collect()])
        if index is not None:
            parts.append(spark.sparkContext.broadcast(index))
    return parts


def contaminated_passages(documents: DataFrame, benchmark: DataFrame, threshold: float = SCORE,
                          overlap: float = OVERLAP) -> DataFrame:
    """One row for each document and benchmark item found in it, with the best passage.

    Columns: doc_id, item_id, passage (0-based number of the passage), score
    (share of the item's own BM25 score), question_overlap, answer_overlap.
    Documents without a find have no row; null and empty texts have none.
    An empty benchmark finds nothing. Other columns are ignored, and a
    repeated document row gives its finds again.
    """
    def finder(shared):
        def work(batch: pa.RecordBatch) -> dict:
            ids = batch.column("doc_id").to_pylist()
            found = search_all(shared.value, texts_of(batch), threshold, overlap)
            rows = [(i, *hit) for i, hits in zip(ids, found, strict=True) for hit in hits]
            names = [c.split()[0] for c in FOUND.split(", ")]
            return {c: [r[n] for r in rows] for n, c in enumerate(names)}
        return lambda: work

    found = documents.sparkSession.createDataFrame([], FOUND)
    for part in index_parts(benchmark):
        found = found.unionByName(map_texts(documents, ["doc_id", "text"], FOUND, finder(part), sliced=True))
    return found


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    schema = documents.schema
    kept = documents
    for part in index_parts(benchmark):
        def clean(batches, part=part):
            for batch in in_slices(batches):
                mask = [not hits for hits in search_all(part.value, texts_of(batch))]
                yield batch.filter(pa.array(mask, pa.bool_()))
        kept = map_batches(kept, clean, schema)
    return kept
