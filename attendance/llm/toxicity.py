"""Toxicity scores from a learnt lexicon, tolerant of misspellings and aware of quotation.

The lexicon holds the words and word stems that labelled toxic texts use and
clean ones do not. It is a trie, and Levenshtein automata run over it: a state
is the set of trie nodes a word can have reached with the edits spent so far.
States are determined once and remembered, so an ordinary word dies after a
few table look-ups.

A hit counts less when it is quoted or reported, and a text is judged by its
densest window, so that abuse stands out from a mention.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.llm.shared import WORD, in_training_fold, labelled_texts, map_texts, stored, texts_of, words

HELD_OUT = (5, 0)
SAMPLE_PER_LABEL = 10_000
SHORTEST_STEM = 3
LEAST_SHARE = 0.02       # of the toxic sample that must use a term
LEAST_TEXTS = 4
ODDS = 20                # times as common in toxic texts as in clean ones
EDITS = {5: 1, 9: 2}     # edits allowed from that length on; shorter terms and stems must match exactly
WINDOW = 100             # words
MISSPELT, QUOTED = 0.6, 0.3
REPORTED = re.compile(r"\b(said|says|called|word|term|quote[sd]?|wrote|dijo|palabra|dit|mot|sagte|wort)\b", re.I)
QUOTES = re.compile("[\"“”„«»]")


@dataclass
class Lexicon:
    """Terms (whole words), stems (beginnings of longer words), and near words known to be clean."""

    terms: list[str]
    stems: list[str]
    clean: frozenset[str] = frozenset()


@dataclass
class Automaton:
    """Levenshtein automata of all terms, intersected with their trie and determined as words need it."""

    lexicon: Lexicon
    children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    allowed: list[int] = field(default_factory=lambda: [0])     # most edits of any term below a node
    ends: dict[int, int] = field(default_factory=dict)          # node of a whole term: its edits
    stems: set[int] = field(default_factory=set)
    numbers: dict[frozenset, int] = field(default_factory=dict)
    states: list[frozenset] = field(default_factory=list)
    steps: list[dict[str, int]] = field(default_factory=list)

    def __post_init__(self) -> None:
        for term in self.lexicon.terms:
            edits = max([e for size, e in EDITS.items() if len(term) >= size], default=0)
            self.ends[self._insert(term, edits)] = edits
        for stem in self.lexicon.stems:
            self.stems.add(self._insert(stem, 0))
        self.start = self._number(self._closed({(0, 0)}))

    def _insert(self, term: str, edits: int) -> int:
        node = 0
        self.allowed[0] = max(self.allowed[0], edits)
        for letter in term:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
                self.allowed.append(0)
            node = self.children[node][letter]
            self.allowed[node] = max(self.allowed[node], edits)
        return node

    def _closed(self, reached: set) -> frozenset:
        """Add what skipping letters of the term reaches; keep the fewest edits of each node."""
        best: dict[int, int] = {}
        todo = list(reached)
        while todo:
            node, edits = todo.pop()
            if edits > self.allowed[node] or best.get(node, 99) <= edits:
                continue
            best[node] = edits
            todo += [(child, edits + 1) for child in self.children[node].values()]
        return frozenset(best.items())

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.numbers[state]

    def _step(self, number: int, letter: str) -> int:
        """The next state; -1 if no term can match any more, -2 if a stem has matched and a letter follows."""
        if any(edits == 0 and node in self.stems for node, edits in self.states[number]):
            self.steps[number][letter] = -2
            return -2
        reached = set()
        for node, edits in self.states[number]:
            reached.add((node, edits + 1))                                        # an extra letter
            for own, child in self.children[node].items():
                reached.add((child, edits + (own != letter)))
        state = self._closed(reached)
        after = self._number(state) if state else -1
        self.steps[number][letter] = after
        return after

    def match(self, word: str) -> float:
        """1 for a term or a word with a listed stem, less for a misspelt term, 0 for any other word."""
        now = self.start
        for letter in word:
            after = self.steps[now].get(letter)
            now = self._step(now, letter) if after is None else after
            if now < 0:
                return 1.0 if now == -2 else 0.0
        edits = min((e for node, e in self.states[now] if e <= self.ends.get(node, -1)), default=None)
        if edits is None or edits and word in self.lexicon.clean:
            return 0.0
        return MISSPELT if edits else 1.0


def strength(text: str, hits: dict[str, float]) -> float:
    """The summed weights of the densest window of words; quoted or reported hits weigh less."""
    places, weights = [], []
    lowered = text.lower()
    text = text if len(text) == len(lowered) else lowered
    for place, found in enumerate(WORD.finditer(lowered)):
        weight = hits.get(found[0])
        if weight:
            before, after = text[max(0, found.start() - 80):found.start()], text[found.end():found.end() + 80]
            quoted = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after)
            places.append(place)
            weights.append(weight * (QUOTED if quoted or REPORTED.search(before[-30:]) else 1.0))
    total = np.r_[0.0, np.cumsum(weights)]
    return float((total[np.searchsorted(places, np.array(places) + WINDOW)] - total[:-1]).max(initial=0.0))


def strengths(automaton: Automaton, texts: list[str]) -> list[float]:
    """``strength`` of each text; every distinct word of the batch is matched once."""
    cut = [set(words(t)) for t in texts]
    hits = {w: m for w in set().union(*cut) if (m := automaton.match(w))}
    return [strength(t, hits) if not hits.keys().isdisjoint(own) else 0.0 for t, own in zip(texts, cut, strict=True)]


def choose_terms(begun: dict[str, int], whole: dict[str, int]) -> tuple[list[str], list[str]]:
    """(terms, stems) from telling beginnings and telling words, each with its number of toxic texts.

    From each shortest telling beginning, follow the letters that nearly all
    its uses share. If they end in one word, that word is the term; if the
    uses part there, it is a stem.
    """
    stems: set[str] = set()
    for first in sorted(begun, key=lambda p: (len(p), p)):
        if first[:-1] in begun or any(first.startswith(s) for s in stems):
            continue
        now = first
        while True:
            most, after = max(((n, p) for p, n in begun.items() if len(p) == len(now) + 1 and p.startswith(now)),
                              default=(0, ""))
            if most < 0.9 * begun[now]:
                break
            now = after
        if max((n for w, n in whole.items() if w.startswith(now)), default=0) < 0.8 * begun[now]:
            stems.add(now)
    return sorted(w for w in whole if not any(w != s and w.startswith(s) for s in stems)), sorted(stems)


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """The lexicon of (label, text) rows; its size is bounded by the share of toxic texts a term must have."""
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    least = max(LEAST_TEXTS, LEAST_SHARE * toxic)
    # The distinct words of each text, cut in the JVM like ``words`` cuts them.
    used = sample.select("label", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))).alias("word"))
    per_word = stored(used.groupBy("word").agg(F.sum(F.col("label")).alias("toxic"),
                                               F.sum(1 - F.col("label")).alias("clean")), "word_counts")
    telling = (F.col("toxic") >= least) & (F.col("toxic") * (clean + 1) >= ODDS * (F.col("clean") + 0.5) * toxic)
    longer = per_word.where(F.length("word") > SHORTEST_STEM)
    begun = longer.select("*", F.explode(F.sequence(
        F.lit(SHORTEST_STEM), F.least(F.length("word") - 1, F.lit(20)))).alias("size")).groupBy(
        F.substring("word", F.lit(1), F.col("size")).alias("begin")).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    beginnings = {r["begin"]: r["toxic"] for r in begun.where(telling).collect()}
    whole = {r["word"]: r["toxic"] for r in per_word.where(telling).collect()}
    terms, stems = choose_terms(beginnings, whole)
    found = Lexicon(terms, stems)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(found)
        for batch in batches:
            own = [w for w in batch.column("word").to_pylist() if 0 < automaton.match(w) < 1]
            yield pa.RecordBatch.from_pydict({"word": pa.array(own, pa.string())})

    seen = per_word.where("clean > 0").select("word").mapInArrow(near, "word string")
    return Lexicon(terms, stems, frozenset(r["word"] for r in seen.collect()))


def fit_curve(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """(slope, offset) of a logistic curve, both labels weighted alike."""
    weight = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    x = np.stack([np.minimum(values, 3.0), np.ones(len(values))], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (weight * (p - toxic)) + 1e-3 * beta * [1, 0]
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-9])
        beta = beta - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def train(documents: DataFrame, labels: DataFrame) -> tuple[Lexicon, float, float]:
    """Lexicon and curve from at most about ``SAMPLE_PER_LABEL`` texts of each label."""
    sample = stored(labelled_texts(documents, labels.withColumn("toxic", F.col("toxic").cast("int")), "toxic",
                                   *HELD_OUT, SAMPLE_PER_LABEL).select(
        "label", F.coalesce("text", F.lit("")).alias("text")), "toxic_sample")
    lexicon = learn_lexicon(sample)
    rated = map_texts(sample, ["label", "text"], "label int, strength double", lambda: _rater(lexicon)).toPandas()
    if not 0 < rated["label"].sum() < len(rated):
        return lexicon, 4.0, -2.0      # nothing to fit: one full hit is toxic
    return lexicon, *fit_curve(rated["strength"].to_numpy(), rated["label"].to_numpy())


def _rater(lexicon: Lexicon):
    automaton = Automaton(lexicon)
    return lambda batch: {"label": batch.column("label"), "strength": strengths(automaton, texts_of(batch))}


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is more toxic) and predicted (1 from 0.5) for each whole text.

    Null and empty texts have no hit and get the lowest score. Without labels
    the lexicon is empty and no text is toxic. Other columns are ignored; a
    repeated row is scored again.
    """
    lexicon, slope, offset = train(documents, labels)

    def start():
        automaton = Automaton(lexicon)

        def work(batch: pa.RecordBatch) -> dict:
            found = np.minimum(strengths(automaton, texts_of(batch)), 3.0)
            score = 1 / (1 + np.exp(-(slope * found + offset)))
            return {"doc_id": batch.column("doc_id"), "score": score, "predicted": (score >= 0.5).astype(np.int32)}
        return work

    scored = map_texts(documents, ["doc_id", "text"], "doc_id long, score double, predicted int", start)
    return scored.select("doc_id", (~in_training_fold("doc_id", *HELD_OUT)).alias("held_out"), "score", "predicted")
