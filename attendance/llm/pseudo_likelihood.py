"""Document scores from a masked word model: how well each word fits between its neighbours.

A small network reads the two words before and after a masked word and
predicts the masked word's class; how often a word occurs within its class
gives the rest of its probability. Summed over a whole text, the logarithms
are its pseudo-likelihood.

Words are hashed into a fixed number of slots, so every model has the same
size. Word counts cover every document. So does training, which masks each word
of each text in turn: a round takes its share of the documents, every partition
trains a copy of the network on them, and the copies are averaged by the number
of words they saw.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.llm.shared import map_texts, sum_arrays, texts_of
from attendance.llm.word_hashes import hashed_texts, mix

SLOTS = 1 << 15
OWN_CLASS = 64            # the most frequent slots are classes of their own
CLASSES = 128
SIDE = 2                  # words read on each side
EMBEDDED, HIDDEN = 16, 32
ROUNDS = 3
BATCH = 4096              # words scored at a time
STEP = 512                # masked words in a training step
RATE = 0.3
SCORED = "doc_id long, n_words long, log_likelihood double, per_word double"


@dataclass
class Vocabulary:
    """Class of each slot, and the slot's share of its class as a logarithm."""

    classes: np.ndarray
    within: np.ndarray


def slots_of(texts: list[str]) -> list[np.ndarray]:
    return [(h >> np.uint64(49)).astype(np.int32) for h in hashed_texts(texts)]


def count_words(documents: DataFrame) -> np.ndarray:
    """Occurrences of each slot in all documents."""
    def count(total, batch: pa.RecordBatch) -> np.ndarray:
        new = np.bincount(np.concatenate([*slots_of(texts_of(batch)), np.zeros(0, np.int32)]), minlength=SLOTS)
        return new if total is None else total + new

    total = sum_arrays(documents, ["text"], count)
    return np.zeros(SLOTS) if total is None else total


def vocabulary(counts: np.ndarray) -> Vocabulary:
    """Frequent slots get a class each; the others share the remaining classes."""
    classes = OWN_CLASS + (mix(np.arange(SLOTS, dtype=np.uint64)) % np.uint64(CLASSES - OWN_CLASS)).astype(np.int64)
    classes[np.argsort(-counts, kind="stable")[:OWN_CLASS]] = np.arange(OWN_CLASS)
    smoothed = counts + 0.5
    return Vocabulary(classes, np.log(smoothed / np.bincount(classes, smoothed, CLASSES)[classes]).astype(np.float32))


class Network:
    """Window network; its parameters are one flat array, so that copies can be averaged."""

    shapes = ((SLOTS + 1, EMBEDDED), (2 * SIDE * EMBEDDED, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))

    def __init__(self, flat: np.ndarray):
        parts = np.split(flat.astype(np.float32), np.cumsum([int(np.prod(s)) for s in self.shapes])[:-1])
        self.embed, self.w1, self.b1, self.w2, self.b2 = (p.reshape(s) for p, s in zip(parts, self.shapes, strict=True))

    @classmethod
    def fresh(cls, counts: np.ndarray, vocab: Vocabulary) -> np.ndarray:
        """Random weights, with class frequencies as the first guess."""
        random = np.random.default_rng(5)
        parts = [random.normal(0, 0.3, cls.shapes[0]), random.normal(0, 0.2, cls.shapes[1]), np.zeros(HIDDEN),
                 random.normal(0, 0.1, cls.shapes[3]), np.log((np.bincount(vocab.classes, counts, CLASSES) + 1) / (counts.sum() + CLASSES))]
        return np.concatenate([p.ravel() for p in parts])

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in (self.embed, self.w1, self.b1, self.w2, self.b2)])

    def hidden(self, windows: np.ndarray) -> np.ndarray:
        return np.tanh(self.embed[windows].reshape(len(windows), -1) @ self.w1 + self.b1)

    def train(self, windows: np.ndarray, targets: np.ndarray) -> None:
        """One pass of stochastic gradient descent."""
        for start in range(0, len(targets), STEP):
            w, t = windows[start:start + STEP], targets[start:start + STEP]
            inputs = self.embed[w].reshape(len(w), -1)
            h = np.tanh(inputs @ self.w1 + self.b1)
            logits = h @ self.w2 + self.b2
            logits -= logits.max(1, keepdims=True)
            p = np.exp(logits, out=logits)
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(t)), t] -= 1
            back = (p @ self.w2.T) * (1 - h * h)
            step = RATE / STEP
            inner = back @ self.w1.T
            self.w2 -= step * h.T @ p
            self.b2 -= step * p.sum(0)
            self.w1 -= step * inputs.T @ back
            self.b1 -= step * back.sum(0)
            # One number at a time: numpy adds up repeated flat places several times faster than repeated rows.
            places = w.reshape(-1, 1).astype(np.int64) * EMBEDDED + np.arange(EMBEDDED)
            np.subtract.at(self.embed.reshape(-1), places.ravel(), step * inner.ravel())


def windows_of(slots: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The neighbours of the words at ``at``; the last slot number stands for the edge of the text."""
    padded = np.concatenate([np.full(SIDE, SLOTS, np.int32), slots, np.full(SIDE, SLOTS, np.int32)])
    return padded[at[:, None] + np.array([o for o in range(2 * SIDE + 1) if o != SIDE])]


def train(documents: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """Vocabulary and network parameters learnt from all documents."""
    counts = count_words(documents)
    vocab = vocabulary(counts)
    flat = Network.fresh(counts, vocab)
    for turn in range(ROUNDS):
        share = documents.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        averaged = sum_arrays(share, ["text"], _trainer(flat, vocab))
        if averaged is not None and averaged[-1] > 0:
            flat = averaged[:-1] / averaged[-1]
    return vocab, flat.astype(np.float32)


def _trainer(flat: np.ndarray, vocab: Vocabulary):
    """Fold batches into (parameters times words seen, words seen); every word of every text is masked once."""
    start = flat.astype(np.float32)

    def fold(total, batch: pa.RecordBatch) -> np.ndarray:
        seen = 0.0 if total is None else total[-1]
        network = Network(start if not seen else total[:-1] / seen)
        windows, targets = [np.zeros((0, 2 * SIDE), np.int32)], [np.zeros(0, np.int64)]
        for slots in slots_of(texts_of(batch)):
            windows.append(windows_of(slots, np.arange(len(slots))))
            targets.append(vocab.classes[slots])
        targets = np.concatenate(targets)
        network.train(np.concatenate(windows), targets)
        seen += len(targets)
        return np.append(network.flat().astype(np.float64) * seen, seen)

    return fold


def log_likelihood(network: Network, vocab: Vocabulary, slots: np.ndarray) -> float:
    """Sum over all words of the logarithm of their probability given both sides."""
    total = 0.0
    for start in range(0, len(slots), BATCH):
        at = np.arange(start, min(start + BATCH, len(slots)))
        logits = network.hidden(windows_of(slots, at)) @ network.w2 + network.b2
        own = vocab.classes[slots[at]]
        # Logits stay small: a tanh layer with bounded weights needs no shift before the exponential.
        total += float((logits[np.arange(len(at)), own] - np.log(np.exp(logits).sum(1)) + vocab.within[slots[at]]).sum())
    return total


def masked_scores(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, log_likelihood (summed over all words) and per_word (its mean) of each whole text.

    A null or empty text, or one without words, has likelihood 0 and a null
    mean. Other columns are ignored; a repeated row is scored again.
    """
    model = documents.sparkSession.sparkContext.broadcast(train(documents))

    def start():
        vocab, flat = model.value
        network = Network(flat)

        def work(batch: pa.RecordBatch) -> dict:
            slots = slots_of(texts_of(batch))
            sums = [log_likelihood(network, vocab, s) for s in slots]
            return {"doc_id": batch.column("doc_id"), "n_words": [len(s) for s in slots], "log_likelihood": sums,
                    "per_word": [t / len(s) if len(s) else None for t, s in zip(sums, slots, strict=True)]}
        return work

    return map_texts(documents, ["doc_id", "text"], SCORED, start)

