"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of n-grams per language are added up by Spark into one matrix of fixed
size, its logarithms are broadcast, and whole texts are scored in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from attendance.llm.shared import bounded_sample, in_training_fold, map_texts, stored, sum_arrays, texts_of

SLOTS = 1 << 15
LONGEST = 3
PIECE = 1 << 20             # characters hashed at a time, which bounds memory for any text
SAMPLE_PER_LANGUAGE = 20_000
HELD_OUT = (4, 2)
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")   # numerals such as ½ or Ⅷ are none
_PRIMES = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def gram_slots(text: str):
    """Arrays of hash slots of all 1- to 3-grams of the lower-cased text, piece by piece."""
    for start in range(0, len(text), PIECE):
        # Pieces overlap by two characters; grams wholly in the overlap belong to the next piece.
        part = text[start:start + PIECE + LONGEST - 1].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        own = min(PIECE, len(codes))
        with np.errstate(over="ignore"):
            rolled = np.zeros(len(codes), np.uint32)
            for n in range(min(LONGEST, len(codes))):
                rolled = rolled[:len(codes) - n] * _PRIMES[2] + codes[n:] * _PRIMES[0] + np.uint32(n + 1)
                yield ((rolled ^ (rolled >> np.uint32(15))) * _PRIMES[1] >> np.uint32(17)).astype(np.int64)[:own]


@dataclass
class Model:
    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray       # slots x languages, log probabilities

    def predict(self, text: str) -> tuple[str, float]:
        """(language, its posterior probability); ``und`` and 0 without a letter or a trained language."""
        if not self.languages or LETTER.search(text) is None:
            return UNKNOWN, 0.0
        total = self.prior.copy()
        for slots in gram_slots(text):
            if len(slots) > SLOTS // 4:  # cheaper to count each slot once
                total += np.bincount(slots, minlength=SLOTS) @ self.weights
            else:
                total += self.weights[slots].sum(0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from at most about ``per_language`` documents of each language outside the held-out fold."""
    usable = documents.select("doc_id", "text", "lang").where(
        "lang is not null and text is not null and doc_id is not null").where(in_training_fold("doc_id", *HELD_OUT))
    sample = stored(bounded_sample(usable, "lang", "doc_id", per_language).select("lang", "text", "weight"), "language_sample")
    names = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    if not names:
        return Model([], np.zeros(0), np.zeros((SLOTS, 0)))
    place = {name: n for n, name in enumerate(names)}

    def count(total, batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((len(names), SLOTS + 1)) if total is None else total
        for lang, text, weight in zip(batch.column("lang").to_pylist(), texts_of(batch), batch.column("weight").to_pylist(),
                                      strict=True):
            row = total[place[lang]]
            row[SLOTS] += weight   # the prior follows the whole fold, however few texts of a language are sampled
            for slots in gram_slots(text):
                row[:SLOTS] += np.bincount(slots, minlength=SLOTS)
        return total

    counts = sum_arrays(sample, ["lang", "text", "weight"], count).reshape(len(names), SLOTS + 1)
    grams = counts[:, :SLOTS] + 0.5
    return Model(names, np.log(counts[:, SLOTS] / counts[:, SLOTS].sum()),
                 np.ascontiguousarray(np.log(grams / grams.sum(1, keepdims=True)).T))


def languages(documents: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score (posterior probability) for each whole text.

    A null or empty text, or one without a letter, is ``und`` with score 0.
    A null ``lang`` is not learnt from. Other columns are ignored; a repeated
    row is predicted again.
    """
    model = documents.sparkSession.sparkContext.broadcast(train(documents))

    def work(batch: pa.RecordBatch) -> dict:
        found = [model.value.predict(t) for t in texts_of(batch)]
        return {"doc_id": batch.column("doc_id"), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    found = map_texts(documents, ["doc_id", "text"], "doc_id long, lang_pred string, score double", lambda: work)
    return found.select("doc_id", (~in_training_fold("doc_id", *HELD_OUT)).alias("held_out"), "lang_pred", "score")
