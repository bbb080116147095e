"""Aligning the tokens of two tokenizers over the same text.

Tokens of both cover the same bytes. Offsets where tokens of both end cut them
into groups, and tokens whose bytes overlap are linked. A merge finds both: one
pointer into each tokenizer's tokens, of which the one whose token ends first
moves on. It runs in lockstep, with the pointers of all texts of a batch in one
NumPy vector; every step links one pair in each text, and texts that are done
leave the vector.

Before a single space that stands between visible characters both tokenizers
start afresh, so texts are cut there and equal pieces are aligned once. That
keeps the vectors full, however long a document is.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from attendance.llm.bpe import byte_letters
from attendance.llm.shared import map_batches, map_texts, stored

CUT = re.compile(r"(?<=\S) (?=\S)")
KEPT_PIECES = 900_000                    # pieces a worker remembers
BLOCK = 500                              # new pieces encoded as one text
HEAD_PAIRS = 1_500_000                   # most frequent pairs sent to every worker; the rest is joined
B_IDS = 1 << 20                          # a pair's code is its A id times this plus its B id
SCORED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string, rest array<long>")


def lockstep(a_ends: np.ndarray, a_stop: np.ndarray, b_ends: np.ndarray, b_stop: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links of many texts: (text, A token, B token, whether both end there), text by text and in order.

    ``a_ends`` holds the texts' token ends one after the other, counted from
    each text's start, and ``a_stop`` where each text's tokens stop.
    """
    text = np.flatnonzero(np.diff(a_stop, prepend=0) > 0)
    i, j = np.r_[0, a_stop][text], np.r_[0, b_stop][text]
    steps = []
    while len(text):
        a, b = a_ends[i], b_ends[j]
        steps.append((text, i, j, a == b))
        i, j = i + (a <= b), j + (b <= a)
        going = i < a_stop[text]
        text, i, j = text[going], i[going], j[going]
    if not steps:
        return (np.zeros(0, int),) * 4
    links = [np.concatenate(column) for column in zip(*steps)]
    order = np.argsort(links[0], kind="stable")
    return tuple(column[order] for column in links)


class PairAligner:
    """Both tokenizers, and all that is known of the pieces met so far."""

    def __init__(self, byte_file: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")   # a task has one core
        self.a = Tokenizer.from_str(byte_file)
        self.a.encode_special_tokens = True   # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=piece_model)
        letters = {ord(c): b for b, c in byte_letters().items()}
        self.a_bytes = [bytes(letters.get(ord(c), 63) for c in self.a.id_to_token(n)) for n in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(n) else p.replace("▁", " ").encode()
                        for n, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        self.spellings = _spellings(len(self.a_sizes), len(self.b_sizes))
        # Cutting at spaces needs a vocabulary where a space only begins a token, or fills it.
        self.cut = all("▁" not in p.lstrip("▁") for p in map(self.b.id_to_piece, range(self.b.get_piece_size())))
        self.job = ""
        self.forget()

    def start(self, job: str) -> None:
        """Begin a task of ``job``; what earlier tasks of the same job learnt here is kept."""
        if self.job != job:
            self.forget()
            self.job = job

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 5), np.int64)      # A tokens, B tokens, groups, links, 1 if it can't be aligned
        self.values = np.zeros((0, 3), np.int64)     # sum of counts, best links, links of pairs without a known count
        self.links: list[tuple[np.ndarray, np.ndarray]] = []   # pair codes and the pieces they link in
        self.unknown: dict[int, list[int]] = {}      # each piece's pair codes without a known count

    def pieces(self, text: str) -> list[str]:
        if not self.cut:
            return [text]
        # With single spaces and line ends only, inside the text, plain splits give the same pieces.
        level = text.replace("\n", " ")
        return text.split(" ") if " ".join(level.split()) == level else CUT.split(text)

    def learn(self, pieces: list[str], named: bool) -> tuple[np.ndarray, np.ndarray]:
        """Align pieces not met before; returns their links' pair codes and piece numbers.

        Pieces without outer white space are encoded as one text, of which each
        gets its part. ``named`` also keeps the groups as text.
        """
        outer = [not p or p[0].isspace() or p[-1].isspace() or not self.cut for p in pieces]
        pieces = [p for p, o in zip(pieces, outer) if not o] + [p for p, o in zip(pieces, outer) if o]
        even = len(pieces) - sum(outer)
        parts = [self._encode(pieces[n:min(n + BLOCK, even)]) for n in range(0, even, BLOCK)]
        parts += [self._encode([p]) for p in pieces[even:]]
        a_ids, b_ids = (np.concatenate([part[side][0] for part in parts]) for side in (0, 1))
        a_counts, b_counts = (np.concatenate([part[side][1] for part in parts]) for side in (0, 1))
        wrong = np.concatenate([part[2] for part in parts])
        a_stop, b_stop = np.cumsum(a_counts), np.cumsum(b_counts)
        text, i, j, cut = lockstep(_ends(a_ids, a_counts, self.a_sizes), a_stop, _ends(b_ids, b_counts, self.b_sizes), b_stop)
        if named:
            self.groups += _group_texts(text, i, j, cut, a_ids, b_ids, len(pieces), len(self.a_sizes), len(self.b_sizes),
                                        self.spellings)
        sizes = np.stack([a_counts, b_counts, np.bincount(text[cut], minlength=len(pieces)),
                          np.bincount(text, minlength=len(pieces)), wrong], 1)
        first = len(self.number)
        self.number.update(zip(pieces, range(first, first + len(pieces))))
        self.sizes = np.concatenate([self.sizes, sizes])
        return a_ids[i] * B_IDS + b_ids[j], text + first

    def _encode(self, pieces: list[str]) -> tuple[tuple, tuple, np.ndarray]:
        """Token ids of all pieces and their number for each piece, by both tokenizers, and which pieces don't fit.

        A piece whose tokens' bytes differ from a space and the piece gets no tokens.
        """
        text = " ".join(pieces)
        whole = f" {text}".encode()
        stops = np.cumsum([len(p.encode()) + 1 for p in pieces], dtype=np.int64)
        sides = []
        for ids, spelled, sizes in (
                (self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.a_bytes, self.a_sizes),
                (self.b.encode(text), self.b_bytes, self.b_sizes)):
            own = np.array(ids, np.int64)
            ends = np.r_[0, np.cumsum(sizes[own])]
            at = np.searchsorted(ends, stops)
            if b"".join(map(spelled.__getitem__, ids)) != whole or (ends[np.minimum(at, len(own))] != stops).any():
                if len(pieces) == 1:
                    nothing = np.zeros(0, np.int64), np.zeros(1, np.int64)
                    return nothing, nothing, np.ones(1, np.int64)
                # Halving finds the few pieces that don't fit.
                halves = [self._encode(half) for half in (pieces[:len(pieces) // 2], pieces[len(pieces) // 2:])]
                joined = [tuple(map(np.concatenate, zip(*(half[side] for half in halves)))) for side in (0, 1)]
                return *joined, np.concatenate([half[2] for half in halves])
            sides.append((own, np.diff(at, prepend=0)))
        return *sides, np.zeros(len(pieces), np.int64)


def _ends(ids: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, counted from the start of its text."""
    ends = np.cumsum(sizes[ids])
    return ends - np.repeat(np.r_[0, ends][np.cumsum(counts) - counts], counts)


def _spellings(a_size: int, b_size: int) -> list[str]:
    """Every A id before "," and "|", then every B id before ",", ";" and a line end."""
    return [f"{n}{sign}" for size, signs in ((a_size, ",|"), (b_size, ",;\n")) for sign in signs for n in range(size)]


def _group_texts(text, i, j, cut, a_ids, b_ids, pieces: int, a_size: int, b_size: int, spellings: list[str]) -> list[str]:
    """Each piece's groups as ``a1,a2|b1;a3|b2,b3``, written for all pieces at once."""
    out = [""] * pieces
    ends = np.flatnonzero(cut)
    if not len(ends):
        return out
    owner, a_end, b_end = text[ends], i[ends] + 1, j[ends] + 1   # groups lie one after the other in both lists of tokens
    a_sizes, b_sizes = np.diff(a_end, prepend=0), np.diff(b_end, prepend=0)
    last = np.r_[owner[1:] != owner[:-1], True]
    a_signs, b_signs = a_ids.copy(), b_ids + 2 * a_size
    a_signs[a_end - 1] += a_size
    b_signs[b_end - 1] += np.where(last, 2, 1) * b_size
    written = np.empty(len(a_ids) + len(b_ids), np.int64)
    written[np.arange(len(a_ids)) + np.repeat(b_end - b_sizes, a_sizes)] = a_signs
    written[np.arange(len(b_ids)) + np.repeat(a_end, b_sizes)] = b_signs
    for piece, groups in zip(owner[last].tolist(), "".join(map(spellings.__getitem__, written.tolist())).split("\n")):
        out[piece] = groups
    return out


@lru_cache(maxsize=1)
def pair_aligner(byte_file: str, piece_model: bytes) -> PairAligner:
    """The aligner of two tokenizer files, kept by each Python worker."""
    return PairAligner(byte_file, piece_model)


def _files(documents: DataFrame, byte_file: str, piece_file: str):
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        return documents.sparkSession.sparkContext.broadcast((a.read(), b.read()))


def _numbered(aligner: PairAligner, texts: list[str | None], learnt, named: bool) -> Iterator[np.ndarray | None]:
    """Each text's piece numbers, None for a text without tokens; ``learnt(codes, pieces)`` hears of new pieces."""
    cut = [aligner.pieces(t) if t else [] for t in texts]
    new = list(set().union(*cut).difference(aligner.number))
    if new:
        learnt(*aligner.learn(new, named))
    for own in cut:
        numbers = np.fromiter(map(aligner.number.__getitem__, own), np.int64, len(own))
        yield numbers if own and not aligner.sizes[numbers, 4].any() else None


def pair_counts(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(pair, b, links, best): how many links of all documents hold each pair of token ids.

    ``best`` marks the pairs that no other pair of the same B id exceeds. Each
    task counts its documents' pieces and sends one row per pair.
    """
    files, job = _files(documents, byte_file, piece_file), uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = pair_aligner(*files.value)
        aligner.start(job)
        uses = np.zeros(0, np.int64)

        def learnt(pairs: np.ndarray, pieces: np.ndarray) -> None:
            aligner.links.append((pairs, pieces))

        def counted() -> pa.RecordBatch:
            codes, owners = map(np.concatenate, zip(*aligner.links))
            aligner.links = [(codes, owners)]
            # Pieces that only earlier tasks met have no uses here.
            known = np.r_[uses, np.zeros(len(aligner.number) - len(uses), np.int64)][owners]
            pairs, place = np.unique(codes[known > 0], return_inverse=True)
            links = np.zeros(len(pairs), np.int64)
            np.add.at(links, place, known[known > 0])
            return pa.RecordBatch.from_pydict({"pair": pairs, "links": links})

        for batch in batches:
            for numbers in _numbered(aligner, batch.column(0).to_pylist(), learnt, named=False):
                if len(uses) < len(aligner.number):
                    uses = np.r_[uses, np.zeros(len(aligner.number) - len(uses), np.int64)]
                if numbers is not None:
                    np.add.at(uses, numbers, 1)
            if len(aligner.number) > KEPT_PIECES and aligner.links:
                yield counted()
                aligner.forget()
                uses = np.zeros(0, np.int64)
        if aligner.links:
            yield counted()

    partial = map_batches(documents.select("text"), count, "pair long, links long")
    counts = stored(partial.groupBy("pair").agg(F.sum("links").alias("links")).withColumn("b", F.col("pair") % B_IDS), "pairs")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return stored(counts.join(most, "b").select("pair", "b", "links", (F.col("links") == F.col("most")).alias("best")), "counts")


def token_alignments(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document the numbers of tokens, groups and links, and how common its links are in all documents.

    ``n_best`` counts the links whose pair is the commonest of its B id, ties
    included; ``count_sum`` adds up the links' counts. ``groups_sha256`` is the
    digest of the groups as text. A null or empty text has no tokens, nor has
    one whose tokens' bytes differ from a space and the text: its numbers are
    0 and its digest is ''. Other columns are ignored; repeated rows count, and
    give repeated results.

    Counts of the most frequent pairs go to every task. Links of other pairs
    are rare; they are joined with their counts afterwards.
    """
    counts = pair_counts(documents, byte_file, piece_file)
    known = counts.count()
    least = 0
    if known > HEAD_PAIRS:
        least = int(counts.approxQuantile("links", [1 - HEAD_PAIRS / known / 2], HEAD_PAIRS / known / 4)[0]) + 1
    head = counts.where(F.col("links") >= least).select("pair", "links", "best").orderBy("pair").toArrow()
    columns = [head.column(c).combine_chunks().to_numpy(zero_copy_only=False) for c in ("pair", "links", "best")]
    files = _files(documents, byte_file, piece_file)
    table, job = documents.sparkSession.sparkContext.broadcast(columns), uuid.uuid4().hex

    def make():
        aligner = pair_aligner(*files.value)
        aligner.start(job)
        pairs, links, best = table.value

        def learnt(codes: np.ndarray, owners: np.ndarray) -> None:
            place = np.minimum(np.searchsorted(pairs, codes), max(len(pairs) - 1, 0))
            found = pairs[place] == codes if len(pairs) else np.zeros(len(codes), bool)
            values = np.zeros((len(aligner.number), 3), np.int64)
            values[:len(aligner.values)] = aligner.values
            np.add.at(values[:, 0], owners[found], links[place[found]])
            np.add.at(values[:, 1], owners[found], best[place[found]])
            np.add.at(values[:, 2], owners[~found], 1)
            aligner.values = values
            for owner, code in zip(owners[~found].tolist(), codes[~found].tolist()):
                aligner.unknown.setdefault(owner, []).append(code)

        def work(batch: pa.RecordBatch) -> dict:
            if len(aligner.number) > KEPT_PIECES:
                aligner.forget()
            rows = []
            for numbers in _numbered(aligner, batch.column("text").to_pylist(), learnt, named=True):
                if numbers is None:
                    rows.append((0, 0, 0, 0, 0, 0, "", []))
                    continue
                n_a, n_b, n_groups, n_links, _ = aligner.sizes[numbers].sum(0).tolist()
                count_sum, n_best, missing = aligner.values[numbers].sum(0).tolist()
                groups = hashlib.sha256(";".join(map(aligner.groups.__getitem__, numbers.tolist())).encode()).hexdigest()
                rest = [code for n in numbers.tolist() for code in aligner.unknown.get(n, ())] if missing else []
                rows.append((n_a, n_b, n_groups, n_links, n_best, count_sum, groups, rest))
            names = [c.split()[0] for c in SCORED.split(", ")[1:]]
            return {"doc_id": batch.column("doc_id")} | dict(zip(names, zip(*rows) if rows else [[]] * len(names)))

        return work

    scored = map_texts(documents, ["doc_id", "text"], SCORED, make)
    if known <= HEAD_PAIRS:
        return scored.drop("rest")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rest").alias("pair")).join(counts.where(F.col("links") < least), "pair").groupBy("row").agg(
        F.sum("links").alias("more"), F.sum(F.col("best").cast("long")).alias("more_best"))
    joined = scored.join(rare, "row", "left")
    return joined.select(*[
        (F.col(c) + F.coalesce(more, F.lit(0))).alias(c) if (more := {"n_best": "more_best", "count_sum": "more"}.get(c)) else c
        for c in scored.columns if c not in ("row", "rest")])
