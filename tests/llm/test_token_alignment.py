"""Token alignment against whole-text encoding and plain overlap tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from attendance.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Texts made up for the test: spaces in odd places, special tokens' strings, byte fallback, repeats.
TEXTS = ["The cat  sat on\n the mat.", " leading", "trailing ", "", None, "a▁b", "<|endoftext|> and <s> </s>", "x" * 300,
         "日本語 テキスト 🙂🙂", "tabs\t and nbsp  em", "The cat sat.", "The cat sat.", "don't   stop", " ", "\n", "\x00 \x1f a",
         "a \nb  c\n\n d", "naïve façade — “quotes”", "1234567 890 12"]


def _plain(texts):
    """The expected rows, from whole texts and every pair of tokens."""
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=FILES[1])
    aligner = ta.PairAligner(open(FILES[0]).read(), open(FILES[1], "rb").read())
    links, rows = [], []
    for text in texts:
        tokens = [], []
        if text:
            tokens = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            spelled = [[names[t] for t in own] for own, names in zip(tokens, (aligner.a_bytes, aligner.b_bytes))]
            if not all(b"".join(s) == (" " + text).encode() for s in spelled):
                tokens = [], []
        spans = []
        for own, names in zip(tokens, (aligner.a_bytes, aligner.b_bytes)):
            at, out = 0, []
            for t in own:
                out.append((at, at + len(names[t]), t))
                at += len(names[t])
            spans.append(out)
        links.append([(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]])
        cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups = ["|".join(",".join(str(t) for s, e, t in own if lo <= s and e <= hi) for own in spans)
                  for lo, hi in zip([0, *cuts], cuts)]
        rows.append([len(tokens[0]), len(tokens[1]), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest() if cuts else ""])
    counts = Counter(link for own in links for link in own)
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(most.get(y, 0), n)
    return [(n, *row[:3], len(own), sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own), row[3])
            for n, (row, own) in enumerate(zip(rows, links))]


def _documents(spark, texts):
    return spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, pair string")


@pytest.mark.parametrize("head", [ta.HEAD_PAIRS, 20])
def test_equals_whole_text_encoding(spark, monkeypatch, head):
    monkeypatch.setattr(ta, "HEAD_PAIRS", head)
    got = sorted(map(tuple, ta.token_alignments(_documents(spark, TEXTS), *FILES).collect()))
    assert got == _plain(TEXTS)


def test_real_documents(spark, sf_small):
    texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    texts = [t for t in texts if t is None or len(t) < 3000]
    got = sorted(map(tuple, ta.token_alignments(_documents(spark, texts), *FILES).collect()))
    assert got == _plain(texts)


def test_an_empty_table_gives_no_rows(spark):
    assert ta.token_alignments(_documents(spark, ["x"]).limit(0), *FILES).collect() == []


def test_tasks_of_one_job_share_what_they_learnt(spark):
    aligner = ta.PairAligner(open(FILES[0]).read(), open(FILES[1], "rb").read())
    aligner.start("counts")
    aligner.learn(["mat", "cat"], named=False)
    aligner.start("counts")
    assert set(aligner.number) == {"mat", "cat"}
    aligner.start("scores")
    assert not aligner.number and not len(aligner.sizes)
    texts = TEXTS * 3
    got = sorted(map(tuple, ta.token_alignments(_documents(spark, texts).repartition(12), *FILES).collect()))
    assert got == _plain(texts)
