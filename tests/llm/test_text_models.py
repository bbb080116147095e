"""Trained and encoding operators: held-out accuracy, exact round trips and odd rows, all made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from attendance.llm import bpe, decontaminate, language_id, preferences, pseudo_likelihood, quality, toxicity
from attendance.llm.queries import tokenizer_file
from attendance.llm.shared import kept, map_batches, read_documents

ODD_TEXTS = [None, "", " ", "?!", "x" * 200_000]
ODD = "doc_id long, text string, lang string, label int, score string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(n, t, None, 1, "x") for n, t in enumerate(ODD_TEXTS)], ODD)


@pytest.mark.parametrize("job,label,least", [(quality.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.93)])
def test_held_out_accuracy(spark, sf_mid, odd, job, label, least):
    labels = read_documents(spark, sf_mid, "labels")
    scored = job(read_documents(spark, sf_mid), labels)
    assert scored.where("score < 0 OR score > 1").count() == 0
    right = scored.where("held_out").join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col(label)).cast("int")))
    assert right.first()[0] >= least - 0.03
    assert job(odd, labels.limit(0)).count() == len(ODD_TEXTS)


def test_languages(spark, sf_mid, odd):
    docs = read_documents(spark, sf_mid)
    found = language_id.languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    with_lang = odd.unionByName(docs.select("doc_id", "text", "lang", F.lit(1).alias("label"), F.lit("x").alias("score")))
    got = {r.doc_id: r.lang_pred for r in language_id.languages(with_lang.where("lang is null")).collect()}
    assert got[0] == got[1] == got[2] == got[3] == "und"


def test_automaton_finds_terms_within_the_allowed_edits():
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            row, last = [i + 1], row
            for j, y in enumerate(b):
                row.append(min(last[j + 1] + 1, row[j] + 1, last[j] + (x != y)))
        return row[-1]

    terms = ["abcab", "bca", "cabcabcab"]
    automaton = toxicity.Automaton(toxicity.Lexicon(terms, ["bbb"]))
    draw = random.Random(2)
    for _ in range(3000):
        word = "".join(draw.choice("abc") for _ in range(draw.randrange(11)))
        edits = [distance(word, t) for t in terms]
        near = edits[0] <= 1 or edits[1] == 0 or edits[2] <= 2 or word.startswith("bbb") and len(word) > 3
        assert (automaton.match(word) > 0) == near, word


def test_quoted_terms_weigh_less():
    hits = {"nasty": 1.0}
    assert toxicity.strength("you nasty one", hits) == 1.0
    assert toxicity.strength('she was called "nasty" by him', hits) < 0.5
    assert toxicity.strength("nasty " + "word " * 200 + "nasty", hits) == 1.0


def test_encoding_equals_the_tokenizers_library(spark, sf_mid):
    with open(tokenizer_file(), encoding="utf-8") as f:
        spec = f.read()
    theirs, ours = Tokenizer.from_str(spec), bpe.TextEncoder(spec)
    texts = ["", "A<|endoftext|>b <|startoftext|>", "don't I'LL '", "ΑΣ İ ǅ", "½ x² १२ _a_", "e\u0301te\u0301", "日本 😀",
             "a\x00b\x1cc\x85d", "ab" * 3000, "it's'sx ''ll"]
    texts += [r.text or "" for r in read_documents(spark, sf_mid).limit(200).collect()]
    for text, (ids, decoded) in zip(texts, ours.encode_all(texts), strict=True):
        want = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == theirs.decode(want, skip_special_tokens=False) == ours.decode(want)


def test_encoded_ids(spark, odd):
    got = {r.doc_id: r.token_ids for r in bpe.encoded_ids(odd, tokenizer_file()).collect()}
    assert [len(got[n]) for n in range(3)] == [0, 0, 0] and len(got[4]) > 0
    assert bpe.encoded_digests(odd, tokenizer_file()).count() == len(ODD_TEXTS)


def test_workers_free_the_encoder_before_other_work(spark):
    docs = spark.range(64).selectExpr("id as doc_id", "concat('text ', id) as text").repartition(8)
    bpe.encoded_digests(docs, tokenizer_file()).collect()

    def held(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"held": [kept.cache_info().currsize]})

    def most(keeps: bool) -> int:
        return map_batches(docs, held, "held long", keeps=keeps).agg(F.max("held")).first()[0]

    assert most(keeps=True) == 1
    assert most(keeps=False) == 0


def test_a_full_encoder_keeps_the_words_met_again(monkeypatch):
    with open(tokenizer_file(), encoding="utf-8") as f:
        spec = f.read()
    texts = [f"the same words and number{n} other{n * 7}" for n in range(60)]
    wanted = list(bpe.TextEncoder(spec).encode_all(texts))
    monkeypatch.setattr(bpe, "KEPT_WORDS", 20)
    encoder, sizes = bpe.TextEncoder(spec), []
    for text, pair in zip(texts, wanted, strict=True):
        before = set(encoder.ids)
        assert list(encoder.encode_all([text])) == [pair]
        assert "same" in before or text == texts[0]
        sizes.append(len(encoder.ids))
    assert max(sizes) < 40


def test_words_that_keep_coming_back_are_encoded_once(monkeypatch):
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = bpe.TextEncoder(f.read())
    monkeypatch.setattr(bpe, "KEPT_WORDS", 30)
    encode, encoded = encoder.trie.encode, []
    monkeypatch.setattr(encoder.trie, "encode", lambda word: encoded.append(word) or encode(word))
    names = ["".join(random.Random(n).choices("abcdefgh", k=9)) for n in range(240)]
    for n in range(60):
        list(encoder.encode_all([" ".join(["coming" if n % 2 else "going", *names[n * 4:n * 4 + 4]])]))
    assert encoded.count("coming") == encoded.count("going") == 1


def test_random_mixtures_of_words_and_signs_match_the_library():
    with open(tokenizer_file(), encoding="utf-8") as f:
        spec = f.read()
    theirs, ours, draw = Tokenizer.from_str(spec), bpe.TextEncoder(spec), random.Random(4)
    parts = ["the", "End", "it's", "'", "''", "'ll", ".", ",", "...", "_", "7", "42", " ", " ", "\n", "\u00a0", "é", "ß", "½",
             "\u0301", "—", "日本", "<|endoftext|>", "</w>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000)]
    for text, (ids, decoded) in zip(texts, ours.encode_all(texts), strict=True):
        want = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert decoded == theirs.decode(want, skip_special_tokens=False)


def test_letters_missing_from_the_vocabulary_are_reported():
    trie = bpe.TrieEncoder({"a": 0, "a</w>": 1, ">": 2}, [], "</w>")
    assert trie.encode("aa") == bytes([0, 0, 0, 0, 1, 0, 0, 0])
    for word in ("ab", "ba", "a>"):
        with pytest.raises(ValueError):
            trie.encode(word)


def test_leaks_match_a_plain_search(spark, sf_mid, odd):
    docs, items = read_documents(spark, sf_mid), read_documents(spark, sf_mid, "benchmark")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated_passages(docs, items).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    want = {(d, i.item_id) for i in items.collect() for d, t in texts.items() if i.text in t}
    assert found == want and want
    assert decontaminate.contaminated_passages(odd, items).count() == 0
    assert decontaminate.contaminated_passages(docs, items.limit(0)).count() == 0
    clean = decontaminate.without_benchmark_items(docs, items)
    assert {r.doc_id for r in clean.collect()} == set(texts) - {d for d, _ in want}


def test_masked_model_prefers_the_usual_order(spark, odd):
    draw = random.Random(6)
    phrases = ["red fox runs home", "old man reads books", "cold rain falls now"]
    rows = [(n, " ".join(draw.choice(phrases) for _ in range(60))) for n in range(400)]
    shuffled = " ".join(draw.sample(rows[0][1].split(), 240))
    docs = spark.createDataFrame([*rows, (1000, shuffled)], "doc_id long, text string")
    got = {r.doc_id: r.per_word for r in pseudo_likelihood.masked_scores(docs).collect()}
    assert got[1000] < min(got[n] for n in range(400)) - 0.3
    scores = {r.doc_id: r for r in pseudo_likelihood.masked_scores(odd).collect()}
    assert scores[0].n_words == 0 and scores[0].log_likelihood == 0 and scores[0].per_word is None


def test_masked_model_learns_from_every_word():
    texts = ["red fox runs home", None, "one", " ".join(f"w{n}" for n in range(100))]
    counts = np.ones(pseudo_likelihood.SLOTS)
    vocab = pseudo_likelihood.vocabulary(counts)
    fold = pseudo_likelihood._trainer(pseudo_likelihood.Network.fresh(counts, vocab), vocab)
    batch = pa.RecordBatch.from_pydict({"text": texts})
    assert fold(None, batch)[-1] == 105
    assert fold(fold(None, batch), batch)[-1] == 210


def test_preferences_share_their_prefix_once(spark):
    rows = [(1, s, 0, "user", "hi", 9) for s in ("chosen", "rejected")] + [
        (1, "chosen", 1, "assistant", "good", 9), (1, "rejected", 1, "assistant", "bad", 9),
        (1, "rejected", 1, "assistant", "bad", 9), (2, "chosen", 0, None, None, 9), (3, "neither", 0, "user", "x", 9)]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string, shared int")
    got = {r.pair_id: r for r in preferences.preference_examples(turns).collect()}
    assert set(got) == {1, 2}
    assert got[1].prompt == "<|user|>\nhi<|end|>\n" and got[1].shared_turns == 1
    assert [(s.text, s.learn) for s in got[1].chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [s.text for s in got[1].rejected] == ["<|assistant|>\n", "bad<|end|>\n"]
    assert got[2].prompt == "" and got[2].rejected == []
    assert preferences.preference_examples(turns.limit(0)).count() == 0


def test_quality_scores_do_not_depend_on_the_sample_size(spark):
    # Made-up texts that do not tell good from bad: nine in ten are good, whatever the sample holds.
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some plain words in a line").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 > 0).cast("int").alias("quality"))
    stats = np.array([quality.statistics("some plain words in a line")])
    for per_label in (10_000, 200):
        assert abs(quality.train(docs, labels, per_label).score(stats)[0] - 0.9) < 0.03
