"""URL filter, exact copies and near copies on small rows made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from attendance.llm import exact_dedup, fuse_filter, order_minhash, url_filter
from attendance.llm.word_hashes import hashed_texts, runs, word_hashes

DOCUMENTS = "doc_id long, text string, digest string"   # an extra column whose name the operators use inside


def test_fuse_filter_has_no_false_negative():
    for size in (0, 1, 2, 17, 3000):
        keys = np.random.default_rng(size).integers(-2**63, 2**63 - 1, size)
        built = fuse_filter.build(keys)
        assert fuse_filter.contains(keys, *built).all()
    others = np.random.default_rng(99).integers(-2**63, 2**63 - 1, 20_000)
    assert fuse_filter.contains(others, *built).mean() < 0.01


def test_cascade_is_exact_over_its_universe():
    keys = np.random.default_rng(3).integers(0, 2**63, (20_000, 2)).astype(np.uint64)
    for listed in (0, 1, 700, 20_000):
        levels = url_filter.build_cascade(keys[:listed], keys[listed:])
        assert url_filter.in_cascade(keys, levels).tolist() == [n < listed for n in range(len(keys))]


@pytest.mark.parametrize("keys_per_shard", [1_000_000, 2])
def test_url_verdicts(spark, keys_per_shard):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    cases = [("http://WWW.Example.org/es/1?q#f", "www.example.org", "/es/1", "example.org/es/", "block"),
             ("https://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
             ("https://casino.example.net/x", "casino.example.net", "/x", None, "block"),
             ("https://a.example.com?x=/de/", "a.example.com", "", None, "allow"),
             ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
             ("http://a.com/de/b://c", "a.com", "/de/b://c", "com/de/", "block")]
    pages = spark.createDataFrame([(n, c[0], "x") for n, c in enumerate(cases)], "page_id long, url string, host string")
    got = url_filter.url_verdicts(pages, rules, ["casino"], keys_per_shard).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [c[1:] for c in cases]
    assert url_filter.url_verdicts(pages.limit(0), rules, ["casino"]).count() == 0


def test_exact_copies_match_plain_grouping(spark):
    texts = ["A b", "a B", None, "", "É", "é", "x" * 300_000, "other", "A b"]
    rows = [(n, t, "x") for n, t in enumerate(texts)] + [(7, "other", "x")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    groups: dict[str, list[int]] = {}
    lower = str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)
    for n, t, _ in rows:
        groups.setdefault((t or "").translate(lower), []).append(n)
    want = sorted((n, max(g), len(g), n == max(g)) for g in groups.values() for n in g)
    got = exact_dedup.duplicate_groups(*exact_dedup.split_by_age(docs), digests_per_filter=2)
    assert sorted(tuple(r)[:4] for r in got.collect()) == want
    kept = exact_dedup.keep_one_of_each_text(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.duplicate_groups(*exact_dedup.split_by_age(docs.limit(0))).count() == 0


def test_word_hashes_follow_words():
    assert word_hashes("Ab, c_1!").tolist() == word_hashes("  ab C_1").tolist()
    assert len(word_hashes("")) == len(word_hashes("?! \u2028")) == 0
    texts = ["one two", "", "x" * 10, "ñ é 😀 日本"]
    assert [h.tolist() for h in hashed_texts(texts)] == [word_hashes(t).tolist() for t in texts]


def _subsequence(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
    return row[-1]


def test_banded_alignment_matches_the_full_table():
    draw = random.Random(4)
    for _ in range(300):
        a = [draw.randrange(12) for _ in range(draw.randrange(1, 40))]
        b = [x for x in a if draw.random() > 0.1] + [draw.randrange(12)] * draw.randrange(3)
        if b:
            common = _subsequence(a, b)
            exact = common / (len(a) + len(b) - common) >= 0.8
            assert order_minhash.similar(np.array(a, np.uint64), np.array(b, np.uint64)) == exact


def test_near_copies_are_classes(spark):
    draw = random.Random(1)
    rows, family = [], {}
    for base in range(12):
        original = [f"w{draw.randrange(5000)}" for _ in range(200)]
        for copy in range(draw.randrange(1, 6)):
            text = list(original)
            for _ in range(min(copy, 3)):
                text[draw.randrange(200)] = "changed"
            family[len(rows)] = base
            rows.append((len(rows), " ".join(text), "x"))
    extra = [(500, None, "x"), (501, "", "x"), (502, "two words", "x"), (503, "Two, words!", "x"), (504, "?!", "x")]
    docs = spark.createDataFrame(rows + extra, DOCUMENTS)
    got = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(docs).collect()}
    least = {base: min(d for d, b in family.items() if b == base) for base in set(family.values())}
    assert {d: got[d] for d in family} == {d: least[b] for d, b in family.items()}
    assert [got[d] for d in range(500, 505)] == [500, 500, 502, 502, 504]
    kept = order_minhash.keep_one_of_each_class(docs.unionByName(docs.where("doc_id = 502")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*least.values(), 500, 502, 504])
    assert order_minhash.near_duplicates(docs.limit(0)).count() == 0


def test_short_texts_are_one_run():
    assert len(runs(word_hashes("a b c"), 5)) == 1


def test_similar_texts_meet_in_a_bucket_of_unlike_ones(spark):
    draw = random.Random(3)
    template = [f"t{n}" for n in range(176)]
    unlike = [" ".join(template + [f"w{draw.randrange(10**6)}" for _ in range(30)]) for _ in range(12)]

    def name(text: str) -> bytes:
        return order_minhash._print(text, word_hashes(text))

    # Leaders are taken from the largest print down, so the pair comes last.
    first, second = sorted((f"{text} {n}" for text in [min(unlike, key=name)] for n in range(200)), key=name)[:2]
    texts = [*sorted(unlike, key=name)[1:], first, second]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sketched = spark.createDataFrame([(n, bytearray(name(t)), [1]) for n, t in enumerate(texts)],
                                     "doc_id long, print binary, sketches array<long>")
    found = {bytes(r.node): bytes(r.root) for r in order_minhash.classes(docs, sketched).collect()}
    assert found == {name(first): name(first), name(second): name(first)}


def _families(random_: random.Random, texts: int) -> list[str]:
    """Made-up texts of a few families: a template with words replaced, left out or put in, and some blocks moved."""
    templates = [[f"w{random_.randrange(5000)}" for _ in range(size)] for size in (8, 9, 40, 90, 90, 200)]
    out = []
    for _ in range(texts):
        words = list(random_.choice(templates))
        for _ in range(random_.randrange(4)):
            at = random_.randrange(len(words))
            words[at:at + random_.randrange(3)] = [f"w{random_.randrange(40)}"] * random_.randrange(2)
        if random_.random() < 0.1:
            cut = random_.randrange(len(words))
            words = words[cut:] + words[:cut]
        out.append(" ".join(words) or "x")
    return sorted(set(out))


def _similar_pairs(texts: list[str]) -> set[tuple[int, int]]:
    found = [runs(tokens, order_minhash.RUN) for tokens in hashed_texts(texts)]
    return {(i, j) for j in range(len(found)) for i in range(j) if order_minhash.similar(found[i], found[j])}


def test_rare_runs_lose_no_similar_pair(spark):
    texts = _families(random.Random(4), 300)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    owners = order_minhash.text_sketches(docs).select("print", "doc_id")
    names = {bytes(r.print): r.doc_id for r in owners.collect()}
    met = {tuple(sorted((names[bytes(r.a)], names[bytes(r.b)]))) for r in order_minhash.sharing_rare_runs(
        owners.selectExpr("print", "print as root"), docs, owners).collect()}
    similar = _similar_pairs(texts)
    assert len(similar) > 500 and similar <= met
    assert len(met) < len(texts) ** 2 / 6


def test_classes_hold_the_links_of_brute_force(spark):
    texts = _families(random.Random(5), 300)
    short = "one two three four five six seven eight"
    texts += [short, short + " nine"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(docs).collect()}
    links = _similar_pairs(texts)
    assert sum(got[i] == got[j] for i, j in links) >= 0.99 * len(links)
    assert got[len(texts) - 1] == len(texts) - 2
    linked = {n for pair in links for n in pair}
    assert all(got[n] == n for n in range(len(texts)) if n not in linked)
