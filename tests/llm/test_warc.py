"""Archives: round trip of payloads, revisits, and the merged index against a plain sort."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

from attendance.llm import warc

AT = "timestamp'2024-05-01 10:00:00'"
# Pages made up for the test.
PAGES = [
    (5, "http://b.example.org/x", "same", "x"), (3, "http://a.example.org/x?q=1#top", "same", "x"),
    (9, "https://a.example.org", None, "x"), (8, None, "", "x"), (7, "http://a.example.org/é \r\n", "a\r\n\r\nbé", "x"),
    (4, "http://b.example.org/x", "long " * 50_000, "x"),
]
SCHEMA = "page_id long, url string, html string, file string"


def test_round_trip_and_revisits(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    captures = warc.write_archives(pages, AT)
    got = {r.page_id: r for r in warc.read_archives(captures, payload=True).collect()}
    assert sorted(got) == [3, 4, 5, 7, 8, 9]
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        r = got[page_id]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == data
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {5: 3, 9: 8}
    # Short payloads are stored each time when only longer ones may be revisited.
    apart = warc.read_archives(warc.write_archives(pages, AT, least_bytes=5)).collect()
    assert {r.record_type for r in apart} == {"response"}


def test_archives_are_gzip_files_of_whole_records(spark):
    files = {r.file for r in warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), AT).collect()}
    text = b"".join(gzip.open(f.removeprefix("file:")).read() for f in files)
    assert text.count(b"WARC/1.1\r\n") == len(PAGES)


def test_merge_equals_sort():
    rng = random.Random(3)
    for runs in (0, 1, 2, 3, 7, 16):
        lists = [sorted((rng.randrange(50), n) for n in range(rng.randrange(40))) for _ in range(runs)]
        assert list(warc.merge_runs([iter(x) for x in lists])) == sorted(sum(lists, []))


def test_histories_are_in_one_order(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_ROWS", 60)
    pages = spark.range(700, numPartitions=5).selectExpr(
        "id AS page_id", "concat('http://h', id % 7 * (id % 2), '.example.org/p') AS url", "'x' AS html")
    captures = warc.write_archives(pages, "timestamp_seconds(page_id % 3)")
    histories = warc.capture_histories(captures)
    assert histories.rdd.getNumPartitions() > 5
    rows = [(r.url_key, r.at, r.page_id) for r in histories.collect()]
    assert rows == sorted(rows) and len(rows) == 700
    positions = [r.position for r in histories.collect()]
    assert positions == sorted(set(positions))


def test_url_keys():
    assert warc.url_key("https://User@WWW.Example.org:8080/A?b#c") == "org,example,www:8080)/A?b"
    assert warc.url_key("http://example.org") == "org,example)/"
    assert warc.url_key(None) == ""


def test_repeated_rows_and_an_empty_table(spark):
    twice = spark.createDataFrame(PAGES[:2] * 2, SCHEMA)
    got = sorted((r.page_id, r.record_type, r.refers_to) for r in warc.archived_pages(twice, AT).collect())
    assert got == [(3, "response", None)] * 2 + [(5, "revisit", 3)] * 2
    assert warc.archived_pages(twice.limit(0), AT).collect() == []
