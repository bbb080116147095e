"""Web archives: WARC files of captured pages, and one index over all of them in order of url and time.

Every task writes one archive, each record a gzip member of its own, so that a
record can be read from its offset. Captures of a payload that an earlier
record holds are written as revisits, without the payload.

The index is built by an external merge. Tasks sort their own captures into
runs; then each task takes one range of the order and merges that range of all
runs with a loser tree, reading the runs as streams. Ranges are cut between
captures and not between urls, so an often captured url spreads over tasks.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from attendance.llm.shared import SLICE, in_slices, map_batches, sized, stored
from attendance.session import work_dir

MOST_RUNS = 256          # runs merged at once; each holds several archives beyond that
CUT_SAMPLE = 20_000      # captures sampled to cut the order into ranges
RANGE_ROWS = 500_000     # captures a range holds, about
CAPTURE = "url_key string, at long, place long, page_id long, file string, offset long, length long"
ORDER = ["url_key", "at", "place"]
RECORD = ("page_id long, url string, captured_at timestamp, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PRINTABLE = "".join(map(chr, range(33, 127)))


def url_key(url: str | None) -> str:
    """Sorting key of a url: host names from the last to the first, then port, path and query; '' for no url."""
    rest = (url or "").partition("://")[2] or url or ""
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, _, port = rest[:end].rpartition("@")[2].lower().partition(":")
    path = rest[end:].partition("#")[0]
    return f"{','.join(reversed(host.split('.')))}{':' + port if port else ''}){path or '/'}" if rest else ""


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, at: int, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which holds the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    moment = dt.datetime.fromtimestamp(0, dt.UTC) + dt.timedelta(microseconds=at)
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Date": moment.strftime("%Y-%m-%dT%H:%M:%S.%fZ")}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe=PRINTABLE)
    if refers_to is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http;msgtype=response",
             "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of RECORD and the payload (None in a revisit); a payload that differs from its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    named = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if whole and (len(payload) != size or digest(payload) != named):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = fields.get(name, "<urn:page:None>")[10:-1]
        return None if number == "None" else int(number)

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "captured_at": dt.datetime.fromisoformat(fields["WARC-Date"]), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_bytes": size, "payload_digest": named,
            "payload": payload if whole else None}


def write_archives(pages: DataFrame, captured_at: str, least_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) to an archive; returns where each capture lies.

    ``captured_at`` is the SQL expression of a page's time of capture.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest page_id is the response and the others revisit it. A
    null html is an empty payload, a null ``captured_at`` the start of 1970.
    Rows that share that page_id are all responses, and so is a row without
    one. Other columns are ignored; an empty table gives no captures.
    """
    spark = pages.sparkSession
    folder = f"{work_dir(spark)}/llm/{uuid.uuid4().hex}/archives"
    at = F.coalesce(F.unix_micros(F.expr(captured_at)), F.lit(0))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), at.alias("at"))
    rows = rows.withColumn("print", F.unhex(F.sha1(F.col("html").cast("binary"))))
    # Only payloads that occur more than once are listed, and no page text is shuffled while the list is small.
    repeated = stored(rows.where(F.octet_length("html") >= least_bytes).groupBy("print").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"), "repeated")
    marked = rows.join(sized(repeated), "print", "left")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    schema = to_arrow_schema(StructType.fromDDL(CAPTURE))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, file, offset = None, f"{uuid.uuid4().hex}.warc.gz", 0   # a repeated task writes a file of its own
        for batch in in_slices(batches):
            found = []
            for page_id, url, html, moment, first in zip(*(column.to_pylist() for column in batch.columns)):
                out = out or files.open_output_stream(f"{root}/{file}", compression=None)
                member = gzip.compress(record(page_id, url, moment, html.encode(), first), 6, mtime=0)
                out.write(member)
                found.append((url_key(url), moment, -1 if page_id is None else page_id, page_id, file, offset, len(member)))
                offset += len(member)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
        if out is not None:
            out.close()

    captures = map_batches(marked.select("page_id", "url", "html", "at", refers_to.alias("refers_to")), write, CAPTURE)
    return stored(captures, "captures").withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Every inner node keeps the loser of the match below it. When the winner
    moves on, only the matches on its own path are played again.
    """
    size = len(runs)
    heads = [next(run, None) for run in runs]

    def beats(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or (heads[a], a) < (heads[b], b))

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while size and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + size) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _from(key: tuple) -> ds.Expression:
    """Captures at or after ``key`` in the order of url, time and page."""
    url, at, place = (ds.field(c) for c in ORDER)
    return (url > key[0]) | ((url == key[0]) & ((at > key[1]) | ((at == key[1]) & (place >= key[2]))))


def capture_histories(captures: DataFrame) -> DataFrame:
    """All captures in one order: by url key, then time, then page_id, with their ``position`` in it.

    Partition after partition holds the next range of the order.
    """
    spark = captures.sparkSession
    total = captures.count()
    runs = stored(captures.coalesce(MOST_RUNS).sortWithinPartitions(*ORDER), "runs")
    files = sorted(runs.inputFiles())
    # The cuts come from a sample of bounded size; they set how even the ranges are, not what is in them.
    draw = F.pmod(F.xxhash64("place", "url_key"), F.lit(1_000_000)) < int(min(1.0, CUT_SAMPLE / max(total, 1)) * 1_000_000)
    sample = sorted(tuple(r) for r in runs.where(draw).select(*ORDER).limit(4 * CUT_SAMPLE).collect())
    ranges = max(1, min(total // RANGE_ROWS + 1, len(sample)))
    cuts = [sample[len(sample) * n // ranges] for n in range(1, ranges)]
    schema = to_arrow_schema(StructType.fromDDL(f"position long, {CAPTURE}"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            wanted = _from(cuts[number - 1]) if number else ds.scalar(True)
            if number < len(cuts):
                wanted = wanted & ~_from(cuts[number])
            merged, rows = merge_runs([_stream(file, wanted) for file in files]), []
            for place, row in enumerate(merged):
                rows.append((number << 40 | place, *row))
                if len(rows) == 8 * SLICE:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return map_batches(spark.range(0, ranges, 1, ranges), merge, f"position long, {CAPTURE}")


def _stream(file: str, wanted: ds.Expression) -> Iterator[tuple]:
    """The wanted rows of one sorted run, a few at a time."""
    files, path = pafs.FileSystem.from_uri(file)
    scan = ds.dataset(path, filesystem=files, format="parquet").scanner(
        filter=wanted, batch_size=SLICE, batch_readahead=1, fragment_readahead=1, use_threads=False)
    for batch in scan.to_batches():
        yield from zip(*(column.to_pylist() for column in batch.columns))


def read_archives(captures: DataFrame, payload: bool = False) -> DataFrame:
    """The record of each capture, read back from its archive: type, payload size and digest, and what it refers to.

    Captures are dealt by archive and read in its order, so each archive is
    read once from front to back. ``payload`` adds the payload itself, null
    in a revisit.
    """
    schema = RECORD + (", payload binary" if payload else "")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in in_slices(batches):
            found = []
            for file, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if file != name:
                    files, path = pafs.FileSystem.from_uri(file)
                    name, source = file, files.open_input_file(path)
                found.append(parse_record(gzip.decompress(source.read_at(length, offset))))
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=arrow_schema)

    # A fixed number of tasks: the rows are short, but much is read for each.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lined_up = captures.select("file", "offset", "length").repartition(tasks, "file").sortWithinPartitions("file", "offset")
    return map_batches(lined_up, read, schema)


def archived_pages(pages: DataFrame, captured_at: str) -> DataFrame:
    """Write the pages to archives, index these, and read every indexed capture back."""
    return read_archives(capture_histories(write_archives(pages, captured_at)))
