"""Parsing CSV extract files held as text lines, one row per line.

Each file's first line is its header. Data lines are cut at double quotes and
then split at the commas outside them, all in the JVM, so a file of any size is
parsed in parallel by line and a field may have any length; a line that does not
parse is quarantined with its reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.schemas import RAW_SCHEMA, SOURCE_COLUMNS

WHITE_SPACE = " \t\r\n\f\v"
INT_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def without_cr(line: F.Column) -> F.Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def header_names(lines: DataFrame) -> DataFrame:
    """(file_name, names): each file's header split on commas, names trimmed."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(F.split(without_cr(F.col("line")), ","), lambda name: _trim(name)).alias("names"))
    return header.dropDuplicates(["file_name"])


def header_problems(lines: DataFrame, expected: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """One row per file and problem: a source column 'missing', or an 'unexpected' name."""
    heads = header_names(lines)
    want = F.array(*[F.lit(c) for c in expected])
    missing = heads.select("file_name", F.lit("missing").alias("problem"),
                           F.explode(F.array_except(want, F.col("names"))).alias("column_name"))
    extra = heads.select("file_name", F.lit("unexpected").alias("problem"),
                         F.explode(F.array_except(F.col("names"), want)).alias("column_name"))
    return missing.unionByName(extra)


def _accepted(names: F.Column, expected: list[str]) -> F.Column:
    want = F.array_sort(F.array(*[F.lit(c) for c in expected]))
    return F.array_sort(names) == want


def _trim(text: F.Column) -> F.Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_fields(text: F.Column) -> F.Column:
    """The fields of a CSV line: split at commas outside double quotes.

    Pieces between quotes alternate between outside and inside; commas outside
    become line breaks, which a line cannot contain, and mark the fields.
    """
    pieces = F.transform(F.split(text, '"'), lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", "\n")).otherwise(p))
    return F.split(F.array_join(pieces, '"'), "\n")


def well_quoted(text: F.Column, fields: F.Column) -> F.Column:
    """Whether quotes pair up and enclose whole fields ("" inside stands for one quote)."""
    def enclosed(field: F.Column) -> F.Column:
        t = _trim(field)
        inner = F.replace(F.substring(t, F.lit(2), F.length(t) - F.lit(2)), F.lit('""'), F.lit(""))
        return ~t.contains('"') | (t.startswith('"') & t.endswith('"') & (F.length(t) >= 2) & ~inner.contains('"'))

    return (F.size(F.split(text, '"')) % 2 == 1) & F.forall(fields, enclosed)


def _unquote(field: F.Column) -> F.Column:
    t = _trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.replace(F.substring(t, F.lit(2), F.length(t) - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(quoted, _trim(inner)).otherwise(t)


def _field(fields: F.Column, names: F.Column, name: str) -> F.Column:
    """The field under header ``name``; NULL when the header or the line lacks it."""
    pos = F.array_position(names, name).cast("int")
    return F.when(pos > 0, F.try_element_at(fields, pos))


def _typed(text: F.Column, data_type) -> tuple[F.Column, F.Column]:
    """(value, ok) for one field: blank is NULL and fine; otherwise it must parse."""
    blank = text.isNull() | (text == "")
    name = data_type.simpleString()
    if name in ("bigint", "int"):
        good = text.rlike(INT_PATTERN)
        value = F.when(good, text.try_cast(name))
    elif name == "double":
        good = text.rlike(NUMBER_PATTERN)
        value = F.when(good, text.try_cast("double"))
    elif name == "timestamp":
        good = text.rlike(INSTANT_PATTERN)
        value = F.when(good, F.try_to_timestamp(text, F.lit(INSTANT_FORMAT)))
    else:
        return F.when(~blank, text), F.lit(True)
    ok = blank | value.isNotNull()
    return F.when(~blank, value), ok


def parse_extract_lines(lines: DataFrame, expected: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """Every data line of every extract file with its outcome, reason and parsed values.

    ``outcome`` is 'parsed' or 'quarantined'; store the result once (for
    example partitioned by outcome) and split it with ``parsed_rows`` and
    ``quarantined_rows``. Filtering the unstored result would make Spark
    push the verdict into the scan and evaluate the parse expressions twice.

    A file is accepted when its header holds exactly the source columns in any
    order; every line of another file is quarantined. A data line is read by
    its own file's header order. Headers are one row per file.
    """
    heads = header_names(lines).withColumn("accepted", _accepted(F.col("names"), expected))
    body = lines.where(F.col("line_no") > 1).join(heads, "file_name", "left")
    text = without_cr(F.col("line"))
    fields = split_fields(text)
    parsed = body.select("file_name", "line_no", "accepted", "names", text.alias("_text"),
                         fields.alias("_fields"), well_quoted(text, fields).alias("_whole"))
    n = len(expected)
    # Field text by name, once per line; then typed values; then the verdict.
    texts = parsed.select(
        "file_name", "line_no", "accepted", "_text", "_whole", F.size("_fields").alias("_nf"),
        *[_unquote(_field(F.col("_fields"), F.col("names"), f.name)).alias(f"t_{f.name}")
          for f in RAW_SCHEMA.fields])
    typed = {f.name: _typed(F.col(f"t_{f.name}"), f.dataType) for f in RAW_SCHEMA.fields}
    values = texts.select("*", *[typed[c][0].cast(RAW_SCHEMA[c].dataType).alias(f"v_{c}") for c in SOURCE_COLUMNS])
    all_ok = F.lit(True)
    for c in SOURCE_COLUMNS:
        blank = F.col(f"t_{c}").isNull() | (F.col(f"t_{c}") == "")
        all_ok = all_ok & (blank | F.col(f"v_{c}").isNotNull())
    reason = (F.when(F.col("accepted").isNull(), "no_header")
              .when(~F.col("accepted"), "rejected_header")
              .when(F.col("_text") == "", "empty_line")
              .when(~F.col("_whole"), "unbalanced_quotes")
              .when(F.col("_nf") != n, "field_count")
              .when(~all_ok, "unparsable_value"))
    return values.select(
        "file_name", "line_no", F.col("_text").alias("line"), reason.alias("reason"),
        *[F.col(f"v_{c}").alias(c) for c in SOURCE_COLUMNS],
        F.when(reason.isNull(), "parsed").otherwise("quarantined").alias("outcome"))


def parsed_rows(staged: DataFrame) -> DataFrame:
    """The raw appointment rows of the lines that parsed."""
    return staged.where(F.col("outcome") == "parsed").select(*SOURCE_COLUMNS)


def quarantined_rows(staged: DataFrame) -> DataFrame:
    """File, line number, reason and text of the lines that did not parse."""
    return staged.where(F.col("outcome") == "quarantined").select("file_name", "line_no", "reason", "line")


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Per file and reason: quarantined lines and the first and last line numbers affected."""
    return quarantined.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no")).orderBy("file_name", "reason")
