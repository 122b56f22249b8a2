"""Uploaded CSV sheets, stored as raw text lines, parsed into records and fields.

A sheet arrives as ``(file_path, line_no, line)`` rows. A quoted value may
contain a newline, so one record can span several physical lines. Whether a
line begins inside a quoted value depends on all lines before it. Each line
is therefore read both ways and becomes a step from one state to the other;
steps of neighbouring lines combine into one, so ranges of lines are worked
out side by side and a very large sheet is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalens.operators.ordering import running_totals, width_bucket
from qalens.session import materialize

LINES_PER_RANGE = 1 << 16

# Unquoted field texts read as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# A value in quotes, doubled inside; a quote counts only where a field begins,
# and text after the closing quote belongs to the value. Possessive loops keep
# the stack flat for long fields.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?s),({QUOTED}(?:"[^,]*+|\z)|[^,]*+)'
CLOSED_FIELD = rf'(?:{QUOTED}"[^,]*+|(?!")[^,]*+)'
CLOSED_LINE = rf'(?s)^(?:{CLOSED_FIELD},)*+{CLOSED_FIELD}\z'


def _before(keys: list[str], order: str) -> tuple[Column, Column, Column]:
    """The flips up to a row, whether quotes are open before it, and whether that is certain.

    Rows are steps: ``fixed`` is the state after one that does not depend on the
    state before, else null, and ``flips`` is 1 for one that changes the state. Rows
    count from the first of ``keys``, before which no quotes are open; the
    state is certain if it would be the same otherwise.
    """
    rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    # The flips up to a fixed row are taken back, so that those after it remain.
    last = F.last(F.when(F.col("fixed").isNotNull(), F.col("fixed") + F.col("flips_upto")), ignorenulls=True).over(rows)
    flips = F.coalesce(F.sum("flips").over(rows), F.lit(0))
    return F.sum("flips").over(upto), (F.coalesce(last, F.lit(0)) + flips) % 2, last.isNotNull()


def _after(before: Column) -> Column:
    return F.coalesce(F.col("fixed"), (before + F.col("flips")) % 2)


def open_quotes(lines: DataFrame) -> DataFrame:
    """``lines`` with ``open``: 1 where the line begins inside a quoted value, else 0."""
    outside, inside = (F.when(text.rlike(CLOSED_LINE), 0).otherwise(1)
                       for text in (F.col("line"), F.concat(F.lit('"'), "line")))
    keys = ["file_path", "_range"]
    steps = lines.select("file_path", "line_no", "line", width_bucket("line_no", LINES_PER_RANGE).alias("_range"),
                         F.when(outside == inside, outside).alias("fixed"), (outside > inside).cast("int").alias("flips"))
    upto, before, certain = _before(keys, "line_no")
    placed = steps.withColumn("flips_upto", upto).withColumns({"before": before, "certain": certain})
    ranges = placed.groupBy(*keys).agg(
        F.when(F.count("fixed") > 0, F.max_by(_after(F.col("before")), "line_no")).alias("fixed"),
        (F.sum("flips") % 2).alias("flips"))
    upto, before, _ = _before(["file_path"], "_range")
    entered = ranges.withColumn("flips_upto", upto).select(*keys, before.alias("entered"))
    state = F.when(F.col("certain"), F.col("before")).otherwise((F.col("before") + F.col("entered")) % 2)
    return placed.join(entered, keys).select("file_path", "line_no", "line", state.alias("open"))


def assemble_records(lines: DataFrame) -> DataFrame:
    """Join physical lines into CSV records.

    Returns ``(file_path, record_index, text)`` where record 0 is the header
    and the text keeps any newline inside a quoted value.
    """
    numbered = running_totals(open_quotes(lines), ["line_no"], {"_records_upto": 1 - F.col("open")},
                              group_cols=["file_path"], bucket=[width_bucket("line_no", LINES_PER_RANGE)])
    grouped = numbered.groupBy("file_path", (F.col("_records_upto") - 1).alias("record_index")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
    return grouped.select(
        "file_path", "record_index",
        F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text"))


def split_fields(text: Column) -> Column:
    """Raw field texts of one record, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def _unquote(raw: Column) -> Column:
    parts = rf'(?s)^({QUOTED})(?:"(.*))?\z'
    inner = F.substring(F.regexp_extract(raw, parts, 1), 2, 1 << 30)
    return F.concat(F.replace(inner, F.lit('""'), F.lit('"')), F.regexp_extract(raw, parts, 2))


def field_name(raw: Column) -> Column:
    """A raw header field as a column name: quotes removed, nothing else."""
    return F.when(raw.startswith('"'), _unquote(raw)).otherwise(raw)


def field_value(raw: Column) -> Column:
    """A raw field as its value: quotes removed and un-doubled, missing tokens null."""
    return (F.when(raw.startswith('"'), _unquote(raw))
            .when(raw.isin(*MISSING_TOKENS), F.lit(None).cast("string"))
            .otherwise(raw))


def parse_sheets(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse every sheet with its own header.

    Returns ``(records, errors)``. ``records`` holds ``file_path, record_no
    (1-based), names ARRAY<STRING>, values ARRAY<STRING>``; ``errors`` holds
    ``file_path, record_no, error`` for header-only sheets and for records
    with more fields than their header.
    """
    recs = materialize(assemble_records(lines).withColumn("_raw", split_fields(F.col("text"))))
    headers = recs.where(F.col("record_index") == 0).select(
        "file_path", F.transform("_raw", field_name).alias("names"))
    recs = recs.withColumn("values", F.transform("_raw", field_value))
    body = recs.where(F.col("record_index") > 0).select(
        "file_path", F.col("record_index").alias("record_no"), "values")
    # One header row per file; a hot file is split by adaptive skew handling.
    records = body.join(headers, "file_path", "inner").select(
        "file_path", "record_no", "names", "values")
    counts = recs.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_records"))
    header_only = counts.where(F.col("n_records") == 1).select(
        "file_path", F.lit(None).cast("long").alias("record_no"),
        F.lit("header_only").alias("error"))
    too_wide = records.where(F.size("values") > F.size("names")).select(
        "file_path", "record_no", F.lit("more_fields_than_header").alias("error"))
    return records, header_only.unionByName(too_wide)


def sheet_fields(records: DataFrame) -> DataFrame:
    """One row per field of every record: ``file_path, record_no, field_no,
    field_name, value``; a field beyond the header has a null name."""
    exploded = records.select(
        "file_path", "record_no", "names", F.posexplode("values").alias("_pos", "value"))
    return exploded.select(
        "file_path", "record_no", (F.col("_pos") + 1).cast("int").alias("field_no"),
        F.try_element_at("names", F.col("_pos") + 1).alias("field_name"), "value")


def record_lines(records: DataFrame) -> DataFrame:
    """Each record as ``name=value | name=value`` over all header fields.

    A missing or null value is written ``nan``; values keep their text,
    including a newline inside a quoted value.
    """
    line = F.array_join(F.transform(
        "names",
        lambda name, i: F.concat(name, F.lit("="),
                                 F.coalesce(F.try_element_at("values", i + 1), F.lit("nan")))),
        " | ")
    return records.select("file_path", "record_no", line.alias("line"))
