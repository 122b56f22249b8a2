"""Sheets with quotes in odd places, read as Python's ``csv`` module reads them."""

from __future__ import annotations

import csv
import random

from pyspark.sql import functions as F

from qalens.sources import csv_sheets


def test_random_sheets_match_the_csv_module(spark, monkeypatch):
    monkeypatch.setattr(csv_sheets, "LINES_PER_RANGE", 3)
    rng = random.Random(11)
    parts = ['"', '""', '"', ",", ",", "\n", "\n", "a", 'b c', '12"', "x"]
    sheets = {"inch.csv": 'size,product\n12",Pipe\n5" pipe,Pump\n"a ""b""",c\n"two\nlines",d\n,\n"open,\nend'}
    for i in range(150):
        lines = "".join(rng.choices(parts, k=rng.randint(5, 60))).split("\n")
        sheets[f"{i}.csv"] = "\n".join(line or "-" for line in lines)
    rows = [(name, i + 1, line) for name, text in sheets.items() for i, line in enumerate(text.split("\n"))]
    records = csv_sheets.assemble_records(spark.createDataFrame(rows, "file_path string, line_no bigint, line string"))
    fields = records.select("file_path", "record_index", F.transform(
        csv_sheets.split_fields(F.col("text")), csv_sheets.field_name).alias("fields")).collect()
    found = {name: [] for name in sheets}
    for r in sorted(fields, key=lambda r: r.record_index):
        found[r.file_path].append(r.fields)
    for name, text in sheets.items():
        assert found[name] == list(csv.reader(text.splitlines(keepends=True))), text
