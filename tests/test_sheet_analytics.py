"""Column types, summaries and trend points of sheets made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from qalens.plans import sales, sheets

SHEETS = {
    "a.csv": ["date,product,units,sales,open,note,empty",
              "2024-01-02,Mug,+3,1.50,true,007,",
              "2024-01-01,Lamp, 4 ,2e3,True,x,NA",
              "2024-01-01,Mug,9223372036854775807,,FALSE,,",
              "n/a,,1,5,true,-,null,beyond"],
    "b.csv": ["date,sales", "2024-01-01,7", "bad,9", "2024-01-01,", "20240101,7"],
    "c.csv": ["sales,open", "99999999999999999999,true", "1,"],
    "header_only.csv": ["date,sales"],
    "text.csv": ["colour,shape", "red,round"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, small_dir):
    out = str(tmp_path_factory.mktemp("sheets"))
    rows = [(path, i, line) for path, lines in SHEETS.items() for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_path string, line_no bigint, line string") \
        .write.parquet(f"{out}/csv_lines.parquet")
    for name in ("ledger", "catalog"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    return out


def test_types(spark, folder, tmp_path):
    out = str(tmp_path / "typed")
    found = {(r.file_path, r.column_name): (r.column_no, r.type, r.records, r.missing)
             for r in sheets.type_csv_sheets(spark, folder, out).collect()}
    assert found == {
        ("a.csv", "date"): (1, "string", 4, 1), ("a.csv", "product"): (2, "string", 4, 1),
        ("a.csv", "units"): (3, "integer", 4, 0), ("a.csv", "sales"): (4, "number", 4, 1),
        ("a.csv", "open"): (5, "boolean", 4, 0), ("a.csv", "note"): (6, "string", 4, 1),
        ("a.csv", "empty"): (7, "number", 4, 4),
        ("b.csv", "date"): (1, "string", 4, 0), ("b.csv", "sales"): (2, "integer", 4, 1),
        ("c.csv", "sales"): (1, "number", 2, 0), ("c.csv", "open"): (2, "string", 2, 1),
        ("text.csv", "colour"): (1, "string", 1, 0), ("text.csv", "shape"): (2, "string", 1, 0),
    }
    written = spark.read.parquet(out).where("file_path = 'a.csv' AND record_no = 2")
    values = {r.column_name: (r.integer, r.number, r.boolean, r.string) for r in written.collect()}
    assert values["units"] == (4, None, None, None)
    assert values["sales"] == (None, 2000.0, None, None)
    assert values["open"] == (None, None, True, None)
    assert values["note"] == (None, None, None, "x")


def test_summaries(spark, folder):
    found = {r.file_path: tuple(r)[1:] for r in sheets.summarise_sheets(spark, folder).collect()}
    assert set(found) == {"a.csv", "b.csv", "c.csv", "text.csv"}
    assert found["a.csv"] == (4, "product", "sales", "product", 2006.5, 2006.5 / 3, ["Lamp", "Mug"], [2000.0, 1.5])
    assert found["b.csv"][2:] == ("sales", None, 23.0, 23 / 3, ["1", "0", "3", "2"], [9.0, 7.0, 7.0, None])
    assert found["text.csv"] == (1, None, None, None, None, None, None, None)


def test_points(spark, folder):
    points = sheets.trend_points(spark, folder)
    mine = points.where("table_name = 'b.csv'").orderBy("point_no").collect()
    day = dt.datetime(2024, 1, 1)
    assert [(r.metric, r.point_no, r.x, r.y) for r in mine] == [("sales", 1, day, 7.0), ("sales", 2, day, 7.0)]
    assert {r.metric for r in points.where("table_name = 'a.csv'").select("metric").distinct().collect()} \
        == {"units", "sales", "open"}
    ledger = points.where("table_name = 'ledger' AND metric = 'sales'").select("point_no", "x", "y")
    assert sorted(map(tuple, ledger.collect())) == sorted(map(tuple, sales.sales_time_series(spark, folder).collect()))
    assert {r.metric for r in points.where("table_name = 'catalog'").select("metric").distinct().collect()} \
        == {"price", "stock"}
