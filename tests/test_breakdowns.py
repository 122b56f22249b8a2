"""Sales by store, period, day and product name, and the tables behind them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qalens.functions.names import fold_name
from qalens.operators.tables import number_points
from qalens.plans import breakdowns, products, sources
from qalens.plans.sales import PREPARE_SALES_TABLE_SQL
from qalens.sources import pdf
from qalens.sources.collection import field_changes
from tests.oracle import assert_same


def test_sales_by_store(spark, medium_dir):
    assert_same(breakdowns.answer_sales_questions_by_store(spark, medium_dir), medium_dir,
                breakdowns.ANSWER_SALES_QUESTIONS_BY_STORE_SQL)


def test_sales_cube(spark, medium_dir, tmp_path):
    assert_same(breakdowns.sales_cube(spark, medium_dir), medium_dir, breakdowns.SALES_CUBE_SQL)
    for table in ("ledger", "stores"):
        spark.read.parquet(f"{medium_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert [tuple(r) for r in breakdowns.sales_cube(spark, str(tmp_path)).collect()] == [
        ("total", "all", "all", "all", 0, 0.0)]


def test_changed_fields(spark):
    exports = [("k", 1, '{"a": 1, "b": "x", "c": null}'), ("k", 1, '{"a": 1, "b": "x", "c": null}'), ("k", 2, '{"a": '),
               ("k", 3, '{"b": "x", "a": 1.0, "d": 1, "d": [2]}'), ("k", 4, '{"a": 1.0, "d": [2], "b": "x"}'),
               ("other", 1, "{}")]
    docs = spark.createDataFrame(exports, "doc_key string, exported_at int, body string")
    assert sorted(map(tuple, field_changes(docs).collect())) == [
        ("k", 3, 1, "a", "1", "1.0"), ("k", 3, 1, "c", "null", None), ("k", 3, 1, "d", None, "[2]")]


@pytest.mark.parametrize("question,period", [
    ("Total sales on 2025-03-09 or in May?", "2025-03-09"),
    ("total revenue IN\tMarch  2025", "2025-03"),
    ("average in march, 2025", "03"),
    ("sales in marching order in June", "06"),
    ("within March", None),
    ("March sales", None),
    ("on 2024-13-40", "2024-13-40"),
    (None, None),
])
def test_asked_period(spark, question, period):
    row = spark.createDataFrame([(question,)], "q string").select(breakdowns.asked_period(F.col("q"))).first()
    assert row[0] == period


def test_period_totals(spark, tmp_path):
    ledger = [("2025-03-09", 2.0), ("03/09/2025", float("nan")), ("20240301", 5.0), ("TBD", 9.0), (None, 9.0)]
    asked = [(1, "ledger", "in March"), (2, "ledger", "in March 2025"), (3, "ledger", "on 2025-03-10"),
             (4, "catalog", "in March"), (5, "ledger", "total")]
    spark.createDataFrame(ledger, "date string, sales double").write.parquet(f"{tmp_path}/ledger.parquet")
    spark.createDataFrame(asked, "question_id bigint, table_name string, question string") \
        .write.parquet(f"{tmp_path}/table_questions.parquet")
    got = sorted(map(tuple, breakdowns.answer_period_questions(spark, str(tmp_path)).collect()))
    assert got == [(1, "03", 3, 7.0, 3.5), (2, "2025-03", 2, 2.0, 2.0), (3, "2025-03-10", 0, 0.0, None)]


def test_points_of_one_hot_day(spark):
    day = dt.datetime(2024, 5, 1)
    rows = [(day, float(y)) for y in range(-50, 3000)] + [(day + dt.timedelta(hours=1), -9.0),
                                                         (day, float("inf")), (day - dt.timedelta(days=1), 1e9)]
    got = number_points(spark.createDataFrame(rows, "x timestamp_ntz, y double")).orderBy("point_no").collect()
    assert [(r.x, r.y) for r in got] == sorted(rows)
    assert [r.point_no for r in got] == list(range(1, len(rows) + 1))


def test_folded_names():
    assert fold_name(" Café  STRASSE ") == fold_name("café straße") == "café strasse"
    assert fold_name(" \t") == "" and fold_name(None) is None


def test_product_spellings(spark, tmp_path):
    rows = [("Mug", 1.0), ("mug ", 2.0), ("Mug", None), ("  ", float("nan")), (None, 4.0)]
    spark.createDataFrame(rows, "product string, sales double").write.parquet(f"{tmp_path}/ledger.parquet")
    got = sorted(map(tuple, products.normalized_product_totals(spark, str(tmp_path)).collect()))
    assert got == [("", ["  "], 1, 0.0), ("mug", ["Mug", "mug "], 3, 3.0)]


def test_category_conflicts(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    pair = "product string, category string"
    write("ledger", [("Mug", "Kitchen"), ("MUG", "kitchen"), ("Lamp", "Home"), ("Mug", None)], pair)
    write("catalog", [("Mug", "Garden"), ("Lamp", " ")], pair)
    bodies = ['{"product":"mug","category":"Kitchen"}', '{"product":"mug","category":3}', '{"product":"mug"']
    write("collection_docs", [(str(i), "c", b, dt.datetime(2024, 1, 1)) for i, b in enumerate(bodies)],
          "doc_key string, collection string, body string, exported_at timestamp_ntz")
    write("pdf_pages", [("f", 1, "1 Mug Garden 2.50 3")], "file_path string, page_no int, text string")
    got = sorted(map(tuple, products.product_category_conflicts(spark, str(tmp_path)).collect()))
    assert got == [("mug", "garden", 0, 1, 0, 1), ("mug", "kitchen", 2, 0, 1, 0)]


def test_listing_items(spark):
    text = ("ID Product Name Category Price Stock\n1 Oak  Desk\tLamp Home 12.50 -3\r\n\n"
            "2 Mug Home 1.5\n3 Mug Home x 4\n4 Mug Home 7 99999999999999999999\n-5 Mug Home 7 0")
    pages = spark.createDataFrame([("f", 1, text), ("f", 2, None)], "file_path string, page_no int, text string")
    items, broken = pdf.listing_items(pages)
    assert [tuple(r)[2:] for r in items.orderBy("line_no").collect()] == [
        (2, 1, "Oak Desk Lamp", "Home", 12.5, -3), (7, -5, "Mug", "Home", 7.0, 0)]
    assert sorted(r.line_no for r in broken.collect()) == [4, 5, 6]


def test_collection_locations(spark, tmp_path):
    good, empty = tmp_path / "good", tmp_path / "empty"
    for path, text in ((good, '{"_id":{"$oid":"ab"},"price":1.50}\n{"a":null}\n[1]\n\n'), (empty, "[]\n")):
        path.mkdir()
        (path / "part.json").write_text(text)
    rejects = str(tmp_path / "rejects")
    got = sources.load_collection_files(spark, [("stock", str(good), "jsonl")], rejects)
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("stock", "ab", "_id=ab\nprice=1.50"), ("stock", None, "a=None")]
    assert sorted(r.body for r in spark.read.parquet(rejects).collect()) == ["", "[1]"]
    with pytest.raises(ValueError, match="no documents"):
        sources.load_collection_files(spark, [("none", str(empty), "jsonl")])
