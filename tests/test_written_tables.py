"""Tables that source jobs write beside their result: rejects, errors and current states."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from qalens.plans import sales, sources


def _save(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_sheets_and_their_errors(spark, tmp_path):
    lines = [("a", 1, "x,y"), ("a", 2, "1,2,3"), ("b", 1, "x,y")]
    _save(spark.createDataFrame(lines, "file_path string, line_no bigint, line string"), tmp_path, "csv_lines")
    assert sources.ingest_csv_sheets(spark, str(tmp_path), f"{tmp_path}/out").count() == 3
    assert spark.read.parquet(f"{tmp_path}/out/fields").count() == 3
    errors = {(r.file_path, r.record_no, r.error) for r in spark.read.parquet(f"{tmp_path}/out/errors").collect()}
    assert errors == {("a", 1, "more_fields_than_header"), ("b", None, "header_only")}


def test_failed_pages(spark, tmp_path):
    pages = [("a", 1, "text", None), ("a", 2, None, "no font"), ("a", 3, "", None)]
    _save(spark.createDataFrame(pages, "file_path string, page_no int, text string, extract_error string"),
          tmp_path, "pdf_pages")
    assert sources.scan_pdf_pages(spark, str(tmp_path), f"{tmp_path}/failed").count() == 2
    assert [(r.page_no, r.error) for r in spark.read.parquet(f"{tmp_path}/failed").collect()] == [(2, "no font")]


def _export(spark, rows):
    return spark.createDataFrame(rows, "doc_key string, body string, day string").select(
        "doc_key", F.lit("products").alias("collection"), "body", F.col("day").cast("timestamp_ntz").alias("exported_at"))


def test_invalid_documents_and_an_empty_export(spark, tmp_path):
    export = _export(spark, [("k1", '{"a": 1}', "2024-01-01"), ("k2", '{"a": ', "2024-01-01")])
    _save(export, tmp_path / "full", "collection_docs")
    assert sources.scan_collection(spark, f"{tmp_path}/full", f"{tmp_path}/invalid").count() == 1
    assert [r.doc_key for r in spark.read.parquet(f"{tmp_path}/invalid").collect()] == ["k2"]
    _save(export.limit(0), tmp_path / "empty", "collection_docs")
    with pytest.raises(ValueError, match="no documents"):
        sources.scan_collection(spark, f"{tmp_path}/empty")
    assert sources.merge_collection_export(spark, f"{tmp_path}/empty").count() == 0


def test_exports_merge_into_one_table(spark, tmp_path):
    _save(_export(spark, [("k1", "old", "2024-01-01"), ("k2", "kept", "2024-01-01")]), tmp_path / "1", "collection_docs")
    _save(_export(spark, [("k1", "new", "2024-02-01"), ("k3", "more", "2024-02-01")]), tmp_path / "2", "collection_docs")
    for folder, number in ((1, 0), (2, 1), (2, 1)):
        found = sources.merge_collection_export(spark, f"{tmp_path}/{folder}", f"{tmp_path}/state", number)
    assert sorted((r.doc_key, r.body, r.versions) for r in found.collect()) == [
        ("k1", "new", 2), ("k2", "kept", 1), ("k3", "more", 1)]


def test_rejected_sources(spark, medium_dir, tmp_path):
    checked = sources.validate_corpus(spark, medium_dir, str(tmp_path / "out"))
    rejected = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert 0 < rejected.count() == checked.where("reason IS NOT NULL").count()
    assert spark.read.parquet(f"{tmp_path}/out/accepted").where("reason IS NOT NULL").count() == 0


def test_sales_table_counts_unparsed_dates(spark, small_dir, tmp_path):
    ledger = spark.read.parquet(f"{small_dir}/ledger.parquet")
    table, counts = sales.write_sales_table(sales.prepare_sales_frame(ledger), str(tmp_path / "sales"))
    assert counts == {"rows": ledger.count(), "unparsed_dates": table.where("sale_date IS NULL").count()}
