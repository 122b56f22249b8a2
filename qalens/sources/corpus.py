"""One corpus shape for every kind of source.

``corpus(source_kind, source_id, doc_no, text)``: a PDF file is one document
(doc_no 0), a CSV sheet contributes one document per record (doc_no is the
record number) and a collection one per current document (doc_no is its
position in export order within the collection).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.functions.text import is_blank
from qalens.operators.ordering import with_ordinal
from qalens.sources import collection, csv_sheets, pdf
from qalens.sources.tables import read_table

CORPUS_COLUMNS = ("source_kind", "source_id", "doc_no", "text")
TEXTS_AT_ONCE = 64


def pdf_corpus(pages: DataFrame) -> DataFrame:
    texts = pdf.file_texts(pages)
    return texts.select(F.lit("pdf").alias("source_kind"), F.col("file_path").alias("source_id"),
                        F.lit(0).cast("long").alias("doc_no"), "text")


def csv_corpus(lines: DataFrame) -> DataFrame:
    records, _ = csv_sheets.parse_sheets(lines)
    rendered = csv_sheets.record_lines(records)
    return rendered.select(F.lit("csv").alias("source_kind"), F.col("file_path").alias("source_id"),
                           F.col("record_no").cast("long").alias("doc_no"),
                           F.col("line").alias("text"))


def numbered_collection(docs: DataFrame) -> DataFrame:
    """Current documents numbered within their collection, valid or not,
    with ``text`` (null when the body is not a JSON object)."""
    cur = collection.current_documents(docs)
    numbered = with_ordinal(cur, ["exported_at", "doc_key"], "doc_no", group_cols=["collection"])
    return collection.with_fields(numbered).withColumn(
        "text", F.when(F.col("_fields").isNotNull(), collection.rendered_text("_fields"))
    ).drop("_fields")


def collection_corpus(docs: DataFrame) -> DataFrame:
    numbered = numbered_collection(docs)
    return numbered.where(F.col("text").isNotNull()).select(
        F.lit("mongo").alias("source_kind"), F.col("collection").alias("source_id"),
        F.col("doc_no").cast("long").alias("doc_no"), "text")


def build_corpus(pages: DataFrame | None = None, lines: DataFrame | None = None,
                 docs: DataFrame | None = None) -> DataFrame:
    """Union of the corpora of whichever sources are given."""
    parts = []
    if pages is not None:
        parts.append(pdf_corpus(pages))
    if lines is not None:
        parts.append(csv_corpus(lines))
    if docs is not None:
        parts.append(collection_corpus(docs))
    if not parts:
        raise ValueError("no source given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus of all PDF listings, CSV sheets and collection documents."""
    return build_corpus(read_table(spark, folder, "pdf_pages"),
                        read_table(spark, folder, "csv_lines"),
                        read_table(spark, folder, "collection_docs"))


def validation(pages: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Every PDF file, CSV sheet and current document with ``ok`` and ``reason``.

    Reasons: ``no_text`` (a PDF whose pages all failed or are empty),
    ``blank`` (a PDF of white space only), ``empty_sheet`` (a header-only
    sheet), ``invalid_json`` (a body that is not a JSON object).
    """
    files = pages.groupBy("file_path").agg(
        F.count(F.when(F.col("text").isNotNull() & (F.col("text") != ""), 1)).alias("_usable"))
    texts = pdf.file_texts(pages).select("file_path", F.col("text").alias("_text"))
    pdf_rows = files.join(texts, "file_path", "left").select(
        F.lit("pdf").alias("source_kind"), F.col("file_path").alias("source_id"),
        F.lit(0).cast("long").alias("doc_no"),
        F.when(F.col("_usable") == 0, F.lit("no_text"))
        .when(is_blank(F.col("_text")), F.lit("blank")).alias("reason"))

    records, errors = csv_sheets.parse_sheets(lines)
    sheets = lines.select("file_path").distinct()
    empty = errors.where(F.col("error") == "header_only").select(
        "file_path", F.lit("empty_sheet").alias("reason"))
    csv_rows = sheets.join(empty, "file_path", "left").select(
        F.lit("csv").alias("source_kind"), F.col("file_path").alias("source_id"),
        F.lit(0).cast("long").alias("doc_no"), "reason")

    numbered = numbered_collection(docs)
    doc_rows = numbered.select(
        F.lit("mongo").alias("source_kind"), F.col("collection").alias("source_id"),
        F.col("doc_no").cast("long").alias("doc_no"),
        F.when(F.col("text").isNull(), F.lit("invalid_json")).alias("reason"))

    out = pdf_rows.unionByName(csv_rows).unionByName(doc_rows)
    return out.withColumn("ok", F.col("reason").isNull()).select(
        "source_kind", "source_id", "doc_no", "ok", "reason")


def validate_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Usable and rejected sources, each rejection with its reason."""
    return validation(read_table(spark, folder, "pdf_pages"),
                      read_table(spark, folder, "csv_lines"),
                      read_table(spark, folder, "collection_docs"))


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fingerprint of each source of rows that come source by source."""
    source, docs, chars, sha = None, 0, 0, None
    for part in (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, TEXTS_AT_ONCE)):
        for *key, text in zip(*(part.column(c).to_pylist() for c in ("source_kind", "source_id", "text"))):
            if key != source:
                if source:
                    yield _fingerprint(source, docs, chars, sha)
                source, docs, chars, sha = key, 0, 0, hashlib.sha256()
            docs += 1
            if text is not None:
                chars += len(text)
                sha.update(text.encode() + b"\n")
    if source:
        yield _fingerprint(source, docs, chars, sha)


def fingerprints(corpus: DataFrame) -> DataFrame:
    """Per source: documents, characters and the SHA-256 of its texts in ``doc_no`` order.

    The digest covers each text followed by one newline. It is fed document by
    document, so a task holds a few texts however large a source is.
    Null texts count as documents without characters and are not in the digest.
    """
    return (corpus.select("source_kind", "source_id", "doc_no", "text")
            .repartition("source_kind", "source_id").sortWithinPartitions("source_kind", "source_id", "doc_no")
            .mapInArrow(digests, "source_kind string, source_id string, docs bigint, chars bigint, fingerprint string"))


def _fingerprint(source: list[str], docs: int, chars: int, sha) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"source_kind": source[0], "source_id": source[1], "docs": docs,
                                        "chars": chars, "fingerprint": sha.hexdigest()}])


def source_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Content fingerprint of every source, for reusing an unchanged index."""
    return fingerprints(load_corpus(spark, folder))
