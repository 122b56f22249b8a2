"""Jobs that read the raw sources: CSV sheets, PDF pages and the collection export,
and bring them to one corpus, its clean lines and its chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalens.operators import chunking
from qalens.operators.upserts import bucket_of, path_exists, upsert_buckets
from qalens.session import materialize, new_folder, stored
from qalens.sources import collection, corpus, csv_sheets, pdf
from qalens.sources.tables import read_table


def _pages(spark, folder):
    return read_table(spark, folder, "pdf_pages")


def _lines(spark, folder):
    return read_table(spark, folder, "csv_lines")


def _docs(spark, folder):
    return read_table(spark, folder, "collection_docs")


# ---------------------------------------------------------------- CSV sheets

def ingest_csv_sheets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every field of every record of every uploaded sheet, parsed from raw lines.

    Writes two tables below ``out``: ``fields``, which is returned, and
    ``errors`` with header-only sheets and records with more fields than their header.
    """
    out = out or new_folder(spark, "sheets")
    records, errors = csv_sheets.parse_sheets(_lines(spark, folder))
    errors.write.parquet(f"{out}/errors")
    return stored(csv_sheets.sheet_fields(records), f"{out}/fields")


def csv_rows_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet record rendered as one ``name=value | name=value`` line."""
    records, _ = csv_sheets.parse_sheets(_lines(spark, folder))
    return csv_sheets.record_lines(records)


# ---------------------------------------------------------------- PDF pages

def scan_pdf_pages(spark: SparkSession, folder: str, errors: str | None = None) -> DataFrame:
    """Usable page texts in file and page order, with failed pages and their reason.

    Failed pages are also written to a table of their own, ``errors``.
    """
    usable, failed = pdf.scan_pages(_pages(spark, folder))
    return usable.unionByName(stored(failed, errors or new_folder(spark, "failed-pages")))


def assemble_pdf_text(spark: SparkSession, folder: str) -> DataFrame:
    """One text per PDF listing: usable pages in page order, each ending in a newline."""
    return pdf.file_texts(_pages(spark, folder))


# ---------------------------------------------------------------- collection

def scan_collection(spark: SparkSession, folder: str, invalid: str | None = None) -> DataFrame:
    """Top-level fields of every valid exported document, in stored order.

    Rows whose body is not a JSON object are written to the table ``invalid``
    with their key. An export without any document is an error.
    """
    docs = _docs(spark, folder)
    if docs.isEmpty():
        raise ValueError(f"the collection export in {folder} has no documents")
    fields, rejected = collection.scan_documents(docs)
    rejected.write.parquet(invalid or new_folder(spark, "invalid-documents"))
    return fields


def documents_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid exported document as ``key=value`` lines, re-exports included."""
    return collection.document_text(_docs(spark, folder)).select("doc_key", "exported_at", "text")


def merge_collection_export(spark: SparkSession, folder: str, table: str | None = None,
                            export_no: int = 0) -> DataFrame:
    """Current state of the collection: per document the latest export.

    The export is merged into ``table``, of which only the parts with changed
    documents are written again. Later exports have a higher ``export_no``;
    one that the table already holds changes nothing.
    """
    table = table or new_folder(spark, "collection")
    latest = collection.current_documents(_docs(spark, folder))
    upsert_buckets(spark, table, latest.withColumn("bucket", bucket_of("doc_key")), export_no,
                   collection.merge_documents)
    return spark.read.parquet(table).select(*latest.columns) if path_exists(spark, table) else latest


def document_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each new export of a collection document changed, to trace answers from outdated text."""
    return collection.field_changes(_docs(spark, folder))


def load_collection_files(spark: SparkSession, locations: list[tuple[str, str, str]],
                          rejects: str | None = None) -> DataFrame:
    """Every document of the collections stored at ``locations`` (name, location, format) as text.

    What is not a JSON object is written to ``rejects``, by default a new
    folder among the job states.
    """
    documents, rejected = collection.load_locations(spark, locations)
    rejected.write.parquet(rejects or new_folder(spark, "rejected-documents"))
    return documents


def cap_rows(spark: SparkSession, folder: str, n: int = collection.DEFAULT_DOC_LIMIT) -> DataFrame:
    """The first ``n`` export rows of each collection in export order."""
    return collection.first_documents(_docs(spark, folder), n)


# ---------------------------------------------------------------- corpus

def load_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """PDF listings, CSV records and current documents as one corpus."""
    return corpus.load_corpus(spark, folder)


def validate_corpus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Usable and rejected sources, with the reason for each rejection.

    Writes ``accepted``, the sources to index, and ``quarantine`` below ``out``.
    """
    out = out or new_folder(spark, "validation")
    checked = materialize(corpus.validate_corpus(spark, folder))
    accepted = stored(checked.where("ok"), f"{out}/accepted")
    return accepted.unionByName(stored(checked.where("NOT ok"), f"{out}/quarantine"))


def source_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Content fingerprint of every source."""
    return corpus.source_fingerprints(spark, folder)


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered non-blank stripped lines of every corpus document."""
    return chunking.clean_lines(corpus.load_corpus(spark, folder))


def chunk_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-line chunks of every corpus document."""
    return chunking.chunk_documents(corpus.load_corpus(spark, folder))


def chunk_source(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-line chunks counted across all documents of each source."""
    return chunking.chunk_source(corpus.load_corpus(spark, folder))


def cap_characters(spark: SparkSession, folder: str,
                   max_chars: int = chunking.DEFAULT_MAX_CHARS) -> DataFrame:
    """The first 500,000 characters of each source's joined text."""
    return chunking.cap_characters(corpus.load_corpus(spark, folder), max_chars)


def cap_chunks(spark: SparkSession, folder: str,
               max_chunks: int = chunking.DEFAULT_MAX_CHUNKS) -> DataFrame:
    """The first 5,000 chunks of each source."""
    return chunking.cap_chunks(chunking.chunk_source(corpus.load_corpus(spark, folder)), max_chunks)


# Reference statements over tables registered under their own names.
SCAN_PDF_PAGES_SQL = (
    "SELECT file_path, page_no, text, true AS ok, CAST(NULL AS VARCHAR) AS error FROM pdf_pages "
    "WHERE text IS NOT NULL AND text <> '' UNION ALL "
    "SELECT file_path, page_no, CAST(NULL AS VARCHAR), false, extract_error FROM pdf_pages "
    "WHERE text IS NULL"
)

ASSEMBLE_PDF_TEXT_SQL = (
    "SELECT file_path, CAST(COUNT(*) AS INTEGER) AS pages, "
    "string_agg(text || chr(10), '' ORDER BY page_no) AS text FROM pdf_pages "
    "WHERE text IS NOT NULL AND text <> '' GROUP BY file_path"
)

MERGE_COLLECTION_EXPORT_SQL = (
    "SELECT doc_key, arg_max(collection, exported_at) AS collection, "
    "arg_max(body, exported_at) AS body, MAX(exported_at) AS exported_at, COUNT(*) AS versions "
    "FROM collection_docs GROUP BY doc_key"
)

CAP_ROWS_SQL = (
    "SELECT collection, CAST(position AS INTEGER) AS position, doc_key, exported_at FROM ("
    "SELECT collection, doc_key, exported_at, row_number() OVER (PARTITION BY collection "
    "ORDER BY exported_at, doc_key, body) AS position FROM collection_docs) WHERE position <= 5000"
)
