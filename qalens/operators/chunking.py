"""Clean lines, chunks and caps over a corpus.

A chunk is a run of ``size`` consecutive clean lines (stripped, non-blank)
joined by a newline. ``chunk_documents`` cuts each document on its own and
needs no shuffle; ``chunk_source`` counts lines across all documents of a
source, as happens when a source is chunked as one joined string, and
numbers lines in ranges so a large source is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.functions.text import clean_line_array
from qalens.operators.ordering import running_totals, width_bucket, with_ordinal
from qalens.session import materialize

CHUNK_LINES = 10
DEFAULT_MAX_CHARS = 500_000
DEFAULT_MAX_CHUNKS = 5_000
SOURCE_KEY = ("source_kind", "source_id")
DOCS_PER_RANGE = 1024


def clean_lines(corpus: DataFrame, key_cols=("source_kind", "source_id", "doc_no")) -> DataFrame:
    """One row per clean line: the document key, ``line_no`` (0-based, dense) and ``line``."""
    return corpus.select(*key_cols, F.posexplode(clean_line_array(F.col("text")))
                         .alias("line_no", "line")).withColumn("line_no", F.col("line_no").cast("int"))


def chunk_documents(corpus: DataFrame, size: int = CHUNK_LINES) -> DataFrame:
    """Chunks of ``size`` clean lines per document, never crossing documents."""
    staged = corpus.select("source_kind", "source_id", "doc_no",
                           clean_line_array(F.col("text")).alias("_lines"))
    n = F.size("_lines")
    starts = F.when(n > 0, F.sequence(F.lit(0), F.floor((n - 1) / size).cast("int"))).otherwise(
        F.array().cast("array<int>"))
    chunks = F.transform(starts, lambda c: F.slice("_lines", c * size + 1, size))
    exploded = staged.select("source_kind", "source_id", "doc_no",
                             F.posexplode(chunks).alias("chunk_no", "_part"))
    return exploded.select(
        "source_kind", "source_id", "doc_no", F.col("chunk_no").cast("int"),
        F.size("_part").cast("int").alias("n_lines"),
        F.array_join("_part", "\n").alias("text"))


def source_lines(corpus: DataFrame, separator_kinds=("mongo",)) -> DataFrame:
    """Clean lines of every document, with a ``---`` line before every document
    but the first of a source whose kind is in ``separator_kinds``.

    The separator carries the doc_no of the document it precedes and line_no -1.
    """
    lines = clean_lines(corpus)
    docs = corpus.select("source_kind", "source_id", "doc_no")
    first = docs.groupBy(*SOURCE_KEY).agg(F.min("doc_no").alias("_first"))
    seps = (docs.where(F.col("source_kind").isin(*separator_kinds))
            .join(first, list(SOURCE_KEY))
            .where(F.col("doc_no") > F.col("_first"))
            .select("source_kind", "source_id", "doc_no", F.lit(-1).alias("line_no"),
                    F.lit("---").alias("line")))
    return lines.unionByName(seps)


def chunk_lines(lines: DataFrame, order_cols: list[str], size: int = CHUNK_LINES) -> DataFrame:
    """Number lines densely per source in ``order_cols`` order and cut them into chunks.

    Returns ``source_kind, source_id, chunk_no, first_doc_no, n_lines, text``.
    """
    numbered = with_ordinal(lines, order_cols, "_ord", group_cols=list(SOURCE_KEY))
    chunked = numbered.withColumn("chunk_no", F.floor((F.col("_ord") - 1) / size).cast("int"))
    grouped = chunked.groupBy(*SOURCE_KEY, "chunk_no").agg(
        F.array_sort(F.collect_list(F.struct("_ord", "doc_no", "line"))).alias("_ls"))
    return grouped.select(
        *SOURCE_KEY, "chunk_no",
        F.element_at("_ls", 1)["doc_no"].cast("long").alias("first_doc_no"),
        F.size("_ls").cast("int").alias("n_lines"),
        F.array_join(F.transform("_ls", lambda x: x["line"]), "\n").alias("text"))


def chunk_source(corpus: DataFrame, size: int = CHUNK_LINES) -> DataFrame:
    """Chunks of ``size`` clean lines counted across all documents of each source."""
    return chunk_lines(source_lines(materialize(corpus)), ["doc_no", "line_no"], size)


def cap_chunks(chunks: DataFrame, max_chunks: int = DEFAULT_MAX_CHUNKS) -> DataFrame:
    """The first ``max_chunks`` chunks of each source."""
    return chunks.where(F.col("chunk_no") < max_chunks)


def cap_characters(corpus: DataFrame, max_chars: int = DEFAULT_MAX_CHARS,
                   separators: dict[str, str] | None = None) -> DataFrame:
    """The first ``max_chars`` characters of each source's joined text.

    Documents are joined in doc_no order with the source kind's separator.
    Only documents that start before the cut are kept and concatenated, so
    the kept text of a source is bounded by ``max_chars``.
    """
    seps = separators or {"pdf": "\n", "csv": "\n", "mongo": "\n\n---\n\n"}
    sep_len = F.lit(0)
    for kind, sep in seps.items():
        sep_len = F.when(F.col("source_kind") == kind, F.lit(len(sep))).otherwise(sep_len)
    sep_text = F.lit("")
    for kind, sep in seps.items():
        sep_text = F.when(F.col("source_kind") == kind, F.lit(sep)).otherwise(sep_text)
    staged = corpus.withColumn("_len", F.length("text").cast("long")).withColumn(
        "_sep", sep_text).withColumn("_seplen", sep_len.cast("long"))
    totals = running_totals(staged, ["doc_no"], {"_upto": F.col("_len"), "_docs_upto": F.lit(1)},
                            group_cols=list(SOURCE_KEY),
                            bucket=[width_bucket("doc_no", DOCS_PER_RANGE)])
    later = F.col("_docs_upto") > 1
    # Offset of the document's text in the joined string, and of its piece
    # (the separator before it, then the text).
    text_start = F.col("_upto") - F.col("_len") + (F.col("_docs_upto") - 1) * F.col("_seplen")
    piece_start = text_start - F.when(later, F.col("_seplen")).otherwise(F.lit(0))
    piece = F.when(later, F.concat("_sep", "text")).otherwise(F.col("text"))
    room = F.lit(max_chars) - piece_start
    kept = totals.select(
        *SOURCE_KEY, "doc_no", "_len", "_seplen", "_docs_upto",
        F.when(room > 0, piece.substr(F.lit(1), F.least(room, F.lit(2**31 - 1)).cast("int")))
        .alias("_kept"))
    return kept.groupBy(*SOURCE_KEY).agg(
        (F.sum("_len") + F.sum(F.when(F.col("_docs_upto") > 1, F.col("_seplen")).otherwise(0)))
        .cast("long").alias("total_chars"),
        F.array_sort(F.collect_list(F.when(F.col("_kept").isNotNull(),
                                           F.struct("doc_no", "_kept")))).alias("_parts"),
    ).select(
        *SOURCE_KEY, "total_chars",
        (F.col("total_chars") > max_chars).alias("truncated"),
        F.array_join(F.transform("_parts", lambda p: p["_kept"]), "").alias("kept_text"))
