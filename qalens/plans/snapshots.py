"""Day-by-day replay of the collection export as index snapshots.

Each export day's state is the merge of every row exported on or before that
day. The states of two days share most documents, so each version of a
document is stored once with the days on which it is the current one, and a
snapshot is cut from the versions of its day. A document that leaves its
place shifts all later chunks of its collection; the texts that chunks had on
any day are therefore found by ranges of documents, side by side, and each
distinct text is embedded once for the whole replay.
"""

from __future__ import annotations

import datetime
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.embedding import HASHED, TextEmbedder
from qalens.functions.text import clean_line_array, sha256_hex
from qalens.operators.chunking import CHUNK_LINES, chunk_source
from qalens.operators.ordering import width_bucket, with_ordinal
from qalens.plans.indexing import INDEX_COLUMNS
from qalens.session import materialize, state_path, stored
from qalens.sources import collection
from qalens.sources.tables import read_table

VERSIONS_PER_RANGE = 4096


def document_versions(docs: DataFrame) -> DataFrame:
    """The last version of each document on every day that exported it, in export order.

    Returns ``collection, doc_no, day, until, text``: a version is current from
    ``day`` to the day before ``until`` (null: to the end). Bodies that are not
    a JSON object end the version before them and are left out.
    """
    per_day = docs.groupBy("doc_key", F.col("exported_at").cast("date").alias("day")).agg(
        F.max_by(F.struct("collection", "body", "exported_at"), "exported_at").alias("_v"))
    spans = per_day.select("doc_key", "day", "_v.*", F.lead("day").over(
        Window.partitionBy("doc_key").orderBy("day")).alias("until"))
    valid = collection.document_text(spans).drop("body")
    return with_ordinal(valid, ["exported_at", "doc_key"], "doc_no", group_cols=["collection"]).select(
        "collection", "doc_no", "day", "until", "text")


def live_lines(versions: DataFrame, days: DataFrame) -> DataFrame:
    """Per range of versions and export day, its current lines (``live``) and those of earlier ranges (``before``).

    ``versions`` have ``collection, range, day, until, lines``.
    """
    keys = ["collection", "range"]
    size = F.size("lines").cast("long")
    changes = versions.select(*keys, "day", size.alias("n")).unionByName(
        versions.where("until IS NOT NULL").select(*keys, F.col("until").alias("day"), (-size).alias("n"))
    ).groupBy(*keys, "day").agg(F.sum("n").alias("n"))
    # One row per range and export day: both are few next to the documents.
    grid = versions.select(*keys).distinct().crossJoin(days).join(changes, [*keys, "day"], "left")
    live = grid.select(*keys, "day", F.coalesce(F.sum("n").over(
        Window.partitionBy(*keys).orderBy("day")), F.lit(0)).alias("live")).where("live > 0")
    earlier = Window.partitionBy("collection", "day").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return live.withColumn("before", F.coalesce(F.sum("live").over(earlier), F.lit(0)))


def _cut_days(versions: pa.Table, days: pa.Table) -> pa.Table:
    """The chunks that a range of versions had on its days, each on the first day that it was there.

    Lines at both ends that share a chunk with another range come on every
    day, with the number of that chunk.
    """
    versions, days = versions.sort_by("doc_no"), days.sort_by("day")
    held = versions["lines"].combine_chunks()
    lines, sizes = held.flatten().to_pylist(), held.value_lengths().to_numpy()
    born, until = (np.repeat(versions[c].cast("int32").fill_null(np.iinfo(np.int32).max).to_numpy(), sizes)
                   for c in ("day", "until"))
    # A chunk that begins with a line only ever ends later: lines within it can go, but none come in.
    ends = np.full(len(lines), -1)
    found: list[tuple[int, int | None, str]] = []

    def add(day: int, chunk: int | None, places: np.ndarray) -> None:
        found.append((day, chunk, "\n".join([lines[i] for i in places.tolist()])))

    for day, before in zip(days["day"].cast("int32").to_pylist(), days["before"].to_pylist()):
        live = np.flatnonzero((born <= day) & (until > day))
        # The first document of a collection has no rule before it.
        first, live = (before - 1, live) if before else (0, live[1:])
        head = -first % CHUNK_LINES
        whole = max(len(live) - head, 0) // CHUNK_LINES * CHUNK_LINES
        chunks = live[head:head + whole].reshape(-1, CHUNK_LINES)
        fresh = chunks[ends[chunks[:, 0]] != chunks[:, -1]]
        ends[fresh[:, 0]] = fresh[:, -1]
        for chunk in fresh:
            add(day, None, chunk)
        for start, part in ((0, live[:head]), (head + whole, live[head + whole:])):
            if len(part):
                add(day, (first + start) // CHUNK_LINES, part)
    day, chunk, text = zip(*found) if found else ((), (), ())
    keys = [pa.array([versions[c][0].as_py()] * len(found), versions.schema.field(c).type) for c in ("collection", "range")]
    return pa.table([*keys, pa.array(day, pa.int32()).cast(pa.date32()), pa.array(chunk, pa.int64()),
                     pa.array(text, pa.string())], names=["collection", "range", "day", "chunk_no", "text"])


def chunk_texts(versions: DataFrame, live: DataFrame) -> DataFrame:
    """``day, text`` of the chunks of all days; one that stays may be left out after its first day."""
    keys = ["collection", "range"]
    parts = materialize(versions.groupBy(*keys).cogroup(live.groupBy(*keys)).applyInArrow(
        _cut_days, "collection string, range bigint, day date, chunk_no bigint, text string"))
    shared = parts.where("chunk_no IS NOT NULL").groupBy("collection", "day", "chunk_no").agg(
        F.array_sort(F.collect_list(F.struct("range", "text"))).alias("_parts"))
    return parts.where("chunk_no IS NULL").select("day", "text").unionByName(
        shared.select("day", F.array_join("_parts.text", "\n").alias("text")))


def replay(docs: DataFrame, out: str, embedder: TextEmbedder = HASHED) -> dict:
    """Write every day's snapshot and the shared embeddings under ``out``.

    Returns the paths and the per-day report (chunks, reused, embedded).
    """
    snaps = stored(document_versions(docs), f"{out}/snapshots")
    versions = snaps.select("collection", "doc_no", "day", "until", width_bucket("doc_no", VERSIONS_PER_RANGE).alias("range"),
                            F.concat(F.array(F.lit("---")), clean_line_array(F.col("text"))).alias("lines"))
    days = docs.select(F.col("exported_at").cast("date").alias("day")).distinct()
    live = materialize(live_lines(versions, days))
    # Dealt by the hash alone, so that both groupings below need one shuffle.
    texts = chunk_texts(versions, live).withColumn("content_hash", sha256_hex(F.col("text"))).repartition("content_hash")
    first_seen = texts.groupBy("content_hash", "day").agg(F.count(F.lit(1)).alias("n"), F.min("text").alias("text")) \
        .groupBy("content_hash").agg(F.min_by(F.struct("day", "n", "text"), "day").alias("_f"))
    embedded = stored(first_seen.select(
        "content_hash", F.col("_f.day").alias("first_day"), F.col("_f.n").alias("first_chunks"),
        F.lit(embedder.embedder_id).alias("embedder_id"), embedder.column(F.col("_f.text")).alias("embedding")),
        f"{out}/embeddings")
    # The lines of a collection are all but the rule before its first document.
    chunks = live.groupBy("collection", "day").agg(F.ceil((F.sum("live") - 1) / CHUNK_LINES).alias("chunks")) \
        .groupBy("day").agg(F.sum("chunks").alias("chunks")).where("chunks > 0")
    fresh = embedded.groupBy(F.col("first_day").alias("day")).agg(
        F.sum("first_chunks").alias("_fresh"), F.count(F.lit(1)).alias("embedded"))
    chunks.join(fresh, "day", "left").select(
        "day", "chunks", (F.col("chunks") - F.coalesce("_fresh", F.lit(0))).alias("reused"),
        F.coalesce("embedded", F.lit(0)).alias("embedded")).write.parquet(f"{out}/report")
    return {"snapshots": f"{out}/snapshots", "embeddings": f"{out}/embeddings",
            "report": f"{out}/report"}


def snapshot(spark: SparkSession, paths: dict, day: datetime.date | None = None) -> DataFrame:
    """The index of one day (the last day when ``day`` is None)."""
    versions = spark.read.parquet(paths["snapshots"])
    current = versions.where("until IS NULL" if day is None else (F.col("day") <= F.lit(day)) & (
        F.col("until").isNull() | (F.col("until") > F.lit(day))))
    chunks = chunk_source(current.select(F.lit("mongo").alias("source_kind"), F.col("collection").alias("source_id"),
                                         "doc_no", "text"))
    vectors = spark.read.parquet(paths["embeddings"]).select("content_hash", "embedder_id", "embedding")
    return chunks.withColumn("content_hash", sha256_hex(F.col("text"))).join(vectors, "content_hash").select(
        *INDEX_COLUMNS)


def incremental_index_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the export day by day and return the index of the final day."""
    out = state_path(spark, "snapshots", uuid.uuid4().hex)
    paths = replay(read_table(spark, folder, "collection_docs"), out)
    return snapshot(spark, paths)
