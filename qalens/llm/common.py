"""Helpers that the text operators share: staged tables, batches, word numbers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from qalens.session import checkpoint_dir

SLICE_BYTES = 4 << 20


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the cluster's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the files.

    Later steps neither repeat the work nor depend on the executors that did
    it, and Spark plans joins from the table's true size.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system behind a path or URI, and the path inside it.

    Local paths are memory-mapped when they are read.
    """
    if uri.startswith("/"):
        found, path = pafs.LocalFileSystem(), uri
    else:
        found, path = pafs.FileSystem.from_uri(uri)
    if isinstance(found, pafs.LocalFileSystem):
        found = pafs.LocalFileSystem(use_mmap=True)
    return found, path


def map_texts(rows: DataFrame, each: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` with batches limited by size, as texts differ in length by far."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES))
    return rows.mapInArrow(each, schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text and at most ``rows`` rows.

    A longer text forms a slice of its own, so memory follows the longest
    single text and not the number of rows that share a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            for first in range(start, end, rows):
                yield batch.slice(first, min(rows, end - first))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words between ASCII white space: where each text's words begin, and all words.

    The first result has one entry more than there are texts; null texts have
    no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(
        zero_copy_only=False).astype(np.int64))])
    filled = pc.greater(pc.binary_length(words), 0)
    if pc.all(filled).as_py() is False:
        before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
        ends, words = before[ends], words.filter(filled)
    return ends, words
