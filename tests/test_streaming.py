"""Streaming jobs fed in several shuffled batches converge to the batch results."""

from __future__ import annotations

import os
import tempfile

import pandas as pd


def _split(src_folder, table, parts, seed=3):
    """A folder holding ``table`` as ``parts`` files of shuffled rows, schema kept."""
    import numpy as np
    import pyarrow.parquet as pq

    out = tempfile.mkdtemp(prefix="qalens-stream-in-")
    data = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    order = np.random.default_rng(seed).permutation(data.num_rows)
    size = (data.num_rows + parts - 1) // parts
    os.makedirs(os.path.join(out, f"{table}.parquet"))
    for i in range(parts):
        pq.write_table(data.take(order[i * size:(i + 1) * size]),
                       os.path.join(out, f"{table}.parquet", f"part-{i:03d}.parquet"))
    return out


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_replayed_batch_changes_nothing(spark, small_dir):
    from pyspark.sql import functions as F
    from qalens.operators.upserts import bucket_of, upsert_buckets
    from qalens.sources.collection import current_documents, merge_documents

    table = tempfile.mkdtemp(prefix="qalens-upsert-") + "/t"
    docs = spark.read.parquet(os.path.join(small_dir, "collection_docs.parquet"))
    latest = current_documents(docs).withColumn("bucket", bucket_of("doc_key"))
    upsert_buckets(spark, table, latest, 0, merge_documents)
    upsert_buckets(spark, table, latest, 0, merge_documents)
    got = spark.read.parquet(table)
    exp = current_documents(docs)
    assert _rows(got, ["doc_key", "versions"]) == _rows(exp, ["doc_key", "versions"])
