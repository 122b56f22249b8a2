"""Packed windows: exact round trip, full cover and little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qalens.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(2)
    sizes = [rng.randrange(1, 65) for _ in range(400)]
    rooms, expected = [], 0
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - size)
        else:
            rooms.append(64 - size)
            expected += 1
    placed = packing.best_fit(sizes, 64)
    assert len({name for name, _ in placed}) == expected
    inside = defaultdict(list)
    for size, (name, offset) in zip(sizes, placed):
        inside[name].append((offset, size))
    for pieces in inside.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= 64


def restored(rows):
    parts = defaultdict(list)
    for r in rows:
        assert r.length * 4 == len(r.ids) and r.length > 0
        parts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
    return {i: [t for _, ids, _ in sorted(p) for t in ids] for i, p in parts.items()}


def test_round_trip(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = packing.pack(docs, TOKENIZER).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    expected = {r.doc_id: [*plain.encode(r.text, add_special_tokens=False).ids, 2]
                for r in docs.collect()}
    assert restored(rows) == expected
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for pieces in filled.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 4096


def test_little_padding_in_many_partitions(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").repartition(100)
    lengths = [r.n for r in packing.pack(docs, TOKENIZER).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    padding = sum(0 if n & (n - 1) == 0 else 4096 - n for n in lengths)
    assert max(lengths) <= 4096 and padding < 0.005 * sum(lengths)


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "word " * 9000, 0), (4, "same", 0), (4, "same", 0), (None, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int").coalesce(1)
    found = packing.pack(docs, TOKENIZER).collect()
    sizes = defaultdict(int)
    for r in found:
        sizes[r.doc_id] += r.length
    assert sizes == {None: 2, 1: 1, 2: 1, 3: 9001, 4: 4}
    assert {(r.start, r.length) for r in found if r.doc_id == 3} >= {(0, 4096), (4096, 4096)}
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0
