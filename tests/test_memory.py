"""Python steps that keep little more in memory than their results; the texts are made up."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from qalens.functions.embedding import count_tokens
from qalens.sources.collection import field_arrays
from qalens.sources.corpus import digests


def _peak_mb(step, *args) -> float:
    step(*args)
    tracemalloc.start()
    try:
        step(*args)
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_bodies_are_parsed_a_few_at_a_time():
    bodies = pa.array(['{"a": 1, "b": "x", "c": [1, 2], "d": null}'] * 10_000)
    assert field_arrays(bodies)[9_999].as_py()[1]["raw"] == "x"
    assert _peak_mb(field_arrays, bodies) < 5


def test_texts_are_embedded_a_few_at_a_time():
    texts = pa.array(["red chair 12 red"] * 10_000)
    assert sorted(count_tokens(texts, 256, False)[9_999].as_py())[-3:] == [1, 1, 2]
    assert _peak_mb(count_tokens, texts, 256, True) < 20


def test_texts_are_hashed_a_few_at_a_time():
    texts = pa.RecordBatch.from_pydict({"source_kind": ["pdf"] * 2_000, "source_id": ["a"] * 2_000, "text": ["x" * 10_000] * 2_000})
    assert next(digests(iter([texts])))["chars"].to_pylist() == [20_000_000]
    assert _peak_mb(lambda batch: list(digests(iter([batch]))), texts) < 5
