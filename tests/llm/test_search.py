"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from qalens.llm import search


def all_scores(docs, queries, k):
    """The ranking by plain Python: weights from all documents, then every document scored for every query."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda m: m.group().lower(), text or ""))
    held = [(i, Counter(terms(text))) for i, text in docs]
    n_docs = sum(bool(c) for _, c in held)
    n_terms = sum(sum(c.values()) for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, counts in held:
            m = 10 + 90 * sum(counts.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in set(terms(text)) if t in counts)
            if score > 0:
                scores.append((-score, doc is None, doc, -score))
        out += [(item, rank, doc, -score) for rank, (score, _, doc, _) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("query_block", [7, 5000])
def test_equals_scores_of_all_documents(spark, monkeypatch, query_block):
    monkeypatch.setattr(search, "QUERY_BLOCK", query_block)
    rng = random.Random(3)
    words = ["the", "The", "of", "é", "Éa", "x1", "2024", "漢字", "a-b", "can't", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for i in range(700)]
    docs += [(700, None), (701, ""), (702, "-- !"), (703, "w1 " * 30_000), (704, docs[5][1]), (704, docs[5][1]),
             (None, docs[7][1])]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(30)]
    queries += [(30, None), (31, "unheard"), (32, ""), (33, docs[5][1]), (None, "w1 w2")]
    rows = search.search(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5),
                         spark.createDataFrame([(*q, 1) for q in queries], "item_id bigint, text string, rank int")).collect()
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, rows), key=order) == sorted(all_scores(docs, queries, 10), key=order)


def test_no_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    assert search.search(docs.limit(0), queries).collect() == []
    assert search.search(docs, queries.limit(0)).collect() == []


def test_reading_stops_before_the_lists_end():
    rng = np.random.default_rng(1)
    docs = np.arange(50_000)
    lists = [search.ImpactList(docs, (1000 / (1 + rng.permutation(50_000))).astype(np.int64)) for _ in range(3)]
    found, scores = search.best_positions(lists, 10)
    total = sum(x.impacts for x in lists)
    assert len(found) < 5000
    assert sorted(scores)[-10:] == sorted(total)[-10:]
