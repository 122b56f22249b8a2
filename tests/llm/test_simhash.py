"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from qalens.llm import simhash
from qalens.llm.components import connected_components


def brute(pairs, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def close_pairs(bits, distance):
    return [(i, j) for i in bits for j in bits
            if i < j and ((bits[i] ^ bits[j]) & (2 ** 64 - 1)).bit_count() <= distance]


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    pairs += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(35)]
    rng.shuffle(pairs)
    found = {r.node: r.root for r in
             connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    expected = brute(pairs, {x for p in pairs for x in p})
    assert found == {n: r for n, r in expected.items() if n != r}


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("group_rows", [1 << 17, 8])
def test_links_match_all_pairs(spark, group_rows):
    """A small group limit sends crowded groups round again under finer masks."""
    rng = random.Random(1)
    values = {0, 1, -1}
    for _ in range(12):
        x = rng.getrandbits(64)
        values.add(simhash._signed(x))
        for _ in range(25):
            y = x
            for _ in range(rng.randrange(1, 6)):
                y ^= 1 << rng.randrange(64)
            values.add(simhash._signed(y))
            x = y if rng.random() < 0.3 else x
    rows = spark.createDataFrame([(v,) for v in values], "bits bigint")
    links = {(r.a, r.b) for r in simhash.link_fingerprints(rows, 3, group_rows).collect()}
    expected = brute(close_pairs({v: v for v in values}, 3), values)
    assert brute(links, values) == expected


def test_documents_match_all_pairs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = {r.doc_id: r.text for r in docs.collect()}
    bits = {i: simhash.fingerprint(t) for i, t in rows.items()}
    expected = brute(close_pairs(bits, 3), bits)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.bits % 2 ** 64 for r in found} == bits
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(found) == len(rows)
    kept = {r.doc_id for r in simhash.keep_one(docs).collect()}
    assert kept == set(expected.values())


def test_odd_rows(spark):
    rows = [(5, None, 1), (4, "", 2), (3, " \n", 3), (2, "One two", 4), (9, "one TWO", 5),
            (9, "one TWO", 5), (None, "all alone here now", 6), (11, "wört " * 50_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, bits int")
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.near_duplicates(docs).collect())
    assert found == [(-1, -1), (2, 2), (3, 3), (4, 3), (5, 3), (9, 2), (9, 2), (11, 11)]
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 2, 3, 11]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
