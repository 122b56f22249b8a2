"""Tiling of benchmark items against plain search, with reordered and odd texts."""

from __future__ import annotations

import random
import re

from qalens.llm import decontamination as dc


def test_tiles_take_the_longest_first():
    text, item = [9, 1, 2, 3, 4, 5, 9, 3, 4, 5, 6, 7, 8], [1, 2, 3, 4, 5, 6, 7, 8]
    assert dc.tile(text, item, 2) == [(7, 2, 6), (1, 0, 2)]
    assert dc.tile([1] * 9, [1] * 4, 2) == [(0, 0, 4)]
    assert dc.tile([-1, -1], [-1, -1], 2) == []


def plain_tiles(text, item, least):
    """The longest unmarked match first, found by comparing all places."""
    text, item, tiles = list(text), list(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] is not None:
                    n += 1
                best = min(best, (-n, i, j))
        n, i, j = best
        if -n < least:
            return tiles
        tiles.append((i, j, -n))
        text[i:i - n] = item[j:j - n] = [None] * -n


def test_tiles_agree_with_plain_search():
    rng = random.Random(8)
    for _ in range(400):
        letters = rng.choice([2, 3, 8])
        text, item = ([rng.randrange(letters) for _ in range(rng.randrange(size))] for size in (40, 25))
        if rng.random() < 0.5:
            text[5:5] = item[len(item) // 2:] + item[:len(item) // 2]
        least = rng.choice([2, 3, 4])
        assert dc.tile(text, item, least) == plain_tiles(text, item, least)


def test_finds_the_documents_that_hold_an_item(spark, medium_dir):
    docs, items = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = {(r.doc_id, r.item_id) for r in dc.contaminated(docs, items).collect()}

    def plain(text):
        return f" {' '.join(w for x in re.split('[ \t-\r]+', text.lower()) if (w := x.strip(dc.punctuation)))} "

    wanted = [(r.item_id, plain(r.text)) for r in items.collect()]
    whole = {(d.doc_id, i) for d in docs.collect() for t in [plain(d.text)] for i, w in wanted if w in t}
    assert whole and whole <= found
    assert len(found - whole) <= 2
    left = {r.doc_id for r in dc.drop_contaminated(docs, items).collect()}
    assert left == {r.doc_id for r in docs.collect()} - {d for d, _ in found}


def test_reordered_and_odd_rows(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    parts = [words[i:i + 8] for i in range(0, 40, 8)]
    rng.shuffle(parts)
    mixed = " ".join(f"{' '.join(p).upper()}, filler" for p in parts)
    rows = [(1, mixed), (2, " ".join(words[:20]) + " x"), (3, None), (4, ""), (5, "- " * 9),
            (6, "noise " * 60_000 + " ".join(words)), (6, mixed), (None, mixed)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, item_id string")
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, ""), (10, "w1 w2"), (7, "a b c d e")],
                                  "item_id int, text string")
    found = sorted((r.doc_id or 0, r.item_id, round(r.coverage, 2), r.tiles)
                   for r in dc.contaminated(docs, items).collect())
    assert found == [(0, 7, 1.0, 5), (1, 7, 1.0, 5), (6, 7, 1.0, 1), (6, 7, 1.0, 5)]
    kept = dc.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 4, 5]
    assert dc.contaminated(docs, items.limit(0)).count() == 0
    assert dc.contaminated(docs.limit(0), items).count() == 0
