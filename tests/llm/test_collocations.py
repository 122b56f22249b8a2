"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from qalens.llm import collocations


def expected(docs, least, limit):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {q[i:j] for q, f in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                   if j - i < len(q) and f >= found[q[i:j]]}
        rows = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, l, r = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                     for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:limit], 1)]
    return sorted(out)


def test_equals_counts_of_all_phrases(spark, monkeypatch):
    monkeypatch.setattr(collocations, "LEAST", 6)
    rng = random.Random(2)
    words = ["the", "The", "of", "new", "york", "NEW", "é", "Éa", "漢字", " ", "-", "a-b", *(f"w{i}" for i in range(12))]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]
    docs = [(i, "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.choice([1, 4, 60]))),
             rng.choice(["en", "en", "de", None])) for i in range(300)]
    docs += [(0, "in the new york city hall", "en")] * 9 + [(1, None, "en"), (2, "", "fr"), (3, "so so so so so so so so", "de")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id int, text string, lang string, n int").repartition(4)
    for limit in (2000, 5):
        found = collocations.collocations(table, limit).collect()
        assert sorted(map(tuple, found)) == expected(docs, 6, limit)
    assert any(r.phrase == "in the new york city" for r in found) or len(found) >= 5
    assert collocations.collocations(table.limit(0)).collect() == []


def test_rare_phrases_are_seldom_taken_for_frequent_ones(spark):
    hashes = spark.range(1_000_000).select(F.xxhash64("id").alias("hash"))
    bits = collocations._bit_set(hashes)
    others = spark.range(1_000_000, 1_200_000).select(F.xxhash64("id").alias("hash"))
    held = [collocations._held(bits, np.array([r.hash for r in x.collect()])) for x in (hashes.limit(1000), others)]
    assert held[0].all() and held[1].mean() < 0.001


def test_products_beyond_64_bits(spark):
    a, n, l, r = 3 * 10**12 + 7, 9 * 10**14 + 1, 5 * 10**12 + 3, 4 * 10**12 + 9
    row = spark.createDataFrame([(a, n, l, r)], "a bigint, n bigint, l bigint, r bigint")
    assert row.select(F.expr(collocations.SCORE)).first()[0] == 1000 * a * n // (l * r)
