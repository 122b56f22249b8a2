"""Licence notices planted in invented texts, and alignment of single sequences."""

from __future__ import annotations

from qalens.llm import licenses


def test_alignment_recurses_into_gaps():
    assert licenses.align([1, 2, 3], [1, 2, 3]) == [(0, 0), (1, 1), (2, 2)]
    assert licenses.align([9, 7, 1, 7, 2, 9], [7, 1, 7, 2]) == [(1, 0), (2, 1), (3, 2), (4, 3)]
    assert [j for _, j in licenses.align([5, 1, 2, 8, 4], [1, 2, 3, 4])] == [0, 1, 3]
    assert licenses.align([3, 2, 1], [1, 2, 3]) in ([(0, 2)], [(1, 1)], [(2, 0)])
    assert licenses.align([], [1]) == []


def test_notices_anywhere_and_odd_rows(spark):
    mit, gpl = licenses.NOTICES["MIT"], licenses.NOTICES["GPL-3.0"]
    rows = [(1, f"first {mit} {mit}\n{gpl}"), (2, "the license " * 5000), (3, None), (4, ""), (5, "-- --"),
            (6, "noise " * 50_000 + gpl.upper().replace("LICENSED", "now LICENSED")), (7, mit), (7, mit),
            (None, mit), (8, "released under the GPL")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, license int")
    found = sorted((r.doc_id or 0, r.license, r.first_word, r.last_word) for r in
                   licenses.find_licenses(docs).collect())
    assert found == [(0, "MIT", 0, 4), (1, "GPL-3.0", 11, 22), (1, "MIT", 1, 5), (1, "MIT", 6, 10),
                     (6, "GPL-3.0", 50_000, 50_012), (7, "MIT", 0, 4), (7, "MIT", 0, 4)]
    assert licenses.find_licenses(docs.limit(0)).count() == 0
    assert licenses.find_licenses(docs, {"none": ""}).count() == 0


def test_full_texts_headers_and_relatives(spark):
    """Documents around the licence texts are made up for this test."""
    standard = licenses.standard_templates()
    gpl, header = licenses.NOTICES["GPL-3.0"], dict(licenses.HEADERS)["GPL-3.0"]
    bsd = next(t.text for t in standard if t.license == "BSD-3-Clause" and len(t.text) > 500)
    others = [gpl.replace("version 3", "version 2"), header.replace("version 3", "version 2"),
              gpl.replace("General", "Lesser General"), bsd[:bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFT"):],
              "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."]
    rows = [(i, f"A few words first. {t.text} And some after.") for i, t in enumerate(standard)]
    rows += [(100 + i, text) for i, text in enumerate(others)] + [(200, gpl.replace(", version 3", " v3"))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        *((i, t.license) for i, t in enumerate(standard)), (200, "GPL-3.0")]


def test_notices_with_exactly_the_stated_coverage(spark):
    docs = spark.createDataFrame([(1, "Licensed under the MIT License."), (2, "Released under the Apache License.")],
                                 "doc_id bigint, text string")
    assert [(r.doc_id, r.license, r.coverage) for r in licenses.find_licenses(docs).collect()] == [(1, "MIT", 0.8)]
    words = [f"w{i}" for i in range(100)]
    for size, coverage in ((10, 0.8), (15, 0.8), (100, 0.55)):
        enough = round(size * coverage)
        docs = spark.createDataFrame([(n, " ".join(words[:n])) for n in (enough - 1, enough)],
                                     "doc_id bigint, text string")
        found = licenses.find_licenses(docs, {"made up": " ".join(words[:size])}, coverage).collect()
        assert [r.doc_id for r in found] == [enough]


def test_inserted_words_at_every_place(spark):
    """Words put into a notice never hide it, wherever it begins."""
    words = licenses.NOTICES["GPL-3.0"].split()
    mixed = " ".join([*words[:5], *"as far as our lawyers know".split(), *words[5:]])
    docs = spark.createDataFrame([(n, "noise " * n + mixed + " noise" * 9) for n in range(30)], "doc_id bigint, text string")
    found = licenses.find_licenses(docs).collect()
    assert sorted((r.doc_id, r.license, r.first_word, r.coverage) for r in found) == [(n, "GPL-3.0", n, 1.0) for n in range(30)]
