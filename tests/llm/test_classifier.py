"""The learnt quality scores against held-back labels, and odd rows."""

from __future__ import annotations

from qalens.llm import classifier


def test_label_model_learns_who_is_right():
    """The first labeller contradicts the others on most of its votes."""
    counts = {"b---g": 60, "b---b": 5, "-b--b": 40, "--b-b": 40, "---bb": 40, "----g": 800}
    good = classifier.label_patterns(counts)
    assert good["----g"] > 0.9 and good["-b--b"] < 0.1 and good["b---g"] > 0.5


def test_agrees_with_labels(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    found = classifier.score(docs, classifier.fit_scorer(docs), ["doc_id"]).collect()
    assert len(found) == docs.count()
    right = [r.kept == bool(labels[r.doc.doc_id]) for r in found if r.doc.doc_id in labels]
    assert sum(right) >= 0.97 * len(right)


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, " \n", 2), (3, "A plain sentence.", 3), (3, "A plain sentence.", 3), (None, "### $$$", 4),
            (5, "word " * 50_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    scorer = classifier.fit_scorer(docs)
    found = {(r.doc.doc_id, r.kept) for r in classifier.score(docs, scorer, ["doc_id", "score"]).collect()}
    assert {(1, False), (2, False), (3, True)} <= found
    assert classifier.fit_scorer(docs.limit(0)) is None
    assert [r.score for r in classifier.score(docs.where("doc_id < 4"), None, ["doc_id"]).collect()] == [0, 0, 1, 1]
