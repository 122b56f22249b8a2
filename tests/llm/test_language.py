"""Languages of texts that the profiles have not seen."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from qalens.llm import language


def test_held_out_accuracy(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").withColumn("even", F.col("doc_id") % 2 == 0)
    profiles = language.learn_profiles(docs.where("even"))
    found = language.identify(docs.where("NOT even"), profiles, ["lang"]).collect()
    assert sum(r.doc.lang == r.lang_pred for r in found) >= 0.98 * len(found)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 + 3", "en"),
            (5, "und der Hund " * 20_000, None), (6, "THE DOG", "en"), (6, "THE DOG", "en"), (7, "漢字", None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, lang string, score int")
    profiles = language.learn_profiles(docs)
    found = {r.doc.doc_id: r for r in language.identify(docs, profiles, ["doc_id", "score"]).collect()}
    assert {i: r.lang_pred for i, r in found.items() if i < 7} == {
        1: "en", 2: "de", 3: "und", 4: "und", 5: "de", 6: "en"}
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = language.keep_known(docs, profiles)
    assert kept.columns == docs.columns and {1, 2, 5, 6} <= {r.doc_id for r in kept.collect()} <= {1, 2, 5, 6, 7}
    assert language.learn_profiles(docs.limit(0)) == {}
    assert {r.lang_pred for r in language.identify(docs, {}, ["doc_id"]).collect()} == {"und"}


def test_languages_without_a_profile_are_rejected(spark, medium_dir):
    """The foreign sentences are made up for this test."""
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text", "lang")
    foreign = [
        "Valiokunta kokoontuu ensi viikolla uudelleen keskustelemaan uusien koulujen rahoituksesta. Kylmä sää jatkuu "
        "pohjoisessa, ja järvet pysyvät jäässä pitkälle kevääseen. Kalastajat odottavat kärsivällisesti.",
        "Komite yeni okulların nasıl finanse edileceğini görüşmek üzere gelecek hafta yeniden toplanacak.",
        "Η επιτροπή θα συνεδριάσει ξανά την επόμενη εβδομάδα για να συζητήσει τα νέα σχολεία.",
        "委员会下周将再次开会讨论新学校的经费问题，并听取家长和老师的意见，然后再作出最后的决定。",
    ]
    clean = ["Please restart your router.", "The committee will meet again next week to discuss how the new schools "
             "should be paid for.", "El comité se reunirá la próxima semana para hablar de las nuevas escuelas."]
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(foreign + clean)], docs.schema)
    kept = {r.doc_id for r in language.keep_known(docs.union(added), language.learn_profiles(docs)).collect()}
    assert {i for i in kept if i < 0} == {-5, -6, -7}
    assert len(kept) - 3 >= 0.99 * docs.where("text rlike '[a-z]'").count()


def test_every_labelled_text_counts(spark):
    """The words are random letters, made up for this test."""
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("abcdefgh "), 60)) for _ in range(4500)]
    first, second = (spark.createDataFrame([(shift + i, t, "xx") for i, t in enumerate(texts)],
                                           "doc_id bigint, text string, lang string") for shift in (0, 1_000_000))
    profiles = language.learn_profiles(first)
    assert np.allclose(profiles["xx"], language.learn_profiles(second)["xx"])
    assert language.learn_limits(first, profiles) == language.learn_limits(second, profiles)
