"""Totals after inserts, revisions, deletes and repeated batches against a fresh count."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from qalens.llm import jobs
from qalens.llm.token_totals import TokenTotals, count_tokens, signed_changes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
KIND = "doc_id bigint, text string, source string, lang string, tokens int"


def test_batches_add_up(spark, scratch):
    old = [(1, "one two", "a", "en", 0), (2, "three", "a", None, 0), (3, None, None, "en", 0), (4, "x " * 9000, "b", "en", 0)]
    new = [(1, "one two three four", "b", "en", 0), (5, "", "a", "en", 0)]
    counts = [count_tokens(spark.createDataFrame(rows, KIND), TOKENIZER, "v1") for rows in (old, new)]
    gone = counts[0].where("doc_id IN (1, 4)")  # the first is revised, the other deleted
    totals = TokenTotals(spark, f"{scratch}/totals")
    assert totals.read().count() == 0
    assert totals.commit("day 1", signed_changes(added=counts[0]))
    assert totals.commit("day/2", signed_changes(added=counts[1], removed=gone))
    assert not totals.commit("day 1", signed_changes(added=counts[0]))
    assert not TokenTotals(spark, f"{scratch}/totals").commit("day/2", signed_changes(removed=gone))
    totals.commit("empty", signed_changes(added=counts[0].limit(0)))
    size = len(Tokenizer.from_file(TOKENIZER).encode(new[0][1], add_special_tokens=False).ids)
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in totals.read().collect()}
    assert found == {("a", None): (1, 1), (None, "en"): (1, 0), ("b", "en"): (1, size), ("a", "en"): (1, 0)}


def test_totals_follow_a_collection(spark, scratch):
    """Each state of the collection gives the totals of a fresh count."""
    states = [[(1, "one two", "a", "en", 0), (2, "three", "a", None, 0), (2, "three", "a", None, 0), (None, None, "b", "en", 0)],
              [(1, "one two three", "a", "en", 0), (2, "three", "b", None, 0), (4, "three", "a", None, 0), (5, "", None, "en", 0)],
              [],
              [(1, "one two", "a", "en", 0)]]
    totals = TokenTotals(spark, f"{scratch}/totals")
    for number, rows in enumerate(states):
        docs = spark.createDataFrame(rows, KIND)
        assert totals.follow(f"state {number}", docs, TOKENIZER, "v1")
        assert not totals.follow(f"state {number}", docs.limit(0), TOKENIZER, "v1")
        fresh = TokenTotals(spark, f"{scratch}/fresh-{number}")
        fresh.commit("all", signed_changes(added=count_tokens(docs, TOKENIZER, "v1")))
        assert sorted(map(str, totals.read().collect())) == sorted(map(str, fresh.read().collect()))


def test_a_table_is_counted_once(spark, scratch):
    table = f"{scratch}/documents.parquet"
    spark.createDataFrame([(1, "one two", "a", "en", 0)], KIND).write.parquet(table)
    first, again = (jobs.total_tokens(spark, scratch, TOKENIZER) for _ in range(2))
    assert first.inputFiles() == again.inputFiles()
    spark.createDataFrame([(2, "one two", "a", "en", 0)], KIND).write.mode("append").parquet(table)
    assert [(r.documents, r.tokens) for r in jobs.total_tokens(spark, scratch, TOKENIZER).collect()] == \
        [(2, 2 * first.first().tokens)]
