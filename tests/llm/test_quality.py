"""Text counts against plain Python, and limits that follow each group."""

from __future__ import annotations

import re
from collections import Counter

from qalens.llm import quality

SPACE = r"[^\x20\x09-\x0D]"


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(f"{SPACE}+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    lines = [x for x in text.split("\n") if re.search(SPACE, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


def test_counts_of_whole_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    odd = ["", None, " \n\n ", "a b a b a b a", "x\nx\n x\nx ", "wörd one two <|>", "a " * 40_000]
    docs = docs.union(spark.createDataFrame([(9000 + i, t, None, None) for i, t in enumerate(odd)], docs.schema))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality.judge(docs, ["doc_id"]).collect():
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == plain_counts(texts[r.doc.doc_id]), r.doc
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)


def test_limits_follow_language_and_source(spark):
    """Long words are usual in one language and a sign of junk in the other."""
    def text(word: str, seed: int) -> str:
        return " ".join(f"{word}{seed * i % 97:02d}" for i in range(60))

    rows = [(i, text("abc" if i % 2 else "abcdefghijklmnop", i), "short" if i % 2 else "long", "s", 1)
            for i in range(500)] + [(1001, text("abcdefghijklmnop", 7), "short", "s", 1), (None, None, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, kept int")
    good = quality.keep_good(docs)
    assert good.columns == docs.columns
    kept = {r.doc_id for r in good.collect()}
    assert 1001 not in kept and len(kept) >= 480
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_small_groups_have_limits_of_their_own(spark):
    """Invented words: a few long-worded texts beside many short-worded ones, and junk in a small source."""
    def text(word: str, seed: int) -> str:
        return " ".join(f"{word}{(seed % 96 + 1) * i % 97:02d}" for i in range(60))

    rows = [(i, text("abc", i), "large", "s") for i in range(1, 1001)]
    rows += [(2000 + i, text("abcdefghijklmnop"[:10 + i % 3], i + 1), "small", "s") for i in range(20)]
    rows += [(3000, text("abcdefghijkl", 5), "single", "s")]
    rows += [(4000 + i, text("abcdefghijkl", i + 1), "large", "long words") for i in range(20)]
    rows += [(5000, text("abcdefghijklmnopqrstuvw", 3), "large", "tiny"), (5001, text("#$#", 3), "rare", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert {r[0] for r in rows} - kept == {5000, 5001}
