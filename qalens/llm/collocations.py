"""Phrase collocations: words that stand together more often than chance has it.

Phrases are counted in stripes: a prefix keys an associative counter of the
words that follow it. Stripes of different texts merge item by item, and one
merged stripe tells the prefix's extensions, how often each occurs, and
whether one of them covers all of the prefix's occurrences. Most phrases are
rare, so 64-bit hashes are counted first, one length after the other; only
phrases whose hash is frequent enter the stripes as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalens.llm.common import map_texts, split_words, staged, text_slices

UNKNOWN = "und"
LONGEST = 5
LEAST = 100
BITS = 1 << 26
#: Each hash sets a bit for each of these shifts: a rare phrase is held only if it meets set bits at all of them.
SHIFTS = (0, 19, 38)
SLICE_BYTES = 2 << 20
RANK_PARTS = 64
#: Counters that a task keeps to merge before it passes them on, and stripes that it passes on at once.
HELD_COUNTERS = 500_000
STRIPE_ROWS = 10_000
#: Decimals, as the products can exceed 64 bits.
SCORE = ("(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(18, 0)))"
         " DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
STRIPES = "lang string, words int, prefix string, next array<string>, n array<bigint>"

#: A to Z become small, tabs are spaces, and signs that end a piece are line breaks.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\x0b\x0c\r" else b
                for b in range(256))


class Words:
    """The words of some texts by number, the piece of text each stands in, and a hash of each."""

    def __init__(self, texts: pa.Array, lang: str):
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], pc.fill_null(texts, "").cast(pa.string())), "\n")
        data = joined[0].as_buffer().to_pybytes().translate(_FOLDED)
        coded = split_words(pa.array([data], pa.binary()).cast(pa.string()))[1].dictionary_encode()
        self.names = coded.dictionary.to_numpy(zero_copy_only=False)
        self.ids = coded.indices.to_numpy().astype(np.int64)
        signs = np.frombuffer(data, np.uint8)
        apart = (signs == 32) | (signs == 10)
        first = ~apart & np.r_[True, apart[:-1]]
        self.piece = np.cumsum(signs == 10, dtype=np.int32)[first]
        seed = xxhash.xxh64_intdigest(lang)
        self.hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.names], np.uint64)[self.ids]

    def starts(self, length: int) -> np.ndarray:
        """Where a phrase of ``length`` words lies within one piece."""
        end = len(self.ids) - length + 1
        return np.flatnonzero(self.piece[:max(end, 0)] == self.piece[length - 1:])

    def hashed(self, starts: np.ndarray, length: int) -> np.ndarray:
        """A hash for each phrase, the same wherever its words and language are."""
        mixed = np.zeros(len(starts), np.uint64)
        for i in range(length):
            mixed = (mixed ^ self.hashes[starts + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed.view(np.int64)

    def stripes(self, starts: np.ndarray, length: int) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """A stripe for each prefix of the phrases at ``starts``.

        Returns the prefixes, where the words that follow each begin (and the
        last end), these words, and how often they follow.
        """
        size = len(self.names)
        prefix = np.zeros(len(starts), np.int64)
        for i in range(length - 1):
            prefix = np.unique(prefix * size + self.ids[starts + i], return_inverse=True)[1]
        pairs, at, counts = np.unique(prefix * size + self.ids[starts + length - 1], return_index=True, return_counts=True)
        first = np.flatnonzero(np.diff(pairs // max(size, 1), prepend=-1))
        heads = starts[at[first]]
        columns = [self.names[self.ids[heads + i]].tolist() for i in range(length - 1)]
        prefixes = list(map(" ".join, zip(*columns))) if columns else [""] * len(heads)
        return prefixes, np.append(first, len(pairs)), self.names[self.ids[starts[at] + length - 1]], counts


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for part in text_slices(batches, limit=SLICE_BYTES):
        langs = part.column("lang")
        for lang in langs.unique().to_pylist():
            yield lang, Words(part.column("text").filter(pc.equal(langs, lang)), lang)


def _held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether all bits of each hash are set."""
    held = np.ones(len(hashes), bool)
    for shift in SHIFTS:
        at = hashes >> shift & (BITS - 1)
        held &= (bits[at >> 3] >> (at & 7) & 1).astype(bool)
    return held


def _held_starts(words: Words, bits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, where the phrases lie that ``bits`` hold together with all shorter phrases in them."""
    shorter = np.ones(len(words.ids) + 1, bool)
    for length in range(1, LONGEST + 1):
        starts = words.starts(length)
        starts = starts[shorter[starts] & shorter[starts + 1]] if length > 1 else starts
        starts = starts[_held(bits, words.hashed(starts, length))]
        shorter = np.zeros(len(words.ids) + 1, bool)
        shorter[starts] = True
        yield length, starts


def _frequent_hashes(texts: DataFrame, length: int, known: np.ndarray) -> DataFrame:
    """Hashes of the phrases of ``length`` words that occur ``LEAST`` times, and a few more by chance.

    ``known`` has the bits of the frequent phrases that are one word shorter,
    among which both the prefix and the rest of a frequent phrase are.
    """
    bits = texts.sparkSession.sparkContext.broadcast(known)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _texts_by_language(batches):
            starts = words.starts(length)
            if length > 1 and len(starts):
                held = np.zeros(len(words.ids), bool)
                shorter = words.starts(length - 1)
                held[shorter] = _held(bits.value, words.hashed(shorter, length - 1))
                starts = starts[held[starts] & held[starts + 1]]
            hashes, counts = np.unique(words.hashed(starts, length), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(counts)], names=["hash", "n"])

    counted = map_texts(texts, each, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    return staged(counted.where(F.col("n") >= LEAST).select("hash"), f"frequent-{length}")


def _bit_set(hashes: DataFrame) -> np.ndarray:
    """``BITS`` bits, of which those of ``hashes`` are set, in a table of fixed size however many there are.

    Spark builds it in parts. With very many hashes more bits are set by
    chance and more phrases counted in vain, but none is missed.
    """
    size = 1 << 15
    bit = F.col("bit")
    bits = hashes.select(F.explode(F.array(*(F.shiftrightunsigned("hash", x).bitwiseAND(BITS - 1) for x in SHIFTS))).alias("bit"))
    parts = bits.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit % size).alias("bits"))
    out = np.zeros((BITS // size, size // 8), np.uint8)
    for row in parts.toLocalIterator():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _merged_stripes(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Stripes of all texts for phrases whose hash is ``frequent``, merged item by item.

    Each task merges its own stripes first. A row without ``next`` has the
    number of all words of its language.
    """
    bits = texts.sparkSession.sparkContext.broadcast(frequent)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for lang, words in _texts_by_language(batches):
            held.append(_counters(lang, 0, [""], [0, 1], [None], [len(words.ids)]))
            for length, starts in _held_starts(words, bits.value):
                held.append(_counters(lang, length, *words.stripes(starts, length)))
            rows += sum(x.num_rows for x in held[-LONGEST - 1:])
            if rows > HELD_COUNTERS:
                held = [_merged(held)]
                rows = held[0].num_rows
                if rows > HELD_COUNTERS // 2:
                    yield from _stripes(held[0])
                    held, rows = [], 0
        if held:
            yield from _stripes(_merged(held))

    counters = F.inline(F.arrays_zip("next", "n"))
    return map_texts(texts, each, STRIPES).select("lang", "words", "prefix", counters) \
        .groupBy("lang", "words", "prefix", "next").agg(F.sum("n").alias("n"))


def _counters(lang: str, length: int, prefixes: list, begins: list, following: list, counts: list) -> pa.Table:
    """One row for each prefix and word that follows it."""
    owner = np.repeat(np.arange(len(prefixes)), np.diff(begins)[:len(prefixes)])
    return pa.table({"lang": pa.array([lang] * len(owner), pa.string()), "words": pa.array([length] * len(owner), pa.int32()),
                     "prefix": pa.array(prefixes, pa.string()).take(pa.array(owner)),
                     "next": pa.array(following, pa.string()), "n": pa.array(counts, pa.int64())})


def _merged(counters: list[pa.Table]) -> pa.Table:
    keys = ["lang", "words", "prefix", "next"]
    return pa.concat_tables(counters).group_by(keys).aggregate([("n", "sum")]).select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def _stripes(counters: pa.Table) -> Iterator[pa.RecordBatch]:
    """One row for each prefix."""
    keys = ["lang", "words", "prefix"]
    lists = counters.group_by(keys, use_threads=False).aggregate([("next", "list"), ("n", "list")])
    yield from lists.select([*keys, "next_list", "n_list"]).rename_columns([*keys, "next", "n"]).to_batches(STRIPE_ROWS)


def count_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``LONGEST`` words that occur ``LEAST`` times in a language, and each language's words.

    The first result has ``lang``, ``prefix``, ``next``, ``words`` (their
    number), ``phrase`` and ``n``; the second ``lang`` and ``total``.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    known = frequent = np.zeros(BITS // 8, np.uint8)
    for length in range(1, LONGEST + 1):
        known = _bit_set(_frequent_hashes(texts, length, known))
        frequent = frequent | known
    stripes = staged(_merged_stripes(texts, frequent), "stripes")
    phrases = stripes.where((F.col("n") >= LEAST) & F.col("next").isNotNull()).select(
        "lang", "prefix", "next", "words", F.ltrim(F.concat_ws(" ", "prefix", "next")).alias("phrase"), "n")
    return phrases, stripes.where("next IS NULL").select("lang", F.col("n").alias("total"))


def _uncovered(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more that do not always stand in one longer phrase.

    If a longer phrase covers all occurrences, so does one with a single word
    more, which is either in the phrase's own stripe or ends with the phrase.
    """
    rest = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    longer = (phrases.where("words > 2").select("lang", F.explode(F.array("prefix", rest)).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    return phrases.where("words > 1").join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n")


def collocations(docs: DataFrame, limit: int = 2000) -> DataFrame:
    """The first ``limit`` collocations of each language.

    ``docs`` has ``text`` and ``lang``; a null language is ``und``. Words stand
    between spaces, tabs and the signs that end a piece of text; phrases lie
    within a piece. Returns ``lang``, ``rank``, ``phrase``, ``a`` (its
    occurrences), ``l`` and ``r`` (those of its two parts), ``n`` (all words of the
    language) and ``score``: how many thousandths of the occurrences to be
    expected by chance there are, for the cut into two parts where that is
    lowest. Highest scores come first, then frequent phrases, then by phrase.

    Null texts have no words, repeated rows count each time, other columns
    are ignored, and an empty table gives no rows.
    """
    phrases, totals = count_phrases(docs)
    known = phrases.select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = (_uncovered(phrases)
            .select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumns({"first": part(1, F.col("k")), "rest": part(F.col("k") + 1, F.col("words"))})
            .join(known.toDF("lang", "first", "l"), ["lang", "first"])
            .join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
            .join(totals.withColumnRenamed("total", "n"), "lang"))
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "k", "a", "l", "r", "n")).alias("x"))
    found = lowest.select("lang", "phrase", "x.a", "x.l", "x.r", "x.n", "x.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language can hold most phrases: parts of it are ranked first.
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    return (found.withColumn("rank", F.row_number().over(spread)).where(F.col("rank") <= limit)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
            .where(F.col("rank") <= limit)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
