"""Quality rules whose limits follow the text of each language and source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalens.llm.common import staged

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: For each measure: the expression, how far beyond the quartiles a text may
#: lie at least, and whether it is a trait of the language. Such a measure has a
#: lowest value too, and one language says nothing about it in another.
MEASURES = {
    "word_length": ("try_divide(word_chars, n_words)", 1.0, True),
    "symbol_share": ("try_divide(n_symbols, n_words)", 0.1, False),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.4, False),
    "dup_line_share": ("try_divide(n_dup_lines, n_lines)", 0.5, False),
}
SPREAD = 6.0
GROWTH = 1.02
BORROWED = 20


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts of each whole text, beside the columns ``keep`` packed as ``doc``.

    Words stand between ASCII white space. ``n_repeat_words`` counts the
    words inside three-word windows that occur twice or more; windows are
    compared by a 64-bit hash. A null text counts as an empty one.
    """
    # Each array gets a step of its own: lambdas that look into an array by
    # position need it as a column, or it would be built again for every item.
    hashes = F.transform(F.sequence(F.lit(0), F.size("words") - 3),
                         lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(3))))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    ranked = F.when(F.size(F.array_distinct("windows")) == F.size("windows"), none).otherwise(
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    again = F.filter("ranked", lambda x, k: (F.get("ranked", k - 1)["h"] == x["h"])
                     | (F.get("ranked", k + 1)["h"] == x["h"]))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])),
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["words"] + F.least(F.lit(3), i - acc["last"])).alias("words"),
                                i.alias("last")),
        lambda acc: acc["words"])
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": covered,
        "n_lines": F.size("lines"),
    }
    return (
        docs.select(F.struct(*(docs[c] for c in keep)).alias("doc"),
                    F.coalesce(docs["text"], F.lit("")).alias("text"))
        .withColumn("spaced", F.translate("text", SPACES, " " * len(SPACES)))
        .select("doc",
                F.array_remove(F.split("spaced", " "), "").alias("words"),
                F.filter(F.split("text", "\n"),
                         lambda x: F.translate(x, SPACES, "") != "").alias("lines"),
                F.length(F.replace("spaced", F.lit(" "), F.lit(""))).alias("word_chars"),
                (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"))
        .withColumn("windows", F.when(F.size("words") >= 3, hashes)
                    .otherwise(F.array().cast("array<bigint>")))
        .withColumn("ranked", ranked)
        .select("doc", *(value.cast("bigint").alias(name) for name, value in counts.items()))
    )


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quantile_sketch(measured: DataFrame) -> DataFrame:
    """Mergeable sketches: rows per language, source, measure and value bucket.

    Bucket edges grow by ``GROWTH``, so a quantile read from them is within
    that factor of the true one. Counts of a bucket add up, whatever the
    number of parts and their order, and the same rows give the same sketch.
    """
    values = F.array(*(F.struct(F.lit(name).alias("measure"), F.expr(value).alias("value"))
                       for name, (value, _, _) in MEASURES.items()))
    bucket = F.when(F.col("m.value") > 0, F.ceil(F.log("m.value") / F.log(F.lit(GROWTH)))) \
        .otherwise(F.lit(-(1 << 40)))
    return (measured.where(~F.col("base_failed"))
            .select("lang_key", "source_key", F.explode(values).alias("m"))
            .groupBy("lang_key", "source_key", F.col("m.measure").alias("measure"),
                     bucket.alias("bucket"))
            .agg(F.count("*").alias("n")))


def quartiles(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per group of ``keys`` and measure, and the buckets of its quartiles.

    Sketches of finer groups are merged first.
    """
    merged = sketch.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "measure")
    ranked = merged.withColumns({"upto": F.sum("n").over(group.orderBy("bucket")), "rows": F.sum("n").over(group)})
    at = {q: F.min(F.when(F.col("upto") >= q * F.col("rows"), F.col("bucket"))) for q in (0.25, 0.75)}
    return ranked.groupBy(*keys, "measure").agg(
        F.max("rows").alias("rows"), at[0.25].alias("q1"), at[0.75].alias("q3"))


def with_borrowed(sketch: DataFrame, keys: list[str], wider: DataFrame) -> DataFrame:
    """The sketch of each group of ``keys`` and ``BORROWED`` rows at the quartiles of a wider group.

    They decide where a group has a few rows, which cannot show what is usual
    in it, and fade as it grows.
    """
    groups = sketch.select(*keys, "measure").distinct()
    shared = [c for c in wider.columns if c in groups.columns]
    lent = groups.join(wider, shared).select(
        *keys, "measure", F.explode(F.array("q1", "q3")).alias("bucket"),
        F.lit(BORROWED // 2).cast("bigint").alias("n"))
    return sketch.select(*keys, "measure", "bucket", "n").unionByName(lent)


def adaptive_limits(sketch: DataFrame) -> DataFrame:
    """For every language and source that has rows, each measure's lowest and highest value.

    A value is out of bounds beyond the quartiles by ``SPREAD`` times their
    distance, or by the measure's own margin where the quartiles lie close
    together; both grow as rows get fewer and quartiles less certain. A
    language has quartiles of its own at every size, and a source those of its
    rows and of some that it borrows from its language. Measures that are no
    trait of the language borrow from all text in the same way.
    """
    traits = [name for name, (_, _, trait) in MEASURES.items() if trait]
    own = F.col("measure").isin(traits)
    everywhere = F.broadcast(quartiles(sketch.where(~own), []).drop("rows"))  # one row per measure
    langs = quartiles(with_borrowed(sketch, ["lang_key"], everywhere), ["lang_key"]).drop("rows")
    keys = ["lang_key", "source_key"]
    found = quartiles(with_borrowed(sketch, keys, langs), keys)
    low, high = (F.when(F.col(q) < -(1 << 39), F.lit(0.0)).otherwise(F.pow(F.lit(GROWTH), F.col(q) - 0.5))
                 for q in ("q1", "q3"))
    margin = F.create_map(*(F.lit(x) for name, (_, least, _) in MEASURES.items() for x in (name, least)))
    room = F.greatest(margin[F.col("measure")], SPREAD * (high - low)) * (1 + 1 / F.sqrt("rows"))
    bounds = found.select(*keys, "measure", (low - room).alias("low"), (high + room).alias("high"))
    return bounds.groupBy(*keys).agg(
        *(F.max(F.when(F.col("measure") == name, F.col("high"))).alias(f"max_{name}") for name in MEASURES),
        *(F.max(F.when(F.col("measure") == name, F.col("low"))).alias(f"min_{name}") for name in traits))


def judge(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts and verdict of every row: ``doc`` (the columns ``keep``), counts,
    ``base_failed`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; a null language or source
    forms a group with the empty one. Repeated rows are judged alike, an
    empty table gives no rows, and columns not in ``keep`` may bear any name.
    """
    counted = text_counts(docs, list(dict.fromkeys([*keep, "lang", "source"])))
    measured = staged(counted.withColumns({
        "base_failed": base_failed(),
        "lang_key": F.coalesce("doc.lang", F.lit("")),
        "source_key": F.coalesce("doc.source", F.lit(""))}), "measured")
    sketch = staged(quantile_sketch(measured), "sketch")
    bounds = staged(adaptive_limits(sketch), "limits")
    inside = reduce(Column.__and__, (
        F.expr(value) <= F.col(f"max_{name}") if not trait else
        F.expr(value).between(F.col(f"min_{name}"), F.col(f"max_{name}"))
        for name, (value, _, trait) in MEASURES.items()))
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(False))
    return measured.join(bounds, ["lang_key", "source_key"], "left") \
        .withColumn("kept", kept).drop("lang_key", "source_key", *bounds.columns[2:])


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the rules reject."""
    return judge(docs, docs.columns).where("kept").select("doc.*")
