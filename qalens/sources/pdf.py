"""PDF stock listings, one row per extracted page.

Text extraction itself is a per-file library call; ``extract_pages`` runs a
caller-supplied extractor over binary files with ``mapInPandas`` so that a
folder of PDFs becomes the same ``(file_path, page_no, text,
extract_error)`` table the rest of the jobs read. Everything after that is
built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalens.functions.text import WHITESPACE_CLASS

PAGE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("extract_error", T.StringType()),
])

# extractor(path, content_bytes) -> iterable of page texts; raising marks the
# whole file failed, yielding an Exception instance marks one page failed.
Extractor = Callable[[str, bytes], Iterable[object]]


def extract_pages(spark: SparkSession, path: str, extractor: Extractor,
                  glob: str = "*.pdf") -> DataFrame:
    """Read every PDF under ``path`` and extract its pages with ``extractor``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file_path, content in zip(batch["path"], batch["content"]):
                try:
                    for i, page in enumerate(extractor(file_path, bytes(content)), start=1):
                        if isinstance(page, Exception):
                            rows.append((file_path, i, None, f"{type(page).__name__}: {page}"))
                        else:
                            rows.append((file_path, i, page, None))
                except Exception as exc:  # the file fails, its neighbours go on
                    rows.append((file_path, 1, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["file_path", "page_no", "text", "extract_error"])

    return files.mapInPandas(run, PAGE_SCHEMA)


def scan_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable pages and failed pages, kept apart.

    A page is usable when its text is non-null and non-empty (white space
    only is kept); a failed page has null text and keeps its error. Empty
    pages appear in neither output.
    """
    usable = pages.where(F.col("text").isNotNull() & (F.col("text") != "")).select(
        "file_path", "page_no", "text", F.lit(True).alias("ok"),
        F.lit(None).cast("string").alias("error"))
    failed = pages.where(F.col("text").isNull()).select(
        "file_path", "page_no", F.lit(None).cast("string").alias("text"),
        F.lit(False).alias("ok"), F.col("extract_error").alias("error"))
    return usable, failed


def file_texts(pages: DataFrame) -> DataFrame:
    """One text per file: usable pages in page order, each followed by a newline.

    The whole text of a file is one value, so a file is one group here;
    indexing does not use this and works page by page instead.
    """
    usable, _ = scan_pages(pages)
    grouped = usable.groupBy("file_path").agg(
        F.array_sort(F.collect_list(F.struct("page_no", "text"))).alias("_pages"))
    return grouped.select(
        "file_path", F.size("_pages").cast("int").alias("pages"),
        F.concat_ws("", F.transform("_pages", lambda p: F.concat(p["text"], F.lit("\n"))))
        .alias("text"))


def listing_items(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The item lines of stock listings, and lines that begin with a number but are no item.

    An item is a number, a product name of one or more words, a category of
    one word, a price and a stock. Items have ``file_path, page_no, line_no,
    item_no, product, category, price, stock``; the other lines keep their text.
    """
    lines = pages.select("file_path", "page_no", F.posexplode(F.split("text", "\n")).alias("_at", "line")).select(
        "file_path", "page_no", (F.col("_at") + 1).alias("line_no"), "line",
        F.array_remove(F.split("line", f"{WHITESPACE_CLASS}+"), "").alias("f"))

    def field(place):
        return F.try_element_at("f", F.lit(place))

    def integer(place):
        return F.when(field(place).rlike(r"^-?[0-9]+\z"), field(place).try_cast("bigint"))

    read = lines.where(integer(1).isNotNull()).withColumns({
        "item_no": integer(1), "stock": integer(-1),
        "price": F.when(field(-2).rlike(r"^[0-9]+(?:\.[0-9]+)?\z"), field(-2).cast("double"))})
    is_item = (F.size("f") >= 5) & F.col("stock").isNotNull() & F.col("price").isNotNull()
    items = read.where(is_item).select(
        "file_path", "page_no", "line_no", "item_no",
        F.array_join(F.slice("f", F.lit(2), F.size("f") - 4), " ").alias("product"),
        field(-3).alias("category"), "price", "stock")
    return items, read.where(~is_item).select("file_path", "page_no", "line_no", "line")
