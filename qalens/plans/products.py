"""Jobs that bring together what the sources say about a product."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.names import normal_name
from qalens.functions.numbers import nan_to_null
from qalens.session import state_path
from qalens.sources import collection, pdf
from qalens.sources.tables import read_table


def normalized_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per product over all spellings of its name, and those spellings."""
    stored = read_table(spark, folder, "ledger").where("product IS NOT NULL").groupBy("product").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(nan_to_null("sales")).alias("total"))
    return stored.select(normal_name("product").alias("name"), "product", "rows", "total").groupBy("name").agg(
        F.array_sort(F.collect_list("product")).alias("variants"), F.sum("rows").alias("rows"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_sales")).withColumnRenamed("name", "product")


def extract_stock_listings(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """The item lines of all PDF stock listings as a table.

    Lines that begin with a number but are no item are written to ``rejects``,
    by default a new folder among the job states.
    """
    items, broken = pdf.listing_items(read_table(spark, folder, "pdf_pages"))
    broken.write.parquet(rejects or state_path(spark, "rejected-lines", uuid.uuid4().hex))
    return items


def _document_pairs(docs: DataFrame) -> DataFrame:
    """Product and category of the current documents that name both as text."""
    def text(key):
        return F.filter("_fields", lambda f: (f["key"] == key) & (f["kind"] == "STRING"))

    found = collection.with_fields(collection.current_documents(docs).select("body"))
    return found.select(F.try_element_at(text("product"), F.lit(1))["raw"].alias("product"),
                        F.try_element_at(text("category"), F.lit(1))["raw"].alias("category"))


def product_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products with several categories, and how often each source gives each of them."""
    items, _ = pdf.listing_items(read_table(spark, folder, "pdf_pages"))
    sources = {
        "ledger_rows": read_table(spark, folder, "ledger"),
        "catalog_rows": read_table(spark, folder, "catalog"),
        "document_rows": _document_pairs(read_table(spark, folder, "collection_docs")),
        "listing_rows": items,
    }
    pairs = reduce(DataFrame.unionByName, (
        rows.groupBy("product", "category").agg(F.count(F.lit(1)).alias("n")).withColumn("source", F.lit(name))
        for name, rows in sources.items()))
    counts = pairs.select(normal_name("product").alias("product"), normal_name("category").alias("category"),
                          "source", "n").where("product != '' AND category != ''").groupBy(
        "product", "category").agg(*(
            F.coalesce(F.sum(F.when(F.col("source") == name, F.col("n"))), F.lit(0)).alias(name)
            for name in sources))
    several = F.count(F.lit(1)).over(Window.partitionBy("product"))
    return counts.withColumn("_categories", several).where("_categories > 1").drop("_categories")
