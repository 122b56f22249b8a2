"""Jobs over the sales export (``ledger``) and the product catalogue.

Each job takes the session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their own names; the test suite runs them in DuckDB
as an independent check.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from qalens.functions.dates import coerce_timestamp
from qalens.functions.numbers import float_text, format_general, nan_to_null
from qalens.operators import tables as ops
from qalens.operators.ordering import with_ordinal
from qalens.session import new_folder, stored
from qalens.sources.tables import read_table

log = logging.getLogger(__name__)

# SQL helpers shared by the reference statements below.
SQL_WS = (r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
          r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
SQL_STRIP = "regexp_replace(@, '^" + SQL_WS + "+|" + SQL_WS + "+$', '', 'g')"
SQL_PARSE_DATE = (
    "CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d') "
    "WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({t}, '%m/%d/%Y') "
    "WHEN regexp_full_match({t}, '\\d{{8}}') THEN try_strptime({t}, '%Y%m%d') END"
)


def _sql_parse(col: str) -> str:
    return SQL_PARSE_DATE.format(t=SQL_STRIP.replace("@", col))


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger")


# ---------------------------------------------------------------- typed table

def coerce_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row's typed-in date parsed to a timestamp, or null."""
    led = _ledger(spark, folder)
    parsed = coerce_timestamp("date")
    return led.select("source_file", "row_no", "date", parsed.alias("parsed")).withColumn(
        "ok", F.col("parsed").isNotNull())


COERCE_DATES_SQL = (
    "SELECT source_file, row_no, date, parsed, parsed IS NOT NULL AS ok FROM ("
    "SELECT source_file, row_no, date, CAST(" + _sql_parse("date") + " AS TIMESTAMP) AS parsed "
    "FROM ledger)"
)


def prepare_sales_frame(ledger: DataFrame) -> DataFrame:
    """The typed sales table: parsed sale date, NaN made null, text kept as stored."""
    return ledger.select(
        "source_file", "row_no", "date",
        coerce_timestamp("date").alias("sale_date"),
        "product", "category", "store", "units",
        nan_to_null("unit_price").alias("unit_price"),
        nan_to_null("sales").alias("sales"),
    )


def prepare_sales_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The typed sales table every table analytic reads, written as a new table at ``out``.

    Logs how many rows it has and how many of their dates do not parse.
    """
    sales, counts = write_sales_table(prepare_sales_frame(_ledger(spark, folder)), out or new_folder(spark, "sales"))
    log.info("sales table: %(rows)d rows, %(unparsed_dates)d without a date that parses", counts)
    return sales


def write_sales_table(sales: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the typed sales table and count its rows and unparsed dates on the way."""
    seen = Observation()
    counted = sales.observe(seen, F.count(F.lit(1)).alias("rows"),
                            F.count(F.when(F.col("sale_date").isNull(), 1)).alias("unparsed_dates"))
    return stored(counted, path), seen.get


PREPARE_SALES_TABLE_SQL = (
    "SELECT source_file, row_no, date, CAST(" + _sql_parse("date") + " AS TIMESTAMP) AS sale_date, "
    "product, category, store, units, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END "
    "AS unit_price, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales FROM ledger"
)


# ---------------------------------------------------------------- aggregates

def metric_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total of ledger sales, skipping null and NaN, with value and row counts."""
    return ops.metric_total(_ledger(spark, folder), "sales")


METRIC_TOTAL_SQL = (
    "SELECT COALESCE(SUM(v), 0.0) AS total_sales, COUNT(v) AS counted, COUNT(*) AS rows FROM "
    "(SELECT CASE WHEN isnan(sales) THEN NULL ELSE sales END AS v FROM ledger)"
)


def metric_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of ledger sales over non-null, non-NaN values."""
    return ops.metric_average(_ledger(spark, folder), "sales")


METRIC_AVERAGE_SQL = (
    "SELECT AVG(v) AS avg_sales, COUNT(v) AS counted FROM "
    "(SELECT CASE WHEN isnan(sales) THEN NULL ELSE sales END AS v FROM ledger)"
)

RAW_TABLES = ("ledger", "catalog", "collection_docs", "pdf_pages", "csv_lines", "questions")


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every raw input table, nulls and repeated rows included."""
    return ops.row_counts({t: read_table(spark, folder, t) for t in RAW_TABLES})


ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows FROM {t}" for t in RAW_TABLES)


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the 50 most frequent sales categories (pie chart input)."""
    return ops.value_counts(_ledger(spark, folder), "category", 50, "n")


def _value_counts_sql(table: str, col: str, n: int, count_name: str) -> str:
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {count_name} DESC, {col} ASC) AS INTEGER) AS rank, "
        f"{col}, {count_name} FROM (SELECT {col}, COUNT(*) AS {count_name} FROM {table} "
        f"WHERE {col} IS NOT NULL GROUP BY {col}) ORDER BY {count_name} DESC, {col} ASC LIMIT {n}"
    )


CATEGORY_DISTRIBUTION_SQL = _value_counts_sql("ledger", "category", 50, "n")


def count_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the 30 most frequent sales categories (bar chart input)."""
    return ops.value_counts(_ledger(spark, folder), "category", 30, "n_rows")


COUNT_BY_CATEGORY_SQL = _value_counts_sql("ledger", "category", 30, "n_rows")


def count_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the 30 most frequent product names, names compared exactly."""
    return ops.value_counts(_ledger(spark, folder), "product", 30, "n")


COUNT_BY_PRODUCT_SQL = _value_counts_sql("ledger", "product", 30, "n")


# ---------------------------------------------------------------- rankings

def top_products_by_sales(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` products with the largest summed sales."""
    return ops.top_groups(_ledger(spark, folder), "product", "sales", n, "total_sales", True)


def bottom_products_by_sales(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` products with the smallest summed sales."""
    return ops.top_groups(_ledger(spark, folder), "product", "sales", n, "total_sales", False)


def _group_rank_sql(table, key, metric, total, n, direction, metric_expr=None):
    m = metric_expr or f"CASE WHEN isnan({metric}) THEN NULL ELSE {metric} END"
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {total} {direction}, {key} ASC) AS INTEGER) AS rank, "
        f"{key}, {total} FROM (SELECT {key}, COALESCE(SUM({m}), 0) AS {total} FROM {table} "
        f"WHERE {key} IS NOT NULL GROUP BY {key}) ORDER BY {total} {direction}, {key} ASC LIMIT {n}"
    )


TOP_PRODUCTS_BY_SALES_SQL = _group_rank_sql("ledger", "product", "sales", "total_sales", 5, "DESC")
BOTTOM_PRODUCTS_BY_SALES_SQL = _group_rank_sql("ledger", "product", "sales", "total_sales", 5, "ASC")


def top_products_by_stock(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` catalogue product names with the largest summed stock."""
    cat = read_table(spark, folder, "catalog")
    return ops.top_groups(cat, "product", "stock", n, "total_stock", True)


TOP_PRODUCTS_BY_STOCK_SQL = _group_rank_sql(
    "catalog", "product", "stock", "total_stock", 5, "DESC", metric_expr="stock")


def top_sales_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` single ledger rows with the largest sales, missing values last."""
    return ops.top_rows(_ledger(spark, folder), "sales", ["source_file", "row_no"], n, True)


def bottom_sales_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` single ledger rows with the smallest sales, missing values last."""
    return ops.top_rows(_ledger(spark, folder), "sales", ["source_file", "row_no"], n, False)


def _row_rank_sql(direction: str, n: int = 5) -> str:
    order = f"sales {direction} NULLS LAST, source_file ASC, row_no ASC"
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, source_file, row_no, "
        f"sales FROM (SELECT source_file, row_no, CASE WHEN isnan(sales) THEN NULL ELSE sales END "
        f"AS sales FROM ledger) ORDER BY {order} LIMIT {n}"
    )


TOP_SALES_ROWS_SQL = _row_rank_sql("DESC")
BOTTOM_SALES_ROWS_SQL = _row_rank_sql("ASC")


# ---------------------------------------------------------------- series

def sales_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Sales points (parsed date, sales) sorted by date then sales, numbered from 1."""
    led = _ledger(spark, folder)
    return ops.time_series(led.select(coerce_timestamp("date").alias("d"), "sales"), "d", "sales")


SALES_TIME_SERIES_SQL = (
    "SELECT row_number() OVER (ORDER BY x, y) AS point_no, x, y FROM ("
    "SELECT CAST(" + _sql_parse("date") + " AS TIMESTAMP) AS x, "
    "CASE WHEN isnan(sales) THEN NULL ELSE sales END AS y FROM ledger) WHERE x IS NOT NULL "
    "AND y IS NOT NULL"
)


def source_order_series(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed trend: date text and sales in export order, numbered from 1."""
    led = _ledger(spark, folder).select(
        "source_file", "row_no", F.col("date").alias("x"), nan_to_null("sales").alias("y"))
    numbered = with_ordinal(led, ["source_file", "row_no"], "point_no")
    return numbered.select("point_no", "source_file", "row_no", "x", "y")


SOURCE_ORDER_SERIES_SQL = (
    "SELECT row_number() OVER (ORDER BY source_file, row_no) AS point_no, source_file, row_no, "
    "date AS x, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS y FROM ledger"
)


# ---------------------------------------------------------------- text

LEDGER_TEXT_COLUMNS = ("date", "product", "category", "store", "units", "unit_price", "sales")


def ledger_line(ledger: DataFrame) -> DataFrame:
    """Each ledger row as one ``name=value | name=value`` line (nulls and NaN as nan)."""
    parts = []
    for name in LEDGER_TEXT_COLUMNS:
        if name in ("unit_price", "sales"):
            value = float_text(F.col(name))
        else:
            value = F.coalesce(F.col(name).cast("string"), F.lit("nan"))
        parts.append(F.concat(F.lit(name + "="), value))
    return ledger.select("source_file", "row_no", F.concat_ws(" | ", *parts).alias("line"))


def ledger_rows_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row rendered as one text line for retrieval over the sales table."""
    return ledger_line(_ledger(spark, folder))


def _sql_float(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 'nan' ELSE CAST({col} AS VARCHAR) END"


LEDGER_ROWS_TO_TEXT_SQL = (
    "SELECT source_file, row_no, concat_ws(' | ', "
    + ", ".join(
        f"'{c}=' || " + (_sql_float(c) if c in ("unit_price", "sales")
                         else f"COALESCE(CAST({c} AS VARCHAR), 'nan')")
        for c in LEDGER_TEXT_COLUMNS)
    + ") AS line FROM ledger"
)


# ---------------------------------------------------------------- charts

def _pack_chart(ranked: DataFrame, chart: str, kind: str, label: str, value: str,
                title: DataFrame | None, summary_prefix, value_format: str) -> DataFrame:
    pts = ranked.select(
        F.col("rank"), F.col(label).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
        format_general(F.col(value).cast("double"), F.lit(value_format)).alias("text"))
    packed = pts.agg(F.array_sort(F.collect_list(F.struct("rank", "label", "value", "text")))
                     .alias("pts"))
    k = F.size("pts")
    pairs = F.array_join(F.transform("pts", lambda p: F.concat(p["label"], F.lit(": "), p["text"])),
                         ", ")
    return packed.select(
        F.lit(chart).alias("chart"), F.lit(kind).alias("kind"),
        title(k).alias("title"),
        F.transform("pts", lambda p: p["label"]).alias("x"),
        F.transform("pts", lambda p: p["value"]).alias("y"),
        F.concat(summary_prefix(k), pairs).alias("summary"),
    )


def chart_payloads(sales: DataFrame, metric: str = "sales", entity: str = "product",
                   category: str = "category", n: int = 5) -> DataFrame:
    """Chart payloads (aligned labels and values, title, summary) for the top
    entities by metric and for the category distribution."""
    top = ops.top_groups(sales, entity, metric, n, "total", True)
    dist = ops.value_counts(sales, category, 50, "n")
    top_chart = _pack_chart(
        top, "top_products", "bar", entity, "total",
        lambda k: F.concat(F.lit("Top "), k.cast("string"), F.lit(f" by {metric}")),
        lambda k: F.concat(F.lit("Top "), k.cast("string"), F.lit(f" by {metric}: ")), "g")
    dist_chart = _pack_chart(
        dist, "category_distribution", "pie", category, "n",
        lambda k: F.lit(f"{category} distribution"),
        lambda k: F.concat(F.lit(f"Distribution by {category} (top "), k.cast("string"),
                           F.lit(" values): ")), ".0f")
    return top_chart.unionByName(dist_chart)


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Bar chart of the top products by sales and pie chart of the categories."""
    return chart_payloads(_ledger(spark, folder))
