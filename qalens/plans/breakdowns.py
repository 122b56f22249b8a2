"""Sales answers by store and by period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.dates import coerce_timestamp
from qalens.functions.numbers import nan_to_null
from qalens.functions.text import WHITESPACE_CLASS
from qalens.plans.sales import PREPARE_SALES_TABLE_SQL
from qalens.sources.tables import read_table

MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december")

DAY = r"(?U)(?<!\w)([0-9]{4}-[0-9]{2}-[0-9]{2})(?!\w)"
MONTH = (rf"(?U)(?<!\w)in{WHITESPACE_CLASS}+({'|'.join(MONTHS)})(?!\w)"
         rf"(?:{WHITESPACE_CLASS}+([0-9]{{4}})(?!\w))?")


def answer_sales_questions_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Total, average and rank from both ends of every store that sales rows name.

    The ranks are taken over one row per store.
    """
    sales = nan_to_null("sales")
    totals = read_table(spark, folder, "ledger").where("store IS NOT NULL").groupBy("store").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(sales), F.lit(0.0)).alias("total_sales"),
        F.avg(sales).alias("average_sales"))
    stores = read_table(spark, folder, "stores").groupBy("store").agg(
        F.min(F.struct("store_id", "region", "opened")).alias("about"))
    return totals.join(stores, "store", "left").select(
        "store", "about.store_id", "about.region", "about.opened", "rows", "total_sales", "average_sales",
        F.row_number().over(Window.orderBy(F.desc("total_sales"), "store")).alias("top_rank"),
        F.row_number().over(Window.orderBy("total_sales", "store")).alias("bottom_rank"))


ANSWER_SALES_QUESTIONS_BY_STORE_SQL = """
WITH totals AS (
  SELECT store, count(*) AS rows, coalesce(sum(sales) FILTER (NOT isnan(sales)), 0.0) AS total_sales,
         avg(sales) FILTER (NOT isnan(sales)) AS average_sales
  FROM ledger WHERE store IS NOT NULL GROUP BY store
), named AS (
  SELECT * FROM stores QUALIFY row_number() OVER (PARTITION BY store ORDER BY store_id) = 1
)
SELECT store, store_id, region, opened, rows, total_sales, average_sales,
       row_number() OVER (ORDER BY total_sales DESC, store) AS top_rank,
       row_number() OVER (ORDER BY total_sales, store) AS bottom_rank
FROM totals LEFT JOIN named USING (store)
"""


def asked_period(question: Column) -> Column:
    """The day, month of a year, or month of every year that a question names, else null."""
    text = F.lower(question)
    name, year = F.regexp_extract(text, MONTH, 1), F.regexp_extract(text, MONTH, 2)
    month = F.lpad(F.array_position(F.array(*map(F.lit, MONTHS)), name).cast("string"), 2, "0")
    return (F.when(text.rlike(DAY), F.regexp_extract(text, DAY, 1))
            .when(year != "", F.concat(year, F.lit("-"), month)).when(name != "", month))


def answer_period_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Total and average sales of the day or month that each question about the ledger names."""
    asked = read_table(spark, folder, "table_questions").where("table_name = 'ledger'").select(
        "question_id", asked_period(F.col("question")).alias("period")).where("period IS NOT NULL")
    day = coerce_timestamp("date").cast("date").cast("string")
    days = read_table(spark, folder, "ledger").select(day.alias("day"), nan_to_null("sales").alias("sales")) \
        .where("day IS NOT NULL").groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.count("sales").alias("valued"), F.sum("sales").alias("total"))
    periods = days.select(F.explode(F.array(
        "day", F.substring("day", 1, 7), F.substring("day", 6, 2))).alias("period"), "rows", "valued", "total") \
        .groupBy("period").agg(F.sum("rows").alias("rows"), F.sum("valued").alias("valued"),
                               F.sum("total").alias("total"))
    return asked.join(periods, "period", "left").select(
        "question_id", "period", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("total", F.lit(0.0)).alias("total_sales"),
        F.try_divide("total", "valued").alias("average_sales"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month, category and region of the store, in every combination and with all subtotals.

    ``level`` names the columns that a row is for; the others hold ``all``. A
    sales row without a value for one of them is missing at that level only.
    Subtotals are made from the totals of the finest level, so the sales
    export itself is grouped once.
    """
    by = ["month", "category", "region"]
    regions = read_table(spark, folder, "stores").groupBy("store").agg(F.min_by("region", "store_id").alias("region"))
    finest = (read_table(spark, folder, "ledger")
              .groupBy(F.date_format(coerce_timestamp("date"), "yyyy-MM").alias("month"), "category", "store")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(nan_to_null("sales")).alias("sales"))
              .join(regions, "store", "left"))
    sums = [F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales")]
    used = {c: F.grouping(c) == 0 for c in by}
    level = F.concat_ws("+", *[F.when(used[c], c) for c in by]).alias("level")
    parts = finest.cube(*by).agg(level, *sums, *[used[c].alias(f"by_{c}") for c in by]).where("level <> ''")
    for c in by:
        parts = parts.where(F.col(c).isNotNull() | ~F.col(f"by_{c}"))
    columns = ["level", *by, "rows", "total_sales"]
    parts = parts.withColumns({c: F.when(F.col(f"by_{c}"), F.col(c)).otherwise("all") for c in by}).select(columns)
    # Of no sales at all there is a total, too.
    return parts.union(finest.agg(*sums).select(F.lit("total"), *[F.lit("all")] * 3, "rows", "total_sales"))


SALES_CUBE_SQL = f"""
WITH named AS (
  SELECT store, region FROM stores QUALIFY row_number() OVER (PARTITION BY store ORDER BY store_id) = 1
), sold AS (
  SELECT strftime(sale_date, '%Y-%m') AS month, category, region, sales
  FROM ({PREPARE_SALES_TABLE_SQL}) LEFT JOIN named USING (store)
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(sold.month) = 0 THEN 'month' END,
                                 CASE WHEN grouping(sold.category) = 0 THEN 'category' END,
                                 CASE WHEN grouping(sold.region) = 0 THEN 'region' END), ''), 'total') AS level,
       CASE WHEN grouping(sold.month) = 0 THEN sold.month ELSE 'all' END AS month,
       CASE WHEN grouping(sold.category) = 0 THEN sold.category ELSE 'all' END AS category,
       CASE WHEN grouping(sold.region) = 0 THEN sold.region ELSE 'all' END AS region,
       count(*) AS rows, coalesce(sum(sales), 0.0) AS total_sales
FROM sold GROUP BY CUBE (sold.month, sold.category, sold.region)
HAVING (grouping(sold.month) = 1 OR sold.month IS NOT NULL)
   AND (grouping(sold.category) = 1 OR sold.category IS NOT NULL)
   AND (grouping(sold.region) = 1 OR sold.region IS NOT NULL)
"""
