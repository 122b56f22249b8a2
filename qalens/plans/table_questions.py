"""Answers to questions that name the table they are about.

The sales export, the catalogue and all uploaded sheets are read as one
table of cells: a row per record and number column, with the record's entity
and category. Which columns a question means is data that is joined to it, so
all questions about all tables are answered by one plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.dates import coerce_timestamp
from qalens.functions.numbers import nan_to_null
from qalens.operators import profile as prof
from qalens.plans.questions import (DATE_WORDS, LOW_WORDS, TOP_WORDS, any_text, any_word, format_value, intent_expr,
                                    normalized, requested_n_expr)
from qalens.plans.sheets import LABELS
from qalens.session import materialize
from qalens.sources import csv_sheets, typed_sheets
from qalens.sources.tables import read_table

#: Texts that ask for something other than a ranking.
OTHER_TEXTS = ("trend", "timeline", "evolution", "distribution", "breakdown", "proportion of", "share of", "split by",
               "pie")
SHARES, BARS = 50, 30
RANK_PARTS = 32
POINTS = "array<struct<rank:int,label:string,value:double,text:string>>"


def _stored_table(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The columns and the cells of a stored table."""
    table = read_table(spark, folder, name).drop(*LABELS[name])
    roles = prof.column_roles(table)
    metrics = [f.name for f in table.schema.fields if isinstance(f.dataType, prof.NUMERIC_TYPES)
               and f.name != roles["date"]]
    columns = table.agg(F.count("*").alias("records")).select(
        F.lit(name).alias("table_name"), "records", F.array(*map(F.lit, metrics)).cast("array<string>").alias("metrics"),
        *(F.lit(roles[role]).cast("string").alias(role) for role in typed_sheets.ROLES))
    text = lambda role: (F.col(roles[role]) if roles[role] else F.lit(None)).cast("string")
    cells = table.select(
        F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("position"), text("entity").alias("entity"),
        text("category").alias("category"), coerce_timestamp(text("date")).isNotNull().alias("dated"),
        F.array(*(F.struct(F.lit(m).alias("metric"), nan_to_null(m).alias("value")) for m in metrics)).alias("numbers"))
    return columns, cells


def _sheets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The columns and the cells of all uploaded sheets that have records."""
    records = materialize(csv_sheets.parse_sheets(read_table(spark, folder, "csv_lines"))[0])
    roles = materialize(typed_sheets.sheet_roles(typed_sheets.column_types(typed_sheets.header_fields(records))))
    numbers = F.filter("columns", lambda c: (c["type"] != "string") & ~c["column_no"].eqNullSafe(F.col("date.column_no")))
    roles = roles.withColumn("numbers", numbers)
    columns = roles.select(F.col("file_path").alias("table_name"), "records",
                           F.transform("numbers", lambda c: c["column_name"]).alias("metrics"),
                           *(F.col(f"{role}.column_name").alias(role) for role in typed_sheets.ROLES))
    field = lambda no: F.try_element_at("values", no)
    cells = records.join(roles.drop("records", "columns", "metric"), "file_path").select(
        F.col("file_path").alias("table_name"), (F.col("record_no") - 1).alias("position"),
        field(F.col("entity.column_no")).alias("entity"), field(F.col("category.column_no")).alias("category"),
        coerce_timestamp(field(F.col("date.column_no"))).isNotNull().alias("dated"),
        F.transform("numbers", lambda c: F.struct(
            c["column_name"].alias("metric"),
            nan_to_null(typed_sheets.as_double(field(c["column_no"]), c["type"])).alias("value"))).alias("numbers"))
    return columns, cells


def named_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The columns of every table with their roles, and its cells.

    ``columns`` has ``table_name, records, metrics`` (its number columns in
    order) and the columns ``date, category, metric, entity``. ``cells`` has a row
    per record: ``table_name, position, entity, category, dated, numbers``.
    """
    parts = [*(_stored_table(spark, folder, name) for name in LABELS), _sheets(spark, folder)]
    return tuple(reduce(DataFrame.unionByName, side) for side in zip(*parts))


def _metric(q: Column) -> Column:
    """The leftmost number column of which a part of the name stands in the question, else the table's own."""
    part = lambda name: F.exists(F.split(F.lower(name), "[_ ]+"), lambda t: (F.length(t) >= 3) & F.contains(q, t))
    return F.coalesce(F.get(F.filter("metrics", part), F.lit(0)), F.col("metric"))


def rankings(asked: DataFrame, columns: DataFrame, cells: DataFrame) -> DataFrame:
    """The first ``n`` entities, or records where a table has none, for each distinct ranking that is asked for.

    ``asked`` has ``table_name, metric, largest, n``. Each ranking is made once,
    however many questions ask for it, and parts of a table are ranked before
    they meet in one task. What is asked for is small, a few rows a table, and goes
    to where the values are: one table can hold most of them. Returns the keys and ``points``.
    """
    keys = ["table_name", "metric", "largest"]
    asked = asked.where("metric IS NOT NULL").distinct()
    deepest = asked.groupBy(*keys).agg(F.max("n").alias("deepest"))
    wanted = deepest.select("table_name", "metric").distinct().join(
        columns.select("table_name", F.col("entity").isNotNull().alias("named")), "table_name")
    values = cells.select("table_name", "position", "entity", F.inline("numbers")).join(
        F.broadcast(wanted), ["table_name", "metric"])
    entities = values.where("named AND entity IS NOT NULL").groupBy("table_name", "metric", F.col("entity").alias("label")).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("value")).withColumn("position", F.lit(0).cast("bigint"))
    records = values.where("NOT named").select(
        "table_name", "metric", F.col("position").cast("string").alias("label"), F.col("value").cast("double"), "position")
    order = [F.when(F.col("largest"), -F.col("value")).otherwise(F.col("value")).asc_nulls_last(), "position", "label"]
    part = F.pmod(F.xxhash64("label"), F.lit(RANK_PARTS))
    ranked = entities.unionByName(records).join(F.broadcast(deepest), ["table_name", "metric"])
    for spread in ([*keys, part], keys):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*spread).orderBy(*order))) \
            .where(F.col("rank") <= F.col("deepest"))
    text = F.coalesce(format_value(F.col("value"), "g"), F.lit("no value"))
    lists = ranked.withColumn("text", text).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("rank", "label", "value", "text"))).alias("all"))
    return asked.join(lists, keys).select(*keys, "n", F.slice("all", F.lit(1), F.col("n")).alias("points"))


def _questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "table_questions").select("question_id", "table_name", "question")


def answer_ranking_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The highest or lowest entities, or single records, of the table that each ranking question names."""
    columns, cells = named_tables(spark, folder)
    columns = materialize(columns)
    q = F.lower("question")
    top = any_word(q, TOP_WORDS)
    asked = _questions(spark, folder).where(
        (top | any_word(q, LOW_WORDS)) & ~any_word(q, DATE_WORDS) & ~any_text(q, OTHER_TEXTS)).select(
        "question_id", "table_name", q.alias("q"), top.alias("largest"),
        F.when(top, requested_n_expr(q)).otherwise(requested_n_expr(F.replace(q, F.lit("bottom"), F.lit("top")))).alias("n"))
    asked = asked.join(columns, "table_name", "left").select(
        "question_id", "table_name", "largest", "n", _metric(F.col("q")).alias("metric"), "entity")
    keys = ["table_name", "metric", "largest", "n"]
    found = rankings(asked.select(*keys), columns, cells)
    none = F.when(F.col("metric").isNotNull(), F.array())
    return asked.join(found, keys, "left").select(
        "question_id", "metric", F.when(F.col("metric").isNotNull(), F.col("entity")).alias("entity"),
        F.coalesce("points.label", none.cast("array<string>")).alias("labels"),
        F.coalesce("points.value", none.cast("array<double>")).alias("values"))


def answer_questions_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """A sentence and a chart for every question about a named table, or the reason why there is none.

    Line charts name their series; the points are those of ``sheets.trend_points``.
    """
    columns, cells = named_tables(spark, folder)
    columns = materialize(columns)
    q = normalized(F.col("question"))
    asked = _questions(spark, folder).withColumn("q", q).join(columns, "table_name", "left") \
        .withColumn("metric", _metric(F.col("q"))) \
        .withColumn("intent", F.when(F.col("records").isNotNull(), intent_expr(
            F.col("q"), F.col("date").isNotNull(), F.col("category").isNotNull(), F.col("metric")))) \
        .withColumn("largest", F.when(F.col("intent").isin("top", "bottom"), F.col("intent") == "top")) \
        .withColumn("n", F.when(F.col("largest"), requested_n_expr(F.col("q")))
                    .when(~F.col("largest"), requested_n_expr(F.replace("q", F.lit("bottom"), F.lit("top")))))
    asked = materialize(asked.drop("metrics", "q", "question"))

    totals = cells.select("table_name", "dated", F.inline("numbers")).groupBy("table_name", "metric").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("total"), F.avg("value").alias("average"),
        F.count(F.when(F.col("dated"), F.col("value"))).alias("dates"))
    place = F.row_number().over(Window.partitionBy("table_name").orderBy(F.desc("value"), "label"))
    shares = (cells.where("category IS NOT NULL").groupBy("table_name", F.col("category").alias("label"))
              .agg(F.count("*").cast("double").alias("value")).withColumn("rank", place).where(F.col("rank") <= SHARES)
              .withColumn("text", F.col("value").cast("bigint").cast("string"))
              .groupBy("table_name").agg(F.array_sort(F.collect_list(F.struct("rank", "label", "value", "text"))).alias("shares")))
    keys = ["table_name", "metric", "largest", "n"]
    ranked = rankings(asked.where("largest IS NOT NULL").select(*keys), columns, cells)
    found = (asked.join(totals, ["table_name", "metric"], "left").join(shares, "table_name", "left")
             .join(ranked, keys, "left"))

    intent = F.col("intent")
    points = (F.when(intent.isin("top", "bottom"), F.coalesce("points", F.array().cast(POINTS)))
              .when(intent == "distribution", F.coalesce("shares", F.array().cast(POINTS)))
              .when(intent == "count_by_category", F.slice(F.coalesce("shares", F.array().cast(POINTS)), 1, BARS)))
    found = found.withColumn("points", points)
    count = F.size("points").cast("string")
    say = lambda text: F.format_string(text, F.col("metric"))
    listed = F.array_join(F.transform("points", lambda p: F.concat(p["label"], F.lit(": "), p["text"])), ", ")
    title = (F.when(intent == "top", F.concat(F.lit("Top "), count, F.lit(" by "), "metric"))
             .when(intent == "bottom", F.concat(F.lit("Lowest "), count, F.lit(" by "), "metric"))
             .when(intent == "distribution", F.concat("category", F.lit(" distribution")))
             .when(intent == "count_by_category", F.concat(F.lit("Count by "), "category"))
             .when(intent.isin("trend", "date_series"), F.concat("metric", F.lit(" by "), "date")))
    answer = (
        F.when(intent.isin("top", "bottom", "distribution", "count_by_category"), F.concat(title, F.lit(": "), listed))
        .when(intent.isin("trend", "date_series"), F.concat(title, F.lit(" ("), F.col("dates").cast("string"), F.lit(" points).")))
        .when((intent == "average") & F.col("average").isNotNull(),
              F.concat(say("Average %s is "), format_value(F.col("average"), ".4g"), F.lit(".")))
        .when(intent == "total", F.concat(say("Total %s is "), format_value(F.col("total"), ".4g"), F.lit(".")))
        .when(intent.isin("row_count", "total_rows"), F.concat(F.lit("Row count: "), F.col("records").cast("string"), F.lit("."))))
    reason = (F.when(F.col("table_name").isNull(), "The question names no table.")
              .when(F.col("records").isNull(), "There is no such table with records.")
              .when(intent.isNull(), "The question asks for nothing that this table can tell.")
              .when(F.col("answer").isNull(), "The table has no values for it."))
    chart = (F.when(intent.isin("top", "bottom", "count_by_category"), "bar").when(intent == "distribution", "pie")
             .when(intent.isin("trend", "date_series"), "line"))
    return found.withColumn("answer", answer).select(
        "question_id", "table_name", "intent", F.when(title.isNull() | ~intent.isin("distribution", "count_by_category"),
                                                      F.col("metric")).alias("metric"),
        "answer", reason.alias("reason"), chart.alias("chart_type"), title.alias("chart_title"),
        F.col("points.label").alias("x"), F.col("points.value").alias("y"))
