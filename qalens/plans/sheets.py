"""Table analytics over uploaded CSV sheets, and the dated series of all tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.dates import coerce_timestamp
from qalens.functions.numbers import nan_to_null
from qalens.operators import profile as prof
from qalens.operators.tables import number_points
from qalens.session import materialize, state_path
from qalens.sources import csv_sheets, typed_sheets
from qalens.sources.tables import read_table

TOP_N = 5

#: Numbers that only label rows.
LABELS = {"ledger": ("row_no",), "catalog": ("product_id",)}


def _records(spark: SparkSession, folder: str) -> DataFrame:
    records, _ = csv_sheets.parse_sheets(read_table(spark, folder, "csv_lines"))
    return materialize(records)


def type_csv_sheets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The type of every column of every sheet.

    The sheets' records are written with typed values to ``out``, by default a
    new folder among the job states.
    """
    fields = typed_sheets.header_fields(_records(spark, folder))
    types = materialize(typed_sheets.column_types(fields).drop("n_distinct"))
    typed_sheets.typed_fields(fields, types).write.parquet(
        out or state_path(spark, "typed-sheets", uuid.uuid4().hex))
    return types.select("file_path", "column_no", "column_name", "type", "records", "missing")


def summarise_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Total, average and five largest entities (or records) of every sheet's metric."""
    records = _records(spark, folder)
    types = typed_sheets.column_types(typed_sheets.header_fields(records))
    roles = materialize(typed_sheets.sheet_roles(types).drop("columns"))

    def field(role):
        return F.try_element_at("values", F.col(f"{role}.column_no"))

    measured = records.join(roles.where("metric IS NOT NULL"), "file_path").select(
        "file_path", F.col("entity").isNotNull().alias("named"), (F.col("record_no") - 1).alias("position"),
        field("entity").alias("label"), typed_sheets.as_double(field("metric"), F.col("metric.type")).alias("value"))
    totals = measured.groupBy("file_path").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
                                               F.avg("value").alias("average"))
    entities = measured.where("named AND label IS NOT NULL").groupBy("file_path", "label").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")).withColumn("position", F.lit(0).cast("bigint"))
    rows = measured.where("NOT named").select(
        "file_path", F.col("position").cast("string").alias("label"), "value", "position")
    order = Window.partitionBy("file_path").orderBy(F.col("value").desc_nulls_last(), "position", "label")
    top = entities.unionByName(rows).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= TOP_N).groupBy("file_path").agg(
        F.array_sort(F.collect_list(F.struct("rank", "label", "value"))).alias("top"))
    none = F.when(F.col("metric").isNotNull(), F.array())
    return roles.join(totals, "file_path", "left").join(top, "file_path", "left").select(
        "file_path", "records", F.col("category.column_name").alias("category_column"),
        F.col("metric.column_name").alias("metric_column"), F.col("entity.column_name").alias("entity_column"),
        "total", "average", F.coalesce("top.label", none.cast("array<string>")).alias("top_labels"),
        F.coalesce("top.value", none.cast("array<double>")).alias("top_values"))


def _table_points(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table = read_table(spark, folder, name)
    date = prof.column_roles(table)["date"]
    x = F.col(date)
    if dict(table.dtypes)[date] == "string":
        x = coerce_timestamp(x)
    metrics = [f.name for f in table.schema.fields if isinstance(f.dataType, prof.NUMERIC_TYPES)
               and f.name != date and f.name not in LABELS[name]]
    values = F.array(*(F.struct(F.lit(m).alias("metric"), nan_to_null(m).alias("y")) for m in metrics))
    # Dates are parsed once a row, not once a value.
    return table.select(x.cast("timestamp_ntz").alias("x"), values.alias("values")).select(
        F.lit(name).alias("table_name"), "x", F.inline("values"))


def _sheet_points(spark: SparkSession, folder: str) -> DataFrame:
    records = _records(spark, folder)
    roles = typed_sheets.sheet_roles(typed_sheets.column_types(typed_sheets.header_fields(records)))
    dated = roles.where("date IS NOT NULL").select("file_path", "date", F.filter(
        "columns", lambda c: (c["type"] != "string") & (c["column_no"] != F.col("date.column_no"))).alias("metrics"))
    return records.join(dated, "file_path").select(
        F.col("file_path").alias("table_name"), "values",
        coerce_timestamp(F.try_element_at("values", F.col("date.column_no"))).alias("x"),
        "metrics").select("table_name", "values", "x", F.explode("metrics").alias("m")).select(
        "table_name", "x", F.col("m.column_name").alias("metric"),
        nan_to_null(typed_sheets.as_double(F.try_element_at("values", F.col("m.column_no")),
                                           F.col("m.type"))).alias("y"))


def trend_points(spark: SparkSession, folder: str) -> DataFrame:
    """The points of every trend: one dated series per table or sheet and metric."""
    parts = [*(_table_points(spark, folder, name) for name in LABELS), _sheet_points(spark, folder)]
    points = reduce(DataFrame.unionByName, parts).where("x IS NOT NULL AND y IS NOT NULL")
    return number_points(points, ["table_name", "metric"]).select("table_name", "metric", "point_no", "x", "y")
