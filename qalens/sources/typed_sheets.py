"""Column types and roles of uploaded CSV sheets, whose fields arrive as text.

Everything is worked out for all sheets at once. A sheet's columns are
combined on the map side, so one very long sheet does not end in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalens.operators.profile import roles_from_profile

INTEGER = r"^ *[+-]?[0-9]+ *\z"
NUMBER = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
BOOLEAN = ("true", "True", "TRUE", "false", "False", "FALSE")
ROLES = ("date", "category", "metric", "entity")


def header_fields(records: DataFrame) -> DataFrame:
    """One row per record and header field: ``file_path, record_no, column_no, column_name, value``.

    A field that the record lacks is null, and one beyond the header is left out.
    """
    return records.select("file_path", "record_no", "values",
                          F.posexplode("names").alias("_at", "column_name")).select(
        "file_path", "record_no", (F.col("_at") + 1).alias("column_no"), "column_name",
        F.try_element_at("values", F.col("_at") + 1).alias("value"))


def column_types(fields: DataFrame) -> DataFrame:
    """``type`` of every column of every sheet, with its records, missing and distinct values.

    The type is the first of integer, number, boolean and string that fits all
    values; only a column without gaps can be boolean, and one without any
    value is a number.
    """
    value = F.col("value")
    whole = F.when(value.isNotNull(), value.rlike(INTEGER) & F.trim(value).try_cast("bigint").isNotNull())
    found = fields.groupBy("file_path", "column_no").agg(
        F.any_value("column_name").alias("column_name"),
        F.count(F.lit(1)).alias("records"), F.count_if(value.isNull()).alias("missing"),
        F.bool_and(whole).alias("_integer"), F.bool_and(value.rlike(NUMBER)).alias("_number"),
        F.bool_and(value.isin(*BOOLEAN)).alias("_boolean"),
        F.count_distinct(value).alias("n_distinct"))
    kind = (F.when(F.col("records") == F.col("missing"), "number")
            .when(F.col("_integer"), "integer").when(F.col("_number"), "number")
            .when(F.col("_boolean") & (F.col("missing") == 0), "boolean").otherwise("string"))
    return found.select("file_path", "column_no", "column_name", kind.alias("type"), "records",
                        "missing", "n_distinct")


def as_double(value: Column, kind: Column) -> Column:
    """A field's text as a number by the type of its column; true counts as 1, text is null."""
    return (F.when(kind == "boolean", (F.lower(value) == "true").cast("double"))
            .when(kind != "string", F.trim(value).try_cast("double")))


def typed_fields(fields: DataFrame, types: DataFrame) -> DataFrame:
    """Every field in the column of its type: ``integer``, ``number``, ``boolean`` or ``string``."""
    value, kind = F.col("value"), F.col("type")
    return fields.join(types.select("file_path", "column_no", "type"), ["file_path", "column_no"]).select(
        "file_path", "record_no", "column_no", "column_name", "type",
        F.when(kind == "integer", F.trim(value).try_cast("bigint")).alias("integer"),
        F.when(kind == "number", F.trim(value).try_cast("double")).alias("number"),
        F.when(kind == "boolean", F.lower(value) == "true").alias("boolean"),
        F.when(kind == "string", value).alias("string"))


@F.udf(T.StructType([T.StructField(role, T.IntegerType()) for role in ROLES]))
def _role_columns(columns):
    """The column numbers of a sheet's roles, from one small list per sheet."""
    found = roles_from_profile([
        {"column_name": c["column_name"], "position": c["column_no"], "is_numeric": c["type"] != "string",
         "is_temporal": False, "n_distinct": c["n_distinct"]} for c in columns])
    first = {}
    for c in columns:
        first.setdefault(c["column_name"], c["column_no"])
    return tuple(first.get(found[role]) for role in ROLES)


def sheet_roles(types: DataFrame) -> DataFrame:
    """Per sheet its ``columns`` in order and, for each role, the column that plays it.

    A role is a struct of ``column_no, column_name, type``, null where the
    sheet has no such column.
    """
    sheets = types.groupBy("file_path").agg(
        F.max("records").alias("records"),
        F.array_sort(F.collect_list(F.struct("column_no", "column_name", "type", "n_distinct"))).alias("columns"))
    placed = sheets.withColumn("_roles", _role_columns("columns"))
    return placed.select("file_path", "records", "columns", *(
        F.try_element_at("columns", F.col(f"_roles.{role}")).alias(role) for role in ROLES))
