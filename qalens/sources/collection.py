"""Document-collection exports: one JSON document per row.

Bodies are parsed strictly, in Arrow batches: top-level fields keep their
stored order, and numbers the text they were written with (``1.50``), which
Spark's own JSON functions rewrite.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.operators.ordering import with_ordinal


DEFAULT_DOC_LIMIT = 5_000
MAX_DOC_LIMIT = 50_000
BODIES_AT_ONCE = 256
FIELDS = "array<struct<field_no:int,key:string,raw:string,kind:string,json:string>>"


class _Number(str):
    """A JSON number as it is written."""


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def _compact(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _kind(value) -> str:
    for kind, name in ((_Number, "NUMBER"), (str, "STRING"), (bool, "BOOLEAN"), (dict, "OBJECT"), (list, "ARRAY")):
        if isinstance(value, kind):
            return name
    return "VOID"


def parse_fields(body: str | None) -> list[dict] | None:
    """Number, key, text, type and JSON text of each top-level field; None unless ``body`` is one object."""
    try:
        found = json.loads(body or "", parse_float=_Number, parse_int=_Number, parse_constant=_refuse)
        if not isinstance(found, dict):
            return None
        return [{"field_no": i, "key": k, "raw": v if isinstance(v, str) else _compact(v), "kind": _kind(v),
                 "json": _compact(v)} for i, (k, v) in enumerate(found.items(), 1)]
    except (ValueError, RecursionError):
        return None


def field_arrays(bodies: pa.Array) -> pa.Array:
    """``parse_fields`` of each body, a few at a time: parsed fields take many times the memory of their text."""
    kind = pa.list_(pa.struct([("field_no", pa.int32()), *((name, pa.string()) for name in ("key", "raw", "kind", "json"))]))
    return pa.concat_arrays([pa.array(map(parse_fields, bodies.slice(i, BODIES_AT_ONCE).to_pylist()), kind)
                             for i in range(0, max(len(bodies), 1), BODIES_AT_ONCE)])


def _fields(body: Column) -> Column:
    @F.arrow_udf(FIELDS)
    def parse(bodies: pa.Array) -> pa.Array:
        return field_arrays(bodies)

    return parse(body)


def with_fields(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``_fields`` (null for bodies that are not a JSON object)."""
    return docs.withColumn("_fields", _fields(F.col(body_col)))


def _value_json(f: Column) -> Column:
    kind = f["kind"]
    return (F.when(kind == "VOID", F.lit("null"))
            .when(kind == "STRING", f["json"])
            .otherwise(f["raw"]))


def _value_text(f: Column) -> Column:
    kind = f["kind"]
    oid = F.get_json_object(f["raw"], "$.$oid")
    return (F.when((f["key"] == "_id") & kind.startswith("OBJECT") & oid.isNotNull(), oid)
            .when(kind == "VOID", F.lit("None"))
            .when(kind == "BOOLEAN", F.when(f["raw"] == "true", "True").otherwise("False"))
            .otherwise(f["raw"]))


def scan_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Top-level fields of every valid document, and the invalid bodies.

    Returns ``(fields, invalid)``: ``fields`` has ``doc_key, exported_at,
    field_no, field_name, value_json``; ``invalid`` has ``doc_key,
    collection, exported_at, reason``.
    """
    parsed = with_fields(docs)
    fields = parsed.where(F.col("_fields").isNotNull()).select(
        "doc_key", "exported_at", F.explode("_fields").alias("f")).select(
        "doc_key", "exported_at", F.col("f.field_no").alias("field_no"),
        F.col("f.key").alias("field_name"), _value_json(F.col("f")).alias("value_json"))
    invalid = parsed.where(F.col("_fields").isNull()).select(
        "doc_key", "collection", "exported_at", F.lit("invalid_json").alias("reason"))
    return fields, invalid


def rendered_text(fields_col: str) -> Column:
    """``key=value`` lines, one per top-level field in stored order."""
    lines = F.transform(fields_col, lambda f: F.concat(f["key"], F.lit("="), _value_text(f)))
    return F.array_join(lines, "\n")


def document_text(docs: DataFrame) -> DataFrame:
    """Each valid document as ``key=value`` lines in stored field order.

    Adds ``text``; rows whose body is not a JSON object are dropped.
    """
    parsed = with_fields(docs)
    return parsed.where(F.col("_fields").isNotNull()).withColumn(
        "text", rendered_text("_fields")).drop("_fields")


def current_documents(docs: DataFrame) -> DataFrame:
    """Per ``doc_key`` the latest export, with the number of export rows.

    Rows equal in ``(doc_key, exported_at)`` are copies, so ``max_by`` needs
    no tie-break. Partial aggregation keeps a much re-exported key cheap.
    """
    return docs.groupBy("doc_key").agg(
        F.max_by(F.struct("collection", "body", "exported_at"), "exported_at").alias("_latest"),
        F.count(F.lit(1)).alias("versions"),
    ).select("doc_key", "_latest.collection", "_latest.body", "_latest.exported_at", "versions")


def field_changes(docs: DataFrame) -> DataFrame:
    """The top-level fields that each export of a document changed, with old and new JSON value.

    Copies count once, and bodies that are not a JSON object are passed over.
    A field that one of the two bodies lacks has a null value there.
    """
    exports = with_fields(docs.select("doc_key", "exported_at", "body").dropDuplicates(["doc_key", "exported_at"])) \
        .where("_fields IS NOT NULL").select("doc_key", "exported_at", F.map_from_entries(
            F.transform("_fields", lambda f: F.struct(f["key"], _value_json(f)))).alias("new"))
    before = Window.partitionBy("doc_key").orderBy("exported_at")
    pairs = exports.select("*", F.lag("exported_at").over(before).alias("previous_at"),
                           F.lag("new").over(before).alias("old")).where("previous_at IS NOT NULL")
    return pairs.select("*", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new"))).alias("field_name")) \
        .select("doc_key", "exported_at", "previous_at", "field_name",
                F.try_element_at("old", F.col("field_name")).alias("old_value"),
                F.try_element_at("new", F.col("field_name")).alias("new_value")) \
        .where("NOT old_value <=> new_value")


def latest_documents(rows: DataFrame, *more_keys: str) -> DataFrame:
    """One row per document from rows of ``current_documents``: the latest export, and all versions."""
    return rows.groupBy("doc_key", *more_keys).agg(
        F.max_by(F.struct("collection", "body", "exported_at"), "exported_at").alias("_l"),
        F.sum("versions").alias("versions")).select(
        "doc_key", "_l.collection", "_l.body", "_l.exported_at", "versions", *more_keys)


def merge_documents(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Current documents (with their ``bucket``) after ``updates``, the latest export of each winning."""
    return latest_documents(updates if current is None else current.unionByName(updates), "bucket")


def clamp_limit(n: int) -> int:
    """Document limits are clamped to 1..50,000."""
    return max(1, min(int(n), MAX_DOC_LIMIT))


def first_documents(docs: DataFrame, n: int = DEFAULT_DOC_LIMIT) -> DataFrame:
    """The first ``n`` export rows of each collection in (exported_at, doc_key, body) order.

    Positions come from ranges of equal depth (see ``operators.ordering``), so a
    collection or day holding most of the rows is numbered by many tasks; ``row_number() <= n`` over the collection would
    send every row of a collection to one task once ``n`` is above Spark's
    group-limit threshold.
    """
    n = clamp_limit(n)
    numbered = with_ordinal(docs.select("collection", "doc_key", "exported_at", "body"),
                            ["exported_at", "doc_key", "body"], "position",
                            group_cols=["collection"])
    return numbered.where(F.col("position") <= n).select(
        "collection", F.col("position").cast("int").alias("position"), "doc_key", "exported_at")


def read_documents(spark: SparkSession, location: str, file_format: str) -> DataFrame:
    """``body`` of every document stored at ``location``: JSON lines, or Parquet with that column."""
    if file_format == "jsonl":
        return spark.read.text(location).withColumnRenamed("value", "body")
    if file_format == "parquet":
        return spark.read.parquet(location).select("body")
    raise ValueError(f"unknown format of a collection: {file_format}")


def load_locations(spark: SparkSession, locations: list[tuple[str, str, str]]) -> tuple[DataFrame, DataFrame]:
    """Documents of several collections, each given as name, location and format.

    Returns ``(documents, rejected)``: ``collection, doc_id, text`` of every
    JSON object, and ``collection, body`` of all else. A location without any
    document is an error.
    """
    parsed = None
    for name, location, file_format in locations:
        found = with_fields(read_documents(spark, location, file_format))
        if found.where("_fields IS NOT NULL").isEmpty():
            raise ValueError(f"no documents of collection {name} in {location}")
        named = found.select(F.lit(name).alias("collection"), "body", "_fields")
        parsed = named if parsed is None else parsed.union(named)
    if parsed is None:
        raise ValueError("no collection to load")
    key = F.try_element_at(F.filter("_fields", lambda f: f["key"] == "_id"), F.lit(1))
    documents = parsed.where("_fields IS NOT NULL").withColumn("_id", key).select(
        "collection", F.when(F.col("_id").isNotNull(), _value_text(F.col("_id"))).alias("doc_id"),
        rendered_text("_fields").alias("text"))
    return documents, parsed.where("_fields IS NULL").select("collection", "body")
