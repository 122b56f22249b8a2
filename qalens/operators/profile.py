"""Column profiles and column roles of a table.

The profile counts each column's values, then looks at the distinct ones: per
column, numeric or not, how many there are and the share of rows that read as dates. The
roles (date, category, metric, entity) follow from names, types and the
profile; the profile is one row per column, so it is the only thing that
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalens.functions.dates import coerce_timestamp

# Name hints per role, tried in this order; a hint matches as a substring
# of the lower-cased column name with '_' read as a space.
DATE_HINTS = ("date", "time", "timestamp", "month", "year", "day")
CATEGORY_HINTS = ("category", "type", "segment", "group", "class", "department")
METRIC_HINTS = ("sales", "revenue", "price", "stock", "quantity", "qty", "amount", "value",
                "total", "units")
ENTITY_HINTS = ("product", "item", "name", "sku", "title", "region", "store", "customer")

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)
TEMPORAL_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)
EXACT_BELOW = 200


def _value(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return F.when(F.isnan(c), F.lit(None)).otherwise(c)
    return c


def _as_text(field: T.StructField):
    """A column's value as a text that differs wherever the value does."""
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return (_value(field) + F.lit(0.0)).cast("string")  # -0.0 is 0.0
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(_value(field)).cast("string")  # local times can repeat
    return F.hex(_value(field)) if isinstance(field.dataType, T.BinaryType) else _value(field).cast("string")


def _date_rate(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return F.avg(coerce_timestamp(c).isNotNull().cast("double"))
    if isinstance(field.dataType, TEMPORAL_TYPES):
        return F.avg(c.isNotNull().cast("double"))
    return F.lit(None).cast("double")


def _reshape(df: DataFrame, stats: DataFrame, distinct_name: str) -> DataFrame:
    fields = df.schema.fields
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(isinstance(f.dataType, NUMERIC_TYPES)).alias("is_numeric"),
                 F.col("_n_rows").alias("n_rows"), F.col(f"_d{i}").cast("long").alias(distinct_name),
                 F.col(f"_r{i}").alias("date_rate"))
        for i, f in enumerate(fields)])
    return stats.select(F.inline(rows))


def profile(df: DataFrame) -> DataFrame:
    """Exact profile: ``column_name, position, is_numeric, n_rows, n_distinct, date_rate``.

    Each distinct value is read as a date once, however many rows have it.
    """
    fields = df.schema.fields
    texts = [i for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]
    values = df.select(F.posexplode(F.array(*map(_as_text, fields))).alias("i", "value"))
    counts = values.groupBy("i", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("dated", F.when(
        F.col("i").isin(texts), coerce_timestamp("value").isNotNull()).otherwise(F.col("value").isNotNull()))
    n_rows = F.sum(F.when(F.col("i") == 0, F.col("n")))
    stats = counts.agg(
        F.coalesce(n_rows, F.lit(0)).alias("_n_rows"),
        *[F.count(F.when(F.col("i") == i, F.col("value"))).alias(f"_d{i}") for i in range(len(fields))],
        *[(F.sum(F.when(F.col("i") == i, F.when(F.col("dated"), F.col("n")).otherwise(0))) / n_rows
           if i in texts or isinstance(f.dataType, TEMPORAL_TYPES) else F.lit(None).cast("double")).alias(f"_r{i}")
          for i, f in enumerate(fields)])
    return _reshape(df, stats, "n_distinct")


def approx_profile(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Cheap profile with approximate distinct counts, exact where they are small.

    One pass computes HyperLogLog counts for every column (no row
    expansion); a second pass counts exactly only the columns whose estimate
    is near or below 200, so the 2..200 category test sees exact numbers.
    """
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("_n_rows"),
                   *[F.approx_count_distinct(_value(f), rsd).alias(f"_d{i}")
                     for i, f in enumerate(fields)],
                   *[_date_rate(f).alias(f"_r{i}") for i, f in enumerate(fields)])
    first = stats.first()
    small = [i for i, _ in enumerate(fields) if first[f"_d{i}"] <= EXACT_BELOW * 1.5]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(_value(fields[i])).alias(f"_e{i}") for i in small]).first()
        exact = {i: row[f"_e{i}"] for i in small}
    # One row per column, built from the single aggregate row.
    rows = [(f.name, i + 1, isinstance(f.dataType, NUMERIC_TYPES), int(first["_n_rows"]),
             int(exact.get(i, first[f"_d{i}"])), first[f"_r{i}"]) for i, f in enumerate(fields)]
    return df.sparkSession.createDataFrame(rows, PROFILE_SCHEMA.replace("n_distinct", "n_distinct_approx"))


PROFILE_SCHEMA = ("column_name string, position int, is_numeric boolean, n_rows bigint, "
                  "n_distinct bigint, date_rate double")


def _norm(name: str) -> str:
    return name.lower().replace("_", " ")


def roles_from_profile(rows: list, distinct_key: str = "n_distinct") -> dict[str, str | None]:
    """Date, category, metric and entity columns from profile rows (position order).

    Rows carry ``column_name, is_numeric, date_rate`` (non-null only for
    string and temporal columns), ``is_temporal`` and the distinct count.
    """
    cols = sorted(rows, key=lambda r: r["position"])

    def by_hints(hints, ok):
        for hint in hints:
            for r in cols:
                if ok(r) and hint in _norm(r["column_name"]):
                    return r["column_name"]
        return None

    date = by_hints(DATE_HINTS, lambda r: True)
    if date is None:
        date = next((r["column_name"] for r in cols if r["is_temporal"]), None)
    category = by_hints(CATEGORY_HINTS, lambda r: r["column_name"] != date)
    if category is None:
        best = None
        for r in cols:
            nd = r[distinct_key]
            if r["column_name"] == date or r["is_numeric"] or nd is None or not 2 <= nd <= 200:
                continue
            if best is None or nd < best[0]:
                best = (nd, r["column_name"])
        category = best[1] if best else None
    metric = by_hints(METRIC_HINTS, lambda r: r["is_numeric"])
    if metric is None:
        metric = next((r["column_name"] for r in cols if r["is_numeric"]), None)
    entity = by_hints(ENTITY_HINTS, lambda r: r["column_name"] not in (date, metric))
    if entity is None:
        entity = next((r["column_name"] for r in cols if r["column_name"] not in (date, metric)
                       and not r["is_numeric"] and (r[distinct_key] or 0) >= 2), None)
    return {"date": date, "category": category, "metric": metric, "entity": entity}


def column_roles(df: DataFrame) -> dict[str, str | None]:
    """Roles of ``df``'s columns, from their names and types where these settle them.

    Only a category or entity that no name hints at needs distinct counts, and
    with them a pass over the table.
    """
    named = roles_from_profile([
        {"column_name": f.name, "position": i, "is_numeric": isinstance(f.dataType, NUMERIC_TYPES),
         "is_temporal": isinstance(f.dataType, TEMPORAL_TYPES), "n_distinct": None}
        for i, f in enumerate(df.schema.fields)])
    if named["category"] and named["entity"]:
        return named
    temporal = {f.name for f in df.schema.fields if isinstance(f.dataType, TEMPORAL_TYPES)}
    rows = [dict(r.asDict(), is_temporal=r["column_name"] in temporal)
            for r in approx_profile(df).collect()]
    return roles_from_profile(rows, "n_distinct_approx")
