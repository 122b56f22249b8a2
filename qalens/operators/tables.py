"""Table analytics: totals, averages, counts, rankings and series.

Every operator takes a DataFrame and column names, so the same code answers
questions about the sales export, the catalogue or an uploaded sheet.
Aggregates are plain hash aggregates (partial on the map side, so a hot
group key is combined before the shuffle); rankings plan as a top-n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.functions.numbers import nan_to_null
from qalens.operators.ordering import rank_top, with_ordinal
from qalens.session import materialize


def metric_total(df: DataFrame, metric: str) -> DataFrame:
    """Sum of a metric skipping null and NaN (0 when nothing remains), with counts."""
    v = nan_to_null(metric)
    return df.agg(
        F.coalesce(F.sum(v), F.lit(0.0)).alias("total_sales"),
        F.count(v).alias("counted"),
        F.count(F.lit(1)).alias("rows"),
    )


def metric_average(df: DataFrame, metric: str) -> DataFrame:
    """Mean of a metric over non-null, non-NaN values; null when there are none."""
    v = nan_to_null(metric)
    return df.agg(F.avg(v).alias("avg_sales"), F.count(v).alias("counted"))


def value_counts(df: DataFrame, column: str, n: int, count_name: str = "n") -> DataFrame:
    """Row counts of the ``n`` most frequent non-null values, largest first.

    Ties are ordered by the value (binary order); ``rank`` is 1-based.
    """
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))
    ranked = rank_top(counts, [F.col(count_name).desc(), F.col(column).asc()], n)
    return ranked.select(F.col("rank"), F.col(column), F.col(count_name))


def group_sums(df: DataFrame, key: str, metric: str, total_name: str) -> DataFrame:
    """Per non-null key, the metric summed skipping null and NaN; 0 when all missing."""
    v = nan_to_null(metric) if dict(df.dtypes)[metric] in ("double", "float") else F.col(metric)
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.coalesce(F.sum(v), F.lit(0)).alias(total_name)))


def top_groups(df: DataFrame, key: str, metric: str, n: int = 5, total_name: str = "total",
               largest: bool = True) -> DataFrame:
    """The ``n`` keys with the largest (or smallest) summed metric; ties by key."""
    sums = group_sums(df, key, metric, total_name)
    first = F.col(total_name).desc() if largest else F.col(total_name).asc()
    ranked = rank_top(sums, [first, F.col(key).asc()], n)
    return ranked.select("rank", key, total_name)


def top_rows(df: DataFrame, metric: str, label_cols: list[str], n: int = 5,
             largest: bool = True) -> DataFrame:
    """The ``n`` single rows with the largest (or smallest) metric.

    Null and NaN sort last either way; ties break on the label columns.
    """
    v = nan_to_null(metric)
    staged = df.select(*label_cols, v.alias(metric))
    first = F.col(metric).desc_nulls_last() if largest else F.col(metric).asc_nulls_last()
    ranked = rank_top(staged, [first] + [F.col(c).asc() for c in label_cols], n)
    return ranked.select("rank", *label_cols, metric)


def number_points(points: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Number points ``(x, y)`` from 1 in x then y order, within ``group_cols`` if given.

    The points are stored first: Spark reads them several times to draw the
    ranges of their order, and parsing their dates each time takes longest.
    """
    return with_ordinal(materialize(points), ["x", "y"], "point_no", group_cols=group_cols or [])


def time_series(df: DataFrame, x: str, y: str) -> DataFrame:
    """Points (x, y) without nulls, numbered 1.. in x then y order; no bucketing."""
    pts = df.select(F.col(x).alias("x"), nan_to_null(y).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    return number_points(pts).select("point_no", "x", "y")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [t.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows") for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
