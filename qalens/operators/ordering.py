"""Order-dependent numbering without single-task windows.

Positions, running totals and dense line numbers depend on a total order.
A plain ``row_number()`` over an unpartitioned window, or over a window
partitioned by a hot key (one file or collection holding a third of all
rows), sorts that whole input in one task. Here the order is cut into ranges
instead: each task counts within its range, and the small table of the
ranges' totals says where each begins.

Positions use ranges of equal depth that Spark draws from the order key
itself, so half of all rows may fall on one day or one instant. Running
totals use ranges given as an expression of the order key (``line_no div
65536``). Both store the rows once, as each is needed for the totals and for
the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalens.session import materialize

_BUCKET = "_range_bucket"


def running_totals(df: DataFrame, order_cols: Sequence[str], totals: dict[str, Column],
                   bucket: Sequence[Column], group_cols: Sequence[str] = ()) -> DataFrame:
    """Add an inclusive running sum for each ``name -> numeric Column`` in ``totals``.

    Sums run over ``order_cols`` (ascending) within ``group_cols``; group keys
    must be non-null. ``bucket`` gives range expressions that never decrease
    along the order (such as ``line_no div 65536`` or the day of a
    timestamp). Rows tied on the whole order key are summed in an arbitrary
    but consistent order.
    """
    group_cols = list(group_cols)
    value_names = {name: f"_v_{i}" for i, name in enumerate(totals)}
    bucket_names = [f"{_BUCKET}{i}" for i in range(len(bucket))]
    staged = df.select("*", *(c.alias(name) for c, name in zip(bucket, bucket_names)))
    for name, col in totals.items():
        staged = staged.withColumn(value_names[name], col.cast("long"))
    staged = materialize(staged)

    part_keys = bucket_names + group_cols
    per_range = staged.groupBy(*part_keys).agg(
        *[F.sum(v).alias(v) for v in value_names.values()])
    before = Window.partitionBy(*group_cols).orderBy(*bucket_names).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *part_keys,
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_off")
          for v in value_names.values()])
    joined = staged.join(offsets, part_keys, "inner")
    inside = Window.partitionBy(*part_keys).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = joined
    for name, v in value_names.items():
        out = out.withColumn(name, F.col(f"{v}_off") + F.sum(v).over(inside))
    drop = bucket_names + list(value_names.values()) + [f"{v}_off" for v in value_names.values()]
    return out.drop(*drop)


def with_ordinal(df: DataFrame, order_cols: Sequence[str], name: str,
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """Number rows 1, 2, ... in ``order_cols`` order, within ``group_cols`` if given.

    Group keys must be non-null. Rows tied on the whole order key are numbered
    in an arbitrary order, which is stored and so stays the same.
    """
    keys = [*group_cols, *order_cols]
    # Ids count up within a task; the bits above the 33rd are the task's number.
    placed = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("_place", F.monotonically_increasing_id())
                         .withColumn("_range", F.shiftright("_place", 33)))
    ranges = placed.groupBy("_range", *group_cols).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select("_range", *group_cols, (
        F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(shifts, ["_range", *group_cols]).withColumn(
        name, F.col("_place") + F.col("_shift")).select(*[c for c in df.columns if c != name], name)


def width_bucket(col: str, width: int) -> Column:
    """Range expression for an integer order key: consecutive runs of ``width``."""
    return F.floor(F.col(col) / F.lit(width))


def rank_top(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows in ``order`` and number them 1..n.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject (a per-partition
    top-n, then a merge of at most n rows per partition); the window that
    numbers the survivors sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
