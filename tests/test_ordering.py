"""Row numbers over orders in which one day, instant or group holds most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from qalens.operators.ordering import with_ordinal
from qalens.operators.tables import number_points


def test_hot_instant_is_numbered_by_many_tasks(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 7)).alias("source"),
        F.when(F.col("id") % 2 == 0, 5).otherwise(F.col("id") % 11).alias("at"),
        F.sha2(F.col("id").cast("string"), 256).alias("key"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = with_ordinal(rows, ["at", "key"], "position", ["source"]).withColumn("task", F.spark_partition_id())
        got = numbered.toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = got.sort_values(["source", "at", "key"]).groupby("source").cumcount() + 1
    assert (got["position"] == want.sort_index()).all()
    assert len(got) == 20_000
    assert got.groupby("task").size().max() < 20_000 / 4


def test_no_rows_and_repeated_rows(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("b", 2)], "source string, at int")
    found = sorted((r.source, r.position) for r in with_ordinal(rows, ["at"], "position", ["source"]).collect())
    assert found == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    assert with_ordinal(rows.limit(0), ["at"], "position").count() == 0


def test_points_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def slow(x):
        made.add(1)
        return x % 7

    points = spark.range(500).select(slow("id").alias("x"), F.col("id").alias("y"))
    assert number_points(points).count() == 500
    assert made.value == 500
