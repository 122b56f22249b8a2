"""Tables kept current by merging: only the parts that hold changed rows are written again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.session import materialize

BUCKETS = 64


def bucket_of(col: str) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def upsert_buckets(spark: SparkSession, path: str, updates: DataFrame, batch_id: int,
                   merge) -> None:
    """Merge ``updates`` (carrying ``bucket``) into the bucketed table at ``path``.

    ``merge(current, updates)`` returns the new rows of the touched buckets.
    Buckets that already record this batch are left alone, so replaying a
    batch is harmless; the other buckets are rewritten in one dynamic
    partition overwrite.
    """
    touched = [r[0] for r in updates.select("bucket").distinct().collect()]
    if not touched:
        return
    if path_exists(spark, path):
        current = spark.read.parquet(path).where(F.col("bucket").isin(touched))
        done = {r[0] for r in current.where(F.col("last_batch") >= batch_id)
                .select("bucket").distinct().collect()}
        todo = [b for b in touched if b not in done]
        if not todo:
            return
        current = current.where(F.col("bucket").isin(todo)).drop("last_batch")
        updates = updates.where(F.col("bucket").isin(todo))
    else:
        current = None
    merged = merge(current, updates).withColumn("last_batch", F.lit(batch_id).cast("long"))
    # The merge reads the table it replaces: write from a materialized copy.
    merged = materialize(merged)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
