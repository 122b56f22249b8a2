"""Spark session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "qalens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None,
                  checkpoint_folder: str | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC wall clock.

    On a cluster the master and the checkpoint folder come from the
    submitting environment. A local run names its own ``checkpoint_folder``,
    which is used only where the environment sets none.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    context = spark.sparkContext
    if checkpoint_folder and not spark.conf.get(CHECKPOINT_KEY, None) \
            and context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_folder)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    It is never guessed: a folder local to one machine would hide written
    files from the other machines, so an unset folder is an error.
    """
    context = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(value)
        return value
    if context.getCheckpointDir() is None:
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines share")
    return context.getCheckpointDir()


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path for durable job state (progress logs, stream checkpoints)."""
    return os.path.join(checkpoint_dir(spark), *parts)


def _file_system(spark: SparkSession, path: str):
    """The file system behind a path, and the path as it knows it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def is_folder(spark: SparkSession, path: str) -> bool:
    files, found = _file_system(spark, path)
    return files.getFileStatus(found).isDirectory()


def input_state(spark: SparkSession, paths: Iterable[str], *more: str) -> str:
    """A key for some files as they are now (paths, sizes, change times) and for ``more``."""
    parts = list(more)
    for path in paths:
        files, found = _file_system(spark, path)
        parts.extend(sorted(f"{x.getPath().toString()}:{x.getLen()}:{x.getModificationTime()}"
                            for x in files.listStatus(found)))
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:32]


def _finished(spark: SparkSession, path: str) -> str | None:
    """The first attempt below ``path`` that Spark has marked complete."""
    files, found = _file_system(spark, path)
    attempts = sorted(x.getPath().toString() for x in files.listStatus(found)) if files.exists(found) else []
    return next((x for x in attempts if files.exists(_file_system(spark, f"{x}/_SUCCESS")[1])), None)


def finished_attempts(spark: SparkSession, path: str) -> dict[str, str]:
    """The finished tables of ``finished_once`` in the folders below ``path``, by the folders' names."""
    files, found = _file_system(spark, path)
    names = [x.getPath().getName() for x in files.listStatus(found)] if files.exists(found) else []
    return {name: done for name in names if (done := _finished(spark, f"{path}/{name}"))}


def finished_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The finished table below ``path``, or what ``make`` gives, written there first.

    Each attempt writes a folder of its own and counts once Spark has marked
    it complete, so a job that was stopped is done again and nothing is removed.
    """
    if done := _finished(spark, path):
        return spark.read.parquet(done)
    df = make()
    attempt = os.path.join(path, uuid.uuid4().hex)
    df.write.parquet(attempt)
    return spark.read.schema(df.schema).parquet(attempt)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and continue from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for the tables of one run of a job, under the shared folder."""
    return state_path(spark, name, uuid.uuid4().hex)


def materialize(df):
    """Write ``df`` once to the checkpoint folder and continue from the copy.

    Used where one result feeds several branches or many small jobs, so the
    plan above it runs once and a lost executor does not replay it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
