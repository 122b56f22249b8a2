"""Question routing, requested N, intents and column profiles."""

from __future__ import annotations

import os

import pandas as pd

from qalens.operators import profile as prof
from qalens.plans import profiling
from tests.oracle import assert_same


def _questions(folder):
    return pd.read_parquet(os.path.join(folder, "questions.parquet"))


def test_profile_columns_matches_sql(spark, medium_dir):
    assert_same(profiling.profile_columns(spark, medium_dir), medium_dir, profiling.PROFILE_COLUMNS_SQL)


def test_profile_reads_each_value_once(spark):
    rows = [("2024-01-02", 0.0, 1), ("2024-01-02", -0.0, 2), ("x", float("nan"), None), (None, None, 2)]
    table = spark.createDataFrame(rows, "day string, size double, n int")
    found = prof.profile(table)
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [
        ("day", 1, False, 4, 2, 0.5), ("n", 3, True, 4, 2, None), ("size", 2, True, 4, 1, None)]
    assert sorted(map(tuple, prof.profile(table.limit(0)).collect())) == [
        ("day", 1, False, 0, 0, None), ("n", 3, True, 0, 0, None), ("size", 2, True, 0, 0, None)]


def test_approx_profile_exact_when_small(spark, medium_dir):
    exact = {r.column_name: r.n_distinct for r in profiling.profile_columns(spark, medium_dir).collect()}
    for r in profiling.approx_profile_columns(spark, medium_dir).collect():
        if exact[r.column_name] <= 200:
            assert r.n_distinct_approx == exact[r.column_name]
        else:
            assert abs(r.n_distinct_approx - exact[r.column_name]) <= 0.1 * exact[r.column_name]


def test_infer_column_roles(spark, medium_dir):
    got = {(r.table_name, r.role): r.column_name
           for r in profiling.infer_column_roles(spark, medium_dir).collect()}
    assert got == {("ledger", "date"): "date", ("ledger", "category"): "category",
                   ("ledger", "metric"): "sales", ("ledger", "entity"): "product",
                   ("catalog", "date"): "updated_at", ("catalog", "category"): "category",
                   ("catalog", "metric"): "price", ("catalog", "entity"): "product_id"}
