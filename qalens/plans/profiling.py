"""Column profiles and role inference over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalens.operators import profile as prof
from qalens.sources.tables import read_table

ROLE_TABLES = ("ledger", "catalog")


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile of every ledger column."""
    return prof.profile(read_table(spark, folder, "ledger"))


def approx_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap ledger profile: approximate distinct counts, exact when small."""
    return prof.approx_profile(read_table(spark, folder, "ledger"))


def infer_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Date, category, metric and entity columns of the ledger and the catalogue."""
    rows = []
    for name in ROLE_TABLES:
        roles = prof.column_roles(read_table(spark, folder, name))
        rows.extend((name, role, roles[role]) for role in ("date", "category", "metric", "entity"))
    return spark.createDataFrame(rows, "table_name string, role string, column_name string")


def _profile_sql(columns: list[tuple[str, str]]) -> str:
    from qalens.plans.sales import _sql_parse

    parts = []
    for i, (name, kind) in enumerate(columns):
        value = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if kind == "double" else name
        rate = ("NULL" if kind in ("bigint", "double") else
                f"AVG(CASE WHEN CAST({_sql_parse(name)} AS TIMESTAMP) IS NOT NULL THEN 1.0 ELSE 0.0 END)"
                if kind == "string" else f"AVG(CASE WHEN {name} IS NOT NULL THEN 1.0 ELSE 0.0 END)")
        parts.append(
            f"SELECT '{name}' AS column_name, {i + 1} AS position, "
            f"{'true' if kind in ('bigint', 'double') else 'false'} AS is_numeric, COUNT(*) AS n_rows, "
            f"COUNT(DISTINCT {value}) AS n_distinct, CAST({rate} AS DOUBLE) AS date_rate FROM ledger")
    return " UNION ALL ".join(parts)


LEDGER_COLUMNS = [("row_no", "bigint"), ("source_file", "string"), ("date", "string"),
                  ("product", "string"), ("category", "string"), ("store", "string"),
                  ("units", "bigint"), ("unit_price", "double"), ("sales", "double"),
                  ("loaded_at", "timestamp")]
PROFILE_COLUMNS_SQL = _profile_sql(LEDGER_COLUMNS)
