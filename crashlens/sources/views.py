"""SQL namespace over the extract: each table as a temporary view under its short name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crashlens import schema


def register_views(tables: Mapping[str, DataFrame], names: Mapping[str, str] = schema.VIEW_NAMES) -> list[str]:
    """Register each table as a temporary view (``endorse``, ``pp``, ``restrict``, ...).

    Views hold every row unchanged. Column names resolve without regard to case as long as the
    session keeps Spark's default ``spark.sql.caseSensitive=false``.
    """
    registered = []
    for table, df in tables.items():
        view = names.get(table, table)
        df.createOrReplaceTempView(view)
        registered.append(view)
    return registered


def view_row_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """One row per view with the row count a SQL ``count(*)`` over it returns."""
    statement = " UNION ALL ".join(
        f"SELECT '{v}' AS view_name, count(*) AS row_count FROM `{v}`" for v in views
    )
    return spark.sql(statement)


CRASH_SQL_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{schema.VIEW_NAMES[t]}' AS view_name, count(*) AS row_count FROM {t}" for t in schema.TABLES
)
