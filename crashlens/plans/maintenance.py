"""Jobs that maintain the extract: typed ingestion, SQL views, de-duplication and current versions.

Each job writes under a folder it is given (by default a new folder under the session's
``spark.checkpoint.dir``) and returns a small DataFrame describing what it wrote, read back from the
written files so that the description matches the output.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.operators.versions import split_repeats
from crashlens.plans.common import load, run_folder
from crashlens.plans.worded import CURRENT_PERSONS_CTE, CURRENT_UNITS_CTE
from crashlens.sinks.versioned import merge_batch, read_latest
from crashlens.sources.ingest import ingest_tables, read_ingested, unconverted_reason
from crashlens.sources.tables import load_tables, table_sizes
from crashlens.sources.views import register_views, view_row_counts


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- Exact duplicates ---------------------------------------------------------------------------


def remove_exact_duplicates(
    spark: SparkSession, tables: dict[str, DataFrame], output: str, parallelism: int = 3
) -> DataFrame:
    """Write one copy of each distinct row of every table to ``<output>/<table>`` and report
    rows_in, distinct_rows and duplicate_rows per table.

    Rows are equal when every column is equal, NULL matching NULL. The distinct count is read from
    the written copy, so each table is de-duplicated once; tables are written concurrently. Rows
    without a repeat are written where they lie, and only the others are shuffled.
    """

    def dedup(name: str) -> None:
        single, repeated = split_repeats(tables[name])
        single.unionByName(repeated.distinct()).write.mode("overwrite").parquet(f"{output}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for future in [pool.submit(dedup, name) for name in tables]:
            future.result()
    parts = []
    for name, df in tables.items():
        rows_in = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"), F.lit("in").alias("kind"), "n")
        kept = spark.read.schema(df.schema).parquet(f"{output}/{name}").agg(F.count(F.lit(1)).alias("n"))
        parts += [rows_in, kept.select(F.lit(name).alias("table"), F.lit("distinct").alias("kind"), "n")]
    counts = _union_all(parts).groupBy("table").agg(
        F.sum(F.when(F.col("kind") == "in", F.col("n")).otherwise(0)).cast("long").alias("rows_in"),
        F.sum(F.when(F.col("kind") == "distinct", F.col("n")).otherwise(0)).cast("long").alias("distinct_rows"),
    )
    return counts.withColumn("duplicate_rows", F.col("rows_in") - F.col("distinct_rows"))


EXACT_DUPLICATE_REMOVAL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS duplicate_rows"
    for t in schema.TABLES
)


def run_exact_duplicate_removal(spark: SparkSession, root: str) -> DataFrame:
    tables = dict(zip(schema.TABLES, load(spark, root, *schema.TABLES)))
    return remove_exact_duplicates(spark, tables, run_folder(spark, "deduplicated"))


# --- Current versions -------------------------------------------------------------------------------


def upsert_units(spark: SparkSession, path: str, batch: DataFrame, version: int | None = None) -> int:
    """Merge a batch of unit rows into the current-version table at ``path``; returns the batch's number."""
    return merge_batch(spark, path, batch.select(*schema.UNITS.fieldNames()), schema.UNIT_KEY, version=version)


def upsert_persons(spark: SparkSession, path: str, batch: DataFrame, version: int | None = None) -> int:
    """Merge a batch of person rows into the current-version table at ``path``; ties all stay."""
    rows = batch.select(*schema.PRIMARY_PERSON.fieldNames())
    return merge_batch(spark, path, rows, schema.PERSON_KEY, all_ties=True, version=version)


def run_unit_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every vehicle record, merged into a table and read back."""
    (units,) = load(spark, root, "units")
    path = run_folder(spark, "unit_versions")
    upsert_units(spark, path, units)
    return read_latest(spark, path, schema.UNITS, schema.UNIT_KEY)


def run_person_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every person record, merged into a table and read back."""
    (persons,) = load(spark, root, "primary_person")
    path = run_folder(spark, "person_versions")
    upsert_persons(spark, path, persons)
    return read_latest(spark, path, schema.PRIMARY_PERSON, schema.PERSON_KEY, all_ties=True)


UNIT_LATEST_UPSERT_SQL = f"WITH {CURRENT_UNITS_CTE} SELECT * FROM cu"
PERSON_LATEST_UPSERT_SQL = f"WITH {CURRENT_PERSONS_CTE} SELECT * FROM cp"


# --- Ingestion and views --------------------------------------------------------------------------


def run_crash_tables_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed load of the six tables with a quarantine, into a new folder in the work folder."""
    return ingest_tables(spark, root, run_folder(spark, "ingest"))


def run_crash_sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the six views and count each through SQL."""
    tables = dict(zip(schema.TABLES, load(spark, root, *schema.TABLES)))
    return view_row_counts(spark, register_views(tables))


CRASH_TABLES_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows_read, "
    f"count(*) FILTER (WHERE CRASH_ID IS NOT NULL{' AND coalesce(TOT_INJRY_CNT, 0) >= 0 AND coalesce(DEATH_CNT, 0) >= 0' if t in ('units', 'primary_person') else ''}) AS rows_loaded, "
    f"count(*) FILTER (WHERE NOT (CRASH_ID IS NOT NULL{' AND coalesce(TOT_INJRY_CNT, 0) >= 0 AND coalesce(DEATH_CNT, 0) >= 0' if t in ('units', 'primary_person') else ''})) AS rows_quarantined "
    f"FROM {t}"
    for t in schema.TABLES
)



def column_figures(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, and for text the empty strings and the characters of all values.

    Two copies of an extract with the same figures hold the same amount of everything, so this tells what a
    load has lost or changed. One pass over each table.
    """
    parts = []
    for name, df in tables.items():
        figures = []
        for column, dtype in df.dtypes:
            value, text = F.col(f"`{column}`"), dtype == "string"
            figures.append(F.struct(
                F.lit(column).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(value.isNull()).alias("nulls"),
                (F.count_if(value == "") if text else F.lit(None).cast("long")).alias("empty_strings"),
                (F.coalesce(F.sum(F.length(value)), F.lit(0)) if text else F.lit(None)).cast("long").alias("characters"),
            ))
        parts.append(df.agg(F.array(*figures).alias("figures")).select(F.lit(name).alias("table"), F.inline("figures")))
    return _union_all(parts)


def load_csv_extract(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Load the six tables from ``<root>/<table>.csv`` into typed tables under ``output``; returns their column figures.

    Columns are matched by the header's names. Every row loads unchanged unless a value doesn't convert to its
    column's type; such rows are in ``<output>/quarantine`` with the reason.
    """
    ingest_tables(spark, root, output, "csv", unconverted_reason)
    return column_figures({name: read_ingested(spark, output, name) for name in schema.TABLES})


def run_dataset_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the six tables with their declared types and report their row counts."""
    return table_sizes(load_tables(spark, root))


DATASET_LOAD_SQL = " UNION ALL ".join(f"SELECT '{t}' AS \"table\", count(*) AS rows FROM {t}" for t in schema.TABLES)


def run_sql_views(spark: SparkSession, root: str) -> DataFrame:
    """A SQL statement over the registered views, with column names in another case."""
    tables = dict(zip(schema.TABLES, load(spark, root, *schema.TABLES)))
    register_views(tables)
    return spark.sql(
        "SELECT prsn_gndr_id AS PRSN_GNDR_ID, count(*) AS persons FROM pp "
        "WHERE Crash_id IS NOT NULL GROUP BY prsn_gndr_id"
    )


SQL_VIEWS_SQL = "SELECT PRSN_GNDR_ID, count(*) AS persons FROM primary_person GROUP BY 1"
