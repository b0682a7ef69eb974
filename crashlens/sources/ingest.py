"""Typed ingestion of the raw extract with a quarantine for malformed rows.

The raw files are read without type inference, columns are bound to the declared schema by name,
and each row is checked: a row is malformed when its crash id is missing, when an injury or death
count is negative, or when any value does not convert to its column's type. Malformed rows go to a
quarantine table with the table name, the reason and the raw row as JSON; all other rows are loaded as
they are, repeats included. Sentinel text stays text, and no value turns into NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.sinks.files import CSV_READ, read_result
from crashlens.sources.tables import cast_by_name, dtype_name, table_path

_COUNTS = ("TOT_INJRY_CNT", "DEATH_CNT")
_QUARANTINE = "reason string, record string"


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The table as stored: text columns for CSV, the file's own types otherwise."""
    path = table_path(root, name, fmt)
    if fmt == "csv":
        return spark.read.options(**CSV_READ).csv(path)
    return spark.read.format(fmt).load(path)


def _column(df: DataFrame, name: str) -> str | None:
    for c in df.columns:
        if c.upper() == name:
            return c
    return None


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    return F.coalesce(*[F.when(condition, F.lit(reason)) for condition, reason in checks], F.lit(None).cast("string"))


def unconverted_reason(raw: DataFrame, name: str) -> Column:
    """NULL for a row of table ``name`` whose values all convert to their columns' types, else the first that does not."""
    checks, stored = [], dict(raw.dtypes)
    for field in schema.SCHEMAS[name].fields:
        column = _column(raw, field.name)
        if column and stored[column] != field.dataType.simpleString():
            value = F.col(f"`{column}`")
            kind = dtype_name(field.dataType)
            article = "an" if kind[0] in "aeiou" else "a"
            checks.append((value.isNotNull() & value.try_cast(field.dataType).isNull(), f"{field.name} is not {article} {kind}"))
    return _first_reason(checks)


def malformed_reason(raw: DataFrame, name: str) -> Column:
    """NULL for a good row of table ``name``, else the first reason it is malformed."""
    crash = _column(raw, "CRASH_ID")
    if crash is None:
        return F.lit("no CRASH_ID column")
    checks = [(F.col(f"`{crash}`").isNull(), "CRASH_ID is NULL")]
    for count in _COUNTS:
        if column := _column(raw, count):
            checks.append((F.col(f"`{column}`").try_cast("int") < 0, f"{count} is negative"))
    return F.coalesce(_first_reason(checks), unconverted_reason(raw, name))


def split_rows(tagged: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Typed good rows and quarantined rows (table, reason, record) of a table tagged with ``_reason``."""
    good = cast_by_name(tagged.where(F.col("_reason").isNull()).drop("_reason"), name)
    raw_cols = [c for c in tagged.columns if c != "_reason"]
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table"),
        F.col("_reason").alias("reason"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in raw_cols])).alias("record"),
    )
    return good, bad


def ingest_table(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split one raw table into typed good rows and quarantined rows."""
    return split_rows(raw.withColumn("_reason", malformed_reason(raw, name)), name)


def ingest_tables(
    spark: SparkSession,
    root: str,
    output: str,
    fmt: str = "parquet",
    reason: Callable[[DataFrame, str], Column] = malformed_reason,
) -> DataFrame:
    """Ingest the six tables from ``root`` into typed Parquet tables under ``output``.

    Writes ``<output>/tables/<name>`` and ``<output>/quarantine/table=<name>``, replacing earlier
    runs, and returns per table rows_read, rows_loaded and rows_quarantined. ``reason`` says which
    rows to set apart; with ``unconverted_reason`` all rows load whose values convert. The malformed
    rows are counted while the good ones are written, and only a table that has some is read again for
    them, so nothing of it is kept in memory. The loaded and quarantined counts are taken from the
    written tables.
    """
    counts = []
    for name in schema.TABLES:
        raw = read_raw(spark, root, name, fmt)
        seen = Observation()
        tagged = raw.withColumn("_reason", reason(raw, name)).observe(seen, F.count("_reason").alias("malformed"))
        good, bad = split_rows(tagged, name)
        good.write.mode("overwrite").parquet(f"{output}/tables/{name}")
        if not seen.get["malformed"]:
            bad = bad.limit(0)
        bad.drop("table").write.mode("overwrite").parquet(f"{output}/quarantine/table={name}")
        for kind, df in (
            ("read", raw),
            ("loaded", spark.read.schema(good.schema).parquet(f"{output}/tables/{name}")),
            ("quarantined", spark.read.schema(_QUARANTINE).parquet(f"{output}/quarantine/table={name}")),
        ):
            counts.append(df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table"), F.lit(kind).alias("kind"), "n"
            ))
    union = counts[0]
    for part in counts[1:]:
        union = union.unionByName(part)

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).cast("long")

    return union.groupBy("table").agg(
        total("read").alias("rows_read"),
        total("loaded").alias("rows_loaded"),
        total("quarantined").alias("rows_quarantined"),
    )


def read_ingested(spark: SparkSession, output: str, name: str) -> DataFrame:
    """One typed table written by ``ingest_tables``."""
    return read_result(spark, f"{output}/tables/{name}", schema.SCHEMAS[name], "parquet")
