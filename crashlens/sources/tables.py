"""Readers for the crash extract.

Tables are loaded lazily: nothing is read until an analysis runs an action, and Parquet scans only
read the columns and row groups a plan needs. CSV input is read as text and cast by column name,
because a partial CSV schema would bind by position.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schema
from crashlens.sinks.files import CSV_READ


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table under ``root``: ``<root>/<name>.<fmt>`` (a file or a folder)."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def csv_scan(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Read a CSV file or folder with a header line.

    With ``infer`` the column types are inferred, which costs an extra pass over the data and can
    turn an all-digit ZIP column into numbers; without it every column stays text.
    """
    return spark.read.option("header", True).option("escape", '"').option("inferSchema", infer).csv(path)


def dtype_name(dtype: T.DataType) -> str:
    """What a reader of messages calls a column type."""
    return "integer" if isinstance(dtype, T.IntegralType) else dtype.typeName()


def cast_by_name(df: DataFrame, table: str, lenient: bool = True) -> DataFrame:
    """Give the known columns of ``table`` their declared types, matching columns by name.

    Columns are matched without regard to case. Unknown extra columns pass through unchanged and
    missing known columns are not invented. With ``lenient`` a value that does not convert becomes
    NULL; without, it fails the job with a message that names column and value.
    """
    declared = {f.name.upper(): f for f in schema.SCHEMAS[table].fields}
    cols = []
    for name, dtype in df.dtypes:
        field = declared.get(name.upper())
        if field is None or dtype == field.dataType.simpleString():
            cols.append(F.col(f"`{name}`").alias(field.name if field else name))
        elif lenient:
            cols.append(F.col(f"`{name}`").try_cast(field.dataType).alias(field.name))
        else:
            text, value = F.col(f"`{name}`"), F.col(f"`{name}`").try_cast(field.dataType)
            refused = F.raise_error(F.concat(F.lit(f"{table}.{field.name} holds no {dtype_name(field.dataType)}: "), text.cast("string")))
            cols.append(F.when(text.isNotNull() & value.isNull(), refused).otherwise(value).alias(field.name))
    return df.select(*cols)


def read_path(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Load extract table ``name`` from an explicit file or folder ``path`` with its declared types.

    A text value that does not convert fails the job that reads it; ``sources.ingest`` sets such rows apart instead.
    """
    if fmt in ("parquet", "orc"):
        return spark.read.schema(schema.SCHEMAS[name]).format(fmt).load(path)
    if fmt == "csv":
        raw = spark.read.options(**CSV_READ).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return cast_by_name(raw, name, lenient=False)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Load one extract table with its declared column types.

    Parquet and ORC are read with the declared schema, which binds columns by name and skips the
    footer scan that schema inference would run over every file. JSON is cast by name; CSV is read
    as text so that sentinels, ZIP codes with leading zeros and empty strings survive, then cast by
    name. Columns outside the declared schema are left out; ``sources.ingest`` keeps them.
    """
    return read_path(spark, table_path(root, name, fmt), name, fmt)


def load_tables_from(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Load extract tables from a map of table name to file or folder, as a job configuration gives it."""
    unknown = set(paths) - set(schema.TABLES)
    if unknown:
        raise ValueError(f"unknown extract tables: {sorted(unknown)}")
    return {name: read_path(spark, path, name, fmt) for name, path in paths.items()}


def load_tables(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = schema.TABLES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Load the named extract tables from ``root`` as lazy DataFrames, keyed by table name."""
    return {name: read_table(spark, root, name, fmt) for name in names}


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per loaded table with its row count, computed in a single Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
