"""Writers for result tables and readers that bring them back with their own schema.

A result is written to a hidden folder beside its target and takes the target's name only when it is
complete (``_SUCCESS``). A write that fails leaves the earlier result as it was. A replaced result stays
beside the new one as ``.<name>-replaced-<id>``; delete it when it is no longer wanted.

CSV keeps NULL and the empty string apart: NULL is written as an unquoted empty field and the empty
string as ``""``, and outer spaces are written as they are. Quotes within quotes are doubled, and a
backslash is a character like any other. Reading uses the same rules.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "parquet", "json", "orc")

# Timestamps keep their microseconds, which the default format cuts off.
_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

_CSV_WRITE = _TIMESTAMPS | {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Values may hold line breaks, so a CSV file is read by one task; a larger result gets more files.
CSV_FILE_ROWS = 250_000

# For reading extracts and results. A NULL marker no real value uses, so that only unquoted empty fields read back as NULL.
CSV_READ = _TIMESTAMPS | {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\u0000no value\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_result(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    single_file: bool = False,
    order: Sequence[Column] | None = None,
    source: str | None = None,
    compression: str | None = None,
) -> None:
    """Write ``df`` to the folder ``path`` in ``fmt``, in place of an earlier result.

    ``source`` marks what the result was made from, for ``is_complete`` to ask for; letters, digits and
    dashes.

    ``compression`` names a codec that the format knows, such as ``gzip``; by default the format's own is used.

    With ``single_file`` the folder holds exactly one data file; give ``order`` to have its rows in
    that order. Use it for ranked or summary results: one task writes the whole file.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    out = df
    if single_file:
        out = out.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    writer = out.write.mode("overwrite").format(fmt)
    if fmt in ("csv", "json"):
        writer = writer.options(**(_CSV_WRITE if fmt == "csv" else _TIMESTAMPS))
    if fmt == "csv" and not single_file:
        writer = writer.option("maxRecordsPerFile", CSV_FILE_ROWS)
    if compression:
        writer = writer.option("compression", compression)
    fs, target, jvm = _fs(df.sparkSession, path)
    beside = lambda what: jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{what}-{uuid.uuid4().hex[:12]}")
    made, replaced = beside("new"), beside("replaced")
    writer.save(made.toString())
    if source:
        fs.create(jvm.org.apache.hadoop.fs.Path(made, f"_source-{source}")).close()
    had_one = fs.exists(target)
    if had_one and not fs.rename(target, replaced):
        raise OSError(f"cannot replace {path}; the new result is in {made.toString()}")
    if not fs.rename(made, target):
        if had_one:
            fs.rename(replaced, target)
        raise OSError(f"cannot name the new result {path}; it is in {made.toString()}")


def read_result(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "csv") -> DataFrame:
    """Read a folder written by ``write_result`` with the result's own schema."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.options(**(CSV_READ if fmt == "csv" else _TIMESTAMPS))
    return reader.load(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def is_complete(spark: SparkSession, path: str, source: str | None = None) -> bool:
    """True when ``path`` holds a finished result (Spark's ``_SUCCESS`` marker), made from ``source`` if given."""
    fs, p, jvm = _fs(spark, path)
    markers = ["_SUCCESS"] + ([f"_source-{source}"] if source else [])
    return all(fs.exists(jvm.org.apache.hadoop.fs.Path(p, marker)) for marker in markers)


def files_digest(tables: Sequence[DataFrame]) -> str | None:
    """A digest of names, sizes and times of the files behind ``tables``; None if one of them isn't read from files.

    Spark lists the files; their contents aren't read.
    """
    files = [[unquote(name) for name in table.inputFiles()] for table in tables]
    if not all(files):
        return None
    # Per table, so that two tables with swapped files differ.
    digests = []
    for names in files:
        listed = tables[0].sparkSession.read.format("binaryFile").load(names)
        digests.append(listed.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0])
    return hashlib.sha256(repr(digests).encode()).hexdigest()[:16]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a result folder (hidden and marker files left out)."""
    fs, p, _ = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when ``path`` does not exist."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
