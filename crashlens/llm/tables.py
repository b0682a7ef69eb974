"""Small helpers shared by the corpus operators: reading tables, literal tables, written intermediates."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import run_folder

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder of part files) under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def literal_table(spark: SparkSession, rows: Sequence[dict], ddl: str) -> DataFrame:
    """A few rows given by the caller as a table that Spark builds without Python workers."""
    made = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{ddl}>>")
    return spark.range(1).select(F.inline(made))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then reread the files instead of computing the rows again, also after a lost executor.
    """
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
