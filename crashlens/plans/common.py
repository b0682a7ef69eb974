"""Helpers shared by the query runners: loading the tables a query reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.session import run_folder, work_dir
from crashlens.sources.tables import read_table

__all__ = ["load", "run_folder", "work_dir"]


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The named extract tables under ``root``, in the order given."""
    return [read_table(spark, root, n) for n in names]
