"""Frequent values with a bounded error, from mergeable Misra-Gries summaries.

Each task keeps at most ``k`` counters over its rows (exact value counts per Arrow batch, merged and
trimmed), so only ``k`` rows per task are shuffled however many distinct values the column holds.
Trimming subtracts the (k+1)-th largest counter from all of them; over all tasks a value's estimate
falls short of its true count by at most ``N / (k + 1)`` for ``N`` rows, and never exceeds it
(Agarwal et al., "Mergeable summaries", 2012).
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The summary function runs in Python workers; ship it by value so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY = "value string, estimate long"


def _trim(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    threshold = counts.nlargest(k + 1).iloc[-1]
    counts = counts - threshold
    return counts[counts > 0]


def _summaries(column: str, k: int):
    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf[column].value_counts(dropna=True)
            counts = _trim(counts.add(batch, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"value": counts.index.astype(object), "estimate": counts.values.astype("int64")})

    return summarise


def frequent_values(values: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Values of a non-NULL text column whose count is at least ``support`` of all rows.

    Returns (value, estimate): every value with count >= support*N is present, none with count
    below (support - error)*N is, and each estimate is within error*N below the true count. The row
    total N comes from a separate JVM count, so the Python summaries run once.
    """
    k = math.ceil(1.0 / error)
    summaries = values.select(column).mapInPandas(_summaries(column, k), _SUMMARY)
    merged = summaries.groupBy("value").agg(F.sum("estimate").alias("estimate"))
    total: Column = values.select(F.count(F.lit(1))).scalar()
    threshold = F.lit(support - error) * total
    return merged.where(F.col("estimate") >= threshold).select(
        "value", F.col("estimate").cast("long").alias("estimate")
    )
