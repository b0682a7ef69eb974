"""Vectors as integers: what exact search and whitening have in common.

A component ``c`` counts as ``floor(scale * c)``, so that sums and products are exact. Vectors that are NULL or hold
a NULL, NaN or infinite component are left out, as are rows without an id. Where lengths differ, what a shorter vector
lacks counts as 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``id long, x array<long>`` of every row whose vector is complete and finite."""
    finite = F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & F.col(column).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.transform(column, lambda c: F.floor(c.cast("double") * scale)).alias("x")
    )


def matrix(column: pa.ListArray | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """The lists as rows of one array, filled up with zeros to ``width`` or to the longest."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, lengths = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
    width = int(max(lengths, default=0)) if width is None else width
    made = np.zeros((len(lists), width), dtype="int64")
    made[np.arange(width) < lengths[:, None]] = values
    return made
