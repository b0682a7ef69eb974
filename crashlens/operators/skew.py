"""Joins to a one-row-per-key table that stay balanced when a few keys hold most rows.

Spark's adaptive skew handling only splits a join whose two inputs both come straight from a
shuffle; a join to an aggregated per-crash table does not qualify, so a pile-up crash would land in
one task. Here the hot keys are found first: a key is hot when it holds more than ``hot_share`` of
all rows, so there can be at most ``1 / hot_share`` of them. Their rows of the per-key table are
broadcast (a proven size bound) and joined where the data lies; every other key takes an ordinary
shuffle join. The result equals ``rows.join(per_key, key, how)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(rows: DataFrame, key: str, hot_share: float = 0.001) -> DataFrame:
    """Keys holding more than ``hot_share`` of the rows; at most ``1 / hot_share`` of them."""
    total = rows.select(F.count(F.lit(1))).scalar()
    return (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > F.lit(hot_share) * total)
        .select(key)
    )


def join_one_per_key(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    how: str = "inner",
    hot_share: float = 0.001,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``per_key`` (at most one row per ``key``), joining hot keys map-side.

    ``how`` is ``inner`` or ``left``. NULL keys never match, as in a plain equi-join. Pass ``hot``
    (from ``hot_keys``) to reuse hot keys found once for rows that do not change, as in a loop.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    found = F.broadcast(hot if hot is not None else hot_keys(rows, key, hot_share))
    hot_side = F.broadcast(per_key.join(found, on=key, how="left_semi"))
    hot_rows = rows.join(found, on=key, how="left_semi").join(hot_side, on=key, how=how)
    cold_side = per_key.join(found, on=key, how="left_anti")
    cold_rows = rows.join(found, on=key, how="left_anti").join(cold_side, on=key, how=how)
    return hot_rows.unionByName(cold_rows)
