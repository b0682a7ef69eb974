"""Counting row combinations that share a crash, without building the combinations.

Several analyses count every (vehicle, person) or (charge, person, vehicle) combination within a
crash. Joining the raw rows on ``CRASH_ID`` multiplies them, and one pile-up crash with thousands of
persons would turn into millions of rows in a single task. Instead each side is first reduced to one
count per crash and group value (a map-side combined aggregate, so a hot crash costs one row per
task), the reduced sides are joined on the crash, and the counts are multiplied:

    pairs(g, h) = sum over crashes c of  n_left(c, g) * n_right(c, h)

which equals the row count of the plain join grouped by (g, h), repeats included.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.schema import CRASH_ID


@dataclass
class Side:
    """One table taking part in a crash combination: its filtered rows and its group columns."""

    rows: DataFrame
    groups: Sequence[str] = field(default_factory=tuple)


def crash_counts(side: Side, name: str, key: str = CRASH_ID) -> DataFrame:
    """Rows of one side per (crash, group values)."""
    return side.rows.groupBy(key, *side.groups).agg(F.count(F.lit(1)).alias(name))


def combination_counts(sides: Sequence[Side], name: str = "count", key: str = CRASH_ID) -> DataFrame:
    """Number of row combinations, one row from each side with equal ``key``, per group values.

    The result has the union of the sides' group columns plus ``name`` (a 64-bit count). Groups
    with no combination are absent.
    """
    counted = [crash_counts(s, f"_n{i}", key) for i, s in enumerate(sides)]
    joined = counted[0]
    for part in counted[1:]:
        joined = joined.join(part, on=key, how="inner")
    product = F.col("_n0")
    for i in range(1, len(counted)):
        product = product * F.col(f"_n{i}")
    groups = [g for s in sides for g in s.groups]
    return joined.groupBy(*groups).agg(F.sum(product).cast("long").alias(name))


def crashes_with_all(conditions: Sequence[DataFrame], key: str = CRASH_ID) -> DataFrame:
    """Distinct crash ids present in every one of the given row sets.

    Each row set is tagged with its own bit, all are unioned and reduced by crash in one shuffle
    (partial aggregation first, so a crash with many rows sends one row per task); a crash is kept
    when all bits are present. This replaces a chain of semi joins and a final ``distinct``.
    """
    tagged = [df.select(key, F.lit(1 << i).alias("_bit")) for i, df in enumerate(conditions)]
    union = tagged[0]
    for part in tagged[1:]:
        union = union.unionByName(part)
    full = (1 << len(conditions)) - 1
    return (
        union.groupBy(key)
        .agg(F.bit_or("_bit").alias("_bits"))
        .where(F.col("_bits") == F.lit(full))
        .select(key)
    )
