"""Rankings with a deterministic tie rule.

Every ranking orders by its measure descending and then by its key ascending, both with NULL last,
so equal counts always resolve the same way. Top-k plans as a single ``TakeOrderedAndProject``
(each task keeps only its k best rows) and per-group rankings get Spark's window group limit, which
drops losing rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_order(measure: str | Column, *keys: str | Column) -> list[Column]:
    """Sort expressions: measure descending, then each key ascending, NULL last throughout."""
    m = F.col(measure) if isinstance(measure, str) else measure
    out = [m.desc_nulls_last()]
    for k in keys:
        kc = F.col(k) if isinstance(k, str) else k
        out.append(kc.asc_nulls_last())
    return out


def sort_ranked(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Global sort in rank order (range-partitioned, so it scales with the row count)."""
    return df.orderBy(*rank_order(measure, *keys))


def top_k(df: DataFrame, k: int, measure: str, *keys: str) -> DataFrame:
    """The first ``k`` rows in rank order."""
    return df.orderBy(*rank_order(measure, *keys)).limit(k)


def rank_slice(df: DataFrame, first: int, last: int, measure: str, *keys: str) -> DataFrame:
    """Positions ``first`` to ``last`` (1-based, inclusive) of the ranking."""
    return df.orderBy(*rank_order(measure, *keys)).offset(first - 1).limit(last - first + 1)


def with_position(df: DataFrame, measure: str, *keys: str, name: str = "position") -> DataFrame:
    """Add the 1-based rank position; meant for already-limited results of a few rows."""
    w = Window.orderBy(*rank_order(measure, *keys))
    return df.withColumn(name, F.row_number().over(w))


def top_per_group(
    df: DataFrame, group: list[str], n: int, measure: str, *keys: str, rank_col: str | None = None
) -> DataFrame:
    """The ``n`` best rows of each group in rank order, exactly ``n`` even under ties."""
    w = Window.partitionBy(*group).orderBy(*rank_order(measure, *keys))
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def ties_per_group(df: DataFrame, group: list[str], measure: str) -> DataFrame:
    """Every row whose measure equals its group's best, so ties give several rows."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dense_rank_between(df: DataFrame, low: int, high: int, measure: str) -> DataFrame:
    """Rows whose dense rank by ``measure`` (descending, NULL last) lies in ``low..high``.

    Only the measure orders the rows, so equal values share a rank and the key never breaks a tie.
    The filter's upper bound lets Spark keep just the best ranks of each partition before the
    single-partition window, so the window sees a handful of rows however large the input.
    """
    w = Window.orderBy(F.col(measure).desc_nulls_last())
    return (
        df.withColumn("_dense", F.dense_rank().over(w))
        .where((F.col("_dense") >= low) & (F.col("_dense") <= high))
        .drop("_dense")
    )


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per value of ``column``, NULL being a value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def top_values(df: DataFrame, column: str, k: int, name: str = "count") -> DataFrame:
    """The ``k`` commonest values of ``column`` with their row counts, ties by value ascending."""
    return top_k(value_counts(df, column, name), k, name, column)


def keep_members(df: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Rows whose ``column`` equals one of ``members``' values (NULL never equal).

    ``members`` must be a bounded list such as a top-k result: it is broadcast, so the large side is
    never shuffled for this filter.
    """
    return df.join(F.broadcast(members.select(column)), on=column, how="left_semi")
