"""Current versions of re-sent and amended records.

The extract re-sends some rows unchanged and amends others with a later ``LOAD_TS``. The current
version of a record is its row with the greatest load time. Partitioning by the full record key
spreads even the pile-up crash over many tasks. Only the columns that a query uses are shuffled: rows are
told apart by a hash of all their columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.schema import LOAD_TS, PERSON_KEY, UNIT_KEY

#: Bits that tell which rows may be repeated: 8 MB.
REPEAT_BITS = 1 << 26


def row_hash(df: DataFrame, *columns: str) -> Column:
    """A 64-bit hash of the given columns, by default of all; NULL differs from every value."""
    return F.xxhash64(*[part for c in columns or df.columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())])


def split_repeats(df: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The rows that share the given columns with no other row, and the rest; without columns, all of them count.

    Only hashes are shuffled for this. Those that occur twice set bits in a map of fixed size, which tells the rows
    apart where they lie. A few single rows come with the rest, but no repeated one with the single rows.
    """
    hashes = df.select(row_hash(df, *columns).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bits = hashes.selectExpr(f"hash & {REPEAT_BITS - 1} AS bit").groupBy(F.expr("bit DIV 64").alias("_at")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("_bits"))
    marked = df.withColumn("_bit", row_hash(df, *columns).bitwiseAND(F.lit(REPEAT_BITS - 1))).withColumn("_at", F.expr("_bit DIV 64"))
    told = marked.join(F.broadcast(bits), "_at", "left").withColumn("_repeated", F.expr("coalesce(shiftright(_bits, CAST(_bit % 64 AS INT)) & 1, 0) = 1"))
    return told.where(~F.col("_repeated")).select(*df.columns), told.where("_repeated").select(*df.columns)


def distinct_rows(df: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns of every distinct row; rows that only differ elsewhere all stay."""
    return df.select(*columns, row_hash(df).alias("_row")).distinct().drop("_row")


def latest_row(df: DataFrame, key: Sequence[str], order: str = LOAD_TS) -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    Rows with equal key and order value must be identical (the units extract promises this), so the
    pick is unique. NULL key parts form a group of their own.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc_nulls_last())
    # The first row of a key has none before it. A filter on its rank would make Spark sort all rows before the shuffle too.
    return df.withColumn("_before", F.lag(F.lit(1)).over(w)).where(F.col("_before").isNull()).drop("_before")


def latest_rows(df: DataFrame, key: Sequence[str], order: str = LOAD_TS, deal_by: Sequence[str] = ()) -> DataFrame:
    """Every distinct row whose ``order`` value is the greatest for its key.

    Exact repeats collapse to one row; different rows tied on the greatest value all stay. Only rows of one key and
    ``order`` value are told apart by their hash, so two different ones practically never share it. ``deal_by`` names
    columns of the key to shuffle by, for a caller who groups by them next and so needs no second shuffle.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc_nulls_last(), "_row")
    rows = df.withColumn("_row", row_hash(df))
    marked = (rows.repartition(*deal_by) if deal_by else rows).withColumns({"_newest": F.first(order).over(w), "_before": F.lag("_row").over(w)})
    newest = marked.where(F.col(order).eqNullSafe(F.col("_newest")) & ~F.col("_row").eqNullSafe(F.col("_before")))
    return newest.drop("_row", "_newest", "_before")


def current_units(units: DataFrame, already_current: bool = False) -> DataFrame:
    """Current version of each vehicle record, one row per (CRASH_ID, UNIT_NBR).

    With ``already_current`` the input is a materialised current-version table (for example the
    output of the unit upsert job) and is returned as it is, so a pipeline pays for the version
    window once instead of once per query.
    """
    return units if already_current else latest_row(units, UNIT_KEY)


def current_persons(persons: DataFrame, already_current: bool = False, deal_by: Sequence[str] = ()) -> DataFrame:
    """Current version of each person record, keyed by (CRASH_ID, UNIT_NBR, PRSN_NBR).

    ``already_current`` works as for ``current_units``, ``deal_by`` as for ``latest_rows``.
    """
    return persons if already_current else latest_rows(persons, PERSON_KEY, deal_by=deal_by)


def merge_latest(current: DataFrame, batch: DataFrame, key: Sequence[str], all_ties: bool = False) -> DataFrame:
    """Merge a batch of rows into a current-version table, the latest load winning.

    Merging is idempotent and order-free: merging the same batch twice, or the batches in another
    order, gives the same table, and an older version never replaces a newer one.
    """
    both = current.unionByName(batch)
    return latest_rows(both, key) if all_ties else latest_row(both, key)
