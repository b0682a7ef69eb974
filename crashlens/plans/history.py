"""What was on record at any time: every version of each vehicle record, and what was known about it by then.

The extract sends a vehicle's record again and again, mostly unchanged. A version lasts from the load that
brought it until a load that differs. The stored history also keeps the times of the loads that changed
nothing: should an older load arrive late and differ, they tell when the earlier values were back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.plans.common import load, run_folder
from crashlens.plans.worded import CURRENT_UNITS_CTE
from crashlens.sinks.versioned import merge_batch, next_version, read_latest

UNIT_KEY = list(schema.UNIT_KEY)
VALUES = [name for name in schema.UNITS.fieldNames() if name not in (*UNIT_KEY, schema.LOAD_TS)]

def _ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} {schema.UNITS[name].dataType.simpleString()}" for name in names)


#: A stored version, with the number of the merge that wrote it.
STORED = f"""
    {_ddl(UNIT_KEY)}, version int, valid_from timestamp, valid_to timestamp, changed_columns array<string>,
    loads array<timestamp>, {_ddl(VALUES)}, merged int
"""


def record_versions(loads: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``key``, ``version, valid_from, valid_to, changed_columns, loads`` and ``values``: one row per version of a record.

    ``loads`` has a row per load of a record, with its ``LOAD_TS``; copies change nothing. A version starts with the
    first load, and with each later one in which any of ``values`` differs from the load before it (NULL equals
    NULL). ``loads`` of a version are the times of all loads that brought its values. All steps share one shuffle by
    ``key``.
    """
    line = Window.partitionBy(*key).orderBy(schema.LOAD_TS)
    before = F.lag(F.struct(*values)).over(line)
    changed = F.array_compact(F.array(*[F.when(~F.col(name).eqNullSafe(F.col("_before")[name]), F.lit(name)) for name in sorted(values)]))
    marked = (
        loads.select(*key, *values, schema.LOAD_TS, before.alias("_before"))
        .withColumn("_changed", F.when(F.col("_before").isNotNull(), changed))
        .withColumn("_starts", F.col("_changed").isNull() | (F.size("_changed") > 0))
        .withColumn("version", F.sum(F.col("_starts").cast("int")).over(line.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    )
    started = F.first(F.when(F.col("_starts"), F.struct(F.coalesce("_changed", F.array().cast("array<string>")).alias("changed_columns"), *values)), ignorenulls=True)
    versions = marked.groupBy(*key, "version").agg(
        F.min(schema.LOAD_TS).alias("valid_from"), F.array_sort(F.collect_set(schema.LOAD_TS)).alias("loads"), started.alias("_own")
    )
    until = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("version"))
    return versions.select(*key, "version", "valid_from", until.alias("valid_to"), "_own.changed_columns", "loads", *[f"_own.{name}" for name in values])


def read_unit_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions of every vehicle record in the history at ``path``."""
    return read_latest(spark, path, STORED, UNIT_KEY, all_ties=True, order="merged").drop("merged")


def merge_unit_history(spark: SparkSession, path: str, batch: DataFrame, version: int | None = None) -> int:
    """Merge a batch of unit rows into the history at ``path``; returns the merge's number.

    Loads may come in any order and more than once. Only records that the batch touches are written again. Pass the
    number of an interrupted merge as ``version`` to repeat it.
    """
    number = version or next_version(spark, path)
    earlier = read_unit_history(spark, path).join(batch.select(*UNIT_KEY).distinct(), UNIT_KEY, "left_semi")
    known = earlier.withColumn(schema.LOAD_TS, F.explode("loads")).select(*batch.columns)
    versions = record_versions(known.unionByName(batch), UNIT_KEY, VALUES).withColumn("merged", F.lit(number))
    return merge_batch(spark, path, versions, UNIT_KEY, all_ties=True, version=number, order="merged", settled=True)


def run_unit_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each vehicle record, merged into a stored history and read back."""
    (units,) = load(spark, root, "units")
    path = run_folder(spark, "unit_history")
    # The newest loads first, so that older ones meet a stored history.
    late = F.col(schema.LOAD_TS) >= F.lit("2022-01-01").cast("timestamp")
    merge_unit_history(spark, path, units.where(late))
    merge_unit_history(spark, path, units.where(~late))
    return read_unit_history(spark, path).drop("loads")


_BEFORE = {name: f"lag({name}) OVER line" for name in VALUES}
_CHANGED = ", ".join(f"CASE WHEN {name} IS DISTINCT FROM {before} THEN '{name}' END" for name, before in sorted(_BEFORE.items()))
UNIT_VERSION_HISTORY_SQL = f"""
WITH loads AS (SELECT DISTINCT * FROM units),
marked AS (
  SELECT *, row_number() OVER line = 1 AS is_first, list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed
  FROM loads WINDOW line AS (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS)
)
SELECT CRASH_ID, UNIT_NBR, CAST(row_number() OVER line AS INTEGER) AS version, LOAD_TS AS valid_from,
       lead(LOAD_TS) OVER line AS valid_to, CASE WHEN is_first THEN [] ELSE changed END AS changed_columns, {", ".join(VALUES)}
FROM marked WHERE is_first OR len(changed) > 0
WINDOW line AS (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS)
"""


def charge_insurance_as_known(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Each distinct charge with what was on record about its vehicle's insurance when it was loaded, and what is now.

    ``insurance_then`` comes from the vehicle's latest load up to the charge's, whose time is ``unit_load_ts``;
    ``insurance_now`` from its latest load of all. Charges and loads of a vehicle are read in one line by time, so
    no charge is paired with every load.
    """
    columns = schema.CHARGES.fieldNames()
    record = F.struct(F.col(schema.LOAD_TS).alias("at"), F.col("FIN_RESP_TYPE_ID").alias("insurance"))
    loads = units.select(*UNIT_KEY, schema.LOAD_TS, record.alias("record"), F.lit(None).cast(schema.CHARGES).alias("charge"))
    asked = charges.select(*columns).distinct().select(
        *UNIT_KEY, schema.LOAD_TS, F.lit(None).cast(loads.schema["record"].dataType).alias("record"), F.struct(*columns).alias("charge")
    )
    vehicle = Window.partitionBy(*UNIT_KEY)
    # At the same time, the load counts as known.
    so_far = vehicle.orderBy(schema.LOAD_TS, F.col("charge").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    joined = loads.unionByName(asked).select(
        "charge", F.last("record", ignorenulls=True).over(so_far).alias("then"), F.max_by("record", "record.at").over(vehicle).alias("now")
    )
    return joined.where(F.col("charge").isNotNull()).select(
        "charge.*", F.col("then.at").alias("unit_load_ts"), F.col("then.insurance").alias("insurance_then"), F.col("now.insurance").alias("insurance_now")
    )


def run_charge_insurance_as_known(spark: SparkSession, root: str) -> DataFrame:
    return charge_insurance_as_known(*load(spark, root, "charges", "units"))


CHARGE_INSURANCE_AS_KNOWN_SQL = f"""
WITH {CURRENT_UNITS_CTE}, c AS (SELECT DISTINCT * FROM charges), known AS (
  SELECT c.*, u.LOAD_TS AS unit_load_ts, u.FIN_RESP_TYPE_ID AS insurance_then
  FROM c ASOF LEFT JOIN (SELECT DISTINCT * FROM units) u
  ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR AND c.LOAD_TS >= u.LOAD_TS
)
SELECT known.*, cu.FIN_RESP_TYPE_ID AS insurance_now FROM known LEFT JOIN cu USING (CRASH_ID, UNIT_NBR)
"""
