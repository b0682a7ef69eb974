"""Profiles of the extract: factor and charge mixes, severity breakdowns, trends and data quality.

All of these are aggregations over current record versions or raw rows. Functions that use current
versions take ``current=True`` when they are given materialised current-version tables. Joins of a person-grain
table to the unit grain first reduce the person side per unit, and checks of one table against
another reduce both sides per crash, so neither the pile-up crash nor repeated rows reach a join
unaggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as P
from crashlens.operators.skew import join_one_per_key
from crashlens.operators.versions import current_persons, current_units
from crashlens.plans.common import load
from crashlens.plans.worded import CRASH_SUMMARY_SQL, CURRENT_PERSONS_CTE, CURRENT_UNITS_CTE, crash_summary

UNIT_KEY = list(schema.UNIT_KEY)
def _count():
    return F.count(F.lit(1))

# The same outer-space trim in DuckDB's regular-expression dialect.
_TRIM_SQL = r"regexp_replace({0}, '^[\s\x0B\x85\p{{Z}}]+|[\s\x0B\x85\p{{Z}}]+$', '', 'g')"


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- Contributing factors -----------------------------------------------------------------------


def contrib_factor_ranking(units: DataFrame, current: bool = False) -> DataFrame:
    """Cells and distinct current units holding each non-NULL factor, over all three factor columns."""
    cells = current_units(units, current).select(F.array_compact(F.array(*schema.FACTOR_COLUMNS)).alias("cells"))
    # Each unit names each of its factors once, with the number of its cells, so only the factors are grouped.
    per_unit = cells.select("cells", F.explode(F.array_distinct("cells")).alias("factor"))
    return per_unit.groupBy("factor").agg(
        F.sum(F.size(F.filter("cells", lambda cell: cell == F.col("factor")))).cast("long").alias("occurrences"),
        _count().alias("units"),
    )


CONTRIB_FACTOR_RANKING_SQL = f"""
WITH {CURRENT_UNITS_CTE},
cells AS (
  SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID AS factor FROM cu
  UNION ALL SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_2_ID FROM cu
  UNION ALL SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_P1_ID FROM cu
),
per_unit AS (SELECT factor, CRASH_ID, UNIT_NBR, count(*) AS n FROM cells WHERE factor IS NOT NULL GROUP BY 1, 2, 3)
SELECT factor, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS units FROM per_unit GROUP BY factor
"""


# --- Charge categories --------------------------------------------------------------------------


def charge_category_counts(charges: DataFrame) -> DataFrame:
    """Charge rows per offence category (speed, insurance, alcohol, licence, other, missing)."""
    return charges.groupBy(P.charge_category("CHARGE").alias("category")).agg(_count().alias("charges"))


CHARGE_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS charges FROM (
  SELECT CASE
    WHEN CHARGE IS NULL THEN 'missing'
    WHEN contains(t, 'SPEED') THEN 'speed'
    WHEN contains(t, 'INSURANCE') OR contains(t, 'FINANCIAL RESPONSIBILITY') THEN 'insurance'
    WHEN contains(t, 'INTOXICATED') OR contains(t, 'DWI') THEN 'alcohol'
    WHEN contains(t, 'LICENSE') THEN 'licence'
    ELSE 'other' END AS category
  FROM (SELECT CHARGE, upper({_TRIM_SQL.format('CHARGE')}) AS t FROM charges) n
) c GROUP BY category
"""


# --- Make by injury outcome ---------------------------------------------------------------------


def make_severity_pivot(units: DataFrame, persons: DataFrame, current: bool = False) -> DataFrame:
    """Persons of each make's own vehicles by outcome: killed, injured, not injured, other."""
    sev = F.col("PRSN_INJRY_SEV_ID")
    outcome = (
        F.when(sev == "KILLED", F.lit("killed"))
        .when(sev.contains("INJURY"), F.lit("injured"))
        .when(sev == "NOT INJURED", F.lit("not_injured"))
        .otherwise(F.lit("other"))
    )
    names = ["killed", "injured", "not_injured", "other"]
    people = current_persons(persons, current).withColumn("outcome", outcome)
    per_unit = people.groupBy(*UNIT_KEY).agg(
        *[F.sum(F.when(F.col("outcome") == n, 1).otherwise(0)).alias(n) for n in names]
    )
    makes = current_units(units, current).select(*UNIT_KEY, "VEH_MAKE_ID")
    joined = per_unit.join(makes, on=UNIT_KEY, how="inner")
    return joined.groupBy("VEH_MAKE_ID").agg(*[F.sum(n).cast("long").alias(n) for n in names])


MAKE_SEVERITY_PIVOT_SQL = f"""
WITH {CURRENT_UNITS_CTE}, {CURRENT_PERSONS_CTE},
o AS (
  SELECT cu.VEH_MAKE_ID, CASE
    WHEN cp.PRSN_INJRY_SEV_ID = 'KILLED' THEN 'killed'
    WHEN contains(cp.PRSN_INJRY_SEV_ID, 'INJURY') THEN 'injured'
    WHEN cp.PRSN_INJRY_SEV_ID = 'NOT INJURED' THEN 'not_injured'
    ELSE 'other' END AS outcome
  FROM cp JOIN cu ON cp.CRASH_ID = cu.CRASH_ID AND cp.UNIT_NBR = cu.UNIT_NBR
)
SELECT VEH_MAKE_ID,
  count(*) FILTER (WHERE outcome = 'killed') AS killed,
  count(*) FILTER (WHERE outcome = 'injured') AS injured,
  count(*) FILTER (WHERE outcome = 'not_injured') AS not_injured,
  count(*) FILTER (WHERE outcome = 'other') AS other
FROM o GROUP BY VEH_MAKE_ID
"""


# --- Age bands ----------------------------------------------------------------------------------


def age_band_severity(persons: DataFrame, current: bool = False) -> DataFrame:
    """Current persons per (age band, severity), with each pair's share of its band."""
    counts = current_persons(persons, current).groupBy(
        P.age_band("PRSN_AGE").alias("age_band"), "PRSN_INJRY_SEV_ID"
    ).agg(_count().alias("persons"))
    band_total = F.sum("persons").over(Window.partitionBy("age_band"))
    return counts.withColumn("share", (F.col("persons") / band_total).cast("double"))


AGE_BAND_SEVERITY_SQL = f"""
WITH {CURRENT_PERSONS_CTE},
c AS (
  SELECT CASE WHEN PRSN_AGE IS NULL OR PRSN_AGE < 0 OR PRSN_AGE > 120 THEN 'invalid'
              WHEN PRSN_AGE <= 15 THEN '0-15' WHEN PRSN_AGE <= 24 THEN '16-24'
              WHEN PRSN_AGE <= 44 THEN '25-44' WHEN PRSN_AGE <= 64 THEN '45-64' ELSE '65+' END AS age_band,
         PRSN_INJRY_SEV_ID, count(*) AS persons
  FROM cp GROUP BY 1, 2
)
SELECT age_band, PRSN_INJRY_SEV_ID, persons,
       CAST(persons AS DOUBLE) / sum(persons) OVER (PARTITION BY age_band) AS share
FROM c
"""


# --- Monthly fatality trend ---------------------------------------------------------------------


def monthly_fatality_trend(summary: DataFrame) -> DataFrame:
    """Per UTC crash month: crashes, fatal crashes, persons killed and the running total killed.

    The running total is a window over one row per month, so it stays small whatever the data size.
    """
    monthly = (
        summary.where(F.col("crash_ts").isNotNull())
        .groupBy(P.utc_month("crash_ts").alias("month"))
        .agg(
            _count().alias("crashes"),
            F.sum(F.when(F.col("killed") > 0, 1).otherwise(0)).cast("long").alias("fatal_crashes"),
            F.sum("killed").cast("long").alias("killed"),
        )
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_killed", F.sum("killed").over(running).cast("long"))


_MONTHLY_TREND_TEMPLATE = """
WITH s AS ({summary}),
m AS (
  SELECT strftime(crash_ts AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS crashes,
         count(*) FILTER (WHERE killed > 0) AS fatal_crashes, CAST(sum(killed) AS BIGINT) AS killed
  FROM s WHERE crash_ts IS NOT NULL GROUP BY 1
)
SELECT month, crashes, fatal_crashes, killed,
       CAST(sum(killed) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_killed
FROM m
"""

MONTHLY_FATALITY_TREND_SQL = _MONTHLY_TREND_TEMPLATE.format(summary=CRASH_SUMMARY_SQL)


# --- Insurance by plate state -------------------------------------------------------------------


def insurance_rate_by_plate_state(units: DataFrame, current: bool = False) -> DataFrame:
    """Current units per plate state, those insured (any case, trimmed), and the insured share."""
    insured = F.upper(P.trim_unicode("FIN_RESP_TYPE_ID")).isin(*schema.INSURED_ANY_CASE)
    counts = current_units(units, current).groupBy("VEH_LIC_STATE_ID").agg(
        _count().alias("units"),
        F.sum(F.when(insured, 1).otherwise(0)).cast("long").alias("insured"),
    )
    return counts.withColumn("share", (F.col("insured") / F.col("units")).cast("double"))


_INSURED_SQL = (
    f"upper({_TRIM_SQL.format('FIN_RESP_TYPE_ID')}) "
    "IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')"
)

INSURANCE_RATE_BY_PLATE_STATE_SQL = f"""
WITH {CURRENT_UNITS_CTE}
SELECT VEH_LIC_STATE_ID, count(*) AS units, count(*) FILTER (WHERE {_INSURED_SQL}) AS insured,
       CAST(count(*) FILTER (WHERE {_INSURED_SQL}) AS DOUBLE) / count(*) AS share
FROM cu GROUP BY VEH_LIC_STATE_ID
"""


# --- Damage levels ------------------------------------------------------------------------------


def damage_level_distribution(units: DataFrame, current: bool = False) -> DataFrame:
    """Current units per highest numeric damage level of the two scales (NULL when neither has one)."""
    level = F.greatest(P.damage_level("VEH_DMAG_SCL_1_ID"), P.damage_level("VEH_DMAG_SCL_2_ID"))
    return current_units(units, current).groupBy(level.alias("level")).agg(_count().alias("units"))


_LEVEL_SQL = (
    "CASE WHEN regexp_matches({0}, '^DAMAGED [0-9]+( |$)') "
    "THEN TRY_CAST(regexp_extract({0}, '^DAMAGED ([0-9]+)', 1) AS INTEGER) END"
)

DAMAGE_LEVEL_DISTRIBUTION_SQL = f"""
WITH {CURRENT_UNITS_CTE}
SELECT greatest({_LEVEL_SQL.format('VEH_DMAG_SCL_1_ID')}, {_LEVEL_SQL.format('VEH_DMAG_SCL_2_ID')}) AS level,
       count(*) AS units
FROM cu GROUP BY 1
"""


# --- Licence endorsements and restrictions ------------------------------------------------------


def endorsement_fatal_units(endorsements: DataFrame, persons: DataFrame, current: bool = False) -> DataFrame:
    """Per endorsement code: distinct driver units holding it and those in a crash with a death."""
    held = endorsements.select(*UNIT_KEY, "DRVR_LIC_ENDORS_ID").distinct()
    fatal = (
        current_persons(persons, current).where(P.is_killed()).select("CRASH_ID").distinct().withColumn("fatal", F.lit(1))
    )
    flagged = join_one_per_key(held, fatal, "CRASH_ID", how="left")
    return flagged.groupBy("DRVR_LIC_ENDORS_ID").agg(
        _count().alias("driver_units"),
        F.count("fatal").alias("fatal_units"),
    )


ENDORSEMENT_FATAL_UNITS_SQL = f"""
WITH {CURRENT_PERSONS_CTE},
fatal AS (SELECT DISTINCT CRASH_ID FROM cp WHERE PRSN_INJRY_SEV_ID = 'KILLED'),
e AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_ENDORS_ID FROM endorsements)
SELECT e.DRVR_LIC_ENDORS_ID, count(*) AS driver_units, count(f.CRASH_ID) AS fatal_units
FROM e LEFT JOIN fatal f ON e.CRASH_ID = f.CRASH_ID GROUP BY 1
"""


def restriction_hit_and_run_units(restrictions: DataFrame, units: DataFrame, current: bool = False) -> DataFrame:
    """Per restriction code: distinct driver units holding it and those that were hit and run."""
    held = restrictions.select(*UNIT_KEY, "DRVR_LIC_RESTRIC_ID").distinct()
    hnr = current_units(units, current).where(F.col("VEH_HNR_FL") == "Y").select(*UNIT_KEY).withColumn("hnr", F.lit(1))
    flagged = held.join(hnr, on=UNIT_KEY, how="left")
    return flagged.groupBy("DRVR_LIC_RESTRIC_ID").agg(
        _count().alias("units"),
        F.count("hnr").alias("hit_and_run_units"),
    )


RESTRICTION_HIT_AND_RUN_UNITS_SQL = f"""
WITH {CURRENT_UNITS_CTE},
r AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID FROM restrictions)
SELECT r.DRVR_LIC_RESTRIC_ID, count(*) AS units,
       count(*) FILTER (WHERE cu.VEH_HNR_FL = 'Y') AS hit_and_run_units
FROM r LEFT JOIN cu ON r.CRASH_ID = cu.CRASH_ID AND r.UNIT_NBR = cu.UNIT_NBR
GROUP BY 1
"""


# --- Vehicles seen in several crashes -----------------------------------------------------------


def repeat_vehicle_crashes(units: DataFrame) -> DataFrame:
    """Valid VINs found in two or more distinct crashes, with first and last crash times."""
    per_crash = (
        units.where(P.valid_vin("VIN"))
        .groupBy("VIN", "CRASH_ID")
        .agg(F.min("CRASH_TS").alias("first"), F.max("CRASH_TS").alias("last"))
    )
    per_vin = per_crash.groupBy("VIN").agg(
        _count().alias("crashes"),
        F.min("first").alias("first_crash_ts"),
        F.max("last").alias("last_crash_ts"),
    )
    return per_vin.where(F.col("crashes") >= 2)


REPEAT_VEHICLE_CRASHES_SQL = """
SELECT VIN, count(DISTINCT CRASH_ID) AS crashes, min(CRASH_TS) AS first_crash_ts, max(CRASH_TS) AS last_crash_ts
FROM units WHERE VIN IS NOT NULL AND length(VIN) = 17 AND VIN <> 'UNKNOWN'
GROUP BY VIN HAVING count(DISTINCT CRASH_ID) >= 2
"""


# --- Load lag -------------------------------------------------------------------------------------


def crash_times(units: DataFrame) -> DataFrame:
    """Earliest non-NULL crash time per crash, from all unit rows."""
    return (
        units.where(F.col("CRASH_TS").isNotNull())
        .groupBy("CRASH_ID")
        .agg(F.min("CRASH_TS").alias("crash_ts"))
    )


def load_lag_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows with a known crash time, rows loaded more than sixty days after it, and the
    longest delay in whole days.

    Rows meet the per-crash crash times as they are, with hot crashes (such as a pile-up) joined
    map-side. Counting equal ones first would hold nearly every row in memory, as few are equal.
    """
    loads = _union_all(
        [df.select(F.lit(name).alias("table"), "CRASH_ID", "LOAD_TS") for name, df in tables.items()]
    )
    timed = join_one_per_key(loads, crash_times(tables["units"]), "CRASH_ID")
    late = P.loaded_late("LOAD_TS", "crash_ts")
    measured = timed.select(
        "table",
        F.lit(1).alias("rows"),
        F.when(late, 1).otherwise(0).alias("late_rows"),
        P.whole_days_between("LOAD_TS", "crash_ts").alias("lag"),
    )
    empty = measured.sparkSession.createDataFrame(
        [(name, 0, 0, None) for name in tables], "table string, rows long, late_rows long, lag long"
    )
    return measured.unionByName(empty).groupBy("table").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("late_rows").cast("long").alias("late_rows"),
        F.max("lag").cast("long").alias("max_lag_days"),
    )


def _load_lag_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{t}' AS tbl, CRASH_ID, LOAD_TS FROM {t}" for t in schema.TABLES
    )
    names = ", ".join(f"('{t}')" for t in schema.TABLES)
    return f"""
WITH ct AS (SELECT CRASH_ID, min(CRASH_TS) AS t FROM units WHERE CRASH_TS IS NOT NULL GROUP BY 1),
r AS ({parts}),
m AS (
  SELECT tbl, count(*) AS rows,
         count(*) FILTER (WHERE epoch_us(LOAD_TS) - epoch_us(t) > 5184000000000) AS late_rows,
         CAST(max(floor((epoch_us(LOAD_TS) - epoch_us(t)) / 86400000000)) AS BIGINT) AS max_lag_days
  FROM r JOIN ct ON r.CRASH_ID = ct.CRASH_ID GROUP BY tbl
)
SELECT n.tbl AS "table", coalesce(m.rows, 0) AS rows, coalesce(m.late_rows, 0) AS late_rows, m.max_lag_days
FROM (VALUES {names}) n(tbl) LEFT JOIN m ON m.tbl = n.tbl
"""


LOAD_LAG_PROFILE_SQL = _load_lag_sql()


# --- Orphans ------------------------------------------------------------------------------------


def crash_orphan_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table other than units, each crash id with no unit row and how many rows carry it."""
    with_units = tables["units"].select("CRASH_ID").distinct()
    parts = []
    for name, df in tables.items():
        if name == "units":
            continue
        per_crash = df.groupBy("CRASH_ID").agg(_count().alias("rows"))
        orphans = per_crash.join(with_units, on="CRASH_ID", how="left_anti")
        parts.append(orphans.select(F.lit(name).alias("table"), "CRASH_ID", "rows"))
    return _union_all(parts)


def _orphan_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{t}' AS \"table\", CRASH_ID, count(*) AS rows FROM {t} "
        f"WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM units) GROUP BY CRASH_ID"
        for t in schema.TABLES
        if t != "units"
    )
    return parts


CRASH_ORPHAN_REPORT_SQL = _orphan_sql()


# --- Rates and time-of-week profile --------------------------------------------------------------


def hit_and_run_rate_by_plate_state(units: DataFrame, current: bool = False) -> DataFrame:
    """Current units per plate state (NULL a group), those hit and run, and the hit-and-run share."""
    counts = current_units(units, current).groupBy("VEH_LIC_STATE_ID").agg(
        _count().alias("units"),
        F.sum(F.when(F.col("VEH_HNR_FL") == "Y", 1).otherwise(0)).cast("long").alias("hit_and_run_units"),
    )
    return counts.withColumn("share", (F.col("hit_and_run_units") / F.col("units")).cast("double"))


HIT_AND_RUN_RATE_BY_PLATE_STATE_SQL = f"""
WITH {CURRENT_UNITS_CTE}
SELECT VEH_LIC_STATE_ID, count(*) AS units, count(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS hit_and_run_units,
       CAST(count(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS DOUBLE) / count(*) AS share
FROM cu GROUP BY VEH_LIC_STATE_ID
"""


def driver_age_fatality_rate(persons: DataFrame, current: bool = False) -> DataFrame:
    """Current driver records per (age band, restraint), those killed and the killed share."""
    drivers = current_persons(persons, current).where(F.col("PRSN_TYPE_ID") == "DRIVER")
    counts = drivers.groupBy(P.age_band("PRSN_AGE").alias("age_band"), "PRSN_REST_ID").agg(
        _count().alias("drivers"),
        F.sum(F.coalesce(P.is_killed(), F.lit(False)).cast("int")).cast("long").alias("killed"),
    )
    return counts.withColumn("share", (F.col("killed") / F.col("drivers")).cast("double"))


DRIVER_AGE_FATALITY_RATE_SQL = f"""
WITH {CURRENT_PERSONS_CTE}
SELECT CASE WHEN PRSN_AGE IS NULL OR PRSN_AGE < 0 OR PRSN_AGE > 120 THEN 'invalid'
            WHEN PRSN_AGE <= 15 THEN '0-15' WHEN PRSN_AGE <= 24 THEN '16-24'
            WHEN PRSN_AGE <= 44 THEN '25-44' WHEN PRSN_AGE <= 64 THEN '45-64' ELSE '65+' END AS age_band,
       PRSN_REST_ID, count(*) AS drivers,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS DOUBLE) / count(*) AS share
FROM cp WHERE PRSN_TYPE_ID = 'DRIVER' GROUP BY 1, 2
"""


def crash_hour_profile(summary: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and persons killed per UTC weekday (1 = Sunday) and hour of day."""
    timed = summary.where(F.col("crash_ts").isNotNull())
    micros = P.epoch_micros("crash_ts")
    hour = (F.floor(micros / F.lit(3_600_000_000)) % 24).cast("int")
    return timed.groupBy(F.dayofweek(P.utc_day("crash_ts")).alias("weekday"), hour.alias("hour")).agg(
        _count().alias("crashes"),
        F.sum(F.when(F.col("killed") > 0, 1).otherwise(0)).cast("long").alias("fatal_crashes"),
        F.sum("killed").cast("long").alias("killed"),
    )


_CRASH_HOUR_TEMPLATE = """
WITH s AS ({summary})
SELECT CAST(dayofweek(CAST(crash_ts AT TIME ZONE 'UTC' AS DATE)) + 1 AS INTEGER) AS weekday,
       CAST(hour(crash_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS crashes, count(*) FILTER (WHERE killed > 0) AS fatal_crashes, CAST(sum(killed) AS BIGINT) AS killed
FROM s WHERE crash_ts IS NOT NULL GROUP BY 1, 2
"""

CRASH_HOUR_PROFILE_SQL = _CRASH_HOUR_TEMPLATE.format(summary=CRASH_SUMMARY_SQL)


# --- Factor lift and vehicle age ---------------------------------------------------------------


def fatal_crash_ids(persons: DataFrame, current: bool = False) -> DataFrame:
    """Distinct crashes with a current person record killed."""
    return current_persons(persons, current).where(P.is_killed()).select("CRASH_ID").distinct()


def fatal_factor_lift(units: DataFrame, persons: DataFrame, current: bool = False) -> DataFrame:
    """Per contributing factor: current units holding it, those in fatal crashes, their share, and
    the lift of that share over the fatal share of all current units."""
    cu = current_units(units, current)
    fatal = fatal_crash_ids(persons, current).withColumn("fatal", F.lit(1))
    flagged = join_one_per_key(cu.select(*UNIT_KEY, *schema.FACTOR_COLUMNS), fatal, "CRASH_ID", how="left")
    cells = flagged.select(
        *UNIT_KEY, F.coalesce("fatal", F.lit(0)).alias("fatal"),
        F.explode(F.array(*[F.col(c) for c in schema.FACTOR_COLUMNS])).alias("factor"),
    ).where(F.col("factor").isNotNull())
    per_unit = cells.groupBy("factor", *UNIT_KEY).agg(F.max("fatal").alias("fatal"))
    counts = per_unit.groupBy("factor").agg(
        _count().alias("units"), F.sum("fatal").cast("long").alias("fatal_units")
    )
    overall = flagged.select(F.avg(F.coalesce("fatal", F.lit(0)).cast("double"))).scalar()
    share = (F.col("fatal_units") / F.col("units")).cast("double")
    return counts.withColumn("fatal_share", share).withColumn("lift", F.try_divide(share, overall))


FATAL_FACTOR_LIFT_SQL = f"""
WITH {CURRENT_UNITS_CTE}, {CURRENT_PERSONS_CTE},
fatal AS (SELECT DISTINCT CRASH_ID FROM cp WHERE PRSN_INJRY_SEV_ID = 'KILLED'),
flagged AS (SELECT cu.*, CASE WHEN f.CRASH_ID IS NULL THEN 0 ELSE 1 END AS fatal
            FROM cu LEFT JOIN fatal f ON cu.CRASH_ID = f.CRASH_ID),
cells AS (
  SELECT CRASH_ID, UNIT_NBR, fatal, CONTRIB_FACTR_1_ID AS factor FROM flagged
  UNION ALL SELECT CRASH_ID, UNIT_NBR, fatal, CONTRIB_FACTR_2_ID FROM flagged
  UNION ALL SELECT CRASH_ID, UNIT_NBR, fatal, CONTRIB_FACTR_P1_ID FROM flagged
),
per_unit AS (SELECT factor, CRASH_ID, UNIT_NBR, max(fatal) AS fatal FROM cells WHERE factor IS NOT NULL GROUP BY 1, 2, 3),
overall AS (SELECT avg(CAST(fatal AS DOUBLE)) AS s FROM flagged)
SELECT factor, count(*) AS units, CAST(sum(fatal) AS BIGINT) AS fatal_units,
       CAST(sum(fatal) AS DOUBLE) / count(*) AS fatal_share,
       CASE WHEN (SELECT s FROM overall) = 0 THEN NULL
            ELSE CAST(sum(fatal) AS DOUBLE) / count(*) / (SELECT s FROM overall) END AS lift
FROM per_unit GROUP BY factor
"""


def vehicle_age_band(crash_ts: str = "CRASH_TS", model_year: str = "VEH_MOD_YEAR"):
    """Vehicle age at the crash (UTC year minus model year) as a band; ``unknown`` when unusable."""
    age = F.year(P.utc_day(crash_ts)) - F.col(model_year)
    usable = F.col(model_year).between(1900, 2100) & F.col(crash_ts).isNotNull() & (age >= 0)
    return (
        F.when(~F.coalesce(usable, F.lit(False)), F.lit("unknown"))
        .when(age <= 4, F.lit("0-4"))
        .when(age <= 9, F.lit("5-9"))
        .when(age <= 14, F.lit("10-14"))
        .when(age <= 19, F.lit("15-19"))
        .otherwise(F.lit("20+"))
    )


def vehicle_age_fatality_rate(units: DataFrame, persons: DataFrame, current: bool = False) -> DataFrame:
    """Current drivers with an own unit per vehicle age band, those killed and the killed share."""
    drivers = current_persons(persons, current).where(F.col("PRSN_TYPE_ID") == "DRIVER")
    per_unit = drivers.groupBy(*UNIT_KEY).agg(
        _count().alias("drivers"),
        F.sum(F.coalesce(P.is_killed(), F.lit(False)).cast("int")).alias("killed"),
    )
    bands = current_units(units, current).select(*UNIT_KEY, vehicle_age_band().alias("vehicle_age_band"))
    counts = per_unit.join(bands, on=UNIT_KEY, how="inner").groupBy("vehicle_age_band").agg(
        F.sum("drivers").cast("long").alias("drivers"), F.sum("killed").cast("long").alias("killed")
    )
    return counts.withColumn("share", (F.col("killed") / F.col("drivers")).cast("double"))


VEHICLE_AGE_FATALITY_RATE_SQL = f"""
WITH {CURRENT_UNITS_CTE}, {CURRENT_PERSONS_CTE},
b AS (
  SELECT CRASH_ID, UNIT_NBR,
         CASE WHEN VEH_MOD_YEAR IS NULL OR VEH_MOD_YEAR < 1900 OR VEH_MOD_YEAR > 2100 OR CRASH_TS IS NULL
                   OR year(CRASH_TS AT TIME ZONE 'UTC') - VEH_MOD_YEAR < 0 THEN 'unknown'
              WHEN year(CRASH_TS AT TIME ZONE 'UTC') - VEH_MOD_YEAR <= 4 THEN '0-4'
              WHEN year(CRASH_TS AT TIME ZONE 'UTC') - VEH_MOD_YEAR <= 9 THEN '5-9'
              WHEN year(CRASH_TS AT TIME ZONE 'UTC') - VEH_MOD_YEAR <= 14 THEN '10-14'
              WHEN year(CRASH_TS AT TIME ZONE 'UTC') - VEH_MOD_YEAR <= 19 THEN '15-19'
              ELSE '20+' END AS vehicle_age_band
  FROM cu
)
SELECT b.vehicle_age_band, count(*) AS drivers,
       count(*) FILTER (WHERE cp.PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
       CAST(count(*) FILTER (WHERE cp.PRSN_INJRY_SEV_ID = 'KILLED') AS DOUBLE) / count(*) AS share
FROM cp JOIN b ON cp.CRASH_ID = b.CRASH_ID AND cp.UNIT_NBR = b.UNIT_NBR
WHERE cp.PRSN_TYPE_ID = 'DRIVER'
GROUP BY 1
"""


# --- Sentinel profile ----------------------------------------------------------------------------


def _text_columns(name: str) -> list[str]:
    return [f.name for f in schema.SCHEMAS[name].fields if f.dataType.simpleString() == "string"]


def sentinel_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and text column, rows holding NULL or each sentinel text, one row per kind present.

    Each table is unpivoted to (column, value) and reduced map-side, so the intermediate never
    leaves the task that read the rows.
    """
    parts = []
    for name, df in tables.items():
        cols = [c for c in _text_columns(name) if c in df.columns]
        long = df.unpivot([], cols, "column", "value")
        kinds = long.where(F.col("value").isNull() | F.col("value").isin(*schema.SENTINELS)).select(
            F.lit(name).alias("table"), "column", F.coalesce(F.col("value"), F.lit("NULL")).alias("kind")
        )
        parts.append(kinds)
    return _union_all(parts).groupBy("table", "column", "kind").agg(_count().alias("rows"))


def _sentinel_sql() -> str:
    listed = ", ".join("'" + v + "'" for v in schema.SENTINELS)
    parts = []
    for name in schema.TABLES:
        for col in _text_columns(name):
            parts.append(
                f"SELECT '{name}' AS \"table\", '{col}' AS \"column\", coalesce({col}, 'NULL') AS kind, count(*) AS rows "
                f"FROM {name} WHERE {col} IS NULL OR {col} IN ({listed}) GROUP BY 3"
            )
    return " UNION ALL ".join(parts)


SENTINEL_PROFILE_SQL = _sentinel_sql()


# --- Runners ------------------------------------------------------------------------------------


def run_contrib_factor_ranking(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return contrib_factor_ranking(units)


def run_charge_category_counts(spark: SparkSession, root: str) -> DataFrame:
    (charges,) = load(spark, root, "charges")
    return charge_category_counts(charges)


def run_make_severity_pivot(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return make_severity_pivot(units, persons)


def run_age_band_severity(spark: SparkSession, root: str) -> DataFrame:
    (persons,) = load(spark, root, "primary_person")
    return age_band_severity(persons)


def run_monthly_fatality_trend(spark: SparkSession, root: str) -> DataFrame:
    units, persons, charges, damages = load(spark, root, "units", "primary_person", "charges", "damages")
    return monthly_fatality_trend(crash_summary(units, persons, charges, damages))


def run_insurance_rate_by_plate_state(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return insurance_rate_by_plate_state(units)


def run_damage_level_distribution(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return damage_level_distribution(units)


def run_endorsement_fatal_units(spark: SparkSession, root: str) -> DataFrame:
    endorsements, persons = load(spark, root, "endorsements", "primary_person")
    return endorsement_fatal_units(endorsements, persons)


def run_restriction_hit_and_run_units(spark: SparkSession, root: str) -> DataFrame:
    restrictions, units = load(spark, root, "restrictions", "units")
    return restriction_hit_and_run_units(restrictions, units)


def run_repeat_vehicle_crashes(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return repeat_vehicle_crashes(units)


def run_load_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    return load_lag_profile(dict(zip(schema.TABLES, load(spark, root, *schema.TABLES))))


def run_crash_orphan_report(spark: SparkSession, root: str) -> DataFrame:
    return crash_orphan_report(dict(zip(schema.TABLES, load(spark, root, *schema.TABLES))))


def run_hit_and_run_rate_by_plate_state(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return hit_and_run_rate_by_plate_state(units)


def run_driver_age_fatality_rate(spark: SparkSession, root: str) -> DataFrame:
    (persons,) = load(spark, root, "primary_person")
    return driver_age_fatality_rate(persons)


def run_crash_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    units, persons, charges, damages = load(spark, root, "units", "primary_person", "charges", "damages")
    return crash_hour_profile(crash_summary(units, persons, charges, damages))


def run_fatal_factor_lift(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return fatal_factor_lift(units, persons)


def run_vehicle_age_fatality_rate(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return vehicle_age_fatality_rate(units, persons)


def run_sentinel_profile(spark: SparkSession, root: str) -> DataFrame:
    return sentinel_profile(dict(zip(schema.TABLES, load(spark, root, *schema.TABLES))))


# --- Riders by helmet use -------------------------------------------------------------------------


def rider_helmet_fatality(persons: DataFrame, current: bool = False) -> DataFrame:
    """Current records of people on motorcycles, those killed and their share, per recorded helmet use."""
    riders = current_persons(persons, current).where(P.contains("PRSN_TYPE_ID", "MOTORCYCLE"))
    counts = riders.groupBy("PRSN_HELMET_ID").agg(F.count(F.lit(1)).alias("riders"), F.count_if(P.is_killed()).alias("killed"))
    return counts.withColumn("share", F.col("killed") / F.col("riders"))


def run_rider_helmet_fatality(spark: SparkSession, root: str) -> DataFrame:
    return rider_helmet_fatality(*load(spark, root, "primary_person"))


RIDER_HELMET_FATALITY_SQL = f"""
WITH {CURRENT_PERSONS_CTE}
SELECT PRSN_HELMET_ID, count(*) AS riders, count(*) FILTER (PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
       count(*) FILTER (PRSN_INJRY_SEV_ID = 'KILLED') / count(*) AS share
FROM cp WHERE PRSN_TYPE_ID LIKE '%MOTORCYCLE%' GROUP BY 1
"""
