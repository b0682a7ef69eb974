"""The report's questions answered as they are worded, at the grain of a person's own vehicle.

Where the batch analyses pair any vehicle with any person of the same crash, these queries tie a
person to the unit they were in (same ``CRASH_ID`` and ``UNIT_NBR``) and use the current version of
each amended record. Person-side rows are reduced per unit before they meet the units table, so a
crash with thousands of persons still joins one row per unit. Pass ``current=True`` when the inputs
are already current-version tables (the upsert jobs write them), to skip the version window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as P
from crashlens.operators import ranking as R
from crashlens.operators.versions import current_persons, current_units, distinct_rows
from crashlens.plans.common import load

UNIT_KEY = list(schema.UNIT_KEY)

# Current-version CTEs for the DuckDB statements below.
CURRENT_UNITS_CTE = """cu AS (
  SELECT * EXCLUDE (_v) FROM (
    SELECT *, row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC) AS _v FROM units
  ) x WHERE _v = 1
)"""

CURRENT_PERSONS_CTE = """cp AS (
  SELECT DISTINCT * EXCLUDE (_v) FROM (
    SELECT *, rank() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY LOAD_TS DESC) AS _v
    FROM primary_person
  ) x WHERE _v = 1
)"""

_LICENSED_SQL = "('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')"


def crashes_over_two_males_killed(persons: DataFrame, more_than: int = 2, current: bool = False) -> DataFrame:
    """Crashes with more than ``more_than`` current male person records killed; deaths not used."""
    killed_males = current_persons(persons, current).where((F.col("PRSN_GNDR_ID") == "MALE") & P.is_killed())
    counts = killed_males.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("males_killed"))
    return counts.where(F.col("males_killed") > more_than)


CRASHES_OVER_TWO_MALES_KILLED_SQL = f"""
WITH {CURRENT_PERSONS_CTE}
SELECT CRASH_ID, count(*) AS males_killed FROM cp
WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY CRASH_ID HAVING count(*) > 2
"""


def two_wheelers_charged(units: DataFrame, charges: DataFrame, current: bool = False) -> DataFrame:
    """Motorcycle-type units (body style, upper-cased, mentions MOTORCYCLE) with a charge of their own."""
    bikes = current_units(units, current).where(P.contains_any_case("VEH_BODY_STYL_ID", "MOTORCYCLE"))
    charged = charges.where(F.col("CHARGE").isNotNull()).select(*UNIT_KEY)
    return bikes.select(*UNIT_KEY).join(charged, on=UNIT_KEY, how="left_semi")


TWO_WHEELERS_CHARGED_SQL = f"""
WITH {CURRENT_UNITS_CTE}
SELECT CRASH_ID, UNIT_NBR FROM cu
WHERE upper(VEH_BODY_STYL_ID) LIKE '%MOTORCYCLE%'
  AND EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = cu.CRASH_ID AND c.UNIT_NBR = cu.UNIT_NBR
              AND c.CHARGE IS NOT NULL)
"""


def driver_killed_no_airbag_makes(units: DataFrame, persons: DataFrame, k: int = 5, current: bool = False) -> DataFrame:
    """Top makes by vehicles whose own driver was killed with the airbag not deployed."""
    # Only whether such a driver exists counts, so a few columns do.
    persons = persons.select(*schema.PERSON_KEY, schema.LOAD_TS, "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID")
    drivers = current_persons(persons, current).where(
        (F.col("PRSN_TYPE_ID") == "DRIVER") & P.is_killed() & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
    )
    vehicles = current_units(units, current).where(F.col("VEH_MAKE_ID") != "NA")
    counted = vehicles.join(drivers.select(*UNIT_KEY), on=UNIT_KEY, how="left_semi")
    counts = counted.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("vehicles"))
    return R.top_k(counts, k, "vehicles", "VEH_MAKE_ID")


DRIVER_KILLED_NO_AIRBAG_MAKES_SQL = f"""
WITH {CURRENT_UNITS_CTE}, {CURRENT_PERSONS_CTE}
SELECT VEH_MAKE_ID, count(*) AS vehicles FROM cu
WHERE VEH_MAKE_ID <> 'NA' AND EXISTS (
  SELECT 1 FROM cp WHERE cp.CRASH_ID = cu.CRASH_ID AND cp.UNIT_NBR = cu.UNIT_NBR
    AND cp.PRSN_TYPE_ID = 'DRIVER' AND cp.PRSN_INJRY_SEV_ID = 'KILLED' AND cp.PRSN_AIRBAG_ID = 'NOT DEPLOYED')
GROUP BY VEH_MAKE_ID ORDER BY vehicles DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""


def licensed_hit_and_run_vehicles(units: DataFrame, persons: DataFrame, current: bool = False) -> DataFrame:
    """Number of hit-and-run units whose own driver held a valid licence; one row."""
    # Only whether such a driver exists counts, so a few columns do.
    persons = persons.select(*schema.PERSON_KEY, schema.LOAD_TS, "PRSN_TYPE_ID", "DRVR_LIC_TYPE_ID")
    drivers = current_persons(persons, current).where((F.col("PRSN_TYPE_ID") == "DRIVER") & P.is_licensed())
    hnr = current_units(units, current).where(F.col("VEH_HNR_FL") == "Y").select(*UNIT_KEY)
    return hnr.join(drivers.select(*UNIT_KEY), on=UNIT_KEY, how="left_semi").agg(
        F.count(F.lit(1)).alias("vehicles")
    )


LICENSED_HIT_AND_RUN_VEHICLES_SQL = f"""
WITH {CURRENT_UNITS_CTE}, {CURRENT_PERSONS_CTE}
SELECT count(*) AS vehicles FROM cu
WHERE VEH_HNR_FL = 'Y' AND EXISTS (
  SELECT 1 FROM cp WHERE cp.CRASH_ID = cu.CRASH_ID AND cp.UNIT_NBR = cu.UNIT_NBR
    AND cp.PRSN_TYPE_ID = 'DRIVER' AND cp.DRVR_LIC_TYPE_ID IN {_LICENSED_SQL})
"""


def female_free_crash_states(persons: DataFrame) -> DataFrame:
    """Licence states ranked by crashes in which no person row is ``FEMALE``.

    A crash counts once for each distinct non-NULL licence state of its drivers. Rows are first
    reduced per (crash, driver state), so the per-crash check handles a few rows per crash.
    """
    reduced = persons.select(
        "CRASH_ID",
        F.when(F.col("PRSN_TYPE_ID") == "DRIVER", F.col("DRVR_LIC_STATE_ID")).alias("state"),
        F.coalesce(F.col("PRSN_GNDR_ID") == "FEMALE", F.lit(False)).cast("int").alias("female"),
    ).groupBy("CRASH_ID", "state").agg(F.max("female").alias("female"))
    any_female = F.max("female").over(Window.partitionBy("CRASH_ID"))
    free = reduced.withColumn("any_female", any_female).where(
        (F.col("any_female") == 0) & F.col("state").isNotNull()
    )
    counts = free.groupBy(F.col("state").alias("DRVR_LIC_STATE_ID")).agg(F.count(F.lit(1)).alias("crashes"))
    return R.sort_ranked(counts, "crashes", "DRVR_LIC_STATE_ID")


FEMALE_FREE_CRASH_STATES_SQL = """
WITH free AS (
  SELECT CRASH_ID FROM primary_person GROUP BY CRASH_ID
  HAVING NOT bool_or(coalesce(PRSN_GNDR_ID = 'FEMALE', false))
)
SELECT DRVR_LIC_STATE_ID, count(*) AS crashes FROM (
  SELECT DISTINCT p.CRASH_ID, p.DRVR_LIC_STATE_ID FROM primary_person p JOIN free f ON p.CRASH_ID = f.CRASH_ID
  WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.DRVR_LIC_STATE_ID IS NOT NULL
) s GROUP BY DRVR_LIC_STATE_ID
"""


def crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame, current: bool = False) -> DataFrame:
    """One row per crash id found in units, persons, charges or damages, with its counts.

    units and persons count current records, charges and damage entries count distinct rows, and
    crash_ts is the earliest non-NULL crash time of the crash's units. All four inputs are tagged,
    unioned and summed in one aggregation by crash (map-side combined, so the pile-up crash sends
    one row per task).
    """
    zero, one = F.lit(0), F.lit(1)
    null_ts = F.lit(None).cast("timestamp")

    def tagged(df, u, p, k, c, d, ts):
        return df.select(
            "CRASH_ID",
            u.alias("u"), p.alias("p"), k.alias("k"), c.alias("c"), d.alias("d"), ts.alias("ts"),
        )

    cp = current_persons(persons, current)
    parts = [
        tagged(current_units(units, current), one, zero, zero, zero, zero, F.col("CRASH_TS")),
        tagged(cp, zero, one, P.is_killed().cast("int"), zero, zero, null_ts),
        tagged(distinct_rows(charges, "CRASH_ID"), zero, zero, zero, one, zero, null_ts),
        tagged(distinct_rows(damages, "CRASH_ID"), zero, zero, zero, zero, one, null_ts),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("CRASH_ID").agg(
        F.sum("u").cast("long").alias("units"),
        F.sum("p").cast("long").alias("persons"),
        F.sum(F.coalesce(F.col("k"), zero)).cast("long").alias("killed"),
        F.sum("c").cast("long").alias("charges"),
        F.sum("d").cast("long").alias("damage_entries"),
        F.min("ts").alias("crash_ts"),
    )


CRASH_SUMMARY_SQL = f"""
WITH {CURRENT_UNITS_CTE}, {CURRENT_PERSONS_CTE},
ids AS (SELECT CRASH_ID FROM units UNION SELECT CRASH_ID FROM primary_person
        UNION SELECT CRASH_ID FROM charges UNION SELECT CRASH_ID FROM damages),
u AS (SELECT CRASH_ID, count(*) AS n, min(CRASH_TS) AS ts FROM cu GROUP BY 1),
p AS (SELECT CRASH_ID, count(*) AS n, count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS k FROM cp GROUP BY 1),
c AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM charges) x GROUP BY 1),
d AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM damages) x GROUP BY 1)
SELECT ids.CRASH_ID, coalesce(u.n, 0) AS units, coalesce(p.n, 0) AS persons, coalesce(p.k, 0) AS killed,
       coalesce(c.n, 0) AS charges, coalesce(d.n, 0) AS damage_entries, u.ts AS crash_ts
FROM ids LEFT JOIN u ON u.CRASH_ID = ids.CRASH_ID LEFT JOIN p ON p.CRASH_ID = ids.CRASH_ID
LEFT JOIN c ON c.CRASH_ID = ids.CRASH_ID LEFT JOIN d ON d.CRASH_ID = ids.CRASH_ID
"""


def driver_severity_by_body_style(units: DataFrame, persons: DataFrame, current: bool = False) -> DataFrame:
    """Drivers per (body style of their own unit, injury severity); NULLs are groups."""
    drivers = current_persons(persons, current).where(F.col("PRSN_TYPE_ID") == "DRIVER")
    per_unit = drivers.groupBy(*UNIT_KEY, "PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("n"))
    styles = current_units(units, current).select(*UNIT_KEY, "VEH_BODY_STYL_ID")
    joined = per_unit.join(styles, on=UNIT_KEY, how="inner")
    return joined.groupBy("VEH_BODY_STYL_ID", "PRSN_INJRY_SEV_ID").agg(F.sum("n").cast("long").alias("drivers"))


DRIVER_SEVERITY_BY_BODY_STYLE_SQL = f"""
WITH {CURRENT_UNITS_CTE}, {CURRENT_PERSONS_CTE}
SELECT cu.VEH_BODY_STYL_ID, cp.PRSN_INJRY_SEV_ID, count(*) AS drivers
FROM cp JOIN cu ON cp.CRASH_ID = cu.CRASH_ID AND cp.UNIT_NBR = cu.UNIT_NBR
WHERE cp.PRSN_TYPE_ID = 'DRIVER'
GROUP BY 1, 2
"""


def speeding_charges_by_own_make(units: DataFrame, charges: DataFrame, current: bool = False) -> DataFrame:
    """Distinct speeding charge rows (any case) per make of the charged unit itself."""
    speeding = charges.where(P.contains_any_case("CHARGE", "SPEED")).distinct()
    per_unit = speeding.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("n"))
    makes = current_units(units, current).select(*UNIT_KEY, "VEH_MAKE_ID")
    joined = per_unit.join(makes, on=UNIT_KEY, how="inner")
    return joined.groupBy("VEH_MAKE_ID").agg(F.sum("n").cast("long").alias("charges"))


SPEEDING_CHARGES_BY_OWN_MAKE_SQL = f"""
WITH {CURRENT_UNITS_CTE}
SELECT cu.VEH_MAKE_ID, count(*) AS charges
FROM (SELECT DISTINCT * FROM charges WHERE upper(CHARGE) LIKE '%SPEED%') c
JOIN cu ON c.CRASH_ID = cu.CRASH_ID AND c.UNIT_NBR = cu.UNIT_NBR
GROUP BY 1
"""


def alcohol_crash_driver_zips(units: DataFrame, persons: DataFrame, k: int = 5, current: bool = False) -> DataFrame:
    """Top ZIPs by crashes whose driver's own unit lists alcohol in any contributing factor."""
    drivers = (
        current_persons(persons, current)
        .where((F.col("PRSN_TYPE_ID") == "DRIVER") & F.col("DRVR_ZIP").isNotNull())
        .select(*UNIT_KEY, "DRVR_ZIP")
        .distinct()
    )
    alcohol_units = current_units(units, current).where(P.any_contains(schema.FACTOR_COLUMNS, "ALCOHOL")).select(*UNIT_KEY)
    counted = drivers.join(alcohol_units, on=UNIT_KEY, how="left_semi").select("DRVR_ZIP", "CRASH_ID").distinct()
    counts = counted.groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("crashes"))
    return R.top_k(counts, k, "crashes", "DRVR_ZIP")


ALCOHOL_CRASH_DRIVER_ZIPS_SQL = f"""
WITH {CURRENT_UNITS_CTE}, {CURRENT_PERSONS_CTE}
SELECT cp.DRVR_ZIP, count(DISTINCT cp.CRASH_ID) AS crashes
FROM cp JOIN cu ON cp.CRASH_ID = cu.CRASH_ID AND cp.UNIT_NBR = cu.UNIT_NBR
WHERE cp.PRSN_TYPE_ID = 'DRIVER' AND cp.DRVR_ZIP IS NOT NULL
  AND (contains(cu.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(cu.CONTRIB_FACTR_2_ID, 'ALCOHOL')
       OR contains(cu.CONTRIB_FACTR_P1_ID, 'ALCOHOL'))
GROUP BY 1 ORDER BY crashes DESC, cp.DRVR_ZIP ASC NULLS LAST LIMIT 5
"""


def state_top_makes(units: DataFrame, n: int = 3, current: bool = False) -> DataFrame:
    """For each plate state (NULL a group), the ``n`` makes with most current units."""
    counts = current_units(units, current).groupBy("VEH_LIC_STATE_ID", "VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("units")
    )
    top = R.top_per_group(counts, ["VEH_LIC_STATE_ID"], n, "units", "VEH_MAKE_ID", rank_col="rank")
    return top.select("VEH_LIC_STATE_ID", F.col("rank").cast("int").alias("rank"), "VEH_MAKE_ID", "units")


STATE_TOP_MAKES_SQL = f"""
WITH {CURRENT_UNITS_CTE},
c AS (SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, count(*) AS units FROM cu GROUP BY 1, 2)
SELECT VEH_LIC_STATE_ID, CAST(rank AS INTEGER) AS rank, VEH_MAKE_ID, units FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY units DESC, VEH_MAKE_ID ASC NULLS LAST) AS rank
  FROM c
) r WHERE rank <= 3
"""


# --- Runners ---------------------------------------------------------------------------------------


def run_crashes_over_two_males_killed(spark: SparkSession, root: str) -> DataFrame:
    (persons,) = load(spark, root, "primary_person")
    return crashes_over_two_males_killed(persons)


def run_two_wheelers_charged(spark: SparkSession, root: str) -> DataFrame:
    units, charges = load(spark, root, "units", "charges")
    return two_wheelers_charged(units, charges)


def run_driver_killed_no_airbag_makes(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return driver_killed_no_airbag_makes(units, persons)


def run_licensed_hit_and_run_vehicles(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return licensed_hit_and_run_vehicles(units, persons)


def run_female_free_crash_states(spark: SparkSession, root: str) -> DataFrame:
    (persons,) = load(spark, root, "primary_person")
    return female_free_crash_states(persons)


def run_crash_summary(spark: SparkSession, root: str) -> DataFrame:
    units, persons, charges, damages = load(spark, root, "units", "primary_person", "charges", "damages")
    return crash_summary(units, persons, charges, damages)


def run_driver_severity_by_body_style(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return driver_severity_by_body_style(units, persons)


def run_speeding_charges_by_own_make(spark: SparkSession, root: str) -> DataFrame:
    units, charges = load(spark, root, "units", "charges")
    return speeding_charges_by_own_make(units, charges)


def run_alcohol_crash_driver_zips(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return alcohol_crash_driver_zips(units, persons)


def run_state_top_makes(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return state_top_makes(units)
