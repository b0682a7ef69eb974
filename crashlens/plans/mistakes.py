"""Records that are likely wrong: vehicle ids with a misread character, casualty counts that no person record backs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as P
from crashlens.operators.versions import current_persons, current_units, split_repeats
from crashlens.plans.common import load
from crashlens.plans.worded import CURRENT_PERSONS_CTE, CURRENT_UNITS_CTE

VIN_LENGTH = 17


def misread_vin_links(units: DataFrame) -> DataFrame:
    """Pairs of vehicle ids that differ in exactly one character, with the number of crashes of each.

    Every id is indexed once for each of its characters, under what remains without that character. Ids that meet
    there differ in just that place, so no others are compared. A meeting holds at most one id per possible
    character, however large the table is.
    """
    vins = units.where(P.valid_vin()).groupBy("VIN").agg(F.count_distinct("CRASH_ID").alias("crashes"))
    rest = F.concat(F.expr("substring(VIN, 1, position - 1)"), F.expr("substring(VIN, position + 1)"))
    indexed = vins.withColumn("position", F.explode(F.sequence(F.lit(1), F.lit(VIN_LENGTH)))).withColumn("rest", rest)
    # Most places are met by one id alone and need no shuffling.
    _, shared = split_repeats(indexed, "position", "rest")
    met = shared.groupBy("position", "rest").agg(F.sort_array(F.collect_list(F.struct("VIN", "crashes"))).alias("found")).where(F.size("found") > 1)
    firsts = met.select("position", "found", F.posexplode("found").alias("place", "a"))
    pairs = firsts.select("position", "a", F.explode(F.expr("slice(found, place + 2, size(found))")).alias("b"))
    return pairs.select(F.col("a.VIN").alias("vin_a"), F.col("b.VIN").alias("vin_b"), "position", F.col("a.crashes").alias("crashes_a"), F.col("b.crashes").alias("crashes_b"))


def run_misread_vin_links(spark: SparkSession, root: str) -> DataFrame:
    return misread_vin_links(*load(spark, root, "units"))


MISREAD_VIN_LINKS_SQL = """
WITH vins AS (
  SELECT VIN, count(DISTINCT CRASH_ID) AS crashes FROM units WHERE length(VIN) = 17 GROUP BY VIN
), indexed AS (
  SELECT VIN, crashes, p AS position, VIN[:p - 1] || ' ' || VIN[p + 1:] AS rest
  FROM vins CROSS JOIN (SELECT CAST(unnest(range(1, 18)) AS INT) AS p)
)
SELECT a.VIN AS vin_a, b.VIN AS vin_b, position, a.crashes AS crashes_a, b.crashes AS crashes_b
FROM indexed a JOIN indexed b USING (position, rest) WHERE a.VIN < b.VIN
"""


def casualty_count_reconciliation(units: DataFrame, persons: DataFrame, current: bool = False) -> DataFrame:
    """Current vehicle records whose stated deaths or injuries differ from those of the people in them.

    A count that isn't stated is no difference. A vehicle without person records has 0 of both.
    """
    severity = F.col("PRSN_INJRY_SEV_ID")
    found = current_persons(persons, current).groupBy(*schema.UNIT_KEY).agg(
        F.count_if(P.is_killed()).alias("deaths_found"), F.count_if(P.contains(severity, "INJURY")).alias("injuries_found")
    )
    stated = current_units(units, current).select(*schema.UNIT_KEY, F.col("DEATH_CNT").alias("deaths_stated"), F.col("TOT_INJRY_CNT").alias("injuries_stated"))
    both = stated.join(found, list(schema.UNIT_KEY), "left").fillna(0, ["deaths_found", "injuries_found"])
    differ = F.coalesce(F.col("deaths_stated") != F.col("deaths_found"), F.lit(False)) | F.coalesce(F.col("injuries_stated") != F.col("injuries_found"), F.lit(False))
    return both.where(differ).select(*schema.UNIT_KEY, "deaths_stated", "deaths_found", "injuries_stated", "injuries_found")


def run_casualty_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return casualty_count_reconciliation(*load(spark, root, "units", "primary_person"))


CASUALTY_COUNT_RECONCILIATION_SQL = f"""
WITH {CURRENT_UNITS_CTE}, {CURRENT_PERSONS_CTE}, found AS (
  SELECT CRASH_ID, UNIT_NBR, count(*) FILTER (PRSN_INJRY_SEV_ID = 'KILLED') AS deaths,
         count(*) FILTER (PRSN_INJRY_SEV_ID LIKE '%INJURY%') AS injuries FROM cp GROUP BY 1, 2
)
SELECT CRASH_ID, UNIT_NBR, DEATH_CNT AS deaths_stated, coalesce(deaths, 0) AS deaths_found,
       TOT_INJRY_CNT AS injuries_stated, coalesce(injuries, 0) AS injuries_found
FROM cu LEFT JOIN found USING (CRASH_ID, UNIT_NBR)
WHERE DEATH_CNT <> coalesce(deaths, 0) OR TOT_INJRY_CNT <> coalesce(injuries, 0)
"""
