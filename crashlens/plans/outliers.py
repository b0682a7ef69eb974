"""Crashes that stand out: those that follow another one, counties with a surge, conditions with more deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as P
from crashlens.operators.versions import latest_row
from crashlens.plans.common import load
from crashlens.plans.places import CURRENT_CRASHES_CTE, crashes_with_killed
from crashlens.plans.profiles import crash_times
from crashlens.plans.worded import CURRENT_PERSONS_CTE

CONDITIONS = ("ROAD_TYPE_ID", "WTHR_COND_ID", "LIGHT_COND_ID", "SURF_COND_ID", "SPEED_LIMIT")

_TIMED_CTE = """timed AS (
  SELECT c.* EXCLUDE (_v), epoch_us(t.crash_ts) AS us
  FROM (SELECT *, row_number() OVER (PARTITION BY CRASH_ID ORDER BY LOAD_TS DESC) AS _v FROM crashes) c
  JOIN (SELECT CRASH_ID, min(CRASH_TS) AS crash_ts FROM units GROUP BY 1) t USING (CRASH_ID)
  WHERE _v = 1 AND t.crash_ts IS NOT NULL
)"""


def timed_crashes(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """The current row of each crash whose vehicles tell its time, with ``at``, that time in microseconds."""
    times = crash_times(units).toDF("CRASH_ID", "crash_ts").where("crash_ts IS NOT NULL")
    return latest_row(crashes, schema.CRASH_KEY).join(times, "CRASH_ID").withColumn("at", P.epoch_micros("crash_ts")).drop("crash_ts")


def secondary_crashes(crashes: DataFrame, units: DataFrame, seconds: int = 7200, reach: int = 200) -> DataFrame:
    """Crashes that an earlier one on the same road may have caused, with the latest such crash.

    The earlier crash lies at most ``seconds`` back and ``reach`` hundredths of a mile away; equally late ones are
    told apart by distance, then by id. Roads are cut into cells of that length and time, and a crash only meets those
    of its own and the neighbouring cells, so a road with most of the crashes still uses many tasks. Crashes at the
    same marker and time count as one when cells are compared, which bounds what a cell can hold.
    """
    span = seconds * 1_000_000
    known = timed_crashes(crashes, units).where("ROAD_NAME IS NOT NULL AND ROAD_MARKER IS NOT NULL")
    known = known.select("CRASH_ID", "ROAD_NAME", F.col("ROAD_MARKER").cast("long").alias("marker"), "at")
    points = known.groupBy("ROAD_NAME", "marker", "at").agg(F.min("CRASH_ID").alias("first_id"))
    stretch, slot = F.floor(F.col("marker") / reach), F.floor(F.col("at") / span)
    later = points.select("ROAD_NAME", "marker", "at", stretch.alias("stretch"), slot.alias("slot"))
    earlier = points.select(
        "ROAD_NAME", F.col("marker").alias("its_marker"), F.col("at").alias("its_at"), "first_id", F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"), slot.alias("_slot")
    ).select("*", F.explode(F.array("_slot", F.col("_slot") + 1)).alias("slot"))
    after, distance = F.col("at") - F.col("its_at"), F.abs(F.col("marker") - F.col("its_marker"))
    near = later.join(earlier, ["ROAD_NAME", "stretch", "slot"]).where((after > 0) & (after <= span) & (distance <= reach))
    cause = F.min(F.struct(after.alias("after"), distance.alias("distance"), "first_id")).alias("cause")
    caused = near.groupBy("ROAD_NAME", "marker", "at").agg(cause)
    return known.join(caused, ["ROAD_NAME", "marker", "at"]).select(
        "CRASH_ID", "ROAD_NAME", F.col("cause.first_id").alias("primary_crash_id"), F.floor(F.col("cause.after") / 1_000_000).alias("seconds_after"), "cause.distance"
    )


def run_secondary_crashes(spark: SparkSession, root: str) -> DataFrame:
    return secondary_crashes(*load(spark, root, "crashes", "units"))


SECONDARY_CRASHES_SQL = f"""
WITH {_TIMED_CTE}
SELECT b.CRASH_ID, b.ROAD_NAME, a.CRASH_ID AS primary_crash_id, (b.us - a.us) // 1000000 AS seconds_after,
       CAST(abs(b.ROAD_MARKER - a.ROAD_MARKER) AS BIGINT) AS distance
FROM timed b JOIN timed a ON a.ROAD_NAME = b.ROAD_NAME AND a.us < b.us AND b.us - a.us <= 7200000000
     AND abs(b.ROAD_MARKER - a.ROAD_MARKER) <= 200
QUALIFY row_number() OVER (PARTITION BY b.CRASH_ID ORDER BY a.us DESC, abs(b.ROAD_MARKER - a.ROAD_MARKER), a.CRASH_ID) = 1
"""


def county_crash_surges(crashes: DataFrame, units: DataFrame, weeks: int = 12, deviations: float = 3.0) -> DataFrame:
    """Weeks in which a county had far more crashes than usual, its mean over the ``weeks`` before.

    Far more means by over ``deviations`` times the square root of the usual number, the spread of counts of rare
    events. Weeks begin on Monday (UTC). Weeks without crashes count in the mean but can't be surges, so they need no rows.
    The first ``weeks`` of the whole table have no full past and are left out.
    """
    # Day 4 after 1970-01-01 was a Monday.
    week = F.floor((F.floor(F.col("at") / 86_400_000_000) - 4) / 7)
    counts = timed_crashes(crashes, units).groupBy(F.upper("CNTY_ID").alias("county"), week.alias("week")).agg(F.count(F.lit(1)).alias("crashes"))
    before = Window.partitionBy("county").orderBy("week").rangeBetween(-weeks, -1)
    usual = (F.coalesce(F.sum("crashes").over(before), F.lit(0)) / F.lit(float(weeks))).alias("usual")
    first = counts.select(F.min("week")).scalar()
    judged = counts.select("county", "week", "crashes", usual).where(F.col("week") >= first + weeks)
    start = F.date_from_unix_date((F.col("week") * 7 + 4).cast("int")).alias("week_start")
    return judged.where(F.col("crashes") > F.col("usual") + deviations * F.sqrt("usual")).select("county", start, "crashes", "usual")


def run_county_crash_surges(spark: SparkSession, root: str) -> DataFrame:
    return county_crash_surges(*load(spark, root, "crashes", "units"))


COUNTY_CRASH_SURGES_SQL = f"""
WITH {_TIMED_CTE}, counted AS (
  SELECT upper(CNTY_ID) AS county, CAST(date_trunc('week', make_timestamp(us)) AS DATE) AS week_start, count(*) AS n FROM timed GROUP BY 1, 2
), weeks AS (
  SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM counted
), filled AS (
  SELECT c.county, w.week_start, coalesce(n, 0) AS crashes
  FROM (SELECT DISTINCT county FROM counted) c CROSS JOIN weeks w
  LEFT JOIN counted k ON k.county IS NOT DISTINCT FROM c.county AND k.week_start = w.week_start
), judged AS (
  SELECT *, avg(crashes) OVER before AS usual, count(*) OVER before AS past FROM filled
  WINDOW before AS (PARTITION BY county ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT county, week_start, crashes, usual FROM judged WHERE past = 12 AND crashes > usual + 3 * sqrt(usual)
"""


def crash_condition_profile(crashes: DataFrame, persons: DataFrame, current: bool = False) -> DataFrame:
    """Crashes and fatal crashes for each value of each of ``CONDITIONS``, and the risk relative to all crashes.

    NULL is a value like any other. ``relative_risk`` is NULL when no crash was fatal.
    """
    values = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).cast("string").alias("value")) for name in CONDITIONS])
    fatal = crashes_with_killed(crashes, persons, current).select((F.col("killed") > 0).alias("fatal"), F.inline(values))
    counts = fatal.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("crashes"), F.count_if("fatal").alias("fatal_crashes"))
    # Every crash has one value of each attribute, so an attribute's counts add up to all crashes.
    whole = Window.partitionBy("attribute")
    share, usual = F.col("fatal_crashes") / F.col("crashes"), F.sum("fatal_crashes").over(whole) / F.sum("crashes").over(whole)
    return counts.select("*", share.alias("fatal_share"), F.try_divide(share, usual).alias("relative_risk"))


def run_crash_condition_profile(spark: SparkSession, root: str) -> DataFrame:
    return crash_condition_profile(*load(spark, root, "crashes", "primary_person"))


CRASH_CONDITION_PROFILE_SQL = f"""
WITH {CURRENT_PERSONS_CTE}, {CURRENT_CRASHES_CTE}, judged AS (SELECT cc.*, killed IS NOT NULL AS fatal FROM cc LEFT JOIN killed USING (CRASH_ID)),
listed AS ({" UNION ALL ".join(f"SELECT '{name}' AS attribute, CAST({name} AS VARCHAR) AS value, fatal FROM judged" for name in CONDITIONS)})
SELECT attribute, value, count(*) AS crashes, count(*) FILTER (fatal) AS fatal_crashes, count(*) FILTER (fatal) / count(*) AS fatal_share,
       count(*) FILTER (fatal) / count(*) / nullif((SELECT avg(CAST(fatal AS INT)) FROM judged), 0) AS relative_risk
FROM listed GROUP BY attribute, value
"""
