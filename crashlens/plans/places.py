"""Where crashes happen and how soon people die of them: worst miles, counties with their road types, delays of deaths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as P
from crashlens.operators.versions import current_persons, latest_row
from crashlens.plans.common import load
from crashlens.plans.worded import CURRENT_PERSONS_CTE

#: Hundredths of a mile that one task covers of a road.
BLOCK = 10_000

CURRENT_CRASHES_CTE = """cc AS (
  SELECT * EXCLUDE (_v) FROM (SELECT *, row_number() OVER (PARTITION BY CRASH_ID ORDER BY LOAD_TS DESC) AS _v FROM crashes) x
  WHERE _v = 1
), killed AS (SELECT CRASH_ID, count(*) AS killed FROM cp WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY CRASH_ID)"""


def crashes_with_killed(crashes: DataFrame, persons: DataFrame, current: bool = False) -> DataFrame:
    """The current row of each crash with ``killed``, the number of its current person records that say so."""
    killed = current_persons(persons, current).where(P.is_killed()).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("killed"))
    return latest_row(crashes, schema.CRASH_KEY).join(killed, "CRASH_ID", "left").fillna(0, ["killed"])


def road_worst_miles(crashes: DataFrame, persons: DataFrame, length: int = 100, current: bool = False, block: int = BLOCK) -> DataFrame:
    """The stretch of ``length`` hundredths of a mile with the most crashes, for each numbered road.

    A stretch may start at any crash; ties go to the one nearest the road's start. Crashes are first counted by
    marker, so a stretch where thousands happened is a few rows. A road is then cut into blocks that overlap by a
    stretch, and each block is searched on its own. ``block`` must be at least ``length``.
    """
    known = crashes_with_killed(crashes, persons, current).where("ROAD_NAME IS NOT NULL AND ROAD_MARKER IS NOT NULL")
    marker, own = F.col("ROAD_MARKER").cast("long"), F.floor(F.col("marker") / block)
    counts = known.groupBy("ROAD_NAME", marker.alias("marker")).agg(F.count(F.lit(1)).alias("n"), F.sum("killed").alias("killed"))
    # A block also sees what the last stretches that start in it reach into.
    blocks = F.when(F.col("marker") - own * block < length - 1, F.array(own, own - 1)).otherwise(F.array(own))
    ahead = Window.partitionBy("ROAD_NAME", "block").orderBy("marker").rangeBetween(0, length - 1)
    stretches = counts.withColumn("block", F.explode(blocks)).select(
        "ROAD_NAME", "block", "marker", F.sum("n").over(ahead).alias("crashes"), F.sum("killed").over(ahead).alias("killed")
    )
    best = F.max_by(F.struct("marker", "crashes", "killed"), F.struct("crashes", -F.col("marker")))
    return stretches.where(F.col("block") == own).groupBy("ROAD_NAME").agg(best.alias("best")).select(
        "ROAD_NAME", F.col("best.marker").cast("int").alias("start_marker"), "best.crashes", "best.killed"
    )


def run_road_worst_miles(spark: SparkSession, root: str) -> DataFrame:
    return road_worst_miles(*load(spark, root, "crashes", "primary_person"))


ROAD_WORST_MILES_SQL = f"""
WITH {CURRENT_PERSONS_CTE}, {CURRENT_CRASHES_CTE}, placed AS (
  SELECT ROAD_NAME, ROAD_MARKER, coalesce(killed, 0) AS killed FROM cc LEFT JOIN killed USING (CRASH_ID)
  WHERE ROAD_NAME IS NOT NULL AND ROAD_MARKER IS NOT NULL
), stretches AS (
  SELECT s.ROAD_NAME, s.ROAD_MARKER AS start_marker, count(*) AS crashes, CAST(sum(p.killed) AS BIGINT) AS killed
  FROM (SELECT DISTINCT ROAD_NAME, ROAD_MARKER FROM placed) s JOIN placed p
  ON s.ROAD_NAME = p.ROAD_NAME AND p.ROAD_MARKER BETWEEN s.ROAD_MARKER AND s.ROAD_MARKER + 99 GROUP BY 1, 2
)
SELECT * FROM stretches QUALIFY row_number() OVER (PARTITION BY ROAD_NAME ORDER BY crashes DESC, start_marker) = 1
"""


def county_road_report(crashes: DataFrame, persons: DataFrame, current: bool = False) -> DataFrame:
    """Crashes, fatal crashes and persons killed per county and road type, with county subtotals and the grand total.

    ``level`` tells them apart (``road_type``, ``county``, ``all``), as a NULL county or road type is a value like any
    other. Crashes are summed once by county and road type; the totals come from those sums.
    """
    summed = crashes_with_killed(crashes, persons, current).groupBy(F.upper("CNTY_ID").alias("county"), F.col("ROAD_TYPE_ID").alias("road_type")).agg(
        F.count(F.lit(1)).alias("crashes"), F.count_if(F.col("killed") > 0).alias("fatal_crashes"), F.sum("killed").alias("killed")
    )
    levels = summed.groupingSets([["county", "road_type"], ["county"], []], "county", "road_type").agg(
        F.grouping_id("county", "road_type").alias("_level"), *[F.sum(name).alias(name) for name in ("crashes", "fatal_crashes", "killed")]
    )
    level = F.when(F.col("_level") == 0, "road_type").when(F.col("_level") == 1, "county").otherwise("all")
    # An empty table has no total.
    return levels.where(F.col("crashes") > 0).select(level.alias("level"), "county", "road_type", "crashes", "fatal_crashes", "killed")


def run_county_road_report(spark: SparkSession, root: str) -> DataFrame:
    return county_road_report(*load(spark, root, "crashes", "primary_person"))


_SUMS = "count(*) AS crashes, count(killed) AS fatal_crashes, CAST(coalesce(sum(killed), 0) AS BIGINT) AS killed FROM placed"
COUNTY_ROAD_REPORT_SQL = f"""
WITH {CURRENT_PERSONS_CTE}, {CURRENT_CRASHES_CTE}, placed AS (
  SELECT upper(CNTY_ID) AS county, ROAD_TYPE_ID AS road_type, killed FROM cc LEFT JOIN killed USING (CRASH_ID)
)
SELECT 'road_type' AS level, county, road_type, {_SUMS} GROUP BY county, road_type
UNION ALL SELECT 'county', county, NULL, {_SUMS} GROUP BY county
UNION ALL SELECT 'all', NULL, NULL, {_SUMS} HAVING count(*) > 0
"""


def death_delay_by_severity(units: DataFrame, persons: DataFrame, current: bool = False) -> DataFrame:
    """How long after the crash people died, per recorded injury severity: counts by delay and the exact median in hours.

    A crash's time is the earliest on its vehicles; persons of crashes without one are left out. Deaths are counted by
    delay first. Times are kept to the minute, so a group is at most some ten thousand delays, however many died.
    """
    times = units.where("CRASH_TS IS NOT NULL").groupBy("CRASH_ID").agg(F.min("CRASH_TS").alias("crash_ts"))
    died = current_persons(persons, current).where("PRSN_DEATH_TS IS NOT NULL")
    delay = (P.epoch_micros("PRSN_DEATH_TS") - P.epoch_micros("crash_ts")).alias("delay")
    severity, hour = "PRSN_INJRY_SEV_ID", 3_600_000_000
    counts = died.join(times, "CRASH_ID").groupBy(severity, delay).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(severity)
    placed = counts.withColumns({"last": F.sum("n").over(group.orderBy("delay")), "deaths": F.sum("n").over(group)})
    # The middle one or two deaths, counted from 1.
    low, high = F.floor((F.col("deaths") + 1) / 2), F.floor(F.col("deaths") / 2) + 1
    first = F.col("last") - F.col("n") + 1

    def holds(place: Column) -> Column:
        return F.when(place.between(first, F.col("last")), F.col("delay"))

    def between(least: int | None, below: int | None) -> Column:
        inside = (F.lit(True) if least is None else F.col("delay") >= least) & (F.lit(True) if below is None else F.col("delay") < below)
        return F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0))

    month = 720 * hour + 1  # exactly 30 days still count
    return placed.groupBy(severity).agg(
        F.sum("n").alias("deaths"),
        between(None, 0).alias("before_crash"),
        between(0, hour).alias("within_hour"),
        between(hour, 24 * hour).alias("within_day"),
        between(24 * hour, month).alias("within_30_days"),
        between(month, None).alias("later"),
        ((F.max(holds(low)) + F.max(holds(high))) / (2.0 * hour)).alias("median_hours"),
    )


def run_death_delay_by_severity(spark: SparkSession, root: str) -> DataFrame:
    return death_delay_by_severity(*load(spark, root, "units", "primary_person"))


DEATH_DELAY_BY_SEVERITY_SQL = f"""
WITH {CURRENT_PERSONS_CTE}, times AS (SELECT CRASH_ID, min(CRASH_TS) AS crash_ts FROM units GROUP BY 1), died AS (
  SELECT PRSN_INJRY_SEV_ID, (epoch_us(PRSN_DEATH_TS) - epoch_us(crash_ts)) / 3600000000.0 AS hours
  FROM cp JOIN times USING (CRASH_ID) WHERE PRSN_DEATH_TS IS NOT NULL AND crash_ts IS NOT NULL
)
SELECT PRSN_INJRY_SEV_ID, count(*) AS deaths, count(*) FILTER (hours < 0) AS before_crash,
       count(*) FILTER (hours >= 0 AND hours < 1) AS within_hour, count(*) FILTER (hours >= 1 AND hours < 24) AS within_day,
       count(*) FILTER (hours >= 24 AND hours <= 720) AS within_30_days, count(*) FILTER (hours > 720) AS later,
       median(hours) AS median_hours
FROM died GROUP BY 1
"""
