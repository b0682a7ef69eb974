"""Runners that drive each streaming job over the extract files under a folder and return its result.

Each run streams the table files present in ``root`` to completion (an available-now trigger) into a
new folder under the work folder, then reads the published result. Pointing a job at a folder that
keeps receiving files, with the same output folder, continues from its checkpoint instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens import schema
from crashlens.plans import analyses, maintenance
from crashlens.plans.common import run_folder
from crashlens.streaming import jobs
from crashlens.streaming.feeds import run_to_end, table_feed


def feed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The stream of one table in ``root``: ``<table>.parquet`` or ``<table>-*.parquet``, each a file or a folder of part files."""
    return table_feed(spark, f"{root}/{table}{{.parquet,-*.parquet}}", table)


def _result(spark: SparkSession, output: str, schema_: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema_).parquet(f"{output}/{jobs.RESULT}")


def run_stream_fatal_no_airbag_makes(spark: SparkSession, root: str) -> DataFrame:
    output = run_folder(spark, "stream_fatal_no_airbag_makes")
    run_to_end(jobs.stream_fatal_no_airbag_makes(feed(spark, root, "units"), feed(spark, root, "primary_person"), output))
    return _result(spark, output, "VEH_MAKE_ID string, count long")


def run_stream_licensed_hit_and_run_crashes(spark: SparkSession, root: str) -> DataFrame:
    output = run_folder(spark, "stream_licensed_hit_and_run_crashes")
    query = jobs.stream_licensed_hit_and_run_crashes(feed(spark, root, "units"), feed(spark, root, "primary_person"), output)
    run_to_end(query)
    return _result(spark, output, "CRASH_ID long, batch long").select("CRASH_ID")


def run_stream_person_dedup(spark: SparkSession, root: str) -> DataFrame:
    output = run_folder(spark, "stream_person_dedup")
    run_to_end(jobs.stream_person_dedup(feed(spark, root, "primary_person"), output))
    return _result(spark, output, schema.PRIMARY_PERSON)


def run_stream_daily_unit_casualties(spark: SparkSession, root: str) -> DataFrame:
    output = run_folder(spark, "stream_daily_unit_casualties")
    run_to_end(jobs.stream_daily_unit_casualties(feed(spark, root, "units"), output))
    return _result(spark, output, "crash_day date, units long, injuries long, deaths long")


def run_stream_hourly_speeding_charges(spark: SparkSession, root: str) -> DataFrame:
    output = run_folder(spark, "stream_hourly_speeding_charges")
    run_to_end(jobs.stream_hourly_speeding_charges(feed(spark, root, "charges"), output))
    return _result(spark, output, "window_start timestamp, window_end timestamp, speeding_charges long")


def run_stream_units_current_version(spark: SparkSession, root: str) -> DataFrame:
    output = run_folder(spark, "stream_units_current_version")
    run_to_end(jobs.stream_units_current_version(feed(spark, root, "units"), output))
    return jobs.read_current_units(spark, output)


def run_stream_late_unit_alerts(spark: SparkSession, root: str) -> DataFrame:
    output = run_folder(spark, "stream_late_unit_alerts")
    run_to_end(jobs.stream_late_unit_alerts(feed(spark, root, "units"), output))
    return _result(spark, output, jobs.late_unit_alerts_schema())


# --- The same results as batch queries over all rows, for checking the streams -----------------------

STREAM_FATAL_NO_AIRBAG_MAKES_SQL = analyses.FATAL_NO_AIRBAG_MAKES_SQL
STREAM_LICENSED_HIT_AND_RUN_CRASHES_SQL = analyses.LICENSED_HIT_AND_RUNS_SQL
STREAM_PERSON_DEDUP_SQL = "SELECT DISTINCT * FROM primary_person"
STREAM_UNITS_CURRENT_VERSION_SQL = maintenance.UNIT_LATEST_UPSERT_SQL

STREAM_DAILY_UNIT_CASUALTIES_SQL = """
SELECT CAST(CRASH_TS AT TIME ZONE 'UTC' AS DATE) AS crash_day, count(*) AS units,
       CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths
FROM units WHERE CRASH_TS IS NOT NULL GROUP BY 1
"""

STREAM_HOURLY_SPEEDING_CHARGES_SQL = """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS speeding_charges FROM (
  SELECT time_bucket(INTERVAL 1 HOUR, LOAD_TS AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start
  FROM charges WHERE upper(CHARGE) LIKE '%SPEED%'
) h GROUP BY window_start
"""

STREAM_LATE_UNIT_ALERTS_SQL = """
SELECT *, CAST(floor((epoch_us(LOAD_TS) - epoch_us(CRASH_TS)) / 86400000000) AS BIGINT) AS lag_days
FROM units WHERE CRASH_TS IS NOT NULL AND epoch_us(LOAD_TS) - epoch_us(CRASH_TS) > 5184000000000
"""
