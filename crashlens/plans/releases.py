"""Person data made ready for others: a public release in which nobody stands out, and nested case files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as P
from crashlens.operators.versions import current_persons, current_units
from crashlens.plans.common import load, run_folder
from crashlens.plans.worded import CURRENT_PERSONS_CTE, CURRENT_UNITS_CTE
from crashlens.sinks.files import read_result, write_result

#: What may tell who a person is, and what stands for a hidden area.
TRAITS = ("age_band", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "zip3")
HIDDEN = "***"

UNIT_KEY = list(schema.UNIT_KEY)


def public_person_release(persons: DataFrame, k: int = 10, current: bool = False) -> DataFrame:
    """Current person records without ids, each sharing its age band, gender, ethnicity and area with at least ``k - 1`` others.

    The area is the first three digits of the ZIP code. Persons in groups smaller than ``k`` get ``***`` for it and are
    grouped again; those whose group is still too small are left out. Equal records are one row with a number until the
    end, so both passes work on the distinct combinations, and the largest group is a few rows.
    """
    zip3 = F.when(F.col("DRVR_ZIP").rlike("^[0-9]{5}"), F.substring("DRVR_ZIP", 1, 3))
    rows = current_persons(persons, current).select(
        P.age_band().alias("age_band"), "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", zip3.alias("zip3"), "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID"
    )
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    held = F.collect_list(F.struct("PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "n"))
    groups = counted.groupBy(*TRAITS).agg(F.sum("n").alias("size"), held.alias("held"))
    wider = groups.withColumn("zip3", F.when(F.col("size") >= k, F.col("zip3")).otherwise(HIDDEN))
    released = wider.groupBy(*TRAITS).agg(F.sum("size").alias("size"), F.flatten(F.collect_list("held")).alias("held")).where(F.col("size") >= k)
    return _repeated(released.select(*TRAITS, F.inline("held")), "n")


def _repeated(rows: DataFrame, n: str, share: int = 10_000) -> DataFrame:
    """Each row as often as its column ``n`` says, without that column; many copies of a row are made by many tasks."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = rows.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), n, F.lit(share).cast("long")))).repartition(tasks)
    copies = F.explode(F.sequence("_from", F.least(F.col("_from") + share - 1, n)))
    return shares.withColumn("_copy", copies).drop(n, "_from", "_copy")


def run_public_person_release(spark: SparkSession, root: str) -> DataFrame:
    return public_person_release(*load(spark, root, "primary_person"))


PUBLIC_PERSON_RELEASE_SQL = f"""
WITH {CURRENT_PERSONS_CTE}, traits AS (
  SELECT CASE WHEN PRSN_AGE IS NULL OR PRSN_AGE NOT BETWEEN 0 AND 120 THEN 'invalid' WHEN PRSN_AGE <= 15 THEN '0-15'
              WHEN PRSN_AGE <= 24 THEN '16-24' WHEN PRSN_AGE <= 44 THEN '25-44' WHEN PRSN_AGE <= 64 THEN '45-64' ELSE '65+' END AS age_band,
         PRSN_GNDR_ID, PRSN_ETHNICITY_ID, CASE WHEN regexp_matches(DRVR_ZIP, '^[0-9]{{5}}') THEN left(DRVR_ZIP, 3) END AS zip3,
         PRSN_TYPE_ID, PRSN_INJRY_SEV_ID
  FROM cp
), grouped AS (SELECT *, count(*) OVER (PARTITION BY age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3) AS size FROM traits),
again AS (
  SELECT * EXCLUDE (size), count(*) OVER (PARTITION BY age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID) AS size
  FROM (SELECT * REPLACE ('***' AS zip3) FROM grouped WHERE size < 10) small
)
SELECT * EXCLUDE (size) FROM grouped WHERE size >= 10 UNION ALL SELECT * EXCLUDE (size) FROM again WHERE size >= 10
"""


#: The lists of a case file with the type of their entries.
CASE_LISTS = {
    "persons": "struct<PRSN_NBR: long, PRSN_TYPE_ID: string, PRSN_INJRY_SEV_ID: string, PRSN_AGE: int, PRSN_GNDR_ID: string>",
    "charges": "struct<PRSN_NBR: long, CHARGE: string, CITATION_NBR: string>",
    "endorsements": "string",
    "restrictions": "string",
}
CASE_FILE = "CRASH_ID long, UNIT_NBR long, CRASH_TS timestamp, VIN string, VEH_MAKE_ID string, VEH_BODY_STYL_ID string, " + ", ".join(
    f"{name} array<{kind}>" for name, kind in CASE_LISTS.items()
)


def vehicle_case_files(units: DataFrame, persons: DataFrame, charges: DataFrame, endorsements: DataFrame, restrictions: DataFrame, current: bool = False) -> DataFrame:
    """One nested row per current vehicle record: its people, charges and licence codes as sorted lists.

    Every table is reduced to one row per vehicle before it meets the others, so nothing multiplies. A list without
    entries is empty. NULL sorts first.
    """

    def codes(rows: DataFrame, column: str, name: str) -> DataFrame:
        return rows.groupBy(*UNIT_KEY).agg(F.sort_array(F.collect_set(column)).alias(name))

    parts = (
        # Dealt by vehicle, a vehicle's people are already together when their current versions are known.
        current_persons(persons, current, deal_by=UNIT_KEY).groupBy(*UNIT_KEY).agg(F.sort_array(F.collect_list(F.struct("PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_AGE", "PRSN_GNDR_ID"))).alias("persons")),
        charges.groupBy(*UNIT_KEY).agg(F.sort_array(F.collect_set(F.struct("PRSN_NBR", "CHARGE", "CITATION_NBR"))).alias("charges")),
        codes(endorsements, "DRVR_LIC_ENDORS_ID", "endorsements"),
        codes(restrictions, "DRVR_LIC_RESTRIC_ID", "restrictions"),
    )
    files = current_units(units, current)
    for part in parts:
        files = files.join(part, UNIT_KEY, "left")
    lists = [F.coalesce(name, F.array().cast(f"array<{kind}>")).alias(name) for name, kind in CASE_LISTS.items()]
    return files.select(*UNIT_KEY, "CRASH_TS", "VIN", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", *lists)


def run_vehicle_case_files(spark: SparkSession, root: str) -> DataFrame:
    """The case files of all vehicles, written as JSON and read back."""
    path = run_folder(spark, "case_files")
    write_result(vehicle_case_files(*load(spark, root, "units", "primary_person", "charges", "endorsements", "restrictions")), path, "json", compression="gzip")
    return read_result(spark, path, CASE_FILE, "json")


def _list(table: str, fields: tuple[str, ...], name: str, where: str = "true") -> str:
    entry = fields[0] if len(fields) == 1 else "{" + ", ".join(f"'{f}': {f}" for f in fields) + "}"
    order = ", ".join(f"{f} NULLS FIRST" for f in fields)
    return f"{name}_of AS (SELECT CRASH_ID, UNIT_NBR, list({entry} ORDER BY {order}) AS {name} FROM {table} WHERE {where} GROUP BY ALL)"


_CHARGE = ("PRSN_NBR", "CHARGE", "CITATION_NBR")
VEHICLE_CASE_FILES_SQL = f"""
WITH {CURRENT_UNITS_CTE}, {CURRENT_PERSONS_CTE},
{_list("cp", ("PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_AGE", "PRSN_GNDR_ID"), "persons")},
{_list("(SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE, CITATION_NBR FROM charges)", _CHARGE, "charges")},
{_list("(SELECT DISTINCT * EXCLUDE (LOAD_TS) FROM endorsements)", ("DRVR_LIC_ENDORS_ID",), "endorsements", "DRVR_LIC_ENDORS_ID IS NOT NULL")},
{_list("(SELECT DISTINCT * EXCLUDE (LOAD_TS) FROM restrictions)", ("DRVR_LIC_RESTRIC_ID",), "restrictions", "DRVR_LIC_RESTRIC_ID IS NOT NULL")}
SELECT CRASH_ID, UNIT_NBR, CRASH_TS, VIN, VEH_MAKE_ID, VEH_BODY_STYL_ID, coalesce(persons, []) AS persons, coalesce(charges, []) AS charges,
       coalesce(endorsements, []) AS endorsements, coalesce(restrictions, []) AS restrictions
FROM cu LEFT JOIN persons_of USING (CRASH_ID, UNIT_NBR) LEFT JOIN charges_of USING (CRASH_ID, UNIT_NBR)
LEFT JOIN endorsements_of USING (CRASH_ID, UNIT_NBR) LEFT JOIN restrictions_of USING (CRASH_ID, UNIT_NBR)
"""
