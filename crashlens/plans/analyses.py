"""The ten batch analyses of the crash report and their variants.

Each analysis is a pure function from DataFrames to a lazy DataFrame; nothing runs until a caller
acts on the result. The analyses keep the report's established definitions, which differ in places
from the plain wording of its questions (a "pair" is any vehicle and any person of the same crash,
for instance); ``plans.worded`` holds the readings that follow the wording instead.

Counts over (vehicle, person) or (charge, person, vehicle) combinations use
``operators.pairs.combination_counts``: each side is reduced per crash before the join, so a pile-up
crash never multiplies into millions of rows. Each ``*_SQL`` constant states the same result as a
plain-join query over the raw tables, for checking the Spark plans against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as P
from crashlens.operators import ranking as R
from crashlens.operators.pairs import Side, combination_counts, crashes_with_all
from crashlens.plans.common import load

_LICENSED_SQL = "('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')"
_SEVERE_SQL = """(
    (u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
  )"""


# --- 1. Male person rows with a death count above two -------------------------------------------


def male_fatality_records(persons: DataFrame, min_deaths_exclusive: int = 2) -> DataFrame:
    """Person rows with gender ``MALE`` and ``DEATH_CNT`` above the threshold, repeats kept.

    Deaths are not summed per crash: three males with one death each in a crash give no row.
    """
    return persons.where((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > min_deaths_exclusive))


def male_fatality_crash_count(persons: DataFrame, min_deaths_exclusive: int = 2) -> DataFrame:
    """Distinct crashes having a row of ``male_fatality_records``; one row, 0 when none."""
    rows = male_fatality_records(persons, min_deaths_exclusive)
    return rows.agg(F.count_distinct("CRASH_ID").alias("more_than_2_male_dead"))


MALE_FATALITY_RECORDS_SQL = """
SELECT * FROM primary_person WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2
"""

MALE_FATALITY_CRASH_COUNT_SQL = """
SELECT count(DISTINCT CRASH_ID) AS more_than_2_male_dead
FROM primary_person WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2
"""


# --- 2. Crashes with a motorcycle --------------------------------------------------------------


def motorcycle_crashes(units: DataFrame, word: str = "MOTORCYCLE") -> DataFrame:
    """Distinct crashes with a vehicle whose body style contains ``word`` (case-sensitive)."""
    return units.where(P.contains("VEH_BODY_STYL_ID", word)).select("CRASH_ID").distinct()


def motorcycle_count_any_case(units: DataFrame, word: str = "MOTORCYCLE") -> DataFrame:
    """Number of distinct crashes whose body style, upper-cased, contains ``word``."""
    rows = units.where(P.contains_any_case("VEH_BODY_STYL_ID", word))
    return rows.agg(F.count_distinct("CRASH_ID").alias("crash_count"))


MOTORCYCLE_CRASHES_SQL = """
SELECT DISTINCT CRASH_ID FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""

MOTORCYCLE_COUNT_ANY_CASE_SQL = """
SELECT count(DISTINCT CRASH_ID) AS crash_count FROM units
WHERE upper(VEH_BODY_STYL_ID) LIKE '%MOTORCYCLE%'
"""


# --- 3. Makes by killed persons with undeployed airbags ---------------------------------------


def fatal_no_airbag_makes(
    units: DataFrame, persons: DataFrame, k: int = 5, drivers_only: bool = False
) -> DataFrame:
    """Top makes by (vehicle, person) pairs of a crash whose person was killed without airbag.

    A pair is any vehicle and any person with the same crash id; the person need not have been in
    that vehicle. Make ``NA`` and NULL are left out. With ``drivers_only`` the person must be of
    type ``DRIVER``.
    """
    people = persons.where(P.is_killed() & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED"))
    if drivers_only:
        people = people.where(F.col("PRSN_TYPE_ID") == "DRIVER")
    vehicles = units.where(F.col("VEH_MAKE_ID") != "NA")
    counts = combination_counts([Side(vehicles, ["VEH_MAKE_ID"]), Side(people)])
    return R.top_k(counts, k, "count", "VEH_MAKE_ID")


FATAL_NO_AIRBAG_MAKES_SQL = """
SELECT u.VEH_MAKE_ID, count(*) AS count
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND u.VEH_MAKE_ID <> 'NA'
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""

FATAL_NO_AIRBAG_MAKES_DRIVERS_SQL = """
SELECT u.VEH_MAKE_ID, count(*) AS count
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND u.VEH_MAKE_ID <> 'NA'
  AND p.PRSN_TYPE_ID = 'DRIVER'
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""


# --- 4. Crashes with a hit and run and a licensed person -----------------------------------------


def licensed_hit_and_runs(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct crashes with a hit-and-run vehicle and some licensed person, who may be anyone."""
    hit_and_run = units.where(F.col("VEH_HNR_FL") == "Y")
    licensed = persons.where(P.is_licensed())
    return crashes_with_all([hit_and_run, licensed])


LICENSED_HIT_AND_RUNS_SQL = f"""
SELECT DISTINCT u.CRASH_ID FROM units u
WHERE u.VEH_HNR_FL = 'Y'
  AND EXISTS (SELECT 1 FROM primary_person p WHERE p.CRASH_ID = u.CRASH_ID AND p.DRVR_LIC_TYPE_ID IN {_LICENSED_SQL})
"""


# --- 5. Licence states by non-female persons -----------------------------------------------------


def non_female_counts(persons: DataFrame) -> DataFrame:
    """Person rows whose gender is not ``FEMALE`` (NULL excluded), counted per licence state."""
    rows = persons.where(F.col("PRSN_GNDR_ID") != "FEMALE")
    return R.value_counts(rows, "DRVR_LIC_STATE_ID")


def non_female_state_ranking(persons: DataFrame) -> DataFrame:
    """Every licence state, NULL and sentinels included, in rank order; the first row answers."""
    return R.sort_ranked(non_female_counts(persons), "count", "DRVR_LIC_STATE_ID")


def non_female_top_known_states(persons: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` states with most non-female rows, leaving out NULL, ``NA`` and ``Unknown``."""
    counts = non_female_counts(persons.where(~F.col("DRVR_LIC_STATE_ID").isin(*schema.STATE_SENTINELS)))
    return R.top_k(counts, k, "count", "DRVR_LIC_STATE_ID")


NON_FEMALE_STATE_RANKING_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS count FROM primary_person
WHERE PRSN_GNDR_ID <> 'FEMALE' GROUP BY DRVR_LIC_STATE_ID
"""

NON_FEMALE_TOP_KNOWN_STATES_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS count FROM primary_person
WHERE PRSN_GNDR_ID <> 'FEMALE' AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown')
GROUP BY DRVR_LIC_STATE_ID
ORDER BY count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 2
"""


# --- 6. Makes ranked by injuries plus deaths -----------------------------------------------------


def casualty_totals(units: DataFrame) -> DataFrame:
    """Sum of ``TOT_INJRY_CNT + DEATH_CNT`` per make, make ``NA`` and NULL excluded.

    The addition is per row, so a row with either count NULL adds nothing, and a make whose rows
    all have a NULL gets a NULL total.
    """
    rows = units.where(F.col("VEH_MAKE_ID") != "NA")
    total = F.sum(F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).cast("long")
    return rows.groupBy("VEH_MAKE_ID").agg(total.alias("TOT_INJURIES"))


def casualty_makes_with_totals(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes at positions ``first``..``last`` by total descending (NULL last), with totals."""
    return R.rank_slice(casualty_totals(units), first, last, "TOT_INJURIES", "VEH_MAKE_ID")


def casualty_makes_3_to_5(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes at positions ``first``..``last`` by injuries plus deaths, without the totals."""
    return casualty_makes_with_totals(units, first, last).select("VEH_MAKE_ID")


def casualty_makes_dense_rank(units: DataFrame, low: int = 3, high: int = 5) -> DataFrame:
    """Makes whose total has dense rank ``low``..``high``; tied makes all appear."""
    return R.dense_rank_between(casualty_totals(units), low, high, "TOT_INJURIES").select("VEH_MAKE_ID")


CASUALTY_TOTALS_SQL = """
SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOT_INJURIES
FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID
"""

CASUALTY_MAKES_WITH_TOTALS_SQL = f"""
SELECT VEH_MAKE_ID, TOT_INJURIES FROM ({CASUALTY_TOTALS_SQL}) t
ORDER BY TOT_INJURIES DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST LIMIT 3 OFFSET 2
"""

CASUALTY_MAKES_3_TO_5_SQL = f"""
SELECT VEH_MAKE_ID FROM ({CASUALTY_MAKES_WITH_TOTALS_SQL}) s
"""

CASUALTY_MAKES_DENSE_RANK_SQL = f"""
SELECT VEH_MAKE_ID FROM (
  SELECT VEH_MAKE_ID, dense_rank() OVER (ORDER BY TOT_INJURIES DESC NULLS LAST) AS r
  FROM ({CASUALTY_TOTALS_SQL}) t
) d WHERE r BETWEEN 3 AND 5
"""


# --- 7. Top ethnicity per body style -------------------------------------------------------------


def body_style_ethnicity_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """(vehicle, person) pairs of a crash per (body style, ethnicity)."""
    return combination_counts(
        [Side(units, ["VEH_BODY_STYL_ID"]), Side(persons, ["PRSN_ETHNICITY_ID"])]
    )


def body_style_top_ethnicity(units: DataFrame, persons: DataFrame) -> DataFrame:
    """One ethnicity per body style: the most pairs, ties by ethnicity ascending.

    Body-style and ethnicity sentinels and NULLs are dropped first.
    """
    vehicles = units.where(~F.col("VEH_BODY_STYL_ID").isin(*schema.BODY_STYLE_SENTINELS))
    people = persons.where(~F.col("PRSN_ETHNICITY_ID").isin(*schema.ETHNICITY_SENTINELS))
    counts = body_style_ethnicity_counts(vehicles, people)
    top = R.top_per_group(counts, ["VEH_BODY_STYL_ID"], 1, "count", "PRSN_ETHNICITY_ID")
    return top.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


def body_style_top_ethnicity_ties(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Every ethnicity tied for the most pairs per body style; NULLs and sentinels are groups."""
    counts = body_style_ethnicity_counts(units, persons)
    return R.ties_per_group(counts, ["VEH_BODY_STYL_ID"], "count").select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"
    )


BODY_STYLE_TOP_ETHNICITY_SQL = """
WITH c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2
)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS rn
  FROM c
) r WHERE rn = 1
"""

BODY_STYLE_TOP_ETHNICITY_TIES_SQL = """
WITH c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  GROUP BY 1, 2
)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT *, rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC) AS rk FROM c
) r WHERE rk = 1
"""


# --- 8. Driver ZIPs in crashes with alcohol as a factor -------------------------------------------


def alcohol_zip_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """(vehicle, person) pairs per driver ZIP where the vehicle had alcohol in factor 1 or 2."""
    vehicles = units.where(P.any_contains(["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], "ALCOHOL"))
    people = persons.where(F.col("DRVR_ZIP").isNotNull())
    return combination_counts([Side(vehicles), Side(people, ["DRVR_ZIP"])])


def alcohol_top_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` ZIPs with most pairs, sentinel ZIPs included, without counts."""
    return R.top_k(alcohol_zip_counts(units, persons), k, "count", "DRVR_ZIP").select("DRVR_ZIP")


def alcohol_top_known_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` ZIPs with most pairs, leaving out ``UNK``, ``UNKNOWN`` and the empty string."""
    known = persons.where(~F.col("DRVR_ZIP").isin(*schema.ZIP_SENTINELS))
    return R.top_k(alcohol_zip_counts(units, known), k, "count", "DRVR_ZIP")


_ALCOHOL_PAIRS_SQL = """
SELECT p.DRVR_ZIP, count(*) AS count
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE p.DRVR_ZIP IS NOT NULL
  AND (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL'))
"""

ALCOHOL_TOP_ZIPS_WITH_COUNTS_SQL = f"""
{_ALCOHOL_PAIRS_SQL}
GROUP BY p.DRVR_ZIP ORDER BY count DESC, p.DRVR_ZIP ASC NULLS LAST LIMIT 5
"""

ALCOHOL_TOP_ZIPS_SQL = f"""
SELECT DRVR_ZIP FROM ({ALCOHOL_TOP_ZIPS_WITH_COUNTS_SQL}) t
"""

ALCOHOL_TOP_KNOWN_ZIPS_SQL = f"""
{_ALCOHOL_PAIRS_SQL}
  AND p.DRVR_ZIP NOT IN ('UNK', 'UNKNOWN', '')
GROUP BY p.DRVR_ZIP ORDER BY count DESC, p.DRVR_ZIP ASC NULLS LAST LIMIT 5
"""


# --- 9. Insured, severely damaged crashes without damaged property ------------------------------


def insured_severe_crashes(
    damages: DataFrame, units: DataFrame, charges: DataFrame, property_rows: DataFrame
) -> DataFrame:
    """Crashes meeting all three conditions, given the damage rows that satisfy condition 1."""
    insured_severe = units.where(P.is_insured_severe())
    other_charge = charges.where(F.col("CHARGE").isNotNull() & ~P.contains("CHARGE", "INSURANCE"))
    return crashes_with_all([property_rows, insured_severe, other_charge])


def insured_severe_no_property(damages: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """Distinct crashes with (1) a damage row exactly ``NONE``, (2) one vehicle both insured and
    damaged above ``DAMAGED 4`` and (3) a non-NULL charge without ``INSURANCE``.

    A crash without charges fails (3); a crash with an insurance charge and another charge passes.
    """
    none_rows = damages.where(F.col("DAMAGED_PROPERTY") == "NONE")
    return insured_severe_crashes(damages, units, charges, none_rows)


def insured_severe_no_damage_text(damages: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """As ``insured_severe_no_property``, with condition (1) a damage note containing ``NO DAMAGE``."""
    noted = damages.where(P.contains("DAMAGED_PROPERTY", "NO DAMAGE"))
    return insured_severe_crashes(damages, units, charges, noted)


_INSURED_SEVERE_SQL = f"""
SELECT DISTINCT d.CRASH_ID FROM damages d
WHERE {{property}}
  AND EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = d.CRASH_ID
              AND u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE' AND {_SEVERE_SQL})
  AND EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = d.CRASH_ID
              AND c.CHARGE IS NOT NULL AND NOT contains(c.CHARGE, 'INSURANCE'))
"""

INSURED_SEVERE_NO_PROPERTY_SQL = _INSURED_SEVERE_SQL.format(property="d.DAMAGED_PROPERTY = 'NONE'")
INSURED_SEVERE_NO_DAMAGE_TEXT_SQL = _INSURED_SEVERE_SQL.format(
    property="contains(d.DAMAGED_PROPERTY, 'NO DAMAGE')"
)


# --- 10. Makes by speeding, licensed, common-colour, common-state combinations -------------------


def common_plate_states(units: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` plate-state values with most vehicle rows among values that are not integers.

    NULL counts as not converting, so it can take a place (yet never matches a vehicle later).
    """
    rows = units.where(~P.converts_to_int("VEH_LIC_STATE_ID"))
    return R.top_values(rows, "VEH_LIC_STATE_ID", k, "vehicles")


def common_colours(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` colours with most vehicle rows, colour ``NA`` and NULL left out."""
    return R.top_values(units.where(F.col("VEH_COLOR_ID") != "NA"), "VEH_COLOR_ID", k, "vehicles")


def speeding_top_makes(
    charges: DataFrame, persons: DataFrame, units: DataFrame, k: int = 5, states: int = 25, colours: int = 10
) -> DataFrame:
    """Top makes by (charge, person, vehicle) combinations of a crash.

    The charge contains ``SPEED``, the person is licensed, and the vehicle has one of the commonest
    colours and plate states over all vehicles. Both lists have a fixed length, so they are
    broadcast. Makes ``NA`` and NULL are ordinary groups here.
    """
    vehicles = R.keep_members(units, "VEH_COLOR_ID", common_colours(units, colours))
    vehicles = R.keep_members(vehicles, "VEH_LIC_STATE_ID", common_plate_states(units, states))
    counts = combination_counts(
        [
            Side(charges.where(P.contains("CHARGE", "SPEED"))),
            Side(persons.where(P.is_licensed())),
            Side(vehicles, ["VEH_MAKE_ID"]),
        ]
    )
    return R.top_k(counts, k, "count", "VEH_MAKE_ID")


def speeding_reference_lists(units: DataFrame, states: int = 25, colours: int = 10) -> DataFrame:
    """The plate-state and colour lists of ``speeding_top_makes`` with positions and row counts."""
    parts = []
    for name, top, column in (
        ("state", common_plate_states(units, states), "VEH_LIC_STATE_ID"),
        ("colour", common_colours(units, colours), "VEH_COLOR_ID"),
    ):
        ranked = R.with_position(top, "vehicles", column)
        parts.append(
            ranked.select(
                F.lit(name).alias("list"),
                F.col("position").cast("int").alias("position"),
                F.col(column).alias("value"),
                "vehicles",
            )
        )
    return parts[0].unionByName(parts[1])


_LISTS_SQL = """
states AS (
  SELECT VEH_LIC_STATE_ID AS value, count(*) AS vehicles FROM units
  WHERE NOT coalesce(regexp_full_match(trim(VEH_LIC_STATE_ID), '[+-]?[0-9]+')
                     AND TRY_CAST(trim(VEH_LIC_STATE_ID) AS INTEGER) IS NOT NULL, false)
  GROUP BY 1 ORDER BY vehicles DESC, value ASC NULLS LAST LIMIT 25
),
colours AS (
  SELECT VEH_COLOR_ID AS value, count(*) AS vehicles FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY vehicles DESC, value ASC NULLS LAST LIMIT 10
)
"""

SPEEDING_TOP_MAKES_SQL = f"""
WITH {_LISTS_SQL}
SELECT u.VEH_MAKE_ID, count(*) AS count
FROM charges c
JOIN primary_person p ON p.CRASH_ID = c.CRASH_ID
JOIN units u ON u.CRASH_ID = c.CRASH_ID
WHERE contains(c.CHARGE, 'SPEED') AND p.DRVR_LIC_TYPE_ID IN {_LICENSED_SQL}
  AND u.VEH_COLOR_ID IN (SELECT value FROM colours)
  AND u.VEH_LIC_STATE_ID IN (SELECT value FROM states)
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""

SPEEDING_REFERENCE_LISTS_SQL = f"""
WITH {_LISTS_SQL}
SELECT 'state' AS list,
       CAST(row_number() OVER (ORDER BY vehicles DESC, value ASC NULLS LAST) AS INTEGER) AS position,
       value, vehicles FROM states
UNION ALL
SELECT 'colour', CAST(row_number() OVER (ORDER BY vehicles DESC, value ASC NULLS LAST) AS INTEGER),
       value, vehicles FROM colours
"""


# --- Runners: (spark, root) -> DataFrame --------------------------------------------------------


def run_male_fatality_records(spark: SparkSession, root: str) -> DataFrame:
    (persons,) = load(spark, root, "primary_person")
    return male_fatality_records(persons)


def run_male_fatality_crash_count(spark: SparkSession, root: str) -> DataFrame:
    (persons,) = load(spark, root, "primary_person")
    return male_fatality_crash_count(persons)


def run_motorcycle_crashes(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return motorcycle_crashes(units)


def run_motorcycle_count_any_case(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return motorcycle_count_any_case(units)


def run_fatal_no_airbag_makes(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return fatal_no_airbag_makes(units, persons)


def run_fatal_no_airbag_makes_drivers(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return fatal_no_airbag_makes(units, persons, drivers_only=True)


def run_licensed_hit_and_runs(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return licensed_hit_and_runs(units, persons)


def run_non_female_state_ranking(spark: SparkSession, root: str) -> DataFrame:
    (persons,) = load(spark, root, "primary_person")
    return non_female_state_ranking(persons)


def run_non_female_top_known_states(spark: SparkSession, root: str) -> DataFrame:
    (persons,) = load(spark, root, "primary_person")
    return non_female_top_known_states(persons)


def run_casualty_makes_3_to_5(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return casualty_makes_3_to_5(units)


def run_casualty_makes_with_totals(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return casualty_makes_with_totals(units)


def run_casualty_makes_dense_rank(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return casualty_makes_dense_rank(units)


def run_body_style_top_ethnicity(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return body_style_top_ethnicity(units, persons)


def run_body_style_top_ethnicity_ties(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return body_style_top_ethnicity_ties(units, persons)


def run_alcohol_top_zips(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return alcohol_top_zips(units, persons)


def run_alcohol_top_known_zips(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return alcohol_top_known_zips(units, persons)


def run_insured_severe_no_property(spark: SparkSession, root: str) -> DataFrame:
    damages, units, charges = load(spark, root, "damages", "units", "charges")
    return insured_severe_no_property(damages, units, charges)


def run_insured_severe_no_damage_text(spark: SparkSession, root: str) -> DataFrame:
    damages, units, charges = load(spark, root, "damages", "units", "charges")
    return insured_severe_no_damage_text(damages, units, charges)


def run_speeding_top_makes(spark: SparkSession, root: str) -> DataFrame:
    charges, persons, units = load(spark, root, "charges", "primary_person", "units")
    return speeding_top_makes(charges, persons, units)


def run_speeding_reference_lists(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return speeding_reference_lists(units)
