"""Current-version merges: latest load wins, whatever the order, batching or repetition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crashlens import schema
from crashlens.operators.versions import current_persons, current_units, merge_latest
from crashlens.plans import maintenance
from crashlens.sinks.versioned import committed_versions, compact, read_latest
from tests.builders import table

T1 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def unit_rows(spark):
    return table(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "FIN_RESP_TYPE_ID": "NA", "LOAD_TS": T1},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "FIN_RESP_TYPE_ID": "PROOF OF LIABILITY INSURANCE", "LOAD_TS": T2},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "FIN_RESP_TYPE_ID": "PROOF OF LIABILITY INSURANCE", "LOAD_TS": T2},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "FIN_RESP_TYPE_ID": "NA", "LOAD_TS": T1},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "FIN_RESP_TYPE_ID": None, "LOAD_TS": T1},
    ])


def test_latest_load_wins_and_repeats_collapse(spark):
    got = current_units(unit_rows(spark)).select("CRASH_ID", "UNIT_NBR", "FIN_RESP_TYPE_ID").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 1, "PROOF OF LIABILITY INSURANCE"), (1, 2, "NA"), (2, 1, None)], key=str
    )


def test_merge_laws(spark):
    rows = unit_rows(spark)
    whole = current_units(rows)
    newer = rows.where(F.col("LOAD_TS") == F.lit(T2))
    older = rows.where(F.col("LOAD_TS") == F.lit(T1))
    empty = spark.createDataFrame([], schema.UNITS)
    in_order = merge_latest(merge_latest(empty, older, schema.UNIT_KEY), newer, schema.UNIT_KEY)
    reversed_order = merge_latest(merge_latest(empty, newer, schema.UNIT_KEY), older, schema.UNIT_KEY)
    assert sorted_rows(in_order) == sorted_rows(whole) == sorted_rows(reversed_order)
    assert sorted_rows(merge_latest(whole, whole, schema.UNIT_KEY)) == sorted_rows(whole)


def test_person_ties_all_stay_and_null_unit_is_its_own_key(spark):
    persons = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": None, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "KILLED", "LOAD_TS": T1},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "NOT INJURED", "LOAD_TS": T1},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "POSSIBLE INJURY", "LOAD_TS": T2},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "KILLED", "LOAD_TS": T2},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "KILLED", "LOAD_TS": T2},
    ])
    got = sorted(((r.UNIT_NBR, r.PRSN_INJRY_SEV_ID) for r in current_persons(persons).collect()), key=str)
    assert got == sorted([(None, "KILLED"), (1, "POSSIBLE INJURY"), (1, "KILLED")], key=str)


def test_snapshot_table_survives_a_replayed_batch(spark, scratch):
    rows = unit_rows(spark)
    path = f"{scratch}/units"
    first = maintenance.upsert_units(spark, path, rows.where(F.col("LOAD_TS") == F.lit(T2)))
    second = maintenance.upsert_units(spark, path, rows.where(F.col("LOAD_TS") == F.lit(T1)))
    maintenance.upsert_units(spark, path, rows.where(F.col("LOAD_TS") == F.lit(T1)), version=second)
    assert committed_versions(spark, path) == [first, second]
    current = sorted_rows(current_units(rows))
    assert sorted_rows(read_latest(spark, path, schema.UNITS, schema.UNIT_KEY)) == current
    assert len(compact(spark, path, schema.UNITS, schema.UNIT_KEY)) == 2
    assert sorted_rows(read_latest(spark, path, schema.UNITS, schema.UNIT_KEY)) == current
    assert maintenance.upsert_units(spark, path, rows) == second + 1
    assert sorted_rows(read_latest(spark, path, schema.UNITS, schema.UNIT_KEY)) == current


def test_merging_writes_only_the_batch(spark, scratch):
    rows = unit_rows(spark)
    path = f"{scratch}/units"
    maintenance.upsert_units(spark, path, rows)
    small = maintenance.upsert_units(spark, path, rows.limit(1))
    assert spark.read.parquet(f"{path}/v={small:08d}").count() == 1


def test_queries_over_materialised_current_tables_match(spark, sf0001):
    from crashlens.plans import profiles, worded
    from crashlens.sources.tables import load_tables

    t = load_tables(spark, sf0001)
    cu, cp = current_units(t["units"]), current_persons(t["primary_person"])
    pairs = [
        (worded.crash_summary(t["units"], t["primary_person"], t["charges"], t["damages"]),
         worded.crash_summary(cu, cp, t["charges"], t["damages"], current=True)),
        (worded.driver_killed_no_airbag_makes(t["units"], t["primary_person"]),
         worded.driver_killed_no_airbag_makes(cu, cp, current=True)),
        (profiles.make_severity_pivot(t["units"], t["primary_person"]), profiles.make_severity_pivot(cu, cp, current=True)),
        (profiles.fatal_factor_lift(t["units"], t["primary_person"]), profiles.fatal_factor_lift(cu, cp, current=True)),
    ]
    for raw, materialised in pairs:
        assert sorted_rows(raw) == sorted_rows(materialised)
