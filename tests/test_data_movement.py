"""How much of the tables queries move between tasks and hold in memory, read from their plans, files and helpers."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import functions as F

from crashlens import schema
from crashlens.operators.versions import row_hash, split_repeats
from crashlens.plans import history, maintenance, mistakes, models, profiles, releases, worded
from crashlens.plans.common import load
from crashlens.sinks import files, versioned
from tests.builders import table


def columns_of(df, node: str, entry: str) -> set[str]:
    """Names of the columns that the plan's nodes of one kind list under ``entry``."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    found = re.findall(rf"\(\d+\) {node}\n(?:.+\n)*?{entry} \[\d+\]: \[(.*)\]", plan)
    assert found
    return set(re.findall(r"(\w+)#\d+", " ".join(found)))


def test_crash_summary_shuffles_only_what_it_counts(spark, sf0001):
    shuffled = columns_of(worded.run_crash_summary(spark, sf0001), "Exchange", "Input")
    assert "PRSN_INJRY_SEV_ID" in shuffled
    assert not shuffled & {"DRVR_ZIP", "PRSN_AIRBAG_ID", "CHARGE", "DAMAGED_PROPERTY"}


def test_row_hash_tells_null_places_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", "")], "x string, y string")
    assert rows.select(row_hash(rows)).distinct().count() == 3


def test_drivers_are_joined_once_for_training_and_scoring(spark, sf0001):
    scores = models.run_fatality_risk_model(spark, sf0001)
    assert scores.inputFiles() and all("/driver_features/" in name for name in scores.inputFiles())


def test_crash_profiles_are_counted_once_for_training_and_assignment(spark, sf0001):
    clusters = models.run_crash_profile_clusters(spark, sf0001)
    assert clusters.inputFiles() and all("/crash_profiles/" in name for name in clusters.inputFiles())


def test_case_files_are_compressed_and_people_shuffled_once(spark, sf0001):
    made = releases.run_vehicle_case_files(spark, sf0001)
    assert all(name.endswith(".json.gz") for name in made.inputFiles())
    tables = load(spark, sf0001, "units", "primary_person", "charges", "endorsements", "restrictions")
    assert "persons" not in columns_of(releases.vehicle_case_files(*tables), "Exchange", "Input")
    assert "DRVR_ZIP" not in columns_of(releases.vehicle_case_files(*tables), "Exchange", "Input")


def test_split_repeats_keeps_all_rows_and_every_repeat_together(spark):
    rows = spark.range(1000).select(F.when(F.col("id") > 5, F.col("id")).alias("a"), (F.col("id") % 7).alias("b"))
    single, rest = split_repeats(rows, "a")
    assert single.count() + rest.count() == 1000
    assert single.count() > 900
    assert single.where("a IS NULL").count() == 0 and rest.where("a IS NULL").count() == 6


def test_misread_ids_that_meet_no_other_are_not_grouped(spark, monkeypatch):
    # Vehicle ids made up for this test: the first two differ in their last character.
    units = table(spark, "units", [{"CRASH_ID": n, "UNIT_NBR": 1, "VIN": vin} for n, vin in enumerate(["A" * 17, "A" * 16 + "B", "C" * 17, "D" * 17])])
    kept = []
    monkeypatch.setattr(mistakes, "split_repeats", lambda *given: kept.append(split_repeats(*given)) or kept[-1])
    assert [tuple(row) for row in mistakes.misread_vin_links(units).collect()] == [("A" * 17, "A" * 16 + "B", 17, 1, 1)]
    assert kept[0][1].count() == 2


def test_only_repeated_rows_are_shuffled_whole(spark, scratch, monkeypatch):
    rows = table(spark, "damages", [{"CRASH_ID": n % 90, "DAMAGED_PROPERTY": None} for n in range(100)])
    kept = []
    monkeypatch.setattr(maintenance, "split_repeats", lambda *given: kept.append(split_repeats(*given)) or kept[-1])
    assert [tuple(row) for row in maintenance.remove_exact_duplicates(spark, {"damages": rows}, scratch).collect()] == [("damages", 100, 90, 10)]
    assert kept[0][1].count() == 20


def test_csv_results_are_cut_into_files_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 10)
    rows = spark.range(0, 35, 1, 1)
    files.write_result(rows, f"{scratch}/many", "csv")
    files.write_result(rows, f"{scratch}/one", "csv", single_file=True)
    assert len(files.data_files(spark, f"{scratch}/many")) == 4 and len(files.data_files(spark, f"{scratch}/one")) == 1
    assert files.read_result(spark, f"{scratch}/many", rows.schema).count() == 35


def test_load_lag_groups_no_single_loads(spark, sf0001):
    lags = profiles.run_load_lag_profile(spark, sf0001)
    assert "LOAD_TS" not in columns_of(lags, "HashAggregate", "Keys")


def test_factors_are_grouped_without_their_vehicles(spark, sf0001):
    ranking = profiles.run_contrib_factor_ranking(spark, sf0001)
    assert columns_of(ranking, "HashAggregate", "Keys") == {"factor"}


def test_merging_persons_shuffles_only_records_that_come_again(spark, scratch, monkeypatch):
    persons = table(spark, "primary_person", [{"CRASH_ID": n % 90, "UNIT_NBR": None, "PRSN_NBR": 1} for n in range(100)])
    kept = []
    monkeypatch.setattr(versioned, "split_repeats", lambda *given: kept.append(split_repeats(*given)) or kept[-1])
    maintenance.upsert_persons(spark, f"{scratch}/persons", persons)
    assert versioned.read_latest(spark, f"{scratch}/persons", schema.PRIMARY_PERSON, schema.PERSON_KEY, all_ties=True).count() == 90
    assert kept[0][1].count() == 20


def test_histories_are_computed_once_and_only_records_of_several_merges_shuffled(spark, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(versioned, "split_repeats", lambda *given: kept.append(split_repeats(*given)) or kept[-1])
    first = [{"CRASH_ID": n, "VIN": "A", "LOAD_TS": datetime(2024, 1, 1)} for n in range(100)]
    later = [row | {"VIN": "B", "LOAD_TS": datetime(2024, 1, 2)} for row in first[:10]]
    for batch in (first, later):
        # A vehicle without a number comes in both.
        history.merge_unit_history(spark, f"{scratch}/h", table(spark, "units", [*batch, batch[0] | {"UNIT_NBR": None}]))
    assert not kept
    versions = history.read_unit_history(spark, f"{scratch}/h")
    assert versions.where("UNIT_NBR IS NOT NULL").count() == 110
    assert [row.VIN for row in versions.where("UNIT_NBR IS NULL").collect()] == ["B"]
    assert kept[0][0].count() == 90 and kept[0][1].count() == 32


def test_an_empty_table_of_versions_is_left_out_of_plans(spark, scratch):
    rows = versioned.read_latest(spark, f"{scratch}/none", schema.UNITS, schema.UNIT_KEY)
    assert rows.columns == schema.UNITS.fieldNames() and rows.count() == 0
    joined = rows.join(table(spark, "units", [{"CRASH_ID": 1}]), list(schema.UNIT_KEY))
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
