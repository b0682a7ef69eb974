"""Tables stored as folders of part files, samples under other file splits, and CSV copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as P
from crashlens.plans import estimates, models, streams
from crashlens.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("units", "primary_person", "charges"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", ["late_unit_alerts", "person_dedup", "units_current_version", "fatal_no_airbag_makes", "licensed_hit_and_run_crashes", "daily_unit_casualties", "hourly_speeding_charges"])
def test_streams_read_folders_like_files(spark, sf0001, folders, name):
    run = getattr(streams, f"run_stream_{name}")
    from_file = rows(run(spark, sf0001))
    assert from_file and rows(run(spark, folders)) == from_file


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    key, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for size in ("128m", "50k"):
            spark.conf.set(key, size)
            samples.append(rows(estimates.stratified_person_sample(read_table(spark, sf001, "primary_person"))))
    finally:
        spark.conf.set(key, before)
    assert samples[0] == samples[1]


def test_line_breaks_do_not_convert(spark):
    made = spark.createDataFrame([("12\n", "DAMAGED 5\n"), (" 12 ", "DAMAGED 5")], "n string, d string")
    assert [tuple(row) for row in made.select(P.lenient_int("n"), P.damage_level("d")).collect()] == [(None, None), (12, 5)]


def test_csv_copies_load_like_their_tables(spark, odd, tmp_path):
    from crashlens.sinks.files import write_result

    for name in schema.TABLES:
        table = read_table(spark, odd, name)
        write_result(table, f"{tmp_path}/{name}.csv", "csv")
        assert rows(read_table(spark, str(tmp_path), name, "csv").select(table.columns)) == rows(table)


def test_risk_model_scores_all_drivers_at_the_true_rate(spark, sf001):
    units, persons = read_table(spark, sf001, "units"), read_table(spark, sf001, "primary_person")
    scores = models.fatality_risk_model(units, persons)
    found = scores.agg(F.count(F.lit(1)), F.avg("p_killed"), F.avg("killed")).first()
    drivers = models.current_persons(persons, False).where("PRSN_TYPE_ID = 'DRIVER'").count()
    assert found[0] == drivers and abs(found[1] - found[2]) < 0.005
