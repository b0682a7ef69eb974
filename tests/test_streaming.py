"""Streaming jobs fed in several files and batches, stopped and restarted, equal the batch queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.operators.versions import current_units, split_repeats
from crashlens.plans import analyses as A
from crashlens.sources.tables import read_table
from crashlens.streaming import jobs
from crashlens.streaming.feeds import run_to_end, table_feed
from tests.builders import tables

PARTS = 4


def parts_of(spark, root, name):
    """A table cut into ``PARTS`` slices by a hash of the whole row, so arrival order is mixed."""
    df = read_table(spark, root, name)
    slot = F.pmod(F.xxhash64(*schema.SCHEMAS[name].fieldNames()), F.lit(PARTS))
    return [df.where(slot == i) for i in range(PARTS)]


def arrive(frames, folder, name, which):
    """Append the chosen slices to the feed folder as new files."""
    for i in which:
        frames[name][i].coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def feed(spark, folder, name):
    return table_feed(spark, f"{folder}/{name}", name, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def frames(spark, sf0001):
    return {name: parts_of(spark, sf0001, name) for name in ("units", "primary_person", "charges")}


def same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def run_twice(start_job, frames, folder, names):
    """Half the files arrive, the job runs and stops; the rest arrive and it restarts from its checkpoint."""
    out = f"{folder}/out"
    for name in names:
        arrive(frames, folder, name, range(PARTS // 2))
    run_to_end(start_job(out))
    for name in names:
        arrive(frames, folder, name, range(PARTS // 2, PARTS))
    run_to_end(start_job(out))
    return out


def test_fatal_no_airbag_stream_equals_batch(spark, frames, sf0001, scratch):
    folder = scratch

    def job(output):
        return jobs.stream_fatal_no_airbag_makes(feed(spark, folder, "units"), feed(spark, folder, "primary_person"), output)

    out = run_twice(job, frames, folder, ["units", "primary_person"])
    result = spark.read.parquet(f"{out}/result")
    units, persons = read_table(spark, sf0001, "units"), read_table(spark, sf0001, "primary_person")
    assert same(result, A.fatal_no_airbag_makes(units, persons))


def test_hit_and_run_stream_emits_each_crash_once(spark, frames, sf0001, scratch):
    folder = scratch

    def job(output):
        return jobs.stream_licensed_hit_and_run_crashes(
            feed(spark, folder, "units"), feed(spark, folder, "primary_person"), output
        )

    out = run_twice(job, frames, folder, ["units", "primary_person"])
    emitted = spark.read.schema("CRASH_ID long, batch long").parquet(f"{out}/result")
    assert emitted.count() == emitted.select("CRASH_ID").distinct().count()
    units, persons = read_table(spark, sf0001, "units"), read_table(spark, sf0001, "primary_person")
    assert same(emitted.select("CRASH_ID"), A.licensed_hit_and_runs(units, persons))


def test_hit_and_run_stream_skips_crashes_of_earlier_batches(spark, scratch):
    # The same made-up crash arrives in two files, each a batch of its own.
    rows = tables(spark, units=[{"CRASH_ID": 1, "VEH_HNR_FL": "Y"}], primary_person=[{"CRASH_ID": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"}])
    for _ in range(2):
        for name in ("units", "primary_person"):
            rows[name].write.mode("append").parquet(f"{scratch}/{name}")
        run_to_end(jobs.stream_licensed_hit_and_run_crashes(feed(spark, scratch, "units"), feed(spark, scratch, "primary_person"), f"{scratch}/out"))
    assert spark.read.schema("CRASH_ID long, batch long").parquet(f"{scratch}/out/result").count() == 1


def test_person_dedup_stream(spark, frames, sf0001, scratch):
    folder = scratch
    out = run_twice(lambda o: jobs.stream_person_dedup(feed(spark, folder, "primary_person"), o), frames, folder, ["primary_person"])
    result = spark.read.schema(schema.PRIMARY_PERSON).parquet(f"{out}/result")
    assert same(result, read_table(spark, sf0001, "primary_person").distinct())


def test_person_dedup_shuffles_only_possible_copies_and_replays_add_nothing(spark, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(jobs, "split_repeats", lambda *given: kept.append([part.count() for part in split_repeats(*given)]) or split_repeats(*given))
    first = [{"CRASH_ID": n, "PRSN_NBR": 1, "UNIT_NBR": n or None} for n in range(100)]
    # Later come copies of two rows, one of them without a vehicle, an amended row, and a new one twice.
    later = [first[0], first[1], first[2] | {"PRSN_AGE": 30}, *[{"CRASH_ID": 100, "PRSN_NBR": 1}] * 2]
    for batch in (first, later):
        tables(spark, primary_person=batch)["primary_person"].coalesce(1).write.mode("append").parquet(f"{scratch}/primary_person")
        run_to_end(jobs.stream_person_dedup(feed(spark, scratch, "primary_person"), f"{scratch}/out"))
    assert kept == [[100, 0], [0, 8]]
    result = spark.read.schema(schema.PRIMARY_PERSON).parquet(f"{scratch}/out/result")
    expected = spark.read.schema(schema.PRIMARY_PERSON).parquet(f"{scratch}/primary_person").distinct()
    assert result.count() == 102 and same(result, expected)
    # Without its checkpoint, the job gets all files again.
    monkeypatch.setattr(jobs, "CHECKPOINT", "_other")
    run_to_end(jobs.stream_person_dedup(feed(spark, scratch, "primary_person"), f"{scratch}/out"))
    assert same(spark.read.schema(schema.PRIMARY_PERSON).parquet(f"{scratch}/out/result"), expected)


def test_person_dedup_refuses_results_of_the_file_sink(spark, scratch):
    tables(spark, primary_person=[{"CRASH_ID": 1}])["primary_person"].write.parquet(f"{scratch}/primary_person")
    persons = feed(spark, scratch, "primary_person")
    run_to_end(persons.writeStream.format("parquet").option("path", f"{scratch}/out/result").option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start())
    with pytest.raises(ValueError, match="new output folder"):
        jobs.stream_person_dedup(persons, f"{scratch}/out")


def test_daily_casualties_stream(spark, frames, sf0001, scratch):
    folder = scratch
    out = run_twice(lambda o: jobs.stream_daily_unit_casualties(feed(spark, folder, "units"), o), frames, folder, ["units"])
    expected = jobs.daily_unit_casualties(read_table(spark, sf0001, "units"))
    assert same(spark.read.parquet(f"{out}/result"), expected)


def test_hourly_speeding_stream(spark, frames, sf0001, scratch):
    folder = scratch
    out = run_twice(lambda o: jobs.stream_hourly_speeding_charges(feed(spark, folder, "charges"), o), frames, folder, ["charges"])
    expected = jobs.hourly_speeding_charges(read_table(spark, sf0001, "charges"))
    assert same(spark.read.parquet(f"{out}/result"), expected)


def test_units_current_version_stream(spark, frames, sf0001, scratch):
    folder = scratch
    out = run_twice(lambda o: jobs.stream_units_current_version(feed(spark, folder, "units"), o), frames, folder, ["units"])
    expected = current_units(read_table(spark, sf0001, "units"))
    assert same(jobs.read_current_units(spark, out), expected)


def test_late_alerts_stream(spark, frames, sf0001, scratch):
    folder = scratch
    out = run_twice(lambda o: jobs.stream_late_unit_alerts(feed(spark, folder, "units"), o), frames, folder, ["units"])
    result = spark.read.schema(jobs.late_unit_alerts_schema()).parquet(f"{out}/result")
    assert same(result, jobs.late_unit_alerts(read_table(spark, sf0001, "units")))
    assert result.where(F.col("lag_days") < 60).count() == 0


def test_a_failed_write_keeps_the_published_result(spark, scratch):
    jobs._publish(spark.range(3), scratch)
    with pytest.raises(Exception, match="made to fail"):
        jobs._publish(spark.range(5).selectExpr("id + raise_error('made to fail') AS id"), scratch)
    assert spark.read.parquet(f"{scratch}/{jobs.RESULT}").count() == 3
    jobs._publish(spark.range(4), scratch)
    assert spark.read.parquet(f"{scratch}/{jobs.RESULT}").count() == 4
