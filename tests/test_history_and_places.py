"""Histories merged in any order, stretches across block borders, groups in a release and medians, against plain Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from statistics import median

import pytest
from pyspark.sql import functions as F

from crashlens.plans import history, places, releases
from tests.builders import tables

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _days(n: int) -> datetime:
    return START + timedelta(days=n)


def _loads(draw: random.Random, count: int) -> list[dict]:
    made = {}
    for _ in range(count):
        row = {"CRASH_ID": draw.randrange(4), "UNIT_NBR": draw.randrange(2), "VIN": draw.choice([None, "", "A", "a"]), "DEATH_CNT": draw.choice([None, 0, 1])}
        made.setdefault((row["CRASH_ID"], row["UNIT_NBR"], day := draw.randrange(12)), row | {"LOAD_TS": _days(day)})
    return list(made.values())


def _versions(loads: list[dict]) -> list[tuple]:
    out = []
    for key in {(row["CRASH_ID"], row["UNIT_NBR"]) for row in loads}:
        own, versions = sorted((row for row in loads if (row["CRASH_ID"], row["UNIT_NBR"]) == key), key=lambda row: row["LOAD_TS"]), []
        for before, row in zip([None, *own], own, strict=False):
            changed = [] if before is None else [name for name in ("DEATH_CNT", "VIN") if row[name] != before[name]]
            if before is None or changed:
                versions.append((row["LOAD_TS"], changed, row["VIN"], row["DEATH_CNT"]))
        ends = [version[0] for version in versions[1:]] + [None]
        out += [(*key, n, at, end, *rest) for n, ((at, *rest), end) in enumerate(zip(versions, ends, strict=True), 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_history_is_the_same_in_any_order_and_batches(spark, scratch, seed):
    draw = random.Random(seed)
    loads = _loads(draw, 60)
    sent = loads + draw.sample(loads, 10)
    draw.shuffle(sent)
    path, cut = f"{scratch}/history", draw.randrange(1, len(sent))
    for batch in (sent[:cut], sent[cut:], sent[:5]):
        number = history.merge_unit_history(spark, path, tables(spark, units=batch)["units"])
    history.merge_unit_history(spark, path, tables(spark, units=sent[:5])["units"], version=number)
    read = history.read_unit_history(spark, path).select("CRASH_ID", "UNIT_NBR", "version", "valid_from", "valid_to", "changed_columns", "VIN", "DEATH_CNT")
    utc = lambda at: at and at.astimezone(timezone.utc)
    assert sorted(((*r[:3], utc(r[3]), utc(r[4]), *r[5:]) for r in read.collect()), key=str) == _versions(loads)


def test_late_older_load_parts_a_version_in_two(spark, scratch):
    row = {"CRASH_ID": 1, "UNIT_NBR": 1}
    same = [row | {"VIN": "A", "LOAD_TS": _days(n)} for n in (1, 3)]
    history.merge_unit_history(spark, f"{scratch}/h", tables(spark, units=same)["units"])
    assert history.read_unit_history(spark, f"{scratch}/h").count() == 1
    history.merge_unit_history(spark, f"{scratch}/h", tables(spark, units=[row | {"VIN": "B", "LOAD_TS": _days(2)}])["units"])
    assert [r.VIN for r in history.read_unit_history(spark, f"{scratch}/h").orderBy("version").collect()] == ["A", "B", "A"]


def test_worst_miles_match_brute_force_across_blocks(spark):
    draw = random.Random(3)
    crashes = [(k, draw.choice(["IH 1", "FM 2", None]), draw.choice([draw.randrange(-50, 400), draw.randrange(90, 130), None])) for k in range(300)]
    killed = [{"CRASH_ID": draw.randrange(320), "UNIT_NBR": 1, "PRSN_NBR": n, "PRSN_INJRY_SEV_ID": draw.choice(["KILLED", "NA"]), "LOAD_TS": START} for n in range(200)]
    table = spark.createDataFrame([(*row, START) for row in crashes], "CRASH_ID long, ROAD_NAME string, ROAD_MARKER int, LOAD_TS timestamp")
    deaths, expected = Counter(row["CRASH_ID"] for row in killed if row["PRSN_INJRY_SEV_ID"] == "KILLED"), []
    for road in ("IH 1", "FM 2"):
        own = [(marker, deaths[k]) for k, name, marker in crashes if name == road and marker is not None]
        stretches = [(-sum(s <= m < s + 30 for m, _ in own), s, sum(d for m, d in own if s <= m < s + 30)) for s in {m for m, _ in own}]
        n, start, dead = min(stretches)
        expected.append((road, start, -n, dead))
    persons = tables(spark, primary_person=killed)["primary_person"]
    for block in (30, 37, 10_000):
        assert sorted(map(tuple, places.road_worst_miles(table, persons, length=30, block=block).collect())) == sorted(expected)
    assert places.road_worst_miles(table.limit(0), persons).count() == places.county_road_report(table.withColumns({"CNTY_ID": F.lit("x"), "ROAD_TYPE_ID": F.lit("y")}).limit(0), persons).count() == 0


def test_nobody_stands_out_in_a_release(spark):
    draw = random.Random(4)
    people = [
        {"CRASH_ID": k, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_AGE": draw.choice([5, 20, 30, None]), "PRSN_GNDR_ID": draw.choice(["MALE", "FEMALE", None]),
         "DRVR_ZIP": draw.choice(["75001", "75002-1234", "0123", None, f"{draw.randrange(10**5):05}"]), "LOAD_TS": START}
        for k in range(400)
    ]
    released = releases.public_person_release(tables(spark, primary_person=people)["primary_person"], k=7).collect()
    groups = Counter(tuple(row[:4]) for row in released)
    assert min(groups.values()) >= 7 and 0 < len(released) <= 400 and any(group[3] == "***" for group in groups)
    assert releases._repeated(spark.createDataFrame([("a", 25), ("b", 1)], "x string, n long"), "n", share=10).groupBy("x").count().orderBy("x").collect() == [("a", 25), ("b", 1)]


@pytest.mark.parametrize("count", [1, 2, 7, 10])
def test_delay_of_deaths_has_the_exact_median(spark, count):
    draw = random.Random(count)
    minutes = [draw.choice([-5, 0, 59, 60, 1440, 43200, 43201, draw.randrange(50_000)]) for _ in range(count)]
    people = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": n, "PRSN_DEATH_TS": START + timedelta(minutes=m), "LOAD_TS": START} for n, m in enumerate(minutes)]
    t = tables(spark, primary_person=people, units=[{"CRASH_ID": 1, "UNIT_NBR": 1, "CRASH_TS": START + timedelta(days=d)} for d in (0, 1)])
    (row,) = places.death_delay_by_severity(t["units"], t["primary_person"]).collect()
    assert row.median_hours == pytest.approx(median(minutes) / 60) and row.deaths == count
    bands = Counter(sum(m >= edge for edge in (0, 60, 1440, 43201)) for m in minutes)
    assert tuple(row[2:7]) == tuple(bands[n] for n in range(5))
