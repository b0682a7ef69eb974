"""Secondary crashes, surges and misread vehicle ids against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from crashlens.plans import mistakes, outliers
from tests.builders import tables

MONDAY = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _crashes(spark, rows: list[tuple]):
    """Tables of crashes given as (county, road, marker, time); their ids count from 0."""
    made = spark.createDataFrame([(k, *row[:3], MONDAY) for k, row in enumerate(rows)], "CRASH_ID long, CNTY_ID string, ROAD_NAME string, ROAD_MARKER int, LOAD_TS timestamp")
    units = [{"CRASH_ID": k, "CRASH_TS": row[3]} for k, row in enumerate(rows)]
    return made, tables(spark, units=units)["units"]


def test_secondary_crashes_match_brute_force_across_cells(spark):
    draw = random.Random(1)
    rows = [("X", draw.choice(["IH 1", "ih 1", None]), draw.choice([None, draw.randrange(-300, 900)]), MONDAY + timedelta(minutes=draw.randrange(900))) for _ in range(250)]
    # Exactly at both limits, at the same time, and with equally late causes.
    rows += [("X", "FM 2", marker, MONDAY + timedelta(minutes=m)) for marker, m in [(0, 0), (200, 120), (200, 120), (401, 130), (0, 121), (-50, 300), (50, 300), (0, 310)]]
    expected = set()
    for k, (_, road, marker, at) in enumerate(rows):
        causes = [
            (at - when, abs(marker - place), j) for j, (_, name, place, when) in enumerate(rows)
            if road == name and road and None not in (marker, place) and timedelta(0) < at - when <= timedelta(hours=2) and abs(marker - place) <= 200
        ]
        if causes:
            after, distance, cause = min(causes)
            expected.add((k, road, cause, int(after.total_seconds()), distance))
    found = outliers.secondary_crashes(*_crashes(spark, rows))
    assert set(map(tuple, found.collect())) == expected and {251, 252, 257} <= {row[0] for row in expected}


def test_surge_needs_a_full_past_and_more_than_the_usual_spread(spark):
    # One crash a week in county A; 4 are just usual + 3 * sqrt(usual), 5 are more. B has none before its two.
    weeks = Counter({("A", week): 1 for week in range(12)}) | Counter({("A", 5): 1, ("a", 12): 4, ("B", 12): 2, ("A", 0): 1})
    rows = [(county, None, None, MONDAY + timedelta(days=7 * week, hours=n)) for (county, week), count in weeks.items() for n in range(count)]
    found = outliers.county_crash_surges(*_crashes(spark, rows)).collect()
    assert [(row.county, str(row.week_start), row.crashes, row.usual) for row in found] == [("B", "2024-03-25", 2, 0.0)]
    found = outliers.county_crash_surges(*_crashes(spark, [*rows, ("A", None, None, MONDAY + timedelta(days=90))])).collect()
    assert {(row.county, row.crashes, row.usual) for row in found} == {("A", 5, 1.0), ("B", 2, 0.0)}
    crashes, units = _crashes(spark, rows)
    assert outliers.county_crash_surges(crashes.where(F.lit(False)), units).count() == 0


def test_misread_vins_match_brute_force(spark):
    draw = random.Random(2)
    vins = {"1FAHP2E89DG100001", "é" * 17, "É" + "é" * 16, "x" * 17, "x" * 16, "UNKNOWN"}
    for vin in sorted(vins) * 6:
        place = draw.randrange(len(vin))
        vins.add(vin[:place] + draw.choice("AZ09é") + vin[place + 1 :])
    sent = [(k % 40, vin) for k, vin in enumerate(sorted(vins) * 3)] + [(1, None)]
    crashes = {vin: len({k for k, own in sent if own == vin}) for vin in vins}
    expected = set()
    for a in vins:
        for b in vins:
            places = [k + 1 for k in range(17) if len(a) == len(b) == 17 and a[k] != b[k]]
            if a.encode() < b.encode() and len(places) == 1:
                expected.add((a, b, places[0], crashes[a], crashes[b]))
    units = tables(spark, units=[{"CRASH_ID": k, "VIN": vin} for k, vin in sent])["units"]
    assert sorted(map(tuple, mistakes.misread_vin_links(units).collect())) == sorted(expected) and expected
