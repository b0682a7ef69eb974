"""Sketches against exact answers, the weighted sample, and VIN components against union-find."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.operators.sketches import frequent_values
from crashlens.plans import estimates as E
from crashlens.sources.tables import read_table
from tests.builders import table


def test_frequent_values_bounds_on_skewed_text(spark):
    # Made-up charge texts: a few heavy values, one just under the support, and a long unique tail.
    heavy = {"SPEEDING": 3000, "NO INSURANCE": 1500, "RAN RED LIGHT": 400, "EDGE": 95}
    rows = [(k,) for k, n in heavy.items() for _ in range(n)] + [(f"NARRATIVE {i}",) for i in range(5005)]
    df = spark.createDataFrame(rows, "charge_text string").repartition(7)
    total = len(rows)
    found = {r.value: r.estimate for r in frequent_values(df, "charge_text", 0.01, 0.0005).collect()}
    assert {"SPEEDING", "NO INSURANCE", "RAN RED LIGHT"} <= set(found)
    assert all(heavy.get(v, 1) >= 0.009 * total for v in found)
    for value, est in found.items():
        assert heavy[value] - 0.001 * total <= est <= heavy[value]


def test_approx_frequent_charges_against_exact(spark, sf001):
    charges = read_table(spark, sf001, "charges")
    found = {r.charge_text: r.estimated_rows for r in E.approx_frequent_charges(charges).collect()}
    from crashlens.functions.predicates import normalise_text

    texts = charges.where(F.col("CHARGE").isNotNull()).select(normalise_text("CHARGE").alias("t"))
    total = texts.count()
    exact = {r.t: r["count"] for r in texts.groupBy("t").count().collect()}
    must = {t for t, n in exact.items() if n >= 0.01 * total}
    assert must <= set(found)
    assert all(exact[t] >= 0.009 * total for t in found)
    assert all(abs(found[t] - exact[t]) <= 0.001 * total for t in found)


def test_approx_distinct_within_five_percent(spark, sf001):
    units = read_table(spark, sf001, "units")
    est = {r[0]: r[1] for r in E.approx_distinct_crashes_by_make(units).collect()}
    exact = {r[0]: r[1] for r in units.groupBy("VEH_MAKE_ID").agg(F.count_distinct("CRASH_ID")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_age_quantiles_rank_error(spark, sf001):
    from crashlens.operators.versions import current_persons

    persons = read_table(spark, sf001, "primary_person")
    got = {r[0]: (r[1], r[2]) for r in E.approx_age_quantiles_by_severity(persons).collect()}
    ages = current_persons(persons).where(F.col("PRSN_AGE").between(0, 120))
    groups = {}
    for r in ages.select("PRSN_INJRY_SEV_ID", "PRSN_AGE").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert set(got) == set(groups)
    for sev, values in groups.items():
        n = len(values)
        for q, v in zip((0.5, 0.9), got[sev]):
            below = sum(1 for a in values if a < v) / n
            at_or_below = sum(1 for a in values if a <= v) / n
            assert v in values and below <= q + 0.01 and at_or_below >= q - 0.01


def test_sample_keeps_every_fatality_and_about_one_percent(spark, sf001):
    persons = read_table(spark, sf001, "primary_person")
    sample = E.stratified_person_sample(persons)
    killed = F.col("PRSN_INJRY_SEV_ID") == "KILLED"
    assert sample.where(killed).count() == persons.where(killed).count()
    assert sample.where(killed & (F.col("weight") != 1.0)).count() == 0
    others = persons.where(~killed | F.col("PRSN_INJRY_SEV_ID").isNull()).count()
    kept = sample.where(F.col("weight") == 100.0).count()
    assert abs(kept - 0.01 * others) <= 4 * math.sqrt(others * 0.01 * 0.99)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, E.stratified_person_sample(persons).collect()), key=str)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, j) for j in range(101, 110)]
    edges = spark.createDataFrame(chain + star + [(200, 200)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(got[i] == 1 for i in range(1, 41))
    assert all(got[j] == 100 for j in range(100, 110))
    assert 200 not in got


def test_vin_components_link_crashes_through_shared_vehicles(spark):
    # Made-up 17-character VINs.
    vin_a, vin_b, vin_c = "1FTEW1EP5JKA00001", "2T1BURHE0JC000002", "3N1AB7AP5KY000003"
    units = table(spark, "units", [
        {"CRASH_ID": 5, "VIN": vin_a}, {"CRASH_ID": 3, "VIN": vin_a}, {"CRASH_ID": 3, "UNIT_NBR": 2, "VIN": vin_b},
        {"CRASH_ID": 9, "VIN": vin_b}, {"CRASH_ID": 7, "VIN": vin_c}, {"CRASH_ID": 8, "VIN": "UNKNOWN"},
        {"CRASH_ID": 4, "VIN": "UNKNOWN"}, {"CRASH_ID": 6, "VIN": "SHORT"},
    ])
    got = sorted(map(tuple, E.vehicle_crash_components(units).collect()))
    assert got == [(3, 3, 3), (5, 3, 3), (9, 3, 3)]
