"""A pile-up crash holding most person rows: combination counts stay exact without building pairs."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from crashlens.operators.pairs import Side, combination_counts
from crashlens.plans import analyses as A


def test_pile_up_crash_counts_match_the_product(spark):
    # Made-up extract: crash 0 holds 200,000 persons and 30 units; 1,000 ordinary crashes hold 3 each.
    persons = spark.range(200_000).select(F.lit(0).cast("long").alias("CRASH_ID"), F.lit("GROUP A").alias("eth")).unionByName(
        spark.range(3_000).select((F.col("id") % 1000 + 1).alias("CRASH_ID"), F.lit("GROUP B").alias("eth"))
    )
    units = spark.range(30).select(F.lit(0).cast("long").alias("CRASH_ID"), F.lit("BUS").alias("style")).unionByName(
        spark.range(1_000).select((F.col("id") + 1).alias("CRASH_ID"), F.lit("VAN").alias("style"))
    )
    start = time.perf_counter()
    got = {(r["style"], r["eth"]): r["count"] for r in combination_counts(
        [Side(units, ["style"]), Side(persons, ["eth"])]
    ).collect()}
    elapsed = time.perf_counter() - start
    assert got == {("BUS", "GROUP A"): 30 * 200_000, ("VAN", "GROUP B"): 3_000}
    assert elapsed < 60


def test_pair_join_input_is_one_row_per_crash_and_group(spark, sf0001):
    units = spark.read.parquet(f"{sf0001}/units.parquet")
    persons = spark.read.parquet(f"{sf0001}/primary_person.parquet")
    plan = A.fatal_no_airbag_makes(units, persons)._jdf.queryExecution().executedPlan().toString()
    # Every join input is an aggregate keyed by the crash, never the raw scan.
    for side in plan.split("Join")[1:]:
        assert "HashAggregate(keys=[CRASH_ID" in side
