"""Plan properties: analyses are lazy, stay in the JVM, never form a Cartesian product, and push
filters and column pruning into the Parquet scan."""

from __future__ import annotations

import importlib

import pytest

from crashlens.plans import analyses as A

LAZY_MODULES = ("analyses", "worded", "profiles", "blocks")


def runners():
    for name in LAZY_MODULES:
        module = importlib.import_module(f"crashlens.plans.{name}")
        for attr in sorted(dir(module)):
            if attr.startswith("run_"):
                yield pytest.param(getattr(module, attr), id=f"{name}.{attr[4:]}")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", list(runners()))
def test_plan_has_no_python_udf_or_cartesian_product(spark, sf0001, run):
    plan = physical_plan(run(spark, sf0001))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan


def test_building_analyses_starts_no_job(spark, sf0001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "build plans only")
    try:
        for run in [p.values[0] for p in runners()]:
            run(spark, sf0001)
    finally:
        spark.sparkContext.setJobGroup("other", "other")
    assert list(tracker.getJobIdsForGroup("building")) == []


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = physical_plan(A.run_fatal_no_airbag_makes(spark, sf0001))
    assert "PushedFilters: [IsNotNull(VEH_MAKE_ID), Not(EqualTo(VEH_MAKE_ID,NA))" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,VEH_MAKE_ID:string>" in plan


def test_pair_counts_aggregate_before_the_join(spark, sf0001):
    plan = physical_plan(A.run_fatal_no_airbag_makes(spark, sf0001))
    join_at = plan.find("Join")
    assert plan.find("partial_count", join_at) > join_at


def test_crash_sets_use_one_shuffle(spark, sf0001):
    plan = physical_plan(A.run_insured_severe_no_property(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
