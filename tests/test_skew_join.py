"""Joins to a one-row-per-key table with a planted hot key equal the plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.operators.skew import join_one_per_key


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_hot_key_join_equals_plain_join(spark):
    # Made-up rows: key 0 holds three quarters of all rows; key NULL and an unmatched key also occur.
    rows = spark.range(40_000).select(
        F.when(F.col("id") < 30_000, F.lit(0)).when(F.col("id") < 30_010, F.lit(None)).otherwise(F.col("id") % 500 + 1)
        .cast("long").alias("k"),
        F.col("id").alias("v"),
    )
    per_key = spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    for how in ("inner", "left"):
        got = join_one_per_key(rows, per_key, "k", how=how)
        assert sorted_rows(got) == sorted_rows(rows.join(per_key, "k", how))
    plan = join_one_per_key(rows, per_key, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_no_hot_key_still_joins(spark):
    rows = spark.range(1_000).select((F.col("id") % 100).alias("k"))
    per_key = spark.range(100).select(F.col("id").alias("k"), F.lit("x").alias("w"))
    assert join_one_per_key(rows, per_key, "k").count() == 1_000


def test_hot_keys_are_bounded_by_the_share(spark):
    from crashlens.operators.skew import hot_keys

    # Made-up rows: every one of 5,000 keys equally common, so none may be hot at a 0.1% share.
    even = spark.range(50_000).select((F.col("id") % 5_000).alias("k"))
    assert hot_keys(even, "k").count() == 0
    skewed = even.unionByName(spark.range(20_000).select(F.lit(7).cast("long").alias("k")))
    assert [r.k for r in hot_keys(skewed, "k").collect()] == [7]


def test_load_lag_with_a_pile_up_equals_the_plain_join(spark):
    import datetime as dt

    from crashlens.functions import predicates as P
    from crashlens.plans import profiles

    t0 = dt.datetime(2022, 1, 1)
    # Made-up extract: crash 0 holds three quarters of all person rows, each loaded at its own time.
    persons = spark.range(40_000).select(
        F.when(F.col("id") < 30_000, F.lit(0)).otherwise(F.col("id")).cast("long").alias("CRASH_ID"),
        (F.lit(t0).cast("timestamp") + F.make_interval(days=(F.col("id") % 90).cast("int"),
                                                       secs=(F.col("id") % 3600).cast("decimal(18,6)"))).alias("LOAD_TS"),
    )
    units = spark.range(10_000).select(
        F.when(F.col("id") < 3, F.lit(0)).otherwise(F.col("id") + 30_000).cast("long").alias("CRASH_ID"),
        F.lit(t0).cast("timestamp").alias("CRASH_TS"),
        F.lit(t0).cast("timestamp").alias("LOAD_TS"),
    )
    got = {r["table"]: tuple(r)[1:] for r in profiles.load_lag_profile({"units": units, "primary_person": persons}).collect()}
    times = units.groupBy("CRASH_ID").agg(F.min("CRASH_TS").alias("crash_ts"))
    plain = persons.join(times, "CRASH_ID").agg(
        F.count(F.lit(1)), F.sum(P.loaded_late("LOAD_TS", "crash_ts").cast("long")),
        F.max(P.whole_days_between("LOAD_TS", "crash_ts")),
    ).collect()[0]
    assert got["primary_person"] == tuple(plain)
