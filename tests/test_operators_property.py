"""Core operators against brute force on random small tables (NULL groups and repeats included)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.operators import ranking as R
from crashlens.operators.pairs import Side, combination_counts, crashes_with_all

crash = st.integers(min_value=1, max_value=6)
label = st.sampled_from(["A", "B", "C", None])
side_rows = st.lists(st.tuples(crash, label), min_size=0, max_size=25)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, name):
    return spark.createDataFrame(rows, f"CRASH_ID long, {name} string")


@SLOW
@given(left=side_rows, right=side_rows)
def test_combination_counts_equal_the_plain_join(spark, left, right):
    got = {
        (r.g, r.h): r["count"]
        for r in combination_counts([Side(frame(spark, left, "g"), ["g"]), Side(frame(spark, right, "h"), ["h"])]).collect()
    }
    want = Counter((g, h) for c1, g in left for c2, h in right if c1 == c2)
    assert got == dict(want)


@SLOW
@given(a=side_rows, b=side_rows, c=side_rows)
def test_crashes_with_all_equal_set_intersection(spark, a, b, c):
    frames = [frame(spark, rows, "x") for rows in (a, b, c)]
    got = {r.CRASH_ID for r in crashes_with_all(frames).collect()}
    assert got == {x for x, _ in a} & {x for x, _ in b} & {x for x, _ in c}


@SLOW
@given(rows=st.lists(st.tuples(label, st.one_of(st.none(), st.integers(0, 4))), min_size=0, max_size=20))
def test_rank_slice_and_dense_rank_follow_the_tie_rule(spark, rows):
    df = spark.createDataFrame(rows, "key string, m long").dropDuplicates(["key"])
    data = [(r.key, r.m) for r in df.collect()]
    order = sorted(data, key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0] is None, kv[0] or ""))
    assert [tuple(r) for r in R.rank_slice(df, 2, 4, "m", "key").collect()] == order[1:4]
    distinct = sorted({m for _, m in data}, key=lambda m: (m is None, -(m or 0)))
    wanted = {m for m in distinct[:3]}
    got = {(r.key, r.m) for r in R.dense_rank_between(df, 1, 3, "m").collect()}
    assert got == {(k, m) for k, m in data if m in wanted}


version_rows = st.lists(
    st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(1, 2)), st.integers(0, 3), st.sampled_from(["x", "y", None])),
    min_size=0, max_size=25,
)


@SLOW
@given(rows=version_rows)
def test_latest_versions_equal_brute_force(spark, rows):
    from crashlens.operators.versions import latest_rows

    df = spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR long, LOAD_TS long, v string")
    got = sorted(map(tuple, latest_rows(df, ["CRASH_ID", "UNIT_NBR"]).collect()), key=str)
    best = {}
    for c, u, t, _ in rows:
        best[(c, u)] = max(best.get((c, u), t), t)
    want = sorted({r for r in rows if r[2] == best[(r[0], r[1])]}, key=str)
    assert got == want
