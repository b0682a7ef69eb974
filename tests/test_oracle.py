"""Each query with a DuckDB statement beside its code returns the same rows as that statement."""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import assert_same, duckdb_over

MODULES = ("analyses", "worded", "profiles", "blocks", "maintenance", "history", "mistakes", "outliers", "places", "releases", "report", "streams")


def _pairs():
    found = []
    for name in MODULES:
        module = importlib.import_module(f"crashlens.plans.{name}")
        for attr in dir(module):
            if attr.startswith("run_"):
                query = attr[4:]
                sql = getattr(module, f"{query.upper()}_SQL", None)
                if sql is not None:
                    found.append(pytest.param(getattr(module, attr), sql, id=f"{name}.{query}"))
    return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(root):
    return duckdb_over(root)


@pytest.mark.parametrize("run, sql", _pairs())
def test_query_matches_sql(spark, root, con, run, sql):
    assert_same(run(spark, root), con, sql)
