"""Small hand-built crash tables for unit tests; columns not given are NULL.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from crashlens import schema

T0 = dt.datetime(2022, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of the extract table ``name`` with the given rows (other columns NULL)."""
    struct = schema.SCHEMAS[name]
    fields = struct.fieldNames()
    defaults = {"LOAD_TS": T0}
    if name in ("units", "primary_person", "charges", "endorsements", "restrictions"):
        defaults["UNIT_NBR"] = 1
    data = []
    for i, r in enumerate(rows):
        unknown = set(r) - set(fields)
        assert not unknown, unknown
        full = {**defaults, **r}
        if name == "primary_person" and "PRSN_NBR" not in r:
            full["PRSN_NBR"] = i + 1
        data.append(tuple(full.get(f) for f in fields))
    return spark.createDataFrame(data, struct)


def tables(spark, **rows) -> dict:
    """All six tables, empty unless rows are given for them."""
    return {name: table(spark, name, rows.get(name, [])) for name in schema.TABLES}
