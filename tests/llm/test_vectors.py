"""Exact search and whitening against plain Python and numpy over small vectors made up here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from crashlens.llm.nearest import nearest_rows
from crashlens.llm.vectors import whole_vectors
from crashlens.llm.whitening import fit_whitening, whitened_vectors

_DDL = "vec_id long, embedding array<float>, id string, x string, score int"


def _vectors(spark, vectors):
    return whole_vectors(spark.createDataFrame([(k, x, "a", "b", 1) for k, x in vectors], _DDL))


def _whole(vectors):
    ok = [(k, x) for k, x in vectors if k is not None and x is not None and all(c is not None and math.isfinite(c) for c in x)]
    return [(k, [math.floor(256 * float(np.float32(c))) for c in x]) for k, x in ok]


def _draw(seed, count, width=5):
    draw = random.Random(seed)
    return [(k, [draw.gauss(0, 0.3) for _ in range(width)]) for k in range(count)]


_ODD = [(None, [1.0] * 5), (1000, None), (1001, [None] * 5), (1002, [float("nan")] * 5), (1003, [float("inf")] * 5), (1004, [1.0]), (1005, []), (1010, [-0.0] * 5)]


@pytest.mark.parametrize("large", [1.0, 3e3, 1e6])
def test_nearest_rows_match_brute_force(spark, large):
    vectors = [(k, [large * c for c in x]) for k, x in _draw(1, 130)] + _ODD
    vectors += [(200 + k, vectors[7][1]) for k in range(30)]
    table, expected = _vectors(spark, vectors), []
    for q, x in _whole(vectors):
        if q % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(x, y)), k) for k, y in _whole(vectors) if k != q]
            expected += [(q, rank, k, -s) for rank, (s, k) in enumerate(sorted(scores)[:5], 1)]
    made = nearest_rows(table.where("id % 10 = 0"), table, query_size=4, row_size=7, fan_in=3)
    assert sorted(map(tuple, made.collect())) == sorted(expected)


def test_nearest_rows_of_few_or_no_rows(spark):
    few = _vectors(spark, [(0, [1.0]), (10, [2.0]), (11, [1e300])])
    assert {(r.query_id, r.rank, r.vec_id) for r in nearest_rows(few.where("id = 0"), few.where("id < 11")).collect()} == {(0, 1, 10)}
    assert nearest_rows(few.where("id = 0"), few.where("id = 0")).count() == 0
    assert nearest_rows(few.limit(0), few).count() == nearest_rows(few, few.limit(0)).count() == 0


def _check_whitened(spark, vectors, components=4):
    whole = _whole(vectors)
    width = max(len(x) for _, x in whole)
    padded = [(k, tuple(x + [0] * (width - len(x)))) for k, x in whole]
    fit = np.array(sorted({x for _, x in padded}), dtype="int64")
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    _, singular, directions = np.linalg.svd(centred, full_matrices=False)
    rows = {(r.vec_id, r.component): r for r in whitened_vectors(_vectors(spark, vectors), components).collect()}
    rank = min(components, int((singular > 1e-9 * singular[0]).sum()))
    assert len(rows) == rank * len({k for k, _ in padded})
    signs = {}
    for k, x in padded:
        for c in range(rank):
            row = rows[k, c + 1]
            value = (np.array(x) - sums / n) @ directions[c] / (singular[c] / math.sqrt(n))
            sign = signs.setdefault(c, 1 if abs(value) < 1e-3 or value * row.whitened > 0 else -1) if abs(value) >= 1e-3 else signs.get(c, 1)
            assert row.whitened == pytest.approx(sign * value, abs=1e-7)
            assert (row.n, row.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums)))
            assert row.explained == pytest.approx(singular[c] ** 2 / (singular**2).sum(), rel=1e-8)
            assert row.identity_error < 1e-9


def test_whitening_matches_a_plain_decomposition(spark):
    vectors = _draw(2, 300) + _ODD
    _check_whitened(spark, vectors + [(500 + k, vectors[3][1]) for k in range(50)])


def test_whitening_of_dependent_columns(spark):
    plane = [(k, [a, b, a + b, 2 * a, 1.0]) for k, (a, b) in enumerate((round(x[0], 1), round(x[1], 1)) for _, x in _draw(3, 200))]
    halves = [(k, [round(c * 4) / 4 for c in x]) for k, x in plane]
    _check_whitened(spark, halves)


def test_whitening_of_nearly_dependent_columns(spark):
    near = [(k, [1e4 * x[0], 1e4 * x[0] + (k % 3) / 256, x[2] / 100]) for k, x in _draw(4, 400)]
    _check_whitened(spark, [(k, [float(np.float32(round(c * 256) / 256)) for c in x]) for k, x in near])


def test_whitening_of_one_or_no_vector(spark):
    assert whitened_vectors(_vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitened_vectors(_vectors(spark, [(1, None)])).count() == 0
    assert fit_whitening(_vectors(spark, [(1, None)])) is None
