"""Correlations against a brute-force computation over rows the test builds."""

from __future__ import annotations

import math

import numpy as np

from pitwall.ml import stats

ROWS = [
    (1.0, 10.0, 5.0, None, 0.0),
    (2.0, 9.0, 5.0, None, 1.0),
    (3.0, 11.5, 5.0, None, 1.0),
    (4.0, 7.0, 5.0, None, 2.0),
    (5.0, 6.0, 5.0, None, 3.0),
    (5.0, 6.0, 5.0, None, 3.0),
]
COLS = ["a", "b", "flat", "empty", "band"]
SCHEMA = ", ".join(f"{c} double" for c in COLS)


def brute(x: list[float], y: list[float]) -> float | None:
    if any(v is None for v in x + y):
        return None
    if np.std(x) == 0 or np.std(y) == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def column(name):
    i = COLS.index(name)
    return [r[i] for r in ROWS]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_correlation_matrix_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    feats = ["a", "b", "flat", "empty"]
    got = {(r.feature_a, r.feature_b): r.r for r in stats.correlation_matrix(df, feats).collect()}
    assert len(got) == len(feats) ** 2
    for a in feats:
        for b in feats:
            want = 1.0 if a == b else brute(column(a), column(b))
            assert close(got[(a, b)], want), (a, b, got[(a, b)], want)
            assert close(got[(a, b)], got[(b, a)])


def test_target_correlation_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.feature: r.r for r in stats.target_correlation(df, ["a", "b", "flat"], "band").collect()}
    for f in ("a", "b", "flat"):
        assert close(got[f], brute(column(f), column("band"))), f


def test_single_row_gives_null_off_the_diagonal(spark):
    df = spark.createDataFrame(ROWS[:1], SCHEMA)
    got = {(r.feature_a, r.feature_b): r.r for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert got == {("a", "a"): 1.0, ("b", "b"): 1.0, ("a", "b"): None, ("b", "a"): None}
