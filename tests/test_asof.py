"""The backward as-of join against a brute-force search, with and without buckets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.operators.asof import asof_backward

LEFT = [
    (1, 1, 5), (1, 2, 10), (1, 3, 10), (1, 4, 25), (1, 5, 61), (1, 6, None),
    (1, 7, 0), (1, 8, 95), (1, 9, 95), (2, 1, 3), (2, 2, 50), (3, 1, 7),
]
# Key 1: two samples at time 10 (ties), a sample with a NULL reading, a NULL
# time, a long gap with empty buckets. Key 2 starts late; key 3 has none.
RIGHT = [
    (1, 0, 1.0, 5.0), (1, 10, 2.0, None), (1, 10, 3.0, 1.0), (1, 24, None, 2.0),
    (1, None, 9.0, 9.0), (1, 60, 4.0, 3.0), (1, 60, 4.0, 3.0), (2, 4, 7.0, 7.0),
]


def brute(left, right):
    out = {}
    for k, i, t in left:
        cands = [r for r in right if r[0] == k and r[1] is not None and t is not None and r[1] <= t]
        # Latest time wins, then the greatest first reading (NULL lowest), then the second.
        best = max(cands, key=lambda r: (r[1], r[2] is not None, r[2] or 0, r[3] is not None, r[3] or 0),
                   default=None)
        out[(k, i)] = None if best is None else (best[1], best[2], best[3])
    return out


@pytest.mark.parametrize("width", [None, 1, 7, 20, 1000])
def test_asof_matches_brute_force(spark, width):
    left = spark.createDataFrame(LEFT, "k int, i int, t long")
    right = spark.createDataFrame(RIGHT, "k int, t long, a double, b double")
    got = asof_backward(left, right, ["k"], "t", "t", ["a", "b"],
                        tie_order=[F.col("a"), F.col("b")], bucket_width=width)
    assert got.columns == ["k", "i", "t", "_match"]
    rows = {(r.k, r.i): None if r._match is None else (r._match.t, r._match.a, r._match.b)
            for r in got.collect()}
    assert len(rows) == len(LEFT)
    assert rows == brute(LEFT, RIGHT)
