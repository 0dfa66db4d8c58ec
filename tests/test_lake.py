"""The lake inventory against counts and file sizes read with pyarrow."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq

from pitwall import catalog

KINDS = {"laps": "laps", "weather": "weather", "session_results": "results", "session_drivers": "drivers"}


def test_lake_inventory_matches_brute_force(spark, medium):
    sessions, rows, size = defaultdict(set), defaultdict(int), 0
    for table, kind in KINDS.items():
        path = f"{medium}/{table}.parquet"
        files = [os.path.join(path, f) for f in os.listdir(path)] if os.path.isdir(path) else [path]
        for f in files:
            if not f.endswith(".parquet"):
                continue
            size += os.path.getsize(f)
            t = pq.read_table(f, columns=["session_key", "year", "session"]).to_pylist()
            for r in t:
                key = (r["year"], f"{r['session']}_{kind}")
                sessions[key].add(r["session_key"])
                rows[key] += 1
    got = {(r.year, r.kind): r for r in catalog.lake_inventory(spark, medium).collect()}
    for key in rows:
        assert got[key].num_sessions == len(sessions[key]), key
        assert got[key].num_rows == rows[key], key
    for year in {y for y, _ in rows}:
        sub = got[(year, None)]
        assert sub.num_rows == sum(n for (y, _), n in rows.items() if y == year)
        assert sub.num_sessions == sum(len(s) for (y, _), s in sessions.items() if y == year)
    total = got[(None, None)]
    assert total.num_rows == sum(rows.values())
    assert math.isclose(total.size_mb, round(size / (1024 * 1024), 2), abs_tol=0.011)
    assert len(got) == len(rows) + len({y for y, _ in rows}) + 1
