"""Rows of the latest fetch, each once."""

from __future__ import annotations

import datetime as dt

from pitwall.operators.current import current
from tests.rows import FETCHED, raw_table


def test_copies_are_dropped_without_sorting_rows_twice(spark):
    rows = [dict(session_key=1, DriverNumber=d, LapNumber=n, Team="t") for d, n in (("7", 1.0), ("7", 1.0), ("7", None), ("7", None), (None, 1.0), (None, 1.0))]
    old = dict(rows[0], LapNumber=2.0, collected_at=FETCHED - dt.timedelta(days=1))
    kept = current(raw_table(spark, "laps", [*rows, old]), "laps")
    assert {(r.DriverNumber, r.LapNumber, r.Team) for r in kept.collect()} == {("7", 1.0, "t"), ("7", None, "t"), (None, 1.0, "t")}
    assert kept.count() == 3
    # An aggregate that carries text sorts its rows before and after they are grouped.
    assert "SortAggregate" not in kept._jdf.queryExecution().executedPlan().toString()
