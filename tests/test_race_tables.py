"""Championship, teammates, race reports and raw moments on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from pitwall import catalog
from pitwall.plans import championship, race_reports
from pitwall.sources import raw
from tests.rows import raw_table


def test_standings_carry_totals_through_missed_rounds(spark):
    # Race 3 has no lap start and so comes last; driver 7 misses race 2; 1 and 4 tie in full.
    results = [(1, "1", "A", 1.0, 25.0), (1, "7", "B", 2.0, 18.0), (1, "4", "A", 1.0, 25.0), (2, "1", "A", None, float("nan")), (2, "4", "A", None, None), (3, "7", "B", 1.0, 7.5)]
    results = raw_table(spark, "session_results", [dict(session_key=k, DriverNumber=d, TeamId=t, Position=p, Points=n) for k, d, t, p, n in results])
    laps = raw_table(spark, "laps", [dict(session_key=k, DriverNumber="1", LapStartDate=dt.datetime(2024, 3, k)) for k in (1, 2)])
    found = {(r.kind, r.entrant, r["round"]): (r.session_key, r.points, r.wins, r.standing) for r in championship.standings(results, laps).collect()}
    assert found == {
        ("driver", "1", 1): (1, 25.0, 1, 1), ("driver", "4", 1): (1, 25.0, 1, 1), ("driver", "7", 1): (1, 18.0, 0, 3),
        ("driver", "1", 2): (2, 25.0, 1, 1), ("driver", "4", 2): (2, 25.0, 1, 1), ("driver", "7", 2): (2, 18.0, 0, 3),
        ("driver", "1", 3): (3, 25.0, 1, 2), ("driver", "4", 3): (3, 25.0, 1, 2), ("driver", "7", 3): (3, 25.5, 1, 1),
        ("team", "A", 1): (1, 50.0, 2, 1), ("team", "B", 1): (1, 18.0, 0, 2), ("team", "A", 2): (2, 50.0, 2, 1), ("team", "B", 2): (2, 18.0, 0, 2),
        ("team", "A", 3): (3, 50.0, 2, 1), ("team", "B", 3): (3, 25.5, 1, 2)}


def test_three_teammates_make_three_pairs(spark):
    entries = [("q", 1, "1", 3.0), ("q", 1, "2", 1.0), ("q", 1, "3", None), ("r", 2, "1", 1.0), ("r", 2, "2", 2.0), ("r", 2, "3", 2.0)]
    results = raw_table(spark, "session_results", [dict(session=s, session_key=k, DriverNumber=d, TeamId="T", Position=p) for s, k, d, p in entries])
    times = [("1", 1.0, 90, None), ("1", 2.0, 91, None), ("2", 1.0, 92, None), ("2", 2.0, 99, 5), ("2", 3.0, 90, None), ("3", 9.0, 90, None)]
    laps = raw_table(spark, "laps", [dict(session_key=2, DriverNumber=d, LapNumber=n, LapTime=t * 10**9, PitInTime=p) for d, n, t, p in times])
    found = {(r.driver_a, r.driver_b): tuple(r)[5:] for r in championship.teammates(results, laps).collect()}
    assert found == {("1", "2"): (0, 1, 1, 0, -2000.0), ("1", "3"): (0, 0, 1, 0, None), ("2", "3"): (0, 0, 0, 0, None)}


def test_report_names_drivers_with_laps_or_a_result_only(spark):
    laps = raw_table(spark, "laps", [dict(session_key=1, DriverNumber=d, LapNumber=n, LapTime=t, Deleted=x, PitInTime=p) for d, n, t, x, p in
                                     [("5", 1.0, 80_000_000, True, None), ("5", 2.0, 90_000_000, None, 3), ("6", 1.0, None, None, None)]])
    results = raw_table(spark, "session_results", [dict(session_key=1, DriverNumber=d, Abbreviation=a, TeamName="T", Position=1.0, Status="ok") for d, a in (("5", "RES"), ("8", "ONL"))])
    drivers = raw_table(spark, "session_drivers", [dict(session_key=1, driver_number=d, driver_code=c) for d, c in (("5", "LST"), ("9", "NOT"))])
    found = {r.driver_number: (r.driver_code, r.team_name, r.position, r.status, r["laps"], r.best_lap_ms, r.stops) for r in race_reports.race_report(laps, results, drivers).collect()}
    assert found == {"5": ("LST", None, 1.0, "ok", 2, 90.0, 1), "6": (None, None, None, None, 1, None, 0), "8": ("ONL", "T", 1.0, "ok", 0, None, 0)}


def test_gaps_to_the_car_ahead_add_up(spark, small):
    rows = sorted(catalog.race_trace(spark, small).collect(), key=lambda r: (r.session_key, r.lap_number, r.place))
    total = 0.0
    for r in rows:
        total = total + r.gap_to_ahead_ms if r.place > 1 else 0.0
        assert math.isclose(r.gap_to_leader_ms, total, abs_tol=1e-3)
    assert len(rows) > 100


def test_moments_in_nanoseconds(spark):
    nanos = [0, 1_700_000_000_123_456_789, -1, -1_000, None]
    found = spark.createDataFrame([(n,) for n in nanos], "n long").select(F.unix_micros(raw.moment("n")).alias("m"))
    assert [r.m for r in found.collect()] == [0, 1_700_000_000_123_456, -1, -1, None]
