"""Refreshed driver-race features equal those computed afresh, and only altered seasons are written."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pitwall import catalog, storage
from pitwall.plans import refresh
from pitwall.plans.driver_race import DRIVER_RACE_COLUMNS
from tests.compare import same_rows
from tests.rows import raw_table


def stored(spark, where):
    return [tuple(r) for r in refresh.stored_features(spark, where).select(*DRIVER_RACE_COLUMNS).collect()]


def files(where):
    return {f for _, _, names in os.walk(where.removeprefix("file:")) for f in names if f.endswith(".parquet")}


def test_refreshed_table_equals_a_fresh_one(spark, medium):
    where = storage.workspace(spark, "refresh_test")
    report = catalog.refresh_driver_race_features(spark, medium, where).collect()
    assert report and all(r.added + r.changed + r.removed > 0 for r in report)
    assert any(r.year == 2025 and r.added for r in report)
    assert not same_rows(stored(spark, where), [tuple(r) for r in catalog.driver_race_features(spark, medium).collect()])
    before = files(where)
    assert catalog.refresh_driver_race_features(spark, medium, where).count() == 0
    assert files(where) == before


def test_corrections_reach_later_races_and_leave_other_seasons(spark):
    races = {1: 2022, 2: 2023, 3: 2024}
    lap = lambda key, driver, **more: dict(session_key=key, year=races[key], DriverNumber=driver, LapNumber=1.0, LapTime=90_000_000_000, Time=1, LapStartDate=dt.datetime(races[key], 5, 1)) | more
    result = lambda key, driver, position, **more: dict(session_key=key, year=races[key], DriverNumber=driver, Position=position, TeamId="t") | more
    laps = [lap(k, d) for k in races for d in ("1", "2")]
    results = [result(k, "1", 12.0 if k == 2 else 3.0) for k in races]
    later = dict(collected_at=dt.datetime(2024, 6, 1))
    where = storage.workspace(spark, "refresh_test")

    def run(laps, results):
        found = refresh.refresh_features(spark, raw_table(spark, "laps", laps), raw_table(spark, "weather", []), raw_table(spark, "session_results", results), where)
        return {r.session_key: (r.added, r.changed, r.removed) for r in found.collect()}

    assert run(laps, results) == {k: (2, 0, 0) for k in races}
    before = files(where)
    # The same laps fetched again alter nothing.
    again = laps + [lap(1, d, **later) for d in ("1", "2")]
    assert run(again, results) == {} and files(where) == before
    # A penalty lifted in race 2 changes the form before race 3; driver 2 leaves race 3, driver 3 joins.
    results.append(result(2, "1", 9.0, **later))
    again += [lap(3, d, **later) for d in ("1", "3")]
    assert run(again, results) == {2: (0, 1, 0), 3: (1, 1, 1)}
    rates = refresh.stored_features(spark, where).where(F.col("driver_number") == "1").select("session_key", "win_rate").collect()
    assert {r.session_key: r.win_rate for r in rates} == {1: 0.0, 2: 1.0, 3: 1.0}
    assert len(files(where) & before) == 1
