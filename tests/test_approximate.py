"""Approximate jobs against exact counts and ranks computed with pandas."""

from __future__ import annotations

import pandas as pd

from pitwall import catalog


def laps_frame(folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/laps.parquet")


def test_approx_team_reach_within_five_percent(spark, medium):
    laps = laps_frame(medium)
    got = {r.team: r for r in catalog.approx_team_reach(spark, medium).collect()}
    assert set(got) == set(laps["Team"].dropna()) | ({None} if laps["Team"].isna().any() else set())
    for team, rows in laps.groupby("Team", dropna=False):
        key = None if pd.isna(team) else team
        drivers = len(rows[["series", "DriverNumber"]].drop_duplicates())
        lap_keys = len(rows[["session_key", "DriverNumber", "LapNumber"]].drop_duplicates())
        r = got[key]
        assert r.rows == len(rows)
        assert abs(r.drivers_approx - drivers) <= 0.05 * drivers, team
        assert abs(r.laps_approx - lap_keys) <= 0.05 * lap_keys, team


def test_lap_time_quantiles_within_one_percent_of_rank(spark, medium):
    laps = laps_frame(medium)
    laps = laps[laps["session"] == "r"]
    latest = laps.groupby("session_key")["collected_at"].transform("max")
    cur = laps[laps["collected_at"] == latest].drop_duplicates(
        ["session_key", "DriverNumber", "LapNumber", "collected_at"])
    cur = cur[cur["LapTime"].notna()]
    got = {r.event_slug: r for r in catalog.lap_time_quantiles_approx(spark, medium).collect()}
    assert set(got) == set(cur["event_slug"])
    for slug, rows in cur.groupby("event_slug"):
        values = sorted(rows["LapTime"] / 1e6)
        n = len(values)
        r = got[slug]
        assert r.laps == n
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (slug, q, v)
            assert any(abs(k - q * n) <= 0.01 * n + 1e-9 for k in ranks), (slug, q, v, ranks, n)
