"""Season rewrites of stored lap features replace one season and leave the others alone."""

from __future__ import annotations

import os

from pitwall import storage
from pitwall.plans import lap_features as lapf
from pitwall.sources.raw import read_table


def files_by_year(path: str) -> dict[str, dict[str, float]]:
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith("year="):
            folder = os.path.join(path, d)
            out[d] = {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}
    return out


def rows_of(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_rewrite_one_season(spark, small):
    laps = read_table(spark, f"{small}/laps.parquet", "laps")
    where = storage.workspace(spark, "lap_store")
    local = where.removeprefix("file:")
    lapf.write_by_season(lapf.lap_features(laps), where)
    before = files_by_year(local)
    season = 2023
    for _ in range(2):
        lapf.write_by_season(lapf.lap_features(laps, years=[season]), where)
    after = files_by_year(local)
    assert f"year={season}" in before and len(before) > 1
    assert set(before) == set(after)
    for year, files in before.items():
        if year != f"year={season}":
            assert after[year] == files, year
    stored = lapf.read_stored(spark, where)
    fresh = lapf.lap_features(laps)
    assert rows_of(stored) == rows_of(fresh)
