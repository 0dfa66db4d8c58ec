"""Pit plans, driver and car effects and the collection backlog against plain computations on made-up rows."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from pitwall.plans import effects, strategy
from pitwall.sources import backlog
from tests.rows import raw_table

MS = 1_000_000


def race_laps(key: int, chance: random.Random, length: int = 14) -> list[dict]:
    """Laps of four drivers who stop once, on tyres of differing age."""
    rows = []
    for driver in "1234":
        change, tyres = chance.randint(4, 9), chance.sample(strategy.COMPOUNDS, 2)
        start = chance.randint(0, 3)
        for lap in range(1, length + 1):
            second = lap > change
            compound, age = tyres[second], lap - change if second else lap + start
            wear = {"SOFT": 300, "MEDIUM": 120, "HARD": 40}[compound]
            time = 90_000 + 100 * int(driver) - 30 * lap + wear * age + {"SOFT": 0, "MEDIUM": 500, "HARD": 900}[compound] + chance.randint(-40, 40)
            stop = lap in (change, change + 1)
            rows.append(dict(session_key=key, DriverNumber=driver, LapNumber=float(lap), Compound=compound, TyreLife=float(age), IsAccurate=not stop, TrackStatus="1",
                             LapTime=(time + 3_000 * stop) * MS, PitInTime=1 if lap == change else None, PitOutTime=1 if lap == change + 1 else None))
    return rows


def plain_losses(rows: list[dict]) -> dict[int, float]:
    """Time lost by stops, from a fit with a column per driver and all splits of the race."""
    used = [r for r in rows if r["IsAccurate"]]
    names = sorted({r["Compound"] for r in used})
    drivers = sorted({r["DriverNumber"] for r in used})
    table = [[r["DriverNumber"] == d for d in drivers] + [r["Compound"] == c for c in names[1:]] + [r["TyreLife"] * (r["Compound"] == c) for c in names] + [r["LapNumber"]] for r in used]
    y = np.array([r["LapTime"] / MS for r in used])
    fit = np.linalg.lstsq(np.array(table, float), y, rcond=None)[0]
    constants = dict(zip(names, [0.0, *fit[len(drivers):]]))
    slopes = dict(zip(names, fit[len(drivers) + len(names) - 1:]))
    at = {(r["DriverNumber"], r["LapNumber"]): r for r in rows}
    stops = [(r["LapTime"] + at[r["DriverNumber"], r["LapNumber"] + 1]["LapTime"]) / MS for r in rows if r["PitInTime"]]
    cost, length = np.mean(stops) - 2 * y.mean(), int(max(r["LapNumber"] for r in rows))
    stint = lambda c, n: sum(constants[c] + slopes[c] * age for age in range(1, n + 1))
    times = {}
    for k in range(4):
        splits = (np.diff([0, *cuts, length]) for cuts in itertools.combinations(range(1, length), k))
        times[k] = min(sum(min(stint(c, int(n)) for c in names) for n in split) for split in splits) + k * cost
    return {k: t - min(times.values()) for k, t in times.items()}


def test_pit_plans_are_the_quickest(spark):
    chance = random.Random(5)
    races = {key: race_laps(key, chance) for key in (1, 2, 3)}
    # Race 4 was wet in part; in race 5 one driver on one set leaves wear and fuel open; race 6 has no stop.
    races[4] = [r | {"Compound": "WET"} if i == 3 else r for i, r in enumerate(race_laps(4, chance))]
    races[5] = [r | {"Compound": "SOFT", "TyreLife": r["LapNumber"]} for r in race_laps(5, chance)]
    races[6] = [r | {"PitInTime": None} for r in race_laps(6, chance)]
    rows = [r for race in races.values() for r in race]
    odd = [dict(session_key=1, DriverNumber="9", LapNumber=1.0, LapTime=5 * MS, TyreLife=float("nan"), IsAccurate=True, Compound="SOFT"), dict(session_key=7, DriverNumber="9", LapNumber=1.0)]
    found = strategy.pit_strategy(raw_table(spark, "laps", rows + rows[:9] + odd)).collect()
    assert {r.session_key for r in found} == {1, 2, 3}
    for key in (1, 2, 3):
        losses = {r.stops: r.loss_ms for r in found if r.session_key == key}
        assert losses == pytest.approx(plain_losses(races[key]), abs=1e-3)
    assert all(sum(int(s.split()[1]) for s in r.plan.split(">")) == 14 and r.plan.count(">") == r.stops for r in found)


def test_driver_and_car_effects_are_least_squares(spark):
    chance = random.Random(3)
    # Drivers 1 to 5 are linked by shared cars; 8 and 9 only with each other; series Z has one driver.
    seats = [("S", 2023, "A", "1"), ("S", 2023, "A", "2"), ("S", 2023, "B", "3"), ("S", 2024, "A", "3"), ("S", 2024, "A", "1"), ("S", 2024, "B", "4"),
             ("S", 2024, "B", "2"), ("S", 2024, "B", "5"), ("S", 2024, "C", "8"), ("S", 2024, "C", "9"), ("Z", 2024, "A", "1")]
    rows = [dict(session_key=y * 10 + (s == "Z"), series=s, year=y, Team=t, DriverNumber=d, LapNumber=float(n), LapTime=chance.randint(80_000, 99_000) * MS)
            for s, y, t, d in seats for n in range(1, chance.randint(3, 9))]
    ignored = [rows[0] | {"LapNumber": 50.0, "PitInTime": 4}, rows[0] | {"LapNumber": 51.0, "LapTime": 0}, rows[0] | {"LapNumber": 52.0, "LapTime": None}]
    found = {tuple(r)[:4]: r for r in effects.driver_car_effects(raw_table(spark, "laps", rows + rows[:5] + ignored)).collect()}
    assert set(found) == set(seats)

    mean = {k: np.mean([r["LapTime"] for r in rows if (r["session_key"], r["LapNumber"]) == k]) for k in {(r["session_key"], r["LapNumber"]) for r in rows}}
    gaps = np.array([100 * (r["LapTime"] / mean[r["session_key"], r["LapNumber"]] - 1) for r in rows])
    seat = [(r["series"], r["year"], r["Team"], r["DriverNumber"]) for r in rows]
    drivers, cars = sorted({(s[0], s[3]) for s in seats}), sorted({s[:3] for s in seats})
    table = np.array([[(s[0], s[3]) == d for d in drivers] + [s[:3] == c for c in cars] for s in seat], float)
    least = table @ np.linalg.lstsq(table, gaps, rcond=None)[0]
    assert [found[s].driver_effect_pct + found[s].car_effect_pct for s in seat] == pytest.approx(list(least), abs=1e-6)
    effect = {(s[0], s[3]): r.driver_effect_pct for s, r in found.items()}
    for group in ("12345", "89"):
        assert math.isclose(sum(effect["S", d] for d in group), 0, abs_tol=1e-6)
    assert effect["Z", "1"] == pytest.approx(0) and found["S", 2023, "A", "1"].laps == seat.count(("S", 2023, "A", "1"))


def test_backlog_names_absent_rows_and_missing_drivers(spark):
    calendar = [dict(RoundNumber=n, EventName=e, EventFormat="conventional") for n, e in ((1, "One Grand Prix"), (1, "One Grand Prix"), (2, "Two Grand Prix"), (0, "Testing Grand Prix"))]
    one = dict(session_key=1, event_slug="one_grand_prix")
    tables = {"race_calendar": calendar, "laps": [one | {"DriverNumber": d, "LapNumber": 1.0} for d in ("1", "01", "2")], "weather": [one],
              "session_results": [one | {"DriverNumber": d} for d in ("1", "2", "7")], "session_drivers": []}
    tables = {name: raw_table(spark, name, rows) for name, rows in tables.items()}
    found = {tuple(r)[2:] for r in backlog.collection_backlog(tables).collect()}
    nothing = {(e, s, k, True, 0) for e, s in (("one_grand_prix", "q"), ("two_grand_prix", "q"), ("two_grand_prix", "r")) for k in ("laps", "weather", "results", "drivers")}
    assert found == nothing | {("one_grand_prix", "r", "results", False, 1), ("one_grand_prix", "r", "drivers", True, 3)}
    assert backlog.collection_backlog(tables, years=[2024], event="two_grand_prix").count() == 8
    assert backlog.collection_backlog(tables, years=[2020]).count() == 0
