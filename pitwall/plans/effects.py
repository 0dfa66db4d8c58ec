"""How much of the race pace is the driver's and how much the car's, over all seasons.

Laps shrink to one row per driver and car before anything is solved. A driver and a car
belong to one series, so each series is a system of its own, with a few rows per
season, however many laps it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.current import current

CELL = "series string, year int, team string, driver_number string, laps long"


def pace_cells(laps: DataFrame) -> DataFrame:
    """Laps and mean gap (%) to the field's mean time on the same lap, per driver and car, without pit laps."""
    paced = current(laps, "laps", "r").where("LapTime > 0 and PitInTime is null and PitOutTime is null")
    field = F.avg("LapTime").over(Window.partitionBy("session_key", "LapNumber"))
    gaps = paced.select("series", "year", F.col("Team").alias("team"), F.col("DriverNumber").alias("driver_number"), (100 * (F.col("LapTime") / field - 1)).alias("gap"))
    return gaps.groupBy("series", "year", "team", "driver_number").agg(F.count("*").alias("laps"), F.avg("gap").alias("gap"))


def _groups(driver: np.ndarray, car: np.ndarray) -> np.ndarray:
    """A number for each driver, equal for drivers linked by shared cars."""
    group = np.arange(driver.max() + 1)
    while True:
        of_car = np.full(car.max() + 1, len(group))
        np.minimum.at(of_car, car, group[driver])
        linked = group.copy()
        np.minimum.at(linked, driver, of_car[car])
        if (linked == group).all():
            return group
        group = linked


def split_pace(driver: np.ndarray, car: np.ndarray, laps: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Effects of each row's driver and car with the least squared error over all laps.

    Conjugate gradients on the drivers' effects, each car taking the mean of what its
    drivers leave; memory grows with the rows. Driver effects average 0 in each linked group.
    """
    drivers, cars = np.bincount(driver, laps), np.bincount(car, laps)
    car_mean = lambda value: np.bincount(car, laps * value) / cars
    left = lambda value: np.bincount(driver, laps * (value - car_mean(value)[car]))
    effect = np.zeros(len(drivers))
    rest = left(gap)
    enough = 1e-12 * max(np.abs(np.bincount(driver, laps * np.abs(gap))).max(), 1e-300)
    step, size = rest / drivers, rest @ (rest / drivers)
    for _ in range(20 * len(drivers) + 100):
        if np.abs(rest).max() <= enough:
            break
        moved = left(step[driver])
        along = step @ moved
        if along <= 0:
            break
        effect += size / along * step
        rest = rest - size / along * moved
        before, size = size, rest @ (rest / drivers)
        step = rest / drivers + size / before * step
    group = _groups(driver, car)
    effect -= (np.bincount(group, effect) / np.maximum(np.bincount(group), 1))[group]
    return effect[driver], car_mean(gap - effect[driver])[car]


def driver_car_effects(laps: DataFrame) -> DataFrame:
    """Driver's and car's share of the race pace in percent, for every driver and car driven; negative is faster."""
    def solved(cells: pd.DataFrame) -> pd.DataFrame:
        driver, car = pd.factorize(cells["driver_number"])[0], cells.groupby(["year", "team"], dropna=False).ngroup().to_numpy()
        by_driver, by_car = split_pace(driver, car, cells["laps"].to_numpy(float), cells["gap"].to_numpy())
        return cells.drop(columns="gap").assign(driver_effect_pct=by_driver, car_effect_pct=by_car)

    return pace_cells(laps).groupBy("series").applyInPandas(solved, f"{CELL}, driver_effect_pct double, car_effect_pct double")
