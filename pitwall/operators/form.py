"""Driver form: each driver's record before every race.

A driver is (series, driver number). Races of a series are ordered by the
earliest lap start of the race, ties by session key. Experience counts the
driver's results in strictly earlier races; wins counts those finished at or
above a cut-off position (10 by default); a NULL position adds experience only.
The frame ends one row before the current race, so neither the race itself nor
later ones ever count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DRIVER = ("series", "driver_number")


def race_starts(laps: DataFrame) -> DataFrame:
    """One row per session with its earliest non-NULL ``LapStartDate``.

    Sessions with none are left out. ``laps`` holds raw lap columns.
    """
    return (
        laps.where(F.col("LapStartDate").isNotNull())
        .groupBy("session_key", "series", "year", "event_slug")
        .agg(F.min("LapStartDate").alias("first_lap_start"))
    )


def race_rounds(starts: DataFrame) -> DataFrame:
    """Round number of each race within its series and season.

    ``race_round`` = 1 + races with an earlier first lap start, ties broken by
    event slug and then session key. The window is per series-season, a
    calendar of a few dozen rows.
    """
    w = Window.partitionBy("series", "year").orderBy("first_lap_start", "event_slug", "session_key")
    return starts.withColumn("race_round", F.row_number().over(w).cast("int"))


def _tally(results: DataFrame, win_cutoff: float) -> DataFrame:
    return results.select(
        "session_key", "series", "driver_number", "first_lap_start",
        F.when(F.col("position") <= win_cutoff, 1).otherwise(0).alias("_win"),
    )


def driver_form(
    results: DataFrame,
    starts: DataFrame,
    history: DataFrame | None = None,
    win_cutoff: float = 10,
) -> DataFrame:
    """Experience, wins and win rate of every result before its race.

    ``results`` has ``session_key``, ``series``, ``driver_number`` and
    ``position``, one row per race and driver. ``starts`` gives each race's
    ``first_lap_start``; races without one are left out. ``history`` is an
    optional per-driver seed (``series``, ``driver_number``, ``experience``,
    ``wins``) of races held before all of ``results``; drivers absent from it
    start at zero.
    """
    r = _tally(results.join(starts.select("session_key", "first_lap_start"), "session_key"), win_cutoff)
    w = (
        Window.partitionBy(*DRIVER)
        .orderBy("first_lap_start", "session_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out = r.select(
        "session_key", "series", "driver_number",
        F.count(F.lit(1)).over(w).alias("experience"),
        F.coalesce(F.sum("_win").over(w), F.lit(0)).cast("bigint").alias("wins"),
    )
    if history is not None:
        seed = history.select(
            *DRIVER, F.col("experience").alias("_e0"), F.col("wins").alias("_w0")
        )
        out = out.join(seed, list(DRIVER), "left").select(
            "session_key", "series", "driver_number",
            (F.col("experience") + F.coalesce("_e0", F.lit(0))).cast("bigint").alias("experience"),
            (F.col("wins") + F.coalesce("_w0", F.lit(0))).cast("bigint").alias("wins"),
        )
    return out.withColumn(
        "win_rate",
        F.when(F.col("experience") > 0, F.col("wins") / F.col("experience")).otherwise(F.lit(0.0)),
    )


def entry_form(entries: DataFrame, win_cutoff: float = 10) -> DataFrame:
    """``entries`` plus the driver's experience and win_rate before each race.

    ``entries`` has one row per race and driver: ``session_key``, ``series``,
    ``driver_number``, ``first_lap_start`` of the race, ``position`` and
    ``entered``, true if the driver has a result there. Rows without a result
    get their form but add nothing to later ones; so do races without a start,
    whose place in the order is unknown and whose form is 0.
    """
    w = (
        Window.partitionBy(*DRIVER)
        .orderBy(F.asc_nulls_first("first_lap_start"), "session_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counted = F.col("entered") & F.col("first_lap_start").isNotNull()
    wins = F.count(F.when(counted & (F.col("position") <= win_cutoff), 1)).over(w)
    return entries.withColumn("experience", F.count(F.when(counted, 1)).over(w)).withColumn(
        "win_rate", F.when(F.col("experience") > 0, wins / F.col("experience")).otherwise(F.lit(0.0))
    )


def form_totals(
    results: DataFrame,
    starts: DataFrame,
    history: DataFrame | None = None,
    win_cutoff: float = 10,
) -> DataFrame:
    """Per-driver totals after every race in ``results``, added to ``history``.

    This is the stored state that lets a later run continue the form without
    re-reading earlier races. A partial-then-final aggregate per driver.
    """
    r = _tally(results.join(starts.select("session_key", "first_lap_start"), "session_key"), win_cutoff)
    totals = r.groupBy(*DRIVER).agg(
        F.count(F.lit(1)).alias("experience"), F.sum("_win").cast("bigint").alias("wins")
    )
    if history is not None:
        totals = (
            totals.unionByName(history.select(*DRIVER, "experience", "wins"))
            .groupBy(*DRIVER)
            .agg(F.sum("experience").cast("bigint").alias("experience"),
                 F.sum("wins").cast("bigint").alias("wins"))
        )
    return totals
