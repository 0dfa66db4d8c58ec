"""Reports that tell a race: who drove how, by name, and the gaps on track lap by lap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nan_to_null, ns_to_ms, to_int
from pitwall.operators.current import current

RACE = ("session_key", "series", "year", "event_slug")
NAMES = {"driver_code": "Abbreviation", "first_name": "FirstName", "last_name": "LastName", "team_name": "TeamName"}


def race_report(laps: DataFrame, results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every driver of a race with names, grid, finish, points, status, laps, best lap and stops.

    Drivers may have laps only or a result only. Names come from the session's
    driver list, or from the result for drivers missing there.
    """
    valid = F.when(~F.coalesce("Deleted", F.lit(False)), F.col("LapTime"))
    driven = current(laps, "laps", "r").groupBy(*RACE, F.col("DriverNumber").alias("driver_number")).agg(
        F.count("*").alias("laps"), ns_to_ms(F.min(valid)).alias("best_lap_ms"), F.count("PitInTime").alias("stops"))
    entered = current(results, "session_results", "r").select(
        *RACE, F.col("DriverNumber").alias("driver_number"), nan_to_null("GridPosition").alias("grid_position"), nan_to_null("Position").alias("position"),
        nan_to_null("Points").alias("points"), F.col("Status").alias("status"), F.struct(*[F.col(c).alias(n) for n, c in NAMES.items()]).alias("entered_as"))
    listed = current(drivers, "session_drivers", "r").select("session_key", "driver_number", F.struct(*NAMES).alias("listed_as"))
    seen = driven.join(entered, [*RACE, "driver_number"], "full").join(listed, ["session_key", "driver_number"], "left")
    name = F.coalesce("listed_as", "entered_as")
    return seen.select(*RACE, "driver_number", *[name[n].alias(n) for n in NAMES], "grid_position", "position", "points", "status",
                       F.coalesce("laps", F.lit(0)).alias("laps"), "best_lap_ms", F.coalesce("stops", F.lit(0)).alias("stops"))


def race_trace(laps: DataFrame) -> DataFrame:
    """On every lap, each driver's gap to the leader and to the car ahead, by the session clock at the lap's end.

    Gaps are taken among the cars of one race on one lap, a few dozen rows.
    """
    timed = current(laps, "laps", "r").where(F.col("Time").isNotNull())
    lap = Window.partitionBy("session_key", "LapNumber").orderBy("Time", "DriverNumber")
    return timed.select(
        "session_key", to_int("LapNumber").alias("lap_number"), F.col("DriverNumber").alias("driver_number"), F.row_number().over(lap).alias("place"),
        ns_to_ms(F.col("Time") - F.first("Time").over(lap)).alias("gap_to_leader_ms"), ns_to_ms(F.col("Time") - F.lag("Time").over(lap)).alias("gap_to_ahead_ms"))
