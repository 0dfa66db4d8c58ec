"""What is known of a driver's race before it starts, for forecasts of races not yet run.

A race is described by its entries, its qualifying, and the record of its drivers
and teams in earlier races of the series. Records are windows that end one race
before, over one row per driver and race, or per team and race, so no later race and
nothing of the race itself can enter, and a team with very many entries is
one short list of races.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import finishing_band, nan_to_null
from pitwall.operators.current import current, latest_rows, races
from pitwall.plans.results import weekend_qualifying

KEY = ("session_key", "driver_number")
#: Races that count for recent form, and for that of a driver or team as a whole.
RECENT, LONG = 4, 20
FEATURES = (
    "grid_position", "grid_share", "pit_lane_start", "quali_position", "quali_gap_pct", "quali_gap_to_teammate", "entries",
    "races_before", "finish_recent", "finish_long", "top_ten_long", "gained_long", "retired_long", "team_finish_recent", "team_finish_long",
)


def race_entries(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Every current race result with its grid place, finish and the race's start."""
    starts = races(laps).groupBy("session_key").agg(F.min("LapStartDate").alias("start"))
    entered = current(results, "session_results", "r").select(
        "session_key", "series", "year", F.col("DriverNumber").alias("driver_number"), F.col("TeamId").alias("team_id"),
        nan_to_null("GridPosition").alias("grid"), nan_to_null("Position").alias("position"), (F.col("ClassifiedPosition") == "R").cast("int").alias("retired"))
    return entered.join(starts, "session_key", "left")


def known_before(results: DataFrame, laps: DataFrame) -> DataFrame:
    """One row per driver and race with FEATURES, team_id, year and position_group, the true band.

    Races without a start count as the latest of their series. A driver or team without
    an earlier race has no record (NULL).
    """
    entered = race_entries(results, laps)
    in_order = (F.asc_nulls_last("start"), "session_key")

    def before(*of: str, last: int):
        return Window.partitionBy(*of).orderBy(*in_order).rowsBetween(-last, -1)

    driver = ("series", "driver_number")
    recorded = entered.withColumns({
        "races_before": F.count("*").over(Window.partitionBy(*driver).orderBy(*in_order).rowsBetween(Window.unboundedPreceding, -1)).cast("double"),
        "finish_recent": F.avg("position").over(before(*driver, last=RECENT)),
        "finish_long": F.avg("position").over(before(*driver, last=LONG)),
        "top_ten_long": F.avg(F.when(F.col("position") <= 10, 1.0).otherwise(0.0)).over(before(*driver, last=LONG)),
        "gained_long": F.avg(F.col("grid") - F.col("position")).over(before(*driver, last=LONG)),
        "retired_long": F.avg(F.coalesce("retired", F.lit(0))).over(before(*driver, last=LONG)),
    })
    teams = entered.groupBy("session_key", "series", "team_id", "start").agg(F.avg("position").alias("finish"))
    teams = teams.select("session_key", "team_id", F.avg("finish").over(before("series", "team_id", last=RECENT)).alias("team_finish_recent"),
                         F.avg("finish").over(before("series", "team_id", last=LONG)).alias("team_finish_long"))
    fields = entered.groupBy("session_key").agg(F.count("*").cast("double").alias("entries"))

    qualified = weekend_qualifying(results).join(entered.select(*KEY, "team_id"), list(KEY))
    best = qualified.groupBy("session_key", "team_id").agg(F.min("quali_gap_pct").alias("team_best"))
    qualified = qualified.join(best, ["session_key", "team_id"]).select(
        *KEY, F.col("quali_position").cast("double").alias("quali_position"), "quali_gap_pct", (F.col("quali_gap_pct") - F.col("team_best")).alias("quali_gap_to_teammate"))

    told = recorded.join(teams, ["session_key", "team_id"], "left").join(fields, "session_key").join(qualified, list(KEY), "left")
    # Cars from the pit lane have grid place 0 but start behind all others.
    grid = F.when(F.col("grid") > 0, F.col("grid")).when(F.col("grid") == 0, F.col("entries") + 1)
    told = told.withColumns({"grid_position": grid, "grid_share": grid / F.col("entries"), "pit_lane_start": F.when(F.col("grid").isNotNull(), (F.col("grid") == 0).cast("double"))})
    return told.select(*KEY, "series", "year", "team_id", finishing_band("position").alias("position_group"), *FEATURES)


#: What places are forecast from: mean places in earlier sessions, as shares of the field.
PLACE_FEATURES = ("quali_recent", "quali_long", "race_recent", "race_long", "team_quali_recent", "team_quali_long", "team_race_recent")


def before_qualifying(results: DataFrame, laps: DataFrame) -> DataFrame:
    """One row per driver and qualifying session with PLACE_FEATURES, entries, year and position, the true place.

    Records cover the sessions of the series that started earlier, races included; sessions without a
    start come last. A driver without a record has the team's, a team without one the middle
    of the field, so no feature is NULL.
    """
    starts = latest_rows(laps).groupBy("session_key").agg(F.min("LapStartDate").alias("start"))
    entered = current(results, "session_results").select(
        "session_key", "session", "series", "year", F.col("DriverNumber").alias("driver_number"), F.col("TeamId").alias("team_id"),
        nan_to_null("Position").alias("position"), F.count("*").over(Window.partitionBy("session_key")).alias("entries")).join(starts, "session_key", "left")
    placed = entered.withColumn("place", F.col("position") / F.col("entries"))

    def record(of: str, weekends: int, kind: str):
        """Mean place in sessions of one kind within the last weekends, which hold two sessions each."""
        earlier = Window.partitionBy("series", of).orderBy(F.asc_nulls_last("start"), "session_key").rowsBetween(-2 * weekends, -1)
        return F.avg(F.when(F.col("session") == kind, F.col("place"))).over(earlier)

    teams = placed.groupBy("session_key", "session", "series", "team_id", "start").agg(F.avg("place").alias("place"))
    teams = teams.select("session_key", "team_id", record("team_id", RECENT, "q").alias("team_quali_recent"),
                         record("team_id", LONG, "q").alias("team_quali_long"), record("team_id", RECENT, "r").alias("team_race_recent"))
    told = placed.select("*", *[record("driver_number", n, kind).alias(name) for name, n, kind in (
        ("quali_recent", RECENT, "q"), ("quali_long", LONG, "q"), ("race_recent", RECENT, "r"), ("race_long", LONG, "r"))])
    told = told.where("session = 'q'").join(teams, ["session_key", "team_id"], "left")
    # Each record falls back to the next wider one.
    for name, wider in (("team_quali_long", "team_race_recent"), ("team_quali_recent", "team_quali_long"), ("team_race_recent", "team_quali_long"),
                        ("quali_long", "race_long"), ("quali_long", "team_quali_long"), ("quali_recent", "quali_long"), ("race_long", "quali_long"), ("race_recent", "race_long")):
        told = told.withColumn(name, F.coalesce(name, wider, F.lit(0.5) if name.startswith("team") else F.lit(None)))
    return told.select(*KEY, "year", "entries", "position", *PLACE_FEATURES)
