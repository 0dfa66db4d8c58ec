"""Championship tables and comparisons between the drivers of a season.

Points add up along each entrant's own results, of which there is one row per
race, so the work grows with results and not with laps. Rounds that an entrant
missed repeat their last total: each total is spread over the rounds up to the
entrant's next result, without pairing entrants with races.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nan_to_null
from pitwall.operators.current import current, races

SEASON = ("series", "year")


def race_results(results: DataFrame) -> DataFrame:
    """Current race results with points (NULL as 0) and whether the race was won."""
    return current(results, "session_results", "r").select(
        *SEASON, "event_slug", "session_key", F.col("DriverNumber").alias("driver_number"), F.col("TeamId").alias("team_id"),
        F.coalesce(nan_to_null("Points"), F.lit(0.0)).alias("points"), F.coalesce(F.col("Position") == 1, F.lit(False)).cast("long").alias("wins"))


def season_rounds(raced: DataFrame, laps: DataFrame) -> DataFrame:
    """(series, year, round, session_key) of the races in ``raced``, by their first lap start, those without one last."""
    starts = races(laps).groupBy("session_key").agg(F.min("LapStartDate").alias("start"))
    held = raced.select(*SEASON, "event_slug", "session_key").distinct().join(starts, "session_key", "left")
    by_start = Window.partitionBy(*SEASON).orderBy(F.asc_nulls_last("start"), "event_slug", "session_key")
    return held.select(*SEASON, F.row_number().over(by_start).alias("round"), "session_key")


def standings(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Points, wins and standing of every driver and team after each race of a season, from their first result on."""
    raced = race_results(results)
    rounds = season_rounds(raced, laps)
    entrants = F.explode(F.array(F.struct(F.lit("driver").alias("kind"), F.col("driver_number").alias("entrant")), F.struct(F.lit("team").alias("kind"), F.col("team_id").alias("entrant"))))
    scored = raced.select("session_key", "points", "wins", entrants.alias("e")).groupBy("session_key", "e.kind", "e.entrant").agg(
        F.sum("points").alias("points"), F.sum("wins").alias("wins"))

    entrant = Window.partitionBy(*SEASON, "kind", "entrant").orderBy("round")
    last = rounds.groupBy(*SEASON).agg(F.max("round").alias("last"))
    so_far = scored.join(rounds, "session_key").select(
        *SEASON, "kind", "entrant", "round", F.round(F.sum("points").over(entrant), 2).alias("points"), F.sum("wins").over(entrant).alias("wins"),
        F.lead("round").over(entrant).alias("next"))
    until = F.coalesce(F.col("next") - 1, "last")
    every = so_far.join(last, list(SEASON)).withColumn("round", F.explode(F.sequence("round", until)))
    table = Window.partitionBy("session_key", "kind").orderBy(F.desc("points"), F.desc("wins"))
    return every.join(rounds, [*SEASON, "round"]).select(
        *SEASON, "round", "session_key", "kind", "entrant", "points", "wins", F.rank().over(table).alias("standing"))


def _pairs(members: str, *values: str) -> F.Column:
    """All pairs in an array of structs with driver_number, the smaller number first, with ``values`` of both."""
    fields = ", ".join(f"a.{v} AS {v}_a, b.{v} AS {v}_b" for v in ("driver_number", *values))
    return F.expr(f"""flatten(transform({members}, a -> transform(
        filter({members}, b -> a.driver_number < b.driver_number), b -> struct({fields}))))""")


def teammates(results: DataFrame, laps: DataFrame) -> DataFrame:
    """How often each of two teammates qualified and finished ahead in a season, and their mean gap on equal laps.

    Laps learn their driver's team from the results and meet by team and lap number,
    so groups hold a team's drivers on one lap, however many laps the team has in all.
    """
    entered = current(results, "session_results").where(F.col("session").isin("q", "r")).select(
        *SEASON, "session_key", "session", F.col("TeamId").alias("team_id"), F.col("DriverNumber").alias("driver_number"), nan_to_null("Position").alias("position"))
    group = [*SEASON, "team_id"]
    met = entered.groupBy(*group, "session_key", "session").agg(F.collect_list(F.struct("driver_number", "position")).alias("drivers"))
    met = met.select(*group, "session", F.explode(_pairs("drivers", "position")).alias("p"))
    ahead = {f"{name}_{side}_ahead": F.count_if((F.col("session") == kind) & test)
             for name, kind in (("qualifying", "q"), ("race", "r"))
             for side, test in (("a", F.col("p.position_a") < F.col("p.position_b")), ("b", F.col("p.position_a") > F.col("p.position_b")))}
    pair = [*group, F.col("p.driver_number_a").alias("driver_a"), F.col("p.driver_number_b").alias("driver_b")]
    duels = met.groupBy(*pair).agg(*[count.alias(name) for name, count in ahead.items()])

    timed = current(laps, "laps", "r").where("LapTime is not null and PitInTime is null and PitOutTime is null").select(
        "session_key", F.col("DriverNumber").alias("driver_number"), "LapNumber", F.col("LapTime").alias("time"))
    together = timed.join(entered.where("session = 'r'").drop("session", "position"), ["session_key", "driver_number"])
    together = together.groupBy(*group, "session_key", "LapNumber").agg(F.collect_list(F.struct("driver_number", "time")).alias("drivers"))
    gaps = together.where(F.size("drivers") > 1).select(*group, F.explode(_pairs("drivers", "time")).alias("p"))
    gaps = gaps.groupBy(*pair).agg((F.avg(F.col("p.time_a") - F.col("p.time_b")) / 1e6).alias("pace_gap_ms"))
    return duels.join(gaps, [*group, "driver_a", "driver_b"], "left").select(*group, "driver_a", "driver_b", *ahead, "pace_gap_ms")
