"""Driver-race features: one row per driver and race.

Lap pace, the as-of weather each lap was driven in, lap flags, tyre changes,
first-lap categories, the driver's result and the form going into the race.
The as-of join is a window per session and the per-driver summary a single
partial-then-final aggregate, which is stored. The results arrive through one
join keyed by (session, driver). Race starts and form are windows over the joined
rows, one per driver and race, so laps are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import to_int
from pitwall.operators.asof import asof_backward
from pitwall.operators.current import current
from pitwall.operators.form import entry_form
from pitwall.sources.raw import typed_laps, typed_weather
from pitwall.storage import fine_shuffles, materialize

WEATHER_FIELDS = ("air_temp", "humidity", "pressure", "rainfall", "track_temp",
                  "wind_direction", "wind_speed")

# Among samples taken at the same time the greatest air temperature wins, then
# humidity (NULL lowest), then pressure; the rest only make the pick stable.
WEATHER_TIE_ORDER = ("air_temp", "humidity", "pressure", "track_temp", "wind_speed",
                     "wind_direction", "rainfall")

KEY = ("session_key", "driver_number")

# The as-of weather match works on 15-minute slices of the session clock, so a
# session is spread over many tasks however many laps it holds.
WEATHER_BUCKET_MS = 15 * 60 * 1000

NUMERIC_FEATURES = (
    "lap_time_mean", "pit_out_time_mean", "pit_in_time_mean", "sector1_time_mean",
    "sector1_time_max", "sector1_time_min", "speed_i1_mean", "speed_i1_max", "speed_i1_min",
    "air_temp_mean", "humidity_mean", "pressure_mean", "track_temp_mean", "wind_speed_mean",
    "rainfall_mean", "fresh_tyre_mean", "is_personal_best_sum", "deleted_sum", "stint_nunique",
    "wind_direction_nunique", "tyre_change_count", "experience", "win_rate",
)

# Output order: keys, lap and weather aggregates, first-lap categories, result, form.
DRIVER_RACE_COLUMNS = (
    "session_key", "series", "year", "driver_number",
    *NUMERIC_FEATURES[:20],
    "compound_first", "track_status_first", "tyre_change_count",
    "position", "team_id", "experience", "win_rate",
)


def laps_with_weather(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Typed laps plus the latest weather sample of their session at or before
    each lap's end, flattened into ``weather_time_ms`` and the weather fields.

    Both inputs are typed (snake-case) tables of current rows.
    """
    joined = asof_backward(
        laps,
        weather,
        by=["session_key"],
        left_time="time_ms",
        right_time="time_ms",
        right_cols=WEATHER_FIELDS,
        tie_order=[F.col(c) for c in WEATHER_TIE_ORDER],
        match_name="_w",
        bucket_width=WEATHER_BUCKET_MS,
    )
    return joined.select(
        *laps.columns,
        F.col("_w.time_ms").alias("weather_time_ms"),
        *[F.col(f"_w.{c}").alias(c) for c in WEATHER_FIELDS],
    )


def _share(flag: str) -> Column:
    return F.avg(F.when(F.col(flag), 1.0).otherwise(0.0))


def driver_summary(lw: DataFrame) -> DataFrame:
    """One row per (session, driver) from laps carrying their weather."""
    tyre_changes = F.count_if(F.col("tyre_life") == 1)
    return lw.groupBy("session_key", "series", "year", "driver_number").agg(
        F.avg("lap_time_ms").alias("lap_time_mean"),
        F.avg("pit_out_time_ms").alias("pit_out_time_mean"),
        F.avg("pit_in_time_ms").alias("pit_in_time_mean"),
        F.avg("sector1_time_ms").alias("sector1_time_mean"),
        F.max("sector1_time_ms").alias("sector1_time_max"),
        F.min("sector1_time_ms").alias("sector1_time_min"),
        F.avg("speed_i1").alias("speed_i1_mean"),
        F.max("speed_i1").alias("speed_i1_max"),
        F.min("speed_i1").alias("speed_i1_min"),
        F.avg("air_temp").alias("air_temp_mean"),
        F.avg("humidity").alias("humidity_mean"),
        F.avg("pressure").alias("pressure_mean"),
        F.avg("track_temp").alias("track_temp_mean"),
        F.avg("wind_speed").alias("wind_speed_mean"),
        _share("rainfall").alias("rainfall_mean"),
        _share("fresh_tyre").alias("fresh_tyre_mean"),
        F.count_if(F.col("is_personal_best")).alias("is_personal_best_sum"),
        F.count_if(F.col("deleted")).alias("deleted_sum"),
        F.size(F.collect_set("stint")).cast("bigint").alias("stint_nunique"),
        F.size(F.collect_set("wind_direction")).cast("bigint").alias("wind_direction_nunique"),
        F.min_by("compound", "lap_number").alias("compound_first"),
        F.min_by("track_status", "lap_number").alias("track_status_first"),
        F.when(tyre_changes > 0, tyre_changes).alias("tyre_change_count"),
        F.min("lap_start_date").alias("first_lap_start"),
        F.count(F.lit(1)).alias("laps"),
    )


def race_results(results: DataFrame, session_type: str = "r") -> DataFrame:
    """Current results of one session type as (session, driver, position, team_id)."""
    return current(results, "session_results", session_type).select(
        "session_key", "series", F.col("DriverNumber").alias("driver_number"),
        to_int("Position").alias("position"), F.col("TeamId").alias("team_id"),
    )


def summaries(laps: DataFrame, weather: DataFrame, session_type: str = "r") -> DataFrame:
    """``driver_summary`` of the current laps and weather of one session type, from the raw tables.

    It is stored, so that laps are sorted in many small tasks whatever the session's shuffle settings are.
    """
    tl = typed_laps(current(laps, "laps", session_type))
    tw = typed_weather(current(weather, "weather", session_type))
    with fine_shuffles(laps.sparkSession):
        return materialize(laps.sparkSession, driver_summary(laps_with_weather(tl, tw)), "driver_race_summaries")


def with_results(summary: DataFrame, results: DataFrame, session_type: str = "r", win_cutoff: float = 10) -> DataFrame:
    """Summaries with each driver's result and form; form also counts results in races without laps."""
    res = race_results(results, session_type).withColumnRenamed("series", "result_series")
    entries = summary.join(res.withColumn("entered", F.col("driver_number").isNotNull()), list(KEY), "full")
    entries = entries.withColumn("series", F.coalesce("series", "result_series")).withColumn(
        "first_lap_start", F.min("first_lap_start").over(Window.partitionBy("session_key")))
    return entry_form(entries, win_cutoff).where(F.col("laps").isNotNull())


def driver_race_features(laps: DataFrame, weather: DataFrame, results: DataFrame,
                         session_type: str = "r", win_cutoff: float = 10) -> DataFrame:
    """Driver-race feature rows from the raw laps, weather and results tables.

    Every driver with laps has a row, and its form counts results in earlier
    races also where the driver has no laps there.
    """
    summary = summaries(laps, weather, session_type)
    return with_results(summary, results, session_type, win_cutoff).select(*DRIVER_RACE_COLUMNS)
