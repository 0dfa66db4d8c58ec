"""Per-driver, per-stint and per-race reports over current race laps.

Every report is one or two aggregates keyed by session (and driver or stint),
so the work is partially aggregated before any shuffle. Windows, where a
report needs one, are partitioned by (session, driver), the same keys as the
aggregate that follows, so they share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import booleans_to_int, digits_to_int, to_int
from pitwall.operators.current import current
from pitwall.plans.driver_race import laps_with_weather
from pitwall.sources.raw import typed_laps, typed_weather

KEY = ("session_key", "driver_number")


def _laps(laps: DataFrame, session_type: str | None = "r") -> DataFrame:
    return typed_laps(current(laps, "laps", session_type))


def _not_pit_lap() -> F.Column:
    return F.col("pit_in_time_ms").isNull() & F.col("pit_out_time_ms").isNull()


def current_laps(laps: DataFrame) -> DataFrame:
    """The latest fetch of every session's laps, each lap once, deletions kept."""
    return current(laps, "laps").select(
        "session_key",
        F.col("DriverNumber").alias("driver_number"),
        F.col("LapNumber").alias("lap_number"),
        F.col("LapTime").alias("lap_time_ns"),
        F.col("Deleted").alias("deleted"),
        F.col("DeletedReason").alias("deleted_reason"),
        "collected_at",
    )


def track_status_codes(laps: DataFrame) -> DataFrame:
    """Each current lap's track-status text and its integer value (NULL if not digits)."""
    return current(laps, "laps").select(
        "session_key",
        F.col("DriverNumber").alias("driver_number"),
        F.col("LapNumber").alias("lap_number"),
        F.col("TrackStatus").alias("track_status"),
        digits_to_int("TrackStatus").alias("track_status_int"),
    )


def lap_flags(laps: DataFrame) -> DataFrame:
    """The true/false flags of every current lap as integers."""
    return booleans_to_int(_laps(laps, None).select(
        *KEY, "lap_number", "is_personal_best", "fresh_tyre", "deleted", F.col("generated").alias("feed_generated"), "is_accurate"))


def tyre_change_count(laps: DataFrame) -> DataFrame:
    """Laps on a tyre life of exactly one, per race and driver; drivers with none have no row."""
    return (
        current(laps, "laps", "r")
        .where(F.col("TyreLife") == 1)
        .groupBy("session_key", F.col("DriverNumber").alias("driver_number"))
        .agg(F.count(F.lit(1)).alias("tyre_change_count"))
    )


def stint_time(laps: DataFrame) -> DataFrame:
    """Per race, driver and stint: summed pit-out clock minus summed pit-in clock (ms).

    NULL when either side has no value; laps with NULL stint form one group.
    """
    return _laps(laps).groupBy(*KEY, "stint").agg(
        (F.sum("pit_out_time_ms") - F.sum("pit_in_time_ms")).alias("stint_time_ms")
    )


def avg_stint_time(laps: DataFrame) -> DataFrame:
    """Mean of a driver's per-stint times over the stints of a race."""
    return stint_time(laps).groupBy(*KEY).agg(F.avg("stint_time_ms").alias("avg_stint_time_ms"))


def category_mode(laps: DataFrame) -> DataFrame:
    """Most frequent compound and track status per race and driver; ties to the smallest."""
    return _laps(laps).groupBy(*KEY).agg(
        F.mode("compound", deterministic=True).alias("compound_mode"),
        F.mode("track_status", deterministic=True).alias("track_status_mode"),
    )


def pit_stop_analysis(laps: DataFrame) -> DataFrame:
    """Stops, mean time in the pit lane and compounds in stint order, per race and driver.

    A stop lasts from a lap's pit-in clock to the pit-out clock of the lap
    numbered one higher. The compound of a stint is that of its lowest lap
    with a known compound.
    """
    w = Window.partitionBy(*KEY).orderBy("lap_number")
    nxt_lap, nxt_out = F.lead("lap_number").over(w), F.lead("pit_out_time_ms").over(w)
    df = _laps(laps).withColumn(
        "_stop_ms",
        F.when(nxt_lap == F.col("lap_number") + 1, nxt_out - F.col("pit_in_time_ms")),
    )
    seq = F.array_sort(
        F.collect_list(
            F.when(
                F.col("stint").isNotNull() & F.col("compound").isNotNull(),
                F.struct("stint", "lap_number", "compound"),
            )
        )
    )
    out = df.groupBy(*KEY).agg(
        F.count("pit_in_time_ms").alias("stops"),
        F.avg("_stop_ms").alias("mean_stop_ms"),
        seq.alias("_seq"),
    )
    firsts = F.filter("_seq", lambda x, i: (i == 0) | (F.col("_seq")[i - 1]["stint"] != x["stint"]))
    return out.select(
        *KEY, "stops", "mean_stop_ms",
        F.array_join(F.transform(firsts, lambda x: x["compound"]), ">").alias("compounds"),
    )


def overtaking_metrics(laps: DataFrame) -> DataFrame:
    """Places gained, lost and net between consecutive positioned laps, per race and driver."""
    w = Window.partitionBy(*KEY).orderBy("lap_number").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("position", ignorenulls=True).over(w)
    df = _laps(laps).withColumn("_move", prev - F.col("position"))
    gained = F.coalesce(F.sum(F.greatest(F.col("_move"), F.lit(0))), F.lit(0)).cast("bigint")
    lost = F.coalesce(F.sum(F.greatest(-F.col("_move"), F.lit(0))), F.lit(0)).cast("bigint")
    return df.groupBy(*KEY).agg(gained.alias("places_gained"), lost.alias("places_lost")).withColumn(
        "net_change", F.col("places_gained") - F.col("places_lost")
    )


def compound_performance(laps: DataFrame) -> DataFrame:
    """Per race and compound: laps, mean pace and lap-time slope on tyre life, pit laps excluded."""
    used = _laps(laps).where(
        F.col("lap_time_ms").isNotNull() & F.col("tyre_life").isNotNull()
        & F.col("compound").isNotNull() & _not_pit_lap()
    )
    return used.groupBy("session_key", "compound").agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("lap_time_ms").alias("mean_lap_time_ms"),
        F.regr_slope("lap_time_ms", F.col("tyre_life").cast("double")).alias("slope_ms_per_lap"),
    )


def weather_impact(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Per race: wet minus dry mean lap time, and slope of lap time on track temperature."""
    lw = laps_with_weather(_laps(laps), typed_weather(current(weather, "weather", "r")))
    lt = F.col("lap_time_ms")
    wet = F.avg(F.when(F.col("rainfall"), lt))
    dry = F.avg(F.when(~F.col("rainfall"), lt))
    return lw.groupBy("session_key").agg(
        (wet - dry).alias("wet_minus_dry_ms"),
        F.regr_slope(lt, F.col("track_temp")).alias("temp_slope_ms_per_c"),
    )


def driver_consistency(laps: DataFrame) -> DataFrame:
    """Sample standard deviation and coefficient of variation of lap and sector times."""
    std = F.stddev_samp("lap_time_ms")
    mean = F.avg("lap_time_ms")
    return _laps(laps).groupBy(*KEY).agg(
        std.alias("lap_time_std"),
        F.when(mean != 0, std / mean).alias("lap_time_cv"),
        *[F.stddev_samp(f"sector{i}_time_ms").alias(f"sector{i}_std") for i in (1, 2, 3)],
    )


def stint_summary(laps: DataFrame) -> DataFrame:
    """Per race, driver and stint: compound, lap span, laps, pace without pit laps, end tyre age."""
    return (
        _laps(laps)
        .where(F.col("stint").isNotNull())
        .groupBy(*KEY, "stint")
        .agg(
            F.min_by("compound", "lap_number").alias("compound"),
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.count(F.lit(1)).alias("laps"),
            F.avg(F.when(_not_pit_lap(), F.col("lap_time_ms"))).alias("mean_lap_time_ms"),
            F.max_by("tyre_life", "lap_number").alias("end_tyre_life"),
        )
    )


def fastest_laps_top_k(laps: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` fastest valid (timed, not deleted) laps of every session.

    ``row_number() <= k`` plans as a window group limit, so every task keeps
    only its own top ``k`` per session before the shuffle.
    """
    valid = _laps(laps, None).where(
        F.col("lap_time_ms").isNotNull() & ~F.coalesce(F.col("deleted"), F.lit(False))
    )
    w = Window.partitionBy("session_key").orderBy("lap_time_ms", "driver_number", "lap_number")
    return (
        valid.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("session_key", "rank", "driver_number", "lap_number", "lap_time_ms")
    )


def race_pace_ranking(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Rank drivers by mean pace without pit laps and compare with the finishing position.

    The rank window runs over one row per driver and race.
    """
    pace = (
        _laps(laps)
        .where(F.col("lap_time_ms").isNotNull() & _not_pit_lap())
        .groupBy(*KEY)
        .agg(F.avg("lap_time_ms").alias("mean_pace_ms"))
    )
    pos = current(results, "session_results", "r").select(
        "session_key", F.col("DriverNumber").alias("driver_number"), to_int("Position").alias("position")
    )
    w = Window.partitionBy("session_key").orderBy("mean_pace_ms")
    return (
        pace.join(pos, list(KEY), "left")
        .withColumn("pace_rank", F.rank().over(w).cast("int"))
        .select(*KEY, "mean_pace_ms", "pace_rank", "position",
                (F.col("pace_rank") - F.col("position")).alias("rank_minus_position"))
    )


def team_season_pace(laps: DataFrame) -> DataFrame:
    """Per series, season and team: timed race laps and mean gap to each race's best lap (%).

    The race best is an aggregate of one row per race joined back to the laps,
    so laps are never shuffled by race; the team aggregate is partial first,
    which keeps a team holding a large share of all laps off a single task.
    """
    used = _laps(laps).where(F.col("lap_time_ms").isNotNull())
    best = used.groupBy("session_key").agg(F.min("lap_time_ms").alias("_best"))
    return (
        used.join(best, "session_key")
        .groupBy("series", "year", "team")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.avg(100 * (F.col("lap_time_ms") / F.col("_best") - 1)).alias("gap_pct"),
        )
    )


def weather_session_summary(weather: DataFrame) -> DataFrame:
    """Per session weather profile from the current samples alone."""
    return typed_weather(current(weather, "weather")).groupBy("session_key").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("air_temp").alias("air_temp_mean"),
        F.avg("track_temp").alias("track_temp_mean"),
        F.avg("humidity").alias("humidity_mean"),
        F.avg("wind_speed").alias("wind_speed_mean"),
        F.max("track_temp").alias("track_temp_max"),
        F.min("track_temp").alias("track_temp_min"),
        F.avg(F.when(F.col("rainfall"), 1.0).otherwise(0.0)).alias("wet_share"),
    )


def unmatched_weather_laps(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Per session: laps that the as-of weather match leaves without a sample, by cause.

    Causes are exclusive, in this order: the lap has no time; the session has
    no timed sample; the lap ends before the session's first sample.
    """
    first = (
        typed_weather(current(weather, "weather"))
        .where(F.col("time_ms").isNotNull())
        .groupBy("session_key")
        .agg(F.min("time_ms").alias("_first"))
    )
    lt = _laps(laps, None).select("session_key", "time_ms").join(first, "session_key", "left")
    t, f = F.col("time_ms"), F.col("_first")
    out = lt.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_if(t.isNull()).alias("null_time"),
        F.count_if(t.isNotNull() & f.isNull()).alias("no_weather"),
        F.count_if(t < f).alias("before_first"),
    )
    return out.withColumn(
        "matched", F.col("laps") - F.col("null_time") - F.col("no_weather") - F.col("before_first")
    )


def lap_time_quantiles_approx(laps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of race lap times per event slug.

    ``percentile_approx`` keeps a mergeable sketch per group, so a venue with
    many races never gathers its lap times in one place; its rank error is
    about 1 / ``accuracy`` of the group size.
    """
    q = F.percentile_approx("lap_time_ms", [0.5, 0.9], accuracy)
    return (
        _laps(laps)
        .where(F.col("lap_time_ms").isNotNull())
        .groupBy("event_slug")
        .agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
        .select("event_slug", "laps", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"))
    )


def approx_team_reach(laps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct drivers and laps per team over every stored row.

    HyperLogLog sketches merge across tasks, so the dominant team costs no
    more shuffle than any other.
    """
    driver = F.xxhash64("series", "DriverNumber")
    lap = F.xxhash64("session_key", "DriverNumber", "LapNumber")
    return laps.groupBy(F.col("Team").alias("team")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(driver, rsd).cast("double").alias("drivers_approx"),
        F.approx_count_distinct(lap, rsd).cast("double").alias("laps_approx"),
    )
