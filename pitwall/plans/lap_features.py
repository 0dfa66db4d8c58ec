"""Lap features: one row per race lap with millisecond times, sector ratios,
pit flag, lap-time deltas and neighbour gaps, stored partitioned by season.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.current import current
from pitwall.operators.laps import driver_deltas, pit_stop_flag, position_gaps, sector_ratios
from pitwall.sources.raw import typed_laps

LAP_FEATURE_COLUMNS = (
    "session_key", "series", "year", "event_slug", "driver_number", "driver", "team",
    "lap_number", "stint", "position", "tyre_life", "compound", "track_status", "time_ms",
    "lap_time_ms", "sector1_time_ms", "sector2_time_ms", "sector3_time_ms", "pit_in_time_ms",
    "pit_out_time_ms", "speed_i1", "sector1_time_ratio", "sector2_time_ratio",
    "sector3_time_ratio", "pit_stop_count", "delta_previous", "delta_optimal",
    "tyre_degradation", "gap_ahead", "gap_behind",
)


def current_race_laps(laps: DataFrame, session_type: str = "r") -> DataFrame:
    """Typed current laps of one session type (races by default)."""
    return typed_laps(current(laps, "laps", session_type))


def lap_features(laps: DataFrame, session_type: str = "r",
                 years: Iterable[int] | None = None) -> DataFrame:
    """Lap feature rows for the raw ``laps`` of the given session type.

    ``years`` limits the work to some seasons; the filter reaches the scan.
    """
    if years is not None:
        laps = laps.where(F.col("year").isin(list(years)))
    df = current_race_laps(laps, session_type)
    df = sector_ratios(df)
    df = pit_stop_flag(df)
    df = driver_deltas(df)
    df = position_gaps(df)
    return df.select(*LAP_FEATURE_COLUMNS)


def write_by_season(df: DataFrame, path: str) -> None:
    """Store ``df`` partitioned by ``year``, replacing only the seasons it holds.

    Dynamic partition overwrite commits each season directory as a whole, so a
    rerun after a stop rewrites the same seasons and leaves all others alone.
    Rows are brought together by season first, or every task would write a small
    file for each season; adaptive execution splits large seasons over several tasks.
    """
    (
        df.hint("rebalance", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Stored lap features in their column order."""
    return spark.read.parquet(path).select(*LAP_FEATURE_COLUMNS)


def build_lap_features(spark: SparkSession, laps: DataFrame, path: str,
                       years: Iterable[int] | None = None) -> DataFrame:
    """Compute lap features (for some seasons, or all) and store them by season."""
    write_by_season(lap_features(laps, years=years), path)
    return read_stored(spark, path)
