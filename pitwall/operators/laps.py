"""Per-lap window features, each computed within its own session.

Driver windows are partitioned by (session, driver) and ordered by lap number;
position windows by (session, lap number) and ordered by position with NULLs
last and ties by driver number. A session key is in every window, so no value
ever depends on another race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sector_ratios(df: DataFrame, lap_time: str = "lap_time_ms") -> DataFrame:
    """``sectorN_time_ratio`` = sector time / lap time when lap time > 0, else NULL."""
    lt = F.col(lap_time)
    return df.withColumns(
        {
            f"sector{i}_time_ratio": F.when(lt > 0, F.col(f"sector{i}_time_ms") / lt)
            for i in (1, 2, 3)
        }
    )


def pit_stop_flag(df: DataFrame) -> DataFrame:
    """``pit_stop_count`` = 1 on a lap with a pit-in time, else 0 (a per-lap flag)."""
    return df.withColumn("pit_stop_count", F.col("pit_in_time_ms").isNotNull().cast("int"))


def driver_deltas(df: DataFrame, session: str = "session_key", driver: str = "driver_number") -> DataFrame:
    """``delta_previous``, ``delta_optimal`` and ``tyre_degradation`` per driver and session.

    delta_previous is the lap time minus the previous lap's; delta_optimal the
    lap time minus the driver's best lap of the session (later laps included);
    tyre_degradation is delta_optimal per lap of tyre life, 0 without positive
    tyre life.
    """
    by_driver = Window.partitionBy(session, driver)
    ordered = by_driver.orderBy("lap_number")
    lt = F.col("lap_time_ms")
    delta_optimal = lt - F.min(lt).over(by_driver)
    return df.withColumns(
        {
            "delta_previous": lt - F.lag(lt).over(ordered),
            "delta_optimal": delta_optimal,
        }
    ).withColumn(
        "tyre_degradation",
        F.when(F.col("tyre_life") > 0, F.col("delta_optimal") / F.col("tyre_life")).otherwise(F.lit(0.0)),
    )


def position_gaps(df: DataFrame, session: str = "session_key") -> DataFrame:
    """Lap-time gaps to the neighbouring positions on the same lap.

    ``gap_ahead`` is the next row's lap time minus the own one and
    ``gap_behind`` the own minus the previous row's, with rows of a lap ordered
    by position (NULLs last), ties by driver number.
    """
    w = Window.partitionBy(session, "lap_number").orderBy(
        F.col("position").asc_nulls_last(), F.col("driver_number")
    )
    lt = F.col("lap_time_ms")
    return df.withColumns({"gap_ahead": F.lead(lt).over(w) - lt, "gap_behind": lt - F.lag(lt).over(w)})
