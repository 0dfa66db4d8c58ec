"""Forecast finishing bands while races run, from the laps so far and what was known before the start.

The model learns from earlier races as they stood after a quarter, a half, three
quarters and all of their laps, so it serves at any time of a race. During the stream each
micro-batch renews the forecasts of the races whose laps it brought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import to_int
from pitwall.ml import train
from pitwall.operators.current import current
from pitwall.plans.forecast import FEATURES, KEY
from pitwall.storage import materialize
from pitwall.streaming import live

SHARES = (0.25, 0.5, 0.75, 1.0)
SO_FAR = ("last_lap", "position_now", "laps_behind", "pace", "stops")


def state_so_far(laps: DataFrame, *moment: str) -> DataFrame:
    """SO_FAR of each driver of a race from its current raw laps; by ``moment`` if laps are given for several."""
    clear = F.col("PitInTime").isNull() & F.col("PitOutTime").isNull()
    driven = laps.groupBy("session_key", *moment, F.col("DriverNumber").alias("driver_number")).agg(
        to_int(F.max("LapNumber")).alias("last_lap"), live.last_position().cast("double").alias("position_now"),
        F.avg(F.when(clear, F.col("LapTime"))).alias("mean_lap"), F.count("PitInTime").cast("double").alias("stops"))
    race = Window.partitionBy("session_key", *moment)  # one row per driver
    return driven.withColumns({"laps_behind": (F.max("last_lap").over(race) - F.col("last_lap")).cast("double"),
                               "pace": F.col("mean_lap") / F.min("mean_lap").over(race)}).drop("mean_lap")


def fit_live_model(known: DataFrame, laps: DataFrame, before_year: int) -> train.Model:
    """Learn from races before ``before_year``; ``known`` has what was known of them before their start, and the band."""
    driven = current(laps.where(F.col("year") < before_year), "laps", "r")
    length = driven.groupBy("session_key").agg(F.max("LapNumber").alias("length"))
    reached = F.filter(F.array(*map(F.lit, SHARES)), lambda share: F.col("LapNumber") <= F.ceil(share * F.col("length")))
    moments = driven.join(length, "session_key").withColumn("share", F.explode(reached))
    rows = materialize(laps.sparkSession, state_so_far(moments, "share").join(known, list(KEY)), "live_training")
    return train.fit(rows, train.random_forest(40, 8), categories=False, candidates=(*FEATURES, *SO_FAR))


def run_live_forecast(spark: SparkSession, source: str, where: str, known: DataFrame, season: int) -> DataFrame:
    """Train on races before ``season``, then follow the laps of its races under ``source``; the forecasts after the last of them."""
    known = materialize(spark, known, "live_known")
    laps = live.read_stream(spark, source, "laps").where((F.col("session") == "r") & (F.col("year") == season))
    model = fit_live_model(known, live.conform(spark.read.parquet(source), "laps"), season)
    coming = known.where(F.col("year") == season).select(*KEY, *FEATURES)

    def forecast(current_laps: DataFrame) -> DataFrame:
        return train.predict(model, state_so_far(current_laps).join(coming, list(KEY), "left")).select(*KEY, "last_lap", train.PREDICTED)

    live.start(laps, "laps", where, forecast, available_now=True).awaitTermination()
    return live.latest_report(spark, where).select(*KEY, "last_lap", train.PREDICTED)
