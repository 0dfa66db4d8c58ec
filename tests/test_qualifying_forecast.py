"""Forecast qualifying orders: whole, blind to the session itself and later ones, and close to the truth."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from pitwall import catalog
from pitwall.ml import places
from pitwall.plans import forecast
from pitwall.sources.raw import read_table


def test_each_place_once_and_close(spark, data_root):
    rows = catalog.qualifying_forecast(spark, f"{data_root}/sf0.1").collect()
    sessions = defaultdict(list)
    for r in rows:
        sessions[r.session_key].append(r.predicted_position)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in sessions.values())
    apart = [abs(r.position - r.predicted_position) for r in rows if r.position is not None]
    print(len(apart), sum(apart) / len(apart))
    assert len(apart) >= 200 and sum(apart) / len(apart) <= 3


def test_later_results_change_nothing(spark, medium):
    results, laps = (read_table(spark, f"{medium}/{t}.parquet", t) for t in ("session_results", "laps"))
    starts = laps.where("session = 'q'").groupBy("session_key", "series").agg(F.min("LapStartDate").alias("start"))
    key, series, start = starts.orderBy("start").collect()[-3]
    later = laps.where(F.col("series") == series).groupBy("session_key").agg(F.min("LapStartDate").alias("start")).where(F.col("start") >= start)
    altered = results.join(later.select("session_key").withColumn("late", F.lit(True)), "session_key", "left").withColumn(
        "Position", F.when(F.col("late"), 21 - F.col("Position")).otherwise(F.col("Position"))).drop("late")
    told = [{tuple(r) for r in forecast.before_qualifying(t, laps).where(F.col("session_key") == key).drop("position").collect()} for t in (results, altered)]
    assert told[0] == told[1] and len(told[0]) > 5


def test_entries_never_seen_before_get_a_place(spark):
    coming = spark.createDataFrame([(1, "7", None, 2, 0.5), (1, "4", 1.0, 2, 0.5)], "session_key long, driver_number string, position double, entries long, record double")
    found = places.forecast_order(coming.where("false"), coming, ["record"]).collect()
    assert {tuple(r) for r in found} == {(1, "4", 1, 1), (1, "7", None, 2)}
