"""Streams of many files with late and early fetches, stopped and started again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall import catalog, storage
from pitwall.functions.columns import finishing_band
from pitwall.plans import forecast
from pitwall.streaming import live
from tests.rows import raw_table


def rows_of(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def arriving(spark, small):
    """The raw tables with laps dealt at random to six files: a first half, and the rest."""
    laps = spark.read.parquet(f"{small}/laps.parquet").withColumn("part", F.pmod(F.xxhash64("DriverNumber", "LapNumber", "collected_at"), F.lit(6)))
    folder = storage.workspace(spark, "arriving")

    def arrive(*parts: int) -> None:
        for part in parts:
            laps.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/laps.parquet")

    spark.read.parquet(f"{small}/session_results.parquet").write.parquet(f"{folder}/session_results.parquet")
    return folder, arrive


def test_streams_go_on_after_a_stop(spark, small, arriving, monkeypatch):
    folder, arrive = arriving
    jobs = {job: storage.workspace(spark, "stopped") for job in (catalog.stream_lap_ingest, catalog.stream_live_race_summary, catalog.stream_live_forecast)}
    arrive(3, 1, 5)
    for job, where in list(jobs.items())[:2]:
        job(spark, folder, where)
    arrive(0, 2, 4)
    # The next batch stops after it is merged, when only some of its partitions may have been replaced.
    replace = live._replace
    monkeypatch.setattr(live, "_replace", lambda rows, path: replace(rows.where("bucket % 2 = 0"), path) or 1 / 0)
    for job, where in list(jobs.items())[:2]:
        with pytest.raises(Exception):
            job(spark, folder, where)
    monkeypatch.setattr(live, "_replace", replace)
    ingested = jobs[catalog.stream_lap_ingest]
    wanted = catalog.current_laps(spark, small).select("session_key", "driver_number", "lap_number", "lap_time_ns", "deleted", "collected_at")
    assert rows_of(catalog.stream_lap_ingest(spark, folder, ingested)) == rows_of(wanted) == rows_of(catalog.stream_lap_ingest(spark, folder, ingested))
    assert spark.read.parquet(f"{ingested}/rows").count() == wanted.count()
    assert rows_of(catalog.stream_live_race_summary(spark, folder, jobs[catalog.stream_live_race_summary])) == rows_of(catalog.stream_live_race_summary(spark, small))
    assert rows_of(catalog.stream_live_forecast(spark, folder, jobs[catalog.stream_live_forecast])) == rows_of(catalog.stream_live_forecast(spark, small))


def test_a_backlog_of_many_files_is_merged_once(spark):
    folder = storage.workspace(spark, "backlog")
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    for day in (days[1], days[2], days[0]):
        rows = [dict(session_key=k, DriverNumber="7", LapNumber=float(n), LapTime=day.day, collected_at=day) for k in range(40) for n in (1, 2, 2)]
        raw_table(spark, "laps", rows).repartition(4).write.mode("append").parquet(folder)
    tables = []
    for files in (None, 5):
        where = storage.workspace(spark, "ingest")
        query = live.start(live.read_stream(spark, folder, "laps", files), "laps", where, available_now=True)
        query.awaitTermination()
        tables.append(rows_of(live.ingested_laps(spark, where)))
        batches = sum(p["numInputRows"] > 0 for p in query.recentProgress)
        assert batches == (1 if files is None else 3)
        stored = spark.read.parquet(f"{where}/rows")
        assert len(stored.inputFiles()) == stored.select(*live.PARTITION).distinct().count()
    assert tables[0] == tables[1] and len(tables[0]) == 80


def test_a_session_without_readings_left_disappears(spark):
    folder, where = storage.workspace(spark, "weather_files"), storage.workspace(spark, "weather")
    days = [dt.datetime(2024, 1, d) for d in (1, 2)]
    raw_table(spark, "weather", [dict(session_key=k, Time=60 * 10**9, AirTemp=20.0, collected_at=days[0]) for k in (1, 2)]).write.parquet(folder)
    assert [r.session_key for r in live.run_weather_latest(spark, folder, where).orderBy("session_key").collect()] == [1, 2]
    # A later fetch of session 1 has no sample with a time.
    raw_table(spark, "weather", [dict(session_key=1, AirTemp=25.0, collected_at=days[1])]).write.mode("append").parquet(folder)
    assert [r.session_key for r in live.run_weather_latest(spark, folder, where).collect()] == [2]


def test_forecasts_know_nothing_of_the_race_itself(spark, medium):
    laps, results = (catalog._read(spark, medium, t) for t in ("laps", "session_results"))
    race = results.where("session = 'r' and year = 2025").agg(F.max("session_key")).first()[0]
    own = F.col("session_key") == race
    altered = results.withColumns({"Position": F.when(own, 21 - F.col("Position")).otherwise(F.col("Position")), "Points": F.when(own, F.lit(3.0)).otherwise(F.col("Points")),
                                   "ClassifiedPosition": F.when(own, F.lit("R")).otherwise(F.col("ClassifiedPosition"))})
    slower = laps.withColumn("LapTime", F.when(own, F.col("LapTime") * 2).otherwise(F.col("LapTime")))
    known = lambda r, l: rows_of(forecast.known_before(r, l).where(own).drop("position_group"))
    assert known(results, laps) == known(altered, slower) and known(results, laps)


def test_forecasts_are_better_than_the_majority(spark, medium):
    before = catalog.race_forecast(spark, medium).collect()
    assert all(0 < r.probability <= 1 and r.predicted_group is not None for r in before)
    known = [r for r in before if r.position_group is not None]
    assert sum(r.position_group == r.predicted_group for r in known) / len(known) > 0.35
    bands = catalog._read(spark, medium, "session_results").where("session = 'r'").select("session_key", F.col("DriverNumber").alias("driver_number"), finishing_band("Position").alias("band"))
    live_rows = catalog.stream_live_forecast(spark, medium).join(bands, ["session_key", "driver_number"]).where("band is not null")
    assert live_rows.where("band = predicted_group").count() / live_rows.count() > 0.45
