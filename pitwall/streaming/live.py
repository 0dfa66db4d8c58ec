"""Streaming jobs that keep a stored table of current rows, and reports on it.

Rows of a session table arrive in any order and in many micro-batches; a
session may be fetched again, and its later fetch replaces the earlier one. The
table is partitioned by year and a hash of the session. Each micro-batch is merged
with the stored rows of the partitions it touches, and these partitions are
replaced. A report is computed from the merged rows and replaced in the same way.
A batch takes in all rows that wait, so however many files a backlog has, what is
stored is merged and replaced once for it.

A batch is merged into a place of its own first and only then swapped in. If the job
stops in between, the restarted query gets the same batch again and repeats the
swap, so no row is lost or added twice. Progress lives in the query's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.columns import nan_to_null, ns_to_ms, to_int
from pitwall.operators.current import ROW_KEYS, latest_fetch
from pitwall.sources.raw import SCHEMAS, conform

#: Each year's sessions are spread over so many partitions.
BUCKETS = 64
PARTITION = ("year", "bucket")

Report = Callable[[DataFrame], DataFrame]


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None before its first batch with rows."""
    try:
        return spark.read.parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def _replace(rows: DataFrame, path: str) -> None:
    """Write ``rows``, replacing just the partitions that they lie in, each with few files."""
    rows.hint("rebalance", *PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION).parquet(path)


class CurrentTable:
    """The current rows of one session table under a folder, fed batch by batch."""

    def __init__(self, spark: SparkSession, where: str, table: str) -> None:
        self.spark, self.table = spark, table
        self.rows, self.merged, self.done = (f"{where.rstrip('/')}/{name}" for name in ("rows", "merged", "merged_batch"))

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Take in a batch; all current rows of the partitions it touches."""
        last = _stored(self.spark, self.done)
        if last is None or last.first().batch != batch_id:
            new = batch.withColumn("bucket", F.pmod(F.xxhash64("session_key"), F.lit(BUCKETS)).cast("int"))
            stored = _stored(self.spark, self.rows)
            if stored is not None:
                # One row for each partition, of which there are BUCKETS a year.
                touched = F.broadcast(new.select(*PARTITION).distinct())
                new = new.unionByName(stored.join(touched, list(PARTITION), "left_semi").select(new.columns))
            latest_fetch(new, ROW_KEYS.get(self.table)).write.mode("overwrite").parquet(self.merged)
            self.spark.createDataFrame([(batch_id,)], "batch long").coalesce(1).write.mode("overwrite").parquet(self.done)
        merged = self.spark.read.parquet(self.merged)
        _replace(merged, self.rows)
        return merged

    def current(self) -> DataFrame:
        """All current rows."""
        stored = _stored(self.spark, self.rows)
        return conform(self.spark.read.parquet(self.merged) if stored is None else stored, self.table)


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the raw ``table`` rows written as Parquet files under ``path``.

    ``path`` is a folder that files are added to, or one Parquet file, which
    is then followed as the only file of its folder with that name. A batch takes
    all files that wait, or up to ``files_per_batch``.
    """
    schema = T.StructType([T.StructField(n, t) for n, t in SCHEMAS[table].items()])
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def start(stream: DataFrame, table: str, where: str, report: Report | None = None,
          available_now: bool = False, interval: str = "30 seconds") -> StreamingQuery:
    """Keep the current rows of ``stream`` under ``where``, and with them a ``report``.

    A report takes current rows and returns rows with a session_key. It is computed
    from whole partitions, so a session that leaves the report disappears from it.
    """
    stored = CurrentTable(stream.sparkSession, where, table)

    def take(batch: DataFrame, batch_id: int) -> None:
        merged = stored.merge(batch, batch_id)
        if report is not None:
            places = merged.select("session_key", *PARTITION).distinct()
            told = report(merged).join(places, "session_key")
            # A row without a session stands for each partition, so that one with no report left is replaced too.
            _replace(told.unionByName(places.select(*PARTITION).distinct(), allowMissingColumns=True), f"{where}/report")

    writer = stream.writeStream.foreachBatch(take).option("checkpointLocation", f"{where}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def latest_report(spark: SparkSession, where: str) -> DataFrame:
    """The report as of the last batch."""
    return spark.read.parquet(f"{where}/report").where(F.col("session_key").isNotNull()).drop(*PARTITION)


def ingested_laps(spark: SparkSession, where: str) -> DataFrame:
    """Current laps of the table that a lap ingest keeps under ``where``."""
    return CurrentTable(spark, where, "laps").current().select(
        "session_key",
        F.col("DriverNumber").alias("driver_number"),
        F.col("LapNumber").alias("lap_number"),
        F.col("LapTime").alias("lap_time_ns"),
        F.col("Deleted").alias("deleted"),
        "collected_at",
    )


def run_lap_ingest(spark: SparkSession, source: str, where: str) -> DataFrame:
    """Ingest everything available under ``source``, then return the current laps."""
    start(read_stream(spark, source, "laps"), "laps", where, available_now=True).awaitTermination()
    return ingested_laps(spark, where)


def race_summary(laps: DataFrame) -> DataFrame:
    """Per race and driver of current raw laps: laps, best valid lap, latest position."""
    valid = F.when(~F.coalesce(F.col("Deleted"), F.lit(False)), F.col("LapTime"))
    return laps.groupBy("session_key", F.col("DriverNumber").alias("driver_number")).agg(
        F.count_distinct("LapNumber").alias("laps_completed"),
        ns_to_ms(F.min(valid)).alias("best_lap_ms"),
        last_position().alias("last_position"),
        to_int(F.max("LapNumber")).alias("last_lap"),
    )


def last_position() -> F.Column:
    """Aggregate: the position on the highest lap that has one."""
    held = F.when(nan_to_null("Position").isNotNull(), F.struct("LapNumber", "Position"))
    return to_int(F.max(held)["Position"])


def weather_latest(weather: DataFrame) -> DataFrame:
    """Per session of current raw samples: the sample of greatest time (ties: greatest
    air temperature, then humidity with NULL lowest, then pressure)."""
    order = [F.col("Time"), *(nan_to_null(c).alias(c) for c in ("AirTemp", "Humidity", "Pressure", "TrackTemp")), F.col("Rainfall")]
    latest = weather.where(F.col("Time").isNotNull()).groupBy("session_key").agg(F.max(F.struct(*order)).alias("s"))
    return latest.select("session_key", ns_to_ms("s.Time").alias("time_ms"), F.col("s.AirTemp").alias("air_temp"), F.col("s.TrackTemp").alias("track_temp"),
                         F.col("s.Humidity").alias("humidity"), F.col("s.Rainfall").alias("rainfall"))


def run_race_summary(spark: SparkSession, source: str, where: str) -> DataFrame:
    """Summarise the laps of all races available under ``source``, driver by driver."""
    stream = read_stream(spark, source, "laps").where(F.col("session") == "r")
    start(stream, "laps", where, race_summary, available_now=True).awaitTermination()
    return latest_report(spark, where).select("session_key", "driver_number", "laps_completed", "best_lap_ms", "last_position", "last_lap")


def run_weather_latest(spark: SparkSession, source: str, where: str) -> DataFrame:
    """Follow everything available under ``source``; the latest reading per session."""
    start(read_stream(spark, source, "weather"), "weather", where, weather_latest, available_now=True).awaitTermination()
    return latest_report(spark, where).select("session_key", "time_ms", "air_temp", "track_temp", "humidity", "rainfall")
