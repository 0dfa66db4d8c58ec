"""The raw lake: calendar filter, inventory, profiles, quality report, manifests
and the ingest of current official sessions into partitioned datasets.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import event_slug
from pitwall.operators.current import current
from pitwall.sources.raw import read_table

# Short names of the session tables, as used in kinds and stored dataset names.
KINDS = {"laps": "laps", "weather": "weather", "session_results": "results",
         "session_drivers": "drivers"}


def official_events(calendar: DataFrame, formats: tuple[str, ...] = ("conventional",)) -> DataFrame:
    """Calendar rows of official events, each once, with their event slug.

    Kept: format in ``formats``, name containing ``Grand Prix`` in that case,
    and neither ``testing`` nor ``sprint`` in any case.
    """
    name = F.col("EventName")
    lowered = F.lower(name)
    return (
        calendar.where(
            F.col("EventFormat").isin(list(formats))
            & name.contains("Grand Prix")
            & ~lowered.contains("testing")
            & ~lowered.contains("sprint")
        )
        .select(
            "series", "year",
            F.col("RoundNumber").alias("round_number"),
            F.col("EventName").alias("event_name"),
            F.col("EventFormat").alias("event_format"),
            F.col("EventDate").alias("event_date"),
            event_slug("EventName").alias("event_slug"),
        )
        .distinct()
    )


def _numeric(dt: T.DataType) -> bool:
    """Integer and floating types; booleans and timestamps are not numeric."""
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                           T.FloatType, T.DoubleType))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, column count and mean of each numeric column, per stored table.

    One aggregate per table; NaN is left out of the means.
    """
    parts = []
    for name, df in tables.items():
        nums = [f for f in df.schema.fields if _numeric(f.dataType)]
        if not nums:
            continue
        means = [
            F.avg(F.nanvl(F.col(f.name).cast("double"), F.lit(None).cast("double"))).alias(f"m{i}")
            for i, f in enumerate(nums)
        ]
        agg = df.agg(F.count(F.lit(1)).alias("row_count"), *means)
        rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("mean"))
                         for i, f in enumerate(nums)])
        parts.append(
            agg.select(F.lit(name).alias("table_name"), "row_count",
                       F.lit(len(df.columns)).alias("column_count"), F.explode(rows).alias("_c"))
            .select("table_name", "_c.column_name", "row_count", "column_count", "_c.mean")
        )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: stored type, rows, NULLs, NaNs and empty strings.

    One aggregate pass per table over all its columns.
    """
    parts = []
    for name, df in tables.items():
        stats, entries = [F.count(F.lit(1)).alias("rows")], []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            floating = isinstance(f.dataType, (T.FloatType, T.DoubleType))
            text = isinstance(f.dataType, T.StringType)
            stats += [
                F.count_if(c.isNull()).alias(f"n{i}"),
                (F.count_if(F.isnan(c)) if floating else F.lit(0).cast("bigint")).alias(f"x{i}"),
                (F.count_if(c == "") if text else F.lit(0).cast("bigint")).alias(f"e{i}"),
            ]
            entries.append(F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"x{i}").alias("nan_count"),
                F.col(f"e{i}").alias("empty_count"),
            ))
        parts.append(
            df.agg(*stats)
            .select(F.lit(name).alias("table_name"), "rows", F.explode(F.array(*entries)).alias("_c"))
            .select("table_name", "_c.column_name", "_c.data_type", "rows",
                    "_c.null_count", "_c.nan_count", "_c.empty_count")
        )
    return _union(parts)


def sessions_with_laps(laps: DataFrame, weather: DataFrame, results: DataFrame,
                       drivers: DataFrame) -> DataFrame:
    """Which sessions seen in weather, results or driver lists have laps."""
    seen = (
        weather.select("session_key", F.lit(1).alias("w"), F.lit(0).alias("r"), F.lit(0).alias("d"))
        .unionByName(results.select("session_key", F.lit(0).alias("w"), F.lit(1).alias("r"), F.lit(0).alias("d")))
        .unionByName(drivers.select("session_key", F.lit(0).alias("w"), F.lit(0).alias("r"), F.lit(1).alias("d")))
        .groupBy("session_key")
        .agg(F.max("w").alias("w"), F.max("r").alias("r"), F.max("d").alias("d"))
    )
    with_laps = laps.select("session_key").distinct().withColumn("_l", F.lit(True))
    return seen.join(with_laps, "session_key", "left").select(
        "session_key",
        F.coalesce(F.col("_l"), F.lit(False)).alias("has_laps"),
        (F.col("w") == 1).alias("in_weather"),
        (F.col("r") == 1).alias("in_results"),
        (F.col("d") == 1).alias("in_drivers"),
    )


def raw_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table kind and session: season, event, session type, latest fetch, fetches."""
    parts = [
        df.groupBy("session_key").agg(
            F.min("year").alias("year"),
            F.min("event_slug").alias("event_slug"),
            F.min("session").alias("session"),
            F.max("collected_at").alias("collected_at"),
            F.count_distinct("collected_at").alias("fetches"),
        ).select(F.lit(KINDS[name]).alias("kind"), "session_key", "year", "event_slug",
                 "session", "collected_at", "fetches")
        for name, df in tables.items()
    ]
    return _union(parts)


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Store a manifest as JSON lines of kind, year, event_slug, session and collected_at."""
    manifest.select("kind", "year", "event_slug", "session", "collected_at").write.mode(
        "overwrite"
    ).json(path)


def lake_inventory(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Sessions, rows and megabytes per season and session kind of the stored lake,
    with season subtotals and a grand total.

    ``paths`` maps each table name to its stored dataset. A file's bytes are
    shared among its rows, so a file that holds many seasons is split fairly.
    Rows are first counted per file and session (a partial aggregate), so only
    those counts, never the rows, are shuffled and joined to the file totals;
    the roll-up runs over the few detail rows.
    """
    parts = []
    for name, path in paths.items():
        per_group = (
            spark.read.parquet(path)
            .select("session_key", "year", "session",
                    F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_b"))
            .groupBy("_f", "_b", "session_key", "year", "session")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        per_file = per_group.groupBy("_f").agg(F.sum("_n").alias("_total"))
        parts.append(
            per_group.join(per_file, "_f").select(
                "session_key", "year", "_n",
                F.concat_ws("_", "session", F.lit(KINDS[name])).alias("kind"),
                (F.col("_b") * F.col("_n") / F.col("_total")).alias("_bytes"),
            )
        )
    detail = _union(parts).groupBy("year", "kind").agg(
        F.count_distinct("session_key").alias("num_sessions"),
        F.sum("_n").alias("num_rows"),
        F.sum("_bytes").alias("_bytes"),
    )
    return detail.rollup("year", "kind").agg(
        F.sum("num_sessions").cast("bigint").alias("num_sessions"),
        F.sum("num_rows").cast("bigint").alias("num_rows"),
        F.round(F.sum("_bytes") / (1024 * 1024), 2).alias("size_mb"),
    )


RAW_TABLES = ("laps", "weather", "session_results", "session_drivers")


def ingest_raw_sessions(
    spark: SparkSession,
    paths: Mapping[str, str],
    out: str,
    formats: tuple[str, ...] = ("conventional",),
) -> DataFrame:
    """Store the current sessions of official events, one dataset per kind.

    ``paths`` maps ``race_calendar`` and the four session tables to stored
    datasets; every input is checked for its required columns before a row is
    read. Kept sessions belong to an official event (same series and season,
    slug of the event name equal to the session's) and have laps. Each kind is
    written to ``<out>/<kind>`` partitioned by year, session and event slug,
    replacing only the partitions written; a JSON manifest goes to
    ``<out>/_manifest``. Returns rows stored per kind and session, read back
    from storage.
    """
    tables = {n: read_table(spark, p, n) for n, p in paths.items()}
    events = official_events(tables["race_calendar"], formats).select(
        "series", "year", "event_slug", "event_name").distinct()
    kept = (
        tables["laps"].select("session_key", "series", "year", "event_slug").distinct()
        .join(events, ["series", "year", "event_slug"])
    )
    names = kept.select("session_key", "event_name")
    manifests, stored = [], []
    for name in RAW_TABLES:
        kind = KINDS[name]
        rows = current(tables[name], name).join(kept.select("session_key"), "session_key", "left_semi")
        path = f"{out}/{kind}"
        (
            # Thousands of (season, session, event) directories: without this
            # every task would write a file into each. Rebalancing brings a
            # directory's rows to few tasks; adaptive execution splits a hot one.
            rows.hint("rebalance", "year", "session", "event_slug")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "session", "event_slug")
            .parquet(path)
        )
        back = spark.read.schema(rows.schema).parquet(path)
        stored.append(
            back.groupBy("session_key", "series", "year", "event_slug", "session")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(kind).alias("kind"), "session_key", "series", "year", "event_slug",
                    "session", "rows")
        )
        manifests.append(
            back.groupBy("session_key", "year", "session")
            .agg(F.max("collected_at").alias("collected_at"))
            .join(names, "session_key")
            .select(F.lit(kind).alias("kind"), "year", "event_name", "session", "collected_at")
        )
    _union(manifests).write.mode("overwrite").json(f"{out}/_manifest")
    return _union(stored)
