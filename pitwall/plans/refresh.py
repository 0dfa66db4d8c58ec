"""Keep stored driver-race features up to date as races and corrections are collected.

Laps and weather are read again only for races fetched since their season was stored;
all others keep their stored summary. Results and form cost a row per driver and race,
so they are worked out anew for every race, which carries a corrected result into
later ones. Only seasons with an altered row are written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.current import races
from pitwall.plans.driver_race import DRIVER_RACE_COLUMNS, KEY, summaries, with_results
from pitwall.storage import materialize

#: Stored beside the features: when a race's laps and weather were fetched, and what with_results needs.
FETCHES = ("laps_fetched", "weather_fetched")
CARRIED = ("first_lap_start", "laps", *FETCHES)
#: What with_results adds to a summary.
ADDED = ("position", "team_id", "experience", "win_rate")
#: Doubles that differ by less than this share of their size are equal: sums depend on the order of rows.
TOLERANCE = 1e-9


def stored_features(spark: SparkSession, where: str) -> DataFrame | None:
    """The feature table stored in ``where``, or None if there is none yet."""
    try:
        return spark.read.parquet(where).select(*DRIVER_RACE_COLUMNS, *CARRIED)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def _fetched(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """When the laps and the weather of each race were last fetched."""
    newest = [races(t).groupBy("session_key").agg(F.max("collected_at").alias(name)) for t, name in zip((laps, weather), FETCHES)]
    return newest[0].join(newest[1], "session_key", "left")


def _differs(name: str, kind: str) -> Column:
    old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
    same = old.eqNullSafe(new)
    if kind == "double":
        same = same | F.coalesce(F.abs(old - new) <= TOLERANCE * F.greatest(F.abs(old), F.abs(new)), F.lit(False))
    return ~same


def altered_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, changed and removed per race between two feature tables; races without any are left out."""
    tables = [t.select(*KEY, F.struct(*DRIVER_RACE_COLUMNS).alias(name)) for t, name in ((old, "old"), (new, "new"))]
    kinds = dict(new.dtypes)
    changed = F.lit(False)
    for name in DRIVER_RACE_COLUMNS:
        changed = changed | _differs(name, kinds[name])
    before, after = F.col("old").isNotNull(), F.col("new").isNotNull()
    counts = tables[0].join(tables[1], list(KEY), "full").groupBy("session_key", F.coalesce("new.year", "old.year").alias("year")).agg(
        F.count_if(~before).alias("added"), F.count_if(before & after & changed).alias("changed"), F.count_if(~after).alias("removed"))
    return counts.where("added + changed + removed > 0")


def refresh_features(spark: SparkSession, laps: DataFrame, weather: DataFrame, results: DataFrame, where: str) -> DataFrame:
    """Bring the features in ``where`` (by year) up to date with the raw tables and report the altered rows per race.

    The tables hold all rows collected so far. Afterwards the stored table equals
    ``driver_race_features`` of them. Each season is replaced as a whole, so a run after a stop
    finishes what is left and ends with the same table; running again alters nothing.
    A race whose new fetch repeats known values is looked at again until its season is written.
    """
    old = stored_features(spark, where)
    fetched = _fetched(laps, weather)
    if old is not None:
        known = F.struct("session_key", *FETCHES)
        fetched = fetched.join(old.select(known.alias("known")).distinct(), known.eqNullSafe(F.col("known")), "left_anti")
    due = materialize(spark, fetched, "races_to_summarise")
    chosen = [t.join(due.select("session_key"), "session_key", "left_semi") for t in (laps, weather)]
    summary = summaries(*chosen).join(due, "session_key")
    if old is not None:
        summary = summary.unionByName(old.join(due, "session_key", "left_anti").drop(*ADDED))
    new = materialize(spark, with_results(summary, results).select(*DRIVER_RACE_COLUMNS, *CARRIED), "refreshed_features")

    report = materialize(spark, altered_rows(new.limit(0) if old is None else old, new), "altered_rows")
    seasons = new.join(report.select("year").distinct(), "year", "left_semi").hint("rebalance", "year")
    seasons.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(where)
    return report.select("session_key", "year", "added", "changed", "removed")
