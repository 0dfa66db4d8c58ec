"""What a collector should fetch again: stored sessions with gaps, and sessions never stored."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.current import latest_rows
from pitwall.sources.lake import KINDS, official_events

EVENT = ("series", "year", "event_slug")
SESSION = (*EVENT, "session")
#: Column with the driver's number; weather belongs to a session as a whole.
NUMBERS = {"laps": "DriverNumber", "weather": None, "session_results": "DriverNumber", "session_drivers": "driver_number"}


def collection_backlog(tables: Mapping[str, DataFrame], years: Iterable[int] | None = None, event: str | None = None) -> DataFrame:
    """One row per official event, session and kind of rows that is absent or lacks drivers.

    ``tables`` holds race_calendar and the session tables. ``missing_drivers`` counts the
    drivers with laps in the latest fetch but no row of that kind. ``years`` and ``event``
    (a slug) limit the work to some seasons or one event; both reach the scans. Rows shrink to one per
    session, driver and kind before they are shuffled.
    """
    def chosen(df: DataFrame) -> DataFrame:
        if years is not None:
            df = df.where(F.col("year").isin(list(years)))
        return df if event is None else df.where(F.col("event_slug") == event)

    def seen(name: str) -> DataFrame:
        number = F.col(NUMBERS[name]) if NUMBERS[name] else F.lit(None).cast("string")
        return latest_rows(chosen(tables[name])).select(*SESSION, number.alias("driver"), F.lit(KINDS[name]).alias("kind")).distinct()

    drivers = reduce(DataFrame.unionByName, map(seen, KINDS)).groupBy(*SESSION, "driver").agg(F.collect_set("kind").alias("kinds"))
    has = lambda kind: F.array_contains("kinds", kind)
    state = [F.struct(F.lit(kind).alias("kind"), (~F.bool_or(has(kind))).alias("absent"),
                      F.count_if(has("laps") & ~has(kind) & F.lit(kind != "weather")).alias("missing_drivers")) for kind in KINDS.values()]
    stored = drivers.groupBy(*SESSION).agg(F.array(*state).alias("kinds"))

    nothing = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(True).alias("absent"), F.lit(0).cast("long").alias("missing_drivers")) for kind in KINDS.values()])
    due = chosen(official_events(tables["race_calendar"])).select(*EVENT).distinct().withColumn("session", F.explode(F.array(F.lit("q"), F.lit("r"))))
    kinds = due.join(stored, list(SESSION), "left").select(*SESSION, F.explode(F.coalesce("kinds", nothing)).alias("k"))
    return kinds.select(*SESSION, "k.*").where("absent or missing_drivers > 0")
