"""Latest-fetch selection.

A session may be fetched several times; every fetch stores all of the
session's rows again with its own ``collected_at``, and the later fetch carries
corrections (deleted laps, penalties). The *current* rows of a session are
those of its latest fetch, with exact repeats stored once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns that identify a stored row within a fetch. Rows equal on them are
# exact copies, so de-duplicating on them equals de-duplicating whole rows
# while hashing far less.
ROW_KEYS = {
    "laps": ("session_key", "DriverNumber", "LapNumber", "collected_at"),
    "session_results": ("session_key", "DriverNumber", "collected_at"),
    "session_drivers": ("session_key", "driver_number", "collected_at"),
}


def latest_fetch(
    df: DataFrame,
    row_keys: Sequence[str] | None = None,
    session_col: str = "session_key",
    fetch_col: str = "collected_at",
) -> DataFrame:
    """Rows of each session's latest fetch, each exact repeat once.

    The latest fetch time per session is a partial-then-final aggregate (one
    row per session) and the rows are kept by a left-semi join on
    ``(session, fetch time)``: adaptive execution broadcasts the small side
    when its measured size allows, and splits a skewed session otherwise, so
    no session has to fit in one task. Without ``row_keys`` whole rows are
    compared.
    """
    kept = latest_rows(df, session_col, fetch_col)
    if not row_keys:
        return kept.distinct()
    # ``dropDuplicates`` sorts rows with text twice in one task, a numbering only once.
    copy = F.row_number().over(Window.partitionBy(*row_keys).orderBy(fetch_col))
    return kept.withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def latest_rows(df: DataFrame, session_col: str = "session_key", fetch_col: str = "collected_at") -> DataFrame:
    """Rows of each session's latest fetch, exact repeats kept.

    Enough for aggregates that repeats cannot change (min, max, distinct
    keys), and cheaper: no de-duplicating shuffle of the rows.
    """
    latest = df.groupBy(session_col).agg(F.max(fetch_col).alias(fetch_col))
    return df.join(latest, [session_col, fetch_col], "left_semi")


def races(df: DataFrame, session_type: str = "r", session_col: str = "session") -> DataFrame:
    """Rows of one session type, races by default; pushed down to the scan."""
    return df.where(F.col(session_col) == session_type)


def current(df: DataFrame, table: str, session_type: str | None = None) -> DataFrame:
    """Current rows of a raw session table, optionally of one session type only."""
    if session_type is not None:
        df = races(df, session_type)
    return latest_fetch(df, ROW_KEYS.get(table))
