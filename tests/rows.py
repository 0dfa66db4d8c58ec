"""Small raw tables from the few columns that a test is about."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.sources.raw import SCHEMAS

FETCHED = dt.datetime(2024, 1, 1)


def raw_table(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Raw rows of ``table``; columns that a row doesn't name are NULL, its fetch time is FETCHED and its season 2024."""
    common = {"series": "S", "year": 2024, "event_slug": "e", "session": "r", "collected_at": FETCHED}
    schema = T.StructType([T.StructField(n, t) for n, t in SCHEMAS[table].items()])
    return spark.createDataFrame([tuple((common | row).get(f.name) for f in schema) for row in rows], schema)
