"""Stored steps leave nothing behind but what they store."""

from __future__ import annotations

import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall import storage


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


def test_a_stored_table_keeps_no_shuffle_files(spark):
    before = shuffle_files(spark)
    setting = spark.conf.get(storage.FREE_SHUFFLES, "false")
    stored = storage.materialize(spark, spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):  # Spark removes them in the background.
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert stored.count() == 7 and spark.conf.get(storage.FREE_SHUFFLES, "false") == setting


def test_fine_shuffles_give_more_rows_more_tasks(spark):
    before = {name: spark.conf.get(name, None) for name in storage.FINE_PARTS}
    rows = spark.range(2_000_000).withColumn("text", F.sha2(F.col("id").cast("string"), 256))
    numbered = rows.withColumn("n", F.row_number().over(Window.partitionBy("text").orderBy("id")))
    with storage.fine_shuffles(spark):
        stored = storage.materialize(spark, numbered)
    assert len(stored.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert stored.count() == 2_000_000
    assert {name: spark.conf.get(name, None) for name in storage.FINE_PARTS} == before
