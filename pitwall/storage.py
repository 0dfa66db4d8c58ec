"""Where jobs keep what they store: under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach
(HDFS, object storage), so stored tables and models survive the loss of any
executor. A session without the setting uses a folder inside its warehouse,
which is shared in the same way.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; inside the warehouse if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/pitwall/{name}/{uuid.uuid4().hex}"


#: Spark removes the shuffle files of a query when it ends, rather than when the driver next frees memory.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Shuffles start with at least this many parts, and Spark joins neighbouring ones while they stay below this size.
PART_COUNT = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FINE_PARTS = {
    PART_COUNT: "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


@contextmanager
def _set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries run within leave no shuffle files behind. For results that are written, as these aren't computed again."""
    return _set(spark, {FREE_SHUFFLES: "true"})


def fine_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries run within get more tasks for more rows, not larger ones, up to 1.6 GB in a shuffle.

    For steps that sort or group wide rows. A session with more shuffle partitions keeps its number.
    """
    count = max(int(FINE_PARTS[PART_COUNT]), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return _set(spark, FINE_PARTS | {PART_COUNT: str(count)})


def materialize(spark: SparkSession, df: DataFrame, name: str = "stored") -> DataFrame:
    """``df`` computed once, written as Parquet and read back.

    Jobs that run several actions over one expensive result use this to cut
    the lineage: each action scans only the columns it needs, and a lost
    executor costs a re-read, not a recomputation from the raw tables. A chain of
    such steps takes the disk space of one step's shuffles, not of all.
    """
    path = workspace(spark, name)
    with shuffles_freed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
