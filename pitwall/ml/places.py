"""Forecast the order of a session: a linear model scores its entries, and the scores are ranked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_order(earlier: DataFrame, coming: DataFrame, features: Sequence[str]) -> DataFrame:
    """A place for every entry of ``coming``, each place of a session once.

    The model learns the share of the field that finishes ahead from ``earlier`` rows with a
    true position. Without any, entries are ranked by the mean of their features.
    Equal scores are ordered by driver number. No feature may be NULL.
    """
    inputs = VectorAssembler(inputCols=list(features), outputCol="features")
    placed = earlier.where("position is not null").withColumn("share", F.col("position") / F.col("entries"))
    if placed.isEmpty():
        scored = coming.withColumn("score", sum(F.col(f) for f in features))
    else:
        model = LinearRegression(labelCol="share", predictionCol="score", regParam=1e-4).fit(inputs.transform(placed))
        scored = model.transform(inputs.transform(coming))
    session = Window.partitionBy("session_key").orderBy("score", "driver_number")
    return scored.select("session_key", "driver_number", F.col("position").cast("int").alias("position"), F.row_number().over(session).alias("predicted_position"))
