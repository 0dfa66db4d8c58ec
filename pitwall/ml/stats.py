"""Feature statistics and model reports: correlations, tuning grids, walk-forward
validation and feature importances.

Correlations are one tree aggregate of the covariance matrix over the feature
table (Spark ML's Correlation), so a matrix of n features costs one scan and
brings back n² numbers, not n² actions or an n²-expression aggregate. A
constant or empty column gives NULL instead of a division error.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.ml import train as tr
from pitwall.ml.prepare import BAND, labelled, with_band
from pitwall.plans.driver_race import NUMERIC_FEATURES

FEATURES = NUMERIC_FEATURES


def filled_features(drf: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Driver-race rows with a band: features only, NULL tyre changes as 0, other
    NULLs as the column's mean over these rows, plus the band.

    The means are one aggregate row, the only thing brought to the driver.
    """
    rows = labelled(with_band(drf)).select(*[F.col(c).cast("double").alias(c) for c in features],
                                           F.col(BAND).cast("double").alias(BAND))
    means = rows.agg(*[F.avg(c).alias(c) for c in features]).first().asDict()
    fills = {c: v for c, v in means.items() if v is not None}
    return rows.fillna(fills) if fills else rows


def pearson_matrix(rows: DataFrame, cols: Sequence[str]) -> list[list[float | None]]:
    """Sample Pearson matrix of ``cols`` over ``rows``.

    One tree aggregate of the column covariances (Spark ML); only the
    len(cols)² matrix reaches the driver, whatever the row count. The diagonal
    is 1.0; an off-diagonal entry is NULL when either column is constant or has
    no values, else clipped to [-1, 1].
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    n = len(cols)
    out: list[list[float | None]] = [[1.0 if i == j else None for j in range(n)] for i in range(n)]
    if n < 2 or rows.limit(2).count() < 2:
        return out
    vectors = VectorAssembler(inputCols=list(cols), outputCol="_v", handleInvalid="keep").transform(
        rows.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    m = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    for i in range(n):
        for j in range(n):
            v = float(m[i][j])
            if i != j and not math.isnan(v):
                out[i][j] = max(-1.0, min(1.0, v))
    return out


def correlation_matrix(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Long table (feature_a, feature_b, r) over every ordered pair, diagonal 1.0."""
    feats = list(features)
    m = pearson_matrix(rows, feats)
    return rows.sparkSession.createDataFrame(
        [(a, b, m[i][j]) for i, a in enumerate(feats) for j, b in enumerate(feats)],
        "feature_a string, feature_b string, r double",
    )


def target_correlation(rows: DataFrame, features: Sequence[str] = FEATURES,
                       target: str = BAND) -> DataFrame:
    """(feature, r): correlation of each feature with the target, NULL when either is constant."""
    feats = list(features)
    m = pearson_matrix(rows, [*feats, target])
    return rows.sparkSession.createDataFrame(
        [(c, m[i][len(feats)]) for i, c in enumerate(feats)], "feature string, r double"
    )


def top_correlated(corr: DataFrame, k: int = 32) -> DataFrame:
    """The ``k`` features of greatest |r| (NULL last, ties by name) with their rank.

    The ranking window covers one row per feature.
    """
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("feature"))
    return (
        corr.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "feature", "r", F.abs("r").alias("abs_r"))
    )


def walk_forward(spark: SparkSession, rows: DataFrame, seasons: Iterable[int],
                 num_trees: int = 20, max_depth: int = 5) -> DataFrame:
    """Per season: rows of earlier seasons train a forest that scores the season.

    Only seasons with rows to score and earlier rows to train on are reported.
    Fills and encodings are refitted for every season on its training rows.
    """
    counts = {r["year"]: r["n"] for r in rows.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = []
    for s in seasons:
        n_valid = counts.get(s, 0)
        n_train = sum(n for y, n in counts.items() if y < s)
        if not n_valid or not n_train:
            continue
        model = tr.fit(rows.where(F.col("year") < s), tr.random_forest(num_trees, max_depth))
        acc = tr.predict(model, rows.where(F.col("year") == s)).agg(
            F.avg((F.col(BAND) == F.col(tr.PREDICTED)).cast("double"))
        ).first()[0]
        out.append((s, n_train, n_valid, float(acc)))
    return spark.createDataFrame(out, "season int, train_rows bigint, valid_rows bigint, accuracy double")


def importance_table(spark: SparkSession, model: tr.Model, train_rows: DataFrame) -> DataFrame:
    """(rank, feature, importance) of a fitted tree model, one row per vector slot.

    Slot names come from the assembled vector's metadata; mean-filled columns
    are reported under their feature name.
    """
    scored = model.pipeline.transform(train_rows.limit(1))
    names = [n[: -len("_filled")] if n.endswith("_filled") else n for n in tr.feature_names(scored)]
    tree = next(s for s in reversed(model.pipeline.stages) if hasattr(s, "featureImportances"))
    values = tree.featureImportances.toArray().tolist()
    ranked = sorted(zip(names, values), key=lambda p: (-p[1], p[0]))
    return spark.createDataFrame(
        [(i + 1, n, float(v)) for i, (n, v) in enumerate(ranked)],
        "rank int, feature string, importance double",
    )
