"""Turning driver-race features into a model table.

Stateless steps (band label, zero fills, track-status integer) are column
expressions. Fitted steps (mean fills, compound dummies, team codes, label
order) are Spark ML stages fitted on training rows only and reused unchanged
on every other row, so a holdout is encoded exactly like the training data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import digits_to_int, finishing_band
from pitwall.plans.driver_race import NUMERIC_FEATURES

BAND = "position_group"
LABEL = "label"
KEY = ("session_key", "driver_number")
HOLDOUT_YEAR = 2025
ZERO_FILLS = ("tyre_change_count", "track_status_int")
COMPOUND_PREFIX = "compound_"


def with_band(drf: DataFrame) -> DataFrame:
    """Driver-race rows plus their finishing band, zero fills and track-status integer."""
    return (
        drf.withColumn(BAND, finishing_band("position"))
        .withColumn("track_status_int", digits_to_int("track_status_first"))
        .fillna(0, subset=list(ZERO_FILLS))
    )


def split_by_season(df: DataFrame, holdout_year: int = HOLDOUT_YEAR) -> tuple[DataFrame, DataFrame]:
    """Training rows (races before ``holdout_year``) and holdout rows (that season)."""
    return df.where(F.col("year") < holdout_year), df.where(F.col("year") == holdout_year)


def labelled(df: DataFrame) -> DataFrame:
    """Rows with a known band; the others are scored but never trained or scored against."""
    return df.where(F.col(BAND).isNotNull())


def present_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Those of ``cols`` with at least one non-NULL value in ``df`` (one aggregate)."""
    counts = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    return [c for c in cols if counts[c] > 0]


def feature_stages(numeric: Sequence[str], categories: bool = True) -> tuple[list, list[str]]:
    """Stages that turn prepared rows into a ``features`` vector, and its input columns.

    Mean fill of the ``numeric`` columns. With ``categories`` also one dummy per
    training compound (NULL or unseen compounds give all zeros) and the
    track-status integer as is.
    """
    inputs = [f"{c}_filled" for c in numeric]
    stages = [Imputer(strategy="mean", inputCols=list(numeric), outputCols=list(inputs))]
    if categories:
        # The indexer puts unknown compounds last, and the last one has no dummy.
        stages += [StringIndexer(inputCol="compound_first", outputCol="compound_index", handleInvalid="keep"),
                   OneHotEncoder(inputCols=["compound_index"], outputCols=["compound"], dropLast=True)]
        inputs += ["track_status_int", "compound"]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return stages, inputs


def fit_label_order(train: DataFrame) -> list[int]:
    """Bands ordered by training row count, most frequent first, ties by their text.

    The index of a band in this list is its class index, the order used to
    decode every prediction.
    """
    model = StringIndexer(inputCol="_band_text", outputCol="_i").fit(
        labelled(train).select(F.col(BAND).cast("string").alias("_band_text"))
    )
    return [int(v) for v in model.labels]


def index_label(df: DataFrame, order: Sequence[int]) -> DataFrame:
    """Add ``label``, the class index of each row's band (NULL for NULL or unseen)."""
    idx = F.lit(None).cast("double")
    for i, band in reversed(list(enumerate(order))):
        idx = F.when(F.col(BAND) == band, F.lit(float(i))).otherwise(idx)
    return df.withColumn(LABEL, idx)


def label_table(train: DataFrame) -> DataFrame:
    """Per band present in training: rows and class index."""
    order = fit_label_order(train)
    counts = labelled(train).groupBy(F.col(BAND).alias("band")).agg(F.count(F.lit(1)).alias("rows"))
    return index_label(counts.withColumnRenamed("band", BAND), order).select(
        F.col(BAND).alias("band"), "rows", F.col(LABEL).alias("label_index")
    )


def numeric_features(train: DataFrame) -> list[str]:
    """Numeric feature columns that hold values in the training rows."""
    return present_columns(train, NUMERIC_FEATURES)


def fit_preparation(train: DataFrame, numeric: Sequence[str] | None = None) -> PipelineModel:
    """Fit the feature stages on training rows."""
    stages, _ = feature_stages(numeric_features(train) if numeric is None else numeric)
    return Pipeline(stages=stages).fit(train)


def impute_report(rows: DataFrame, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Per numeric feature: the mean fitted on training rows and the NULLs it fills.

    One aggregate pass over all rows; ``nulls_filled`` is 0 when the column
    has no training values to take a mean from.
    """
    train = F.col("year") < holdout_year
    aggs = []
    for c in NUMERIC_FEATURES:
        aggs += [F.avg(F.when(train, F.col(c))).cast("double").alias(f"m_{c}"),
                 F.count_if(F.col(c).isNull()).alias(f"n_{c}")]
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("fill_value"),
                 F.when(F.col(f"m_{c}").isNotNull(), F.col(f"n_{c}")).otherwise(F.lit(0)).cast("bigint")
                 .alias("nulls_filled"))
        for c in NUMERIC_FEATURES
    ])
    return rows.agg(*aggs).select(F.explode(entries).alias("_e")).select("_e.*")


def compound_vocabulary(model: PipelineModel) -> list[str]:
    """Compounds of the fitted dummy encoding, in dummy order."""
    return list(next(s for s in model.stages if hasattr(s, "labels")).labels)


def one_hot_long(rows: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """One row per driver-race and vocabulary value: ``compound_<value>`` and its 0/1."""
    entries = F.array(*[
        F.struct(F.lit(COMPOUND_PREFIX + v).alias("column_name"),
                 F.coalesce((F.col("compound_first") == v).cast("int"), F.lit(0)).alias("indicator"))
        for v in vocabulary
    ])
    return rows.select(*KEY, F.explode(entries).alias("_e")).select(*KEY, "_e.*")


def team_encoder(train: DataFrame):
    """Team index fitted on training rows: most frequent first, ties by name;
    NULL or unseen teams get the number of labels."""
    return StringIndexer(inputCol="team_id", outputCol="team_index", handleInvalid="keep",
                         stringOrderType="frequencyDesc").fit(train)


#: Features left out of the model table unless the caller chooses others.
DROPPED = ("pit_in_time_mean", "sector1_time_min", "speed_i1_max")


def model_matrix(rows: DataFrame, prep: PipelineModel, order: Sequence[int], team_model, drop: Sequence[str] = DROPPED) -> DataFrame:
    """Flat numeric model table without the columns in ``drop``: keys, band, label, filled features, dummies, team index."""
    out = team_model.transform(prep.transform(index_label(rows, order)))
    numeric = list(prep.stages[0].getInputCols())
    vocab = compound_vocabulary(prep)
    dummies = F.coalesce(F.col("compound_first").isin(vocab), F.lit(False))
    cols = [
        *KEY, "year", BAND, LABEL,
        *[F.col(f"{c}_filled").cast("double").alias(c) for c in numeric],
        F.col("track_status_int").cast("int").alias("track_status_int"),
        *[F.when(dummies, (F.col("compound_first") == v).cast("int")).otherwise(0).alias(COMPOUND_PREFIX + v)
          for v in vocab],
        F.col("team_index"),
    ]
    return out.select(*cols).drop(*drop)


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the columns, types and order of ``schema``.

    Extra columns are dropped; missing ones are added as zero.
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`") if f.name in present else F.lit(0)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def compound_values(train: DataFrame) -> list[str]:
    """Distinct non-NULL first-lap compounds of the training rows, in text order.

    The vocabulary is a fitted statistic of a handful of values.
    """
    rows = train.where(F.col("compound_first").isNotNull()).select("compound_first").distinct().collect()
    return sorted(r[0] for r in rows)


def fitted_matrix(train: DataFrame, rows: DataFrame, drop: Sequence[str] = DROPPED) -> DataFrame:
    """The model table of ``rows`` with every statistic fitted on ``train``."""
    return model_matrix(rows, fit_preparation(train), fit_label_order(train), team_encoder(train), drop)
