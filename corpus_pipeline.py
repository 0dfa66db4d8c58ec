"""Turn a table of documents into token ids for training, in five stages.

Each stage works on all that the one before it kept and applies one operator.
All but the last return the columns of documents unchanged, also columns named like
those that an operator adds. NULL and empty texts have no words, so the first stage
drops them; repeated rows are judged alike, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import byte_bpe, mixing, quality_rules, shingle_join, toxicity
from pitwall.llm.membership import without
from pitwall.storage import materialize, workspace


def _small_batches(spark: SparkSession) -> None:
    """Send whole texts to Python a few thousand at a time, which keeps all processes of an executor small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def _carried(docs: DataFrame, *needed: str) -> DataFrame:
    """Whole rows in one column, beside the columns that an operator needs."""
    return docs.select(F.struct("*").alias("row"), *needed)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the basic limits or a learned quality rule."""
    _small_batches(spark)
    rules = quality_rules.fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.judge_quality(_carried(docs, "text"), rules).where("kept").select("row.*")


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of 0.7 or more."""
    _small_batches(spark)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    row = F.xxhash64("doc_id", "text")
    toxic = model.score(docs.select("doc_id", "text", row.alias("toxic"))).where("score >= 0.7").select("toxic")
    return without(docs, row, materialize(spark, toxic, "toxic_documents"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    _small_batches(spark)
    return shingle_join.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of the words."""
    _small_batches(spark)
    return mixing.mixed_documents(_carried(docs, "doc_id", "text", "source")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the SHA-256 of the bytes they decode to."""
    _small_batches(spark)
    ranks = byte_bpe.read_ranks()
    # Stored first: a task that encodes and decodes at once runs two Python processes, which take their memory together.
    coded = materialize(spark, byte_bpe.encode(docs, ranks, block_chars=6_000_000), "token_ids")
    return coded.withColumn("decoded_sha256", F.sha2(byte_bpe.decode(F.col("token_ids"), ranks), 256))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near copies", keep_one_copy),
    ("source mix", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each writes Parquet that the next one reads."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
