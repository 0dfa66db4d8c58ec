"""The text operators applied to whole tables; functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import byte_bpe, license_scan, mixing, packing, quality_rules, resampling, spelling_variants, token_alignment, toxicity, vector_search


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_by_weight(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources, weighing 3, 1 and 2 in turn, takes."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    docs = _table(spark, folder, "documents")
    rules = quality_rules.fit_rules(docs, _table(spark, folder, "labels"))
    return quality_rules.judge_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def _held_out(doc_id: Column) -> Column:
    """The third of all documents from which no toxicity label is learned."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    scored = toxicity.fit_toxicity(docs.where(~_held_out(F.col("doc_id"))), labels).score(docs)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document, with their places."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others, in steps of 1/1024."""
    table = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    vectors = table.where(finite).select("vec_id", whole.alias("v"))
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    ranks = byte_bpe.read_ranks()
    coded = byte_bpe.encode(_table(spark, folder, "documents"), ranks)
    written = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"),
                        F.sha2(byte_bpe.decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents resampled to resemble those labelled good, as large a share as the labels call good."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where("quality is not null")
    share = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    # Labels grow with the documents, so they are never sent whole to every task.
    good = docs.select("doc_id", "text").join(labels.where("quality = 1").select("doc_id").hint("shuffle_hash"), "doc_id")
    return resampling.resample(docs, good, share)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in as few sequences of 2048 as possible."""
    return packing.pack_documents(_table(spark, folder, "documents"), packing.read_tokenizer())


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer meet in every document."""
    return token_alignment.align_tokens(_table(spark, folder, "documents"), token_alignment.TokenizerPair.read())


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual spelling of every word of seven letters or more that occurs at least twice."""
    return spelling_variants.spelling_variants(_table(spark, folder, "documents"))
