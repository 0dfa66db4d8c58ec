"""Choose documents like a target text by importance resampling.

Words and word pairs fall by hash into a fixed number of buckets. One model
holds how often each bucket occurs in the target text, another in all text; a
document's weight is the ratio of its probabilities under the two. Adding
Gumbel noise to the logarithms and keeping the largest draws documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import textscan as ts
from pitwall.llm.mixing import cut_ranking
from pitwall.storage import materialize

BUCKETS = 10_000


def _buckets(texts: ts.Texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every lower-cased word and every pair of neighbouring words."""
    words = ts.spans(texts, ts.NOT_SPACE)
    one = ts.span_hashes(texts, words, ts.LOWER_ASCII)
    start, two = ts.window_hashes(words.row, one, 2)
    row = np.concatenate([words.row, words.row[start]])
    return row, (np.concatenate([one, two]) % np.uint64(BUCKETS)).astype(np.int64)


def bucket_shares(docs: DataFrame) -> np.ndarray:
    """Share of each bucket in all n-grams of ``docs``; an unseen one counts half."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in ts.slices(batch.column(0)):
                total += np.bincount(_buckets(texts)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS, dtype=np.int32), "n": total})

    counted = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.full(BUCKETS, 0.5)
    total[counted["bucket"].to_numpy()] += counted["n"].to_numpy()
    return total / total.sum()


def log_weight(text: Column, ratio: np.ndarray) -> Column:
    """Sum of ``ratio``, a logarithm per bucket, over the n-grams of a text; 0 for NULL and empty texts."""

    def weigh(column: pa.Array) -> pa.Array:
        parts = []
        for texts in ts.slices(column):
            row, bucket = _buckets(texts)
            parts.append(np.bincount(row, ratio[bucket], len(texts.offsets) - 1))
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return F.arrow_udf(weigh, "double")(text)


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 23) -> DataFrame:
    """doc_id, log_weight and kept: whether a document is in the sample of ``share`` of all rows.

    ``target`` has the text to resemble. Documents without words weigh as much
    under both models (0). Rows equal in id and text draw the same noise, so they
    are kept or left together. The same input and seed give the same sample.
    """
    spark = docs.sparkSession
    ratio = np.log(bucket_shares(target) / bucket_shares(docs))
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    scored = docs.select("doc_id", log_weight(F.col("text"), ratio).alias("log_weight"), (-F.log(-F.log(u))).alias("noise"))
    # A monotone map of all numbers into 0 to 1, largest first.
    order = 0.5 - F.atan((F.col("log_weight") + F.col("noise")) / 100) / np.pi
    scored = materialize(spark, scored.withColumn("order", order), "resampling")
    ranked = scored.select(F.lit(0).alias("key"), F.lit(1).alias("size"), "doc_id", "order", F.lit(float(share * scored.count())).alias("budget"))
    cut = materialize(spark, cut_ranking(ranked), "resampling_cut").first()
    if cut is None:
        return scored.select("doc_id", "log_weight", F.lit(True).alias("kept"))
    kept = F.col("order") < cut.below
    if cut["last"] is not None:
        edge = cut["last"]
        kept = kept | (F.col("order") < edge.order) | ((F.col("order") == edge.order) & (F.col("doc_id").isNull() | (F.col("doc_id") <= F.lit(edge.doc_id))))
    return scored.select("doc_id", "log_weight", F.coalesce(kept, F.lit(False)).alias("kept"))
