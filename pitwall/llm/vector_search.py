"""Exact top-k search by inner product over an index of pivot distances.

Each vector is given one more component that makes all equally long; then the
largest inner product with a query belongs to the nearest vector. The index
keys every vector by its nearest pivot and the distance to it, cut into annuli.
A query first searches the annulus it lies in. Its k-th best score there bounds
how far better vectors can be, and by the triangle inequality they can only lie
in annuli whose distance from the pivot differs from the query's by no more. So
queries are joined, in blocks, to just these annuli.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.storage import materialize

#: Annuli are cut into blocks of about so many vectors, queries into smaller ones.
BLOCK_VECTORS = 2048
BLOCK_QUERIES = 256
#: Rounding errors of distances stay far below this share of them.
SLACK = 1e-6


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; missing components count as 0."""
    offsets = lists.offsets.to_numpy()
    size = np.diff(offsets)
    values = lists.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    if (size == width).all():
        return values.reshape(len(size), width)
    out = np.zeros((len(size), width))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(values)) - (offsets[:-1] - offsets[0])[row]] = values
    return out


def _pivot_distances(vector: Column, extra: Column, pivots: np.ndarray) -> Column:
    """Distances of a vector, lengthened by ``extra``, to all pivots."""

    def measure(vectors: pa.Array, extras: pa.Array) -> pa.Array:
        x = np.column_stack([_matrix(vectors, pivots.shape[1] - 1), extras.to_numpy()])
        squares = (x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T
        flat = np.sqrt(np.maximum(squares, 0)).reshape(-1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(pivots), pa.int32()), pa.array(flat))

    return F.arrow_udf(measure, "array<double>")(vector, extra)


def _best(k: int, width: int):
    """Per pair of blocks, each query's k best vectors that reach its least useful score."""

    def search(queries: pa.Array, vectors: pa.Array) -> pa.Array:
        found = []
        parts = []
        for column in (queries, vectors):
            rows = column.flatten()
            at = column.offsets.to_numpy() - column.offsets[0].as_py()
            floor = rows.field("least").to_numpy() if rows.type.get_field_index("least") >= 0 else None
            parts.append((at, rows.field("id").to_numpy(), _matrix(rows.field("v"), width), floor))
        (q_at, q_id, q, least), (v_at, v_id, v, _) = parts
        for i in range(len(queries)):
            a, b, c, d = q_at[i], q_at[i + 1], v_at[i], v_at[i + 1]
            ids = v_id[c:d]
            rows = []
            for query, floor, scores in zip(q_id[a:b], least[a:b], q[a:b] @ v[c:d].T):
                able = np.flatnonzero((scores >= floor) & (ids != query))
                if len(able) > k:
                    edge = np.partition(scores[able], len(able) - k)[len(able) - k]
                    able = able[scores[able] >= edge]
                top = able[np.lexsort((ids[able], -scores[able]))[:k]]
                rows += [{"query_id": query, "vec_id": ids[t], "score": int(scores[t])} for t in top]
            found.append(rows)
        return pa.array(found, pa.list_(pa.struct({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})))

    return F.arrow_udf(search, "array<struct<query_id: long, vec_id: long, score: long>>")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = 16, rings: int = 8) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products of each query.

    ``vectors`` has vec_id and v, an array of whole numbers as double;
    ``is_query`` chooses the rows to search for, each among all rows with
    another vec_id. Ties go to the smaller vec_id. Scores are exact below 2**53.
    Rows with a NULL id or vector take no part; shorter vectors count as ending
    in zeros; a repeated id is found as often as it occurs, but searched for once,
    by the smallest of its vectors if they differ. Without queries the result is empty. The pivots are fitted on a fixed number of vectors, chosen
    by a hash; every vector is in the index.
    """
    spark = vectors.sparkSession
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    rows = vectors.where("vec_id is not null and v is not null").select(
        F.col("vec_id").cast("long").alias("id"), "v", square.alias("square"), is_query.alias("query"))
    rows = materialize(spark, rows, "search_vectors")
    longest, width = rows.agg(F.coalesce(F.max("square"), F.lit(0.0)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    chosen = rows.orderBy(F.xxhash64("id", "v"), "id").limit(pivots).select("v", "square").collect()
    points = np.zeros((max(1, len(chosen)), width + 1))
    for point, row in zip(points, chosen):
        point[: len(row.v)] = row.v
        point[-1] = np.sqrt(longest - row.square)

    reach = _pivot_distances(F.col("v"), F.sqrt(F.lit(longest) - F.col("square")), points)
    keyed = rows.withColumn("distances", reach).withColumn("distance", F.array_min("distances"))
    keyed = keyed.withColumn("pivot", F.array_position("distances", F.col("distance")).cast("int") - 1)
    spread = keyed.agg(F.max("distance")).first()[0] or 1.0
    ring_width = spread / rings * (1 + SLACK)
    ring = lambda distance: F.floor(distance / ring_width).cast("int")
    keyed = materialize(spark, keyed.select("id", "v", "pivot", ring(F.col("distance")).alias("ring")), "search_index")
    sizes = keyed.groupBy("pivot", "ring").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    blocks = keyed.join(F.broadcast(sizes), ["pivot", "ring"]).groupBy("pivot", "ring", part.alias("part"))
    blocks = materialize(spark, blocks.agg(F.collect_list(F.struct("id", "v")).alias("vectors")), "search_blocks")

    # Copies of a query would repeat its hits and push others out of its k best.
    queries = rows.where("query").groupBy("id").agg(F.min(F.struct("v", "square")).alias("one")).select("id", "one.*")
    queries = queries.withColumn("distances", _pivot_distances(F.col("v"), F.lit(0.0), points))
    nearest = F.array_position("distances", F.array_min("distances")).cast("int") - 1
    queries = queries.withColumn("pivot", nearest)
    n_parts = F.broadcast(queries.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("parts")))
    queries = queries.join(n_parts, "pivot").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    queries = materialize(spark, queries.select("id", "v", "square", "distances", "pivot", "part"), "search_queries")

    def search(asked: DataFrame, by: list[str]) -> DataFrame:
        groups = asked.groupBy(*by).agg(F.collect_list(F.struct("id", "v", "least")).alias("queries"))
        # Both sides grow with the table, so neither may be sent whole to every task.
        groups = groups.select("queries", F.col("to_pivot").alias("pivot"), F.col("to_ring").alias("ring"))
        pairs = groups.join(blocks.hint("merge"), ["pivot", "ring"])
        return pairs.select(F.explode(_best(k, width)("queries", "vectors")).alias("hit")).select("hit.*")

    # First the annulus nearest to where each query lies, for a score to beat.
    there = keyed.groupBy("pivot").agg(F.collect_set("ring").alias("rings"))
    own = F.expr("array_min(transform(rings, r -> struct(abs(r - own) as gap, r as ring))).ring")
    start = queries.join(F.broadcast(there), "pivot").withColumn("own", ring(F.array_min("distances")))
    start = start.select("id", "v", "part", F.lit(float("-inf")).alias("least"), F.col("pivot").alias("to_pivot"), own.alias("to_ring"))
    first = search(start, ["to_pivot", "to_ring", "part"])
    enough = first.groupBy("query_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    enough = enough.where(F.size("scores") >= k).select(F.col("query_id").alias("id"), F.expr(f"scores[{k - 1}]").cast("double").alias("least"))
    enough = materialize(spark, enough, "search_bounds").dropDuplicates(["id"])

    # Then every annulus that the bound leaves open, by one row for each query, pivot and ring.
    asked = queries.join(enough, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    radius = F.sqrt(F.greatest(F.col("square") + F.lit(longest) - 2 * F.col("least"), F.lit(0.0))) * (1 + SLACK) + SLACK
    asked = asked.select("id", "v", "least", "pivot", "part", radius.alias("radius"), F.posexplode("distances").alias("to_pivot", "distance"))
    low = F.greatest(ring(F.greatest(F.col("distance") - F.col("radius"), F.lit(0.0))), F.lit(0))
    high = F.least(ring(F.least(F.col("distance") + F.col("radius"), F.lit(2 * spread))), F.lit(rings))
    asked = asked.where(low <= high).withColumn("to_ring", F.explode(F.sequence(low, high)))
    hits = search(asked, ["pivot", "part", "to_pivot", "to_ring"])
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
