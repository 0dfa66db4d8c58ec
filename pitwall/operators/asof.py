"""Backward as-of join: each left row takes the latest right row at or before it.

Spark has no public as-of join, and an inequality join plans as a nested-loop
join. Instead both sides are stacked into one frame, sorted per partition key
by time with right rows before left rows at equal times, and the last right
row seen is carried forward with ``last(..., ignorenulls=True)`` over a
``ROWS`` frame. The right row travels as one struct, so a NULL field of the
matched sample stays NULL instead of being filled from an older sample.

With a ``bucket_width`` the stacked window is keyed by the ``by`` columns and
a time bucket, so one long or crowded partition key (a session holding a large
share of all rows) is spread over many tasks. A left row with no right row
earlier in its own bucket takes the last right row of the earlier buckets,
found from a small table of one row per key and bucket: the buckets either
side uses, each with the last right row it holds, carried forward by a window
over the key's buckets. The result is the same as without buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_asof_bucket"


def _stacked(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    fields: list[str],
    tie_order: Sequence[Column],
    match_name: str,
) -> DataFrame:
    """``left`` plus the latest right row with equal ``keys``, by one stacked window."""
    side, t = "_side", "_t"
    # One struct, which is a single NULL in left rows.
    ties = {"_tie": F.struct(*tie_order)} if tie_order else {}
    r = right.where(F.col(right_time).isNotNull()).select(
        *keys,
        F.col(right_time).cast("double").alias(t),
        F.lit(0).alias(side),
        *[e.alias(n) for n, e in ties.items()],
        F.struct(*[F.col(c) for c in fields]).alias(match_name),
    )
    lrow = "_left"
    lf = left.select(
        *keys,
        F.col(left_time).cast("double").alias(t),
        F.lit(1).alias(side),
        *[F.lit(None).cast(r.schema[n].dataType).alias(n) for n in ties],
        F.lit(None).cast(r.schema[match_name].dataType).alias(match_name),
        F.struct(*[F.col(c) for c in left.columns]).alias(lrow),
    )
    r = r.withColumn(lrow, F.lit(None).cast(lf.schema[lrow].dataType))
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col(t).asc_nulls_first(), F.col(side), *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = r.unionByName(lf).select(
        F.col(side),
        F.col(lrow),
        F.when(F.col(t).isNotNull(), F.last(match_name, ignorenulls=True).over(w)).alias(match_name),
    )
    return carried.where(F.col(side) == 1).select(f"{lrow}.*", match_name)


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    tie_order: Sequence[Column] = (),
    match_name: str = "_match",
    bucket_width: float | None = None,
) -> DataFrame:
    """Attach to every ``left`` row the latest ``right`` row with the same ``by``
    keys and ``right_time <= left_time``.

    Returns ``left`` plus a struct column ``match_name`` holding ``right_time``
    and ``right_cols`` of the match, NULL when there is none. Right rows with a
    NULL time never match; left rows with a NULL time get no match. Among right
    rows with equal times the one sorting last by ``tie_order`` (ascending
    expressions over right columns) wins. ``bucket_width``, in units of the
    time columns, spreads each ``by`` key over time buckets (see module notes).
    """
    by = list(by)
    fields = [right_time, *[c for c in right_cols if c != right_time]]
    if bucket_width is None:
        return _stacked(left, right, by, left_time, right_time, fields, tie_order, match_name)

    keys = [*by, BUCKET]
    lb = left.withColumn(BUCKET, F.floor(F.col(left_time) / F.lit(bucket_width)))
    rb = right.where(F.col(right_time).isNotNull()).withColumn(
        BUCKET, F.floor(F.col(right_time) / F.lit(bucket_width)))
    inner = _stacked(lb, rb, keys, left_time, right_time, fields, tie_order, match_name)

    # Last right row of each key and bucket: the greatest (time, ties), as a partial aggregate.
    rank = F.struct(F.col(right_time).cast("double"), *[e for e in tie_order])
    last = rb.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in fields]), rank).alias("_last"))
    used = lb.where(F.col(BUCKET).isNotNull()).select(*keys).distinct()
    earlier = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = used.join(last, keys, "full").select(
        *keys, F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return inner.join(carry, keys, "left").select(
        *left.columns, F.coalesce(F.col(match_name), F.col("_carry")).alias(match_name))
