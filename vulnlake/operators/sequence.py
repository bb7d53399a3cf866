"""Ordered per-key scans that stay balanced when one key is huge.

A window ``partitionBy(key).orderBy(t)`` sends all rows of a key to one task.
For one advisory that is re-sent with every change that is a large fraction
of the table. The operators here split each key into ordered chunks (a
caller-chosen expression that never decreases along the order, for example
the landing or the hour), scan inside each (key, chunk) with a window, and
stitch chunks together through a small per-(key, chunk) summary frame whose
size is the number of chunks, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keyed_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
    values: Sequence[str],
    prefix: str = "prev_",
    descending: bool = False,
) -> DataFrame:
    """Add ``prefix + v`` holding v of the previous row of the same key.

    Rows are ordered by the value columns ``order`` ascending with nulls
    first (a total order within each key); ``descending=True`` reverses it,
    which turns the lag into a lead. ``chunk`` must be monotone along the
    order. The first row of a key gets nulls, and ``prefix + "exists"``
    tells a missing previous row apart from a previous row of nulls.
    """
    chunk_dir = F.col("_chunk").desc() if descending else F.col("_chunk").asc()
    staged = df.withColumn("_chunk", chunk).withColumn(
        "_ord", F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    )
    packed = F.struct(*[F.col(v) for v in values])
    sort = [o.desc_nulls_last() if descending else o.asc_nulls_first() for o in order]
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*sort)
    staged = staged.withColumn("_prev_in_chunk", F.lag(packed).over(inner))

    best = F.max_by if not descending else F.min_by
    tails = staged.groupBy(*keys, "_chunk").agg(best(packed, F.col("_ord")).alias("_tail"))
    across = Window.partitionBy(*keys).orderBy(chunk_dir)
    tails = tails.select(*keys, "_chunk", F.lag("_tail").over(across).alias("_prev_chunk_tail"))

    joined = staged.join(tails, [*keys, "_chunk"], "left")
    prev = F.when(F.col("_prev_in_chunk").isNull(), F.col("_prev_chunk_tail")).otherwise(F.col("_prev_in_chunk"))
    out = joined.withColumn("_prev", prev).withColumn(prefix + "exists", prev.isNotNull())
    for v in values:
        out = out.withColumn(prefix + v, F.col("_prev").getField(v))
    return out.drop("_chunk", "_ord", "_prev_in_chunk", "_prev_chunk_tail", "_prev")


def keyed_prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: greatest non-null ``value`` over earlier rows of the key."""
    staged = df.withColumn("_chunk", chunk)
    sort = [o.asc_nulls_first() for o in order]
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_max_in_chunk", F.max(value).over(inner))
    chunk_max = staged.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
    across = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_max = chunk_max.select(*keys, "_chunk", F.max("_chunk_max").over(across).alias("_max_before_chunk"))
    joined = staged.join(chunk_max, [*keys, "_chunk"], "left")
    return joined.withColumn(out, F.greatest("_max_in_chunk", "_max_before_chunk")).drop(
        "_chunk", "_max_in_chunk", "_max_before_chunk"
    )
