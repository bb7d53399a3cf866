"""Latest-row selection per key.

``latest_by`` keeps, per key, the row with the greatest ordering tuple. It is
an aggregate (``max_by``), not a window, so Spark computes a partial result
on the map side: a key that holds a third of all rows shrinks to one row per
map task before the shuffle instead of streaming through one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: ``payload`` of the row with the greatest ``order``.

    ``order`` is compared left to right; nulls are lowest. Callers pass a
    total order (ending in a row-identity column) so the pick is
    deterministic.
    """
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    packed = F.struct(*[F.col(c) for c in payload])
    picked = df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in payload])

