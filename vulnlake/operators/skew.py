"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits skewed join partitions only when both join inputs
are plain shuffles; when one side arrives already partitioned by an
aggregate on the key (the usual "one row per advisory" side), the join has
no shuffle of its own to split and a hot key's rows meet in one task.

``skew_join`` gives the join its own shuffles: the small
side's key is re-expressed (same values, different expression), so both
inputs are hash-partitioned for the join itself and adaptive execution can
split a skewed partition of the large side at run time, using measured
partition sizes, at the cost of one shuffle of the small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(big: DataFrame, other: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``other`` on string ``key`` so that adaptive
    execution can split hot keys of ``big`` (left side) at run time.

    ``how`` is one of inner, left, left_semi, left_anti. Null keys never
    match, as in a plain equi-join.
    """
    rekeyed = other.select(
        F.concat(F.col(key), F.lit("")).alias("_join_key"), *[F.col(c) for c in other.columns if c != key]
    )
    joined = big.join(rekeyed, big[key] == rekeyed["_join_key"], how)
    return joined.drop("_join_key") if how in ("inner", "left") else joined
