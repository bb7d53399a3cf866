"""Words of texts in any script."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(value: Column) -> Column:
    """The longest runs of letters and decimal digits, lower-cased; none for null."""
    runs = F.regexp_extract_all(F.coalesce(value, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.transform(runs, F.lower)


def phrases(sequence: Column, length: int) -> Column:
    """Every ``length`` consecutive words of a sequence, joined by spaces."""
    starts = F.when(F.size(sequence) >= length, F.sequence(F.lit(1), F.size(sequence) - length + 1)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: F.array_join(F.slice(sequence, i, length), " "))
