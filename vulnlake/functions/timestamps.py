"""Timestamp and date expressions for feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text (optional trailing ``Z``) read as a UTC wall time.

    Text that is not a valid timestamp (for example February 30th) gives
    null instead of failing the job.
    """
    return F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")


def invalid_timestamp(text: Column) -> Column:
    """True when the text is present but does not read as a timestamp."""
    return text.isNotNull() & iso_timestamp(text).isNull()


def text_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text read as a date, null when it is not one."""
    return text.try_cast("date")


def date_to_timestamp(day: Column) -> Column:
    """A date at midnight, as a timestamp without zone."""
    return day.cast("timestamp_ntz")


def hours_between(later: Column, earlier: Column) -> Column:
    """Signed difference of two timestamps in hours, as double."""
    seconds = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return seconds.cast("double") / F.lit(3_600_000_000.0)
