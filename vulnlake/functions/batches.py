"""Batch naming and batch dates encoded in landed file names.

Landed files are named ``yyyy-MM-dd_to_yyyy-MM-dd.json`` after their fetch
window. Dates are derived from the name so silver loads can find the newest
batch without opening the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnlake.functions.timestamps import text_date


def batch_date(file_name: Column) -> Column:
    """Window end date: last 15 characters, trailing '.json' letters removed.

    Any trailing run of the characters '.', 'j', 's', 'o', 'n' is stripped,
    exactly like a SQL ``TRIM(TRAILING '.json' FROM ...)``; null when the
    rest is not a ``yyyy-MM-dd`` date.
    """
    tail = F.substring(file_name, -15, 15)
    stripped = F.regexp_replace(tail, r"[.json]+$", "")
    return _strict_date(stripped)


def window_start(file_name: Column) -> Column:
    """First 10 characters read as a date, null when invalid."""
    return _strict_date(F.substring(file_name, 1, 10))


def window_end(file_name: Column) -> Column:
    """The 10 characters after '_to_' read as a date, null when absent."""
    pos = F.instr(file_name, "_to_")
    piece = F.when(pos > 0, F.substring(file_name, pos + 4, 10))
    return _strict_date(piece)


def _strict_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text, exactly ten characters, as a date or null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text_date(text))


def batch_name(start: Column, end: Column) -> Column:
    """``yyyy-MM-dd_to_yyyy-MM-dd.json`` for a fetch window."""
    return F.concat(
        F.date_format(start, "yyyy-MM-dd"), F.lit("_to_"), F.date_format(end, "yyyy-MM-dd"), F.lit(".json")
    )
