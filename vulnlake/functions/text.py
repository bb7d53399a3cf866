"""Text expressions: description choice, tag strings, CPE fields, id format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed advisory id: CVE-, four digits, '-', four or more digits.
CVE_ID_PATTERN = r"^CVE-[0-9]{4}-[0-9]{4,}$"


def preferred_description(descriptions: Column) -> Column:
    """Value of the first entry with lang exactly 'en' (even if null), else
    the first entry's value, else null."""
    english = F.filter(descriptions, lambda d: d.getField("lang") == F.lit("en"))
    return F.when(F.size(english) > 0, F.try_element_at(english, F.lit(1)).getField("value")).otherwise(
        F.try_element_at(descriptions, F.lit(1)).getField("value")
    )


def joined_tags(tags: Column) -> Column:
    """Tags joined with ',' in their given order; '' when null or empty."""
    return F.coalesce(F.array_join(tags, ","), F.lit(""))


def trimmed(value: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(value, r"(?U)^\s+|\s+$", "")


def tag_set(tags_text: Column) -> Column:
    """Distinct trimmed, non-empty pieces of a comma-joined tag string."""
    pieces = F.transform(F.split(tags_text, ","), trimmed)
    return F.array_distinct(F.filter(pieces, lambda t: t != F.lit("")))


def flattened(array: Column, field: str) -> Column:
    """All entries of an array field over an array of structs; null fields have none."""
    present = F.filter(array, lambda x: x.getField(field).isNotNull())
    return F.flatten(F.transform(present, lambda x: x.getField(field)))


def size_or_zero(array: Column) -> Column:
    """Number of elements, 0 for a null array (whatever the session's ANSI
    setting, under which ``size(null)`` is either null or -1)."""
    return F.when(array.isNull(), F.lit(0)).otherwise(F.size(array))


def cpe_field(criteria: Column, index: int) -> Column:
    """The index-th (1-based) ':'-separated field of a CPE string, or null."""
    return F.try_element_at(F.split(criteria, ":"), F.lit(index))


def well_formed_cve_id(cve_id: Column) -> Column:
    return F.coalesce(cve_id.rlike(CVE_ID_PATTERN), F.lit(False))

