"""Flatten landed feed elements into advisory, score and reference rows.

Input is the landed-element table: one row per element of a fetch response,
with the file name, the landing time and the element's position. An element
counts when it carries a ``cve`` object with a non-empty id; ids are kept
verbatim. Exact repeats (same file, landing and position) count once.

Each flattener projects the few nested fields it needs *before* removing
repeats, so the de-duplication shuffle carries narrow rows and the Parquet
scan reads only those nested columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.functions import cvss, text
from vulnlake.functions.timestamps import invalid_timestamp, iso_timestamp

ELEMENT_KEY = ["source_file", "ingested_at", "position"]

CVE_COLUMNS = ["cve_id", "published", "last_modified", "description", "source_file", "ingested_at", "position"]
CVSS_COLUMNS = [
    "cve_id",
    "version",
    "vector",
    "base_score",
    "base_severity",
    "exploitability_score",
    "impact_score",
    "source_file",
    "ingested_at",
    "position",
]
REFERENCE_COLUMNS = ["cve_id", "url", "tags", "source_file", "ingested_at", "position", "ref_index"]


def with_id(records: DataFrame) -> DataFrame:
    """Elements that carry a cve object with a non-null, non-empty id."""
    cve = F.col("cve")
    return records.where(cve.isNotNull() & cve.getField("id").isNotNull() & (cve.getField("id") != F.lit("")))


def without_id(records: DataFrame) -> DataFrame:
    """Elements skipped for lack of an id, kept for the skip report."""
    cve = F.col("cve")
    missing = cve.isNull() | cve.getField("id").isNull() | (cve.getField("id") == F.lit(""))
    return records.where(missing).select(
        "source_file", F.col("landed_at").alias("ingested_at"), "position"
    ).dropDuplicates(ELEMENT_KEY)


def _element_columns() -> list:
    return [
        F.col("cve").getField("id").alias("cve_id"),
        "source_file",
        F.col("landed_at").alias("ingested_at"),
        "position",
    ]


def cve_candidates(
    records: DataFrame, distinct: bool = True, extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Advisory rows with raw and parsed timestamps and a validity flag.

    ``extra`` adds further element fields (name -> expression over the
    landed row), for jobs that need, say, the status next to the row.
    """
    cve = F.col("cve")
    rows = with_id(records).select(
        *_element_columns(),
        cve.getField("published").alias("published_text"),
        cve.getField("lastModified").alias("last_modified_text"),
        text.preferred_description(cve.getField("descriptions")).alias("description"),
        *[expr.alias(name) for name, expr in (extra or {}).items()],
    )
    if distinct:
        rows = rows.dropDuplicates(ELEMENT_KEY)
    bad = invalid_timestamp(F.col("published_text")) | invalid_timestamp(F.col("last_modified_text"))
    return rows.select(
        "*",
        iso_timestamp(F.col("published_text")).alias("published"),
        iso_timestamp(F.col("last_modified_text")).alias("last_modified"),
        bad.alias("invalid_timestamp"),
    )


def normalize_cve_rows(
    records: DataFrame, distinct: bool = True, extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """One advisory row per landed element with valid timestamps.

    ``distinct=False`` skips the removal of exact repeats; callers that only
    keep a latest row per key (where a repeat cannot change the pick) use it
    to save a shuffle.
    """
    rows = cve_candidates(records, distinct, extra).where(~F.col("invalid_timestamp"))
    return rows.select(*CVE_COLUMNS, *list(extra or {}))


def cve_quarantine(records: DataFrame) -> DataFrame:
    """Elements whose published or lastModified text is not a timestamp.

    Keeps the element's identity and the offending text for repair.
    """
    rows = cve_candidates(records).where(F.col("invalid_timestamp"))
    reason = F.concat_ws(
        "; ",
        F.when(invalid_timestamp(F.col("published_text")), F.lit("invalid published")),
        F.when(invalid_timestamp(F.col("last_modified_text")), F.lit("invalid lastModified")),
    )
    return rows.select(
        "source_file", "ingested_at", "position", "cve_id", "published_text", "last_modified_text", reason.alias("reason")
    )


def normalize_cvss_rows(records: DataFrame, distinct: bool = True) -> DataFrame:
    """The one preferred CVSS v3 entry per element (v3.1 first, then v3.0).

    Elements without a v3 entry yield no row.
    """
    metrics = F.col("cve").getField("metrics")
    rows = with_id(records).where(cvss.has_entry(metrics)).select(
        *_element_columns(), *cvss.score_columns(cvss.chosen_entry(metrics))
    )
    if distinct:
        rows = rows.dropDuplicates(ELEMENT_KEY)
    return rows.select(*CVSS_COLUMNS)


def normalize_reference_rows(records: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per reference of each element, tags joined with ','."""
    elements = with_id(records).select(*_element_columns(), F.col("cve").getField("references").alias("references"))
    if distinct:
        elements = elements.dropDuplicates(ELEMENT_KEY)
    exploded = elements.select(
        "cve_id", "source_file", "ingested_at", "position", F.posexplode("references").alias("ref_index", "ref")
    )
    return exploded.select(
        "cve_id",
        F.col("ref").getField("url").alias("url"),
        text.joined_tags(F.col("ref").getField("tags")).alias("tags"),
        "source_file",
        "ingested_at",
        "position",
        F.col("ref_index").cast("int").alias("ref_index"),
    )
