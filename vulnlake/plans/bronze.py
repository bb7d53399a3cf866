"""Bronze layer: the state the landing loads leave behind.

Landings (one copy of a file, identified by file name and landing time) are
applied in order of landing time, then file name:

* the advisory table is upserted by advisory id, a later landing
  overwriting every column;
* the score and reference tables replace all rows of a file with the rows
  of its newest landing.

Because "apply in order" only ever keeps the newest landing's rows, the
final state is computed directly: ``max_by`` per advisory for the upsert
(partially aggregated on the map side, so a hot advisory does not overload
one reducer), and a semi-join with each file's newest landing for the
replace-by-file tables. The incremental writers in
``vulnlake.operators.loads`` produce the same tables landing by landing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions import text
from vulnlake.functions.timestamps import invalid_timestamp, iso_timestamp
from vulnlake.operators.latest import latest_by
from vulnlake.plans import normalize

BRONZE_CVE_COLUMNS = ["cve_id", "published", "last_modified", "description", "source_file", "ingested_at"]
BRONZE_CVSS_COLUMNS = [
    "cve_id",
    "version",
    "vector",
    "base_score",
    "base_severity",
    "exploitability_score",
    "impact_score",
    "source_file",
]
BRONZE_REFERENCE_COLUMNS = ["cve_id", "url", "tags", "source_file"]


def upsert_order() -> list[Column]:
    """Which copy of an advisory wins: newest landing, then inside a landing
    the greatest last_modified (null lowest), then the greatest position."""
    return [F.col("ingested_at"), F.col("source_file"), F.col("last_modified"), F.col("position")]


def load_bronze_cve(records: DataFrame) -> DataFrame:
    """Bronze advisory table: one row per advisory id, from its newest landing."""
    rows = normalize.normalize_cve_rows(records, distinct=False)
    return latest_by(rows, ["cve_id"], upsert_order(), BRONZE_CVE_COLUMNS[1:])


def kept_elements(records: DataFrame, fields: Mapping[str, Column], columns: Sequence[str] = (*BRONZE_CVE_COLUMNS[1:], "position")) -> DataFrame:
    """Bronze advisory rows together with fields of the element each came from.

    ``fields`` maps output names to expressions over the landed row (for
    example ``F.col("cve.vulnStatus")``). The pick is the same as in
    ``load_bronze_cve``, so the fields describe exactly the kept element.
    ``columns`` are the bronze columns wanted beside them; others are not shuffled.
    """
    cve = F.col("cve")
    published_text = cve.getField("published")
    modified_text = cve.getField("lastModified")
    valid = normalize.with_id(records).where(~(invalid_timestamp(published_text) | invalid_timestamp(modified_text)))
    rows = valid.select(
        cve.getField("id").alias("cve_id"),
        iso_timestamp(published_text).alias("published"),
        iso_timestamp(modified_text).alias("last_modified"),
        text.preferred_description(cve.getField("descriptions")).alias("description"),
        "source_file",
        F.col("landed_at").alias("ingested_at"),
        "position",
        *[expr.alias(name) for name, expr in fields.items()],
    )
    return latest_by(rows, ["cve_id"], upsert_order(), [*columns, *fields])


def newest_landings(records: DataFrame) -> DataFrame:
    """(source_file, landed_at) of each file's newest landing: one row per file."""
    return records.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))


def _from_newest_landings(records: DataFrame) -> DataFrame:
    return records.join(newest_landings(records), ["source_file", "landed_at"], "left_semi")


def bronze_cvss_rows(records: DataFrame) -> DataFrame:
    """Bronze score rows with their element position (a row identity)."""
    return normalize.normalize_cvss_rows(_from_newest_landings(records))


def bronze_cvss_state(records: DataFrame) -> DataFrame:
    """Bronze score table: the score rows of every file's newest landing."""
    return bronze_cvss_rows(records).select(*BRONZE_CVSS_COLUMNS)


def bronze_reference_state(records: DataFrame) -> DataFrame:
    """Bronze reference table: reference rows of every file's newest landing."""
    return normalize.normalize_reference_rows(_from_newest_landings(records)).select(*BRONZE_REFERENCE_COLUMNS)


def landings(records: DataFrame) -> DataFrame:
    """Every landing with its load sequence number (landing time, then name).

    One row per landed copy of a file; the global numbering runs over this
    small frame, never over element rows.
    """
    copies = records.select("source_file", "landed_at").distinct()
    seq = F.row_number().over(Window.orderBy("landed_at", "source_file"))
    return copies.select(seq.cast("int").alias("load_seq"), "source_file", "landed_at")


def bronze_load_stats(records: DataFrame) -> DataFrame:
    """Per landing in load order: advisories in the batch and bronze total after.

    The running distinct total counts each advisory at its first landing:
    first landing per id is an aggregate (partial on the map side), so the
    running sum only scans the per-landing frame.
    """
    order = landings(records)
    rows = normalize.normalize_cve_rows(records).select("cve_id", "source_file", F.col("ingested_at").alias("landed_at"))
    batch = rows.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("batch_cves"))
    with_seq = rows.join(order, ["source_file", "landed_at"])
    first = with_seq.groupBy("cve_id").agg(F.min("load_seq").alias("load_seq"))
    new_ids = first.groupBy("load_seq").agg(F.count(F.lit(1)).alias("new_cves"))
    running = Window.orderBy("load_seq").rowsBetween(Window.unboundedPreceding, 0)
    stats = (
        order.join(batch, ["source_file", "landed_at"], "left")
        .join(new_ids, ["load_seq"], "left")
        .select(
            "load_seq",
            "source_file",
            "landed_at",
            F.coalesce("batch_cves", F.lit(0)).cast("bigint").alias("batch_cves"),
            F.sum(F.coalesce("new_cves", F.lit(0))).over(running).cast("bigint").alias("total_cves"),
        )
    )
    return stats
