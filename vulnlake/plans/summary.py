"""Silver vulnerability summary: advisories left-joined to their score rows.

The left join is split in two: score rows (where one advisory can hold a
large share) inner-join the one-row-per-advisory table through a join whose
skewed partitions adaptive execution splits at run time, and advisories without
any score row are added by an anti-join against the *distinct* scored ids,
which partial aggregation has already collapsed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.functions import cvss
from vulnlake.operators.keys import dense_key
from vulnlake.operators.skew import skew_join
from vulnlake.plans.silver import as_of_literal

SUMMARY_COLUMNS = [
    "vulnerability_sk",
    "cve_id",
    "published_at",
    "last_modified_at",
    "description",
    "cvss_version",
    "cvss_vector",
    "base_severity",
    "base_score",
    "exploitability_score",
    "impact_score",
    "attack_vector",
    "attack_complexity",
    "privileges_required",
    "user_interaction",
    "scope",
    "confidentiality_impact",
    "integrity_impact",
    "availability_impact",
    "severity_rank",
    "is_critical",
    "silver_load_timestamp",
]

# Row identity of a summary row: the score row's file and position (null for
# unscored advisories, which are unique per advisory anyway).
ROW_IDENTITY = ["_score_file", "_score_position"]


def summary_order() -> list:
    """Total order of summary rows: advisory id first, then score columns."""
    names = [
        "cve_id",
        "cvss_version",
        "cvss_vector",
        "base_severity",
        "base_score",
        "exploitability_score",
        "impact_score",
        *ROW_IDENTITY,
    ]
    return [F.col(n).asc_nulls_first() for n in names]


def summary_rows(
    bronze_cve: DataFrame, bronze_cvss_rows: DataFrame, as_of: _dt.datetime | None = None
) -> DataFrame:
    """Summary rows without the surrogate key, plus hidden row-identity columns.

    ``bronze_cvss_rows`` must carry ``source_file`` and ``position`` of the
    score row (the bronze score table keeps ``source_file``; position is
    carried by the normaliser).
    """
    advisories = bronze_cve.select(
        "cve_id",
        F.col("published").alias("published_at"),
        F.col("last_modified").alias("last_modified_at"),
        "description",
    )
    scores = bronze_cvss_rows.select(
        "cve_id",
        F.col("version").alias("cvss_version"),
        F.col("vector").alias("cvss_vector"),
        "base_severity",
        F.col("base_score").cast("decimal(3,1)").alias("base_score"),
        F.col("exploitability_score").cast("decimal(4,1)").alias("exploitability_score"),
        F.col("impact_score").cast("decimal(4,1)").alias("impact_score"),
        F.col("source_file").alias("_score_file"),
        F.col("position").alias("_score_position"),
    )
    scored = skew_join(scores, advisories, "cve_id", "inner")
    scored_ids = scores.select("cve_id").distinct()
    unscored = advisories.join(scored_ids, ["cve_id"], "left_anti").select(
        "cve_id",
        "published_at",
        "last_modified_at",
        "description",
        *[F.lit(None).cast(t).alias(n) for n, t in (
            ("cvss_version", "string"),
            ("cvss_vector", "string"),
            ("base_severity", "string"),
            ("base_score", "decimal(3,1)"),
            ("exploitability_score", "decimal(4,1)"),
            ("impact_score", "decimal(4,1)"),
            ("_score_file", "string"),
            ("_score_position", "int"),
        )],
    )
    both = scored.unionByName(unscored)
    vector = F.col("cvss_vector")
    return both.select(
        "*",
        *cvss.metric_code_columns(vector, anchored=False),
        cvss.severity_rank(F.col("base_severity")).alias("severity_rank"),
        (F.col("base_severity") == F.lit("CRITICAL")).alias("is_critical"),
        as_of_literal(as_of).alias("silver_load_timestamp"),
    )


def keyed_summary(bronze_cve: DataFrame, bronze_cvss_rows: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Summary rows numbered 1..n in ``summary_order``; keeps the hidden
    identity columns so downstream keys can reuse the same numbering."""
    rows = summary_rows(bronze_cve, bronze_cvss_rows, as_of)
    return dense_key(rows, summary_order(), "vulnerability_sk")


def vulnerability_summary(
    bronze_cve: DataFrame, bronze_cvss_rows: DataFrame, as_of: _dt.datetime | None = None
) -> DataFrame:
    return keyed_summary(bronze_cve, bronze_cvss_rows, as_of).select(*SUMMARY_COLUMNS)


def repeated_summary_keys(summary: DataFrame) -> DataFrame:
    """Summary rows that break uniqueness of (cve_id, version, vector)."""
    keys = ["cve_id", "cvss_version", "cvss_vector"]
    complete = summary.where(F.col("cve_id").isNotNull() & F.col("cvss_version").isNotNull() & F.col("cvss_vector").isNotNull())
    return complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def single_score_cves(summary: DataFrame) -> DataFrame:
    """Advisories that occur in exactly one summary row."""
    counts = summary.groupBy("cve_id").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") == 1)


def metric_codes(bronze_cvss: DataFrame, anchored: bool) -> DataFrame:
    """The eight metric codes of each distinct non-null vector.

    Vectors are de-duplicated first (hundreds of values), so the regular
    expressions run once per vector, not once per row.
    """
    vectors = bronze_cvss.where(F.col("vector").isNotNull()).select("vector").distinct()
    return vectors.select("vector", *cvss.metric_code_columns(F.col("vector"), anchored=anchored))


def surrogate_keys(summary_frame: DataFrame) -> DataFrame:
    """Dense keys in the order cve_id, version, vector, severity, score."""
    order = [
        F.col(n).asc_nulls_first()
        for n in ("cve_id", "cvss_version", "cvss_vector", "base_severity", "base_score")
    ]
    cols = ["cve_id", "cvss_version", "cvss_vector", "base_severity", "base_score"]
    tie_break = [F.col(n).asc_nulls_first() for n in ROW_IDENTITY if n in summary_frame.columns]
    keyed = dense_key(summary_frame.select(*cols, *[c for c in ROW_IDENTITY if c in summary_frame.columns]), order + tie_break, "row_key")
    return keyed.select("row_key", *cols)
