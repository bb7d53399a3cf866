"""Gold star schema: advisory and CVSS-characteristics dimensions, a severity
lookup and the score fact.

One numbering serves three keys. The summary is numbered once in its total
order (advisory id first); because that order starts with the advisory id,
the same number is a valid ``dim_cve_key`` for the dimension row and a valid
``fact_vuln_score_key`` for the fact row, and the fact's link to the
advisory dimension is the smallest number of its advisory (a grouped
minimum, partially aggregated). This saves two global numberings and the
fact-to-dimension shuffle join on advisory id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnlake.functions.cvss import SEVERITY_RANKS, SEVERITY_SCALE
from vulnlake.operators.keys import dense_key
from vulnlake.operators.skew import skew_join
from vulnlake.session import DEFAULT_AS_OF

CHARACTERISTIC_COLUMNS = [
    "cvss_version",
    "cvss_vector",
    "attack_vector",
    "attack_complexity",
    "privileges_required",
    "user_interaction",
    "scope",
    "base_severity",
    "is_critical",
    "confidentiality_impact",
    "integrity_impact",
    "availability_impact",
]
DIM_CVE_COLUMNS = ["dim_cve_key", "cve_id", "published_at", "last_modified_at", "description", "gold_load_timestamp"]
DIM_CVSS_COLUMNS = ["cvss_characteristic_key", *CHARACTERISTIC_COLUMNS, "is_critical_1", "gold_load_timestamp"]
DIM_SEVERITY_COLUMNS = ["severity_key", "severity_name", "severity_rank", "min_score", "max_score"]
FACT_COLUMNS = [
    "fact_vuln_score_key",
    "dim_cve_key",
    "cvss_characteristic_key",
    "severity_key",
    "base_score",
    "exploitability_score",
    "impact_score",
    "gold_load_timestamp",
]


def gold_timestamp(as_of: _dt.datetime | None):
    """The run time as a zoned timestamp (session zone is UTC)."""
    return F.lit(as_of or DEFAULT_AS_OF).cast("timestamp_ntz").cast("timestamp")


def dim_cve(keyed_summary: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """One dimension row per summary row, numbered in advisory-id order."""
    return keyed_summary.select(
        F.col("vulnerability_sk").alias("dim_cve_key"),
        "cve_id",
        "published_at",
        "last_modified_at",
        "description",
        gold_timestamp(as_of).alias("gold_load_timestamp"),
    )


def repeated_dim_cve_ids(dim: DataFrame) -> DataFrame:
    """Advisory ids with more than one dimension row (the fan-out hazard)."""
    return dim.groupBy("cve_id").agg(F.count(F.lit(1)).alias("dimension_rows")).where(F.col("dimension_rows") > 1)


def dim_cvss_characteristics(summary: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Distinct characteristic tuples numbered by vector, then version.

    The distinct step is a hash aggregate with partial aggregation; the
    result has one row per distinct (version, vector, severity) and is tiny
    compared with the summary.
    """
    tuples = summary.select(*CHARACTERISTIC_COLUMNS).distinct()
    order = [
        F.coalesce(F.col("cvss_vector"), F.lit("")).asc(),
        F.coalesce(F.col("cvss_version"), F.lit("")).asc(),
        *[F.col(c).asc_nulls_first() for c in CHARACTERISTIC_COLUMNS],
    ]
    keyed = dense_key(tuples, order, "cvss_characteristic_key")
    return keyed.select(
        "cvss_characteristic_key",
        *CHARACTERISTIC_COLUMNS,
        F.col("is_critical").alias("is_critical_1"),
        gold_timestamp(as_of).alias("gold_load_timestamp"),
    )


def dim_severity(spark: SparkSession) -> DataFrame:
    """Severity lookup: key, name, rank and score range of the CVSS scale.

    Keys run 1..5 in dashboard order (most severe first); ranks follow the
    summary's severity rank (NONE is 0).
    """
    ranks = dict(SEVERITY_RANKS)
    rows = [
        (key, name, ranks.get(name, 0), low, high)
        for key, (name, low, high) in enumerate(SEVERITY_SCALE, start=1)
    ]
    schema = T.StructType(
        [
            T.StructField("severity_key", T.IntegerType()),
            T.StructField("severity_name", T.StringType()),
            T.StructField("severity_rank", T.IntegerType()),
            T.StructField("min_score", T.DoubleType()),
            T.StructField("max_score", T.DoubleType()),
        ]
    )
    df = spark.createDataFrame(rows, schema)
    return df.select(
        "severity_key",
        "severity_name",
        "severity_rank",
        F.col("min_score").cast("decimal(3,1)").alias("min_score"),
        F.col("max_score").cast("decimal(3,1)").alias("max_score"),
    )


def unmatched_severities(scores: DataFrame, severity: DataFrame) -> DataFrame:
    """Stored severities, null included, that find no row in the severity lookup."""
    counts = scores.groupBy("base_severity").agg(F.count(F.lit(1)).alias("score_rows"))
    return counts.join(severity, F.col("base_severity") == F.col("severity_name"), "left_anti")


def fact_vulnerability_scores(
    keyed_summary: DataFrame,
    characteristics: DataFrame,
    severity: DataFrame,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """One fact row per summary row, linked to the three dimensions.

    * advisory: the smallest dimension key of the advisory (a grouped
      minimum over the shared numbering, so no join against the dimension),
      joined back through a skew-splittable join so a hot advisory is
      spread over several tasks;
    * characteristics: equal version and vector (null never matches) and
      severity (null matches null); the characteristics frame has one row
      per distinct tuple, and adaptive execution broadcasts it when small;
    * severity: exact, case-sensitive name match against the 5-row lookup,
      always broadcast.
    """
    first_key = keyed_summary.groupBy("cve_id").agg(F.min("vulnerability_sk").alias("dim_cve_key"))
    chars = characteristics.select(
        F.col("cvss_characteristic_key"),
        F.col("cvss_version").alias("_c_version"),
        F.col("cvss_vector").alias("_c_vector"),
        F.col("base_severity").alias("_c_severity"),
    )
    sev = severity.select("severity_key", F.col("severity_name").alias("_s_name"))
    joined = (
        skew_join(keyed_summary, first_key, "cve_id", "left")
        .join(
            chars,
            (F.col("cvss_version") == F.col("_c_version"))
            & (F.col("cvss_vector") == F.col("_c_vector"))
            & F.col("base_severity").eqNullSafe(F.col("_c_severity")),
            "left",
        )
        .join(F.broadcast(sev), F.col("base_severity") == F.col("_s_name"), "left")
    )
    return joined.select(
        F.col("vulnerability_sk").alias("fact_vuln_score_key"),
        "dim_cve_key",
        "cvss_characteristic_key",
        "severity_key",
        "base_score",
        "exploitability_score",
        "impact_score",
        gold_timestamp(as_of).alias("gold_load_timestamp"),
    )


def characteristic_tuples(summary: DataFrame) -> DataFrame:
    """Distinct characteristic tuples of the summary, without keys."""
    return summary.select(*CHARACTERISTIC_COLUMNS).distinct()


def scored_fact_rows(summary: DataFrame, severity: DataFrame) -> DataFrame:
    """Fact rows joined to their severity row, for reports that need no keys.

    Every fact row is one summary row; its severity key is the lookup of
    the summary row's severity, and its advisory-dimension row carries the
    summary row's own advisory id and publication time. Reports that read
    only these columns therefore skip the surrogate-key numbering and the
    fact-to-dimension joins (join elimination); the result is the same as
    joining the stored fact to its dimensions.
    """
    sev = severity.select("severity_key", "severity_name", "severity_rank")
    return summary.select(
        "cve_id", "published_at", "base_severity", "base_score", "exploitability_score", "impact_score"
    ).join(F.broadcast(sev), F.col("base_severity") == F.col("severity_name"), "inner")


def fact_fanout_counts(summary: DataFrame, characteristics: DataFrame) -> DataFrame:
    """Per advisory, the fact rows the unguarded dimension joins would make.

    For an advisory with n summary rows, every summary row s matches n
    advisory-dimension rows and max(1, m(s)) characteristics rows, where
    m(s) counts characteristics rows equal in version and vector. The count
    is computed from grouped counts; the rows themselves are never built.
    """
    per_pair = (
        characteristics.where(F.col("cvss_version").isNotNull() & F.col("cvss_vector").isNotNull())
        .groupBy("cvss_version", "cvss_vector")
        .agg(F.count(F.lit(1)).alias("_matches"))
    )
    rows = summary.select("cve_id", "cvss_version", "cvss_vector").join(
        per_pair, ["cvss_version", "cvss_vector"], "left"
    )
    per_cve = rows.groupBy("cve_id").agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.sum(F.greatest(F.coalesce(F.col("_matches"), F.lit(0)), F.lit(1)).cast("bigint")).alias("_char_rows"),
    )
    return per_cve.select(
        "cve_id",
        F.col("summary_rows").cast("bigint").alias("summary_rows"),
        (F.col("summary_rows") * F.col("_char_rows")).cast("bigint").alias("reference_fact_rows"),
    )
