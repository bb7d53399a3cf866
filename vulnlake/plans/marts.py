"""Dashboard and exploration queries over bronze and the gold star schema.

Top-k reports end in ``orderBy(...).limit(n)``, which Spark plans as a
per-partition top-k followed by a merge of at most n rows per partition
(``TakeOrderedAndProject``); no full sort of the input happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.functions import cvss, text
from vulnlake.functions.timestamps import iso_timestamp
from vulnlake.operators.skew import skew_join


def _scored_facts(fact: DataFrame, severity: DataFrame) -> DataFrame:
    """Facts with a severity row (inner join against the 5-row lookup)."""
    return fact.join(F.broadcast(severity), ["severity_key"], "inner")


def dashboard_kpis(fact: DataFrame, severity: DataFrame) -> DataFrame:
    """Scored vulnerabilities, critical and high counts, average base score."""
    joined = _scored_facts(fact, severity)
    total = F.count(F.lit(1))
    # Scores have one decimal. Hundredths of their mean, rounded half up once, in whole numbers.
    tenths, scored = F.sum((F.col("base_score") * 10).cast("bigint")), F.count("base_score")
    half_up = F.when(scored > 0, F.floor((tenths * 20 + scored) / F.nullif(scored * 2, F.lit(0))))
    return joined.agg(
        total.cast("bigint").alias("total_vulnerabilities"),
        F.when(total > 0, F.sum(F.when(F.col("severity_name") == "CRITICAL", 1).otherwise(0))).cast("bigint").alias(
            "critical_count"
        ),
        F.when(total > 0, F.sum(F.when(F.col("severity_name") == "HIGH", 1).otherwise(0))).cast("bigint").alias(
            "high_count"
        ),
        (half_up / 100).alias("avg_base_score"),
    )


def severity_distribution(fact: DataFrame, severity: DataFrame) -> DataFrame:
    """Scored vulnerabilities per severity, most severe first."""
    joined = _scored_facts(fact, severity).where(F.col("severity_name").isin(*cvss.SEVERITY_ORDER))
    counts = joined.groupBy("severity_name", "severity_rank").agg(F.count(F.lit(1)).cast("bigint").alias("vuln_count"))
    return counts.orderBy(F.col("severity_rank").desc(), F.col("severity_name").asc())


def top_vulnerabilities(fact: DataFrame, dim: DataFrame, severity: DataFrame, n: int = 20) -> DataFrame:
    """Highest-scoring vulnerabilities, newest first among equal scores."""
    joined = (
        fact.join(dim.select("dim_cve_key", "cve_id", "published_at"), ["dim_cve_key"], "inner")
        .join(F.broadcast(severity.select("severity_key", "severity_name")), ["severity_key"], "inner")
    )
    return top_scored(joined, n)


def top_scored(joined: DataFrame, n: int = 20) -> DataFrame:
    """Top n of scored rows carrying cve_id, published_at, scores and severity_name."""
    ordered = joined.orderBy(
        F.col("base_score").desc_nulls_last(),
        F.col("impact_score").desc_nulls_last(),
        F.col("published_at").desc_nulls_last(),
        F.col("cve_id").asc_nulls_last(),
        F.col("exploitability_score").asc_nulls_last(),
        F.col("severity_name").asc_nulls_last(),
    )
    return ordered.limit(n).select(
        "cve_id", "published_at", "base_score", "exploitability_score", "impact_score", "severity_name"
    )


def spotlight(bronze_cve: DataFrame, bronze_cvss: DataFrame, n: int = 50) -> DataFrame:
    """Scored advisories by base score, most recently modified first."""
    joined = skew_join(
        bronze_cvss.select(
            "cve_id", "vector", "version", "base_severity", "base_score", "exploitability_score", "impact_score"
        ),
        bronze_cve.select("cve_id", "published", "last_modified", "description"),
        "cve_id",
        "inner",
    )
    ordered = joined.orderBy(
        F.col("base_score").desc_nulls_last(),
        F.col("last_modified").desc_nulls_last(),
        *[
            F.col(c).asc_nulls_last()
            for c in ("cve_id", "vector", "version", "base_severity", "exploitability_score", "impact_score")
        ],
    )
    return ordered.limit(n).select(
        "cve_id",
        "published",
        "last_modified",
        "description",
        "vector",
        "version",
        "base_severity",
        "base_score",
        "exploitability_score",
        "impact_score",
    )


def recent_modified(bronze_cve: DataFrame, n: int = 10) -> DataFrame:
    """The n most recently modified advisories."""
    ordered = bronze_cve.orderBy(F.col("last_modified").desc_nulls_last(), F.col("cve_id").asc())
    return ordered.limit(n).select("cve_id", "last_modified")


def severity_mix(bronze_cvss: DataFrame) -> DataFrame:
    """Score rows per stored severity label (null and case kept)."""
    counts = bronze_cvss.groupBy("base_severity").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("base_severity").asc_nulls_last())


def tag_coverage(bronze_refs: DataFrame, n: int = 50) -> DataFrame:
    """The n most frequent whole tag strings."""
    counts = bronze_refs.groupBy("tags").agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
    return counts.orderBy(F.col("record_count").desc(), F.col("tags").asc()).limit(n)


def reference_tags(bronze_refs: DataFrame) -> DataFrame:
    """One row per (reference row, distinct tag in it)."""
    return bronze_refs.select("cve_id", F.explode(text.tag_set(F.col("tags"))).alias("tag"))


def tag_coverage_per_tag(bronze_refs: DataFrame) -> DataFrame:
    """References and distinct advisories per individual tag.

    One aggregation chain: count reference rows per (tag, advisory), then per
    tag sum those counts (each row carries a tag at most once) and count the
    advisories. Both steps are partially aggregated on the map side.
    """
    per_pair = reference_tags(bronze_refs).groupBy("tag", "cve_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_pair.groupBy("tag").agg(
        F.sum("_rows").cast("bigint").alias("reference_count"),
        F.count(F.lit(1)).cast("bigint").alias("advisory_count"),
    )


def cvss_versions(bronze_cvss: DataFrame) -> DataFrame:
    """Distinct CVSS versions, ascending with null last."""
    return bronze_cvss.select("version").distinct().orderBy(F.col("version").asc_nulls_last())


def summary_peek(summary: DataFrame, n: int = 10) -> DataFrame:
    """Any n summary rows, without ordering."""
    return summary.limit(n)


def inspect_advisory(records: DataFrame, cve_id: str) -> DataFrame:
    """Every landed copy of one advisory with status, score and reference count."""
    cve = F.col("cve")
    metrics = cve.getField("metrics")
    copies = records.where(cve.getField("id") == F.lit(cve_id)).dropDuplicates(["source_file", "landed_at", "position"])
    entry = cvss.chosen_entry(metrics)
    has = cvss.has_entry(metrics)
    return copies.select(
        "source_file",
        "landed_at",
        "position",
        iso_timestamp(cve.getField("lastModified")).alias("last_modified"),
        cve.getField("vulnStatus").alias("vuln_status"),
        F.when(has, entry.getField("cvssData").getField("baseScore")).alias("base_score"),
        F.when(has, entry.getField("cvssData").getField("baseSeverity")).alias("base_severity"),
        text.size_or_zero(cve.getField("references")).cast("int").alias("reference_count"),
    )


def tagged_spotlight(
    bronze_cve: DataFrame, bronze_cvss: DataFrame, bronze_refs: DataFrame, tags=("Exploit", "Patch"), n: int = 50
) -> DataFrame:
    """Spotlight restricted to advisories with an exploit or patch reference.

    An advisory qualifies when one of its bronze reference rows carries one
    of ``tags`` (trimmed, case ignored). The qualifying ids are found with a
    distinct projection (partially aggregated) and applied as a semi-join
    before the top-k.
    """
    wanted = [t.lower() for t in tags]
    tagged = reference_tags(bronze_refs).where(F.lower(F.col("tag")).isin(*wanted)).select("cve_id").distinct()
    return spotlight(bronze_cve.join(tagged, ["cve_id"], "left_semi"), bronze_cvss, n)


# Meaning of each one-letter value of the eight CVSS v3 base metrics.
METRIC_VALUE_LABELS = {
    "AV": {"N": "Network", "A": "Adjacent", "L": "Local", "P": "Physical"},
    "AC": {"L": "Low", "H": "High"},
    "PR": {"N": "None", "L": "Low", "H": "High"},
    "UI": {"N": "None", "R": "Required"},
    "S": {"U": "Unchanged", "C": "Changed"},
    "C": {"N": "None", "L": "Low", "H": "High"},
    "I": {"N": "None", "L": "Low", "H": "High"},
    "A": {"N": "None", "L": "Low", "H": "High"},
}


def attack_surface_mix(advisory_vectors: DataFrame) -> DataFrame:
    """Advisories per base metric and value of their current vector.

    Input: one row per advisory with its current ``vector`` (null when
    unscored). Codes are read as whole vector components; each advisory
    counts once per metric. Unknown or missing values are labelled
    'unknown'.
    """
    scored = advisory_vectors.where(F.col("vector").isNotNull())
    codes = scored.select(
        "cve_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(code).alias("metric"), cvss.metric_code(F.col("vector"), code, anchored=True).alias("value"))
                    for code, _ in cvss.METRIC_COLUMNS
                ]
            )
        ).alias("m"),
    ).select("cve_id", F.col("m.metric").alias("metric"), F.col("m.value").alias("value"))
    label = F.lit("unknown")
    for metric, values in METRIC_VALUE_LABELS.items():
        for value, name in values.items():
            label = F.when((F.col("metric") == metric) & (F.col("value") == value), F.lit(name)).otherwise(label)
    counted = codes.groupBy("metric", "value").agg(F.count(F.lit(1)).cast("bigint").alias("advisories"))
    return counted.select("metric", "value", label.alias("meaning"), "advisories")
