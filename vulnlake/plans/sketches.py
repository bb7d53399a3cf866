"""Bounded-memory estimates and reproducible samples.

* distinct advisories per tag use HyperLogLog sketches, merged across tasks;
  each has a bounded size whatever the number of advisories, and small counts
  are kept as single hashes, so they come out exact;
* score quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``) with 10,000 accuracy, i.e. rank error 1e-4,
  returning values that occur in the data;
* the stratified sample keeps each advisory independently with the given
  probability using a hash of (seed, advisory id), so the sample does not
  depend on partitioning or task order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.plans import enrichment, marts

# Logarithm of the number of buckets of a sketch; 16 gives a standard error of about 0.4%.
SKETCH_BUCKETS_LOG = 16
QUANTILE_ACCURACY = 10_000


def approx_distinct_advisories_per_tag(bronze_refs: DataFrame) -> DataFrame:
    tagged = marts.reference_tags(bronze_refs)
    return tagged.groupBy("tag").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cve_id", SKETCH_BUCKETS_LOG)).cast("double").alias("approx_advisories")
    )


def approx_score_quantiles(bronze_cvss: DataFrame) -> DataFrame:
    scored = bronze_cvss.where(F.col("base_score").isNotNull())
    q = F.percentile_approx("base_score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    grouped = scored.groupBy("version").agg(F.count(F.lit(1)).cast("bigint").alias("scores"), q.alias("_q"))
    return grouped.select(
        "version",
        "scores",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_vendors(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Vendors named by at least ``min_share`` of advisories (estimated)."""
    products = enrichment.vulnerable_products(records).select("cve_id", "vendor").where(F.col("vendor").isNotNull())
    per_vendor = products.groupBy("vendor").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cve_id", SKETCH_BUCKETS_LOG)).cast("double").alias("approx_advisories")
    )
    total = enrichment.advisories(records).agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    scalar_join = per_vendor.withColumn("_one", F.lit(1)).join(F.broadcast(total), ["_one"], "inner")
    return scalar_join.where(
        F.col("approx_advisories") >= F.lit(min_share) * F.col("_total")
    ).select("vendor", "approx_advisories")


def bernoulli_keep(key, fraction: float, seed: int):
    """Deterministic per-key coin with success probability ``fraction``."""
    bits = F.xxhash64(F.lit(int(seed)), key).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return (bits.cast("double") / F.lit(float(2**63))) < F.lit(float(fraction))


def stratified_sample_by_severity(records: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each advisory kept with probability ``fraction``, labelled by severity.

    The same coin is used in every stratum, so each stratum is sampled at
    the same rate; the coin depends only on (seed, advisory id).
    """
    rows = enrichment.advisories(records).select(
        "cve_id", enrichment.severity_label(F.col("base_severity")).alias("severity")
    )
    return rows.where(bernoulli_keep(F.col("cve_id"), fraction, seed))
