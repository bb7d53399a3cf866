"""Published jobs: one function per query, each taking (spark, root).

``root`` is the folder holding the landed tables. Every job reads the whole
tables it needs and returns a DataFrame; jobs that load a table write it and
return it as stored. Parameters (run time, limits, thresholds) are keyword
arguments with the documented defaults.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions import cvss
from vulnlake.operators import components
from vulnlake.plans import (
    assessments,
    bronze,
    dashboards,
    enrichment,
    history,
    landing,
    loading,
    marts,
    models,
    normalize,
    quality,
    rebuild,
    refresh,
    schedule,
    search,
    silver,
    sketches,
    star,
    summary,
    teams,
)
from vulnlake.session import DEFAULT_AS_OF, input_identity, prepare, work_root
from vulnlake.sources import catalog, tables

# Advisory inspected by default: the one re-sent with every change.
DEFAULT_INSPECT_ID = "CVE-2021-90000"


def _records(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.cve_records(spark, root)


def _stored(spark: SparkSession, root: str, name: str, rows: DataFrame) -> DataFrame:
    """Write a table and return it as stored.

    Layer tables pass through their declared columns and types. Each folder of
    landed tables has tables of its own; loading it again replaces them.
    """
    source = hashlib.sha256(root.encode()).hexdigest()[:16]
    path = os.path.join(work_root(spark), "tables-" + source, name)
    if name in refresh.CATALOG_NAMES:
        rows = catalog.conform(rows, *refresh.CATALOG_NAMES[name])
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _folder(spark: SparkSession, records: DataFrame, name: str) -> str:
    """Where a job keeps several tables of its own, apart for each set of landed files."""
    return os.path.join(work_root(spark), f"{name}-{input_identity(records)}")


# --- normalise ------------------------------------------------------------


def normalize_cve_rows(spark: SparkSession, root: str) -> DataFrame:
    """Advisory rows of every landed element with valid timestamps."""
    return normalize.normalize_cve_rows(_records(spark, root))


def normalize_cvss_rows(spark: SparkSession, root: str) -> DataFrame:
    """The preferred CVSS v3 entry of every landed element."""
    return normalize.normalize_cvss_rows(_records(spark, root))


def normalize_reference_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per reference of every landed element."""
    return normalize.normalize_reference_rows(_records(spark, root))


# --- bronze ---------------------------------------------------------------


def load_bronze_cve(spark: SparkSession, root: str) -> DataFrame:
    """Bronze advisory table after upserting every landing in order."""
    return _stored(spark, root, "bronze_cve", bronze.load_bronze_cve(_records(spark, root)))


def bronze_cvss_state(spark: SparkSession, root: str) -> DataFrame:
    """Bronze score table after every landing replaced its file's rows."""
    return _stored(spark, root, "bronze_cvss", bronze.bronze_cvss_state(_records(spark, root)))


def bronze_reference_state(spark: SparkSession, root: str) -> DataFrame:
    """Bronze reference table after every landing replaced its file's rows."""
    return _stored(spark, root, "bronze_references", bronze.bronze_reference_state(_records(spark, root)))


def bronze_load_stats(spark: SparkSession, root: str) -> DataFrame:
    """Batch size and bronze total after each landing, in load order."""
    return bronze.bronze_load_stats(_records(spark, root))


# --- silver ---------------------------------------------------------------


def silver_cve_latest_batch(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Bronze advisories of the newest ingestion day, stamped with the run time."""
    batch = silver.silver_cve_latest_batch(silver.newest_day_bronze(_records(spark, root)), as_of)
    return _stored(spark, root, "silver_cve_latest_batch", batch)


def silver_cvss_latest_batch(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Bronze score rows of the newest batch date in the file names."""
    batch = silver.silver_cvss_latest_batch(bronze.bronze_cvss_state(_records(spark, root)), as_of)
    return _stored(spark, root, "silver_cvss_latest_batch", batch)


def silver_references_latest_batch(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Bronze reference rows of the newest batch date in the file names."""
    batch = silver.silver_references_latest_batch(bronze.bronze_reference_state(_records(spark, root)), as_of)
    return _stored(spark, root, "silver_references_latest_batch", batch)


def silver_window_reload(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Reload window of the silver advisory table replaced by the newest batch."""
    records = _records(spark, root)
    target = silver.stand_in_target(normalize.normalize_cve_rows(records))
    batch = silver.silver_cve_latest_batch(silver.newest_day_bronze(records), as_of)
    return _stored(spark, root, "silver_window_reload", silver.silver_window_reload(target, batch, as_of, days))


def silver_batch_keyed_reload(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Only the re-run batch day of the silver advisory table replaced."""
    records = _records(spark, root)
    target = silver.stand_in_target(normalize.normalize_cve_rows(records))
    reloaded = silver.silver_batch_keyed_reload(target, silver.newest_day_bronze(records), as_of)
    return _stored(spark, root, "silver_batch_keyed_reload", reloaded)


def scheduled_silver_runs(spark: SparkSession, root: str, days: int = schedule.RELOAD_DAYS) -> DataFrame:
    """What every daily silver run since the first landing deleted and inserted."""
    records = _records(spark, root)
    return schedule.backfill_silver(spark, records, _folder(spark, records, "schedule"), days)


def recent_load_flag(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Silver rows flagged when loaded within the reload window."""
    return silver.recent_load_flag(normalize.normalize_cve_rows(_records(spark, root)), as_of, days)


# --- summary and star -------------------------------------------------------


def _keyed_summary(spark: SparkSession, root: str, as_of: _dt.datetime) -> DataFrame:
    records = _records(spark, root)
    return summary.keyed_summary(bronze.load_bronze_cve(records), bronze.bronze_cvss_rows(records), as_of)


def _summary_rows(spark: SparkSession, root: str, as_of: _dt.datetime) -> DataFrame:
    records = _records(spark, root)
    return summary.summary_rows(bronze.load_bronze_cve(records), bronze.bronze_cvss_rows(records), as_of)


def vulnerability_summary(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every bronze advisory left-joined to its score rows, decoded and ranked."""
    return _stored(spark, root, "vulnerability_summary", _keyed_summary(spark, root, as_of).select(*summary.SUMMARY_COLUMNS))


def validated_summary_load(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The scored summary loaded under its constraints, every row with the rule it breaks.

    Rows that break none make the table ``accepted_summary``, the others
    ``summary_quarantine``; ``summary_rule_counts`` has the rows of each rule.
    """
    checked = _stored(spark, root, "checked_summary", quality.with_broken_rule(vulnerability_summary(spark, root, as_of)))
    passed = F.col("broken_rule").isNull()
    accepted = catalog.conform(checked.where(passed).drop("broken_rule"), *refresh.CATALOG_NAMES["vulnerability_summary"])
    _stored(spark, root, "accepted_summary", accepted)
    _stored(spark, root, "summary_quarantine", checked.where(~passed))
    _stored(spark, root, "summary_rule_counts", checked.groupBy("broken_rule").agg(F.count(F.lit(1)).alias("row_count")))
    return checked.select(
        "cve_id", "published_at", "last_modified_at", "cvss_version", "cvss_vector", "base_severity",
        "base_score", "exploitability_score", "impact_score", "broken_rule",
    )


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows repeating (advisory, CVSS version, vector)."""
    return summary.repeated_summary_keys(_summary_rows(spark, root, DEFAULT_AS_OF))


def single_score_cves(spark: SparkSession, root: str) -> DataFrame:
    """Advisories that occur in exactly one summary row."""
    return summary.single_score_cves(_summary_rows(spark, root, DEFAULT_AS_OF))


def summary_peek(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A handful of summary rows, unordered."""
    return marts.summary_peek(_keyed_summary(spark, root, DEFAULT_AS_OF).select(*summary.SUMMARY_COLUMNS), n)


def metric_codes_reference(spark: SparkSession, root: str) -> DataFrame:
    """Metric codes per distinct vector, decoded with unanchored patterns."""
    return summary.metric_codes(bronze.bronze_cvss_state(_records(spark, root)), anchored=False)


def metric_codes_anchored(spark: SparkSession, root: str) -> DataFrame:
    """Metric codes per distinct vector, matched only as whole components."""
    return summary.metric_codes(bronze.bronze_cvss_state(_records(spark, root)), anchored=True)


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense deterministic keys for summary rows in a stated total order."""
    return summary.surrogate_keys(_summary_rows(spark, root, DEFAULT_AS_OF))


def _star(spark: SparkSession, root: str, as_of: _dt.datetime):
    keyed = _keyed_summary(spark, root, as_of)
    chars = star.dim_cvss_characteristics(keyed, as_of)
    severity = star.dim_severity(spark)
    fact = star.fact_vulnerability_scores(keyed, chars, severity, as_of)
    return keyed, chars, severity, fact


def dim_cve(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gold advisory dimension, one row per summary row."""
    return _stored(spark, root, "dim_cve", star.dim_cve(_keyed_summary(spark, root, as_of), as_of))


def dim_cvss_characteristics(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gold dimension of distinct CVSS characteristic tuples."""
    characteristics = star.dim_cvss_characteristics(_summary_rows(spark, root, as_of), as_of)
    return _stored(spark, root, "dim_cvss_characteristics", characteristics)


def dim_severity(spark: SparkSession, root: str) -> DataFrame:
    """Gold severity lookup; stored severities that match none of its rows are
    written beside it as ``unmatched_severities``."""
    severity = star.dim_severity(spark)
    scores = bronze.bronze_cvss_state(_records(spark, root))
    _stored(spark, root, "unmatched_severities", star.unmatched_severities(scores, severity))
    return _stored(spark, root, "dim_severity", severity)


def fact_vulnerability_scores(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gold fact table, one row per summary row."""
    return _stored(spark, root, "fact_vulnerability_scores", _star(spark, root, as_of)[3])


def fact_fanout_counts(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fact rows the unguarded dimension joins would produce, per advisory."""
    rows = _summary_rows(spark, root, as_of)
    return star.fact_fanout_counts(rows, star.characteristic_tuples(rows))


def _scored_facts(spark: SparkSession, root: str, as_of: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    severity = star.dim_severity(spark)
    return star.scored_fact_rows(_summary_rows(spark, root, as_of), severity), severity


def dashboard_kpis(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Headline numbers over the star schema."""
    scored, severity = _scored_facts(spark, root, as_of)
    return marts.dashboard_kpis(scored.drop("severity_name", "severity_rank"), severity)


def severity_distribution(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Scored vulnerabilities per severity, in severity order."""
    scored, severity = _scored_facts(spark, root, as_of)
    return marts.severity_distribution(scored.drop("severity_name", "severity_rank"), severity)


def top_vulnerabilities(
    spark: SparkSession, root: str, n: int = 20, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Highest-scoring vulnerabilities over the star schema."""
    scored, _ = _scored_facts(spark, root, as_of)
    return marts.top_scored(scored, n)


# --- exploration -------------------------------------------------------------


def spotlight(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Scored advisories by base score, most recently modified first."""
    records = _records(spark, root)
    return marts.spotlight(bronze.load_bronze_cve(records), bronze.bronze_cvss_state(records), n)


def recent_modified(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The most recently modified bronze advisories."""
    return marts.recent_modified(bronze.load_bronze_cve(_records(spark, root)), n)


def severity_mix(spark: SparkSession, root: str) -> DataFrame:
    """Bronze score rows per stored severity label."""
    return marts.severity_mix(bronze.bronze_cvss_state(_records(spark, root)))


def tag_coverage(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Most frequent whole tag strings among bronze references."""
    return marts.tag_coverage(bronze.bronze_reference_state(_records(spark, root)), n)


def tag_coverage_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """References and advisories per individual tag."""
    return marts.tag_coverage_per_tag(bronze.bronze_reference_state(_records(spark, root)))


def cvss_versions(spark: SparkSession, root: str) -> DataFrame:
    """CVSS versions present among bronze score rows."""
    return marts.cvss_versions(bronze.bronze_cvss_state(_records(spark, root)))


def inspect_advisory(spark: SparkSession, root: str, cve_id: str = DEFAULT_INSPECT_ID) -> DataFrame:
    """Every landed copy of one advisory, end to end."""
    return marts.inspect_advisory(_records(spark, root), cve_id)


# --- quality -------------------------------------------------------------------


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Advisory ids repeated inside one landing."""
    return quality.primary_key_violations(normalize.normalize_cve_rows(_records(spark, root)))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Bronze advisories missing a publication or modification time.

    Their rows are set aside in the table ``incomplete_advisories``; the others
    make the table ``complete_advisories``.
    """
    complete, incomplete = quality.split_not_null(load_bronze_cve(spark, root))
    _stored(spark, root, "complete_advisories", complete)
    return quality.not_null_violations(_stored(spark, root, "incomplete_advisories", incomplete))


def orphan_scores(spark: SparkSession, root: str) -> DataFrame:
    """Bronze score rows without a bronze advisory."""
    records = _records(spark, root)
    return quality.orphan_scores(bronze.bronze_cvss_state(records), bronze.load_bronze_cve(records))


def cve_id_format_check(spark: SparkSession, root: str) -> DataFrame:
    """Landed advisory ids that are not well formed."""
    return quality.cve_id_format_check(normalize.normalize_cve_rows(_records(spark, root)))


def monotonic_last_modified_check(spark: SparkSession, root: str) -> DataFrame:
    """Landed copies whose modification time goes backwards."""
    return quality.monotonic_last_modified_check(normalize.normalize_cve_rows(_records(spark, root)))


def cvss_score_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Stored scores disagreeing with the CVSS v3.1 equations."""
    return quality.cvss_score_consistency(normalize.normalize_cvss_rows(_records(spark, root)))


def duplicate_element_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed copy of a file: rows, elements, repeats and id problems."""
    return quality.duplicate_element_report(_records(spark, root))


# --- landing -------------------------------------------------------------------


def batch_date_from_file_name(spark: SparkSession, root: str) -> DataFrame:
    """Batch and window dates encoded in every landed file name."""
    return landing.file_windows(_records(spark, root))


def window_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days no landed fetch window covered."""
    return landing.window_coverage_gaps(_records(spark, root))


def landing_freshness(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age of the newest data in each landed source."""
    prepare(spark)
    return landing.landing_freshness(
        tables.cve_records(spark, root),
        tables.feed_documents(spark, root),
        tables.exploit_scores(spark, root),
        tables.exploited_catalog(spark, root),
        as_of,
    )


def late_elements(spark: SparkSession, root: str, max_delay_days: int = 2) -> DataFrame:
    """Elements published before their window or landed long after it."""
    return landing.late_elements(normalize.normalize_cve_rows(_records(spark, root)), max_delay_days)


def land_publication_window(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Advisories published in the fetch window ending at the run time, landed as one batch named after it."""
    records = _records(spark, root)
    landing.write_window_batch(records, _folder(spark, records, "landing"), as_of, days)
    return landing.land_publication_window(records, as_of, days)


def pick_latest_landed_file(spark: SparkSession, root: str) -> DataFrame:
    """The raw document to normalise next."""
    prepare(spark)
    return landing.pick_latest_landed_file(tables.feed_documents(spark, root))


def parse_landing_documents(spark: SparkSession, root: str) -> DataFrame:
    """Advisory elements of every parsable raw fetch response."""
    prepare(spark)
    return landing.parse_landing_documents(tables.feed_documents(spark, root)).drop("modified_at")


def landing_document_checks(spark: SparkSession, root: str) -> DataFrame:
    """Parse status, element count and truncation of every raw document."""
    prepare(spark)
    return landing.landing_document_checks(tables.feed_documents(spark, root))


def normalize_latest_file(spark: SparkSession, root: str) -> DataFrame:
    """Advisory rows of the newest landing, one per advisory id.

    Loads the landing into the three bronze tables; the number of its advisories
    and of all in bronze is kept in the table ``latest_file_counts``.
    """
    records = _records(spark, root)
    folder = _folder(spark, records, "latest-file")
    counts = refresh.load_latest_file(spark, folder, records)
    report = [(counts["batch_cves"], counts["bronze_total"])]
    _stored(spark, root, "latest_file_counts", spark.createDataFrame(report, "batch_cves bigint, bronze_total bigint"))
    return refresh.bronze_tables(spark, folder)["bronze_cve"]


# --- enrichment ------------------------------------------------------------------


def latest_exploit_score(spark: SparkSession, root: str) -> DataFrame:
    """Newest exploit-probability snapshot per advisory."""
    prepare(spark)
    return enrichment.latest_exploit_score(tables.exploit_scores(spark, root))


def exploit_score_jumps(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Sharp rises of exploit probability between consecutive snapshots."""
    prepare(spark)
    return enrichment.exploit_score_jumps(tables.exploit_scores(spark, root), threshold)


def catalog_due_tracking(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Remediation deadlines of known-exploited advisories at the run date."""
    records = _records(spark, root)
    return enrichment.catalog_due_tracking(
        tables.exploited_catalog(spark, root), bronze.load_bronze_cve(records), as_of
    )


def catalog_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Known-exploited advisories missing from the landed feed."""
    records = _records(spark, root)
    return enrichment.catalog_feed_gaps(tables.exploited_catalog(spark, root), bronze.load_bronze_cve(records))


def exploited_backlog(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """High-scoring advisories known or reported exploited."""
    return enrichment.exploited_backlog(_records(spark, root), tables.exploited_catalog(spark, root), as_of)


def risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """One combined risk score per advisory."""
    records = _records(spark, root)
    return enrichment.risk_scores(records, tables.exploit_scores(spark, root), tables.exploited_catalog(spark, root))


def product_owner_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Teams owning the products each advisory's vulnerable CPEs name."""
    return enrichment.product_owner_mapping(_records(spark, root), tables.product_owners(spark, root))


def severity_sla_breaches(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Owned advisories past their remediation deadline."""
    return enrichment.severity_sla_breaches(
        _records(spark, root), tables.product_owners(spark, root), tables.sla_policy(spark, root), as_of
    )


def team_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Affected and known-exploited advisories per team and severity."""
    return enrichment.team_exposure(
        _records(spark, root), tables.product_owners(spark, root), tables.exploited_catalog(spark, root)
    )


def vendor_product_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Advisories and severity per vulnerable vendor and product."""
    return enrichment.vendor_product_exposure(_records(spark, root))


def cna_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Publications per assigning authority and month, with rejections."""
    return enrichment.cna_monthly_activity(_records(spark, root))


def weekly_publication_trend(spark: SparkSession, root: str) -> DataFrame:
    """Published advisories per week and severity."""
    return enrichment.weekly_publication_trend(_records(spark, root))


def description_language_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Description languages carried, and advisories without a description."""
    return enrichment.description_language_coverage(_records(spark, root))


def rejected_advisories(spark: SparkSession, root: str) -> DataFrame:
    """Rejected advisories with the score and reference rows still held."""
    return enrichment.rejected_advisories(_records(spark, root))


def reference_url_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Advisories listing one reference URL more than once."""
    return enrichment.reference_url_duplicates(_records(spark, root))


def reference_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Advisories grouped by shared reference URLs (connected components)."""
    edges = enrichment.kept_reference_urls(_records(spark, root))
    comps = components.item_components(edges, "cve_id", "url")
    return comps.select("cve_id", F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size"))


# --- history -----------------------------------------------------------------------


def advisory_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Slowly changing history of every advisory, with new landings merged into what is stored."""
    records = _records(spark, root)
    return history.merge_stored_history(spark, records, _folder(spark, records, "history"))


def rescored_advisories(spark: SparkSession, root: str) -> DataFrame:
    """Every base-score change between consecutive recorded versions."""
    return history.rescored_advisories(history.advisory_change_history(_records(spark, root)))


def analysis_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hours from first landing to first analysed landing, per advisory."""
    return history.analysis_latency(_records(spark, root))


# --- estimates, samples and models ---------------------------------------------------


def approx_distinct_advisories_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct advisories per reference tag."""
    return sketches.approx_distinct_advisories_per_tag(bronze.bronze_reference_state(_records(spark, root)))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate base-score quantiles per CVSS version."""
    return sketches.approx_score_quantiles(bronze.bronze_cvss_state(_records(spark, root)))


def approx_top_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Vendors named by more than one percent of advisories."""
    return sketches.approx_top_vendors(_records(spark, root))


def stratified_sample_by_severity(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Reproducible equal-fraction sample of advisories per severity."""
    return sketches.stratified_sample_by_severity(_records(spark, root), fraction, seed)


def exploited_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Exploitation probability per advisory from a model trained on 80%."""
    records = _records(spark, root)
    scored, _ = models.exploited_classifier(
        records, tables.exploited_catalog(spark, root), os.path.join(work_root(spark), "models")
    )
    return scored


def severity_from_description(spark: SparkSession, root: str) -> DataFrame:
    """Severity predicted from description text for unscored advisories."""
    predictions, _ = models.severity_from_description(_records(spark, root), os.path.join(work_root(spark), "models"))
    return predictions


# --- scheduled runs, extracts and dashboard snapshots -------------------------------


def end_to_end_refresh(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One run from landed elements to the star schema; row count per table."""
    records = _records(spark, root)
    return refresh.end_to_end_refresh(spark, records, _folder(spark, records, "refresh"), as_of)


def _gold(spark: SparkSession, root: str, as_of: _dt.datetime) -> dict[str, DataFrame]:
    keyed, chars, severity, fact = _star(spark, root, as_of)
    return {
        "dim_cve": star.dim_cve(keyed, as_of),
        "dim_cvss_characteristics": chars,
        "dim_severity": severity,
        "fact_vulnerability_scores": fact,
    }


def publish_gold_extracts(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gold tables shipped as Parquet extracts under the run date."""
    folder = _folder(spark, _records(spark, root), "extracts")
    return refresh.publish_gold_extracts(spark, _gold(spark, root, as_of), folder, as_of)


def dashboard_refresh(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """KPIs, severity distribution and top vulnerabilities from one star snapshot."""
    return dashboards.dashboard_refresh(_gold(spark, root, as_of))


def exploration_session(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The exploratory reports over one bronze snapshot, as one result."""
    records = _records(spark, root)
    return dashboards.exploration_session(
        {
            "bronze_cve": bronze.load_bronze_cve(records),
            "bronze_cvss": bronze.bronze_cvss_rows(records),
            "bronze_references": bronze.bronze_reference_state(records),
        },
        as_of,
    )


def tagged_spotlight(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Spotlight of advisories with an exploit or patch reference."""
    records = _records(spark, root)
    return marts.tagged_spotlight(
        bronze.load_bronze_cve(records), bronze.bronze_cvss_state(records), bronze.bronze_reference_state(records), n=n
    )


def attack_surface_mix(spark: SparkSession, root: str) -> DataFrame:
    """Advisories per CVSS base metric value of their current score."""
    metrics = F.col("cve").getField("metrics")
    vector = F.when(
        cvss.has_entry(metrics), cvss.chosen_entry(metrics).getField("cvssData").getField("vectorString")
    )
    return marts.attack_surface_mix(bronze.kept_elements(_records(spark, root), {"vector": vector}))


# --- load records -------------------------------------------------------------------


def landing_log(spark: SparkSession, root: str) -> DataFrame:
    """Every landing in load order and what became of its elements."""
    return _stored(spark, root, "landing_log", loading.landing_log(_records(spark, root)))


def bronze_cve_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Elements set aside for unreadable timestamps."""
    return _stored(spark, root, "bronze_cve_quarantine", loading.cve_quarantine_table(_records(spark, root)))


def document_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw fetch responses that are not valid JSON."""
    prepare(spark)
    return _stored(spark, root, "document_quarantine", landing.document_quarantine(tables.feed_documents(spark, root)))


def refetch_differences(spark: SparkSession, root: str) -> DataFrame:
    """What changed when a window was fetched again."""
    return loading.refetch_differences(_records(spark, root))


def load_window_batch(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Advisories of a fetch window, landed as one batch and loaded from it."""
    records = _records(spark, root)
    return loading.load_window_batch(spark, records, _folder(spark, records, "window"), as_of, days)


def rebuild_from_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """The scored advisories of a bronze layer rebuilt from raw response files alone."""
    prepare(spark)
    documents = tables.feed_documents(spark, root)
    folder = _folder(spark, documents, "rebuild")
    return rebuild.rebuild_bronze(spark, rebuild.land_raw_files(documents, f"{folder}/landing"), folder)


# --- patching ---------------------------------------------------------------------------


def remediation_worklist(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One ranked patch list per owning team."""
    return enrichment.remediation_worklist(
        _records(spark, root),
        tables.product_owners(spark, root),
        tables.sla_policy(spark, root),
        tables.exploited_catalog(spark, root),
        tables.exploit_scores(spark, root),
        as_of,
    )


def upgrade_targets(spark: SparkSession, root: str) -> DataFrame:
    """The version each owned product should be upgraded to."""
    return enrichment.upgrade_targets(_records(spark, root), tables.product_owners(spark, root))


def exploit_threshold_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Advisories flagged, and exploited ones caught beforehand, per probability threshold."""
    prepare(spark)
    return enrichment.exploit_threshold_backtest(tables.exploit_scores(spark, root), tables.exploited_catalog(spark, root))


# --- assessments, search and reports to teams ---------------------------------------------


def disputed_severities(spark: SparkSession, root: str) -> DataFrame:
    """Advisories whose assessors disagree on the severity."""
    return assessments.disputed_severities(_records(spark, root))


def dashboard_history(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's numbers at the end of every month."""
    return _stored(spark, root, "dashboard_history", assessments.dashboard_history(_records(spark, root)))


def advisory_search(spark: SparkSession, root: str, query: str = "SQL injection login form", n: int = 20) -> DataFrame:
    """The advisories most relevant to a query, from a search index that is written once for each set of landings."""
    records = _records(spark, root)
    folder = _folder(spark, records, "search")
    if not search.has_index(spark, folder):
        search.write_index(bronze.load_bronze_cve(records), folder)
    return search.search(spark, folder, query, n)


def team_digest(spark: SparkSession, root: str, as_of: _dt.datetime | None = None, days: int = 7) -> DataFrame:
    """What changed for each team's products; one folder of digests for each run, one digest in it for each team."""
    records = _records(spark, root)
    digest = teams.team_digest(records, tables.product_owners(spark, root), tables.exploited_catalog(spark, root), as_of, days)
    run = f"{as_of:%Y-%m-%dT%H%M%S.%f}" if as_of else "latest"
    path = os.path.join(_folder(spark, records, "digests"), f"{run}-{days}-days")
    digest.withColumn("digest_of", F.col("team")).write.mode("overwrite").partitionBy("digest_of").parquet(path)
    return spark.read.schema(digest.schema).parquet(path).select(digest.columns)


def untagged_owner_routing(spark: SparkSession, root: str) -> DataFrame:
    """Likely owners of advisories that name no affected product yet."""
    return teams.untagged_owner_routing(
        _records(spark, root), tables.exploited_catalog(spark, root), tables.product_owners(spark, root)
    )
