"""Jobs whose result is a law rather than one fixed table: estimates,
samples, learned scores, writes, reruns and restarts."""

import datetime
import math
import os
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from helpers import canon_rows, duck, duck_rows
from vulnlake import jobs
from vulnlake.operators import loads
from vulnlake.plans import bronze, history, landing, models, refresh, sketches
from vulnlake.plans.reference_sql import reference_sql, with_prelude
from vulnlake.sources import tables

os.environ["TZ"] = "UTC"
time.tzset()

ROOT = "sf0.01"


def scratch():
    return tempfile.mkdtemp(prefix="run-test-", dir="/tmp")


@pytest.fixture(scope="module")
def root():
    return data_dir(ROOT)


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def test_approx_distinct_per_tag_within_five_percent(spark, root, con):
    got = {r.tag: r.approx_advisories for r in jobs.approx_distinct_advisories_per_tag(spark, root).collect()}
    exact = dict(duck_rows(con, with_prelude(
        "SELECT tag, count(DISTINCT cve_id) FROM (SELECT cve_id, trim(unnest(string_split(tags, ','))) AS tag "
        "FROM bronze_refs) WHERE tag <> '' GROUP BY tag")))
    assert set(got) == set(exact)
    for tag, n in exact.items():
        assert abs(got[tag] - n) <= 0.05 * n, tag


def test_score_quantiles_obey_rank_bounds(spark, root, con):
    got = jobs.approx_score_quantiles(spark, root).collect()
    rows = duck_rows(con, with_prelude("SELECT version, base_score FROM bronze_cvss WHERE base_score IS NOT NULL"))
    by_version = {}
    for version, score in rows:
        by_version.setdefault(version, []).append(score)
    assert {r.version for r in got} == set(by_version)
    for r in got:
        scores = by_version[r.version]
        assert r.scores == len(scores)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in scores
            at_most = sum(s <= v for s in scores) / len(scores)
            below = sum(s < v for s in scores) / len(scores)
            assert at_most >= q - 0.01 and below <= q + 0.01


def test_top_vendors_threshold(spark, root, con):
    got = {r.vendor: r.approx_advisories for r in jobs.approx_top_vendors(spark, root).collect()}
    total = duck_rows(con, with_prelude("SELECT count(*) FROM bronze_cve"))[0][0]
    exact = dict(duck_rows(con, with_prelude("SELECT vendor, count(DISTINCT cve_id) FROM cpe GROUP BY vendor")))
    for vendor, n in exact.items():
        if n / total >= 0.012:
            assert vendor in got
        if n / total < 0.008:
            assert vendor not in got
    for vendor, est in got.items():
        assert abs(est - exact[vendor]) <= 0.05 * exact[vendor]


def test_stratified_sample_laws(spark, root):
    sample = jobs.stratified_sample_by_severity(spark, root, fraction=0.2, seed=11)
    again = jobs.stratified_sample_by_severity(spark, root, fraction=0.2, seed=11)
    rows = sample.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    ids = [r.cve_id for r in rows]
    assert len(ids) == len(set(ids))
    population = jobs.stratified_sample_by_severity(spark, root, fraction=1.0, seed=11).collect()
    truth = {r.cve_id: r.severity for r in population}
    assert all(truth[r.cve_id] == r.severity for r in rows)
    sizes, strata = Counter(r.severity for r in rows), Counter(truth.values())
    for stratum, n in strata.items():
        slack = 4 * math.sqrt(n * 0.2 * 0.8) + 1
        assert abs(sizes.get(stratum, 0) - n * 0.2) <= slack, stratum


def test_risk_scores_bounded_and_monotone(spark, root):
    rows = jobs.risk_scores(spark, root).collect()
    assert all(0.0 <= r.risk_score <= 1.0 for r in rows)
    df = spark.createDataFrame(
        [("a", None, None, False), ("b", 5.0, None, False), ("c", 5.0, 0.3, False), ("d", 5.0, 0.3, True), ("e", 9.0, 0.3, True)],
        "cve_id string, base_score double, epss double, in_catalog boolean",
    )
    score = (
        F.lit(0.5) * F.least(F.greatest(F.coalesce("base_score", F.lit(0.0)) / 10.0, F.lit(0.0)), F.lit(1.0))
        + F.lit(0.3) * F.coalesce("epss", F.lit(0.0))
        + F.lit(0.2) * F.col("in_catalog").cast("double")
    )
    got = [r[0] for r in df.orderBy("cve_id").select(score).collect()]
    assert got == sorted(got)
    for r in rows:
        assert r.risk_score == pytest.approx(
            0.5 * min(max((r.base_score or 0.0) / 10, 0), 1) + 0.3 * (r.epss or 0.0) + 0.2 * r.in_catalog
        )


def test_exploited_classifier_quality(spark, root):
    records = tables.cve_records(spark, root)
    scores, auc = models.exploited_classifier(records, tables.exploited_catalog(spark, root))
    rows = scores.collect()
    assert auc >= 0.70
    assert all(0.0 <= r.exploit_probability <= 1.0 for r in rows)
    share = sum(r.in_holdout for r in rows) / len(rows)
    assert 0.15 < share < 0.25
    again, _ = models.exploited_classifier(records, tables.exploited_catalog(spark, root))
    first = {r.cve_id: r.exploit_probability for r in rows}
    assert all(abs(first[r.cve_id] - r.exploit_probability) < 1e-6 for r in again.collect())


def test_severity_from_description_beats_majority(spark, root):
    predictions, metrics = models.severity_from_description(tables.cve_records(spark, root))
    assert metrics["holdout_accuracy"] >= metrics["majority_share"] + 0.05
    rows = predictions.collect()
    assert {r.predicted_severity for r in rows} <= {"CRITICAL", "HIGH", "MEDIUM", "LOW"}
    assert all(0.0 <= r.confidence <= 1.0 for r in rows)


def test_summary_peek_rows_come_from_summary(spark, root):
    peek = Counter(map(tuple, jobs.summary_peek(spark, root, n=7).collect()))
    summary = Counter(map(tuple, jobs.vulnerability_summary(spark, root).collect()))
    assert sum(peek.values()) == 7 and not peek - summary


def test_reference_clusters_match_union_find(spark, root, con):
    from test_operators import _union_find

    edges = duck_rows(con, with_prelude(
        "SELECT cve_id, unnest(list_transform(cve.\"references\", lambda r: r.url)) FROM kept"))
    want = _union_find(edges)
    got = {r.cve_id: (r.cluster_id, r.cluster_size) for r in jobs.reference_clusters(spark, root).collect()}
    assert got == want


def test_dashboard_panels_agree_with_separate_queries(spark, root):
    rows = jobs.dashboard_refresh(spark, root).collect()
    kpis = [r["values"] for r in rows if r.panel == "kpis"][0]
    separate = jobs.dashboard_kpis(spark, root).first()
    assert int(kpis["total_vulnerabilities"]) == separate.total_vulnerabilities
    top = sorted((r.row_number, r["values"]["cve_id"]) for r in rows if r.panel == "top_vulnerabilities")
    assert [c for _, c in top] == [r.cve_id for r in jobs.top_vulnerabilities(spark, root).collect()]


def test_end_to_end_refresh_rerun_and_restart(spark, root, con):
    records = tables.cve_records(spark, root)
    warehouse = os.path.join(scratch(), "warehouse")
    first = sorted(map(tuple, refresh.end_to_end_refresh(spark, records, warehouse).collect()))
    want = sorted(canon_rows(duck_rows(con, reference_sql("end_to_end_refresh"))).elements())
    assert first == want
    versions = {n: loads.current_version_path(spark, refresh.table_path(warehouse, n)) for n in refresh.REFRESH_TABLES}
    again = sorted(map(tuple, refresh.end_to_end_refresh(spark, records, warehouse).collect()))
    assert again == first
    assert versions == {n: loads.current_version_path(spark, refresh.table_path(warehouse, n)) for n in refresh.REFRESH_TABLES}
    # A stopped run: the fact table's marker is missing; the restart only redoes that table.
    marker = os.path.join(warehouse, "_runs", "20241005T000000", "fact_vulnerability_scores.json")
    os.remove(marker)
    restarted = sorted(map(tuple, refresh.end_to_end_refresh(spark, records, warehouse).collect()))
    assert restarted == first
    assert loads.read_current(spark, refresh.table_path(warehouse, "fact_vulnerability_scores")).count() == dict(first)[
        "fact_vulnerability_scores"
    ]


def test_landing_by_landing_load_equals_batch_state(spark, root):
    records = tables.cve_records(spark, root)
    warehouse = os.path.join(scratch(), "warehouse")
    order = records.select("source_file", "landed_at").distinct().orderBy("landed_at", "source_file").collect()
    for i, row in enumerate(order):
        one = records.where((F.col("source_file") == row.source_file) & (F.col("landed_at") == row.landed_at))
        refresh.load_landings(spark, warehouse, one)
        if i == 3:
            refresh.load_landings(spark, warehouse, one)  # a replayed landing changes nothing
    stored = refresh.bronze_tables(spark, warehouse)
    assert canon_rows(stored["bronze_cve"].collect()) == canon_rows(bronze.load_bronze_cve(records).collect())
    assert canon_rows(stored["bronze_cvss"].collect()) == canon_rows(bronze.bronze_cvss_state(records).collect())
    assert canon_rows(stored["bronze_references"].collect()) == canon_rows(bronze.bronze_reference_state(records).collect())


def test_publish_extracts_republish_replaces(spark, root):
    out = os.path.join(scratch(), "extracts")
    gold = jobs._gold(spark, root, jobs.DEFAULT_AS_OF)
    first = refresh.publish_gold_extracts(spark, gold, out).collect()
    second = refresh.publish_gold_extracts(spark, gold, out).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    for r in second:
        path = os.path.join(out, "extract_date=2024-10-05", r.table_name)
        assert spark.read.parquet(path).count() == r.row_count


def test_history_merge_is_idempotent(spark, root):
    records = tables.cve_records(spark, root)
    full = history.advisory_change_history(records)
    cut = records.where(F.col("landed_at") < "2024-01-01")
    later = records.where(F.col("landed_at") >= "2024-01-01")
    merged, stored = (
        df.checkpoint() for df in history.merge_history(history.advisory_change_history(cut), history.versions(cut), later)
    )
    twice, _ = history.merge_history(merged, stored, later)
    backwards, _ = history.merge_history(history.advisory_change_history(later), history.versions(later), cut)
    want = canon_rows(full.collect())
    assert canon_rows(merged.collect()) == want
    assert canon_rows(twice.collect()) == want
    assert canon_rows(backwards.collect()) == want


def test_window_batch_written_once_per_name(spark, root):
    records = tables.cve_records(spark, root)
    landing_dir = os.path.join(scratch(), "landing")
    path = landing.write_window_batch(records, landing_dir)
    landing.write_window_batch(records, landing_dir)
    assert path.endswith("2024-09-28_to_2024-10-05.json")
    written = spark.read.json(path)
    assert written.count() == jobs.land_publication_window(spark, root).count()


def test_pick_latest_file_fails_on_empty_landing(spark):
    empty = spark.createDataFrame([], "file_name string, modified_at timestamp_ntz, body string")
    with pytest.raises(Exception):
        landing.pick_latest_landed_file(empty).collect()


def test_sketch_sample_coin_is_partition_independent(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("cve_id"))
    a = df.where(sketches.bernoulli_keep(F.col("cve_id"), 0.1, 3))
    b = df.repartition(7).where(sketches.bernoulli_keep(F.col("cve_id"), 0.1, 3))
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_load_latest_file_reports_batch_and_total(spark, root):
    records = tables.cve_records(spark, root)
    warehouse = os.path.join(scratch(), "warehouse")
    counts = refresh.load_latest_file(spark, warehouse, records)
    newest = jobs.normalize_latest_file(spark, root)
    assert counts["batch_cves"] == newest.count() == counts["bronze_total"]
    stored = refresh.bronze_tables(spark, warehouse)["bronze_cve"]
    assert canon_rows(stored.collect()) == canon_rows(newest.collect())


def test_empty_landing_clears_its_file_and_stale_replays_are_refused(spark, root):
    records = tables.cve_records(spark, root)
    warehouse = os.path.join(scratch(), "warehouse")
    first = records.select("source_file", "landed_at").orderBy("landed_at", "source_file").first()
    one = records.where((F.col("source_file") == first.source_file) & (F.col("landed_at") == first.landed_at))
    refresh.load_landings(spark, warehouse, one)
    before = refresh.bronze_tables(spark, warehouse)["bronze_cvss"].count()
    assert before > 0
    later = spark.createDataFrame(
        [(first.source_file, first.landed_at + datetime.timedelta(days=1))], "source_file string, landed_at timestamp_ntz"
    )
    refresh.load_landings(spark, warehouse, one.limit(0), landings=later)
    assert refresh.bronze_tables(spark, warehouse)["bronze_cvss"].count() == 0
    refresh.load_landings(spark, warehouse, one)
    assert refresh.bronze_tables(spark, warehouse)["bronze_cvss"].count() == 0


def test_a_landing_writes_only_its_own_partition(spark, root):
    records = tables.cve_records(spark, root)
    warehouse = os.path.join(scratch(), "warehouse")
    refresh.load_landings(spark, warehouse, records)
    scores = refresh.table_path(warehouse, "bronze_cvss")
    before = set(spark.read.parquet(scores).inputFiles())
    last = records.agg(F.max(F.struct("landed_at", "source_file")).alias("l")).select("l.*").first()
    refresh.load_landings(spark, warehouse, records.where((F.col("source_file") == last.source_file) & (F.col("landed_at") == last.landed_at)))
    after = set(spark.read.parquet(scores).inputFiles())
    assert len(after) == len(before) and len(after - before) == 1
    assert canon_rows(refresh.bronze_tables(spark, warehouse)["bronze_cvss"].collect()) == canon_rows(
        bronze.bronze_cvss_state(records).collect()
    )


def test_newest_batch_reads_one_partition(spark, root):
    from vulnlake.plans import silver

    records = tables.cve_records(spark, root)
    table = os.path.join(scratch(), "bronze_cvss")
    rows = bronze.bronze_cvss_state(records).withColumn("batch_date", F.to_date(F.substring("source_file", -15, 10)))
    path, _ = loads.write_version(rows, table, partition_by=["batch_date"])
    newest = silver.newest_batch_partition(spark.read.parquet(path))
    newest.write.format("noop").mode("overwrite").save()
    scan = newest._jdf.queryExecution().executedPlan().toString()
    newest_day = spark.read.parquet(path).agg(F.max("batch_date")).first()[0]
    partition_filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "batch_date" in partition_filters and newest_day.isoformat() in partition_filters
    want = silver.silver_cvss_latest_batch(bronze.bronze_cvss_state(records)).count()
    assert newest.count() == want


def test_refresh_registers_layer_tables(spark):
    from vulnlake.sources import catalog

    small = data_dir("sf0.001")
    records = tables.cve_records(spark, small)
    warehouse = os.path.join(scratch(), "warehouse")
    counts = dict(map(tuple, refresh.end_to_end_refresh(spark, records, warehouse, register_tables=True).collect()))
    try:
        assert spark.sql("SELECT count(*) FROM bronze.cve").first()[0] == counts["bronze_cve"]
        assert spark.sql("SELECT count(*) FROM gold.fact_vulnerability_scores").first()[0] == counts[
            "fact_vulnerability_scores"
        ]
        assert ("silver", "vulnerability_summary") in catalog.list_layer_tables(spark)
    finally:
        catalog.reset_layers(spark, ["bronze", "silver", "gold"])


def test_unparsable_documents_are_quarantined(spark, root, con):
    from vulnlake.plans import landing as landing_plan

    documents = tables.feed_documents(spark, root)
    bad = {r.file_name: r.reason for r in landing_plan.document_quarantine(documents).collect()}
    want = {r[0] for r in duck_rows(con, "SELECT file_name FROM feed_documents WHERE NOT json_valid("
                                    "CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END)")}
    assert set(bad) == want and all(bad.values())
    parsed = {r.file_name for r in landing_plan.parse_landing_documents(documents).select("file_name").distinct().collect()}
    assert not parsed & want


def test_layer_tables_take_only_their_declared_columns(spark):
    from vulnlake.sources import catalog

    rows = spark.createDataFrame([("CVE-1", "u", "t", "f")], "cve_id string, url string, tags string, source_file string")
    assert catalog.conform(rows.select(*reversed(rows.columns)), "bronze", "cve_references").columns == rows.columns
    with pytest.raises(ValueError, match="tags"):
        catalog.conform(rows.drop("tags"), "bronze", "cve_references")
    with pytest.raises(Exception, match="DATA_TYPE"):
        catalog.conform(rows.withColumn("tags", F.array("tags")), "bronze", "cve_references")


def test_new_landings_are_merged_into_the_stored_history(spark, root):
    records = tables.cve_records(spark, root)
    folder = scratch()
    early = records.where(F.col("landed_at") < "2024-01-01")
    assert canon_rows(history.merge_stored_history(spark, early, folder).collect()) == canon_rows(history.advisory_change_history(early).collect())
    want = canon_rows(history.advisory_change_history(records).collect())
    for _ in range(2):
        assert canon_rows(history.merge_stored_history(spark, records, folder).collect()) == want
