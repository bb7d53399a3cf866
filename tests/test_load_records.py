"""Load records and patch lists against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import canon_rows
from table_folders import data_dir
from vulnlake import jobs
from vulnlake.plans import enrichment, loading, star
from vulnlake.sources import tables
from vulnlake.sources.schemas import CVE_DDL


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def landed(spark, rows):
    """Landed elements from (file, day, position, JSON text of the advisory)."""
    frame = spark.createDataFrame([(f, dt.datetime(2024, 1, d), p, f'{{"cve":{c}}}') for f, d, p, c in rows], "f string, d timestamp_ntz, p int, c string")
    cve = F.from_json("c", f"cve {CVE_DDL}").getField("cve")
    return frame.select(F.col("f").alias("source_file"), F.col("d").alias("landed_at"), F.col("p").alias("position"), cve.alias("cve"))


def test_every_landed_element_is_accounted_for(spark, root):
    log = jobs.landing_log(spark, root).orderBy("load_seq").collect()
    assert [r.load_seq for r in log] == list(range(1, len(log) + 1))
    assert [(r.landed_at, r.source_file) for r in log] == sorted((r.landed_at, r.source_file) for r in log)
    assert all(r.elements == r.loaded + r.quarantined + r.skipped for r in log)
    for column, job in {
        "loaded": jobs.normalize_cve_rows,
        "quarantined": jobs.bronze_cve_quarantine,
        "score_rows": jobs.normalize_cvss_rows,
        "reference_rows": jobs.normalize_reference_rows,
    }.items():
        assert sum(r[column] for r in log) == job(spark, root).count()


def test_refetch_lists_added_changed_and_removed(spark):
    scored = '{"id":"gone","metrics":{"cvssMetricV31":[{"cvssData":{"version":"3.1","baseScore":5.0}}]},"references":[{"url":"u"},{"url":"v"}]}'
    rows = [
        ("f", 1, 0, scored), ("f", 1, 0, scored), ("f", 1, 1, '{"id":"same"}'), ("f", 1, 2, '{"id":"other","vulnStatus":"A"}'),
        ("f", 2, 0, '{"id":"same"}'), ("f", 2, 1, '{"id":"same"}'), ("f", 2, 2, '{"id":"other","vulnStatus":"B"}'), ("f", 2, 3, '{"id":"new"}'),
        ("f", 3, 0, '{"id":""}'), ("g", 1, 0, '{"id":"new"}'),
    ]
    found = loading.refetch_differences(landed(spark, rows)).collect()
    assert {(r.landed_at.day, r.previous_landed_at.day, r.cve_id, r.change, r.lost_scores, r.lost_references) for r in found} == {
        (2, 1, "gone", "removed", 1, 2), (2, 1, "other", "changed", 0, 0), (2, 1, "new", "added", 0, 0),
        (3, 2, "same", "removed", 0, 0), (3, 2, "other", "removed", 0, 0), (3, 2, "new", "removed", 0, 0),
    }


def test_window_batch_loads_what_it_landed_and_reruns(spark, root):
    first = jobs.load_window_batch(spark, root).collect()
    assert canon_rows(jobs.load_window_batch(spark, root).collect()) == canon_rows(first)
    window = {r.cve_id: r for r in jobs.land_publication_window(spark, root).collect()}
    assert {r.cve_id for r in first} == set(window) and len(first) == len(window)
    assert all((r.published, r.last_modified) == (window[r.cve_id].published, window[r.cve_id].last_modified) for r in first)


def test_worklist_ranks_each_team(spark, root):
    teams = defaultdict(list)
    for r in jobs.remediation_worklist(spark, root).collect():
        teams[r.team].append(r)
    assert sum(map(len, teams.values())) == jobs.product_owner_mapping(spark, root).count() > 0
    for rows in teams.values():
        rows.sort(key=lambda r: (
            r.deadline or dt.date.max, -(r.base_score if r.base_score is not None else -1), -(r.epss if r.epss is not None else -1), r.cve_id, r.owner_id
        ))
        assert [r.priority for r in rows] == list(range(1, len(rows) + 1))
    overdue = {(r.cve_id, r.owner_id) for rows in teams.values() for r in rows if r.overdue}
    assert {(r.cve_id, r.owner_id) for r in jobs.severity_sla_breaches(spark, root).collect()} <= overdue


def test_upgrade_target_compares_versions_as_numbers(spark):
    fixed = {"A": ["9.9", "9.10"], "B": ["9.010.0", None], "C": ["x1", "08"], "D": ["0.0"]}
    rows = []
    for place, (name, versions) in enumerate(fixed.items()):
        matches = ",".join(
            '{"vulnerable":true,"criteria":"cpe:2.3:a:v:p:*"' + (f',"versionEndExcluding":"{v}"' if v else "") + "}" for v in versions
        )
        rows.append(("f", 1, place, f'{{"id":"{name}","configurations":[{{"nodes":[{{"cpeMatch":[{matches}]}}]}}]}}'))
    owners = spark.createDataFrame([(1, "t", "V", "P ", "gold", True)], "owner_id long, team string, vendor string, product string, asset_tier string, active boolean")
    assert [tuple(r) for r in enrichment.upgrade_targets(landed(spark, rows), owners).collect()] == [(1, "t", "v", "p", "9.010.0", 4, 2)]


def test_thresholds_use_only_what_was_known_beforehand(spark, root):
    scores, catalog = tables.exploit_scores(spark, root).collect(), {r.cve_id: r.date_added for r in tables.exploited_catalog(spark, root).collect()}
    latest = {}
    for r in scores:
        if r.epss is not None and (r.cve_id not in catalog or r.score_date < catalog[r.cve_id]):
            latest[r.cve_id] = max(latest.get(r.cve_id, (dt.date.min, 0)), (r.score_date, r.epss))
    for r in jobs.exploit_threshold_backtest(spark, root).collect():
        flagged = [c for c, (_, p) in latest.items() if p >= float(r.threshold)]
        caught = sum(c in catalog for c in flagged)
        exploited = sum(c in catalog for c in latest)
        assert (r.flagged, r.exploited_flagged) == (len(flagged), caught)
        assert r.coverage == (caught / exploited if exploited else None) and r.efficiency == (caught / len(flagged) if flagged else None)


def test_unmatched_severities_are_reported(spark):
    scores = spark.createDataFrame([("HIGH",), ("high",), (None,), (None,)], "base_severity string")
    found = star.unmatched_severities(scores, star.dim_severity(spark)).collect()
    assert {tuple(r) for r in found} == {("high", 1), (None, 2)}
