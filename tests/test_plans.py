"""Physical plan shapes the jobs rely on for scale."""

import pytest

from table_folders import data_dir
from vulnlake import jobs
from vulnlake.operators import loads
from vulnlake.plans import bronze, enrichment, history
from vulnlake.sources import tables


def plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_latest_pick_aggregates_before_the_shuffle(spark, root):
    text = plan(bronze.load_bronze_cve(tables.cve_records(spark, root)))
    assert "partial_max_by" in text
    assert "Window" not in text


def test_normalisers_stay_in_the_jvm_and_prune_nested_columns(spark, root):
    for job in (jobs.normalize_cve_rows, jobs.normalize_cvss_rows, jobs.normalize_reference_rows):
        df = job(spark, root)
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text
        explained = df._jdf.queryExecution().sparkPlan().toString()
        assert "configurations" not in explained


def test_point_lookup_reaches_the_scan(spark, root):
    df = jobs.inspect_advisory(spark, root)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters" in text and "EqualTo(cve.id,CVE-2021-90000)" in text


def test_top_k_is_take_ordered(spark, root):
    for job in (jobs.top_vulnerabilities, jobs.spotlight, jobs.recent_modified):
        assert "TakeOrderedAndProject" in plan(job(spark, root))


def test_severity_lookup_is_broadcast(spark, root):
    assert "BroadcastHashJoin" in plan(jobs.dashboard_kpis(spark, root))


def test_history_lag_uses_chunked_windows(spark, root, monkeypatch, tmp_path):
    # The history is returned as stored, so the plan that works it out is that of the write.
    written, write = [], loads.write_version
    monkeypatch.setattr(loads, "write_version", lambda df, *args, **options: (written.append(plan(df)), write(df, *args, **options))[1])
    history.merge_stored_history(spark, tables.cve_records(spark, root), str(tmp_path))
    text = written[0]
    assert "max_by" in text or "min_by" in text


def test_reference_urls_leave_descriptions_unread(spark, root):
    assert "descriptions" not in plan(enrichment.kept_reference_urls(tables.cve_records(spark, root)))
