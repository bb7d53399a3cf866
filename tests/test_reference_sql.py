"""Every job with reference SQL matches DuckDB on the same tables.

Rows are compared as multisets; ordered reports are also compared in order.
"""

import os
import time

import pytest

from helpers import canon, canon_rows, diff, duck, duck_rows, spark_rows
from table_folders import data_dir
from vulnlake import jobs
from vulnlake.plans.reference_sql import names, reference_sql

os.environ["TZ"] = "UTC"
time.tzset()

ORDERED = {"severity_distribution", "recent_modified", "cvss_versions", "top_vulnerabilities", "spotlight", "tag_coverage", "tagged_spotlight", "advisory_search"}


DATASETS = ("sf0.01", "odd")
_connections = {}


def con_for(dataset):
    if dataset not in _connections:
        _connections[dataset] = duck(data_dir(dataset))
    return _connections[dataset]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, name, dataset):
    job = getattr(jobs, name)
    got = spark_rows(job(spark, data_dir(dataset)))
    want = duck_rows(con_for(dataset), reference_sql(name))
    g, w = canon_rows(got), canon_rows(want)
    assert g == w, f"{name}: {len(got)} vs {len(want)} rows\n" + diff(g, w)
    if name in ORDERED:
        assert [tuple(canon(v) for v in r) for r in got] == [tuple(canon(v) for v in r) for r in want]
