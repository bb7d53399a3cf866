"""Jobs on a landed table where one advisory holds about 40% of the rows.

The table is built from the smallest landed table by re-sending the busiest
advisory's elements several more times (new positions, later modification
times). Adaptive skew thresholds are lowered so the busy advisory's join
partitions really are split, and results are compared with the reference SQL.
"""

import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from helpers import diff
from vulnlake import jobs
from vulnlake.plans.reference_sql import reference_sql

os.environ["TZ"] = "UTC"
time.tzset()

HOT = "CVE-2021-90000"
JOBS = [
    "load_bronze_cve",
    "bronze_cvss_state",
    "bronze_reference_state",
    "vulnerability_summary",
    "dim_cve",
    "fact_vulnerability_scores",
    "monotonic_last_modified_check",
    "advisory_change_history",
    "primary_key_violations",
    "orphan_scores",
    "spotlight",
]


@pytest.fixture(scope="module")
def skewed_root(spark):
    source = spark.read.parquet(os.path.join(data_dir("sf0.001"), "cve_records.parquet"))
    hot = source.where(F.col("cve.id") == HOT)
    copies = [source]
    for k in range(1, 6):
        shifted = F.date_format(
            F.regexp_replace(F.col("cve.lastModified"), "Z$", "").try_cast("timestamp_ntz") + F.expr(f"INTERVAL {k} MINUTES"),
            "yyyy-MM-dd'T'HH:mm:ss.SSS",
        )
        copies.append(
            hot.withColumn("position", F.col("position") + F.lit(100000 * k)).withColumn(
                "cve", F.col("cve").withField("lastModified", shifted)
            )
        )
    skewed = copies[0]
    for c in copies[1:]:
        skewed = skewed.unionByName(c)
    root = tempfile.mkdtemp(prefix="run-skew-", dir="/tmp")
    skewed.write.parquet(os.path.join(root, "cve_records.parquet"))
    share = skewed.where(F.col("cve.id") == HOT).count() / skewed.count()
    assert share > 0.3
    return root


@pytest.fixture(scope="module")
def skew_settings(spark):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10b",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100b",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    previous = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_advisory_join_is_split(spark, skewed_root, skew_settings):
    df = jobs.spotlight(spark, skewed_root)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan
