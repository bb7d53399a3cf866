"""Readers for the landed tables.

Every table is one Parquet dataset under a root folder; readers return lazy
DataFrames so Catalyst can prune the nested ``cve`` struct down to the fields
a job uses and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CVE_RECORDS = "cve_records"
FEED_DOCUMENTS = "feed_documents"
EXPLOITED_CATALOG = "exploited_catalog"
EXPLOIT_SCORES = "exploit_scores"
PRODUCT_OWNERS = "product_owners"
SLA_POLICY = "sla_policy"

TABLES = (
    CVE_RECORDS,
    FEED_DOCUMENTS,
    EXPLOITED_CATALOG,
    EXPLOIT_SCORES,
    PRODUCT_OWNERS,
    SLA_POLICY,
)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of a landed table: ``name.parquet`` (file or folder) if there is one, else ``name``."""
    single = os.path.join(root, f"{name}.parquet")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(single)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return single if exists else os.path.join(root, name)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, root, name))


def cve_records(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, CVE_RECORDS)


def feed_documents(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, FEED_DOCUMENTS)


def exploited_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, EXPLOITED_CATALOG)


def exploit_scores(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, EXPLOIT_SCORES)


def product_owners(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, PRODUCT_OWNERS)


def sla_policy(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, SLA_POLICY)
