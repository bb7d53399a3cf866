"""Rebuild the bronze layer from raw response files, as after the loss of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators.latest import latest_by
from vulnlake.plans import bronze, landing, normalize
from vulnlake.sources import catalog

LAYER = "bronze"


def land_raw_files(documents: DataFrame, folder: str) -> str:
    """Write every response body unchanged, as a text file in a folder with its name and modification time.

    Spark writes the files side by side, so no body passes through the driver.
    """
    named = documents.select("body", F.col("modified_at").cast("string").alias("modified_at"), "file_name")
    named.write.mode("overwrite").partitionBy("modified_at", "file_name").text(folder)
    return folder


def read_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, modified_at, body) of every landed file; a file is read whole."""
    files = spark.read.schema("value string, modified_at string, file_name string").text(folder, wholetext=True)
    return files.select("file_name", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"), F.col("value").alias("body"))


def bronze_rows(documents: DataFrame) -> dict[str, DataFrame]:
    """Rows of the three bronze tables and the quarantine that raw documents give.

    An advisory comes from the latest document that holds it; the score and
    reference rows of all documents are kept.
    """
    parsed = landing.parse_landing_documents(documents).select(
        "cve_id", "published", "last_modified", "description", F.col("file_name").alias("source_file"), F.col("modified_at").alias("ingested_at"),
        F.col("element_index").alias("position"),
    )
    elements = landing.document_elements(documents)
    return {
        "cve": latest_by(parsed, ["cve_id"], bronze.upsert_order(), bronze.BRONZE_CVE_COLUMNS[1:]),
        "cvss_v3": normalize.normalize_cvss_rows(elements, distinct=False).select(*bronze.BRONZE_CVSS_COLUMNS),
        "cve_references": normalize.normalize_reference_rows(elements, distinct=False).select(*bronze.BRONZE_REFERENCE_COLUMNS),
        "document_quarantine": landing.document_quarantine(documents),
    }


def scored_advisories(tables: dict[str, DataFrame]) -> DataFrame:
    """Every advisory with each of its score rows and its number of reference rows."""
    references = tables["cve_references"].groupBy("cve_id").agg(F.count(F.lit(1)).alias("reference_rows"))
    scores = tables["cvss_v3"].withColumnRenamed("source_file", "score_file")
    return tables["cve"].join(scores, "cve_id", "left").join(references, "cve_id", "left").select(
        "cve_id", "published", "last_modified", "description", F.col("source_file").alias("file_name"),
        *bronze.BRONZE_CVSS_COLUMNS[1:-1], "score_file", F.coalesce("reference_rows", F.lit(0)).alias("reference_rows"),
    )


def rebuild_bronze(spark: SparkSession, landed: str, folder: str) -> DataFrame:
    """Drop the bronze layer, build it again from the files in ``landed``, return its scored advisories.

    The tables lie under ``folder`` and are registered in the bronze database. What
    is then registered in any layer is listed in the table ``layer_tables``.
    """
    catalog.reset_layers(spark, [LAYER])
    catalog.create_layers(spark)
    stored = {}
    for name, rows in bronze_rows(read_raw_files(spark, landed)).items():
        if (LAYER, name) in catalog.TABLE_SCHEMAS:
            rows = catalog.conform(rows, LAYER, name)
        path = f"{folder}/{LAYER}/{name}"
        rows.write.mode("overwrite").parquet(path)
        spark.catalog.createTable(f"{LAYER}.{name}", path, "parquet")
        stored[name] = spark.read.schema(rows.schema).parquet(path)
    listed = spark.createDataFrame(catalog.list_layer_tables(spark), "layer string, table_name string")
    listed.write.mode("overwrite").parquet(f"{folder}/layer_tables")
    return scored_advisories(stored)
