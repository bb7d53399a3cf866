"""Layer databases, the table registry and catalogue registration.

Each layer is a database (``bronze``, ``silver``, ``gold``, ``mart`` by
default). Stored tables are versioned snapshot folders; registering a table
points a catalogue table at its newest committed version, so SQL users can
``SELECT ... FROM bronze.cve`` while writers keep adding versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vulnlake.operators import loads

LAYERS = ("bronze", "silver", "gold", "mart")

# Declared column types of every stored table, by layer and table name.
TABLE_SCHEMAS = {
    ("bronze", "cve"): "cve_id string, published timestamp_ntz, last_modified timestamp_ntz, description string, "
    "source_file string, ingested_at timestamp_ntz",
    ("bronze", "cvss_v3"): "cve_id string, version string, vector string, base_score double, base_severity string, "
    "exploitability_score double, impact_score double, source_file string",
    ("bronze", "cve_references"): "cve_id string, url string, tags string, source_file string",
    ("silver", "cve"): "cve_id string, published timestamp_ntz, last_modified timestamp_ntz, description string, "
    "silver_load_timestamp timestamp_ntz",
    ("silver", "cvss_v3"): "cve_id string, version string, vector string, base_score double, base_severity string, "
    "exploitability_score double, impact_score double, silver_load_timestamp timestamp_ntz",
    ("silver", "cve_references"): "cve_id string, url string, tags string, silver_load_timestamp timestamp_ntz",
    ("silver", "vulnerability_summary"): "vulnerability_sk bigint, cve_id string, published_at timestamp_ntz, "
    "last_modified_at timestamp_ntz, description string, cvss_version string, cvss_vector string, "
    "base_severity string, base_score decimal(3,1), exploitability_score decimal(4,1), impact_score decimal(4,1), "
    "attack_vector string, attack_complexity string, privileges_required string, user_interaction string, "
    "scope string, confidentiality_impact string, integrity_impact string, availability_impact string, "
    "severity_rank smallint, is_critical boolean, silver_load_timestamp timestamp_ntz",
    ("gold", "dim_cve"): "dim_cve_key bigint, cve_id string, published_at timestamp_ntz, "
    "last_modified_at timestamp_ntz, description string, gold_load_timestamp timestamp",
    ("gold", "dim_cvss_characteristics"): "cvss_characteristic_key bigint, cvss_version string, cvss_vector string, "
    "attack_vector string, attack_complexity string, privileges_required string, user_interaction string, "
    "scope string, base_severity string, is_critical boolean, confidentiality_impact string, "
    "integrity_impact string, availability_impact string, is_critical_1 boolean, gold_load_timestamp timestamp",
    ("gold", "dim_severity"): "severity_key int, severity_name string, severity_rank int, min_score decimal(3,1), "
    "max_score decimal(3,1)",
    ("gold", "fact_vulnerability_scores"): "fact_vuln_score_key bigint, dim_cve_key bigint, "
    "cvss_characteristic_key bigint, severity_key int, base_score decimal(3,1), exploitability_score decimal(4,1), "
    "impact_score decimal(4,1), gold_load_timestamp timestamp",
}


def create_layers(spark: SparkSession, layers: Sequence[str] = LAYERS) -> None:
    """Create the layer databases when missing (idempotent)."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def reset_layers(spark: SparkSession, layers: Sequence[str]) -> None:
    """Drop the named layer databases with their tables (catalogue entries only;
    snapshot folders are left to the storage retention policy)."""
    for layer in layers:
        spark.sql(f"DROP DATABASE IF EXISTS `{layer}` CASCADE")


def conform(df: DataFrame, layer: str, table: str) -> DataFrame:
    """Select and cast a frame to the declared columns of a stored table.

    Fails for a missing column and for a type that Spark would not store as the
    declared one.
    """
    target = df.sparkSession.createDataFrame([], TABLE_SCHEMAS[(layer, table)]).schema
    missing = [name for name in target.names if name not in df.columns]
    if missing:
        raise ValueError(f"{layer}.{table} lacks the columns {', '.join(missing)}")
    return df.to(target)


def register(spark: SparkSession, layer: str, table: str, table_path: str) -> str | None:
    """Point ``layer.table`` at the newest committed version of a snapshot table."""
    path = loads.current_version_path(spark, table_path)
    if path is None:
        return None
    create_layers(spark, [layer])
    name = f"`{layer}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    if any(c.isPartition for c in spark.catalog.listColumns(f"{layer}.{table}")):
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return path


def list_layer_tables(spark: SparkSession, layers: Sequence[str] = LAYERS) -> list[tuple[str, str]]:
    """(layer, table) of every registered table in the layer databases."""
    out = []
    for layer in layers:
        if spark.catalog.databaseExists(layer):
            out.extend((layer, t.name) for t in spark.catalog.listTables(layer))
    return sorted(out)
