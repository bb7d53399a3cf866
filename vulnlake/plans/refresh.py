"""Scheduled runs that write the layer tables, and gold extracts.

``load_landings`` writes one or more landings to the stored bronze tables, each
landing as a partition of its own; ``bronze_tables`` reads what they amount to
(the newest copy of each advisory, the score and reference rows of each file's
newest landing). ``end_to_end_refresh`` runs every layer in
dependency order, each table written as a new snapshot version read back by
the next step; a per-run marker per finished table lets a stopped run
resume without redoing or duplicating work, and makes a rerun with the same
run time a no-op. ``publish_gold_extracts`` ships the star schema under the
run date, replacing an earlier publication of that date.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.batches import batch_date
from vulnlake.operators import loads
from vulnlake.operators.latest import latest_by
from vulnlake.plans import bronze, normalize, silver, star, summary
from vulnlake.session import DEFAULT_AS_OF
from vulnlake.sources import catalog
from vulnlake.sources.schemas import LANDED_ELEMENT_DDL

BRONZE_CVE_STORED = [*bronze.BRONZE_CVE_COLUMNS, "position"]
BRONZE_CVSS_STORED = [*bronze.BRONZE_CVSS_COLUMNS, "ingested_at", "position"]
BRONZE_REFERENCE_STORED = ["cve_id", "url", "tags", "source_file", "ingested_at", "position", "ref_index"]

REFRESH_TABLES = (
    "bronze_cve",
    "bronze_cvss",
    "bronze_references",
    "silver_cve",
    "silver_cvss",
    "silver_references",
    "vulnerability_summary",
    "dim_cve",
    "dim_cvss_characteristics",
    "dim_severity",
    "fact_vulnerability_scores",
)
GOLD_TABLES = ("dim_cve", "dim_cvss_characteristics", "dim_severity", "fact_vulnerability_scores")
# Catalogue name (layer database, table) of each table a refresh writes.
CATALOG_NAMES = {
    "bronze_cve": ("bronze", "cve"),
    "bronze_cvss": ("bronze", "cvss_v3"),
    "bronze_references": ("bronze", "cve_references"),
    "silver_cve": ("silver", "cve"),
    "silver_cvss": ("silver", "cvss_v3"),
    "silver_references": ("silver", "cve_references"),
    "vulnerability_summary": ("silver", "vulnerability_summary"),
    "dim_cve": ("gold", "dim_cve"),
    "dim_cvss_characteristics": ("gold", "dim_cvss_characteristics"),
    "dim_severity": ("gold", "dim_severity"),
    "fact_vulnerability_scores": ("gold", "fact_vulnerability_scores"),
}


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


# Partition column of the bronze tables: the landing (file name and time) that a row came with,
# and the stretch of 2 ** STRETCH_BITS positions in it, after the first.
LANDING = "landing"
STRETCH_BITS = 16


def stretch() -> Column:
    return F.shiftright("position", STRETCH_BITS)


def landing_name(landed_at: str) -> Column:
    return F.concat_ws("@", "source_file", F.col(landed_at).cast("string"), F.when(stretch() > 0, stretch().cast("string")))


def _bronze_rows(landed: DataFrame) -> dict[str, DataFrame]:
    """The rows that landed elements give each bronze table, as stored."""
    return {
        "bronze_cve": normalize.normalize_cve_rows(landed, distinct=False).select(*BRONZE_CVE_STORED),
        "bronze_cvss": normalize.normalize_cvss_rows(landed).select(*BRONZE_CVSS_STORED),
        "bronze_references": normalize.normalize_reference_rows(landed).select(*BRONZE_REFERENCE_STORED),
        "bronze_cve_quarantine": normalize.cve_quarantine(landed),
    }


def load_landings(spark: SparkSession, warehouse: str, landed: DataFrame, landings: DataFrame | None = None) -> None:
    """Load the landings in ``landed`` (landed-element rows) into bronze.

    ``landings`` lists (source_file, landed_at) of the landings including those
    without elements; by default it is taken from ``landed``. Every landing
    also leaves a row without an id in each table. It makes an empty
    landing known, which clears its file's rows, and replaces what an earlier
    load of the same landing wrote. Landings may come in any order and more
    than once; a large one may come in parts that hold whole stretches of it.
    """
    landed = landed.persist()
    arrived = landed if landings is None else landings.withColumn("position", F.lit(0))
    begin = F.shiftleft(stretch(), STRETCH_BITS).alias("position")
    arrived = arrived.select("source_file", F.col("landed_at").alias("ingested_at"), begin).distinct()
    for name, rows in _bronze_rows(landed).items():
        marked = rows.unionByName(arrived, allowMissingColumns=True).withColumn(LANDING, landing_name("ingested_at"))
        loads.write_partitions(marked, table_path(warehouse, name), LANDING)
    landed.unpersist()


def load_latest_file(spark: SparkSession, warehouse: str, records: DataFrame) -> dict[str, int]:
    """The feed's bronze entry point: load only the newest landing.

    Returns the three bronze table sizes after the load plus the batch's
    advisory count (distinct ids of the landing) and the bronze total.
    """
    newest = records.agg(F.max(F.struct("landed_at", "source_file")).alias("_l")).select(
        F.col("_l").getField("landed_at").alias("landed_at"), F.col("_l").getField("source_file").alias("source_file")
    )
    landed = records.join(F.broadcast(newest), ["landed_at", "source_file"], "left_semi")
    load_landings(spark, warehouse, landed)
    counts = {name: table.count() for name, table in bronze_tables(spark, warehouse).items() if name in BRONZE_PUBLISHED}
    batch = normalize.normalize_cve_rows(landed, distinct=False).select("cve_id").distinct().count()
    return {**counts, "batch_cves": batch, "bronze_total": counts["bronze_cve"]}


BRONZE_PUBLISHED = {
    "bronze_cve": bronze.BRONZE_CVE_COLUMNS,
    "bronze_cvss": bronze.BRONZE_CVSS_COLUMNS,
    "bronze_references": bronze.BRONZE_REFERENCE_COLUMNS,
}


def bronze_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The bronze tables as all loaded landings leave them, and the quarantine."""
    rows = {
        name: spark.read.schema(empty.schema.add(LANDING, "string")).parquet(table_path(warehouse, name))
        for name, empty in _bronze_rows(spark.createDataFrame([], LANDED_ELEMENT_DDL)).items()
    }
    known = {name: table.where("cve_id is not null") for name, table in rows.items()}
    found = {"bronze_cve": latest_by(known["bronze_cve"], ["cve_id"], bronze.upsert_order(), bronze.BRONZE_CVE_COLUMNS[1:])}
    for name in ("bronze_cvss", "bronze_references"):
        newest = rows[name].groupBy("source_file").agg(F.max("ingested_at").alias("ingested_at"))
        found[name] = known[name].join(newest, ["source_file", "ingested_at"], "left_semi").select(*BRONZE_PUBLISHED[name])
    return {**found, "bronze_cve_quarantine": known["bronze_cve_quarantine"].drop(LANDING)}


class _RunLog:
    """Markers of the tables a run (identified by its run time) finished."""

    def __init__(self, spark: SparkSession, warehouse: str, as_of: _dt.datetime):
        self.spark = spark
        self.root = f"{warehouse.rstrip('/')}/_runs/{as_of:%Y%m%dT%H%M%S}"

    def _path(self, table: str):
        return loads._fs(self.spark, f"{self.root}/{table}.json")

    def done(self, table: str) -> dict | None:
        fs, path = self._path(table)
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream)
            )
            return json.loads(reader.readLine())
        finally:
            stream.close()

    def finish(self, table: str, version: str, rows: int) -> None:
        fs, path = self._path(table)
        out = fs.create(path, True)
        try:
            out.write(json.dumps({"version": version, "rows": rows}).encode("utf-8"))
        finally:
            out.close()


def end_to_end_refresh(
    spark: SparkSession,
    records: DataFrame,
    warehouse: str,
    as_of: _dt.datetime | None = None,
    register_tables: bool = False,
) -> DataFrame:
    """Write every layer table for one run; return (table_name, row_count).

    With ``register_tables`` each written table is also registered in its
    layer database (``bronze.cve``, ``gold.fact_vulnerability_scores``, ...).
    """
    as_of = as_of or DEFAULT_AS_OF
    log = _RunLog(spark, warehouse, as_of)
    results: dict[str, int] = {}

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(log.done(name)["version"])

    def step(name: str, build, partition_by=None) -> None:
        mark = log.done(name)
        if mark is None:
            path, rows = loads.write_version(build(), table_path(warehouse, name), partition_by=partition_by)
            log.finish(name, path, rows)
            mark = {"version": path, "rows": rows}
        results[name] = mark["rows"]

    by_batch = ["batch_date"]
    with_batch = F.col("source_file")
    step("bronze_cve", lambda: bronze.load_bronze_cve(records))
    step(
        "bronze_cvss",
        lambda: bronze.bronze_cvss_rows(records).select(*BRONZE_CVSS_STORED).withColumn("batch_date", batch_date(with_batch)),
        by_batch,
    )
    step(
        "bronze_references",
        lambda: bronze.bronze_reference_state(records).withColumn("batch_date", batch_date(with_batch)),
        by_batch,
    )
    step("silver_cve", lambda: silver.silver_cve_latest_batch(stored("bronze_cve"), as_of))
    step(
        "silver_cvss",
        lambda: silver.newest_batch_partition(stored("bronze_cvss"))
        .withColumn("silver_load_timestamp", silver.as_of_literal(as_of))
        .select(*silver.SILVER_CVSS_COLUMNS),
    )
    step(
        "silver_references",
        lambda: silver.newest_batch_partition(stored("bronze_references"))
        .withColumn("silver_load_timestamp", silver.as_of_literal(as_of))
        .select(*silver.SILVER_REFERENCE_COLUMNS),
    )
    step(
        "vulnerability_summary",
        lambda: summary.vulnerability_summary(stored("bronze_cve"), stored("bronze_cvss"), as_of),
    )
    step("dim_cve", lambda: star.dim_cve(stored("vulnerability_summary"), as_of))
    step("dim_cvss_characteristics", lambda: star.dim_cvss_characteristics(stored("vulnerability_summary"), as_of))
    step("dim_severity", lambda: star.dim_severity(spark))
    step(
        "fact_vulnerability_scores",
        lambda: star.fact_vulnerability_scores(
            stored("vulnerability_summary"), stored("dim_cvss_characteristics"), stored("dim_severity"), as_of
        ),
    )
    if register_tables:
        for name in REFRESH_TABLES:
            layer, table = CATALOG_NAMES[name]
            catalog.register(spark, layer, table, table_path(warehouse, name))
    rows = [(name, int(results[name])) for name in REFRESH_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def publish_gold_extracts(
    spark: SparkSession, gold: dict[str, DataFrame], extract_root: str, as_of: _dt.datetime | None = None
) -> DataFrame:
    """Write each gold table under ``extract_date=<date of as_of>``.

    Each extract folder is overwritten as a whole, so republishing a date
    replaces that date's extracts instead of adding to them.
    """
    as_of = as_of or DEFAULT_AS_OF
    day = as_of.date()
    rows = []
    for name in GOLD_TABLES:
        path = f"{extract_root.rstrip('/')}/extract_date={day:%Y-%m-%d}/{name}"
        gold[name].write.mode("overwrite").parquet(path)
        rows.append((name, day, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, extract_date date, row_count bigint")
