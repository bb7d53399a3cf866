"""Silver layer: promote the newest bronze batch, rerun-safe reloads.

The batch guards compare against one scalar (the newest batch day). That
scalar is a one-row aggregate; joining it back is a broadcast of one row.
Range conditions are written as ``ts >= day and ts < day + 1`` so they stay
pushable, instead of casting every timestamp to a date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.batches import batch_date
from vulnlake.plans import bronze, normalize
from vulnlake.session import DEFAULT_AS_OF

SILVER_CVE_COLUMNS = ["cve_id", "published", "last_modified", "description", "silver_load_timestamp"]
SILVER_CVSS_COLUMNS = [
    "cve_id",
    "version",
    "vector",
    "base_score",
    "base_severity",
    "exploitability_score",
    "impact_score",
    "silver_load_timestamp",
]
SILVER_REFERENCE_COLUMNS = ["cve_id", "url", "tags", "silver_load_timestamp"]


def as_of_literal(as_of: _dt.datetime | None) -> Column:
    return F.lit(as_of or DEFAULT_AS_OF).cast("timestamp_ntz")


def newest_ingest_day(bronze_cve: DataFrame) -> DataFrame:
    """One row: the greatest calendar date of ingested_at."""
    return bronze_cve.agg(F.max(F.to_date("ingested_at")).alias("_day"))


def newest_day_bronze(records: DataFrame) -> DataFrame:
    """The bronze advisories of the newest ingestion day, from that day's elements alone.

    An advisory that landed on the newest day was kept from a landing of that
    day, so older landings need not be compared. The day is found in a narrow
    scan and passed on as a literal, which lets the second scan skip older files.
    """
    day = normalize.normalize_cve_rows(records, distinct=False).agg(F.max(F.to_date("ingested_at"))).first()[0]
    newest = F.col("landed_at") >= F.lit(day).cast("timestamp_ntz")
    return bronze.load_bronze_cve(records.where(newest if day else F.lit(False)))


def silver_cve_latest_batch(bronze_cve: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Bronze advisories ingested on the newest ingestion day, stamped as_of."""
    day = newest_ingest_day(bronze_cve)
    start = F.col("_day").cast("timestamp_ntz")
    within = (F.col("ingested_at") >= start) & (F.col("ingested_at") < F.date_add("_day", 1).cast("timestamp_ntz"))
    return (
        bronze_cve.join(F.broadcast(day), within, "inner")
        .withColumn("silver_load_timestamp", as_of_literal(as_of))
        .select(*SILVER_CVE_COLUMNS)
    )


def _newest_batch_rows(bronze: DataFrame) -> DataFrame:
    """Rows whose file name encodes the newest batch date.

    Batch dates are derived per distinct file name (a small frame), and
    the rows are selected by a semi-join on the chosen file names.
    """
    files = bronze.select("source_file").distinct().withColumn("_batch", batch_date(F.col("source_file")))
    newest = files.agg(F.max("_batch").alias("_newest"))
    chosen = files.join(F.broadcast(newest), F.col("_batch") == F.col("_newest")).select("source_file")
    return bronze.join(chosen, ["source_file"], "left_semi")


def silver_cvss_latest_batch(bronze_cvss: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Bronze score rows of the newest batch date encoded in file names."""
    return (
        _newest_batch_rows(bronze_cvss)
        .withColumn("silver_load_timestamp", as_of_literal(as_of))
        .select(*SILVER_CVSS_COLUMNS)
    )


def silver_references_latest_batch(bronze_refs: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Bronze reference rows of the newest batch date encoded in file names."""
    return (
        _newest_batch_rows(bronze_refs)
        .withColumn("silver_load_timestamp", as_of_literal(as_of))
        .select(*SILVER_REFERENCE_COLUMNS)
    )


def newest_batch_partition(bronze_by_batch: DataFrame) -> DataFrame:
    """Rows of the newest batch from a table partitioned by ``batch_date``.

    The newest date is one scalar read from the partition column (no data
    columns are scanned); filtering on it as a literal lets Spark prune
    every other partition folder before listing files.
    """
    newest = bronze_by_batch.agg(F.max("batch_date").alias("d")).first()["d"]
    if newest is None:
        return bronze_by_batch.where(F.lit(False))
    return bronze_by_batch.where(F.col("batch_date") == F.lit(newest))


def stand_in_target(cve_rows: DataFrame) -> DataFrame:
    """Silver rows as earlier runs would have loaded them: every normalised
    advisory row, loaded at its ingestion time."""
    return cve_rows.withColumn("silver_load_timestamp", F.col("ingested_at")).select(*SILVER_CVE_COLUMNS)


def in_reload_window(load_ts: Column, as_of: _dt.datetime | None, days: int) -> Column:
    """Calendar date of the load time within [date(as_of) - days, date(as_of)]."""
    run_day = F.to_date(as_of_literal(as_of))
    lower = F.date_sub(run_day, days).cast("timestamp_ntz")
    upper = F.date_add(run_day, 1).cast("timestamp_ntz")
    return (load_ts >= lower) & (load_ts < upper)


def silver_window_reload(
    target: DataFrame, batch: DataFrame, as_of: _dt.datetime | None = None, days: int = 7
) -> DataFrame:
    """Delete the rows loaded in the reload window, then insert the batch.

    Expressed as one new table (kept rows plus batch), so a writer can
    replace the target in one step; rows with a null load time are kept, as
    a SQL DELETE with this predicate would keep them.
    """
    keep = ~F.coalesce(in_reload_window(F.col("silver_load_timestamp"), as_of, days), F.lit(False))
    return target.where(keep).select(*SILVER_CVE_COLUMNS).unionByName(batch.select(*SILVER_CVE_COLUMNS))


def silver_batch_keyed_reload(target: DataFrame, bronze_cve: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Replace only the rows of the batch day being re-run, keep the rest."""
    day = newest_ingest_day(bronze_cve)
    load_day = F.to_date("silver_load_timestamp")
    day = day.withColumn("_one", F.lit(1))
    kept = target.withColumn("_one", F.lit(1)).join(F.broadcast(day), ["_one"], "inner").where(
        ~F.coalesce(load_day == F.col("_day"), F.lit(False))
    )
    batch = silver_cve_latest_batch(bronze_cve, as_of)
    return kept.select(*SILVER_CVE_COLUMNS).unionByName(batch)


def recent_load_flag(cve_rows: DataFrame, as_of: _dt.datetime | None = None, days: int = 7) -> DataFrame:
    """Flag silver rows whose load date lies in the reload window."""
    target = cve_rows.withColumn("silver_load_timestamp", F.col("ingested_at"))
    flag = F.coalesce(in_reload_window(F.col("silver_load_timestamp"), as_of, days), F.lit(False))
    return target.select("source_file", "ingested_at", "position", "cve_id", flag.alias("check_recent_load"))
