"""Backfill of the silver layer: every scheduled daily run, worked out in one pass.

A run takes in the day's landings, deletes the silver rows loaded in the reload
window before it and inserts the newest bronze batch. Replaying the runs one
after another would read bronze once a day. What bronze held on a day follows
from validity intervals instead: an advisory belongs to the day it last landed
by then, and a file's score and reference rows hold from their landing until the
file lands again. So all runs are counted from one row per landing.

Silver rows are stored by the date of the run that loaded them, and only those
that no later run deleted. The run log is written last, in one piece: a backfill
that stopped before it starts again after the last logged run, and a run that
is in the log is never repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.functions.batches import batch_date
from vulnlake.operators import loads
from vulnlake.operators.latest import latest_by
from vulnlake.plans import bronze, normalize, silver

RELOAD_DAYS = 7
RUN_LOG = "silver_runs"
LOG_DDL = "run_date date, table_name string, deleted_rows bigint, inserted_rows bigint, total_rows bigint"
TABLES = {
    "silver_cve": silver.SILVER_CVE_COLUMNS[:-1],
    "silver_cvss": silver.SILVER_CVSS_COLUMNS[:-1],
    "silver_references": silver.SILVER_REFERENCE_COLUMNS[:-1],
}
LANDING = ["source_file", "ingested_at"]


def run_dates(records: DataFrame) -> DataFrame:
    """(run_date, run, runs): the days on which something landed, numbered from 1, and their number. One row a day."""
    days = records.select(F.to_date("landed_at").alias("run_date")).distinct()
    number = F.row_number().over(Window.orderBy("run_date"))
    return days.select("run_date", number.alias("run"), F.count(F.lit(1)).over(Window.partitionBy()).alias("runs"))


def live_loads(runs: DataFrame, days: int) -> DataFrame:
    """The run dates whose silver rows no later run has deleted."""
    following = F.lead("run_date").over(Window.orderBy("run_date"))
    later = runs.select("run_date").distinct().withColumn("next", following)
    return later.where(F.col("next").isNull() | (F.datediff("next", "run_date") > days)).select("run_date")


def _advisory_batches(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_date, day, n): the ingestion day that each run promotes, and its number of advisories."""
    by_day = rows.select("cve_id", F.to_date("ingested_at").alias("day")).distinct().groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    newest = F.last(F.when(F.col("n").isNotNull(), F.struct("day", "n")), ignorenulls=True).over(Window.orderBy("run_date"))
    return runs.join(by_day, F.col("run_date") == F.col("day"), "left").select("run_date", newest.alias("b")).select("run_date", "b.day", "b.n")


def _file_batches(rows: DataFrame, records: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_date, source_file, ingested_at, n): the landings that each run promotes, with their rows.

    A landing holds from its day until the day its file lands again; of several
    on one day only the last holds.
    """
    landings = records.select("source_file", F.col("landed_at").alias("ingested_at")).distinct()
    counts = rows.groupBy(LANDING).agg(F.count(F.lit(1)).alias("n"))
    numbered = landings.join(runs, F.to_date("ingested_at") == F.col("run_date")).drop("run_date")
    until = F.lead("run").over(Window.partitionBy("source_file").orderBy("ingested_at"))
    held = (
        numbered.withColumn("until", F.coalesce(until, F.col("runs") + 1))
        .join(counts, LANDING)
        .where("until > run")
        .select(*LANDING, "n", batch_date(F.col("source_file")).alias("batch"), F.explode(F.sequence(F.col("run").cast("bigint"), F.col("until") - 1)).alias("run"))
        .where("batch is not null")
    )
    newest = held.groupBy("run").agg(F.max("batch").alias("batch"))
    return held.join(newest, ["run", "batch"]).join(runs, "run").select("run_date", *LANDING, "n")


def _run_log(runs: DataFrame, inserted: DataFrame, days: int) -> DataFrame:
    """The log of all runs from what each inserted: (run_date, table_name, n)."""
    names = F.explode(F.array(*map(F.lit, TABLES))).alias("table_name")
    every = runs.select("run_date", names).join(inserted, ["run_date", "table_name"], "left")
    order = Window.partitionBy("table_name").orderBy("run_date")
    # Rows older than the last run's are either out of the window or already deleted.
    in_window = F.datediff("run_date", F.lag("run_date").over(order)) <= days
    counted = every.select(
        "run_date",
        "table_name",
        F.coalesce("n", F.lit(0)).alias("inserted_rows"),
        F.when(in_window, F.coalesce(F.lag("n").over(order), F.lit(0))).otherwise(0).alias("deleted_rows"),
    )
    total = F.sum(F.col("inserted_rows") - F.col("deleted_rows")).over(order)
    return counted.withColumn("total_rows", total).select("run_date", "table_name", "deleted_rows", "inserted_rows", "total_rows")


def run_log(spark: SparkSession, folder: str) -> DataFrame | None:
    """The log of the runs done so far, or None before the first."""
    return loads.read_table(spark, f"{folder}/{RUN_LOG}", LOG_DDL)


def backfill_silver(spark: SparkSession, records: DataFrame, folder: str, days: int = RELOAD_DAYS) -> DataFrame:
    """Do every daily run that is not yet in the log; return the log.

    Writes the three silver tables and the log under ``folder``.
    """
    runs = run_dates(records).persist()
    done = run_log(spark, folder)
    last = done.agg(F.max("run_date")).first()[0] if done is not None else None
    new = F.lit(True) if last is None else F.col("run_date") > F.lit(last)
    if runs.where(new).isEmpty():
        return done if done is not None else spark.createDataFrame([], LOG_DDL)
    rows = {
        "silver_cve": normalize.normalize_cve_rows(records, distinct=False),
        "silver_cvss": normalize.normalize_cvss_rows(records),
        "silver_references": normalize.normalize_reference_rows(records),
    }
    batches = {
        "silver_cve": _advisory_batches(rows["silver_cve"], runs).persist(),
        "silver_cvss": _file_batches(rows["silver_cvss"], records, runs).persist(),
        "silver_references": _file_batches(rows["silver_references"], records, runs).persist(),
    }
    live = live_loads(runs, days).where(new)
    for name, columns in TABLES.items():
        promoted = batches[name].join(live, "run_date").drop("n")
        if name == "silver_cve":
            dated = rows[name].withColumn("day", F.to_date("ingested_at")).join(promoted, "day")
            loaded = latest_by(dated, ["run_date", "cve_id"], bronze.upsert_order(), columns[1:])
        else:
            loaded = rows[name].join(promoted, LANDING)
        loads.write_partitions(loaded.select(*columns, F.col("run_date").alias("load_date")), f"{folder}/{name}", "load_date")
    inserted = None
    for name, batch in batches.items():
        counts = batch.groupBy("run_date").agg(F.sum("n").alias("n")).withColumn("table_name", F.lit(name))
        inserted = counts if inserted is None else inserted.unionByName(counts)
    _run_log(runs, inserted, days).where(new).coalesce(1).write.mode("append").parquet(f"{folder}/{RUN_LOG}")
    for frame in (runs, *batches.values()):
        frame.unpersist()
    return run_log(spark, folder)


def silver_tables(spark: SparkSession, folder: str, days: int = RELOAD_DAYS) -> dict[str, DataFrame]:
    """The silver tables as the runs in the log leave them, with the date of the run that loaded each row."""
    live = live_loads(run_log(spark, folder), days).withColumnRenamed("run_date", "load_date")
    return {name: spark.read.parquet(f"{folder}/{name}").join(live, "load_date", "left_semi") for name in TABLES}
