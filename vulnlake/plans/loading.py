"""Records of the loads themselves: what each landing brought, lost or left out."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.functions import cvss, text
from vulnlake.functions.timestamps import invalid_timestamp
from vulnlake.operators.keys import dense_key
from vulnlake.plans import landing, normalize, refresh
from vulnlake.session import DEFAULT_AS_OF
from vulnlake.sources.landing import read_window_batch

LANDING = ["source_file", "landed_at"]


def cve_quarantine_table(records: DataFrame) -> DataFrame:
    """Elements with an unreadable timestamp, each with only its unreadable texts."""
    published, modified = F.col("published_text"), F.col("last_modified_text")
    return normalize.cve_quarantine(records).select(
        "source_file",
        F.col("ingested_at").alias("landed_at"),
        "position",
        "cve_id",
        F.when(invalid_timestamp(published), published).alias("bad_published"),
        F.when(invalid_timestamp(modified), modified).alias("bad_last_modified"),
    )


def _elements(records: DataFrame) -> DataFrame:
    """One narrow row per landed element, with the rows it gives the bronze tables."""
    cve = F.col("cve")
    return records.select(
        *LANDING,
        "position",
        F.nullif(cve.getField("id"), F.lit("")).alias("cve_id"),
        (invalid_timestamp(cve.getField("published")) | invalid_timestamp(cve.getField("lastModified"))).alias("unreadable"),
        F.coalesce(cvss.has_entry(cve.getField("metrics")), F.lit(False)).cast("bigint").alias("score_rows"),
        text.size_or_zero(cve.getField("references")).cast("bigint").alias("reference_rows"),
        F.sha2(F.to_json(cve), 256).alias("content"),
    ).dropDuplicates([*LANDING, "position"])


def _landings(records: DataFrame) -> DataFrame:
    """Every landing with the landings of the same file before and after it."""
    order = Window.partitionBy("source_file").orderBy("landed_at")
    return (
        records.select(LANDING)
        .distinct()
        .select("*", F.lag("landed_at").over(order).alias("previous"), F.lead("landed_at").over(order).alias("next"))
    )


def landing_log(records: DataFrame) -> DataFrame:
    """Every landing in load order, with what became of its elements.

    An element is loaded, set aside for an unreadable timestamp, or skipped
    for lack of an id. A landing is superseded once its file landed again.
    """
    has_id = F.col("cve_id").isNotNull()
    counts = _elements(records).groupBy(LANDING).agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_if(has_id & ~F.col("unreadable")).alias("loaded"),
        F.count_if(has_id & F.col("unreadable")).alias("quarantined"),
        F.count_if(~has_id).alias("skipped"),
        F.coalesce(F.sum(F.when(has_id, F.col("score_rows"))), F.lit(0)).alias("score_rows"),
        F.coalesce(F.sum(F.when(has_id, F.col("reference_rows"))), F.lit(0)).alias("reference_rows"),
    )
    logged = counts.join(_landings(records), LANDING).withColumn("superseded", F.col("next").isNotNull())
    numbered = dense_key(logged.drop("previous", "next"), [F.col("landed_at").asc(), F.col("source_file").asc()], "load_seq")
    return numbered.select(F.col("load_seq").cast("int").alias("load_seq"), *counts.columns, "superseded")


def refetch_differences(records: DataFrame) -> DataFrame:
    """Advisories that a repeated fetch of a window added, changed or removed.

    Each landing is compared with the one before it of the same file. Every
    distinct content of an advisory is marked with the side it occurs on, so
    no advisory's copies are ever gathered in one place.
    """
    key = ["source_file", "later", "earlier", "cve_id"]
    contents = (
        _elements(records)
        .where("cve_id is not null")
        .groupBy(*LANDING, "cve_id", "content")
        .agg(F.sum("score_rows").alias("score_rows"), F.sum("reference_rows").alias("reference_rows"))
        .join(_landings(records), LANDING)
    )
    sides = F.array(
        F.struct(F.col("landed_at").alias("later"), F.col("previous").alias("earlier"), F.lit(True).alias("is_later")),
        F.struct(F.col("next").alias("later"), F.col("landed_at").alias("earlier"), F.lit(False).alias("is_later")),
    )
    compared = (
        contents.select("source_file", "cve_id", "content", "score_rows", "reference_rows", F.inline(sides))
        .where("later is not null and earlier is not null")
        .groupBy(*key, "content")
        .agg(
            F.bool_or("is_later").alias("in_later"),
            F.bool_or(~F.col("is_later")).alias("in_earlier"),
            F.sum(F.when(~F.col("is_later"), F.col("score_rows"))).alias("score_rows"),
            F.sum(F.when(~F.col("is_later"), F.col("reference_rows"))).alias("reference_rows"),
        )
        .groupBy(key)
        .agg(
            F.bool_or("in_later").alias("in_later"),
            F.bool_or("in_earlier").alias("in_earlier"),
            F.bool_or(F.col("in_later") != F.col("in_earlier")).alias("differs"),
            F.sum("score_rows").alias("score_rows"),
            F.sum("reference_rows").alias("reference_rows"),
        )
        .where("differs")
    )
    removed = ~F.col("in_later")
    change = F.when(removed, "removed").when(~F.col("in_earlier"), "added").otherwise("changed")
    return compared.select(
        "source_file",
        F.col("later").alias("landed_at"),
        F.col("earlier").alias("previous_landed_at"),
        "cve_id",
        change.alias("change"),
        F.when(removed, F.col("score_rows")).otherwise(F.lit(0)).cast("bigint").alias("lost_scores"),
        F.when(removed, F.col("reference_rows")).otherwise(F.lit(0)).cast("bigint").alias("lost_references"),
    )


def load_window_batch(
    spark: SparkSession, records: DataFrame, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Land the window ending at ``as_of`` as one batch, read it back and load it.

    Writes the batch under ``folder``/landing and the bronze tables under
    ``folder``/bronze; returns the advisories loaded. A rerun with the same
    ``as_of`` replaces the batch and leaves the tables' rows unchanged.
    """
    landed_at = as_of.replace(microsecond=0)
    path = landing.write_window_batch(records, f"{folder}/landing", as_of, days)
    batch = read_window_batch(spark, path, landed_at)
    applied = spark.range(1).select(
        F.lit(landing.window_batch_name(as_of, days)).alias("source_file"), F.lit(landed_at).cast("timestamp_ntz").alias("landed_at")
    )
    refresh.load_landings(spark, f"{folder}/bronze", batch, applied)
    metrics = F.col("cve.metrics")
    data = F.when(cvss.has_entry(metrics), cvss.chosen_entry(metrics).getField("cvssData"))
    fields = {
        "version": data.getField("version"),
        "vector": data.getField("vectorString"),
        "base_score": data.getField("baseScore"),
        "base_severity": data.getField("baseSeverity"),
        "reference_count": text.size_or_zero(F.col("cve.references")).cast("bigint"),
    }
    return normalize.normalize_cve_rows(batch, extra=fields).select(
        "cve_id", "published", "last_modified", "description", *fields, "source_file", "ingested_at"
    )
