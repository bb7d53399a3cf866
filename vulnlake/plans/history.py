"""Advisory history: slowly changing versions, rescoring, analysis latency.

Per-advisory ordered logic (previous version, next kept version) uses the
chunked lag of ``vulnlake.operators.sequence`` with hourly chunks of
last_modified, so an advisory that is re-sent with every change is spread
over many window tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions import cvss
from vulnlake.operators import loads
from vulnlake.operators.latest import latest_by
from vulnlake.operators.sequence import keyed_lag
from vulnlake.plans import normalize

HISTORY_COLUMNS = [
    "cve_id",
    "valid_from",
    "valid_to",
    "description",
    "vuln_status",
    "base_score",
    "base_severity",
    "is_current",
]
TRACKED = ["description", "vuln_status", "base_score", "base_severity"]
# Where a copy came from, in the order in which copies replace each other.
LANDING = ["ingested_at", "source_file", "position"]


def _hour_chunk(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def element_fields() -> dict[str, Column]:
    """Status and chosen score of a landed element."""
    metrics = F.col("cve").getField("metrics")
    entry = cvss.chosen_entry(metrics)
    has = cvss.has_entry(metrics)
    return {
        "vuln_status": F.col("cve").getField("vulnStatus"),
        "base_score": F.when(has, entry.getField("cvssData").getField("baseScore")),
        "base_severity": F.when(has, entry.getField("cvssData").getField("baseSeverity")),
    }


def versions(records: DataFrame) -> DataFrame:
    """One row per (advisory, last_modified): the copy from the latest
    landing, then greatest position. Copies without last_modified are ignored."""
    rows = normalize.normalize_cve_rows(records, distinct=False, extra=element_fields()).where(
        F.col("last_modified").isNotNull()
    )
    return _newest_copies(rows)


def _newest_copies(rows: DataFrame) -> DataFrame:
    return latest_by(rows, ["cve_id", "last_modified"], [F.col(c) for c in LANDING], [*TRACKED, *LANDING])


def history_from_versions(versions_df: DataFrame) -> DataFrame:
    """Keep versions that change a tracked attribute; close validity intervals."""
    lagged = keyed_lag(
        versions_df, ["cve_id"], [F.col("last_modified")], _hour_chunk(F.col("last_modified")), TRACKED, prefix="prev_"
    )
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.col("prev_" + c))
    marked = lagged.withColumn("_keep", ~F.col("prev_exists") | changed)
    kept = marked.where("_keep").select("cve_id", F.col("last_modified").alias("valid_from"), *TRACKED)
    nexts = keyed_lag(
        kept,
        ["cve_id"],
        [F.col("valid_from")],
        _hour_chunk(F.col("valid_from")),
        ["valid_from"],
        prefix="next_",
        descending=True,
    )
    return nexts.select(
        "cve_id",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        *TRACKED,
        F.col("next_valid_from").isNull().alias("is_current"),
    ).select(*HISTORY_COLUMNS)


def advisory_change_history(records: DataFrame) -> DataFrame:
    """Slowly changing history of every advisory's tracked attributes."""
    return history_from_versions(versions(records))


def merge_history(history: DataFrame, stored: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge new landings into a stored history; return (history, versions).

    ``stored`` holds the versions the history was built from, each with the
    landing it came from. Unchanged versions belong to it: a late version
    between two equal ones makes the second a change of its own. Only
    advisories in the new landings are worked out again. Landings may
    come in any order and more than once.
    """
    incoming = versions(records)
    touched = incoming.select("cve_id").distinct()
    merged = _newest_copies(stored.unionByName(incoming))
    renewed = history_from_versions(merged.join(touched, ["cve_id"], "left_semi"))
    return history.join(touched, ["cve_id"], "left_anti").unionByName(renewed), merged


def merge_stored_history(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Merge the landings that the history under ``folder`` does not know yet; return it as stored.

    The list of merged landings is written last, so a merge that was stopped is
    done again, which changes nothing.
    """
    paths = {name: f"{folder}/{name}" for name in ("versions", "history", "landings")}
    landings = ["source_file", "landed_at"]
    merged = loads.read_current(spark, paths["landings"])
    new = records if merged is None else records.join(merged, landings, "left_anti")
    if merged is None or not new.isEmpty():
        past, stored = (loads.read_current(spark, paths[name]) for name in ("history", "versions"))
        if past is None or stored is None:
            stored = versions(new)
            past = history_from_versions(stored)
        else:
            past, stored = merge_history(past, stored, new)
        loads.write_version(past, paths["history"], count_rows=False)
        loads.write_version(stored, paths["versions"], count_rows=False)
        loads.write_version(records.select(landings).distinct(), paths["landings"], count_rows=False)
    return loads.read_current(spark, paths["history"])


def rescored_advisories(history: DataFrame) -> DataFrame:
    """Consecutive history rows whose base score changed."""
    lagged = keyed_lag(
        history,
        ["cve_id"],
        [F.col("valid_from")],
        _hour_chunk(F.col("valid_from")),
        ["base_score", "base_severity"],
        prefix="old_",
    )
    changed = lagged.where(
        F.col("old_base_score").isNotNull() & F.col("base_score").isNotNull() & (F.col("old_base_score") != F.col("base_score"))
    )
    return changed.select(
        "cve_id",
        F.col("valid_from").alias("changed_at"),
        F.col("old_base_score").alias("old_score"),
        F.col("base_score").alias("new_score"),
        F.col("old_base_severity").alias("old_severity"),
        F.col("base_severity").alias("new_severity"),
    )


def analysis_latency(records: DataFrame) -> DataFrame:
    """Hours between an advisory's first landing and first analysed landing."""
    rows = normalize.normalize_cve_rows(
        records, distinct=False, extra={"vuln_status": F.col("cve").getField("vulnStatus")}
    )
    analysed = F.col("vuln_status").isin("Analyzed", "Modified")
    per_cve = rows.groupBy("cve_id").agg(
        F.min("ingested_at").alias("first_seen"),
        F.min(F.when(analysed, F.col("ingested_at"))).alias("first_analyzed"),
    )
    hours = (F.unix_micros(F.col("first_analyzed").cast("timestamp")) - F.unix_micros(F.col("first_seen").cast("timestamp"))) / F.lit(3_600_000_000.0)
    return per_cve.select("cve_id", "first_seen", "first_analyzed", hours.cast("double").alias("hours_to_analysis"))
