"""How severe advisories are judged to be: disputes between assessors, and the dashboard over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions import cvss
from vulnlake.plans import enrichment, normalize

LANDING = ["source_file", "ingested_at"]


def _assessments() -> Column:
    """(severity, score) of every score entry of a landed element that names a severity."""
    metrics = F.col("cve").getField("metrics")

    def listed(version: str) -> Column:
        entries = F.transform(
            metrics.getField(version),
            lambda e: F.struct(
                F.upper(e.getField("cvssData").getField("baseSeverity")).alias("severity"),
                e.getField("cvssData").getField("baseScore").alias("score"),
            ),
        )
        return F.coalesce(entries, F.array().cast("array<struct<severity:string,score:double>>"))

    both = F.concat(listed("cvssMetricV31"), listed("cvssMetricV30"))
    return F.filter(both, lambda a: a["severity"].isNotNull())


def disputed_severities(records: DataFrame) -> DataFrame:
    """Advisories whose assessors name different severities, with the score taken and the range.

    ``understated`` tells that some assessor's score is above the one taken, or
    that only the one taken is missing.
    """
    rows = enrichment.advisories(records, _all=_assessments()).where(
        F.size(F.array_distinct(F.transform("_all", lambda a: a["severity"]))) > 1
    )
    scores = F.transform("_all", lambda a: a["score"])
    chosen, highest = F.col("chosen_score"), F.col("highest_score")
    return rows.select(
        "cve_id",
        F.upper("base_severity").alias("chosen_severity"),
        F.col("base_score").alias("chosen_score"),
        F.array_min(scores).alias("lowest_score"),
        F.array_max(scores).alias("highest_score"),
    ).withColumn("understated", F.coalesce(highest > chosen, chosen.isNull() & highest.isNotNull()))


def _month(ts: str) -> Column:
    return F.trunc(F.to_date(ts), "month")


def dashboard_history(records: DataFrame) -> DataFrame:
    """The dashboard's numbers as they stood at the end of every month.

    A score row counts from the month in which its file landed and its advisory
    was known until the file lands again. So each row adds to one month and is
    taken off another, and running totals over the months give all states in
    one pass over the landings.
    """
    landings = records.select("source_file", F.col("landed_at").alias("ingested_at")).distinct()
    again = F.lead(_month("ingested_at")).over(Window.partitionBy("source_file").orderBy("ingested_at"))
    held = landings.select(*LANDING, _month("ingested_at").alias("start"), again.alias("until")).where(
        "until is null or until > start"
    )
    score = F.col("base_score").cast("decimal(3,1)")
    # Counted per advisory before the join, so one with many landings brings few rows to it.
    counted = (
        normalize.normalize_cvss_rows(records)
        .where(F.col("base_severity").isin(*cvss.SEVERITY_ORDER))
        .join(held, LANDING)
        .groupBy("cve_id", "start", "until", "base_severity")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(score).alias("scored"),
            F.coalesce(F.sum((score * 10).cast("bigint")), F.lit(0)).alias("tenths"),
        )
    )
    known = normalize.normalize_cve_rows(records, distinct=False).groupBy("cve_id").agg(F.min(_month("ingested_at")).alias("known"))
    spans = counted.join(known, "cve_id").withColumn("start", F.greatest("start", "known")).where(
        "until is null or until > start"
    )
    totals = ["scored", "tenths", *cvss.SEVERITY_ORDER]
    per_severity = [F.when(F.col("base_severity") == s, F.col("n")).otherwise(0).alias(s) for s in cvss.SEVERITY_ORDER]
    added = spans.select("start", "until", "scored", "tenths", *per_severity)
    removed = added.where("until is not null").select(F.col("until").alias("month"), *[(-F.col(c)).alias(c) for c in totals])
    changes = added.select(F.col("start").alias("month"), *totals).unionByName(removed)
    changes = changes.groupBy("month").agg(*[F.sum(c).alias(c) for c in totals])

    ends = records.agg(F.min(_month("landed_at")).alias("first"), F.max(_month("landed_at")).alias("last"))
    months = ends.where("first is not null").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    state = months.join(changes, "month", "left").select(
        "month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in totals]
    )
    total = sum((F.col(s) for s in cvss.SEVERITY_ORDER), F.lit(0)).cast("bigint")
    return state.select(
        "month",
        total.alias("total_vulnerabilities"),
        *[F.when(total > 0, F.col(s)).cast("bigint").alias(f"{s.lower()}_count") for s in cvss.SEVERITY_ORDER],
        # Hundredths of the mean, rounded half up once, in whole numbers.
        F.expr("case when scored > 0 then ((tenths * 20 + scored) div (scored * 2)) / 100 end").cast("double").alias("avg_base_score"),
    )

