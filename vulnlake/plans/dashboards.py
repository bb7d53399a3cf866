"""Page-level reports computed from one snapshot.

A dashboard page shows several panels; if each panel recomputed the star
schema, panels could disagree while data lands. These jobs first pin the
input tables (a reliable checkpoint, written once to the shared checkpoint
folder) and compute every panel from that pinned copy. Panels are returned
together in one long table: ``panel`` names the panel, ``row_number`` keeps
the panel's own order, and each row carries its values as name/value pairs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.plans import marts
from vulnlake.plans import summary as summary_plan
from vulnlake.session import checkpoint_dir

def _pin(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    pinned = {}
    for name, df in frames.items():
        checkpoint_dir(df.sparkSession)
        pinned[name] = df.checkpoint(eager=True)
    return pinned


def _panel(name: str, df: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Rows of one panel as (panel, row_number, map of column -> text)."""
    cols = df.columns
    values = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))])
    if order:
        numbered = df.select(values.alias("values"), F.row_number().over(Window.orderBy(*order)).alias("row_number"))
    else:
        numbered = df.select(values.alias("values"), F.lit(1).alias("row_number"))
    return numbered.select(F.lit(name).alias("panel"), F.col("row_number").cast("int").alias("row_number"), "values")


def dashboard_refresh(gold: dict[str, DataFrame], top_n: int = 20) -> DataFrame:
    """KPIs, severity distribution and top vulnerabilities from one snapshot.

    Only the bounded panel results are numbered with a global window (at most
    five severities and ``top_n`` rows).
    """
    g = _pin({k: gold[k] for k in ("dim_cve", "dim_severity", "fact_vulnerability_scores")})
    fact, dim, severity = g["fact_vulnerability_scores"], g["dim_cve"], g["dim_severity"]
    kpis = marts.dashboard_kpis(fact, severity)
    dist = marts.severity_distribution(fact, severity)
    top = marts.top_vulnerabilities(fact, dim, severity, top_n)
    top_order = [
        F.col("base_score").desc_nulls_last(),
        F.col("impact_score").desc_nulls_last(),
        F.col("published_at").desc_nulls_last(),
        F.col("cve_id").asc_nulls_last(),
        F.col("exploitability_score").asc_nulls_last(),
        F.col("severity_name").asc_nulls_last(),
    ]
    return (
        _panel("kpis", kpis)
        .unionByName(_panel("severity_distribution", dist, [F.col("severity_rank").desc()]))
        .unionByName(_panel("top_vulnerabilities", top, top_order))
    )


def exploration_session(bronze_tables: dict[str, DataFrame], as_of: _dt.datetime | None = None) -> DataFrame:
    """Summary peek, spotlight, severity mix, recency, tags and versions."""
    b = _pin(bronze_tables)
    cve, cvss_rows, refs = b["bronze_cve"], b["bronze_cvss"], b["bronze_references"]
    cvss = cvss_rows.drop("ingested_at", "position")
    summary_rows = summary_plan.summary_rows(cve, cvss_rows, as_of).drop(*summary_plan.ROW_IDENTITY)
    peek = marts.summary_peek(summary_rows, 10)
    spot = marts.spotlight(cve, cvss, 50)
    mix = marts.severity_mix(cvss)
    recent = marts.recent_modified(cve, 10)
    tags = marts.tag_coverage(refs, 50)
    versions = marts.cvss_versions(cvss)
    return (
        _panel("summary_peek", peek, [F.col("cve_id").asc_nulls_last()])
        .unionByName(
            _panel(
                "spotlight",
                spot,
                [
                    F.col("base_score").desc_nulls_last(),
                    F.col("last_modified").desc_nulls_last(),
                    F.col("cve_id").asc_nulls_last(),
                    F.col("vector").asc_nulls_last(),
                    F.col("version").asc_nulls_last(),
                ],
            )
        )
        .unionByName(_panel("severity_mix", mix, [F.col("count").desc(), F.col("base_severity").asc_nulls_last()]))
        .unionByName(_panel("recent_modified", recent, [F.col("last_modified").desc_nulls_last(), F.col("cve_id")]))
        .unionByName(_panel("tag_coverage", tags, [F.col("record_count").desc(), F.col("tags")]))
        .unionByName(_panel("cvss_versions", versions, [F.col("version").asc_nulls_last()]))
    )
