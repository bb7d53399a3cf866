"""Enrichment: exploit intelligence, product ownership, SLAs and exposure.

Advisories are the bronze rows together with the landed element each was
taken from ("kept element"), so status, current score, references and CPE
configurations describe exactly the bronze version.

Joins against the ownership and SLA tables broadcast them: both are
reference data that do not grow with the feed. The exploited catalogue and
exploit scores grow, so their joins are left to adaptive execution, which
broadcasts only when the measured size is below the threshold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.functions import cvss, text
from vulnlake.operators.keys import dense_key
from vulnlake.operators.latest import latest_by
from vulnlake.operators.sequence import keyed_lag
from vulnlake.plans import bronze, normalize
from vulnlake.plans.silver import as_of_literal

UNSCORED = "UNSCORED"


def current_score_fields() -> dict[str, Column]:
    """Kept-element fields giving the advisory's current score entry."""
    metrics = F.col("cve").getField("metrics")
    entry = cvss.chosen_entry(metrics)
    has = cvss.has_entry(metrics)
    return {
        "base_score": F.when(has, entry.getField("cvssData").getField("baseScore")),
        "base_severity": F.when(has, entry.getField("cvssData").getField("baseSeverity")),
    }


def advisories(records: DataFrame, **fields: Column) -> DataFrame:
    """Bronze advisories with their current score and requested fields."""
    return bronze.kept_elements(records, {**current_score_fields(), **fields})


def severity_label(severity: Column) -> Column:
    """Upper-cased severity, 'UNSCORED' when missing."""
    return F.coalesce(F.upper(severity), F.lit(UNSCORED))


def catalog_ids(catalog: DataFrame) -> DataFrame:
    return catalog.select("cve_id").distinct()


def _present_among(small: DataFrame, large_ids: DataFrame) -> DataFrame:
    """Ids of a small frame that occur in a large id set.

    The large side is first reduced by a semi-join against the small frame's
    ids, so only matching ids travel to the final join.
    """
    return large_ids.select("cve_id").join(small.select("cve_id").distinct(), ["cve_id"], "left_semi").distinct()


def _flag_in(df: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Add a boolean column: the row's cve_id occurs exactly among ``ids``."""
    marked = ids.select("cve_id", F.lit(True).alias(name))
    return df.join(marked, ["cve_id"], "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


# --- exploit intelligence ----------------------------------------------------


def latest_exploit_score(scores: DataFrame) -> DataFrame:
    """Newest snapshot with a probability, per advisory."""
    scored = scores.where(F.col("epss").isNotNull())
    return latest_by(scored, ["cve_id"], [F.col("score_date")], ["score_date", "epss", "percentile"])


def exploit_score_jumps(scores: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Snapshots whose probability rose by at least ``threshold``.

    Copies are removed per (advisory, date); the previous snapshot comes
    from a chunked lag (monthly chunks), so one advisory with a long
    history is spread over many tasks.
    """
    daily = scores.where(F.col("epss").isNotNull()).dropDuplicates(["cve_id", "score_date"])
    chunk = F.year("score_date") * 12 + F.month("score_date")
    lagged = keyed_lag(daily, ["cve_id"], [F.col("score_date")], chunk, ["score_date", "epss"])
    rise = F.round(F.col("epss") - F.col("prev_epss"), 5)
    return lagged.where(F.col("prev_score_date").isNotNull() & (rise >= F.lit(threshold))).select(
        "cve_id",
        "score_date",
        "epss",
        F.col("prev_score_date").alias("previous_date"),
        F.col("prev_epss").alias("previous_epss"),
    )


def exploit_threshold_backtest(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many advisories each probability threshold flags, and how many exploited ones.

    An exploited advisory counts with its last probability from before it was
    catalogued, so nothing known later leaks in.
    """
    known = scores.join(catalog.select("cve_id", "date_added"), ["cve_id"], "left").where(
        "epss is not null and (date_added is null or score_date < date_added)"
    )
    latest = latest_by(known, ["cve_id"], [F.col("score_date")], ["epss", "date_added"])
    exploited = F.col("date_added").isNotNull()
    rows = F.array(
        *[
            F.struct(
                F.lit(tenth / 10).cast("decimal(2,1)").alias("threshold"),
                F.count_if(F.col("epss") >= tenth / 10).alias("flagged"),
                F.count_if((F.col("epss") >= tenth / 10) & exploited).alias("exploited_flagged"),
            )
            for tenth in range(1, 10)
        ]
    )
    counted = latest.agg(rows.alias("rows"), F.count_if(exploited).alias("exploited")).select("exploited", F.inline("rows"))
    return counted.select(
        "threshold",
        "flagged",
        "exploited_flagged",
        F.try_divide("exploited_flagged", "exploited").alias("coverage"),
        F.try_divide("exploited_flagged", "flagged").alias("efficiency"),
    )


def catalog_due_tracking(catalog: DataFrame, bronze_cve: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Remediation status of every catalogued advisory at the run date."""
    run_day = F.to_date(as_of_literal(as_of))
    status = (
        F.when(F.col("due_date") < run_day, F.lit("overdue"))
        .when(F.col("due_date") <= F.date_add(run_day, 7), F.lit("due_soon"))
        .otherwise(F.lit("open"))
    )
    tracked = _flag_in(catalog, _present_among(catalog, bronze_cve), "in_feed")
    return tracked.select(
        "cve_id",
        "date_added",
        "due_date",
        status.alias("status"),
        F.greatest(F.datediff(run_day, F.col("due_date")), F.lit(0)).cast("int").alias("days_overdue"),
        "in_feed",
        "known_ransomware_use",
    )


def catalog_feed_gaps(catalog: DataFrame, bronze_cve: DataFrame) -> DataFrame:
    """Catalogued advisories the landed feed does not contain."""
    return catalog.join(_present_among(catalog, bronze_cve), ["cve_id"], "left_anti").select(
        "cve_id", "vendor_project", "product", "date_added"
    )


def exploited_backlog(records: DataFrame, catalog: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """High-scoring advisories known or reported to be exploited."""
    refs = F.col("cve").getField("references")
    exploit_tag = F.exists(
        refs,
        lambda r: F.coalesce(
            F.exists(r.getField("tags"), lambda t: F.lower(text.trimmed(t)) == F.lit("exploit")), F.lit(False)
        ),
    )
    rows = advisories(records, exploit_reference=F.coalesce(exploit_tag, F.lit(False)))
    flagged = _flag_in(rows, catalog_ids(catalog), "in_catalog")
    run_day = F.to_date(as_of_literal(as_of))
    chosen = flagged.where((F.col("base_score") >= 7.0) & (F.col("in_catalog") | F.col("exploit_reference")))
    return chosen.select(
        "cve_id",
        "base_score",
        "in_catalog",
        "exploit_reference",
        "published",
        F.datediff(run_day, F.to_date("published")).cast("int").alias("days_open"),
    )


def risk_scores(records: DataFrame, scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """One risk score in [0, 1] per advisory.

    risk = 0.5 * base_score / 10 + 0.3 * epss + 0.2 * in_catalog, with a
    missing score or probability counting as 0. Each term is non-negative
    and non-decreasing in its input, so the score never falls when the
    severity, the exploit probability or the catalogue flag rises.
    """
    rows = advisories(records).select("cve_id", "base_score")
    epss = latest_exploit_score(scores).select("cve_id", "epss")
    joined = _flag_in(rows.join(epss, ["cve_id"], "left"), catalog_ids(catalog), "in_catalog")
    score_term = F.least(F.greatest(F.coalesce(F.col("base_score"), F.lit(0.0)) / 10.0, F.lit(0.0)), F.lit(1.0))
    epss_term = F.least(F.greatest(F.coalesce(F.col("epss"), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    risk = F.lit(0.5) * score_term + F.lit(0.3) * epss_term + F.lit(0.2) * F.col("in_catalog").cast("double")
    return joined.select("cve_id", "base_score", "epss", "in_catalog", risk.alias("risk_score"))


# --- products, owners and SLAs ---------------------------------------------------


def vulnerable_matches() -> Column:
    """The vulnerable CPE entries of a landed element: criteria and first fixed version."""
    configurations = F.col("cve").getField("configurations")
    nodes = text.flattened(configurations, "nodes")
    matches = text.flattened(nodes, "cpeMatch")
    vulnerable = F.filter(matches, lambda m: F.coalesce(m.getField("vulnerable"), F.lit(False)))
    return F.transform(
        vulnerable,
        lambda m: F.struct(m.getField("criteria").alias("criteria"), m.getField("versionEndExcluding").alias("fixed_in")),
    )


def vulnerable_entries(records: DataFrame) -> DataFrame:
    """Vendor, product and first fixed version of every vulnerable CPE entry of
    the kept element, with the advisory's current score and published time."""
    rows = advisories(records, _entries=vulnerable_matches())
    exploded = rows.select("cve_id", "published", "base_score", "base_severity", F.inline("_entries"))
    return exploded.select(
        "cve_id",
        "published",
        "base_score",
        "base_severity",
        F.lower(text.cpe_field(F.col("criteria"), 4)).alias("vendor"),
        F.lower(text.cpe_field(F.col("criteria"), 5)).alias("product"),
        "fixed_in",
    )


def vulnerable_products(records: DataFrame) -> DataFrame:
    """Distinct (advisory, vendor, product) named by vulnerable CPE entries."""
    return vulnerable_entries(records).drop("fixed_in").dropDuplicates(["cve_id", "vendor", "product"])


def active_owners(owners: DataFrame) -> DataFrame:
    return owners.where(F.col("active")).select(
        "owner_id",
        "team",
        "asset_tier",
        F.lower(text.trimmed(F.col("vendor"))).alias("vendor"),
        F.lower(text.trimmed(F.col("product"))).alias("product"),
    )


def owned_advisories(records: DataFrame, owners: DataFrame) -> DataFrame:
    """(advisory, owner) pairs with the advisory's score and published time."""
    products = vulnerable_products(records)
    joined = products.join(active_owners(owners), ["vendor", "product"], "inner")
    return joined.dropDuplicates(["cve_id", "owner_id"])


def product_owner_mapping(records: DataFrame, owners: DataFrame) -> DataFrame:
    return owned_advisories(records, owners).select("cve_id", "owner_id", "team", "asset_tier", "vendor", "product")


def owned_high_scores(records: DataFrame, owners: DataFrame, min_score: float) -> DataFrame:
    """Landed elements scored ``min_score`` or higher, with each active owner of a product they name.

    Unlike the mapping of advisories, every landed element counts with its own
    score and products.
    """
    metrics = F.col("cve").getField("metrics")
    scored = normalize.with_id(records).select(
        F.col("cve").getField("id").alias("cve_id"),
        "source_file",
        "landed_at",
        F.when(cvss.has_entry(metrics), cvss.chosen_entry(metrics).getField("cvssData").getField("baseScore")).alias("base_score"),
        vulnerable_matches().alias("_entries"),
    )
    named = scored.where(F.col("base_score") >= F.lit(min_score)).select(
        "cve_id", "source_file", "landed_at", "base_score", F.inline("_entries")
    )
    return named.select(
        "cve_id",
        "source_file",
        "landed_at",
        "base_score",
        F.lower(text.cpe_field(F.col("criteria"), 4)).alias("vendor"),
        F.lower(text.cpe_field(F.col("criteria"), 5)).alias("product"),
    ).join(active_owners(owners).select("owner_id", "team", "vendor", "product"), ["vendor", "product"])


def severity_sla_breaches(
    records: DataFrame, owners: DataFrame, sla: DataFrame, as_of: _dt.datetime | None = None
) -> DataFrame:
    """Owned advisories past their severity- and tier-specific deadline."""
    owned = owned_advisories(records, owners).where(
        F.col("base_severity").isNotNull() & F.col("published").isNotNull()
    ).withColumn("severity", F.upper("base_severity"))
    policy = sla.select("severity", "asset_tier", "days_to_fix").dropDuplicates(["severity", "asset_tier"])
    joined = owned.join(policy, ["severity", "asset_tier"], "inner")
    run_day = F.to_date(as_of_literal(as_of))
    deadline = F.date_add(F.to_date("published"), F.col("days_to_fix"))
    with_deadline = joined.withColumn("deadline", deadline)
    return with_deadline.where(F.col("deadline") < run_day).select(
        "cve_id",
        "owner_id",
        "team",
        "severity",
        "asset_tier",
        "deadline",
        F.datediff(run_day, F.col("deadline")).cast("int").alias("days_over"),
    )


def remediation_worklist(
    records: DataFrame,
    owners: DataFrame,
    sla: DataFrame,
    catalog: DataFrame,
    scores: DataFrame,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Every team's advisories in the order in which to patch them.

    The deadline is the earlier of the policy's and the exploited
    catalogue's. Rows are numbered once over all teams, team by team, and
    then from 1 within each, so a team with most rows needs no task of its own.
    """
    policy = sla.select("asset_tier", "severity", "days_to_fix").dropDuplicates(["asset_tier", "severity"])
    due = catalog.select("cve_id", "due_date", F.lit(True).alias("listed"))
    by_policy = F.when(F.col("base_score").isNotNull(), F.date_add(F.to_date("published"), F.col("days_to_fix")))
    rows = (
        owned_advisories(records, owners)
        .withColumn("severity", F.upper("base_severity"))
        .join(policy, ["severity", "asset_tier"], "left")
        .join(due, ["cve_id"], "left")
        .join(latest_exploit_score(scores).select("cve_id", "epss"), ["cve_id"], "left")
        .select("team", "cve_id", "owner_id", F.least(by_policy, F.col("due_date")).alias("deadline"), "listed", "base_score", "epss")
    )
    order = [
        F.col("team").asc(),
        F.col("deadline").asc_nulls_last(),
        F.col("base_score").desc_nulls_last(),
        F.col("epss").desc_nulls_last(),
        F.col("cve_id").asc(),
        F.col("owner_id").asc(),
    ]
    numbered = dense_key(rows, order, "number")
    first = numbered.groupBy("team").agg(F.min("number").alias("first"))
    return numbered.join(first, ["team"]).select(
        "team",
        (F.col("number") - F.col("first") + 1).cast("bigint").alias("priority"),
        "cve_id",
        "owner_id",
        "deadline",
        F.coalesce(F.col("deadline") < F.to_date(as_of_literal(as_of)), F.lit(False)).alias("overdue"),
        F.coalesce("listed", F.lit(False)).alias("in_catalog"),
        "base_score",
        "epss",
    )


def upgrade_targets(records: DataFrame, owners: DataFrame) -> DataFrame:
    """Per owned product, the lowest version free of every fault with a known fix.

    Versions are compared group by group as whole numbers: a group without
    leading zeros orders by length, then by digits, and closing zero groups
    do not count.
    """
    usable = F.when(F.col("fixed_in").rlike(r"\A[0-9]+(\.[0-9]+)*\z"), F.col("fixed_in"))
    bare = F.regexp_replace(F.regexp_replace(usable, r"(^|\.)0+(?=[0-9])", "$1"), r"(\.0)+$", "")
    rank = F.transform(F.split(bare, r"\."), lambda g: F.struct(F.length(g).alias("length"), g.alias("digits")))
    matched = vulnerable_entries(records).join(active_owners(owners), ["vendor", "product"])
    per_advisory = matched.groupBy("owner_id", "team", "vendor", "product", "cve_id", rank.alias("rank")).agg(
        F.min(usable).alias("version")
    )
    owner = ["owner_id", "team", "vendor", "product"]
    advisories_ = per_advisory.groupBy(*owner, "cve_id").agg(F.bool_or(F.col("rank").isNull()).alias("unfixed"))
    counts = advisories_.groupBy(owner).agg(
        F.count(F.lit(1)).alias("advisories"), F.count_if("unfixed").alias("unfixed_advisories")
    )
    targets = (
        per_advisory.where("rank is not null")
        .groupBy("owner_id", "rank")
        .agg(F.min("version").alias("version"))
        .groupBy("owner_id")
        .agg(F.max_by("version", "rank").alias("target_version"))
    )
    return counts.join(targets, ["owner_id"], "left").select(*owner, "target_version", "advisories", "unfixed_advisories")


def team_exposure(records: DataFrame, owners: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per team and severity: affected advisories and known-exploited ones."""
    owned = owned_advisories(records, owners).select(
        "team", "cve_id", severity_label(F.col("base_severity")).alias("severity")
    )
    pairs = _flag_in(owned.dropDuplicates(["team", "severity", "cve_id"]), catalog_ids(catalog), "_exploited")
    return pairs.groupBy("team", "severity").agg(
        F.count(F.lit(1)).cast("bigint").alias("advisories"),
        F.sum(F.col("_exploited").cast("int")).cast("bigint").alias("exploited"),
    )


def vendor_product_exposure(records: DataFrame) -> DataFrame:
    """Per vulnerable (vendor, product): advisories, severity counts, max score."""
    products = vulnerable_products(records)
    severity = F.upper(F.col("base_severity"))
    return products.groupBy("vendor", "product").agg(
        F.count(F.lit(1)).cast("bigint").alias("advisories"),
        F.sum((severity == "CRITICAL").cast("int")).cast("bigint").alias("critical"),
        F.sum((severity == "HIGH").cast("int")).cast("bigint").alias("high"),
        F.max("base_score").alias("max_base_score"),
    ).select(
        "vendor",
        "product",
        "advisories",
        F.coalesce("critical", F.lit(0)).cast("bigint").alias("critical"),
        F.coalesce("high", F.lit(0)).cast("bigint").alias("high"),
        "max_base_score",
    )


# --- feed activity -------------------------------------------------------------


def cna_monthly_activity(records: DataFrame) -> DataFrame:
    """Advisories per assigning authority and publication month."""
    cve = F.col("cve")
    rows = bronze.kept_elements(
        records, {"source_identifier": cve.getField("sourceIdentifier"), "vuln_status": cve.getField("vulnStatus")}
    ).where(F.col("published").isNotNull())
    month = F.trunc(F.to_date("published"), "month")
    return rows.groupBy("source_identifier", month.alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("advisories"),
        F.sum(F.coalesce((F.col("vuln_status") == "Rejected").cast("int"), F.lit(0))).cast("bigint").alias("rejected"),
    )


def weekly_publication_trend(records: DataFrame) -> DataFrame:
    """Published advisories per ISO week (Monday) and severity."""
    rows = advisories(records).where(F.col("published").isNotNull())
    week = F.to_date(F.date_trunc("week", F.col("published")))
    return rows.groupBy(week.alias("week"), severity_label(F.col("base_severity")).alias("severity")).agg(
        F.count(F.lit(1)).cast("bigint").alias("advisories")
    )


def description_language_coverage(records: DataFrame) -> DataFrame:
    """Advisories per set of description languages and usable description."""
    langs = F.transform(F.col("cve").getField("descriptions"), lambda d: d.getField("lang"))
    joined = F.coalesce(
        F.array_join(F.array_sort(F.array_distinct(F.filter(langs, lambda x: x.isNotNull()))), ","), F.lit("")
    )
    rows = bronze.kept_elements(records, {"languages": joined})
    return rows.groupBy("languages", F.col("description").isNotNull().alias("has_description")).agg(
        F.count(F.lit(1)).cast("bigint").alias("advisories")
    )


def rejected_advisories(records: DataFrame) -> DataFrame:
    """Advisories currently rejected, with score and reference rows still held.

    Rows are counted per advisory before the joins, so a busy advisory brings one row to each.
    """
    rows = bronze.kept_elements(records, {"vuln_status": F.col("cve").getField("vulnStatus")})
    rejected = rows.where(F.col("vuln_status") == "Rejected").select("cve_id", "last_modified", "source_file")
    scores = bronze.bronze_cvss_state(records).groupBy("cve_id").agg(F.count(F.lit(1)).alias("score_rows"))
    refs = bronze.bronze_reference_state(records).groupBy("cve_id").agg(F.count(F.lit(1)).alias("reference_rows"))
    joined = rejected.join(scores, ["cve_id"], "left").join(refs, ["cve_id"], "left")
    return joined.select(
        "cve_id",
        "last_modified",
        "source_file",
        F.coalesce("score_rows", F.lit(0)).cast("bigint").alias("score_rows"),
        F.coalesce("reference_rows", F.lit(0)).cast("bigint").alias("reference_rows"),
    )


def kept_reference_urls(records: DataFrame) -> DataFrame:
    """(advisory, url) for every reference of the kept element (repeats kept)."""
    rows = bronze.kept_elements(
        records, {"_urls": F.transform(F.col("cve").getField("references"), lambda r: r.getField("url"))}, columns=()
    )
    return rows.select("cve_id", F.explode("_urls").alias("url"))


def reference_url_duplicates(records: DataFrame) -> DataFrame:
    """URLs listed more than once in an advisory's current record."""
    counts = kept_reference_urls(records).groupBy("cve_id", "url").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences")
    )
    return counts.where(F.col("occurrences") > 1)
