"""What owning teams are told: changes since their last report, and advisories that may be theirs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.words import phrases, words
from vulnlake.plans import bronze
from vulnlake.plans.enrichment import owned_advisories, vulnerable_matches
from vulnlake.session import DEFAULT_AS_OF

PAIR = ["cve_id", "owner_id"]


def team_digest(
    records: DataFrame, owners: DataFrame, catalog: DataFrame, as_of: _dt.datetime | None = None, days: int = 7
) -> DataFrame:
    """Changes of every team's advisories in the ``days`` up to ``as_of``, by default the last landing.

    Only advisories that landed in these days or were catalogued in them can
    have changed, so the states before and after are worked out for these alone.
    """
    now = as_of or records.agg(F.max("landed_at")).first()[0] or DEFAULT_AS_OF
    then = now - _dt.timedelta(days=days)
    exploited = (
        catalog.where((F.col("date_added") > F.lit(then.date())) & (F.col("date_added") <= F.lit(now.date())))
        .select("cve_id", F.lit(True).alias("newly_exploited"))
        .distinct()
    )
    until = lambda moment: F.col("landed_at") <= F.lit(moment).cast("timestamp_ntz")
    cve_id = F.col("cve").getField("id")
    landed = records.where(until(now) & ~until(then)).select(cve_id.alias("cve_id"))
    touched = landed.unionByName(exploited.select("cve_id")).where("cve_id is not null").distinct()
    concerned = records.where(until(now)).join(touched, cve_id == touched["cve_id"], "left_semi")

    def state(moment: _dt.datetime, name: str) -> DataFrame:
        pairs = owned_advisories(concerned.where(until(moment)), owners)
        return pairs.select(*PAIR, F.col("team").alias(f"{name}_team"), F.col("base_score").alias(f"{name}_score"), F.lit(True).alias(name))

    both = state(now, "new").join(state(then, "old"), PAIR, "full").join(exploited, "cve_id", "left")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old_score").eqNullSafe(F.col("new_score")), "rescored")
        .when(F.col("newly_exploited"), "exploited")
    )
    return both.withColumn("change", change).where("change is not null").select(
        F.when(F.col("new"), F.col("new_team")).otherwise(F.col("old_team")).alias("team"),
        *PAIR,
        "change",
        "old_score",
        "new_score",
        F.coalesce("newly_exploited", F.lit(False)).alias("newly_exploited"),
    )


def untagged_owner_routing(records: DataFrame, catalog: DataFrame, owners: DataFrame) -> DataFrame:
    """Likely owners of advisories that name no affected product yet.

    A description holds an owner's product if the words of its vendor and name
    stand there one after another. Phrases are made only of the lengths that
    such names have, and matched by equality.
    """
    names = (
        owners.where("active")
        .select("owner_id", "team", words(F.col("vendor")).alias("v"), words(F.col("product")).alias("p"))
        .where((F.size("v") > 0) & (F.size("p") > 0))
        .select("owner_id", "team", F.concat("v", "p").alias("name"))
        .dropDuplicates(["owner_id", "name"])
    )
    lengths = [r[0] for r in names.select(F.size("name")).distinct().collect()]
    named = names.withColumn("name", F.array_join("name", " "))

    advisories = bronze.kept_elements(records, {"_matches": F.size(vulnerable_matches())})
    untagged = advisories.where(F.coalesce(F.col("_matches"), F.lit(0)) <= 0).select("cve_id", "description")
    none = F.array().cast("array<string>")
    spoken = untagged.withColumn("words", words(F.col("description"))).select(
        "cve_id", F.explode(F.array_distinct(F.concat(none, *[phrases(F.col("words"), n) for n in lengths]))).alias("name")
    )
    listed = catalog.where("cve_id is not null").join(advisories.where("_matches > 0").select("cve_id"), "cve_id", "left_anti").select(
        "cve_id", F.array_join(F.concat(words(F.col("vendor_project")), words(F.col("product"))), " ").alias("name")
    )
    flags = ["in_description", "in_catalogue"]
    found = spoken.select("*", F.lit(True).alias(flags[0]), F.lit(False).alias(flags[1])).unionByName(
        listed.select("*", F.lit(False).alias(flags[0]), F.lit(True).alias(flags[1]))
    )
    routed = found.join(named, "name").groupBy(*PAIR).agg(F.min("team").alias("team"), *[F.bool_or(f).alias(f) for f in flags])
    due = catalog.groupBy("cve_id").agg(F.min("due_date").alias("due_date"))
    return routed.join(due, "cve_id", "left").select(*PAIR, "team", *flags, "due_date")
