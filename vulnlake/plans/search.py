"""Full-text search over advisory descriptions, ranked by BM25.

The index is two tables: postings sorted by term and descriptions sorted by
advisory. A query filters both on literal values, so a scan skips the row
groups of other terms and advisories. The totals are written last and mark
the index as complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.words import words
from vulnlake.operators import loads

POSTINGS = "term string, cve_id string, frequency bigint, length int"
DESCRIPTIONS = "cve_id string, description string"
TOTALS = "descriptions bigint, mean_length double"


def write_index(bronze_cve: DataFrame, folder: str) -> None:
    """Write the index of all descriptions under ``folder``."""
    found = bronze_cve.where("description is not null").select("cve_id", "description")
    found.repartitionByRange("cve_id").sortWithinPartitions("cve_id").write.mode("overwrite").parquet(f"{folder}/descriptions")
    stored = bronze_cve.sparkSession.read.schema(DESCRIPTIONS).parquet(f"{folder}/descriptions")
    terms = stored.select("cve_id", words(F.col("description")).alias("terms")).withColumn("length", F.size("terms"))
    postings = (
        terms.select("cve_id", "length", F.explode("terms").alias("term"))
        .groupBy("term", "cve_id", "length")
        .agg(F.count(F.lit(1)).alias("frequency"))
        .select("term", "cve_id", "frequency", "length")
    )
    # Sorted by advisory too, so a frequent term spreads over files.
    postings.repartitionByRange("term", "cve_id").sortWithinPartitions("term", "cve_id").write.mode("overwrite").parquet(
        f"{folder}/postings"
    )
    totals = terms.agg(F.count(F.lit(1)).alias("descriptions"), F.avg("length").alias("mean_length"))
    totals.write.mode("overwrite").parquet(f"{folder}/totals")


def has_index(spark: SparkSession, folder: str) -> bool:
    return loads.read_table(spark, f"{folder}/totals", TOTALS) is not None


def search(spark: SparkSession, folder: str, query: str, n: int) -> DataFrame:
    """The ``n`` most relevant advisories for the words of ``query``, from the index alone.

    Only the query's terms and the ``n`` hits pass through the driver.
    """
    terms = spark.range(1).select(F.array_distinct(words(F.lit(query))).alias("terms")).first()["terms"]
    totals = loads.read_table(spark, f"{folder}/totals", TOTALS).first()
    matched = loads.read_table(spark, f"{folder}/postings", POSTINGS).where(F.col("term").isin(terms))
    holding = matched.groupBy("term").agg(F.count(F.lit(1)).alias("d"))
    rarity = F.log(1 + (totals["descriptions"] - F.col("d") + 0.5) / (F.col("d") + 0.5))
    relative = F.col("length") / F.lit(totals["mean_length"] or 1.0)
    weight = rarity * 2.2 * F.col("frequency") / (F.col("frequency") + 1.2 * (0.25 + 0.75 * relative))
    scored = matched.join(holding, "term").groupBy("cve_id").agg(F.round(F.sum(weight), 6).alias("score"))
    hits = scored.orderBy(F.desc("score"), "cve_id").limit(n).collect()
    texts = loads.read_table(spark, f"{folder}/descriptions", DESCRIPTIONS).where(F.col("cve_id").isin([h["cve_id"] for h in hits]))
    ranked = spark.createDataFrame([(i, *h) for i, h in enumerate(hits, 1)], "rank int, cve_id string, score double")
    return ranked.join(texts, "cve_id").select("rank", "cve_id", "score", "description").orderBy("rank")
