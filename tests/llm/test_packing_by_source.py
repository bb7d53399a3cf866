"""Packing of tables that are stored by source."""

from pyspark.sql import functions as F

from vulnlake.llm import packing


def test_documents_stored_by_source_share_bins(spark):
    docs = spark.range(0, 40_000, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.expr("id div 5000").alias("source"), F.expr("1500 + id % 1000").alias("n")
    )
    placed = packing.pack_documents(docs, F.col("n"), F.col("source"), F.col("doc_id"))
    placed = placed.join(docs, "doc_id").groupBy("bin_id").agg(
        F.sum("length").alias("used"), F.count("*").alias("n"), F.count_distinct("source").alias("sources")
    )
    used, most, clashes = placed.agg(F.avg("used"), F.max("used"), F.count_if(F.col("n") > F.col("sources"))).first()
    assert used > 0.85 * packing.CAPACITY and most <= packing.CAPACITY and clashes == 0


def test_bins_with_space_wait_for_later_rows():
    bins = packing.Bins(10)
    assert bins.place([6, 5], ["a", "a"], [None, None]) == [(0, 0), (1, 0)]
    assert bins.place([4, 5], ["b", "c"], [None, None]) == [(0, 6), (1, 5)]
