"""Laws of the reports to teams, of the search and of the dashboard's history."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import canon_rows, spark_rows
from table_folders import data_dir
from vulnlake import jobs
from vulnlake.functions.words import phrases, words
from vulnlake.plans import assessments, search
from vulnlake.sources import tables


def test_words_and_phrases(spark):
    rows = spark.createDataFrame([("Größe_2, ×٣ ÉTÉ",), ("--",), (None,)], "t string")
    found = rows.select(words(F.col("t")).alias("w")).select("w", phrases(F.col("w"), 2).alias("p")).collect()
    assert found[0]["w"] == ["größe", "2", "٣", "été"] and found[0]["p"] == ["größe 2", "2 ٣", "٣ été"]
    assert [tuple(r) for r in found[1:]] == [([], []), ([], [])]


def test_digest_of_no_days_is_empty_and_reruns_replace(spark):
    root, as_of = data_dir("odd"), dt.datetime(2024, 7, 10)
    assert jobs.team_digest(spark, root, as_of, days=0).isEmpty()
    first = canon_rows(spark_rows(jobs.team_digest(spark, root, as_of, days=30)))
    assert first and canon_rows(spark_rows(jobs.team_digest(spark, root, as_of, days=30))) == first


def test_search_reads_only_the_index_and_ignores_order_and_case(spark, tmp_path):
    texts = [("A", "buffer overflow in parser"), ("B", "Overflow overflow"), ("C", None), ("D", ""), ("E", "unrelated words")]
    assert not search.has_index(spark, str(tmp_path))
    search.write_index(spark.createDataFrame(texts, "cve_id string, description string"), str(tmp_path))
    assert search.has_index(spark, str(tmp_path))
    found = spark_rows(search.search(spark, str(tmp_path), "parser OVERFLOW", 5))
    assert [r[1] for r in found] == ["A", "B"] and found == spark_rows(search.search(spark, str(tmp_path), "overflow, Parser parser", 5))
    assert search.search(spark, str(tmp_path), "absent", 5).isEmpty() and search.search(spark, str(tmp_path), "", 5).isEmpty()


def test_later_landings_change_no_earlier_month(spark):
    records = tables.cve_records(spark, data_dir("odd"))
    cut = dt.datetime(2024, 7, 1)
    whole = {r["month"]: r for r in assessments.dashboard_history(records).collect()}
    part = assessments.dashboard_history(records.where(F.col("landed_at") < F.lit(cut).cast("timestamp_ntz"))).collect()
    assert part and all(whole[r["month"]] == r for r in part)
