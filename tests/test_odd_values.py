"""Small hand-written rows for values that the landed tables rarely hold."""

from decimal import Decimal

from pyspark.sql import functions as F

from vulnlake.functions import text
from vulnlake.plans import history, landing, marts, star
from vulnlake.sources.schemas import CVE_DDL


def test_null_lists_hide_no_entries(spark):
    rows = [([([1, 2],), (None,), ([3],)],), (None,)]
    found = spark.createDataFrame(rows, "a array<struct<n:array<int>>>").select(text.flattened(F.col("a"), "n").alias("n"))
    assert [r["n"] for r in found.collect()] == [[1, 2, 3], None]


def test_tags_lose_all_white_space(spark):
    found = spark.createDataFrame([("Patch\t, Patch, Exploit \n",)], "tags string").select(text.tag_set(F.col("tags")))
    assert found.first()[0] == ["Patch", "Exploit"]


def test_mean_score_is_rounded_once(spark):
    # The mean is 5.124995: rounding it to five places first would give 5.13.
    fact = spark.range(200_000).select(
        F.lit(1).alias("severity_key"), F.when(F.col("id") < 49_999, Decimal("5.2")).otherwise(Decimal("5.1")).cast("decimal(3,1)").alias("base_score")
    )
    assert marts.dashboard_kpis(fact, star.dim_severity(spark)).first()["avg_base_score"] == 5.12


def test_only_one_whole_json_value_is_a_valid_document(spark):
    valid = ["{}", " \n{} \t", "\ufeff{}", "[]", "null", "12", '"x"', '{"totalResults":"2"}', '{"totalResults":2.0}', '{"a":1,"a":2}']
    invalid = ["", " ", "{'a':1}", "{} x", "{}{}", "{},{}", "{} ]", "1],[2", '{"a":NaN}', '{"a":1,}', "{/**/}", '{"a":', "[1", "tru", "01"]
    rows = [(str(i), None, body) for i, body in enumerate(valid + invalid)]
    documents = spark.createDataFrame(rows, "file_name string, modified_at timestamp_ntz, body string")
    found = {int(r.file_name): r for r in landing.landing_document_checks(documents).collect()}
    assert [found[i].parses for i in range(len(rows))] == [True] * len(valid) + [False] * len(invalid)
    assert [found[valid.index(b)].total_results for b in valid[-3:]] == [2, 2, None]
    assert {found[i].element_count for i in range(len(valid))} == {0}


def test_oddly_typed_fields_cost_only_themselves(spark):
    body = """{"totalResults":"9","vulnerabilities":[5, null, {"cve":{"id":"A","metrics":"none","published":7,
        "lastModified":"2024-01-02T00:00:00Z","descriptions":[null,{"lang":"en","value":"text"}]}},
        {"cve":{"descriptions":4,"id":"B"}},{"cve":{"id":""}},{"cve":"C"}]}"""
    documents = spark.createDataFrame([("f", None, body)], "file_name string, modified_at timestamp_ntz, body string")
    rows = landing.parse_landing_documents(documents).orderBy("element_index").collect()
    assert [(r.element_index, r.cve_id, r.description, r.last_modified is None) for r in rows] == [(2, "A", "text", False), (3, "B", None, True)]
    assert tuple(landing.landing_document_checks(documents).first()) == ("f", True, 6, 9, True, 4)


def test_history_takes_late_and_corrected_versions(spark):
    def landed(day, modified, status):
        element = f'{{"id":"A","lastModified":"2024-01-0{modified}T00:00:00","vulnStatus":"{status}"}}'
        return spark.range(1).select(
            F.lit(f"f{day}").alias("source_file"),
            F.lit(f"2024-02-0{day}").cast("timestamp_ntz").alias("landed_at"),
            F.lit(0).alias("position"),
            F.from_json(F.lit(f'{{"cve":{element}}}'), f"cve {CVE_DDL}").getField("cve").alias("cve"),
        )

    landings = [landed(1, 1, "Received"), landed(2, 3, "Received"), landed(3, 2, "Analyzed"), landed(4, 3, "Modified")]
    stored, kept = history.advisory_change_history(landings[0]), history.versions(landings[0])
    seen = []
    for batch in landings[1:]:
        stored, kept = (df.checkpoint() for df in history.merge_history(stored, kept, batch))
        seen.append([r.vuln_status for r in stored.orderBy("valid_from").collect()])
    assert seen == [["Received"], ["Received", "Analyzed", "Received"], ["Received", "Analyzed", "Modified"]]
