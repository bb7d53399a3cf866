"""Column expressions on hand-made rows, including the awkward cases."""

import datetime as dt

from pyspark.sql import functions as F

from vulnlake.functions import batches, cvss, text
from vulnlake.functions.timestamps import invalid_timestamp, iso_timestamp

DESC = "array<struct<lang:string,value:string>>"


def one(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_preferred_description_edge_cases(spark):
    rows = [
        ([("es", "hola"), ("en", "hello")],),
        ([("en", None), ("es", "hola")],),
        ([("es", "hola"), ("fr", "salut")],),
        ([],),
        (None,),
        ([("en", "first"), ("en", "second")],),
    ]
    got = one(spark, f"d {DESC}", rows, text.preferred_description(F.col("d")))
    assert got == ["hello", None, "hola", None, None, "first"]


def test_iso_timestamps(spark):
    rows = [("2022-01-01T18:57:06.319",), ("2022-01-01T18:57:06.319Z",), ("2022-02-30T03:38:44.789",), (None,)]
    parsed = one(spark, "t string", rows, iso_timestamp(F.col("t")))
    assert parsed[:2] == [dt.datetime(2022, 1, 1, 18, 57, 6, 319000)] * 2
    assert parsed[2:] == [None, None]
    assert one(spark, "t string", rows, invalid_timestamp(F.col("t"))) == [False, False, True, False]


def test_chosen_entry_prefers_v31_then_v30(spark):
    m3 = "struct<cvssData:struct<version:string,baseScore:double>>"
    schema = f"m struct<cvssMetricV31:array<{m3}>,cvssMetricV30:array<{m3}>>"
    rows = [
        (([(("3.1", 9.8),), (("3.1", 5.0),)], [(("3.0", 7.0),)]),),
        (([], [(("3.0", 7.0),)]),),
        ((None, None),),
        (None,),
    ]
    df = spark.createDataFrame(rows, schema)
    got = df.select(
        cvss.has_entry(F.col("m")).alias("has"),
        cvss.chosen_entry(F.col("m")).getField("cvssData").getField("baseScore").alias("score"),
    ).collect()
    assert [(r.has, r.score) for r in got] == [(True, 9.8), (True, 7.0), (False, None), (False, None)]


def test_metric_codes_unanchored_pattern_matches_inside_other_codes(spark):
    vector = "CVSS:3.1/AV:N/AC:H/PR:N/UI:R/S:U/C:N/I:L/A:N"
    df = spark.createDataFrame([(vector,), ("CVSS:3.1/AV:N",), (None,)], "v string")
    loose = df.select(*cvss.metric_code_columns(F.col("v"), anchored=False)).collect()
    strict = df.select(*cvss.metric_code_columns(F.col("v"), anchored=True)).collect()
    assert loose[0]["confidentiality_impact"] == "H" and loose[0]["integrity_impact"] == "R"
    assert strict[0]["confidentiality_impact"] == "N" and strict[0]["integrity_impact"] == "L"
    assert tuple(strict[0]) == ("N", "H", "N", "R", "U", "N", "L", "N")
    assert strict[1]["attack_complexity"] == "" and strict[2]["scope"] is None


def test_severity_rank_is_case_sensitive(spark):
    rows = [("CRITICAL",), ("HIGH",), ("MEDIUM",), ("LOW",), ("NONE",), ("high",), (None,)]
    assert one(spark, "s string", rows, cvss.severity_rank(F.col("s"))) == [4, 3, 2, 1, 0, 0, 0]


def test_expected_scores_follow_the_public_equations(spark):
    # Scores of well-known vectors under the CVSS v3.1 specification.
    cases = {
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H": 9.8,
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:C/C:H/I:H/A:H": 10.0,
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:R/S:C/C:L/I:L/A:N": 6.1,
        "CVSS:3.1/AV:L/AC:L/PR:L/UI:N/S:U/C:H/I:H/A:H": 7.8,
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:N/I:N/A:N": 0.0,
        "CVSS:3.0/AV:P/AC:H/PR:H/UI:R/S:U/C:L/I:N/A:N": 1.6,
        "CVSS:3.1/AV:N/AC:L/PR:N/S:U/C:H/I:N/A:L": None,
        "CVSS:3.1/AV:X/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H": None,
    }
    df = spark.createDataFrame([(v,) for v in cases], "vector string")
    got = {r.vector: r.score for r in cvss.with_expected_score(df, "vector", "score").collect()}
    assert got == cases


def test_severity_for_score(spark):
    rows = [(0.0,), (0.1,), (3.9,), (4.0,), (6.9,), (7.0,), (8.9,), (9.0,), (10.0,), (None,)]
    got = one(spark, "s double", rows, cvss.severity_for_score(F.col("s")))
    assert got == ["NONE", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL", "CRITICAL", None]


def test_batch_dates_from_file_names(spark):
    rows = [
        ("2022-01-01_to_2022-01-08.json",),
        ("2022-01-01_to_2022-02-30.json",),
        ("notes.json",),
        ("2022-01-01.json",),
    ]
    df = spark.createDataFrame(rows, "f string")
    got = df.select(
        batches.batch_date(F.col("f")), batches.window_start(F.col("f")), batches.window_end(F.col("f"))
    ).collect()
    d = dt.date
    assert [tuple(r) for r in got] == [
        (d(2022, 1, 8), d(2022, 1, 1), d(2022, 1, 8)),
        (None, d(2022, 1, 1), None),
        (None, None, None),
        (d(2022, 1, 1), d(2022, 1, 1), None),
    ]
    name = spark.range(1).select(batches.batch_name(F.lit(d(2024, 9, 28)), F.lit(d(2024, 10, 5)))).first()[0]
    assert name == "2024-09-28_to_2024-10-05.json"


def test_tags_and_ids(spark):
    assert one(spark, "t array<string>", [(["Patch", "Exploit "],), ([],), (None,)], text.joined_tags(F.col("t"))) == [
        "Patch,Exploit ",
        "",
        "",
    ]
    got = one(spark, "s string", [("Patch, Exploit,,Patch",)], text.tag_set(F.col("s")))
    assert got == [["Patch", "Exploit"]]
    ids = [("CVE-2024-1234",), ("CVE-2024-123",), ("cve-2024-1234",), (" CVE-2024-1234",), ("CVE-2024-123456",)]
    assert one(spark, "s string", ids, text.well_formed_cve_id(F.col("s"))) == [True, False, False, False, True]


def test_counts_do_not_depend_on_ansi_mode(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            got = one(spark, "a array<int>", [([1, 2],), ([],), (None,)], text.size_or_zero(F.col("a")))
            assert got == [2, 0, 0]
            m3 = "struct<cvssData:struct<baseScore:double>>"
            df = spark.createDataFrame([((None, [((5.0,),)]),)], f"m struct<cvssMetricV31:array<{m3}>,cvssMetricV30:array<{m3}>>")
            assert df.select(cvss.has_entry(F.col("m"))).first()[0] is True
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
