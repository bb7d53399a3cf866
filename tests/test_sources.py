"""Landing-folder readers and catalogue registration on small hand-made files."""

import json
import os
import tempfile

import pytest

from vulnlake.operators import loads
from vulnlake.plans import normalize
from vulnlake.sources import catalog, landing


def _doc(ids, total=None, pretty=False):
    # Made-up advisories for the test, shaped like fetch responses.
    vulns = [
        {"cve": {"id": i, "published": "2024-01-0%dT10:00:00.000Z" % (n + 1), "lastModified": "2024-01-09T10:00:00.000",
                 "descriptions": [{"lang": "es", "value": "hola"}, {"lang": "en", "value": f"text {i}"}]}}
        for n, i in enumerate(ids)
    ]
    vulns.append({"notcve": {}})
    body = {"resultsPerPage": len(vulns), "totalResults": total or len(vulns), "vulnerabilities": vulns}
    return json.dumps(body, indent=2 if pretty else None)


@pytest.fixture()
def folder():
    path = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    files = {
        "2024-01-01_to_2024-01-08.json": _doc(["CVE-2024-0001", "CVE-2024-0002"]),
        "2024-01-08_to_2024-01-15.json": "﻿" + _doc(["CVE-2024-0003"], pretty=True),
        "2024-01-15_to_2024-01-22.json": _doc(["CVE-2024-0004"])[:40],
        "notes.txt": "not a landing file",
    }
    for i, (name, text) in enumerate(files.items()):
        p = os.path.join(path, name)
        with open(p, "w", encoding="utf-8") as fh:
            fh.write(text)
        os.utime(p, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return path


def test_mistyped_value_costs_only_itself(spark):
    path = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    body = json.loads(_doc(["CVE-2024-0001", "CVE-2024-0002"]))
    # Made-up faults: text where a number and a list belong.
    body["totalResults"] = "many"
    body["vulnerabilities"][0]["cve"]["references"] = "none"
    with open(os.path.join(path, "2024-01-01_to_2024-01-08.json"), "w") as file:
        json.dump(body, file)
    rows = normalize.normalize_cve_rows(landing.read_landing_folder(spark, path)).collect()
    assert sorted((r.cve_id, r.description) for r in rows) == [
        ("CVE-2024-0001", "text CVE-2024-0001"),
        ("CVE-2024-0002", "text CVE-2024-0002"),
    ]


def test_landing_folder_flattens_valid_documents(spark, folder):
    rows = landing.read_landing_folder(spark, folder)
    advisories = normalize.normalize_cve_rows(rows).collect()
    assert sorted((r.source_file, r.position, r.cve_id) for r in advisories) == [
        ("2024-01-01_to_2024-01-08.json", 0, "CVE-2024-0001"),
        ("2024-01-01_to_2024-01-08.json", 1, "CVE-2024-0002"),
        ("2024-01-08_to_2024-01-15.json", 0, "CVE-2024-0003"),
    ]
    assert {r.description for r in advisories} == {"text CVE-2024-0001", "text CVE-2024-0002", "text CVE-2024-0003"}
    assert rows.where("cve is null").count() == 2
    bad = landing.read_documents(spark, folder).where("doc._corrupt_record is not null").collect()
    assert [r.source_file for r in bad] == ["2024-01-15_to_2024-01-22.json"]


def test_latest_landed_file(spark, folder):
    best = landing.latest_landed_file(spark, folder).first()
    assert best.path.endswith("2024-01-15_to_2024-01-22.json")
    empty = tempfile.mkdtemp(prefix="run-empty-", dir="/tmp")
    with pytest.raises(Exception):
        landing.latest_landed_file(spark, empty).collect()


def test_register_snapshot_tables(spark):
    base = tempfile.mkdtemp(prefix="run-catalog-", dir="/tmp")
    table = os.path.join(base, "dim_severity")
    from vulnlake.plans import star

    frame = catalog.conform(star.dim_severity(spark), "gold", "dim_severity")
    loads.write_version(frame, table)
    catalog.create_layers(spark, ["gold_test"])
    assert catalog.register(spark, "gold_test", "dim_severity", table).endswith("v=0000000001")
    names = spark.sql("SELECT severity_name FROM gold_test.dim_severity ORDER BY severity_key").collect()
    assert [r[0] for r in names] == ["CRITICAL", "HIGH", "MEDIUM", "LOW", "NONE"]
    assert ("gold_test", "dim_severity") in catalog.list_layer_tables(spark, ["gold_test"])
    catalog.reset_layers(spark, ["gold_test"])
    assert not spark.catalog.databaseExists("gold_test")
