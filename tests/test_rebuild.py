"""The bronze layer rebuilt from raw files against the parsed documents themselves."""

import json
import tempfile
from collections import Counter

from helpers import canon_rows
from table_folders import data_dir
from vulnlake import jobs
from vulnlake.plans import rebuild
from vulnlake.sources import catalog, tables


def test_raw_files_keep_every_body(spark):
    documents = tables.feed_documents(spark, data_dir("sf0.001"))
    folder = rebuild.land_raw_files(documents, tempfile.mkdtemp(prefix="run-raw-", dir="/tmp") + "/landing")
    read = {(r.file_name, r.modified_at): r.body.removesuffix("\n") for r in rebuild.read_raw_files(spark, folder).collect()}
    assert read == {(r.file_name, r.modified_at): r.body.removesuffix("\n") for r in documents.collect()}


def test_rebuilt_layer_equals_the_documents(spark):
    root = data_dir("sf0.01")
    found = jobs.rebuild_from_raw_files(spark, root).collect()
    advisories, scores, references = {}, {}, Counter()
    for doc in sorted(tables.feed_documents(spark, root).collect(), key=lambda r: (r.modified_at, r.file_name)):
        try:
            elements = json.loads(doc.body.lstrip("﻿")).get("vulnerabilities") or []
        except ValueError:
            continue
        for cve in ((element or {}).get("cve") or {} for element in elements):
            if not cve.get("id"):
                continue
            advisories[cve["id"]] = doc.file_name
            references[cve["id"]] += len(cve.get("references") or [])
            metrics = cve.get("metrics") or {}
            entries = metrics.get("cvssMetricV31") or metrics.get("cvssMetricV30")
            if entries:
                data = (entries[0] or {}).get("cvssData") or {}
                row = (data.get("version"), data.get("vectorString"), data.get("baseScore"), data.get("baseSeverity"), doc.file_name)
                scores.setdefault(cve["id"], []).append(row)
    want = [(i, file, *row, references[i]) for i, file in advisories.items() for row in scores.get(i, [(None,) * 5])]
    got = [(r.cve_id, r.file_name, r.version, r.vector, r.base_score, r.base_severity, r.score_file, r.reference_rows) for r in found]
    assert canon_rows(got) == canon_rows(want)
    parsed = {(r.cve_id, r.file_name, r.published, r.last_modified, r.description) for r in jobs.parse_landing_documents(spark, root).collect()}
    assert {(r.cve_id, r.file_name, r.published, r.last_modified, r.description) for r in found} <= parsed
    assert {("bronze", "cve"), ("bronze", "cvss_v3"), ("bronze", "cve_references")} <= set(catalog.list_layer_tables(spark))
    assert canon_rows(jobs.rebuild_from_raw_files(spark, root).collect()) == canon_rows(found)
    catalog.reset_layers(spark, ["bronze"])
