"""Licence titles and standard file headers."""

from vulnlake.llm import licences


def test_titles_and_standard_headers(spark):
    header = "it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2"
    rows = [
        (0, header, "gpl"),
        (1, "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991", "gpl"),
        (2, "GNU General Public License, version 1", "gpl"),
        (3, "Mozilla Public License Version 2.0", "mpl-2"),
        (4, "Mozilla Public License Version 1.1", ""),
        (5, "a general public notice", ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, expected string")
    found = licences.with_licences(docs, licences.word_weights(docs)).select("doc_id", "expected", "licences.labels").collect()
    assert {r["doc_id"]: r["labels"] for r in found} == {r["doc_id"]: r["expected"] for r in found}
