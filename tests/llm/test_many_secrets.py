"""Secret scans of texts with many matches, against plain regular expressions.

All credentials here are made up for the test.
"""

import random
import re
import time

from pyspark.sql import functions as F

from vulnlake.llm import secrets

PARTS = [
    "password", "=", ": ", "token", " ", "\n", "é", "😀", '"', "'", "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef" * 2,
    "deadbeef" * 5, "Secret", "api_key", "hunter2hunter2", "x", "-" * 24, "Zk3vQ9pLw8RtY2mB7nXc5", "a/b", "٣",
]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns' matches."""
    return sorted(
        (m.start(), secrets.KINDS.index(kind), m.end())
        for kind, (pattern, group, min_chars) in secrets.PATTERNS.items()
        for m in re.finditer(pattern, text)
        if len(m[group]) >= min_chars
    )


def plainly_redacted(text: str, spans: list) -> str:
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], "*"]
        at = max(at, end)
    return "".join(out) + text[at:]


def test_spans_and_redaction_equal_plain_versions(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(60))) for _ in range(400)]
    texts += ["".join(rng.choices(PARTS, k=3000)), "", "x" * 5000 + " password=abcdefgh1 " + "é" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    neutral = [1.0] * len(secrets.ALPHABET) ** 2
    found = secrets.with_secrets(docs, neutral).withColumn("redacted", secrets.redact(F.col("text"), F.col("secrets"), "*"))
    for row in found.collect():
        base = plain_spans(row["text"])
        assert [(s["start"], s["kind"], s["end"]) for s in row["secrets_base"]] == base
        # With such ratios every long token that touches no other span counts as random.
        tokens = [(m.start(), 3, m.end()) for m in re.finditer(secrets.TOKEN, row["text"])]
        free = [t for t in tokens if not any(b[0] < t[2] and t[0] < b[2] for b in base)]
        spans = sorted(base + free)
        assert [(s["start"], s["kind"], s["end"]) for s in row["secrets"]] == spans
        assert row["redacted"] == plainly_redacted(row["text"], spans)


def test_time_grows_with_the_number_of_matches(spark):
    def seconds(n: int) -> float:
        text = "\n".join(f"{i:040x}" for i in range(n))
        docs = spark.createDataFrame([(text,)], "text string")
        found = secrets.with_secrets(docs, [0.0] * len(secrets.ALPHABET) ** 2)
        began = time.monotonic()
        row = found.select(secrets.redact(F.col("text"), F.col("secrets")).alias("text")).first()
        assert row["text"] == "\n".join([secrets.REDACTED] * n)
        return time.monotonic() - began

    seconds(100)
    few, many = seconds(8_000), seconds(32_000)
    assert many < 8 * few + 2
