"""Quality rules with verdicts on whole hosts.

Every document is measured and tested by a few rules. Their failures are
counted per host (the ``source`` column), and each host's failure rate is
shrunk towards the corpus with a beta prior fitted to how much hosts differ
beyond chance, so a host with three documents is not condemned by two bad ones
unless hosts with mostly bad documents are common. Hosts whose shrunk rate
exceeds a limit are rejected, with all their documents.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.storage import written

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUP_LINES_PER_WORD = 0.1
WINDOW_WORDS = 3
# Share of a host's documents that may fail one rule.
MAX_HOST_RATE = 0.5

_WHITE_SPACE = " \t\n\r\x0b\x0c"
_SYMBOL = re.compile(r"[#*$%&|<>]")


def repeated_words(words: list, window: int = WINDOW_WORDS) -> int:
    """Number of words inside ``window``-word sequences that occur twice or more."""
    if len(words) <= window:
        return 0
    codes: dict = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    n = len(words) - window + 1
    keys = ids[:n]
    for i in range(1, window):
        if int(keys.max()) * len(codes) >= 1 << 62:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(codes) + ids[i : i + n]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[starts + i] = True
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values named in ``MEASURES`` for one text; words end at ASCII white space."""
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(_WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, _WHITE_SPACE)),
        len(_SYMBOL.findall(text)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measures(text: Column) -> Column:
    """A struct of ``MEASURES`` for a text column; a null text counts as empty."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in MEASURES))
    def of(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(x.as_py()) for x in texts], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(MEASURES))

    return of(text)


def rules(m: str) -> dict[str, Column]:
    """What fails a document, given the struct column ``m`` of its measures."""
    words = F.col(f"{m}.n_words")
    return {
        "few_words": words < MIN_WORDS,
        "repeats": 100 * F.col(f"{m}.n_repeat_words") > MAX_REPEAT_PERCENT * words,
        "symbols": F.col(f"{m}.n_symbols") > MAX_SYMBOLS_PER_WORD * words,
        "dup_lines": F.col(f"{m}.n_dup_lines") > MAX_DUP_LINES_PER_WORD * words,
    }


def beta_prior(hosts: int, n: float, n_squares: float, failed: float, failed_squares: float) -> tuple[float, float]:
    """Parameters of the beta distribution that the hosts' true failure rates follow.

    Moments of the beta-binomial: ``n`` and ``n_squares`` sum the hosts' document
    counts and their squares, ``failed`` their failures, and ``failed_squares``
    the squared failures over the count. Only what the rates differ beyond
    chance counts. Hosts that differ no more than by chance are all alike: the
    prior then weighs as much as a million documents.
    """
    if not n:
        return 1.0, 1.0
    mean = min(max(failed / n, 1e-6), 1 - 1e-6)
    beyond_chance = (failed_squares - failed**2 / n) / (mean * (1 - mean)) - (hosts - 1)
    possible = n - n_squares / n - (hosts - 1)
    alike = beyond_chance <= 0 or possible <= 1e-9 * n
    weight = 1e6 if alike else min(max(possible / beyond_chance - 1, 1.0), 1e6)
    return mean * weight, (1 - mean) * weight


def rejected_hosts(measured: DataFrame, host: str, m: str) -> DataFrame:
    """(host, worst_rate) of hosts that fail some rule too often."""
    tests = rules(m)
    hosts = written(
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(test.cast("bigint")).alias(name) for name, test in tests.items()]),
        "hosts",
    )
    n = F.col("n").cast("double")
    sums = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.coalesce(F.sum(n), F.lit(0.0)).alias("n"),
        F.sum(n * n).alias("n_squares"),
        *[F.sum(name).alias(name) for name in tests],
        *[F.sum(F.col(name) * F.col(name) / n).alias(f"{name}_squares") for name in tests],
    ).first()
    rates = []
    for name in tests:
        alpha, beta = beta_prior(sums["hosts"], sums["n"], sums["n_squares"], sums[name], sums[f"{name}_squares"])
        rates.append((F.col(name) + alpha) / (F.col("n") + alpha + beta))
    judged = hosts.select("host", F.greatest(*rates).alias("worst_rate"))
    return written(judged.where(F.col("worst_rate") > MAX_HOST_RATE), "rejected_hosts")


def with_quality(docs: DataFrame, text: str = "text", host: str = "source", result: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``result``: the measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks documents with too few words or too many repeated
    ones; ``kept`` is false for these and for every document of a rejected
    host. A document without a host is judged by itself. Null texts count as
    empty. All rows and columns of ``docs`` stay; a column named ``result`` is
    replaced.
    """
    measured = docs.withColumn(result, measures(F.col(text)))
    tests = rules(result)
    bad = rejected_hosts(measured.select(F.col(host).alias("host"), result), "host", result)
    bad = bad.select(F.col("host").alias("_rejected_host"))
    base_failed = tests["few_words"] | tests["repeats"]
    return measured.join(bad, F.col(host) == F.col("_rejected_host"), "left").select(
        *[F.col(f"`{c}`") for c in docs.columns if c != result],
        F.struct(
            f"{result}.*",
            base_failed.alias("base_failed"),
            (~base_failed & F.col("_rejected_host").isNull()).alias("kept"),
        ).alias(result),
    )
