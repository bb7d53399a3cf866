"""Verdicts on hosts with few documents."""

import random

from vulnlake.llm import quality


def test_two_bad_documents_do_not_condemn_a_small_host(spark):
    good, bad = " ".join(f"w{i}" for i in range(80)), "few words"
    rng = random.Random(1)
    rows = [(i, bad if rng.random() < 0.1 else good, f"h{i * 2 // 3}") for i in range(3000)]
    rows += [(5000, bad, "small"), (5001, bad, "small"), (5002, good, "small")]
    found = quality.with_quality(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    kept = {r["doc_id"] for r in found.where("quality.kept").collect()}
    assert kept == {doc_id for doc_id, text, _ in rows if text == good}


def test_prior_finds_the_spread_of_true_rates():
    rng = random.Random(2)
    hosts = [(n, sum(rng.random() < rate for _ in range(n))) for n, rate in ((rng.randint(1, 4), rng.betavariate(2, 6)) for _ in range(40_000))]
    alpha, beta = quality.beta_prior(
        len(hosts), sum(n for n, _ in hosts), sum(n * n for n, _ in hosts), sum(x for _, x in hosts), sum(x * x / n for n, x in hosts)
    )
    assert abs(alpha - 2) < 0.4 and abs(beta - 6) < 1.2
