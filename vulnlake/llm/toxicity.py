"""Toxicity scores learned from confirmed toxic and unlabelled texts.

Only toxic examples are confirmed; everything else is unlabelled and holds
some toxic text too. A linear model over hashed words is fitted with the
non-negative positive-unlabelled risk: the loss of unlabelled texts as clean
ones, less the part that the toxic share of them (the class prior) explains,
which must not fall below zero.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
# Rows the model is fitted on, at most, picked by a hash of their id.
MAX_POSITIVE = 10_000
MAX_UNLABELLED = 20_000
DAMPING = 0.2
# Toxic examples that must hold a feature for it to get a weight.
MIN_EXAMPLES = 5
STEM_LETTERS = 4

_WORD = re.compile(r"\w+")


def word_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of the distinct words of a text, in lower case, and of their stems.

    The stem, a word's first letters, lets inflected forms share some weight; the
    whole word tells apart what only begins alike.
    """
    words = set(_WORD.findall((text or "").lower()))
    features = words | {"^" + word[:STEM_LETTERS] for word in words}
    return np.unique(np.fromiter((crc32(w.encode()) % BUCKETS for w in features), np.int32, len(features)))


class Rows:
    """Sparse rows of word buckets."""

    def __init__(self, rows: list[np.ndarray]):
        self.sizes = np.array([len(r) for r in rows], np.int64)
        self.buckets = np.concatenate([np.zeros(0, np.int32), *rows])
        self.owner = np.repeat(np.arange(len(rows)), self.sizes)

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.bincount(self.owner, weights[self.buckets], len(self.sizes))

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        """Gradient by the weights, with the bias last."""
        by_bucket = np.bincount(self.buckets, slopes[self.owner], BUCKETS)
        return np.append(by_bucket, slopes.sum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def train(
    positive: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    steps: int = 300,
    rate: float = 1.0,
    decay: float = 1e-5,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk, by damped Adam on all rows.

    Features of fewer than ``MIN_EXAMPLES`` toxic examples keep the weight zero, as
    most are words that stand there by chance. The damping keeps words that few rows share from moving as fast as telling
    ones. The loss is logistic. Where the unlabelled texts' clean risk falls below
    zero, the step goes back up that part alone, which stops the model from
    learning the unlabelled rows by heart.
    """
    known = np.bincount(Rows(positive).buckets, minlength=BUCKETS) >= MIN_EXAMPLES
    p, u = (Rows([row[known[row]] for row in rows]) for rows in (positive, unlabelled))
    value = np.append(np.zeros(BUCKETS), -2.0)
    first, second = np.zeros_like(value), np.zeros_like(value)
    if not positive or not unlabelled:
        return value[:-1], float(value[-1])
    for step in range(1, steps + 1):
        at_p, at_u = p.margins(value[:-1], value[-1]), u.margins(value[:-1], value[-1])
        clean_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        clean = u.gradient(_sigmoid(at_u) / len(at_u)) - p.gradient(prior * _sigmoid(at_p) / len(at_p))
        if clean_risk >= 0:
            slope = clean - p.gradient(prior * _sigmoid(-at_p) / len(at_p))
        else:
            slope = -clean
        slope[:-1] += decay * value[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + DAMPING)
    return value[:-1], float(value[-1])


def scorer(weights: np.ndarray, bias: float, text: Column) -> Column:
    """Probability-like toxicity of a text column; null and empty texts get the bias alone."""
    small = weights.astype(np.float32)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = [bias + float(small[word_buckets(x.as_py())].sum()) for x in texts]
        return pa.array(_sigmoid(np.array(margins, np.float64)))

    return score(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def _sample(docs: DataFrame, ids: DataFrame, limit: int) -> list[np.ndarray]:
    """Word buckets of at most ``limit`` of the documents with these ids, in a fixed order."""
    chosen = ids.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    @F.arrow_udf("binary")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([word_buckets(x.as_py()).tobytes() for x in texts], pa.binary())

    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", buckets("text").alias("words"))
    return [np.frombuffer(r["words"], np.int32) for r in sorted(rows.collect(), key=lambda r: (r["doc_id"], r["words"]))]


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, max_positive: int = MAX_POSITIVE, max_unlabelled: int = MAX_UNLABELLED
) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (0 or 1).

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1 or null).
    The class prior is the toxic share of the labelled rows outside the held
    out fifth. The model is fitted on at most ``max_positive`` toxic and
    ``max_unlabelled`` other texts. Texts without words score as the average clean text. Without
    toxic examples every text scores low. Other columns are ignored; repeated
    rows are scored one by one.
    """
    docs = docs.select("doc_id", "text")
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic").alias("prior")).first()["prior"] or 0.0
    positive = _sample(docs, known.where("toxic = 1").select("doc_id"), max_positive)
    unlabelled = _sample(docs, docs.where(~held_out(F.col("doc_id"))).select("doc_id"), max_unlabelled)
    weights, bias = train(positive, unlabelled, prior)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scorer(weights, bias, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
