"""Prepare a text corpus for training: filter, de-duplicate, redact and pack.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns the place of each document in training
sequences. ``run`` writes every stage's result to shared storage and hands the
stored table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm import jobs
from vulnlake.llm.exact_copies import exact_copies
from vulnlake.llm.quality import with_quality
from vulnlake.llm.secrets import labelled_samples, redact, train_ratios, with_secrets
from vulnlake.llm.simhash import simhash_groups
from vulnlake.llm.storage import written

ROW = "_document_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a unique key for each row, stored so that it stays the same."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed_documents")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host passes them."""
    return with_quality(docs, result="_quality").where("_quality.kept").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group with equal texts: the one with the largest id."""
    keyed = _keyed(docs)
    dropped = exact_copies(keyed, row=ROW).where("not kept").select(F.col("row_key").alias(ROW))
    return keyed.join(dropped, ROW, "left_anti").select(docs.columns)


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    keyed = _keyed(docs)
    groups = simhash_groups(keyed, doc_id=ROW)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(ROW))
    return keyed.join(dropped, ROW, "left_anti").select(docs.columns)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced in the text."""
    found = with_secrets(docs, train_ratios(labelled_samples(docs)), result="_secrets")
    text = redact(F.col("text"), F.col("_secrets"))
    changed = F.size("_secrets") > 0
    return found.select(
        *[
            {"text": text.alias(c), "n_chars": F.when(changed, F.char_length(text).cast(kind)).otherwise(F.col(c)).alias(c)}.get(
                c, F.col(c)
            )
            for c, kind in docs.dtypes
        ]
    )


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return jobs.pack_texts(docs)


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near-duplicate removal", unlike_documents),
    ("secret redaction", redacted_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
