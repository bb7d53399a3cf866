"""Corpus jobs: each reads whole tables under a folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm import exact_copies as copies
from vulnlake.llm import byte_bpe, collocations, licences, minhash, packing, quality, secrets, simhash, spelling, token_files, toxicity
from vulnlake.llm import repeated_passages as passages
from vulnlake.llm.storage import shared_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and which one is kept."""
    return copies.exact_copies(documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(documents(spark, root))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it and its host pass."""
    return quality.with_quality(documents(spark, root)).select("doc_id", "quality.*")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets, by fixed patterns and character models."""
    docs = documents(spark, root)
    ratios = secrets.train_ratios(secrets.labelled_samples(docs))
    base = F.col("secrets_base")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("bigint")
    return secrets.with_secrets(docs.select("doc_id", "text"), ratios).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.PATTERNS],
        F.sha2(secrets.span_text(base), 256).alias("base_sha256"),
        secrets.span_text(F.col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document, in tokens, in training sequences of varied text."""
    return pack_texts(documents(spark, root))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents by their number of byte-level BPE tokens; equal texts form a cluster."""
    texts = docs.select("doc_id", "source", F.xxhash64("text").alias("cluster"), "text")
    counted = byte_bpe.with_token_counts(texts)
    return packing.pack_documents(
        counted, F.col("n_tokens"), F.col("source"), F.col("cluster"), n_docs=docs.count()
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled toxic ones."""
    return toxicity.toxicity_scores(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document as byte-level BPE tokens and back, as digests of both."""
    ids = byte_bpe.with_tokens(documents(spark, root).select("doc_id", "text")).select("doc_id", "ids")
    return byte_bpe.with_decoded(ids).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    docs = documents(spark, root).select("doc_id", "text")
    return licences.with_licences(docs, licences.word_weights(docs)).select("doc_id", "licences.*")


def token_files_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokens of all documents to files and describe each document as read back."""
    path = shared_path(spark, "tokens")
    token_files.write_token_files(documents(spark, root), path)
    return token_files.read_token_files(spark, path)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus, as counts and a digest."""
    return passages.without_repeated_passages(documents(spark, root))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Words of all documents with the frequent form that each is a variant of."""
    return spelling.spelling_variants(documents(spark, root))


def minhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of documents with similar word shingles that every document belongs to."""
    return minhash.minhash_groups(documents(spark, root))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of each language whose words stand together more often than by chance."""
    return collocations.collocations(documents(spark, root))
