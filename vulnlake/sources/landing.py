"""Raw landing folders: fetch responses saved as JSON files.

A fetch response is one JSON document per file (pretty-printed or compact).
``read_landing_folder`` reads every ``*.json`` file with the declared
document schema (never inferred) and flattens it into landed-element rows,
the shape the normalisers take: file name, file modification time as the
landing time, position in the ``vulnerabilities`` array and the ``cve``
object. A multi-line JSON file cannot be split, so parallelism is one task
per file; land many files (or JSON Lines) when volume grows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.sources.schemas import CORRUPT_COLUMN, CVE_DDL, DOCUMENT_DDL


def read_documents(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """One row per landed JSON file: name, modification time, parsed document.

    Files that are not valid JSON keep their text in ``_corrupt_record``.
    """
    docs = (
        spark.read.schema(DOCUMENT_DDL)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("pathGlobFilter", pattern)
        .json(folder)
    )
    return docs.select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.struct(*[F.col(c) for c in docs.columns]).alias("doc"),
    )


def read_landing_folder(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Landed-element rows of every valid document in a landing folder.

    A document without a ``vulnerabilities`` array yields no rows; an element
    without a ``cve`` object keeps a null ``cve`` (normalisers skip it). A
    value of another type than declared reads as null and costs nothing else.
    """
    docs = read_documents(spark, folder, pattern)
    elements = docs.select(
        "source_file", "landed_at", F.posexplode(F.col("doc").getField("vulnerabilities")).alias("position", "el")
    )
    return elements.select(
        "source_file",
        "landed_at",
        F.col("position").cast("int").alias("position"),
        F.col("el").getField("cve").alias("cve"),
    )


def read_window_batch(spark: SparkSession, path: str, landed_at: _dt.datetime) -> DataFrame:
    """Landed-element rows of one batch folder of JSON Lines, named after its window."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return spark.read.schema(f"position int, cve {CVE_DDL}").json(path).select(
        F.lit(name).alias("source_file"), F.lit(landed_at).cast("timestamp_ntz").alias("landed_at"), "position", "cve"
    )


def latest_landed_file(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """The most recently modified file of a landing folder (ties: greatest name).

    Lists files through the binary-file source selecting only path and
    modification time, so no file content is read. Fails at execution when
    the folder holds no matching file.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select(
        "path", "modificationTime"
    )
    best = files.agg(
        F.max_by(F.struct("path", "modificationTime"), F.struct("modificationTime", "path")).alias("_best"),
        F.count(F.lit(1)).alias("_n"),
    )
    guard = F.when(F.col("_n") == 0, F.raise_error(F.lit("landing folder holds no file"))).cast("string")
    return best.select(
        F.coalesce(guard, F.col("_best").getField("path")).alias("path"),
        F.col("_best").getField("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
