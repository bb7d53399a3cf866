"""Rerun-safe table writes on plain Parquet: versioned snapshots.

Parquet folders have no transactions, MERGE or DELETE. Every write here
produces a *new* version folder ``<table>/v=<n>`` and readers use the
newest version that Spark committed (it holds the ``_SUCCESS`` marker). So

* a table is never overwritten while it is being read (readers keep their
  version; writers only add one),
* a failed or stopped write leaves the previous version readable (the
  partial folder has no marker and is ignored),
* rerunning a deterministic load writes an identical new version, leaving
  the table's content unchanged.

Tables that grow load by load are ordinary partitioned folders instead: every
load writes the partitions it brings and leaves the others alone, so repeating a
load changes nothing and no load reads what earlier ones wrote.

The merge operators (upsert by key, replace rows of a source file, windowed
reload) are pure functions ``(current, batch) -> new``; writers persist the
result as the next version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators.latest import latest_by

SUCCESS = "_SUCCESS"
VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, table_path: str) -> list[tuple[int, bool]]:
    """(version number, committed) of every version folder of a table."""
    fs, root = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            committed = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS))
            out.append((int(name[len(VERSION_PREFIX):]), committed))
    return sorted(out)


def current_version_path(spark: SparkSession, table_path: str) -> str | None:
    committed = [v for v, ok in _versions(spark, table_path) if ok]
    if not committed:
        return None
    return f"{table_path.rstrip('/')}/{VERSION_PREFIX}{committed[-1]:010d}"


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The rows of the newest committed version, or None when there is none."""
    path = current_version_path(spark, table_path)
    return spark.read.parquet(path) if path else None


def write_version(
    df: DataFrame, table_path: str, count_rows: bool = True, partition_by: Sequence[str] | None = None
) -> tuple[str, int | None]:
    """Write ``df`` as the table's next version; return (path, row count).

    ``partition_by`` lays the version out in partition folders so readers
    filtering on those columns skip the other folders. The row count is
    read back from the committed Parquet footers, which costs no scan of
    the data.
    """
    spark = df.sparkSession
    existing = [v for v, _ in _versions(spark, table_path)]
    number = (existing[-1] + 1) if existing else 1
    path = f"{table_path.rstrip('/')}/{VERSION_PREFIX}{number:010d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = spark.read.parquet(path).count() if count_rows else None
    return path, rows


# --- partitioned tables --------------------------------------------------------------


def write_partitions(rows: DataFrame, table_path: str, partition: str) -> None:
    """Replace the partitions that ``rows`` fall into; the others stay as they are."""
    (
        rows.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(table_path)
    )


def read_table(spark: SparkSession, table_path: str, schema: str) -> DataFrame | None:
    """The rows of an ordinary table folder, or None before its first write."""
    fs, path = _fs(spark, table_path)
    return spark.read.schema(schema).parquet(table_path) if fs.exists(path) else None


# --- merge operators ---------------------------------------------------------------


def upsert(current: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Insert new keys, overwrite existing ones when the batch row orders later.

    ``order`` decides between a stored row and a batch row of the same key
    (for landings: landing time, file name, then in-file order). Merging is
    commutative and idempotent, so replays and out-of-order reruns converge.
    """
    union = batch if current is None else current.unionByName(batch.select(*current.columns))
    payload = [c for c in union.columns if c not in keys]
    return latest_by(union, keys, order, payload)


def replace_file_rows(
    current: DataFrame | None,
    batch: DataFrame,
    files: DataFrame,
    file_col: str = "source_file",
    stamp_col: str = "ingested_at",
    applied: DataFrame | None = None,
) -> DataFrame:
    """Replace every stored row of the batch's files with the batch's rows.

    ``files`` lists (file, landing time) of the landings in the batch, so a
    landing without rows still deletes its file's old rows. A landing older
    than the newest landing already applied to its file changes nothing
    (reruns are safe); ``applied`` is the log of applied landings, and when
    it is not given the stored rows' landing times stand in for it.
    """
    newest = files.groupBy(file_col).agg(F.max(stamp_col).alias("_batch_stamp"))
    if current is None:
        return batch.join(newest, [file_col]).where(F.col(stamp_col) == F.col("_batch_stamp")).drop("_batch_stamp")
    history = applied if applied is not None else current
    stored = history.groupBy(file_col).agg(F.max(stamp_col).alias("_stored_stamp"))
    decision = newest.join(stored, [file_col], "left").where(
        F.col("_stored_stamp").isNull() | (F.col("_batch_stamp") >= F.col("_stored_stamp"))
    )
    replaced = decision.select(file_col, "_batch_stamp")
    kept = current.join(replaced.select(file_col), [file_col], "left_anti")
    added = batch.join(replaced, [file_col]).where(F.col(stamp_col) == F.col("_batch_stamp")).drop("_batch_stamp")
    return kept.unionByName(added.select(*current.columns))


def window_reload(current: DataFrame, batch: DataFrame, in_window: Column) -> DataFrame:
    """Delete the rows matching ``in_window`` (null counts as no), add the batch."""
    return current.where(~F.coalesce(in_window, F.lit(False))).unionByName(batch.select(*current.columns))
