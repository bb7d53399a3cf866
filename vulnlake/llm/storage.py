"""Written tables that cut lineage between the steps of an operator."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vulnlake.session import checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the folder that all executors and the driver share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}/{name}"


def written(df: DataFrame, name: str, partition_by: str | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to shared storage and return the stored table.

    Later steps read files instead of recomputing, and keep working when the
    executors that produced the rows are lost.
    """
    path = shared_path(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
