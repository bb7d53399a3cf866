"""Structured Streaming jobs over landing folders.

Sources are folders that receive files as data lands: landed-element
Parquet files (one or more landings per file), raw fetch responses (one
JSON document per file) and exploit-score snapshots. Every query keeps a
checkpoint, so a restart resumes after the last committed micro-batch.

Sinks are partitioned tables written from ``foreachBatch``. A micro-batch writes
partitions of its own, named after the landings it brought or after itself, so
when a restart replays the last micro-batch the tables end up the same: nothing
is lost or counted twice. Per-key state across micro-batches lives in Spark's
state store (streaming aggregations), not in driver memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vulnlake.operators import loads
from vulnlake.operators.latest import latest_by
from vulnlake.plans import bronze, enrichment, landing, normalize, refresh
from vulnlake.session import prepare
from vulnlake.sources.schemas import LANDED_ELEMENT_DDL

EXPLOIT_SCORE_DDL = "cve_id string, score_date date, epss double, percentile double"


def landed_element_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed-element rows as they arrive, oldest file first."""
    prepare(spark)
    return (
        spark.readStream.schema(LANDED_ELEMENT_DDL)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _without_repeats(stream: DataFrame) -> DataFrame:
    """Drop exact repeats (same file, landing, position).

    There is no watermark: a landing counts however late it arrives. The
    state store therefore keeps the three identifying values of every element.
    """
    return stream.dropDuplicates(["source_file", "landed_at", "position"])


def _run(writer, checkpoint: str, available_now: bool, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query. ``state_partitions`` sets the number of state-store
    partitions of a stateful query; Spark fixes it in the checkpoint at the
    first start, so it only applies to a new checkpoint."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if state_partitions is None:
        return writer.start()
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _log_changes(table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: the rows that a micro-batch changed, as one partition."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        loads.write_partitions(batch.withColumn("micro_batch", F.lit(batch_id).cast("bigint")), table, "micro_batch")

    return sink


def _log_new(table: str, key: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: like ``_log_changes``, without the rows that an earlier micro-batch has already written."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        schema = f"{', '.join(f'`{name}` {kind}' for name, kind in batch.dtypes)}, micro_batch bigint"
        known = loads.read_table(batch.sparkSession, table, schema)
        if known is not None:
            batch = batch.join(known.where(F.col("micro_batch") < batch_id).select(key), list(key), "left_anti")
        _log_changes(table)(batch, batch_id)

    return sink


def current_rows(spark: SparkSession, table: str, key: Sequence[str]) -> DataFrame:
    """The last written row of every key of a table of changes."""
    changes = spark.read.parquet(table)
    return latest_by(changes, key, [F.col("micro_batch")], [c for c in changes.columns if c not in (*key, "micro_batch")])


# --- landings into bronze ---------------------------------------------------------


def ingest_landings(
    spark: SparkSession,
    landing_dir: str,
    warehouse: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 8,
) -> StreamingQuery:
    """Normalise and upsert each arriving landing into the bronze tables.

    Each micro-batch runs the same load as a batch job: every landing becomes a
    partition, a large one several, so several landings may share a micro-batch
    and each micro-batch writes only what it brought. A large landing may arrive
    in several files, each with whole stretches of it (``refresh.stretch``).
    """
    stream = landed_element_stream(spark, landing_dir, files_per_batch)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        refresh.load_landings(batch.sparkSession, warehouse, batch)

    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def ingested_bronze_cve(spark: SparkSession, warehouse: str) -> DataFrame:
    return refresh.bronze_tables(spark, warehouse)["bronze_cve"]


# --- newest version per advisory, whatever the arrival order ----------------------------


def latest_state(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep each advisory's newest version (greatest last_modified, then
    landing time, file name, position) in the state store; changed advisories
    are written to ``table`` after each micro-batch."""
    rows = normalize.normalize_cve_rows(landed_element_stream(spark, landing_dir, files_per_batch), distinct=False)
    order = F.struct("last_modified", "ingested_at", "source_file", "position")
    payload = F.struct("published", "last_modified", "description", "source_file", "ingested_at")
    newest = rows.groupBy("cve_id").agg(F.max_by(payload, order).alias("_v")).select(
        "cve_id", *[F.col("_v").getField(c).alias(c) for c in bronze.BRONZE_CVE_COLUMNS[1:]]
    )
    writer = newest.writeStream.outputMode("update").foreachBatch(_log_changes(table))
    return _run(writer, checkpoint, available_now, state_partitions)


# --- running severity counts ------------------------------------------------------------


def severity_counts(
    spark: SparkSession, landing_dir: str, table: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 8
) -> StreamingQuery:
    """Count score rows per landing and stored severity label.

    A landing arrives in one file, or in several with whole stretches of it. The
    counts of a stretch are one partition, so every landing counts once, however
    late or often it comes, and nothing is kept between micro-batches.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = normalize.normalize_cvss_rows(batch).withColumn(refresh.LANDING, refresh.landing_name("ingested_at"))
        counts = rows.groupBy(refresh.LANDING, "base_severity").agg(F.count(F.lit(1)).alias("score_rows"))
        loads.write_partitions(counts, table, refresh.LANDING)

    stream = landed_element_stream(spark, landing_dir, files_per_batch)
    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def running_severity_counts(spark: SparkSession, table: str) -> DataFrame:
    """Score rows per severity label over all landings counted so far."""
    return spark.read.parquet(table).groupBy("base_severity").agg(F.sum("score_rows").alias("score_rows"))


# --- late elements ----------------------------------------------------------------------


def late_elements(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str, max_delay_days: int = 2,
    available_now: bool = True,
) -> StreamingQuery:
    """Flag late elements as landings arrive; append them to a Parquet sink.

    The file sink commits each micro-batch exactly once through its own
    metadata log, so a replayed batch is not appended twice.
    """
    unique = _without_repeats(landed_element_stream(spark, landing_dir))
    flagged = landing.late_elements(normalize.normalize_cve_rows(unique, distinct=False), max_delay_days)
    writer = flagged.writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _run(writer, checkpoint, available_now)


# --- raw documents ------------------------------------------------------------------------


def document_stream(spark: SparkSession, document_dir: str, files_per_batch: int = 1) -> DataFrame:
    """One row per arriving document file: name, modification time, body."""
    prepare(spark)
    raw = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(document_dir, wholetext=True)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("body"),
    )


def ingest_documents(documents: DataFrame, warehouse: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving documents, store their advisories, quarantine invalid ones.

    ``documents`` is a stream of file_name, modified_at and body, such as
    ``document_stream`` gives. Of an advisory's rows, ``document_advisories`` takes
    that of the latest file (modification time, then name); inside a file the
    greatest last_modified (null lowest), then the greatest element index.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, rows in {"document_advisories": landing.parse_landing_documents, "document_quarantine": landing.document_quarantine}.items():
            _log_changes(refresh.table_path(warehouse, name))(rows(batch), batch_id)
        batch.unpersist()

    return _run(documents.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def document_advisories(spark: SparkSession, warehouse: str) -> DataFrame:
    """The advisories of all documents taken in so far, one row each."""
    rows = spark.read.parquet(refresh.table_path(warehouse, "document_advisories"))
    order = [F.col("modified_at"), F.col("file_name"), F.col("last_modified"), F.col("element_index")]
    return latest_by(rows, ["cve_id"], order, ["published", "last_modified", "description", "file_name"])


# --- exploit alerts -------------------------------------------------------------------------


def exploit_alerts(
    spark: SparkSession,
    score_dir: str,
    catalog: DataFrame,
    table: str,
    checkpoint: str,
    threshold: float = 0.5,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """One alert per advisory at its earliest snapshot with epss >= threshold.

    The earliest qualifying snapshot is a streaming aggregate, so a late
    snapshot with an earlier date corrects the alert; the alert table is
    keyed by advisory, so restarts never duplicate alerts.
    """
    prepare(spark)
    scores = spark.readStream.schema(EXPLOIT_SCORE_DDL).option("maxFilesPerTrigger", 1).parquet(score_dir)
    hits = scores.where(F.col("epss") >= F.lit(threshold))
    first = hits.groupBy("cve_id").agg(F.min_by(F.struct("score_date", "epss"), F.col("score_date")).alias("_f"))
    alerts = first.select(
        "cve_id", F.col("_f").getField("score_date").alias("first_alert_date"), F.col("_f").getField("epss").alias("epss")
    )
    ids = catalog.select("cve_id").distinct().withColumn("in_catalog", F.lit(True))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.join(ids, ["cve_id"], "left").withColumn(
            "in_catalog", F.coalesce(F.col("in_catalog"), F.lit(False))
        )
        _log_changes(table)(flagged, batch_id)

    return _run(alerts.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint, available_now, state_partitions)


def team_alerts(
    spark: SparkSession,
    landing_dir: str,
    owners: DataFrame,
    table: str,
    checkpoint: str,
    min_score: float = 7.0,
    available_now: bool = True,
    state_partitions: int | None = None,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Alert an owning team once, when an advisory first affects one of its products.

    The state store keeps, for each advisory and owner, the first landing (landing
    time, then file name) with an element scored ``min_score`` or higher that names
    the owner's product, and the greatest such score in that landing. Later
    copies, rescored or rejected, cannot change it, so ``table`` gets one row per
    alert. Only a landing that arrives after later ones replaces an alert, by
    the one that should have come first, and a later part of the same landing
    replaces it by one with a greater score.
    """
    owned = enrichment.owned_high_scores(landed_element_stream(spark, landing_dir, files_per_batch), owners, min_score)
    first = F.min(F.struct("landed_at", "source_file", (-F.col("base_score")).alias("less"), "team")).alias("_f")
    alerts = owned.groupBy("cve_id", "owner_id").agg(first).select(
        "cve_id",
        "owner_id",
        "_f.team",
        (-F.col("_f.less")).alias("base_score"),
        "_f.source_file",
        F.col("_f.landed_at").alias("alerted_at"),
    )
    writer = alerts.writeStream.outputMode("update").foreachBatch(_log_new(table, ["cve_id", "owner_id", "source_file", "alerted_at", "base_score"]))
    return _run(writer, checkpoint, available_now, state_partitions)
