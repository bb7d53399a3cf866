"""Landing-area jobs: file names, raw documents, freshness and lateness.

Raw fetch responses are parsed with declared schemas; bodies that are not
valid JSON are quarantined.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions import batches, text
from vulnlake.functions.timestamps import date_to_timestamp, hours_between, iso_timestamp
from vulnlake.operators.keys import dense_key
from vulnlake.operators.latest import latest_by
from vulnlake.plans import normalize
from vulnlake.plans.silver import as_of_literal
from vulnlake.session import DEFAULT_AS_OF
from vulnlake.sources.schemas import CVE_DDL

BOM = "﻿"


def file_windows(records: DataFrame) -> DataFrame:
    """Batch date, window dates and landing count of every landed file name."""
    files = records.groupBy("source_file").agg(F.count_distinct("landed_at").cast("bigint").alias("landings"))
    name = F.col("source_file")
    return files.select(
        "source_file",
        batches.batch_date(name).alias("batch_date"),
        batches.window_start(name).alias("window_start"),
        batches.window_end(name).alias("window_end"),
        "landings",
    )


def window_coverage_gaps(records: DataFrame) -> DataFrame:
    """Maximal runs of calendar days covered by no fetch window.

    Works on the per-file frame (one row per file name) and on calendar
    days between the first and last window, whose count is bounded by the
    calendar span, not by the data.
    """
    windows = (
        file_windows(records)
        .where(F.col("window_start").isNotNull() & F.col("window_end").isNotNull())
        .select("window_start", "window_end")
        .distinct()
    )
    covered = windows.where(F.col("window_start") <= F.col("window_end")).select(
        F.explode(F.sequence("window_start", "window_end")).alias("day")
    ).distinct()
    span = windows.agg(F.min("window_start").alias("lo"), F.max("window_end").alias("hi"))
    days = span.where(F.col("lo") <= F.col("hi")).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    uncovered = days.join(covered, ["day"], "left_anti")
    island = Window.orderBy("day")
    grouped = uncovered.withColumn("_run", F.date_sub(F.col("day"), F.row_number().over(island)))
    runs = grouped.groupBy("_run").agg(F.min("day").alias("gap_start"), F.max("day").alias("gap_end"))
    return runs.select(
        "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).cast("int").alias("gap_days")
    )


def landing_freshness(
    records: DataFrame,
    documents: DataFrame,
    scores: DataFrame,
    catalog: DataFrame,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Age in hours of the newest data in each landed source."""
    run = as_of_literal(as_of)
    parts = [
        records.agg(F.max("landed_at").alias("latest")).select(F.lit("cve_records").alias("table_name"), "latest"),
        documents.agg(F.max("modified_at").alias("latest")).select(F.lit("feed_documents").alias("table_name"), "latest"),
        scores.agg(F.max("score_date").alias("d")).select(
            F.lit("exploit_scores").alias("table_name"), date_to_timestamp(F.col("d")).alias("latest")
        ),
        catalog.agg(F.max("date_added").alias("d")).select(
            F.lit("exploited_catalog").alias("table_name"), date_to_timestamp(F.col("d")).alias("latest")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "latest", hours_between(run, F.col("latest")).alias("age_hours"))


def late_elements(cve_rows: DataFrame, max_delay_days: int = 2) -> DataFrame:
    """Elements published before their window or landed long after it."""
    name = F.col("source_file")
    start = date_to_timestamp(batches.window_start(name))
    end = date_to_timestamp(batches.window_end(name))
    before = F.coalesce(F.col("published").isNotNull() & (F.col("published") < start), F.lit(False))
    late = F.coalesce(F.col("ingested_at") > end + F.expr(f"INTERVAL {int(max_delay_days)} DAYS"), F.lit(False))
    flagged = cve_rows.select(
        "source_file",
        "ingested_at",
        "position",
        "cve_id",
        "published",
        before.alias("published_before_window"),
        late.alias("landed_late"),
    )
    return flagged.where(F.col("published_before_window") | F.col("landed_late"))


def publication_window(records: DataFrame, as_of: _dt.datetime | None = None, days: int = 7) -> DataFrame:
    """Latest version of every advisory published inside the fetch window.

    The latest version is the greatest lastModified (null lowest), then the
    latest landing, file name and position; the window filter applies to
    that version. No cap on the number of advisories.
    """
    cve = F.col("cve")
    elements = normalize.with_id(records).select(
        cve.getField("id").alias("cve_id"),
        iso_timestamp(cve.getField("published")).alias("published"),
        iso_timestamp(cve.getField("lastModified")).alias("last_modified"),
        "source_file",
        "landed_at",
        "position",
    )
    order = [F.col("last_modified"), F.col("landed_at"), F.col("source_file"), F.col("position")]
    latest = latest_by(elements, ["cve_id"], order, ["published", "last_modified", "source_file", "landed_at", "position"])
    run = as_of_literal(as_of)
    start = run - F.expr(f"INTERVAL {int(days)} DAYS")
    chosen = latest.where((F.col("published") >= start) & (F.col("published") <= run))
    return chosen.withColumn("batch_name", batches.batch_name(F.to_date(start), F.to_date(run)))


def land_publication_window(records: DataFrame, as_of: _dt.datetime | None = None, days: int = 7) -> DataFrame:
    return publication_window(records, as_of, days).select(
        "batch_name", "cve_id", "published", "last_modified", "source_file"
    )


def window_batch_name(as_of: _dt.datetime | None = None, days: int = 7) -> str:
    """``yyyy-MM-dd_to_yyyy-MM-dd.json`` of the window ending at as_of."""
    run = as_of or DEFAULT_AS_OF
    return f"{(run - _dt.timedelta(days=days)):%Y-%m-%d}_to_{run:%Y-%m-%d}.json"


def write_window_batch(
    records: DataFrame, landing_dir: str, as_of: _dt.datetime | None = None, days: int = 7
) -> str:
    """Land the window's elements as one batch named after the window.

    The batch is written as JSON Lines (one ``{"position": ..., "cve": ...}``
    element per line, numbered from 0 in the order of ids) into ``<landing_dir>/<batch_name>``, so writing stays parallel
    however many advisories the window holds; overwrite mode makes a rerun
    with the same as_of replace the batch instead of appending to it.
    """
    path = f"{landing_dir.rstrip('/')}/{window_batch_name(as_of, days)}"
    key = ["source_file", "landed_at", "position"]
    elements = records.join(publication_window(records, as_of, days).select(key), key, "left_semi").dropDuplicates(key)
    numbered = dense_key(elements.select("cve"), [F.col("cve.id").asc()], "number")
    numbered.select((F.col("number") - 1).alias("position"), "cve").write.mode("overwrite").json(path)
    return path


def pick_latest_landed_file(documents: DataFrame) -> DataFrame:
    """The most recently modified document (ties: greatest name).

    Fails at execution when the landing area is empty.
    """
    best = documents.agg(
        F.max_by(F.struct("file_name", "modified_at"), F.struct("modified_at", "file_name")).alias("_best"),
        F.count(F.lit(1)).alias("_n"),
    )
    chosen = F.when(F.col("_n") == 0, F.raise_error(F.lit("landing area holds no document")))
    return best.select(
        F.coalesce(chosen.cast("string"), F.col("_best").getField("file_name")).alias("file_name"),
        F.col("_best").getField("modified_at").alias("modified_at"),
    )


# Options under which Spark's JSON reader accepts only standard JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ELEMENT_TEXT_DDL = "cve struct<id:string,published:string,lastModified:string,descriptions:string>"


def _object(value: Column, schema: str) -> Column:
    """Fields of a JSON object given as text; null for any other value."""
    return F.when(F.startswith(value, F.lit("{")), F.from_json(value, schema))


def _parsed(documents: DataFrame) -> DataFrame:
    """Documents with ``parses`` and the fields of the fetch response.

    Validity and content are judged apart. The body is read as the first of
    two array items, the second being the body's own digest: both come back
    only when the body is exactly one JSON value, with nothing after it.
    Fields are then read as text, so that an oddly typed one costs no other.
    """
    bare = F.regexp_replace(F.regexp_replace(F.col("body"), r"^\s*" + BOM + r"?\s*", ""), r"(?<!\s)\s+$", "")
    mark = F.sha2(F.col("body"), 256)
    wrapped = F.concat(F.lit("[["), bare, F.lit(',"'), mark, F.lit('"]]'))
    read = documents.select(
        "file_name", "modified_at", mark.alias("_mark"), F.from_json(wrapped, "array<array<string>>", STRICT_JSON).alias("_read")
    )
    items = F.get("_read", F.lit(0))
    whole = (F.size("_read") == 1) & (F.size(items) == 2) & (F.get(items, F.lit(1)) == F.col("_mark"))
    return read.select(
        "file_name",
        "modified_at",
        F.coalesce(whole, F.lit(False)).alias("parses"),
        _object(F.get(items, F.lit(0)), "totalResults string, vulnerabilities array<string>").alias("doc"),
    )


def _usable_elements(documents: DataFrame) -> DataFrame:
    """Elements with an id of every parsable document: their JSON text and, as text, the fields of ``cve``."""
    return (
        _parsed(documents)
        .where("parses")
        .select("file_name", "modified_at", F.posexplode("doc.vulnerabilities").alias("element_index", "element"))
        .withColumn("cve", _object(F.col("element"), ELEMENT_TEXT_DDL).getField("cve"))
        .where(F.col("cve.id") != "")
    )


def document_elements(documents: DataFrame) -> DataFrame:
    """The usable elements of all documents as landed-element rows."""
    return _usable_elements(documents).select(
        F.col("file_name").alias("source_file"),
        F.col("modified_at").alias("landed_at"),
        F.col("element_index").alias("position"),
        F.from_json("element", f"cve {CVE_DDL}").getField("cve").alias("cve"),
    )


def parse_landing_documents(documents: DataFrame) -> DataFrame:
    """One row per advisory element of every parsable document."""
    elements = _usable_elements(documents)
    # Wrapped in an object, a list may hold nulls beside its entries.
    listed = F.concat(F.lit('{"all":'), F.col("cve.descriptions"), F.lit("}"))
    descriptions = F.when(
        F.startswith(F.col("cve.descriptions"), F.lit("[")), F.from_json(listed, "all array<struct<lang:string,value:string>>")
    )
    return elements.select(
        "file_name",
        F.col("element_index").cast("int").alias("element_index"),
        F.col("cve.id").alias("cve_id"),
        iso_timestamp(F.col("cve.published")).alias("published"),
        iso_timestamp(F.col("cve.lastModified")).alias("last_modified"),
        text.preferred_description(descriptions.getField("all")).alias("description"),
        "modified_at",
    )


def document_quarantine(documents: DataFrame) -> DataFrame:
    """Documents whose body is not valid JSON, with the reason."""
    return _parsed(documents).where(~F.col("parses")).select(
        "file_name", "modified_at", F.lit("body is not exactly one valid JSON value").alias("reason")
    )


def landing_document_checks(documents: DataFrame) -> DataFrame:
    """Parse status, element count and truncation of every document."""
    elements = F.col("doc.vulnerabilities")
    count = F.when(F.col("parses"), text.size_or_zero(elements)).cast("bigint")
    total = F.when(F.col("parses"), F.col("doc.totalResults").try_cast("decimal(38,0)")).try_cast("bigint")
    missing = text.size_or_zero(
        F.filter(elements, lambda e: F.coalesce(_object(e, ELEMENT_TEXT_DDL).getField("cve").getField("id"), F.lit("")) == "")
    )
    return _parsed(documents).select(
        "file_name",
        "parses",
        count.alias("element_count"),
        total.alias("total_results"),
        F.when(F.col("parses"), F.coalesce(total > count, F.lit(False))).alias("truncated"),
        F.when(F.col("parses"), missing).cast("bigint").alias("missing_id_count"),
    )


def normalize_latest_file(records: DataFrame) -> dict[str, DataFrame]:
    """Normalise only the newest landing: advisory, score and reference rows.

    The newest landing is one scalar (greatest landing time, then name);
    its rows are selected by a semi-join. Advisory rows keep one row per id
    (greatest last_modified, then position).
    """
    newest = records.agg(F.max(F.struct("landed_at", "source_file")).alias("_l")).select(
        F.col("_l").getField("landed_at").alias("landed_at"), F.col("_l").getField("source_file").alias("source_file")
    )
    latest = records.join(F.broadcast(newest), ["landed_at", "source_file"], "left_semi")
    rows = normalize.normalize_cve_rows(latest)
    advisories = latest_by(
        rows,
        ["cve_id"],
        [F.col("last_modified"), F.col("position")],
        ["published", "last_modified", "description", "source_file", "ingested_at"],
    )
    return {
        "cve": advisories,
        "cvss": normalize.normalize_cvss_rows(latest),
        "references": normalize.normalize_reference_rows(latest),
        "quarantine": normalize.cve_quarantine(latest),
    }
