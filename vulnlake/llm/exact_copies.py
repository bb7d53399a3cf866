"""Groups of equal texts by distributed most-significant-digit radix partitioning.

Texts are split by their length and first bytes, then groups that still hold
several texts are split by the next bytes, and so on. A digit is a slice of
bytes that gets wider from level to level, so a text of n bytes takes about
log(n) levels. A group is settled when it holds one row or its texts have
ended; equality is decided by the bytes alone, without any digest.

Each level counts rows per cell with map-side partial aggregation, so a group
with a large share of all rows arrives as a few rows per task, and joins the
counts back through a shuffle of its own, which adaptive execution can split.
Only rows of unsettled groups, with the bytes not looked at yet, are carried
on, through a table in shared storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.storage import written

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 8


def exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", row: str | None = None) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest ``doc_id`` is kept. A null text
    counts as empty. Of repeated rows with that same id exactly one is kept
    (null ids sort lowest; a group of only null ids has a null ``keep_id``).
    Other columns are ignored. ``row`` names a column that identifies rows
    uniquely; if given, it breaks ties and is returned as ``row_key``.
    An empty input gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    level = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.col(row) if row else F.lit(None)).cast("bigint").alias("row_key"),
        F.sha2(body, 256).alias("text_sha256"),
        F.unhex(F.lpad(F.hex(F.octet_length(body).cast("bigint")), 16, "0")).alias("path"),
        F.encode(body, "UTF-8").alias("rest"),
    )
    width, settled = FIRST_DIGIT_BYTES, []
    first = True
    while True:
        level = _split(level, width, first)
        settled.append(level.where(~F.col("open")))
        if level.where("open").limit(1).count() == 0:
            break
        level = level.where("open").select("doc_id", "row_key", "text_sha256", "path", "rest")
        width, first = width * DIGIT_GROWTH, False
    rows = reduce(DataFrame.unionByName, settled)
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return rows.select(*columns, *(["row_key"] if row else []))


def _split(level: DataFrame, width: int, first: bool) -> DataFrame:
    """Split every group by its next ``width`` bytes and settle what can be settled.

    Rows get their unique key when they are first written, so groups of several
    rows stay open at the first level, and later levels name a group by the
    largest (doc_id, row_key) in it.
    """
    rows = level.select(
        "doc_id",
        "row_key",
        "text_sha256",
        F.concat("path", F.substring("rest", 1, width)).alias("cell"),
        F.expr(f"substring(rest, {width + 1})").alias("rest"),
    )
    last = F.struct("doc_id", "row_key")
    cells = rows.groupBy("cell").agg(
        F.count(F.lit(1)).alias("group_size"), *([] if first else [F.max(last).alias("last")])
    )
    if first:
        cells = cells.where("group_size > 1")
    # A key of its own gives this side its own shuffle, so a large cell can be split.
    cells = cells.withColumnRenamed("cell", "own").select(
        F.concat("own", F.lit(bytearray())).alias("key"), *[c for c in cells.columns if c != "cell"]
    )
    joined = rows.join(cells, F.col("cell") == F.col("key"), "left" if first else "inner")
    if first:
        is_open = F.col("group_size").isNotNull()
        keep_id, kept, path = F.col("doc_id"), F.lit(True), F.col("cell")
        row_key = F.coalesce("row_key", F.monotonically_increasing_id())
    else:
        is_open = (F.col("group_size") > 1) & (F.length("rest") > 0)
        keep_id, row_key = F.col("last.doc_id"), F.col("row_key")
        kept = F.col("last.row_key") == F.col("row_key")
        path = F.unhex(F.lpad(F.hex("last.row_key"), 16, "0"))
    return written(
        joined.select(
            "doc_id",
            row_key.alias("row_key"),
            "text_sha256",
            F.when(is_open, path).alias("path"),
            F.when(is_open, F.col("rest")).alias("rest"),
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
            kept.alias("kept"),
            is_open.alias("open"),
        ),
        "radix_level",
        partition_by="open",
    )
