"""Near-duplicate groups by SimHash with deletion-variant signatures.

A document's 64-bit fingerprint has a bit set where more than half of its
shingle hashes have it. To find fingerprints that differ in at most two bits,
each is cut into two segments: one of them then differs in at most one bit.
Every segment is indexed under all its one-wildcard variants (one bit masked),
so linked fingerprints meet under an equal variant, and are then verified.

Variants are grouped, never paired off. A variant with two fingerprints gives
its one pair. Fingerprints that meet in larger numbers are looked up by the
values one bit away from them: two of them differ in at most two bits exactly
if they share such a value, and a value has at most 65 of them. So the number
of links grows with the fingerprints, however many share a segment, and none
is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.components import connected_components, own_shuffle
from vulnlake.llm.storage import written
from vulnlake.llm.text_batches import map_text_slices

HASH_SEED = 42
BITS = 64
SEGMENTS = 2
SEGMENT_BITS = BITS // SEGMENTS
MAX_DISTANCE = 2
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned SimHash of one text; 0 if it has no word.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, _HASHES_AT_ONCE):
        part = words[start : start + _HASHES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x), HASH_SEED) for x in shingles], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str, doc_id: str, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every document."""

    def transform(part: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([fingerprint(x, shingle_words) for x in part.column("text").to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return map_text_slices(rows, "text", transform, "doc_id bigint, fp bigint")


def segment_variants(values: DataFrame) -> DataFrame:
    """(variant, fp): each segment of each fingerprint with each of its bits masked."""
    at = values.select("fp", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit"))
    return at.select(
        F.expr(
            f"(cast(bit as bigint) << {SEGMENT_BITS}) | ((shiftrightunsigned(fp, bit div {SEGMENT_BITS} * {SEGMENT_BITS})"
            f" & {(1 << SEGMENT_BITS) - 1}L) & ~(1L << (bit % {SEGMENT_BITS})))"
        ).alias("variant"),
        "fp",
    )


def fingerprint_links(values: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints ``fp`` at two or fewer differing bits."""
    met = written(
        segment_variants(values)
        .groupBy("variant")
        .agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
        .where("n > 1"),
        "met",
    )
    pairs = met.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE).select("a", "b")
    crowded = (
        segment_variants(values)
        .join(met.where("n > 2").select(own_shuffle("variant").alias("full")), F.col("variant") == F.col("full"), "left_semi")
        .select("fp")
        .distinct()
    )
    one_away = crowded.select(
        "fp", F.explode(F.expr(f"transform(sequence(0, {BITS}), i -> if(i = {BITS}, fp, fp ^ (1L << i)))")).alias("value")
    )
    around = one_away.groupBy("value").agg(F.collect_set("fp").alias("near")).where(F.size("near") > 1)
    star = around.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b")
    return pairs.unionByName(star).distinct()


def simhash_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest ``doc_id`` reachable over links of two or
    fewer differing bits, the document itself included. Null and empty texts
    have fingerprint zero and are linked like any other. Repeated rows and ids
    are allowed; a null id never names a group, so a group of only null ids
    has a null ``component_id``. Other columns are ignored.
    """
    prints = written(fingerprints(docs, text, doc_id, shingle_words), "fingerprints")
    values = written(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "values")
    roots = connected_components(fingerprint_links(values.select("fp")))
    placed = values.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    firsts = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(firsts.select(own_shuffle("root").alias("r"), "component_id"), F.col("root") == F.col("r"))
    return prints.join(named.select(own_shuffle("fp").alias("v"), "component_id"), F.col("fp") == F.col("v")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
