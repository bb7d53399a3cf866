"""Near-duplicate groups by MinHash with sequential Bayesian verification.

A document stands for the set of its word shingles. Documents meet where a band
of their MinHash signatures is equal. Whether two that met are similar enough
is judged batch by batch of their signatures: after each batch a pair is
dropped if the posterior probability of sufficient similarity has fallen below
``MISS``. The pairs left over are compared by their full sets.

Equal sets are one node, so copies cost nothing. Many texts can still meet
under one band, so they are not paired off at once. Each meeting first compares
its members with one of them, the hub that met the most others, which links the
bulk of a large group. Then only members that are still in different components
are compared, in blocks of bounded size and with their texts at hand, so that
nothing but true links leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.components import connected_components, own_shuffle
from vulnlake.llm.grouped_batches import group_starts, whole_groups
from vulnlake.llm.storage import written
from vulnlake.llm.text_batches import map_text_slices

SHINGLE_WORDS = 3
PERCENT = 85
BANDS, BAND_ROWS = 32, 8
SIGNATURE = BANDS * BAND_ROWS
BATCH = 32
# Probability, after any batch, below which a pair is no longer followed.
MISS = 1e-4
# Members of a meeting that a task compares with as many others.
BLOCK = 1024
_PAIRS_AT_ONCE = 1 << 16
_SHINGLES_AT_ONCE = 1 << 11
_MAX_KEYS = 1 << 20

_rng = np.random.default_rng(85)
_FACTOR, _SHIFT = (_rng.integers(0, 1 << 32, SIGNATURE, dtype=np.uint64).astype(np.uint32) for _ in range(2))
_FACTOR |= np.uint32(1)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class _WordKeys(dict):
    """64-bit keys of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_KEYS:
            self.clear()
        key = self[word] = xxhash.xxh3_64_intdigest(word)
        return key


_keys = _WordKeys()


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit keys of the distinct shingles of a text.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle has one, a text without words none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    keys = np.fromiter(map(_keys.__getitem__, words), np.uint64, len(words))
    keys = np.append(keys, np.zeros(max(0, SHINGLE_WORDS - len(keys)), np.uint64))
    n = len(keys) - SHINGLE_WORDS + 1
    mixed = np.zeros(n, np.uint64)
    for i, factor in enumerate(_MIX):
        mixed = (mixed + keys[i : i + n]) * factor
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each permutation; of each, the lower half is kept."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), _SHINGLES_AT_ONCE):
        np.minimum(least, (low[start : start + _SHINGLES_AT_ONCE, None] * _FACTOR + _SHIFT).min(axis=0), out=least)
    return least.astype(np.uint16)


@cache
def least_matches(compared: int) -> int:
    """Fewest equal values among those compared with which a pair stays.

    With a uniform prior on the similarity, its posterior after m of n matches is
    Beta(m + 1, n - m + 1), which exceeds t with the probability that
    n + 1 draws of chance t succeed at most m times.
    """
    t, reached = PERCENT / 100, 0.0
    for m in range(compared + 1):
        reached += comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if reached >= MISS:
            return m
    return compared


def likely(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Positions of the rows of two signature matrices that stay through all batches."""
    at, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for start in range(0, SIGNATURE, BATCH):
        part = slice(start, start + BATCH)
        matches = matches + (left[at, part] == right[at, part]).sum(axis=1)
        stay = matches >= least_matches(start + BATCH)
        at, matches = at[stay], matches[stay]
    return at


def _matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, SIGNATURE)


def with_signatures(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text, n_shingles, digest of the set, signature, bands) of every document, stored."""

    def transform(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text) for text in part.column("text").to_pylist()]
        signatures = np.array([signature(s) for s in sets], np.uint16).reshape(-1, SIGNATURE)
        bands = [
            [xxhash.xxh3_64_intdigest(row[i * BAND_ROWS : (i + 1) * BAND_ROWS].tobytes(), i) for i in range(BANDS)] for row in signatures
        ]
        columns = [
            *part.columns,
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.array([row.tobytes() for row in signatures], pa.binary()),
            pa.array(list(np.array(bands, np.uint64).view(np.int64).reshape(-1, BANDS)), pa.list_(pa.int64())),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_shingles", "digest", "signature", "bands"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, text string, n_shingles bigint, digest binary, signature binary, bands array<bigint>"
    return written(map_text_slices(rows, "text", transform, schema).withColumn("row", F.monotonically_increasing_id()), "signatures")


def _with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with a column of both nodes, as left_ and right_."""
    side = lambda key, name: nodes.select(own_shuffle("node").alias(key), F.col(column).alias(name))
    return pairs.join(side("a", "left_"), "a").join(side("b", "right_"), "b")


def linked(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two full shingle sets are similar enough."""
    if 100 * min(len(one), len(other)) < PERCENT * max(len(one), len(other)):
        return False
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= PERCENT * (len(one) + len(other) - both)


def _verified(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = lru_cache(16)(shingle_set)
        for batch in batches:
            texts = zip(batch.column("left_").to_pylist(), batch.column("right_").to_pylist())
            keep = [linked(remembered(left), remembered(right)) for left, right in texts]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_both(pairs, nodes, "text").select("a", "b", "left_", "right_").mapInArrow(compare, "a bigint, b bigint")


def _hub_pairs(met: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of each member of a meeting and its hub that pass the signature batches."""
    busy = met.groupBy("node").agg(F.sum("members").alias("busy"))
    hubs = (
        met.join(busy.select(own_shuffle("node").alias("n"), "busy"), F.col("node") == F.col("n"))
        .groupBy("band")
        .agg(F.max(F.struct("busy", "node")).alias("hub"))
    )
    pairs = (
        met.join(hubs.select(own_shuffle("band").alias("at"), F.col("hub.node").alias("a")), F.col("band") == F.col("at"))
        .where("a <> node")
        .select("a", F.col("node").alias("b"))
        .distinct()
    )

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = likely(_matrix(batch.column("left_")), _matrix(batch.column("right_")))
            yield batch.select(["a", "b"]).take(pa.array(kept))

    return _with_both(pairs, nodes, "signature").select("a", "b", "left_", "right_").mapInArrow(prune, "a bigint, b bigint")


def _links_between_components(met: DataFrame, roots: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) between members of one meeting that are still in different components.

    A pair that met several times is compared at its first meeting only.
    """
    placed = met.join(roots.select(own_shuffle("node").alias("n"), "root"), F.col("node") == F.col("n"), "left").select(
        "i", "band", "node", "members", F.coalesce("root", "node").alias("root")
    )
    open_ = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    rows = placed.join(open_.select(own_shuffle("band").alias("at")), F.col("band") == F.col("at"), "left_semi")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    cells = rows.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    cell = F.concat_ws(":", "band", F.least("block", "other"), F.greatest("block", "other"))
    filed = cells.select(cell.alias("cell"), "i", "node", "root", "block", (F.col("block") == F.col("other")).alias("own")).join(
        nodes.select(own_shuffle("node").alias("n"), "signature", "text"), F.col("node") == F.col("n")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 1 << 12):
            node, root, block, band, own = (table.column(c).to_numpy() for c in ("node", "root", "block", "i", "own"))
            signatures, texts = _matrix(table.column("signature")), table.column("text")
            shingles = lru_cache(2 * BLOCK)(lambda row: shingle_set(texts[row].as_py()))
            starts = group_starts(table.column("cell").chunk(0))
            ends = lambda new: np.append(np.flatnonzero(new)[1:], len(node))[np.cumsum(new) - 1]
            # Each row is compared with the rows of its cell behind its own component.
            first, end = ends(starts | np.append(True, root[1:] != root[:-1])), ends(starts)
            total = np.cumsum(end - first)
            row = 0
            while row < len(node):
                stop = max(row + 1, int(np.searchsorted(total, (total[row - 1] if row else 0) + _PAIRS_AT_ONCE, "right")))
                sizes = (end - first)[row:stop]
                left = np.repeat(np.arange(row, stop), sizes)
                right = np.arange(len(left)) + np.repeat(first[row:stop] - (np.cumsum(sizes) - sizes), sizes)
                across = own[left] | (block[left] != block[right])
                left, right = left[across], right[across]
                kept = likely(signatures[left], signatures[right])
                left, right = left[kept], right[kept]
                shared = (signatures[left] == signatures[right]).reshape(-1, BANDS, BAND_ROWS).all(axis=2)
                new = shared.argmax(axis=1) == band[left]
                pairs = [(a, b) for a, b in zip(left[new].tolist(), right[new].tolist()) if linked(shingles(a), shingles(b))]
                a, b = np.array(pairs, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])
                row = stop

    columns = ["cell", "i", "node", "root", "block", "own", "signature", "text"]
    return filed.select(columns).repartition("cell").sortWithinPartitions("cell", "root").mapInArrow(search, "a bigint, b bigint")


def minhash_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` has doc_id and text. ``component_id`` is the smallest doc_id reachable
    over links between documents whose shingle sets have a Jaccard similarity of
    at least ``PERCENT`` percent, the document itself included; ``kept`` marks that
    document. Null, empty and blank texts have no shingles and are linked with
    nothing. Repeated rows are linked like copies; a null id never names a
    group. Other columns are ignored.
    """
    rows = with_signatures(docs)
    filled = rows.where("n_shingles > 0")
    sets = written(filled.groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")), "sets")
    first = sets.select(own_shuffle("node").alias("node"))
    bands = filled.select("row", "bands").join(first, F.col("row") == F.col("node")).select("node", F.posexplode("bands").alias("i", "band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = written(bands.join(shared.select(own_shuffle("band").alias("b"), "members"), F.col("band") == F.col("b")).drop("b"), "meetings")
    members = met.select(own_shuffle("node").alias("node")).distinct()
    nodes = written(
        filled.select("row", "signature", "text").join(members, F.col("row") == F.col("node")).select("node", "signature", "text"), "members"
    )
    links = written(_verified(_hub_pairs(met, nodes), nodes), "links")
    rest = written(_links_between_components(met, connected_components(links), nodes), "links")
    roots = connected_components(links.unionByName(rest))
    placed = sets.join(roots.select(own_shuffle("node").alias("n"), "root"), F.col("node") == F.col("n"), "left").select(
        "digest", "first_id", F.coalesce("root", "node").alias("root")
    )
    firsts = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(firsts.select(own_shuffle("root").alias("r"), "component_id"), F.col("root") == F.col("r"))
    found = rows.join(named.select(F.col("digest").alias("set"), "component_id"), F.col("digest") == F.col("set"), "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    )
