"""Passages that already stand earlier in the corpus, found with FM-indexes.

A passage counts from ``WINDOW`` words on. Searching every document in an index
of every shard would grow with the square of the corpus, so shards are cut by
content: each window belongs to the smallest hash among its word groups (its
anchor), equal windows have equal anchors, and neighbouring windows with one
anchor travel as one segment. Anchors that occur once in the corpus cannot
hold a repeated window; a bitmap of fixed size rules most of them out before
any text is shuffled. A fuller bitmap lets more segments pass, never fewer.

The surroundings of a common line give its anchor a distinct segment in every
document. The windows of such crowded anchors travel one by one under a digest
of all their words instead: equal windows still meet, the others spread over
all tasks, and the earliest of each is found without keeping the rest.

Each shard indexes its distinct segments. Backward search runs all windows of
all segments at once and drops a window as soon as what has been matched occurs
nowhere else. Windows matched to full length are repeats of their earliest
occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.components import own_shuffle
from vulnlake.llm.fm_index import FmIndex
from vulnlake.llm.text_batches import map_text_slices, text_slices

WINDOW = 20
GROUP_WORDS = 6
BITMAP_BITS = 1 << 27
SHARD_WORDS = 400_000
# Places of an anchor from which on its windows travel one by one.
CROWDED = 20_000
# Segments that a task remembers, so that it sends a common passage only once.
MAX_REMEMBERED = 100_000
# Length of a window's digest; the words of a segment are always longer.
DIGEST_BYTES = 16

_SEGMENT = "anchor bigint, doc_id bigint, digest bigint, start int, windows int, words binary"
_REPEAT = "doc_id bigint, digest bigint, start int, windows int"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def segments(texts: list[list[bytes]], window: int = WINDOW) -> list[np.ndarray]:
    """Of each segment of the texts' words: anchor, text, first window, number of
    windows, and how often the anchor stands in it."""
    sizes = np.array([len(words) for words in texts], np.int64)
    total = int(sizes.sum())
    if total < window:
        return [np.zeros(0, np.int64)] * 5
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for words in texts for w in words), np.uint64, total)
    groups = np.zeros(total - GROUP_WORDS + 1, np.uint64)
    for i in range(GROUP_WORDS):
        groups = groups * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(groups)]
    groups = (groups ^ (groups >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    groups ^= groups >> np.uint64(32)
    anchors = _sliding_min(groups, window - GROUP_WORDS + 1)
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = owner[: len(anchors)] == owner[window - 1 :]
    at = np.flatnonzero(inside)
    if not len(at):
        return [np.zeros(0, np.int64)] * 5
    new = np.append(True, (anchors[at[1:]] != anchors[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]]))
    begin = np.flatnonzero(new)
    first = at[begin]
    windows = np.diff(np.append(begin, len(at)))
    spans = windows + window - GROUP_WORDS
    before = np.cumsum(spans) - spans
    within = np.arange(spans.sum()) + np.repeat(first - before, spans)
    times = np.add.reduceat(groups[within] == np.repeat(anchors[first], spans), before, dtype=np.int64)
    text_starts = np.cumsum(sizes) - sizes
    return [anchors[first].view(np.int64), owner[first], first - text_starts[owner[first]], windows, times]


def _words(part: pa.RecordBatch) -> list[list[bytes]]:
    return [(text or "").encode().split() for text in part.column("text").to_pylist()]


def _repeated_anchors(docs: DataFrame, crowded: int = CROWDED) -> tuple[np.ndarray, np.ndarray]:
    """Bitmap of the anchors that stand in more than one place, and those in more than ``crowded``, sorted."""

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        anchors, *_, times = segments(_words(part))
        return pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(times)], names=["anchor", "n"])

    counts = map_text_slices(docs.select("text"), "text", count, "anchor bigint, n bigint").groupBy("anchor")
    bit = F.pmod(F.col("anchor"), F.lit(BITMAP_BITS)) + 1  # the bitmap functions count from 1
    stretches = (
        counts.agg(F.sum("n").alias("n"))
        .where("n > 1")
        .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"),
            F.collect_list(F.when(F.col("n") > crowded, F.col("anchor"))).alias("crowded"),
        )
    )
    often: list[int] = []
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in stretches.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        begin = (row["bucket"] - 1) * len(bits)
        bitmap[begin : begin + len(bits)] = bits
        often += row["crowded"]
    return bitmap, np.sort(np.array(often, np.int64))


def _single_windows(words: list[bytes], place: tuple, windows: int, seen: dict[bytes, tuple]) -> Iterator[tuple]:
    """Rows for the windows of one segment: a digest each, and one row for each run of known repeats."""
    doc_id, digest, start = place
    repeated = 0
    for at in range(start, start + windows):
        key = xxhash.xxh3_128_digest(b" ".join(words[at : at + WINDOW]))
        known, here = seen.get(key), (doc_id, digest, at)
        if known is not None and known < here:
            repeated += 1
            continue
        if repeated:
            yield doc_id ^ digest, doc_id, digest, at - repeated, repeated, None
            repeated = 0
        if known != here:
            if len(seen) > MAX_REMEMBERED:
                seen.clear()
            seen[key] = here
            yield int.from_bytes(key[:8], "big", signed=True), *here, 1, key
    if repeated:
        yield doc_id ^ digest, doc_id, digest, start + windows - repeated, repeated, None


def _shared_segments(docs: DataFrame, bitmap: np.ndarray, crowded: np.ndarray) -> DataFrame:
    """Segments whose anchor is repeated, or their single windows where it is crowded.

    Where the task has already sent an equal one from an earlier place, the row
    is a known repeat: it has no words, and a key that spreads such rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((bitmap, crowded))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, crowded = shared.value
        seen: dict[bytes, tuple] = {}
        seen_windows: dict[bytes, tuple] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = _words(part)
                ids, digests = part.column("doc_id").to_pylist(), part.column("digest").to_pylist()
                found = segments(texts)[:4]
                bits = found[0] % BITMAP_BITS
                keep = bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 > 0
                found = [column[keep] for column in found]
                rows = []
                for anchor, text, start, windows, single in zip(*(c.tolist() for c in (*found, np.isin(found[0], crowded)))):
                    place = (ids[text], digests[text], start)
                    if single:
                        rows += _single_windows(texts[text], place, windows, seen_windows)
                        continue
                    words = b" ".join(texts[text][start : start + windows + WINDOW - 1])
                    known = seen.get(words)
                    if known is None or place < known:
                        if len(seen) > MAX_REMEMBERED:
                            seen.clear()
                        seen[words] = place
                        rows.append((anchor, *place, windows, words))
                    elif place > known:
                        rows.append((place[0] ^ place[1], *place, windows, None))
                yield _batch(rows, _SEGMENT_TYPES)

    return docs.mapInArrow(run, _SEGMENT)


_REPEAT_TYPES = {"doc_id": pa.int64(), "digest": pa.int64(), "start": pa.int32(), "windows": pa.int32()}
_SEGMENT_TYPES = {"anchor": pa.int64(), **_REPEAT_TYPES, "words": pa.binary()}


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def repeats(rows: list[tuple], window: int = WINDOW) -> list[tuple]:
    """(doc_id, digest, start, windows) of all windows that stand earlier in these segments.

    ``rows`` are (doc_id, digest, start, windows, words) with all segments of
    their anchors.
    """
    known: set[bytes] = set()
    found, distinct = [], []
    previous = None
    for row in sorted(rows, key=lambda r: r[:3]):
        if row[:3] == previous:
            continue  # the same document delivered twice
        previous = row[:3]
        if row[4] in known:
            found.append(row[:4])
        else:
            known.add(row[4])
            distinct.append(row)
    if len(distinct) < 2 and all(row[3] == 1 for row in distinct):
        return found

    codes: dict[bytes, int] = {}
    symbols, starts = [0], []
    for row in distinct:
        starts.append(len(symbols))
        symbols.extend(codes.setdefault(w, len(codes) + 1) for w in row[4].split())
        symbols.append(0)
    text = np.array(symbols, np.int64)
    index = FmIndex(text, window)

    sizes = np.array([row[3] for row in distinct])
    segment = np.repeat(np.arange(len(distinct)), sizes)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.array(starts)[segment] + offset
    active, (low, high) = np.arange(len(place)), index.all_rows(len(place))
    for i in range(window - 1, -1, -1):
        low, high = index.extend(text[place[active] + i], low, high)
        several = high - low > 1
        active, low, high = active[several], low[several], high[several]
    if not len(active):
        return found
    ranges, of = np.unique(low, return_inverse=True)
    ends = np.zeros(len(ranges), np.int64)
    ends[of] = high
    bounds = np.stack([ranges, ends], axis=1).ravel()
    earliest = np.minimum.reduceat(np.append(index.positions, 0), bounds)[::2]
    again = active[place[active] > earliest[of]]
    cut = np.flatnonzero((np.diff(again) != 1) | (np.diff(segment[again]) != 0)) + 1
    for run in np.split(again, cut) if len(again) else []:
        doc_id, digest, start = distinct[segment[run[0]]][:3]
        found.append((doc_id, digest, start + int(offset[run[0]]), len(run)))
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of segments sorted by anchor; an anchor's segments stay in one shard.

    Of single windows only the earliest place of each is kept, as long as their key lasts.
    """
    shard: list[tuple] = []
    size, last = 0, None
    earliest: dict[bytes, tuple] = {}
    window_key = None
    for batch in batches:
        done = []
        for anchor, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[4] is None:
                done.append(tuple(row[:4]))
                continue
            if len(row[4]) == DIGEST_BYTES:
                if anchor != window_key:
                    earliest, window_key = {}, anchor
                place = tuple(row[:3])
                first = earliest.setdefault(row[4], place)
                if place != first:
                    done.append((*max(place, first), 1))
                    earliest[row[4]] = min(place, first)
                continue
            if size > SHARD_WORDS and anchor != last:
                done += repeats(shard)
                shard, size = [], 0
            shard.append(tuple(row))
            size += row[3] + WINDOW
            last = anchor
        yield _batch(done, _REPEAT_TYPES)
    yield _batch(repeats(shard), _REPEAT_TYPES)


def _without(text: Column, removed: Column) -> Column:
    """Word counts and digest of a text without the words in the removed windows."""

    @F.arrow_udf("n_words bigint, n_removed bigint, kept_sha256 string")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, removed):
            words = (text.as_py() or "").encode().split()
            kept = words
            if spans := spans.as_py():
                keep = np.ones(len(words), bool)
                for span in spans:
                    keep[span["start"] : span["start"] + span["windows"] + WINDOW - 1] = False
                kept = [words[i] for i in np.flatnonzero(keep)]
            rows.append((len(words), len(words) - len(kept), sha256(b" ".join(kept)).hexdigest()))
        columns = list(zip(*rows)) or [()] * 3
        types = (pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["n_words", "n_removed", "kept_sha256"]
        )

    return cut(text, removed)


def without_repeated_passages(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", crowded: int = CROWDED
) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256.

    Words end at ASCII white space. A word is removed if it lies in a window of
    ``WINDOW`` words that also starts earlier: in a document with a smaller id,
    or earlier in the same one. Null ids come before all others. Rows with the
    same id and text are one document delivered twice and get the same result;
    rows with the same id and other texts are ordered by a hash of the text.
    Null, empty and short texts lose nothing. Other columns are ignored.
    ``crowded`` changes only how the work is spread, not the result.
    """
    rows = docs.select(
        F.col(doc_id).alias("own_id"),
        F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-(1 << 63))).alias("doc_id"),
        F.xxhash64(text).alias("digest"),
        F.col(text).alias("text"),
    )
    keyed = rows.select("doc_id", "digest", "text")
    shared = _shared_segments(keyed, *_repeated_anchors(keyed, crowded))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = shared.repartition(partitions, "anchor").sortWithinPartitions("anchor").mapInArrow(_search, _REPEAT)
    removed = found.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("start", "windows")).alias("removed"))
    removed = removed.select(own_shuffle("doc_id").alias("id"), own_shuffle("digest").alias("hash"), "removed")
    joined = rows.join(removed, (F.col("doc_id") == F.col("id")) & (F.col("digest") == F.col("hash")), "left")
    return joined.select(F.col("own_id").alias("doc_id"), _without(F.col("text"), F.col("removed")).alias("cut")).select(
        "doc_id", "cut.*"
    )
