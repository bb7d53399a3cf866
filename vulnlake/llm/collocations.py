"""Phrase collocations by relational mining of word occurrences.

The occurrences of all frequent phrases of one length form a stored relation,
sorted by position within each document. A merge join of the relation with itself
at adjacent positions gives the occurrences of phrases that are a word longer and
whose parts are both frequent. These are counted by group, and a semi-join with
the frequent groups makes the relation of the next length.

The semi-join looks ids up in a bitmap of the frequent groups, of bounded size, so
occurrences never leave their task; only counts are shuffled, and those of most
rare groups only as sums of many groups. A few rare groups
pass it. They change no result: a phrase that holds a rare one is rare itself, and
its own count drops it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.llm.storage import written
from vulnlake.llm.text_batches import map_text_slices, text_bytes, text_slices

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
# Bits for each frequent group, and the size that a bitmap never exceeds.
BITS_PER_GROUP = 16
LEAST_BITS, MOST_BITS = 1 << 15, 1 << 27
_TOP_PARTS = 64
_DOCS_AT_ONCE = 256
# Ids counted at once in a task, and in a bucket on average; a word's usual share of a text.
_IDS_AT_ONCE = 1 << 19
_IDS_A_BUCKET = 8
_BYTES_A_WORD = 8
# Buckets counted together at least, and how many such stretches there are at most, as powers of two.
_STRETCH_BITS = 16
_MOST_STRETCHES_BITS = 8
# Stored parts that a task counts together.
_PARTS_A_TASK = 4
# Rows sent to a Python worker at once: each holds a whole document.
_ROWS_SENT = 1000

# Longer words get their keys one by one, the others by the words that begin in so many bytes.
_LONG_WORD = 256
_CHARS_AT_ONCE = 1 << 17
_BLANK, _WORD, _PIECE_END = range(3)
_KIND = np.full(256, _WORD, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b"\n\x0b\x0c\r.,;:!?")] = _PIECE_END
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BASE = 0xD1342543DE82EF95
# Each a binary value with the numbers of one document.
_RELATION = "places binary, ids binary"
_PLACE, _ID = np.dtype("<i4"), np.dtype("<i8")


@cache
def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, modulo 2 ** 64."""
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _packed(places: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """The two columns of a relation; ``bounds`` tells where each row begins, and where the last one ends."""
    return [
        pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * kind.itemsize).astype(np.int32)), pa.py_buffer(values.astype(kind))])
        for values, kind in ((places, _PLACE), (ids, _ID))
    ]


def _unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows, and how many each row has."""
    begins = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    size = (begins[-1] - begins[0]) // kind.itemsize
    values = np.frombuffer(column.buffers()[2], kind, size, begins[0]) if size else np.zeros(0, kind)
    return values, np.diff(begins) // kind.itemsize


class Words:
    """The words of a batch of texts, found all at once: A-Z in lower case, with document and place.

    Words next to each other in a piece of text have consecutive places; words of different pieces never do.
    """

    def __init__(self, part: pa.RecordBatch):
        chars, begins = text_bytes(part.column("text"))
        self.chars = _LOWER[chars]
        kinds = _KIND[self.chars]
        # Where words begin and end, in turn; every text ends with the end of a piece.
        self.edges = np.flatnonzero(np.diff(kinds == _WORD, prepend=False))
        self.starts, self.ends = self.edges[::2], self.edges[1::2]
        self.bounds = np.searchsorted(self.starts, begins)
        self.doc = np.repeat(np.arange(part.num_rows), np.diff(self.bounds))
        pieces = np.cumsum(kinds == _PIECE_END, dtype=np.int32)
        before = np.append(0, pieces[begins[1:-1] - 1]) + self.bounds[:-1]
        self.places = (pieces[self.starts] + np.arange(len(self.starts)) - before[self.doc]).astype(np.int32)
        self.languages = part.column("lang").dictionary_encode()

    def keys(self, seed: int) -> np.ndarray:
        """A key for each word and its language: a polynomial of the word's bytes, mixed."""
        size = _CHARS_AT_ONCE + _LONG_WORD
        up, down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        values = np.random.default_rng(seed).integers(1 << 64, size=256, dtype=np.uint64)
        keys = np.empty(len(self.starts), np.uint64)
        sums = np.zeros(size + 1, np.uint64)
        begins = range(0, len(self.chars), _CHARS_AT_ONCE)
        for begin, (a, b) in zip(begins, pairwise([*np.searchsorted(self.starts, begins), len(keys)])):
            chars = self.chars[begin : begin + size]
            np.cumsum(values[chars] * up[: len(chars)], out=sums[1 : len(chars) + 1])
            starts, ends = self.starts[a:b] - begin, np.minimum(self.ends[a:b] - begin, len(chars))
            keys[a:b] = (sums[ends] - sums[starts]) * down[starts]
        for at in np.flatnonzero(self.ends - self.starts > _LONG_WORD):
            keys[at] = xxhash.xxh3_64_intdigest(self.chars[self.starts[at] : self.ends[at]].tobytes(), seed)
        names = [xxhash.xxh3_64_intdigest(name, seed) for name in self.languages.dictionary.to_pylist()]
        keys ^= np.array(names, np.uint64)[self.languages.indices.to_numpy()][self.doc]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            keys = (keys ^ (keys >> np.uint64(shift))) * np.uint64(factor)
        return (keys ^ (keys >> np.uint64(31))).view(np.int64)

    def relation(self, seed: int, likely: LikelyIds) -> pa.RecordBatch:
        """A row for each text: language, number of words, places and ids of the likely words.

        The first row also names the distinct ones among these and counts them.
        """
        keys = self.keys(seed)
        at = np.flatnonzero(likely.may_hold(keys))
        ids = pa.array(keys[at])
        distinct = ids.dictionary_encode()
        codes = distinct.indices.to_numpy()
        first = at[np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))] if len(at) else at
        # Words and what stands between them, in turn.
        offsets = np.append(self.edges, len(self.chars))
        texts = pa.Array.from_buffers(pa.large_string(), len(self.edges), [None, pa.py_buffer(offsets), pa.py_buffer(self.chars)])
        columns = [
            self.languages.take(pa.array(self.doc[first])).dictionary_decode(), texts.take(pa.array(2 * first)).cast(pa.string()),
            distinct.dictionary, pa.array(np.bincount(codes, minlength=len(first))),
        ]
        names = pa.StructArray.from_arrays(columns, ["lang", "phrase", "id", "n"])
        named = pa.array(np.append(0, np.full(len(self.bounds) - 1, len(first))), pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                self.languages.dictionary_decode(), pa.array(np.diff(self.bounds)), pa.ListArray.from_arrays(named, names),
                *_packed(self.places[at], keys[at], np.searchsorted(at, self.bounds)),
            ],
            ["lang", "n_words", "words", "places", "ids"],
        )


def _in_fewer_tasks(stored: DataFrame) -> DataFrame:
    """The same rows in fewer and larger tasks: each sends one count for a phrase, however often it reads it."""
    tasks = stored.rdd.getNumPartitions() // _PARTS_A_TASK
    return stored.coalesce(max(tasks, stored.sparkSession.sparkContext.defaultParallelism))


def word_occurrences(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored relation of the frequent words, and of a few rare ones; the frequent words; the words of each language.

    The relation has places and ids, sorted, in one row for each document. Words come as
    (lang, phrase, id, n), with another id for each.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    schema = f"lang string, n_words bigint, words array<struct<lang string, phrase string, id bigint, n bigint>>, {_RELATION}"
    for seed in count():
        keys = lambda batch, seed=seed: (Words(part).keys(seed) for part in text_slices(batch, "text"))
        likely = docs.sparkSession.sparkContext.broadcast(LikelyIds(docs, keys, size // _BYTES_A_WORD, min_count))
        found = written(map_text_slices(docs, "text", lambda part, seed=seed, likely=likely: Words(part).relation(seed, likely.value), schema), "occurrences", compression="zstd")
        words = written(_in_fewer_tasks(found.select("words")).select(F.inline("words")).groupBy("lang", "phrase", "id").agg(F.sum("n").alias("n")), "words")
        if words.groupBy("id").count().where("count > 1").isEmpty():
            totals = found.groupBy("lang").agg(F.sum("n_words").alias("n"))
            return found.select("places", "ids"), words.where(F.col("n") >= min_count), totals


def _bit(ids: np.ndarray, bits: int) -> np.ndarray:
    mixed = ids.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return ((mixed ^ (mixed >> np.uint64(32))) & np.uint64(bits - 1)).view(np.int64)


class Groups:
    """Bitmap of ids: tells ids that are surely not among them."""

    def __init__(self, groups: DataFrame):
        self.bits = bits = int(np.clip(1 << (BITS_PER_GROUP * groups.count()).bit_length(), LEAST_BITS, MOST_BITS))

        @F.arrow_udf("bigint")
        def place(ids: pa.Array) -> pa.Array:
            return pa.array(_bit(ids.to_numpy(zero_copy_only=False), bits) + 1)

        at = groups.select(place("id").alias("bit"))
        stretches = at.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("set"))
        self.set = np.zeros(bits // 8, np.uint8)
        for row in stretches.collect():
            part = np.frombuffer(row["set"], np.uint8)
            begin = (row["bucket"] - 1) * len(part)
            self.set[begin : begin + len(part)] = part

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        bit = _bit(ids, self.bits)
        return (self.set[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _factor(attempt: int) -> np.uint64:
    """An odd number, so that a phrase's id and its first part tell its other part."""
    return np.uint64(pow(0x9E3779B97F4A7C15, 2 * attempt + 1, 1 << 64))


def _adjacent(relation: pa.RecordBatch, factor: np.uint64) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge join of a part of the relation with itself: document, place, first part and id of each longer phrase."""
    for part in (relation.slice(start, _DOCS_AT_ONCE) for start in range(0, relation.num_rows, _DOCS_AT_ONCE)):
        places, sizes = _unpacked(part.column("places"), _PLACE)
        ids, _ = _unpacked(part.column("ids"), _ID)
        doc = np.repeat(np.arange(part.num_rows), sizes)
        at = np.flatnonzero((places[1:] == places[:-1] + 1) & (doc[1:] == doc[:-1]))
        left = ids[at]
        yield doc[at], places[at], left, (left.view(np.uint64) * factor + ids[at + 1].view(np.uint64)).view(np.int64)


def _planes(values: np.ndarray) -> bytes:
    """Small numbers byte by byte: all low bytes first, so that the zeros above them compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _bucket_counts(buckets: np.ndarray, stretch_bits: int = _STRETCH_BITS) -> pa.RecordBatch:
    """How often each bucket occurs, a row for each stretch of buckets, as steps from one to the next."""
    distinct, n = np.unique(buckets, return_counts=True)
    stretch = distinct >> stretch_bits
    begins = np.flatnonzero(np.diff(stretch, prepend=-1))
    places = np.split(distinct & ((1 << stretch_bits) - 1), begins[1:]) if len(begins) else []
    steps = [_planes(np.diff(at, prepend=0)) for at in places]
    counts = [_planes(part) for part in np.split(n, begins[1:])] if len(begins) else []
    return pa.RecordBatch.from_arrays([pa.array(stretch[begins]), pa.array(steps, pa.binary()), pa.array(counts, pa.binary())], ["stretch", "steps", "counts"])


class LikelyIds:
    """Tells ids that surely occur fewer than ``min_count`` times.

    Ids are counted by buckets, a few bits for each, and an id is rare if its whole bucket is. So
    only ids in full buckets need counts of their own. ``ids_of`` gives the ids of a batch of ``source``
    in parts, about ``occurrences`` in all.
    """

    def __init__(self, source: DataFrame, ids_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], occurrences: int, min_count: int):
        bits = max(_STRETCH_BITS, (occurrences // _IDS_A_BUCKET).bit_length())
        self.buckets = buckets = 1 << bits
        # The number of stretches is bounded, so that a task never sends many small ones.
        stretch_bits = max(_STRETCH_BITS, bits - _MOST_STRETCHES_BITS)

        def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [np.zeros(0, np.int64)], 0
            for batch in batches:
                for ids in ids_of(batch):
                    held.append(_bit(ids, buckets))
                    size += len(ids)
                    if size >= _IDS_AT_ONCE:
                        yield _bucket_counts(np.concatenate(held), stretch_bits)
                        held, size = [np.zeros(0, np.int64)], 0
            yield _bucket_counts(np.concatenate(held), stretch_bits)

        def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, current = np.zeros(1 << stretch_bits, np.int64), 0
            found = lambda: pa.RecordBatch.from_arrays([pa.array((current << stretch_bits) + np.flatnonzero(total >= min_count))], ["id"])
            for batch in batches:
                for stretch, steps, counts in zip(*(column.to_pylist() for column in batch.columns)):
                    if stretch != current:
                        yield found()
                        total[:], current = 0, stretch
                    total[np.cumsum(_from_planes(steps))] += _from_planes(counts)
            yield found()

        counts = source.mapInArrow(count_ids, "stretch bigint, steps binary, counts binary")
        partitions = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        together = counts.repartition(partitions, "stretch").sortWithinPartitions("stretch")
        self.full = Groups(written(together.mapInArrow(full, "id bigint"), "buckets"))

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        return self.full.may_hold(_bit(ids, self.buckets))


def frequent_phrases(relation: DataFrame, parts: DataFrame, min_count: int) -> tuple[DataFrame, np.uint64]:
    """(id, lang, phrase, last, n) of the frequent phrases one word longer, stored, and the factor that makes their ids.

    No other phrase of the relation has the id of a frequent one: another factor is taken until that is so.
    """
    first = parts.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"))
    end = parts.select(F.col("id").alias("right"), "last")
    occurrences = parts.agg(F.sum("n")).first()[0] or 0
    for attempt in count():
        factor = _factor(attempt)
        phrases = lambda batch, factor=factor: (ids for *_, ids in _adjacent(batch, factor))
        likely = relation.sparkSession.sparkContext.broadcast(LikelyIds(relation, phrases, occurrences, min_count))

        def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, _, left, ids in _adjacent(batch, factor):
                    at = np.flatnonzero(likely.value.may_hold(ids))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(left[at])], ["id", "left"])

        @F.arrow_udf("bigint")
        def other_part(ids: pa.Array, left: pa.Array) -> pa.Array:
            ids, left = (a.to_numpy(zero_copy_only=False).view(np.uint64) for a in (ids, left))
            return pa.array((ids - left * factor).view(np.int64))

        counts = _in_fewer_tasks(relation).mapInArrow(join, "id bigint, left bigint").groupBy("id").agg(
            F.count(F.lit(1)).alias("n"), F.min("left").alias("left"), F.max("left").alias("most")
        )
        frequent = counts.where(F.col("n") >= min_count).withColumn("right", other_part("id", "left"))
        named = frequent.join(first, "left").join(end, "right").withColumn("phrase", F.concat_ws(" ", "start", "last"))
        found = written(named.select("id", "lang", "phrase", "last", "n", (F.col("left") < F.col("most")).alias("shared")), "phrases")
        if found.where("shared").isEmpty():
            return found.drop("shared"), factor


def phrase_occurrences(relation: DataFrame, phrases: DataFrame, factor: np.uint64) -> DataFrame:
    """The stored relation of the frequent phrases one word longer, and of a few rare ones."""
    groups = relation.sparkSession.sparkContext.broadcast(Groups(phrases))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, places, _, ids in _adjacent(batch, factor):
                at = np.flatnonzero(groups.value.may_hold(ids))
                bounds = np.append(np.flatnonzero(np.diff(doc[at], prepend=-1)), len(at))
                yield pa.RecordBatch.from_arrays(_packed(places[at], ids[at], bounds), ["places", "ids"])

    return written(relation.mapInArrow(join, _RELATION), "occurrences", compression="zstd")


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases with their lowest-scoring cut: the score and how often both parts occur."""
    words, exact = F.split("phrase", " "), "decimal(20,0)"
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("w")).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("w") - 1)))
    parts = cuts.select(
        "lang", "phrase", "a", "k", F.concat_ws(" ", F.slice("w", F.lit(1), F.col("k"))).alias("start"),
        F.concat_ws(" ", F.slice("w", F.col("k") + 1, F.size("w"))).alias("rest"),
    )
    side = lambda text, n: counts.select("lang", F.col("phrase").alias(text), F.col("n").alias(n))
    joined = parts.join(side("start", "l"), ["lang", "start"]).join(side("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    score = F.expr(f"(1000 * cast(a as {exact}) * cast(n as {exact})) div (cast(l as {exact}) * cast(r as {exact}))")
    best = joined.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _within_longer(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, most): phrases inside longer ones, and how often the most frequent of these occurs."""
    words = phrases.select("lang", "n", F.split("phrase", " ").alias("w")).where(F.size("w") > 2)
    spans = words.withColumn("size", F.explode(F.sequence(F.lit(2), F.size("w") - 1)))
    starts = spans.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)))
    inner = F.concat_ws(" ", F.slice("w", F.col("start"), F.col("size")))
    return starts.groupBy("lang", inner.alias("phrase")).agg(F.max("n").alias("most"))


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The best ``top`` rows of each language; first of parts of it, so that no task sorts a whole language."""
    order: list[Column] = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_TOP_PARTS))
    some = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)


@contextmanager
def _rows_sent(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most so many rows at once to Python workers in the jobs that run meanwhile."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has text and lang; a null lang counts as ``und``, a null text as empty,
    repeated rows count each time, other columns are ignored. A-Z are lower-cased.
    Phrases have 2 to ``MAX_WORDS`` words within a piece of text and ``a`` >= ``min_count``
    occurrences. Of the ways to cut a phrase in two, the one with the lowest
    score counts: 1000 times how much likelier the phrase is than its parts, with
    ``l`` and ``r`` occurrences among ``n`` words, by chance. A phrase that stands
    in a longer one as often as it stands at all is left out.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    with _rows_sent(docs.sparkSession, _ROWS_SENT):
        relation, words, totals = word_occurrences(docs, min_count)
        parts = words.withColumn("last", F.col("phrase"))
        counts, phrases = parts.select("lang", "phrase", "n"), None
        for size in range(2, MAX_WORDS + 1):
            parts, factor = frequent_phrases(relation, parts, min_count)
            found = parts.select("lang", "phrase", "n")
            phrases = found if phrases is None else phrases.unionByName(found)
            if size < MAX_WORDS:
                relation = phrase_occurrences(relation, parts, factor)
    hidden = _within_longer(phrases)
    kept = phrases.join(hidden, ["lang", "phrase"], "left").where("most is null or most < n").select("lang", "phrase", "n")
    ranked = _ranked(_scored(kept, counts.unionByName(phrases), totals), top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
