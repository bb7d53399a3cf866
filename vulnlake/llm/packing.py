"""Best-fit packing of documents into training sequences, with conflicts.

A bin is one training sequence of fixed capacity. No bin may hold two
documents of one source or of one cluster of duplicates, so a sequence shows
varied text. Open bins are kept by their free space. Each amount of free space
has bitmaps of its bins: one of all, and one for every source and cluster of
those that hold it. A document goes to the smallest sufficient space whose
bitmaps leave a bin: the tightest compatible one. Spaces at which every bin
holds the document's source or cluster are passed over in one step.

Tables are often stored by source, so the rows (without their texts) are first
spread by a hash that mixes sources. Each task packs its rows a few thousand at
a time, longest first, and goes on with all bins that still have space. A
document longer than a bin fills whole bins first, and its rest is packed like
a short document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 8192
ROWS_PACKED_TOGETHER = 4096
# What one task packs, about: enough to fill bins well, and few enough to keep its open bins small.
ROWS_PER_TASK = 20_000

_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, bin_id bigint, bin_offset bigint"


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class Space:
    """The open bins with one amount of free space, each at a place of its own in the bitmaps."""

    def __init__(self):
        self.all = 0
        self.holding: dict[Hashable, int] = {}
        self.bins: dict[int, tuple[int, tuple]] = {}

    def add(self, bin_: int, held: tuple) -> None:
        place = _lowest(~self.all)
        self.all |= 1 << place
        self.bins[place] = bin_, held
        for key in held:
            self.holding[key] = self.holding.get(key, 0) | 1 << place

    def take(self, place: int) -> tuple[int, tuple]:
        bin_, held = self.bins.pop(place)
        self.all ^= 1 << place
        for key in held:
            self.holding[key] ^= 1 << place
            if not self.holding[key]:
                del self.holding[key]
        return bin_, held

    def in_every_bin(self) -> set:
        """Sources and clusters that all bins of this space hold."""
        if not self.all:
            return set()
        _, held = self.bins[_lowest(self.all)]
        return {key for key in held if self.holding[key] == self.all}


class Bins:
    """Bins with free space, and the sources and clusters that each holds."""

    def __init__(self, capacity: int, first: int = 0):
        self.capacity, self.next = capacity, first
        self.spaces: defaultdict[int, Space] = defaultdict(Space)
        # Bitmaps over amounts of space: those with bins, and those of no use to a source or cluster.
        self.open = 0
        self.barred: defaultdict[Hashable, int] = defaultdict(int)

    def new(self) -> int:
        self.next += 1
        return self.next - 1

    def place(self, lengths: Sequence[int], sources: Sequence, clusters: Sequence) -> list[tuple[int, int]]:
        """(bin, offset in it) for items no longer than the capacity, longest first."""
        placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
        for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
            keys = tuple((i, key) for i, key in enumerate((sources[item], clusters[item])) if key is not None)
            space, bin_, held = self._take_tightest(lengths[item], keys)
            placed[item] = (bin_, self.capacity - space)
            if space > lengths[item]:
                self._change(space - lengths[item], lambda left: left.add(bin_, held + keys))
        return placed

    def _take_tightest(self, length: int, keys: tuple) -> tuple[int, int, tuple]:
        """Free space, number and content of the tightest bin without ``keys``, or of a new one."""
        useful = self.open >> length << length
        for key in keys:
            useful &= ~self.barred.get(key, 0)
        while useful:
            space = _lowest(useful)
            fits = self.spaces[space].all
            for key in keys:
                fits &= ~self.spaces[space].holding.get(key, 0)
            if fits:
                return space, *self._change(space, lambda found: found.take(_lowest(fits)))
            useful &= useful - 1
        return self.capacity, self.new(), ()

    def _change(self, space: int, change):
        """Apply ``change`` to the bins of one amount of space and keep the bitmaps over spaces right."""
        bins, bit = self.spaces[space], 1 << space
        before = bins.in_every_bin()
        result = change(bins)
        after = bins.in_every_bin()
        for key in before - after:
            self.barred[key] ^= bit
            if not self.barred[key]:
                del self.barred[key]
        for key in after - before:
            self.barred[key] |= bit
        self.open = self.open | bit if bins.all else self.open & ~bit
        return result


def best_fit(lengths: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int) -> list[tuple[int, int]]:
    """(bin, offset in it) for items no longer than ``capacity``, longest first."""
    return Bins(capacity).place(lengths, sources, clusters)


def pack_documents(
    docs: DataFrame,
    length: Column,
    source: Column,
    cluster: Column,
    doc_id: str = "doc_id",
    capacity: int = CAPACITY,
    n_docs: int | None = None,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, bin_id, bin_offset.

    ``start`` is where the piece begins in its document. Lengths are in the
    unit of ``capacity``; a null length counts as 0, and an empty document
    still gets a place. A null source or cluster conflicts with nothing.
    Repeated rows are packed one by one. Other columns are ignored. ``n_docs``,
    the number of rows, decides over how many tasks they spread; without it
    they are counted first.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = Bins(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS_PACKED_TOGETHER):
                ids, sizes, sources, clusters = (c.to_pylist() for c in batch.slice(begin, ROWS_PACKED_TOGETHER).columns)
                rows = []
                for doc, size in zip(ids, sizes):
                    for piece in range(size // capacity - (size % capacity == 0 and size > 0)):
                        rows.append((doc, piece, piece * capacity, capacity, bins.new(), 0))
                rests = [size - max(0, size - 1) // capacity * capacity for size in sizes]
                places = bins.place(rests, sources, clusters)
                for doc, size, rest, (bin_, offset) in zip(ids, sizes, rests, places):
                    rows.append((doc, (size - rest) // capacity, size - rest, rest, bin_, offset))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema
                )

    names = [part.split()[0] for part in _SCHEMA.split(", ")]
    types = [pa.int32() if part.endswith(" int") else pa.int64() for part in _SCHEMA.split(", ")]
    schema = pa.schema(list(zip(names, types)))
    rows = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"),
        F.coalesce(length.cast("bigint"), F.lit(0)).alias("length"),
        source.alias("source"),
        cluster.alias("cluster"),
    )
    tasks = max(1, -(-(docs.count() if n_docs is None else n_docs) // ROWS_PER_TASK))
    mixed = rows.withColumn("salt", F.xxhash64("doc_id", "length", "cluster")).repartition(tasks, "salt")
    return mixed.sortWithinPartitions("salt").drop("salt").mapInArrow(pack, _SCHEMA)
