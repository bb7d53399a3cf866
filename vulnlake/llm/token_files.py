"""Token ids of a corpus in files of directly addressable codes.

An id is cut into chunks of eight bits. The first chunks of all ids of a block
form one level, the second chunks of those ids that have one the next, and so
on. A bitmap per level says which ids go on, and a directory of running counts
gives an id's place in the next level, so any token is read without decoding
those before it.

Documents are range-partitioned and sorted by id before they are encoded; file
by file and block by block the tokens stand in ascending order of documents.
Each row of a file is one block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.text_batches import text_bytes, text_slices

CHUNK_BITS = 8
DIRECTORY_BITS = 512
END_ID = 2
MAX_CACHED_WORDS = 1_000_000
_BLOCK = (
    "part int, tokens_before bigint, n_tokens bigint, doc_ids array<bigint>, counts array<bigint>,"
    " chunks array<binary>, goes_on array<binary>, directory array<binary>"
)
# Any tokenizer takes blanks and line ends for white space, so no token spans them.
_OTHER, _SPACE, _LETTER, _MARK = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[list(b" \n")] = _SPACE
_KIND[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = _LETTER
_KIND[list(b".,")] = _MARK
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def to_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmaps and rank directories of the levels."""
    chunks, goes_on, directory = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        more = rest >> CHUNK_BITS > 0
        bits = np.packbits(more, bitorder="little")
        words = np.append(bits, np.zeros(-len(bits) % (DIRECTORY_BITS // 8), np.uint8)).reshape(-1, DIRECTORY_BITS // 8)
        chunks.append(rest.astype(np.uint8).tobytes())
        goes_on.append(words.tobytes())
        directory.append(np.append(0, np.cumsum(np.bitwise_count(words).sum(axis=1, dtype=np.int64))).astype("<u4").tobytes())
        if not more.any():
            return chunks, goes_on, directory
        rest = rest[more] >> CHUNK_BITS


def tokens_at(places: np.ndarray, chunks: list[bytes], goes_on: list[bytes], directory: list[bytes]) -> np.ndarray:
    """The ids at these places of a block."""
    ids = np.zeros(len(places), np.uint32)
    of, at = np.arange(len(places)), places.astype(np.int64)
    for level, (chunk, bitmap, counts) in enumerate(zip(chunks, goes_on, directory)):
        ids[of] |= np.frombuffer(chunk, np.uint8)[at].astype(np.uint32) << (CHUNK_BITS * level)
        words = np.frombuffer(bitmap, "<u8")
        word = words[at >> 6]
        more = (word >> (at & 63).astype(np.uint64)) & np.uint64(1) > 0
        of, at, word = of[more], at[more], word[more]
        if not len(at):
            break
        # Set bits before the place: those of full directory entries, of full words, and of its own word.
        per_entry = DIRECTORY_BITS // 64
        ones = np.bitwise_count(words).reshape(-1, per_entry).cumsum(axis=1, dtype=np.int64)
        ones = np.concatenate([np.zeros((len(ones), 1), np.int64), ones[:, :-1]], axis=1).ravel()
        below = np.bitwise_count(word & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
        at = np.frombuffer(counts, "<u4")[at // DIRECTORY_BITS].astype(np.int64) + ones[at >> 6] + below
    return ids


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in the form they share with others, and which is the first of each text.

    The tokenizer lower-cases by itself and never joins a letter to a mark, so A-Z are in lower
    case here, and full stops and commas after letters begin words of their own.
    """
    chars, begins = text_bytes(texts)
    kinds = _KIND[chars]
    inside = kinds != _SPACE
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (kinds[:-1] == _LETTER) & (kinds[1:] == _MARK)
    # A letter keeps its case before a character that may combine with it.
    chars = np.where(np.append(chars[1:], 0) < 128, _LOWER[chars], chars)[inside]
    offsets = np.append(np.flatnonzero(first[inside]), len(chars))
    words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(chars)])
    return words, np.searchsorted(np.flatnonzero(first), begins)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words; each distinct word once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id, and how many each text has."""
        words, bounds = split_words(texts)
        places = words.dictionary_encode()
        distinct = places.dictionary.to_pylist()
        if len(self._cache) > MAX_CACHED_WORDS:
            self._cache.clear()
        self._learn([word for word in distinct if word not in self._cache])
        ids = pa.array(map(self._cache.__getitem__, distinct), pa.large_binary()).take(places.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[bounds] // 4 if len(ids) else np.zeros(len(bounds), np.int64)
        tokens = np.frombuffer(ids.buffers()[2], "<u4", ends[-1]) if ends[-1] else np.zeros(0, "<u4")
        return np.insert(tokens, ends[1:], END_ID), np.diff(ends) + 1

    def _learn(self, words: list[str]) -> None:
        encoding = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids, of = np.array(encoding.ids, "<u4").tobytes(), np.array(encoding.word_ids, np.int64)
        bounds = (4 * np.searchsorted(of, np.arange(len(words) + 1))).tolist()
        self._cache.update((word, ids[a:b]) for word, a, b in zip(words, bounds, bounds[1:]))


@cache
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder, with its cache, for all tasks of a worker."""
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Write the tokens of all documents (doc_id, text) as blocks under ``path``.

    Null and empty texts have the end id only. Null ids come first; rows with
    the same id follow each other in any order. Other columns are ignored.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        tokenizer = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, before = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, counts = encoder.encode(rows.column("text"))
                total = len(ids)
                values = [part, before, total, rows.column("doc_id").to_pylist(), counts, *to_levels(ids)]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _TYPES)], names=_NAMES)
                before += total

    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(partitions, "doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(encode, _BLOCK).write.parquet(path)


_NAMES = ["part", "tokens_before", "n_tokens", "doc_ids", "counts", "chunks", "goes_on", "directory"]
_TYPES = [pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.binary())] * 3]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the tokens of all documents before it. Only one total per
    file part passes through the driver.
    """
    blocks = spark.read.schema(_BLOCK).parquet(path)
    starts, total = {}, 0
    for row in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        starts[row["part"]] = total
        total += row["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = tokens_at(np.arange(block["n_tokens"]), block["chunks"], block["goes_on"], block["directory"])
                counts = np.array(block["counts"], np.int64)
                ends = np.cumsum(counts)
                sums = [crc32(ids[end - n : end].astype("<u4").tobytes()) for n, end in zip(counts, ends)]
                first = starts[block["part"]] + block["tokens_before"]
                columns = [block["doc_ids"], first + ends - counts, counts, sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return blocks.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
