"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

A text is cut into pieces (words with their leading space, numbers, runs of
other characters, white space, English contractions) by array operations on
the classes of its code points, without a regular expression. Each character
acts on the scanner's state, the place where the current run of one class
began, either as a constant (a run begins here) or as the identity (it goes
on). Such functions compose associatively, and the composition over any prefix
is a running maximum, so the state at every character comes from one scan.
All boundaries then follow from the state and the neighbouring classes.

Every distinct piece is merged once per worker and kept in a bounded cache.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from vulnlake.llm.text_batches import map_text_slices

LETTER, NUMBER, SPACE, OTHER = range(4)
# How the library that merges the pieces names the classes; all other characters are OTHER.
CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
# What may follow an apostrophe as a piece of its own.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The pieces as a pattern, for the library to count tokens by.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_CACHED_PIECES = 500_000
# Text scanned at once, and rows decoded at once.
SLICE_CHARS = 1 << 20
ROWS_DECODED = 500


@cache
def classes() -> np.ndarray:
    """The class of every code point, by the character tables of the library itself.

    Text outside a pattern's matches gets no tokens, so encoding all characters
    by the pattern of one class and single bytes lists the members of the class.
    """
    points = np.array([*range(0xD800), *range(0xE000, 0x110000)], "<u4")
    characters = points.tobytes().decode("utf-32-le")
    single_bytes = {bytes([i]): i for i in range(256)}
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in CLASS_PATTERNS.items():
        members = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = members.encode_to_numpy(characters).astype(np.uint8).tobytes().decode()
        table[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    return table


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Indexes in ``codes``, the code points of joined texts, at which a piece begins."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kind = classes()[codes]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first = first[:n]
    begins = first.copy()
    begins[1:] |= kind[1:] != kind[:-1]
    index = np.arange(n)
    run = np.maximum.accumulate(np.where(begins, index, 0))

    starts = begins.copy()
    # White space before other text gives up its last character; a plain space joins what follows.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:])
    starts[last] = True
    starts[last[codes[last] == ord(" ")] + 1] = False

    # An apostrophe that begins a piece and stands alone takes a contraction from the letters behind it.
    alone = np.flatnonzero((codes[:-1] == ord("'")) & starts[:-1] & begins[1:] & ~first[1:] & (kind[1:] == LETTER))
    free = np.ones(len(alone), bool)
    for suffix in CONTRACTIONS:
        end = alone + len(suffix)
        fits = free & (end < n)
        for i, c in enumerate(suffix, 1):
            at = np.minimum(alone + i, n - 1)
            fits &= (codes[at] == ord(c)) & (run[at] == alone + 1)
        free &= ~fits
        starts[alone[fits] + 1] = False
        behind = end[fits] + 1
        starts[behind[behind < n]] = True
    return np.flatnonzero(starts)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Merge ranks of a ``.tiktoken`` file: a token in base64 and its id on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Encoder:
    """Encodes texts by merge ranks, piece by piece."""

    def __init__(self, ranks: dict[bytes, int]):
        # This pattern takes whatever it is given as one piece.
        self._merge = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._cache: dict[str, bytes] = {}
        self.sizes = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the place of each text's end among them."""
        joined = "".join(texts)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        starts = piece_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), np.append(0, ends[:-1]))
        bounds = [*starts.tolist(), len(joined)]
        pieces = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
        if len(self._cache) > MAX_CACHED_PIECES:
            self._cache.clear()
        known = self._cache
        merged = list(map(known.get, pieces))
        if None in merged:
            for piece in {p for p, ids in zip(pieces, merged) if ids is None}:
                known[piece] = np.array(self._merge.encode_ordinary(piece), "<i4").tobytes()
            merged = list(map(known.get, pieces))
        after = np.append(0, np.cumsum(np.fromiter(map(len, merged), np.int64, len(merged)) // 4))
        return np.frombuffer(b"".join(merged), "<i4"), after[np.searchsorted(starts, ends)]


@cache
def _encoder(rank_lines: bytes) -> Encoder:
    """One encoder, with its cache, for all tasks of a worker."""
    return Encoder(parse_ranks(rank_lines))


@cache
def _library(rank_lines: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("count", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(rank_lines), special_tokens={})


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def with_tokens(docs: DataFrame, text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``docs`` with array columns ``ids`` and ``ends``, in place of any of that name.

    ``ends`` has the byte offset at which each token ends in the UTF-8 text, so
    any token's bytes can be found without decoding those before it. Null and
    empty texts have no tokens. The rank file is read on the driver.
    """
    lines = read_file(ranks_path or default_ranks())

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _encoder(lines)
        ids, stops = encoder.encode([t or "" for t in part.column(text).to_pylist()])
        begins = np.append(0, stops[:-1])
        after = np.append(0, np.cumsum(encoder.sizes[ids]))
        ends = after[1:] - np.repeat(after[begins], stops - begins)
        offsets = pa.array(np.append(0, stops), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (ids, ends)]
        return pa.RecordBatch.from_arrays([*part.columns, *lists], names=[*part.schema.names, "ids", "ends"])

    docs = docs.drop("ids", "ends")
    schema = StructType([*docs.schema.fields, *(StructField(c, ArrayType(IntegerType())) for c in ("ids", "ends"))])
    return map_text_slices(docs, text, encode, schema, SLICE_CHARS)


def with_token_counts(docs: DataFrame, text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``docs`` with a column ``n_tokens``, in place of any of that name and of the texts.

    Where only numbers are needed, the library itself is the quickest way to them.
    """
    lines = read_file(ranks_path or default_ranks())
    docs = docs.drop("n_tokens")
    kept = [c for c in docs.columns if c != text]

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        encode = _library(lines).encode_to_numpy
        counts = pa.array([len(encode(t)) if t else 0 for t in part.column(text).to_pylist()], pa.int64())
        return pa.RecordBatch.from_arrays([*part.select(kept).columns, counts], names=[*kept, "n_tokens"])

    schema = StructType([*docs.select(kept).schema.fields, StructField("n_tokens", LongType())])
    return map_text_slices(docs, text, count, schema, SLICE_CHARS)


def with_decoded(rows: DataFrame, ids: str = "ids", ranks_path: str | None = None) -> DataFrame:
    """``rows`` with a binary column ``decoded``: the bytes that the array of ids stands for."""
    lines = read_file(ranks_path or default_ranks())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in parse_ranks(lines).items()}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_DECODED):
                part = batch.slice(start, ROWS_DECODED)
                texts = [b"".join([tokens[i] for i in row.as_py() or ()]) for row in part.column(ids)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"]
                )

    rows = rows.drop("decoded")
    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("decoded", BinaryType())]))
