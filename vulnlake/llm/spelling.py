"""Spelling variants: the words of a corpus that are one edit apart.

Two words one edit apart agree before and after the edit. Each word is
therefore filed under what is left of it when one stretch of up to four letters
is taken out, for each stretch, so that near words meet in one group and a
group has no more words than there are fillings of the stretch. In a group the
words are sorted by the stretch and compared along their shared beginnings: the
banded row of the edit matrix belongs to a beginning, so all words that share
it reuse the row, and once every cell of a row exceeds one edit the whole range
of words behind it is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.grouped_batches import group_starts, whole_groups
from vulnlake.llm.storage import written
from vulnlake.llm.text_batches import map_text_slices

MIN_LENGTH = 5
MIN_COUNT = 3
# Letters taken out at once, and the most stretches that a word is cut into.
STRETCH = 4
MAX_STRETCHES = 8
# One in so many words of a document has a letter left out.
TYPO_RATE = 97
QUERIES_AT_ONCE = 1 << 12

# A-Z and U+00C0 to U+00FF, in UTF-8; bytes.lower() changes A-Z alone.
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def document_words(doc_id: int | None, text: str | None) -> Counter:
    """How often each word stands in a text, with a letter left out of a few by a fixed rule."""
    found: Counter = Counter()
    salt = crc32(b"%s:" % str("" if doc_id is None else doc_id).encode())
    for run, times in Counter(_RUN.findall((text or "").encode().lower())).items():
        mark = crc32(run, salt)
        if mark % TYPO_RATE == 0:
            letters = run.decode()
            at = mark % len(letters)
            run = (letters[:at] + letters[at + 1 :]).encode()
        found[run] += times
    return found


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of all words with at least this length and number of occurrences."""

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        total: Counter = Counter()
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
            total.update(document_words(doc_id, text))
        words = pa.array(list(total), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(total.values()), pa.int64())], ["word", "n"])

    return (
        map_text_slices(docs.select("doc_id", "text"), "text", count, "word string, n bigint")
        .where(F.char_length("word") >= min_length)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def stretches(words: DataFrame) -> DataFrame:
    """Each word under each of its keys: (rest, stretch, longer, last, word, n).

    ``m`` is the length of the shorter word of a pair, so a word is filed once
    as the shorter or equal one and once as the ``longer`` one, whose stretch has a
    letter more. ``last`` marks the stretch at the end of the words.
    """
    size = F.char_length("word")
    by_length = words.select("word", "n", F.explode(F.sequence(size - 1, size)).alias("m"))
    parts = f"least(ceil(m / {STRETCH}), {MAX_STRETCHES})"
    cut = by_length.select("*", F.expr(f"explode(sequence(0, cast({parts} as int) - 1))").alias("i")).selectExpr(
        "*", f"cast(i * m div {parts} as int) as a", f"cast(m - (i + 1) * m div {parts} as int) as z", f"i = {parts} - 1 as last"
    )
    return cut.selectExpr(
        "concat_ws(':', m, i, left(word, a), right(word, z)) as rest",
        "encode(substring(word, a + 1, char_length(word) - a - z), 'ISO-8859-1') as stretch",
        "char_length(word) > m as longer",
        "last",
        "word",
        "n",
    )


class SortedStretches:
    """Sorted stretches of several groups, and the pairs of them one edit apart."""

    def __init__(self, table: pa.Table):
        stretch = table.column("stretch").chunk(0)
        ends = np.frombuffer(stretch.buffers()[1], np.int32)[stretch.offset : stretch.offset + len(stretch) + 1]
        self.letters = np.append(np.frombuffer(stretch.buffers()[2] or b"", np.uint8), 0)
        self.begin, self.size = ends[:-1].astype(np.int64), np.diff(ends)
        self.longer = table.column("longer").to_numpy()
        self.last = table.column("last").to_numpy()
        starts = group_starts(table.column("rest").chunk(0))
        at = np.flatnonzero(starts)
        group = np.cumsum(starts) - 1
        self.first, self.end = at[group], np.append(at[1:], len(starts))[group]
        # Letters that each stretch shares with the one before it in its group.
        self.shared = np.where(starts, -1, 0)
        same, depth = np.flatnonzero(~starts), 0
        while len(same):
            letter = self.letter(same, depth)
            same = same[(letter == self.letter(same - 1, depth)) & (letter > 0)]
            depth += 1
            self.shared[same] = depth

    def letter(self, row: np.ndarray, at: int) -> np.ndarray:
        """The letter at a position of each row's stretch, 0 outside it."""
        inside = (at >= 0) & (at < self.size[row])
        return np.where(inside, self.letters[np.where(inside, self.begin[row] + at, 0)], 0)

    def near(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row, other row) of the pairs one edit apart, for the rows in ``query``.

        A pair whose edit could lie in several stretches counts in the first.
        """
        low, high = self.first[query], self.end[query]
        before, level, after = np.full(len(query), 9), np.zeros(len(query), int), np.ones(len(query), int)
        depth = 0
        while len(query):
            # Every range of words sharing ``depth`` letters is cut by the next letter.
            starts = np.flatnonzero((self.shared <= depth) & (self.size > depth))
            begin, stop = np.searchsorted(starts, low), np.searchsorted(starts, high)
            source = np.repeat(np.arange(len(query)), stop - begin)
            child = np.arange(len(source)) + np.repeat(begin - np.append(0, np.cumsum(stop - begin)[:-1]), stop - begin)
            query, old = query[source], level[source]
            low, high = starts[child], np.minimum(np.append(starts[1:], len(self.size))[child], high[source])
            letter = self.letter(low, depth)
            cost = [self.letter(query, depth + i) != letter for i in (-1, 0, 1)]
            below = after[source]
            before = np.minimum(before[source] + cost[0], old + 1)
            level = np.minimum(np.minimum(old + cost[1], before + 1), below + 1)
            after = np.minimum(below + cost[2], level + 1)
            depth += 1
            ended = self.size[low] == depth
            more = self.size[query] - depth
            other = self.longer[low]
            found = ended & np.where(
                more == 0,
                (level == 1) & ~other & ~self.longer[query],
                np.where(more == 1, (after == 1) & ((level > 0) | self.last[query]), (before == 1) & (more == -1) & ((old > 0) | self.last[query])),
            )
            yield query[found], low[found]
            alive = np.minimum(np.minimum(before, level), after) <= 1
            query, low, high, before, level, after = (x[alive] for x in (query, low, high, before, level, after))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for the words that have near ones.

    ``best`` holds the count ``n`` and the ``word`` of the most frequent near word,
    the smallest in code-point order among equals.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "rest"):
            groups = SortedStretches(table)
            word, n = table.column("word").chunk(0), table.column("n").to_numpy()
            rank = np.empty(len(n), np.int64)
            rank[pc.sort_indices(word).to_numpy()] = np.arange(len(n))
            for start in range(0, len(n), QUERIES_AT_ONCE):
                pairs = list(groups.near(np.arange(start, min(len(n), start + QUERIES_AT_ONCE))))
                row, other = (np.concatenate(x) for x in zip(*pairs))
                order = np.lexsort((rank[other], -n[other], row))
                row, other = row[order], other[order]
                new = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, int)
                yield pa.RecordBatch.from_arrays(
                    [word.take(pa.array(row[new])), pa.array(np.diff(np.append(new, len(row)))), pa.array(n[other[new]]), word.take(pa.array(other[new]))],
                    ["word", "n_near", "n", "near"],
                )

    filed = stretches(words).repartition("rest").sortWithinPartitions("rest", "stretch")
    found = filed.mapInArrow(search, "word string, n_near bigint, n bigint, near string")
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.word").alias("best")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached from each word over its forms.

    Each round doubles the steps taken. A form is at least twice as frequent as
    its word, so the rounds grow with the logarithm of the logarithm of the counts.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("via"), F.col("root").alias("next"))
        stepped = written(
            roots.join(further, F.col("root") == F.col("via"), "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "roots",
        )
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word of the corpus: word, form, root, n, n_near, form_n.

    ``docs`` has doc_id and text; words are runs of Latin letters of at least
    ``MIN_LENGTH`` code points with at least ``MIN_COUNT`` occurrences. ``form`` is the
    most frequent word one edit away, if it is at least twice as frequent, else
    null. ``root`` is the last word reached by following forms, the word itself
    if it has none. Null and empty texts hold no words, a null id counts as
    empty text, repeated rows count each time, other columns are ignored.
    """
    words = written(word_counts(docs), "words")
    near = near_words(words)
    form = F.when(F.col("best.n") >= 2 * F.col("n"), F.col("best"))
    found = written(
        words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form")), "near"
    )
    named = found.select("word", "form.word", "n", "n_near", F.col("form.n").alias("form_n")).toDF("word", "form", "n", "n_near", "form_n")
    roots = _roots(named.where("form is not null").select("word", "form"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
