"""Secrets in texts: fixed patterns, and character Markov models for the rest.

Patterns find assigned credentials, access key ids and long hexadecimal
strings. Further long tokens are scored by two first-order character models,
one of random strings and one of ordinary identifiers: a token counts as a
secret if the mean log-likelihood ratio per character pair favours randomness.
The ordinary model counts every token of the texts that no pattern finds, the
random one strings drawn from the alphabets of common keys. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# kind: (pattern, group that holds the value, characters the value needs)
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = [*PATTERNS, "random"]
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
NOT_IN_TOKENS = r"[^A-Za-z0-9+/_=-]+"
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALPHABET = f"{UPPER}{LOWER}{DIGITS}+/_=-"
# What random strings are drawn from. Numbers are missing: long ones are mostly ordinary.
RANDOM_ALPHABETS = (
    "0123456789abcdef", "0123456789ABCDEF", UPPER, LOWER, UPPER + LOWER, UPPER + DIGITS, LOWER + DIGITS,
    UPPER + LOWER + DIGITS, f"{UPPER}{LOWER}{DIGITS}+/", f"{UPPER}{LOWER}{DIGITS}-_",
)
RANDOM_STRINGS = 20_000
RANDOM_CHARS = 32
MIN_RATIO = 0.5
# Observations that the prior counts for, and its share however many there are.
PRIOR_COUNT = 10
PRIOR_SHARE = 0.2
# Share of the prior for a character that follows itself, as in separator lines.
REPEAT_SHARE = 0.2
REDACTED = "[secret]"
BLOCK_CHARS = 2048

_NO_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under an associative ``combine``.

    Each step combines every element with the one twice as far back as in the
    step before, so n elements take about n * log2(n) operations.
    """
    steps = F.sequence(F.lit(0), F.char_length(F.bin(F.size(values))))

    def step(done: Column, doubling: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), doubling)
        return F.transform(done, lambda x, i: F.when(i >= back, combine(F.get(done, i - back), x)).otherwise(x))

    return F.aggregate(steps, values, step)


def pattern_spans(text: Column, kind: str, pattern: str, group: int, min_chars: int) -> Column:
    """Spans of non-overlapping matches, leftmost first, whose value is long enough.

    The text between the matches gives their positions: a match ends after all
    matches and all pieces between them up to its own.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def located(hits: Column) -> Column:
        ends = _running(F.transform(hits, lambda x: x["gap"] + F.char_length(x["hit"])), lambda a, b: a + b)
        span = lambda x, end: F.struct(
            (end - F.char_length(x["hit"])).alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
            x["value"].alias("value"),
        )
        return F.filter(F.zip_with(hits, ends, span), lambda s: F.char_length(s["value"]) >= min_chars)

    # After the last match there is a gap without a hit.
    spans = _given(F.filter(found, lambda x: x["hit"].isNotNull()), located)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_NO_SPANS))


def base_spans(text: Column) -> Column:
    """Spans of all fixed patterns, by start and then kind."""
    return F.array_sort(F.concat(*[pattern_spans(text, kind, *rule) for kind, rule in PATTERNS.items()]))


def random_strings(spark: SparkSession) -> DataFrame:
    """(token): the same random strings on every call, equally many from each alphabet."""
    alphabet = F.element_at(F.array(*map(F.lit, RANDOM_ALPHABETS)), (F.col("id") % len(RANDOM_ALPHABETS) + 1).cast("int"))
    draw = lambda i: F.substring(alphabet, (F.pmod(F.xxhash64("id", i), F.char_length(alphabet)) + 1).cast("int"), F.lit(1))
    chars = F.transform(F.sequence(F.lit(1), F.lit(RANDOM_CHARS)), draw)
    return spark.range(RANDOM_STRINGS).select(F.array_join(chars, "").alias("token"))


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """(token, random): all tokens of the texts outside the fixed patterns, and random strings."""
    body = F.coalesce(F.col(text), F.lit(""))
    rest = redact(body, base_spans(body), " ")
    ordinary = docs.select(F.explode(F.split(rest, NOT_IN_TOKENS)).alias("token")).where(F.char_length("token") > 1)
    return ordinary.withColumn("random", F.lit(False)).unionByName(
        random_strings(docs.sparkSession).withColumn("random", F.lit(True))
    )


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each pair of ``ALPHABET``.

    ``samples`` has a token and a boolean ``random``; repeated tokens count each
    time. Only the counts of character pairs reach the driver: at most two for
    each pair.
    """
    tokens = samples.groupBy("random", "token").agg(F.count(F.lit(1)).alias("n"))
    pairs = tokens.select("random", "n", "token", F.explode(F.expr("sequence(1, char_length(token) - 1)")).alias("i"))
    counted = (
        pairs.select("random", "n", F.expr("substring(token, i, 2)").alias("pair"))
        .groupBy("random", "pair")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    size = len(ALPHABET)
    counts = {label: [[0.0] * size for _ in range(size)] for label in (True, False)}
    for row in counted:
        a, b = map(ALPHABET.find, row["pair"])
        if a >= 0 and b >= 0:
            counts[row["random"]][a][b] += row["n"]
    models = zip(_transitions(counts[True]), _transitions(counts[False]))
    return [math.log(random / ordinary) for random, ordinary in models]


def _smoothed(count: float, total: float, prior: float) -> float:
    """Probability that leans on the prior, fully without observations and by a fixed share with many."""
    return (1 - PRIOR_SHARE) * (count + PRIOR_COUNT * prior) / (total + PRIOR_COUNT) + PRIOR_SHARE * prior


def _transitions(counts: list[list[float]]) -> list[float]:
    """Smoothed probability of each second character after each first one."""
    total = sum(map(sum, counts))
    share = [_smoothed(sum(column), total, 1 / len(counts)) for column in zip(*counts)]
    prior = lambda a, b: (1 - REPEAT_SHARE) * share[b] + REPEAT_SHARE * (a == b)
    return [_smoothed(c, sum(row), prior(a, b)) for a, row in enumerate(counts) for b, c in enumerate(row)]


def mean_ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of a token over ``ALPHABET``."""
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def add(state: Column, code: Column) -> Column:
        ratio = F.element_at(table, (state["last"] - 1) * len(ALPHABET) + code)
        total = state["total"] + F.when(state["last"] > 0, ratio).otherwise(0.0)
        return F.struct(code.alias("last"), total.alias("total"))

    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
    return F.aggregate(codes, start, add, lambda s: s["total"]) / (F.char_length(token) - 1)


def _count_below(values: Column, limit: Column) -> Column:
    """How many elements of a sorted array are below ``limit``, by halving steps."""
    halves = F.transform(
        F.sequence(F.char_length(F.bin(F.size(values))), F.lit(0)), lambda i: F.call_function("shiftleft", F.lit(1), i)
    )
    return F.aggregate(
        halves, F.lit(0), lambda n, step: n + F.when(F.get(values, n + step - 1) < limit, step).otherwise(0)
    )


def random_spans(text: Column, base: Column, ratios: list[float]) -> Column:
    """Spans of random-looking tokens that touch no span in ``base``."""
    sorted_ends = lambda part: F.array_sort(F.transform(base, lambda b: b[part]))

    def apart(bounds: Column) -> Column:
        # A base span touches a token if it starts before the token's end and does not end by its start.
        touching = lambda t: _count_below(bounds["starts"], t["end"]) - _count_below(bounds["ends"], t["start"] + 1)
        return F.filter(
            pattern_spans(text, "random", TOKEN, 0, 0),
            lambda t: F.when(F.size(base) == 0, True).otherwise(touching(t) == 0) & (mean_ratio(t["value"], ratios) > MIN_RATIO),
        )

    return _given(F.struct(sorted_ends("start").alias("starts"), sorted_ends("end").alias("ends")), apart)


def with_secrets(docs: DataFrame, ratios: list[float], text: str = "text", result: str = "secrets") -> DataFrame:
    """``docs`` with array columns ``<result>_base`` and ``<result>`` of spans.

    A span has start and end (code points, end exclusive), value, and kind as
    an index into ``KINDS``. The first array holds the patterns' spans, the
    second all of them, both by start; they replace columns of these names.
    Null and empty texts have none. All rows and other columns stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    based = docs.withColumn(f"{result}_base", base_spans(body))
    base = F.col(f"{result}_base")
    return based.withColumn(result, F.array_sort(F.concat(base, random_spans(body, base, ratios))))


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text cut into blocks."""
    first = lambda i: i * BLOCK_CHARS
    part = lambda i: F.substring(
        F.get(blocks, i), F.greatest(start - first(i), F.lit(0)) + 1, F.least(end - first(i), F.lit(BLOCK_CHARS)) - F.greatest(start - first(i), F.lit(0))
    )
    numbers = F.sequence((start / BLOCK_CHARS).cast("int"), ((end - 1) / BLOCK_CHARS).cast("int"))
    return F.when(start < end, F.array_join(F.transform(numbers, part), "")).otherwise("")


def redact(text: Column, spans: Column, mark: str = REDACTED) -> Column:
    """The text with each stretch of touching spans replaced by ``mark``.

    Finding a character means counting from the start of its string, so the
    text is first cut into short blocks.
    """

    def replaced(x: Column) -> Column:
        ends, spans, blocks = x["ends"], x["spans"], x["blocks"]
        before = lambda i: F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
        kept = F.transform(
            spans,
            lambda s, i: F.when(s["start"] >= before(i), F.concat(_between(blocks, before(i), s["start"]), F.lit(mark))),
        )
        # Null, where a span goes on from an earlier one, is left out.
        return F.concat(F.array_join(kept, ""), _between(blocks, F.element_at(ends, -1), F.char_length(text)))

    def with_ends(spans: Column) -> Column:
        ends = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
        parts = F.struct(ends.alias("ends"), spans.alias("spans"), blocks.alias("blocks"))
        return F.when(F.size(spans) > 0, _given(parts, replaced)).otherwise(text)

    return _given(spans, with_ends)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )
