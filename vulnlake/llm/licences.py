"""Licence notices by a positional index of rare words.

Each template is a run of words with a key phrase that must be present. A
document is looked up only by the phrase's two rarest words in the corpus:
where they stand at the template's relative distance, the template may begin.
There the key phrase is verified word by word, and the share of the template's
words that stand in their place gives the score. Everything runs as DataFrame
expressions on the word array of a row, without a shuffle.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# (label, key phrase): short notices, each a template of its own.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# (label, key phrase, template that contains it): opening words of licence texts and notices.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "gnu general public license", "licensed under the gnu general public license version 3"),
    ("gpl", "gnu general public license", "under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "gnu general public license", "gnu general public license version 1"),
    ("gpl", "gnu general public license", "gnu general public license version 2"),
    ("gpl", "gnu general public license", "gnu general public license version 3"),
    ("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2", "mozilla public license version 2", "mozilla public license version 2 0"),
)
MIN_SHARE = 0.6


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; a null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, NOT_IN_WORDS), "")


def word_weights(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all documents, of the words in the templates."""
    known = sorted({w for _, phrase in PHRASES for w in phrase.split()} | {w for t in TEMPLATES for w in t[2].split()})
    found = docs.select(F.explode(F.array_intersect(words(F.col(text)), F.lit(known))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return {w: -math.log(1 + counts.get(w, 0)) for w in known}


def _anchors(template: list[str], key: list[str], weights: dict[str, float]) -> tuple[int, list[int]]:
    """Where the key phrase begins in the template, and the places of its two rarest words."""
    at = next(i for i in range(len(template)) if template[i : i + len(key)] == key)
    return at, sorted(range(at, at + len(key)), key=lambda i: (-weights[template[i]], i))[:2]


def _places(word_column: str, template: list[str], key: list[str], postings: Column, weights: dict[str, float]) -> Column:
    """(start, share) wherever the template's key phrase stands in its place."""
    all_words = F.col(word_column)
    key_at, offsets = _anchors(template, key, weights)

    def starts(offset: int) -> Column:
        hits = F.filter(postings, lambda p: p["word"] == template[offset])
        return F.transform(hits, lambda p: p["at"] - offset)

    begin = F.array_intersect(starts(offsets[0]), starts(offsets[1]))
    present = F.filter(
        begin, lambda s: (s + key_at >= 0) & (F.slice(all_words, F.greatest(s + key_at + 1, F.lit(1)), len(key)) == F.lit(key))
    )
    in_place = lambda s: sum(
        (F.when(F.get(all_words, s + i) == w, 1.0).otherwise(0.0) for i, w in enumerate(template)), F.lit(0.0)
    )
    return F.transform(present, lambda s: F.struct(s.alias("start"), (in_place(s) / len(template)).alias("share")))


def with_licences(docs: DataFrame, weights: dict[str, float], text: str = "text", result: str = "licences") -> DataFrame:
    """``docs`` with a struct column ``result``.

    It holds n_words; n_base, first_word and last_word (number, smallest and
    largest start of the short phrases' places, counted in words from 0);
    base_labels of these phrases; labels with those of longer templates too
    (both distinct, sorted, joined by commas); and score, the largest share of
    a found template's words in place, 0 if none is found. All rows and other
    columns stay; texts without words have no licence.
    """
    split, found = f"_{result}_words", f"_{result}_found"
    phrases = [(label, phrase, phrase) for label, phrase in PHRASES]
    anchors = set()
    for _, key, template in [*phrases, *TEMPLATES]:
        listed = template.split()
        anchors.update(listed[i] for i in _anchors(listed, key.split(), weights)[1])
    all_words = F.col(split)
    at = F.filter(F.sequence(F.lit(0), F.size(all_words)), lambda i: F.get(all_words, i).isin(*sorted(anchors)))
    rows = docs.withColumn(split, words(F.col(text))).withColumn(
        found, F.transform(at, lambda i: F.struct(F.get(all_words, i).alias("word"), i.alias("at")))
    )

    def labelled(label: str, key: str, template: str) -> Column:
        places = _places(split, template.split(), key.split(), F.col(found), weights)
        return F.transform(places, lambda p: F.struct(F.lit(label).alias("label"), p["start"].alias("start"), p["share"].alias("share")))

    none = F.array().cast("array<struct<label:string,start:int,share:double>>")
    look = lambda templates: F.when(F.size(found) > 1, F.concat(*[labelled(*t) for t in templates])).otherwise(none)
    base, more = f"_{result}_base", f"_{result}_more"
    rows = rows.withColumns({base: look(phrases), more: F.filter(look(TEMPLATES), lambda p: p["share"] >= MIN_SHARE)})
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    every = F.concat(base, more)
    return rows.select(
        *[F.col(f"`{c}`") for c in docs.columns if c != result],
        F.struct(
            F.size(all_words).cast("bigint").alias("n_words"),
            F.size(base).cast("bigint").alias("n_base"),
            F.array_min(F.col(f"{base}.start")).cast("bigint").alias("first_word"),
            F.array_max(F.col(f"{base}.start")).cast("bigint").alias("last_word"),
            names(F.col(base)).alias("base_labels"),
            names(every).alias("labels"),
            F.coalesce(F.array_max(F.transform(every, lambda p: p["share"])), F.lit(0.0)).alias("score"),
        ).alias(result),
    )
