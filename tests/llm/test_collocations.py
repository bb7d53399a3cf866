"""Collocations against counts of all phrases in plain Python."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from vulnlake.llm.collocations import _ID, _PLACE, Groups, Words, _bucket_counts, _from_planes, _unpacked, collocations


def expected(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        inside = {p[i : i + k] for p in frequent for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p] >= f[p[i : i + k]]}
        scored = []
        for p in set(frequent) - inside:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations(spark):
    rng = random.Random(9)
    words = ["a", "B", "cé", "d x", "É", "f", "-", "rare"]
    rows = []
    for i in range(150):
        text = "".join(rng.choices(words, [9, 8, 7, 6, 5, 4, 3, 1])[0] + rng.choice([" ", " ", " ", "\t ", ", ", "\n", ".", "\x0b"]) for _ in range(rng.randint(1, 90)))
        rows.append((rng.choice(["en", "en", "de", None]), text + " one two three four five six" * (i % 3)))
    rows += [("en", None), ("en", ""), ("fr", ".,"), (None, None), ("und", "a b a b"), rows[0], rows[0]]
    docs = spark.createDataFrame([(lang, text, 7) for lang, text in rows], "lang string, text string, place int").repartition(3)
    for min_count, top in ((5, 2000), (20, 10)):
        found = collocations(docs, min_count, top)
        assert sorted(map(tuple, found.collect())) == expected(rows, min_count, top)


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert collocations(spark.createDataFrame([("en", "only once")], "lang string, text string")).collect() == []


def test_bucket_counts_keep_every_bucket():
    buckets = np.random.default_rng(4).integers(0, 1 << 19, 90_000)
    found = Counter()
    for stretch, steps, counts in zip(*(c.to_pylist() for c in _bucket_counts(buckets).columns)):
        places = (stretch << 16) + np.cumsum(_from_planes(steps))
        found.update(dict(zip(places.tolist(), _from_planes(counts).tolist())))
    assert found == Counter(buckets.tolist())
    assert _bucket_counts(buckets[:0]).num_rows == 0


def test_only_likely_words_are_named_and_kept():
    long = "x" * 300
    texts = ["The the once, THE" + long, None, "", f"  a {long}.{long} the", "\u00c9t\u00e9 the\tthe"]
    words = Words(pa.RecordBatch.from_pydict({"text": texts, "lang": ["en", "en", "de", "en", "de"]}))
    keys = words.keys(3)

    class Likely:
        def may_hold(self, ids):
            return np.isin(ids, keys[[0, 5]])

    found = words.relation(3, Likely())
    assert len(keys) == 11 and found.column("n_words").to_pylist() == [4, 0, 0, 4, 3]
    named = [{k: row[k] for k in ("lang", "phrase", "n")} for row in found.column("words")[0].as_py()]
    assert named == [{"lang": "en", "phrase": "the", "n": 3}, {"lang": "en", "phrase": long, "n": 2}]
    places, sizes = _unpacked(found.column("places"), _PLACE)
    assert sizes.tolist() == [2, 0, 0, 3, 0] and places.tolist() == [0, 1, 1, 3, 4]
    assert _unpacked(found.column("ids"), _ID)[0].tolist() == keys[[0, 0, 5, 5, 0]].tolist()


def test_many_buckets_make_few_stretches():
    buckets = np.random.default_rng(5).integers(0, 1 << 26, 50_000)
    assert _bucket_counts(buckets, 18).num_rows <= 256


def test_keys_take_little_memory_and_tell_words_wherever_they_stand():
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdef", k=rng.choice([1, 3, 8, 250, 256, 257, 700]))) for _ in range(300)]
    text = rng.choices(vocabulary, [1000 / len(word) ** 2 for word in vocabulary], k=700_000)
    words = Words(pa.RecordBatch.from_pydict({"text": [" ".join(text)], "lang": ["en"]}))
    tracemalloc.start()
    keys = words.keys(1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(zip(text, keys.tolist()))) == len(set(keys.tolist())) == len(set(text))
    # Tables and sums for every byte of the text would take over 50 bytes each.
    assert peak < 20 * len(words.chars) + (8 << 20)


def test_a_bitmap_takes_few_jobs_however_many_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    spark.sparkContext.setJobGroup("bitmap", "")
    try:
        groups = Groups(spark.range(50_000))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("bitmap"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    assert groups.may_hold(np.arange(50_000)).all() and not groups.may_hold(np.arange(50_000, 100_000)).all()
    assert jobs < 10
