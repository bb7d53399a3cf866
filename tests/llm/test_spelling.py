"""Spelling variants against a comparison of all words with all words."""

import random
import re
from collections import Counter
from zlib import crc32

from vulnlake.llm.spelling import near_words, spelling_variants


def one_edit(u, v):
    if u == v or abs(len(u) - len(v)) > 1:
        return False
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v)) == 1
    short, long = sorted((u, v), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(n):
    out = {}
    for word in n:
        near = [v for v in n if one_edit(word, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        out[word] = (best if best and n[best] >= 2 * n[word] else None, len(near))
    return out


def test_near_words_of_dense_and_long_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(500)} | {"a" * i for i in range(5, 70)}
    n = {word: rng.randint(3, 40) for word in words}
    found = {r["word"]: r for r in near_words(spark.createDataFrame(list(n.items()), "word string, n bigint")).collect()}
    for word in words:
        near = [v for v in words if one_edit(word, v)]
        assert (word in found) == bool(near)
        if near:
            best = min(near, key=lambda v: (-n[v], v))
            assert tuple(found[word]) == (word, len(near), (n[best], best))


def test_variants_of_whole_texts(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("xyzÀ", k=rng.randint(4, 7))) for _ in range(60)]
    texts = [" ".join(rng.choices(vocabulary, weights=range(1, 61), k=rng.randint(1, 200))).title() for _ in range(80)]
    rows = [*enumerate(texts), (None, texts[0]), (100, None), (101, ""), (102, "4,;"), (103, texts[1]), (103, texts[1])]
    n = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            n[run] += 1
    n = {word: times for word, times in n.items() if len(word) >= 5 and times >= 3}
    forms = expected(n)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, word string")
    found = spelling_variants(docs.repartition(3)).collect()
    assert sorted(r["word"] for r in found) == sorted(n) and any(r["form"] for r in found)
    for r in found:
        root = r["word"]
        while forms[root][0]:
            root = forms[root][0]
        form, near = forms[r["word"]]
        assert tuple(r) == (r["word"], form, root, n[r["word"]], near, n.get(form))


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
