"""MinHash groups against a comparison of all documents with all documents."""

import random

from vulnlake.llm.minhash import least_matches, minhash_groups


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def made_up_texts():
    """Texts with copies edited to various degrees, copies of copies, and odd ones."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    prose = lambda n: rng.choices(words, k=n)

    def edited(text, times):
        text = list(text)
        for _ in range(times):
            text[rng.randrange(len(text))] = rng.choice(words)
        return text

    texts = [None, "", " \n\t", "One", "one", "a b", "a b", "a B c", "b c"]
    for size in (20, 60, 200):
        base = prose(size)
        texts += [" ".join(edited(base, rng.randint(0, size // 15))) for _ in range(60)]
        texts += [" ".join(base), " ".join(base).upper(), " ".join(base + prose(3)), " ".join(prose(size))]
    return texts + [" ".join(prose(9000))]


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))
    root = lambda i: i if parent[i] == i else root(parent[i])
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= 85 * len(one | other):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, node string")
    found = {r["doc_id"]: tuple(r)[1:] for r in minhash_groups(docs.repartition(3)).collect()}
    assert found == {i: (len(sets[i]), root(i), root(i) == i) for i in range(len(texts))}
    assert len({root(i) for i in range(len(texts))}) < len(texts) / 2


def test_repeated_and_null_ids(spark):
    rows = [(1, "x y z"), (1, "x y z"), (None, "x y z"), (None, "alone here"), (2, None), (None, None)]
    found = minhash_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(
        map(str, [(1, 1, 1, True), (1, 1, 1, True), (None, 1, 1, False), (None, 1, None, False), (2, 0, 2, True), (None, 0, None, False)])
    )
    assert minhash_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_posterior_bound_grows_with_what_is_compared():
    assert [least_matches(n) for n in (16, 64, 128)] == sorted(least_matches(n) for n in (16, 64, 128))
    assert 0 < least_matches(16) < 0.85 * 16 and 0.6 < least_matches(128) / 128 < 0.85
