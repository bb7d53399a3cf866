"""Operators against brute-force versions on small generated rows.

Generated rows include a hot key holding a large share of rows, ties in the
ordering columns and nulls.
"""

import os
import random
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from vulnlake.operators import components, latest, loads, sequence


def _rows(seed=1, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.35 else f"K{rnd.randint(0, 40)}"
        t = rnd.choice([None, *range(60)])
        out.append((key, t, rnd.randint(0, 3), i, rnd.choice([None, 1.0, 2.5, 7.0])))
    return out


SCHEMA = "k string, t int, c int, id int, v double"


def test_latest_by_matches_window_pick(spark):
    df = spark.createDataFrame(_rows(2), SCHEMA)
    got = {r.k: r.id for r in latest.latest_by(df, ["k"], [F.col("t"), F.col("id")], ["id"]).collect()}
    w = Window.partitionBy("k").orderBy(F.col("t").desc_nulls_last(), F.col("id").desc())
    want = {r.k: r.id for r in df.withColumn("rn", F.row_number().over(w)).where("rn = 1").collect()}
    assert got == want


def test_keyed_lag_matches_window_lag_both_directions(spark):
    df = spark.createDataFrame(_rows(3), SCHEMA).where(F.col("t").isNotNull())
    chunk = F.floor(F.col("t") / 7)
    order = [F.col("t"), F.col("id")]
    got = sequence.keyed_lag(df, ["k"], order, chunk, ["v", "id"]).select("id", "prev_id", "prev_exists").collect()
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.lag("id").over(w).alias("prev_id")).collect()
    assert {r.id: r.prev_id for r in got} == {r.id: r.prev_id for r in want}
    assert all(r.prev_exists == (r.prev_id is not None) for r in got)
    lead = sequence.keyed_lag(df, ["k"], order, chunk, ["id"], prefix="next_", descending=True).collect()
    want_lead = df.select("id", F.lead("id").over(w).alias("n")).collect()
    assert {r.id: r.next_id for r in lead} == {r.id: r.n for r in want_lead}


def test_keyed_prefix_max_matches_running_max(spark):
    df = spark.createDataFrame(_rows(4), SCHEMA)
    chunk = F.struct(F.col("c"))
    got = sequence.keyed_prefix_max(df, ["k"], [F.col("c"), F.col("id")], chunk, "t", "pm").collect()
    w = Window.partitionBy("k").orderBy("c", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.max("t").over(w).alias("pm")).collect()
    assert {r.id: r.pm for r in got} == {r.id: r.pm for r in want}


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for item, attr in edges:
        if item is None or attr is None:
            continue
        by_attr.setdefault(attr, set()).add(item)
    for items in by_attr.values():
        items = sorted(items)
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    linked = {i for items in by_attr.values() if len(items) > 1 for i in items}
    groups = {}
    for i in linked:
        groups.setdefault(find(i), set()).add(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"A{rnd.randint(0, 60):02d}", f"u{rnd.randint(0, 45)}") for _ in range(80)]
    edges += [("A99", "u999"), ("A98", None), (None, "u1")]
    df = spark.createDataFrame(edges, "item string, attr string")
    got = {r.item: (r.component, r.component_size) for r in components.item_components(df, "item", "attr").collect()}
    assert got == _union_find(edges)


def test_upsert_is_idempotent_and_order_free(spark):
    a = spark.createDataFrame([("x", 1, "a1"), ("y", 1, "a2")], "k string, seq int, val string")
    b = spark.createDataFrame([("x", 2, "b1"), ("z", 2, "b2")], "k string, seq int, val string")
    order = [F.col("seq"), F.col("val")]
    ab = loads.upsert(loads.upsert(None, a, ["k"], order), b, ["k"], order)
    ba = loads.upsert(loads.upsert(None, b, ["k"], order), a, ["k"], order)
    again = loads.upsert(ab, b, ["k"], order)
    rows = lambda df: sorted(map(tuple, df.select("k", "seq", "val").collect()))
    assert rows(ab) == rows(ba) == rows(again) == [("x", 2, "b1"), ("y", 1, "a2"), ("z", 2, "b2")]


def test_replace_file_rows_empty_landing_clears_file(spark):
    schema = "source_file string, ingested_at int, v string"
    current = spark.createDataFrame([("f1", 1, "old"), ("f2", 1, "keep")], schema)
    batch = spark.createDataFrame([], schema)
    files = spark.createDataFrame([("f1", 2)], "source_file string, ingested_at int")
    got = loads.replace_file_rows(current, batch, files).collect()
    assert [tuple(r) for r in got] == [("f2", 1, "keep")]
    stale = spark.createDataFrame([("f2", 0, "stale")], schema)
    stale_files = spark.createDataFrame([("f2", 0)], "source_file string, ingested_at int")
    assert sorted(map(tuple, loads.replace_file_rows(current, stale, stale_files).collect())) == sorted(
        map(tuple, current.collect())
    )


def test_snapshot_versions_ignore_unfinished_writes(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-snap-", dir="/tmp"), "t")
    assert loads.read_current(spark, table) is None
    first, rows = loads.write_version(spark.range(3), table)
    assert rows == 3 and loads.current_version_path(spark, table) == first
    os.makedirs(os.path.join(table, "v=0000000099"))  # a write that never committed
    assert loads.read_current(spark, table).count() == 3
    second, _ = loads.write_version(spark.range(5), table)
    assert second.endswith("v=0000000100") and loads.read_current(spark, table).count() == 5


def test_components_on_a_long_chain(spark):
    edges = [(f"N{i:03d}", f"u{i}") for i in range(60)] + [(f"N{i + 1:03d}", f"u{i}") for i in range(60)]
    df = spark.createDataFrame(edges, "item string, attr string")
    got = {r.item: (r.component, r.component_size) for r in components.item_components(df, "item", "attr").collect()}
    assert got == _union_find(edges)


def test_skew_join_matches_plain_join(spark):
    from vulnlake.operators import skew

    rows = _rows(8, 500) + [(None, 1, 1, 9999, 1.0)]
    big = spark.createDataFrame(rows, SCHEMA)
    other = spark.createDataFrame(
        [(k, f"o-{k}") for k in {r[0] for r in rows if r[0]} if k != "K5"] + [(None, "null-key")], "k string, o string"
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = sorted(map(tuple, skew.skew_join(big, other, "k", how).collect()), key=repr)
        want = sorted(map(tuple, big.join(other, ["k"], how).collect()), key=repr)
        assert got == want, how
