"""Operators checked against brute-force Python versions on rows built here."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ingot.operators.graph import connected_components
from ingot.operators.imputation import mode_by_group
from ingot.operators.joins import salted_join
from ingot.operators.keys import dense_sequence, next_in_groups, number_within_groups, surrogate_key
from ingot.operators.quality import duplicate_surplus, key_violations, null_profile, value_profile
from ingot.operators.sketches import heavy_hitters


def _skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows share one key; some keys are NULL.
        k = 0 if i % 3 == 0 else (None if i % 97 == 0 else rnd.randint(1, 200))
        rows.append((k, rnd.randint(0, 5), f"v{rnd.randint(0, 3)}"))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_sequence_is_exactly_one_to_n_in_order(spark, partitions):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k int, o int, v string")
    out = dense_sequence(df, [F.col("k").asc_nulls_first(), "o"], "seq", partitions).collect()
    seqs = sorted(r.seq for r in out)
    assert seqs == list(range(1, len(rows) + 1))
    by_seq = sorted(out, key=lambda r: r.seq)
    keys = [((r.k is not None), r.k or 0, r.o) for r in by_seq]
    assert keys == sorted(keys)


def test_surrogate_key_puts_key_first(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "id int, name string")
    out = surrogate_key(df, ["id"], "sk")
    assert out.columns == ["sk", "id", "name"]
    assert sorted((r.sk, r.id) for r in out.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_number_within_groups_matches_brute_force(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k int, o int, v string")
    out = number_within_groups(df, ["k"], [F.col("o").desc()], "n", partitions=5).collect()
    groups = defaultdict(list)
    for r in out:
        groups[r.k].append((r.n, r.o))
    for k, items in groups.items():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1)), k
        orders = [o for _, o in items]
        assert orders == sorted(orders, reverse=True), k


def test_duplicate_surplus_matches_brute_force(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "c"), (None, None), (None, None)]
    rows += [(9, "hot")] * 250
    df = spark.createDataFrame(rows, "x int, y string")
    out = Counter((r.x, r.y, r.row_num) for r in duplicate_surplus(df).collect())
    want = Counter()
    for row, n in Counter(rows).items():
        for i in range(2, n + 1):
            want[(row[0], row[1], i)] += 1
    assert out == want


def test_key_violations_and_profiles(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c"), (None, "c")], "id int, s string")
    got = {(r.id, r.row_count) for r in key_violations(df, ["id"]).collect()}
    assert got == {(1, 2), (None, 2)}
    nulls = {r.column_name: r.null_count for r in null_profile(df).collect()}
    assert nulls == {"id": 2, "s": 1}
    values = {(r.column_name, r.value): r.row_count for r in value_profile(df, ["id", "s"]).collect()}
    assert values[("id", None)] == 2 and values[("s", "c")] == 2 and values[("id", "1")] == 2


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(3)
    rows = [("hot",)] * 3000 + [("warm",)] * 150 + [(f"k{rnd.randint(0, 5000)}",) for _ in range(7000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k string").repartition(7)
    n = len(rows)
    true = Counter(r[0] for r in rows)
    out = {r.key: r.estimated_share for r in heavy_hitters(df, "k", 0.01).collect()}
    for key, count in true.items():
        if key is not None and count / n >= 0.01:
            assert key in out
    for key, share in out.items():
        assert true[key] / n >= 0.009
        assert abs(share - true[key] / n) <= 0.1 * true[key] / n


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(11)
    edges = []
    for entity in range(300):
        for _ in range(rnd.randint(0, 2)):
            edges.append((entity, f"n{rnd.randint(0, 150)}"))
    # A long chain and a value shared by many entities.
    edges += [(1000 + i, f"chain{i}") for i in range(30)] + [(1000 + i + 1, f"chain{i}") for i in range(30)]
    edges += [(e, "popular") for e in range(2000, 2100)]
    edges += [(5000, None)]
    df = spark.createDataFrame(edges, "e long, v string")
    got = {r.e: r.component for r in connected_components(df, "e", "v", entities=df).collect()}

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = defaultdict(list)
    for e, v in edges:
        find(e)
        if v is not None:
            by_value[v].append(e)
    for members in by_value.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comp_min = defaultdict(lambda: None)
    for e in parent:
        root = find(e)
        comp_min[root] = e if comp_min[root] is None else min(comp_min[root], e)
    want = {e: comp_min[find(e)] for e in parent}
    assert got == want


def test_salted_join_equals_plain_join(spark):
    rows = _skewed_rows(2000)
    big = spark.createDataFrame(rows, "k int, o int, v string")
    small = spark.createDataFrame([(k, f"name{k}") for k in range(0, 150)] + [(0, "second")], "key int, name string")
    out = salted_join(big, small, "k", "key", "left", min_share=0.05)
    plain = big.join(small, big["k"] == small["key"], "left")

    def rows_of(df):
        return Counter(tuple(r) for r in df.select("k", "o", "v", "name").collect())

    assert rows_of(out) == rows_of(plain)


def test_mode_by_group_breaks_ties_alphabetically(spark):
    df = spark.createDataFrame(
        [(1, "B"), (1, "A"), (1, "B"), (2, "Z"), (2, "Y"), (3, None), (4, "X"), (4, "X"), (4, None)],
        "g int, v string",
    )
    got = {r.g: (r.m, r.s) for r in mode_by_group(df, ["g"], "v", "m", "s").collect()}
    assert got == {1: ("B", 2), 2: ("Y", 1), 4: ("X", 2)}


def test_next_in_groups_equals_lead_window(spark):
    from pyspark.sql import Window

    rows = [(k, i, i * 10) for i, k in enumerate(([0] * 900) + [1, 1, 2, None, None] + list(range(3, 60)))]
    df = spark.createDataFrame(rows, "k int, o int, v int")
    got = {(r.k, r.o): r.nv for r in next_in_groups(df, ["k"], ["o"], "v", "nv", partitions=6).collect()}
    lead = df.withColumn("nv", F.lead("v").over(Window.partitionBy("k").orderBy("o")))
    want = {(r.k, r.o): r.nv for r in lead.collect()}
    assert got == want
