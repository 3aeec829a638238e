"""Key, reference and length checks; connected components against union-find."""

from __future__ import annotations

import random

from tablewright.operators import (
    connected_components,
    duplicate_keys,
    missing_references,
    overlong_text,
    unique_by_key,
)
from tablewright.plans.passengers import survival_by_party_size


def test_unique_by_key_quarantines_clashes(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None), (3, None), (4, "d")]
    df = spark.createDataFrame(rows, "k long, v string")
    kept, quarantined = unique_by_key(df, "k", ["k", "v"])
    assert sorted(kept.collect()) == [(1, "a"), (3, None), (4, "d")]
    assert sorted((r["k"], r["v"]) for r in quarantined.collect()) == [(2, "b"), (2, "c")]


def test_duplicate_keys_counts_rows_and_variants(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (2, "c"), (3, "x"), (None, "n"), (None, "m")]
    got = {r["k"]: (r["rows"], r["distinct_rows"]) for r in duplicate_keys(spark.createDataFrame(rows, "k long, v string"), "k").collect()}
    assert got == {1: (2, 1), 2: (3, 2), None: (2, 2)}


def test_missing_references_ignores_null_child_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (9,)], "k long")
    parent = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    assert [r["k"] for r in missing_references(child, parent, "k").collect()] == [9]


def test_overlong_text_counts_characters(spark):
    df = spark.createDataFrame([(1, "Ёжик", "ab"), (2, "abcde", None), (2, "abcde", None)], "id long, a string, b string")
    got = sorted(overlong_text(df, "t", "id", {"a": 4, "b": 1}).collect())
    assert got == [("t", 1, "b", 2), ("t", 2, "a", 5), ("t", 2, "a", 5)]


def test_overlong_text_reads_its_rows_once(spark):
    df = spark.createDataFrame([(None, "abcde", "ab"), (1, None, None), (2, "", "b")], "id long, a string, b string")
    found = overlong_text(df, "t", "id", {"a": 4, "b": 1})
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(None, "a", 5), (None, "b", 2)]
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for node, value in links:
        if value is None:
            continue
        if value in first:
            a, b = find(node), find(first[value])
            parent[max(a, b)] = min(a, b)
        else:
            first[value] = node
    return {n: find(n) for n in nodes}


def test_components_equal_union_find(spark):
    rnd = random.Random(4)
    nodes = list(range(1, 400))
    # A long chain plus random shared values, one of them shared by a third of the nodes.
    links = [(n, f"chain{n // 2}") for n in nodes] + [(n, f"chain{(n + 1) // 2}") for n in nodes[:60]]
    links += [(n, "hot") for n in nodes if n % 3 == 0] + [(n, rnd.choice([None, f"v{rnd.randint(0, 90)}"])) for n in nodes]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(links, "node long, value string"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == _union_find(nodes, links)


def test_long_chain_converges(spark):
    # Node i shares a value with node i + 1, so the smallest id is 600 links away from the end.
    nodes = list(range(1, 602))
    links = [(n, f"c{n}") for n in nodes] + [(n + 1, f"c{n}") for n in nodes[:-1]]
    got = connected_components(
        spark.createDataFrame([(n,) for n in reversed(nodes)], "node long"),
        spark.createDataFrame(links, "node long, value string"),
    )
    assert {r["component"] for r in got.collect()} == {1}


def test_graphs_too_large_to_broadcast_get_the_same_labels(spark):
    nodes = list(range(1, 41))
    links = [(n, f"v{n % 7}") for n in nodes if n % 3] + [(n, f"w{n // 9}") for n in nodes if n % 2]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(links, "node long, value string"),
        broadcast_rows=0,
    )
    assert {r["node"]: r["component"] for r in got.collect()} == _union_find(nodes, links)


def test_large_graphs_and_party_sizes_broadcast_nothing(spark):
    nodes = list(range(1, 41))
    people = spark.createDataFrame([(n, n % 2) for n in nodes], "passenger_id long, survived int")
    links = spark.createDataFrame([(n, f"v{n // 4}") for n in nodes], "node long, value string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast is an error
    try:
        parties = connected_components(people.select(people.passenger_id.alias("node")), links, broadcast_rows=0)
        sizes = parties.groupBy("component").count().withColumnRenamed("count", "group_size")
        parties = parties.join(sizes.hint("merge"), "component").withColumnRenamed("node", "passenger_id")
        got = {tuple(r) for r in survival_by_party_size(people, parties).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert got == {(1, 1, 0, 0.0), (3, 3, 2, 2 / 3), (4, 36, 18, 0.5)}
