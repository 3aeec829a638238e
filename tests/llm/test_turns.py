"""Turn repair and the tree of beginnings against brute force, on small made-up conversations."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tablewright.llm import turn_repair, turn_trie
from tablewright.llm.tree_sums import subtree_sums

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, symbol STRING"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _key(row):
    return (row[1] is not None, row[1] or 0, row[2] or "", row[3] or "")


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and repaired text, from every sequence of edits with few insertions."""
    found = []

    def go(at: int, cost: int, audit: str, lines: tuple, inserted: int) -> None:
        roles = "".join(line[0] for line in lines)
        if not re.fullmatch(r"s?(ua)*u?", roles):
            return
        if at == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles):
            found.append((cost, audit, "\n".join(lines)))
        if inserted < 4:
            for role in ("user", "assistant"):
                go(at, cost + 3, audit + "I", (*lines, role + ":"), inserted + 1)
        if at == len(rows):
            return
        role, text = rows[at]
        go(at + 1, cost + 4, audit + "D", lines, inserted)
        if not WORD.search(text) or rows[at] in rows[:at]:
            return
        more = 0 if text.rstrip(" \t\n\r\x0b\x0c")[-1] in ".!?" else 3
        if role:
            go(at + 1, cost + more, audit + "K", (*lines, f"{role}:{text}"), inserted)
        for other in ("user", "assistant"):
            go(at + 1, cost + more + 3, audit + "R", (*lines, f"{other}:{text}"), inserted)

    go(0, 0, "", (), 0)
    return min(found)


def test_repairs_are_the_cheapest(spark):
    rng, rows = random.Random(8), []
    for conv in range(120):
        for turn in range(rng.randint(0, 4)):
            role = rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None, ""])
            text = rng.choice(["One.", "Two!", "cut", " ", "", None, "a\nb. \n", "x."])
            rows.append((conv, None if rng.random() < 0.1 else turn * rng.choice([1, 2]), role, text, "x"))
    rows += [(None, 1, "user", "no conversation.", None)]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.range(120).withColumnRenamed("id", "conv_id")
    got = {r["conv_id"]: r.asDict() for r in turn_repair.repair(turns, ids).collect()}
    assert set(got) == set(range(120))
    for conv in range(120):
        mine = sorted((r for r in rows if r[0] == conv), key=_key)
        plain = [(" " if r[2] is None else r[2], " " if r[3] is None else r[3]) for r in mine]
        cost, audit, text = cheapest(plain)
        row = got[conv]
        assert (row["cost"], row["audit"]) == (cost, audit), plain
        assert row["repaired_sha256"] == sha256(text.encode()).hexdigest()
        numbers = {r[1] for r in mine} - {None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        order = [a[0][:1] + b[0][:1] for a, b in zip(plain, plain[1:])]
        assert row["illegal"] == sum(x not in ("su", "ua", "au") for x in order)
        assert row["blank"] == sum(not WORD.search(t) for _, t in plain)


def test_a_long_conversation_passes_in_batches(spark):
    rng = random.Random(9)
    rows = [(7, i, rng.choice(["user", "assistant"]), f"Turn {i}{rng.choice('.!,')}", None) for i in range(900)]
    rows += [(8, 0, "user", "Hi.", None), (8, 1, "assistant", "Yes.", None)]
    turns = spark.createDataFrame(rows, TURNS)
    whole = sorted(turn_repair.repair(turns).collect())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    try:
        assert sorted(turn_repair.repair(turns).collect()) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert turn_repair.repair(turns.where("false")).count() == 0


def test_repeated_stretches_share_one_rule():
    grammar = turn_repair.TurnGrammar()
    symbols = np.array([1, 2] * 512)
    first = np.arange(1024) == 0
    (matrix,) = grammar.solve(symbols, first)
    assert len(grammar.rules) == 9  # each rule doubles the stretch that a symbol stands for
    assert matrix[turn_repair.START][turn_repair.ASSISTANT][0] == 0


@pytest.mark.parametrize("shape", ["chain", "star", "random", "forest"])
def test_subtree_sums_of_any_shape(spark, shape):
    rng = random.Random(shape)
    above = {
        "chain": lambda i: i - 1 if i else None, "star": lambda i: 0 if i else None,
        "random": lambda i: rng.randrange(max(0, i - 6), i) if i else None,
        "forest": lambda i: i - 3 if i > 2 else None,
    }[shape]
    parents = [above(i) for i in range(70)]
    values = [rng.randint(0, 9) for _ in parents]
    rows = [(i, p, parents.count(i), v, 1) for i, (p, v) in enumerate(zip(parents, values, strict=True))]
    tree = spark.createDataFrame(rows, "node BIGINT, parent BIGINT, children BIGINT, value BIGINT, one BIGINT")
    want = [[v, 1] for v in values]
    for i in reversed(range(70)):
        if parents[i] is not None:
            want[parents[i]][0] += want[i][0]
            want[parents[i]][1] += want[i][1]
    got = subtree_sums(tree, ["value", "one"]).collect()
    assert sorted(tuple(r) for r in got) == [(i, *w) for i, w in enumerate(want)]


def tree_of(paths: dict[int, tuple]) -> dict:
    """The rows that ``beginnings`` should give for whole conversations."""
    nodes = {p[:d] for p in paths.values() for d in range(len(p) + 1)}
    members = {n: sorted(c for c, p in paths.items() if p[: len(n)] == n) for n in nodes}
    out = {}
    for n in nodes:
        below = [m for m in nodes if m[: len(n)] == n]
        words = lambda m: len(WORD.findall(m[-1][1])) if m else 0
        ends = ",".join(str(c) for c in members[n] if len(paths[c]) == len(n))
        out[members[n][0], len(n)] = (
            members[n[:-1]][0] if n else None, len(members[n]), sum(len(m) == len(n) + 1 for m in below),
            sum(not any(len(x) == len(m) + 1 and x[:-1] == m for x in nodes) for m in below),
            sum((len(members[m]) - 1) * words(m) for m in below), sha256(ends.encode()).hexdigest(),
        )
    return out


def test_beginnings_equal_brute_force(spark):
    rng, rows, paths = random.Random(10), [], {}
    for conv in range(60):
        path = [(rng.choice(["user", "system"]), rng.choice(["a b", "c", "", " x  y z "])) for _ in range(rng.randint(0, 6))]
        if conv % 3 == 0 and conv:
            path = list(paths[conv - 1])
        paths[conv] = tuple(path)
        rows += [(conv, 10 * i if i else None, r, t or None, "x") for i, (r, t) in enumerate(path)]
    rows += [(None, 1, "user", "no conversation", None)]
    turns, ids = spark.createDataFrame(rows, TURNS), spark.range(60).withColumnRenamed("id", "conv_id")
    got = turn_trie.beginnings(turns, ids).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == tree_of(paths)
    assert turn_trie.beginnings(turns.where("false")).count() == 0
