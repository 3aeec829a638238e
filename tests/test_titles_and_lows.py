"""Title repair against brute-force edit distances, and new lows however the stream is cut."""

from __future__ import annotations

import random

import pytest

from tablewright.operators import near_pairs
from tablewright.plans.offers import OFFERS_NEW_LOWS_SQL, title_repair
from tablewright.session import new_run_dir
from tablewright.streaming import new_lows_stream
from tests.conftest import assert_same, data_dir, duck

OFFERS = "id BIGINT, title STRING, price DECIMAL(18,2), place STRING, date_text STRING"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randint(0, len(text))
        text = text[:at] + rng.choice(["", "ж", "a"]) + text[at + rng.randint(0, 1) :]
    return text


@pytest.fixture(scope="module")
def texts():
    """Made-up titles of every length around the border between short and long ones."""
    rng = random.Random(31)
    some = ["".join(rng.choices("abж ", k=n)) for n in [0, 1, 2, 3, 4, 5, 8, *range(36, 48), 90, 300] for _ in range(3)]
    return sorted(set(some)), sorted({edited(rng, t, rng.randint(0, 3)) for t in some * 2})


def test_near_pairs_equal_brute_force(spark, texts):
    listed, asked = texts
    got = near_pairs(
        spark.createDataFrame([(t,) for t in asked], "a STRING"), spark.createDataFrame([(t,) for t in listed], "b STRING")
    )
    want = {(a, b, d) for a in asked for b in listed if abs(len(a) - len(b)) <= 2 and (d := distance(a, b)) <= 2}
    assert {tuple(r) for r in got.collect()} == want and len(want) > 50


def test_the_many_keys_of_titles_are_never_broadcast(spark, capsys):
    near_pairs(spark.createDataFrame([("ab",)], "a STRING"), spark.createDataFrame([("abc",)], "b STRING")).explain()
    assert "SortMergeJoin [key" in capsys.readouterr().out


def test_titles_are_repaired(spark, texts):
    listed, asked = texts
    listed, asked = [t.capitalize() for t in listed] + ["Same", "SAME", None], [*asked, " same ", "Same", None]
    books = spark.createDataFrame([(t,) for t in listed] * 2, "title STRING")
    offers = spark.createDataFrame([(t,) for t in asked] * 3, "title STRING")
    norm = lambda t: t.lower().strip(" ")
    want = set()
    for title in {*asked} - {*listed}:
        near = min((distance(norm(title), norm(b)), b) for b in listed if b is not None)
        want.add((title, 3, near[1], near[0]) if near[0] <= 2 else (title, 3, None, None))
    assert {tuple(r) for r in title_repair(books, offers).collect()} == want


def _files(spark, raw, cuts):
    source, low = new_run_dir(spark, "test-lows-source"), -1
    for i, high in enumerate(cuts):
        raw.where((raw["id"] > low) & (raw["id"] <= high)).coalesce(1).write.parquet(f"{source}/s{i:03d}")
        low = high
    return f"{source}/s*/*.parquet"


def test_new_lows_do_not_depend_on_the_batches(spark):
    base = data_dir("odd")
    raw = spark.read.parquet(f"{base}/book_offers.parquet")
    top = raw.agg({"id": "max"}).first()[0]
    for cuts in ([top], [top // 9, top // 3, top // 2, top]):
        found = new_lows_stream(spark, _files(spark, raw, cuts), OFFERS, new_run_dir(spark, "test-lows"), compact_every=2)
        assert_same(found, duck(base), OFFERS_NEW_LOWS_SQL)


def test_new_lows_go_on_after_a_restart(spark):
    rows = [(i, "t", p, None, "1.1.2020") for i, p in enumerate([9, 9, 7, 8, 7, 5, 6, 4])]
    raw, root = spark.createDataFrame(rows, "id BIGINT, title STRING, price INT, place STRING, date_text STRING"), new_run_dir(spark, "test-lows")
    raw = raw.withColumn("price", raw["price"].cast("decimal(18,2)"))
    source = new_run_dir(spark, "test-lows-source")
    for i, where in enumerate(["id < 5", "id >= 5"]):
        raw.where(where).coalesce(1).write.parquet(f"{source}/s{i}")
        found = new_lows_stream(spark, f"{source}/s*/*.parquet", OFFERS, root)
        new_lows_stream(spark, f"{source}/s*/*.parquet", OFFERS, root)
    assert sorted((r["id"], int(r["previous_low"])) for r in found.collect()) == [(2, 9), (5, 7), (7, 5)]
