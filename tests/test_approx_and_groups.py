"""Queries without an SQL statement, checked against brute-force computations in Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tablewright.plans import models, music, offers, passengers
from tablewright.sources import SnapshotStore
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _rank_ok(sorted_values, value, q):
    """Is some rank of ``value`` within q*n +- max(1, 0.01*n)?"""
    n = len(sorted_values)
    slack = max(1.0, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and any(abs(r - q * n) <= slack for r in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_titles_within_five_percent(spark, scale):
    base = data_dir(scale)
    rows = offers.raw_offers(spark, base).select("place", "title").collect()
    titles, counts = defaultdict(set), Counter()
    for place, title in rows:
        counts[place] += 1
        if title is not None:
            titles[place].add(title)
    for r in offers.offers_distinct_titles_approx(spark, base).collect():
        assert r["offers"] == counts[r["place"]]
        exact = len(titles[r["place"]])
        assert abs(r["distinct_titles"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_median_price_rank(spark, scale):
    base = data_dir(scale)
    prices = defaultdict(list)
    for place, price in offers.raw_offers(spark, base).select("place", "price").collect():
        if price is not None:
            prices[place].append(price)
    got = offers.offers_median_price_approx(spark, base).collect()
    assert {r["place"] for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r["place"]])
        assert r["priced"] == len(values)
        assert _rank_ok(values, r["median_price"], 0.5)


@pytest.mark.parametrize("scale", SCALES)
def test_duration_quantile_ranks(spark, scale):
    base = data_dir(scale)
    accepted = music.split_tracks(music.raw_tracks(spark, base))[0]
    durations = defaultdict(list)
    for year, d in accepted.select("year", "duration_ms").collect():
        if year is not None and d is not None:
            durations[year].append(d)
    got = music.music_duration_quantiles_approx(spark, base).collect()
    assert {r["year"] for r in got} == set(durations)
    for r in got:
        values = sorted(durations[r["year"]])
        assert r["tracks"] == len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values, r[col], q), (r["year"], col)


def test_parties_and_survival_by_size(spark):
    base = data_dir("odd")
    train = passengers.training(spark, base)
    test = passengers.passengers_test_table(spark, base)
    people = train.select("passenger_id", "ticket", "cabin").union(
        test.select("passenger_id", "ticket", "cabin")).collect()
    parent = {p: p for p, _, _ in people}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for pid, ticket, cabin in people:
        for key in (("ticket", ticket), ("cabin", cabin)):
            if key[1] is None:
                continue
            if key in seen:
                a, b = find(pid), find(seen[key])
                parent[max(a, b)] = min(a, b)
            else:
                seen[key] = pid
    root = {p: find(p) for p in parent}
    size = Counter(root.values())
    got = {r["passenger_id"]: (r["group_id"], r["group_size"])
           for r in passengers.passenger_family_groups(spark, base).collect()}
    assert got == {p: (root[p], size[root[p]]) for p in parent}
    by_size = defaultdict(lambda: [0, 0])
    for pid, survived in train.select("passenger_id", "survived").collect():
        by_size[size[root[pid]]][0] += 1
        by_size[size[root[pid]]][1] += survived == 1
    for r in passengers.survival_by_group_size(spark, base).collect():
        n, s = by_size[r["group_size"]]
        assert (r["passengers"], r["survivors"]) == (n, s)
        assert math.isclose(r["rate"], s / n)


def test_agreement_rows_are_consistent(spark):
    rows = models.baseline_vs_model_agreement(spark, data_dir("sf0.01")).collect()
    overall = [r for r in rows if r["scope"] == "all"]
    assert len(overall) == 1
    parts = [r for r in rows if r["scope"] == "sex"]
    assert sum(r["compared"] for r in parts) == overall[0]["compared"]
    assert sum(r["agree"] for r in parts) == overall[0]["agree"]
    assert all(0 <= r["agreement"] <= 1 for r in rows)


@pytest.mark.parametrize("chunk_rows", [1, 2, 5, 1_000_000])
def test_title_pairs_match_a_nested_loop(spark, chunk_rows):
    books_rows = [("A",), ("A",), ("a",), (" A",), (None,), ("B",), ("C",), ("A",)]
    offer_rows = [("A", 1.0), ("A", None), ("A", 3.0), ("a", 2.0), (None, 4.0), ("B", 5.0), ("D", 6.0)]
    books_df = spark.createDataFrame(books_rows, "title string")
    offers_df = spark.createDataFrame(offer_rows, "title string, price double")
    expected = Counter(
        (b, o) for (b,) in books_rows for (o, _) in offer_rows if b is not None and b == o
    )
    got = Counter(
        (r["book_title"], r["offer_title"])
        for r in offers.title_pairs(books_df, offers_df, chunk_rows=chunk_rows).collect()
    )
    assert got == expected
    assert sum(got.values()) == 3 * 3 + 1 + 1


def test_offer_reports_share_one_grouping_of_the_offers(spark, tmp_path, monkeypatch):
    books_df = spark.createDataFrame([("A", "x", 1990, 4.0), ("A", "y", None, None), (None, "x", 1980, 5.0)],
                                     "title string, genre string, published_year int, rating float")
    raw = spark.createDataFrame(
        [(1, "A", "2.50", "1.2.2020"), (2, "A", None, "2.2.2020"), (3, None, "9.00", "2.2.2020"), (4, "A", "7.00", "no date")],
        "id long, title string, price string, date_text string",
    ).selectExpr("id", "title", "cast(price as decimal(18,2)) price", "'here' place", "date_text")
    grouped, plain = [], offers.title_totals
    monkeypatch.setattr(offers, "title_totals", lambda df: grouped.append(df) or plain(df))
    offers.load_and_report(spark, raw, books_df, str(tmp_path))
    assert len(grouped) == 1
    store = SnapshotStore(spark, str(tmp_path))
    report = lambda name: sorted(map(tuple, spark.read.csv(store.paths(name), header=True).collect()), key=str)
    assert report("prices_title_pairs") == [("A", "A")] * 4
    assert report("prices_by_genre") == [("x", "2.5", "4.0", "2"), ("y", "2.5", None, "2")]
    assert report("prices_oldest_books") == [("A", "1990")] * 2 + [("A", None)] * 2
