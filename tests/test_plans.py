"""Physical plans: no Python evaluation or pair-emitting joins; filters reach the scans."""

from __future__ import annotations

import pytest

from tablewright.plans import books, music, offers, passengers, products
from tests.conftest import data_dir

QUERIES = [
    books.books_shortest, books.books_genre_decade_rollup, books.books_repeated_rows,
    offers.prices_title_pairs, offers.prices_by_genre, offers.prices_oldest_books,
    offers.offers_price_by_title, offers.titles_without_match, offers.offers_place_monthly,
    music.music_per_genre, music.music_top_artists_per_decade, music.tracks_rejected_records,
    products.products_stock_value, products.feed_net_effect, products.feed_changes_per_method,
    products.products_duplicate_names, products.feed_heavy_names_approx,
    passengers.passengers_survival_cube, passengers.passengers_duplicate_keys,
    passengers.gender_submission_orphans, passengers.passengers_overlong_text,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_stays_in_the_jvm_without_pair_joins(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan]


def test_filters_and_columns_reach_the_scan(spark):
    base = data_dir("sf0.001")
    plan = _plan(books.books_rated_shortest(spark, base))
    assert "PushedFilters: [IsNotNull(rating), GreaterThan(rating,2.0)]" in plan
    plan = _plan(passengers.passengers_first_class_by_age(spark, base))
    assert "EqualTo(pclass,1)" in plan
    plan = _plan(offers.prices_by_genre(spark, base))
    assert "ReadSchema: struct<title:string,genre:string,rating:float>" in plan
