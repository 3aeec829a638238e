"""Every report with an SQL statement of its result returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from tablewright.plans import books, music, offer_files, offers, passengers, products
from tests.conftest import assert_same, data_dir, duck

# Queries that write and read back files are covered once, at one scale, to keep the run short.
SLOW = {
    "books_load_and_report", "book_offers_load_and_report", "tracks_load_and_report",
    "products_apply_feed", "products_feed_in_batches", "products_feed_restart",
    "passengers_load_and_report",
}


def _cases():
    for module in (books, offers, offer_files, music, products, passengers):
        for attr in dir(module):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[:-4].lower()
            fn = getattr(module, name, None)
            if callable(fn):
                yield name, fn, getattr(module, attr)


CASES = sorted(_cases(), key=lambda c: c[0])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, scale, name, fn, sql):
    if name in SLOW and scale != "sf0.001":
        pytest.skip("file-writing job checked at one scale")
    base = data_dir(scale)
    assert_same(fn(spark, base), duck(base), sql)


def test_every_report_function_has_sql():
    names = {c[0] for c in CASES}
    for expected in ("books_shortest", "prices_by_genre", "music_shortest", "products_stock_value",
                     "feed_audit_log", "passengers_survival_cube", "offers_late_arrivals"):
        assert expected in names
