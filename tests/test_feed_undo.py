"""A stretch of the change feed taken back leaves the state that the feed without it gives."""

from __future__ import annotations

import pytest

from tablewright.plans import products as plans
from tablewright.plans.feed_undo import PRODUCTS_FEED_UNDO_SQL, products_feed_undo, undo_stretch
from tablewright.session import new_run_dir
from tablewright.sources import SnapshotStore
from tests.conftest import assert_same, data_dir, duck, rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrections_match_sql(spark, scale):
    assert_same(products_feed_undo(spark, data_dir(scale)), duck(data_dir(scale)), PRODUCTS_FEED_UNDO_SQL)


def test_state_equals_the_feed_without_the_stretch(spark):
    base = data_dir("odd")
    products, changes = plans.catalogue(spark, base), plans.feed(spark, base)
    a, b, c, d, top = plans.seq_cuts(changes, 5)
    root = new_run_dir(spark, "test-undo")
    plans.apply_feed_in_batches(spark, products, changes, root, [b, d])
    state = lambda: rows_of(plans.stored_state(SnapshotStore(spark, root), products))
    without = lambda low, high, upto: rows_of(
        plans.state_after(products, changes.where(f"seq <= {upto} AND NOT seq BETWEEN {low} AND {high}"))
    )
    assert undo_stretch(spark, products, changes, root, a, b).count() > 0
    assert state() == without(a, b, d)
    assert undo_stretch(spark, products, changes, root, a, b).count() == 0
    assert state() == without(a, b, d)
    undo_stretch(spark, products, changes, root, b - 1, c)  # overlaps the first stretch
    assert state() == without(a, c, d)
    plans.apply_feed(spark, products, changes, root)  # the feed goes on
    assert state() == without(a, c, top)
