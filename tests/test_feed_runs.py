"""Whole and batched runs of the change feed continue each other under one root."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tablewright.plans import products as plans
from tablewright.operators.feed import apply_effects, classified_changes, net_effects
from tablewright.session import new_run_dir
from tablewright.sources import SnapshotStore
from tests.conftest import data_dir, rows_of

LOG = "id BIGINT, product_id BIGINT, update_method STRING, update_param STRING, seq BIGINT"


@pytest.mark.parametrize("runs", ["bw", "wb", "bwb", "wbbw"])
def test_mixed_runs_give_the_one_pass_state_and_log(spark, runs):
    base = data_dir("odd")
    products, changes = plans.catalogue(spark, base), plans.feed(spark, base)
    whole = new_run_dir(spark, "test-one-pass")
    want = plans.apply_feed(spark, products, changes, whole)
    root, cuts = new_run_dir(spark, "test-mixed"), plans.seq_cuts(changes, len(runs))
    for kind, upper in zip(runs, cuts, strict=True):
        so_far = changes.where(changes["seq"] <= upper)
        if kind == "w":
            got = plans.apply_feed(spark, products, so_far, root)["products"]
        else:
            got = plans.apply_feed_in_batches(spark, products, so_far, root, [upper])
    assert rows_of(got) == rows_of(want["products"])
    assert rows_of(SnapshotStore(spark, root).read("updates", LOG)) == rows_of(want["updates"])


def test_an_overflowing_quantity_names_its_product(spark):
    products = spark.createDataFrame(
        [(41, "a", 1, 2_000_000_000, None, None, None), (42, "b", 1, None, None, None, None)],
        "id BIGINT, name STRING, price INT, quantity INT, from_city STRING, is_available BOOLEAN, views INT",
    ).withColumn("price", plans.F.col("price").cast("decimal(27,15)"))
    changes = spark.createDataFrame(
        [(1, "a", "quantity_add", "2000000000"), (2, "b", "quantity_add", "5")], "seq BIGINT, name STRING, method STRING, param STRING"
    )
    state = apply_effects(products, net_effects(classified_changes(changes, products)))
    assert state.where("id = 42").first()["quantity"] is None
    with pytest.raises(PySparkException, match="product 41"):
        state.collect()
