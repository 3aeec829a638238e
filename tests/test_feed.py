"""Change feed: edge cases and a property test against a sequential row-by-row model."""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators.feed import (
    apply_effects,
    audit_log,
    classified_changes,
    net_effects,
    resolve,
    rotate_targets,
)
from tablewright.plans.products import apply_feed, apply_feed_in_batches
from tablewright.session import new_run_dir
from tablewright.sources import REPLACE, SnapshotStore
from tablewright.tables import PRODUCTS_SCHEMA

CHANGES_SCHEMA = "seq long, name string, method string, param string"
TRUE = {"true", "t", "tr", "tru", "yes", "ye", "y", "on", "1"}
FALSE = {"false", "f", "fa", "fal", "fals", "no", "n", "off", "of", "0"}


def _products(spark, rows):
    return spark.createDataFrame(rows, PRODUCTS_SCHEMA)


def _state(spark, products, changes, partitions=3):
    p = _products(spark, products)
    c = spark.createDataFrame(changes, CHANGES_SCHEMA).repartition(partitions)
    return {r["id"]: r for r in apply_effects(p, net_effects(classified_changes(c, p))).collect()}


def _product(i, name, price="10", quantity=5, available=True):
    return (i, name, Decimal(price), quantity, "City", available, 100 + i)


def test_price_abs_adds_signed_amount(spark):
    state = _state(spark, [_product(1, "Lamp")], [(1, "lamp", "price_abs", "-25")])
    assert state[1]["price"] == Decimal("-15")


def test_quantity_sub_negative_raises_stock(spark):
    state = _state(spark, [_product(1, "Lamp")], [(1, "Lamp", "quantity_sub", "-3")])
    assert state[1]["quantity"] == 8


def test_last_available_wins_under_any_partitioning(spark):
    changes = [(1, "Lamp", "available", "true"), (2, "Lamp", "available", "f"),
               (3, "Lamp", "price_abs", "1")]
    for parts in (1, 2, 3):
        assert _state(spark, [_product(1, "Lamp", available=None)], changes, parts)[1]["is_available"] is False


def test_shared_name_changes_one_product(spark):
    state = _state(spark, [_product(1, "Lamp"), _product(2, "LAMP"), _product(3, "Lamp ")],
                   [(1, "lAmP", "quantity_add", "4")])
    assert [state[i]["quantity"] for i in (1, 2, 3)] == [9, 5, 5]


def test_fifteen_decimals_survive(spark):
    state = _state(spark, [_product(1, "Lamp", price="1.000000000000003", quantity=6)],
                   [(1, "Lamp", "quantity_add", "1")])
    assert state[1]["price"] * state[1]["quantity"] == Decimal("7.000000000000021")


def test_outcomes_and_log(spark):
    p = _products(spark, [_product(1, "Lamp")])
    c = spark.createDataFrame(
        [(1, "Lamp", "discount", None), (2, "Nothing", "price_abs", "1"), (3, "Lamp", "quantity_add", "1.5"),
         (4, "Lamp", "quantity_add", ""), (5, None, "price_abs", "1"), (6, "Lamp", "price_abs", "x" * 300),
         (7, "Lamp", "available", "on")],
        CHANGES_SCHEMA,
    )
    kinds = {r["seq"]: (r["outcome"], r["reason"]) for r in classified_changes(c, p).collect()}
    assert kinds == {
        1: ("no_effect", None), 2: ("unmatched", None), 3: ("bad", "unparseable"),
        4: ("bad", "unparseable"), 5: ("unmatched", None), 6: ("bad", "too_long"), 7: ("applied", None),
    }
    log = audit_log(classified_changes(c, p)).orderBy("id").collect()
    assert [(r["id"], r["seq"], r["update_method"]) for r in log] == [(1, 1, "discount"), (2, 7, "available")]


def test_rotate_spreads_changes_in_turn(spark):
    p = _products(spark, [_product(1, "Lamp"), _product(2, "lamp"), _product(5, "Desk")])
    c = spark.createDataFrame([(s, "LAMP", "quantity_add", "1") for s in range(1, 6)], CHANGES_SCHEMA)
    state = {r["id"]: r["quantity"] for r in apply_effects(p, net_effects(rotate_targets(classified_changes(c, p), p))).collect()}
    assert state == {1: 8, 2: 7, 5: 5}


# -- property test --------------------------------------------------------------------------

DECIMAL = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def sequential(products, changes):
    """Apply changes one at a time in seq order, the way a row-by-row loop would."""
    state = {p[0]: list(p) for p in products}
    ids = sorted(state)
    for seq, name, method, param in sorted(changes):
        if name is None:
            continue
        hits = [i for i in ids if state[i][1] is not None and state[i][1].lower() == name.lower()]
        if not hits:
            continue
        row = state[hits[0]]
        text = param.strip() if param is not None else None
        if param is not None and len(param) > 255:
            continue
        if method == "price_abs":
            if text is None or not DECIMAL.match(text):
                continue
            row[2] = None if row[2] is None else row[2] + Decimal(text)
        elif method in ("quantity_add", "quantity_sub"):
            if text is None or not INTEGER.match(text) or not -2**31 <= int(text) < 2**31:
                continue
            delta = int(text) if method == "quantity_add" else -int(text)
            row[3] = None if row[3] is None else row[3] + delta
        elif method == "available":
            word = text.lower() if text is not None else None
            if word in TRUE:
                row[5] = True
            elif word in FALSE:
                row[5] = False
    return {i: tuple(r) for i, r in state.items()}


names = st.sampled_from(["Lamp", "lamp", "LAMP", "Desk", "desk ", "Chair", None])
params = st.sampled_from(["1", "-2", " 3 ", "1.5", "-0.25", "ten", "", None, "true", "F", "yes", "off", "maybe"])
methods = st.sampled_from(["price_abs", "quantity_add", "quantity_sub", "available", "discount"])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    product_names=st.lists(names, min_size=1, max_size=6),
    feed=st.lists(st.tuples(names, methods, params), max_size=25),
    partitions=st.integers(1, 4),
)
def test_grouped_feed_equals_sequential_model(spark, product_names, feed, partitions):
    products = [(i + 1, n, Decimal("10.5") if i % 3 else None, 5 + i, "C", None, i) for i, n in enumerate(product_names)]
    changes = [(seq + 1, n, m, p) for seq, (n, m, p) in enumerate(feed)]
    want = sequential(products, changes)
    got = _state(spark, products, changes, partitions)
    assert {i: tuple(r) for i, r in got.items()} == want


def test_batches_and_restart_equal_one_pass(spark):
    products = [_product(i, n) for i, n in enumerate(["Lamp", "Desk", "lamp", "Chair"], start=1)]
    changes = [(s, ["LAMP", "desk", "Chair", "nope"][s % 4], ["price_abs", "quantity_add", "available", "quantity_sub"][s % 3],
                ["1.25", "2", "no", "-1"][s % 4]) for s in range(1, 41)]
    p = _products(spark, products)
    c = spark.createDataFrame(changes, CHANGES_SCHEMA)
    one_pass = sorted(apply_effects(p, net_effects(classified_changes(c, p))).collect())
    for cuts in ([40], [10, 20, 30, 40], list(range(1, 41))[::3] + [40]):
        root = new_run_dir(spark, "test-batches")
        assert sorted(apply_feed_in_batches(spark, p, c, root, cuts, compact_every=3).collect()) == one_pass
    root = new_run_dir(spark, "test-restart")
    # Later runs cut the feed elsewhere, see more changes, and follow a report export.
    apply_feed_in_batches(spark, p, c.where("seq <= 25"), root, [10])
    store = SnapshotStore(spark, root)
    store.commit({"report": (REPLACE, store.stage("report", p))})
    apply_feed_in_batches(spark, p, c, root, [7, 25])
    assert sorted(apply_feed_in_batches(spark, p, c, root, [40]).collect()) == one_pass
    log = SnapshotStore(spark, root).read("updates").collect()
    assert sorted(r["id"] for r in log) == list(range(1, len(log) + 1))
    assert len({r["seq"] for r in log}) == len(log)


def test_whole_feed_applied_again_logs_each_change_once(spark):
    p = _products(spark, [_product(i, n) for i, n in enumerate(["Lamp", "Desk"], start=1)])
    c = spark.createDataFrame([(s, "lamp", "quantity_add", "1") for s in range(1, 9)], CHANGES_SCHEMA)
    root = new_run_dir(spark, "test-rerun")
    apply_feed(spark, p, c.where("seq <= 5"), root)
    apply_feed(spark, p, c, root)
    out = apply_feed(spark, p, c, root)
    assert sorted(out["products"].collect()) == sorted(apply_effects(p, net_effects(classified_changes(c, p))).collect())
    assert sorted((r["id"], r["seq"]) for r in out["updates"].collect()) == [(s, s) for s in range(1, 9)]


def test_hot_name_is_split_when_the_index_is_shuffled(spark):
    settings_now = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings_now}
    try:
        for k, v in settings_now.items():
            spark.conf.set(k, v)
        p = _products(spark, [_product(i, f"P{i}") for i in range(1, 200)])
        names = F.when(F.col("id") % 2 == 0, F.lit("p7")).otherwise(F.concat(F.lit("p"), F.col("id") % 199))
        c = spark.range(0, 40_000, 1, 8).select(
            F.col("id").alias("seq"), names.alias("name"), F.lit("price_abs").alias("method"),
            F.sha2(F.col("id").cast("string"), 256).alias("param"),
        )
        joined = resolve(c, p)
        joined.write.format("noop").mode("overwrite").save()
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
