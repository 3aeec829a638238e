"""Deliveries appended under a primary key, and quarantined offers stored by a second date form."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.plans.offer_files import load_offer_slice, replay_quarantine
from tablewright.session import new_run_dir
from tablewright.sources import SnapshotStore, append_new_keys, folders_with_keys
from tests.conftest import rows_of

COLUMNS = "id BIGINT, name STRING"


def outcomes(store: SnapshotStore) -> dict:
    refused = store.read("people_refused").collect()
    return {(r["id"], r["name"]): "stored" for r in store.read("people").collect()} | {
        (r["id"], r["name"]): r["outcome"] for r in refused
    }


def test_stored_keys_are_refused(spark):
    root = new_run_dir(spark, "test-keyed")
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, None)], COLUMNS)
    second = spark.createDataFrame([(1, "z"), (2, "e"), (3, None), (4, "f")], COLUMNS)
    append_new_keys(SnapshotStore(spark, root), "people", first, "id", "monday")
    SnapshotStore(spark, root).stage("people", second)  # a load that stopped before its commit
    for _ in range(2):
        append_new_keys(SnapshotStore(spark, root), "people", second, "id", "tuesday")
        append_new_keys(SnapshotStore(spark, root), "people", first, "id", "monday")
    store = SnapshotStore(spark, root)
    assert store.latest_version() == 2
    assert rows_of(store.read("people")) == {(1, "a"): 1, (3, None): 1, (2, "e"): 1, (4, "f"): 1}
    assert rows_of(store.read("people_refused")) == {
        (2, "b", "repeated_id"): 1, (2, "c", "repeated_id"): 1, (None, "d", "missing_id"): 1,
        (1, "z", "already_stored"): 1, (3, None, "already_stored"): 1,
    }


def test_only_folders_that_may_hold_a_key_are_read(spark):
    store = SnapshotStore(spark, new_run_dir(spark, "test-keyed"))
    people = lambda low, high: spark.range(low, high).selectExpr("id", "CAST(id AS STRING) AS name")
    for low in (0, 100, 200):
        append_new_keys(store, "people", people(low, low + 100), "id", f"from {low}")
    append_new_keys(store, "people", spark.createDataFrame([], COLUMNS), "id", "nobody")
    first, second, third, nobody = store.paths("people")
    assert folders_with_keys(store, "people", 99, 100) == [first, second, nobody]
    assert folders_with_keys(store, "people", 250, 900) == [third, nobody]
    append_new_keys(store, "people", people(290, 310), "id", "overlap")
    assert store.read("people").count() == 310 and store.read("people_refused").count() == 10
    store.compact("people")
    append_new_keys(store, "people", people(305, 315), "id", "after compaction")
    assert store.read("people").count() == 315


def test_replayed_offers_are_stored_once(spark):
    # Made-up offers: good dates of both forms, no such day, none at all.
    dates = ["1.2.2020", "2021-03-04", "2021-02-30", None, "2021-3-4", "2020-02-29\n"]
    rows = [(i, "t", None, "p", d) for i, d in enumerate(dates)]
    raw = spark.createDataFrame(rows, "id BIGINT, title STRING, price DECIMAL(18,2), place STRING, date_text STRING")
    root = new_run_dir(spark, "test-replay")
    load_offer_slice(spark, root, raw)
    want = dict(enumerate(["stored", "replayed", "quarantined", "quarantined", "quarantined", "quarantined"]))
    for _ in range(2):
        found = replay_quarantine(spark, root).collect()
        assert len(found) == len(rows) and {r["id"]: r["status"] for r in found} == want
        load_offer_slice(spark, root, raw)  # the same slice again: replayed offers stay out of the quarantine
    assert {r["date_text"] for r in SnapshotStore(spark, root).read("offers_quarantine").collect()} == {*dates[2:]}


def test_offer_slices_open_only_folders_that_may_hold_their_ids(spark):
    root = new_run_dir(spark, "test-offer-ranges")
    raw = spark.createDataFrame(
        [(i, "t", 1, "web", "1.1.2020" if i % 3 else "?") for i in range(1, 21)],
        "id long, title string, price int, place string, date_text string",
    ).withColumn("price", F.col("price").cast("decimal(18,2)"))
    load_offer_slice(spark, root, raw.where("id <= 10"))
    for table in ("books_prices", "offers_quarantine"):
        assert folders_with_keys(SnapshotStore(spark, root), table, 11, 20) == []
        assert len(folders_with_keys(SnapshotStore(spark, root), table, 10, 20)) == 1
    load_offer_slice(spark, root, raw.where("id > 5"))  # overlaps the first
    stored = SnapshotStore(spark, root).read("books_prices").unionByName(
        SnapshotStore(spark, root).read("offers_quarantine"), allowMissingColumns=True
    )
    assert sorted(r["id"] for r in stored.select("id").collect()) == list(range(1, 21))
