"""Jobs that store tables: reruns, quarantines, side reports and exports."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tablewright.plans import books, music, offers, passengers, products
from tablewright.session import new_run_dir
from tablewright.sources import SnapshotStore, read_lines
from tests.conftest import data_dir


def test_books_rerun_stores_rows_once_and_exports(spark):
    base = data_dir("sf0.001")
    rows = books.books(spark, base)
    root = new_run_dir(spark, "test-books-job")
    books.load_and_report(spark, rows, root)
    stored = books.load_and_report(spark, rows, root)
    assert stored.count() == rows.count()
    store = SnapshotStore(spark, root)
    summary = json.loads(read_lines(store, "books_page_summary").first()["line"])
    assert list(summary) == ["sum", "min", "max", "average"]
    assert read_lines(store, "books_shortest").count() == 18


def test_offer_load_quarantines_bad_dates(spark):
    base = data_dir("odd")
    raw = offers.raw_offers(spark, base)
    root = new_run_dir(spark, "test-offers-job")
    stored = offers.load_and_report(spark, raw, books.books(spark, base), root)
    quarantined = SnapshotStore(spark, root).read("offers_quarantine")
    assert stored.count() + quarantined.count() == raw.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    header = spark.read.text(SnapshotStore(spark, root).paths("prices_by_genre")).first()["value"]
    assert header == "genre,avg_price,max_rating,pair_count"


def test_track_load_reports_rejects(spark):
    base = data_dir("odd")
    root = new_run_dir(spark, "test-music-job")
    table = music.load_and_report(spark, music.raw_tracks(spark, base), root)
    rejects = SnapshotStore(spark, root).read("music_rejects")
    assert table.count() + rejects.count() == music.raw_tracks(spark, base).count()
    assert rejects.where(F.size("missing") == 0).count() == 0


def test_feed_job_commits_state_log_and_reports_together(spark):
    base = data_dir("sf0.001")
    root = new_run_dir(spark, "test-feed-job")
    out = products.apply_feed(spark, products.catalogue(spark, base), products.feed(spark, base), root)
    store = SnapshotStore(spark, root)
    first = [r for r in store.records() if r[1] in ("products", "updates")]
    assert len({r[0] for r in first}) == 1  # one version holds both
    feed_rows = products.feed(spark, base).count()
    assert out["updates"].count() + out["unmatched"].count() + out["bad"].count() == feed_rows
    assert sorted(r["id"] for r in out["updates"].collect()) == list(range(1, out["updates"].count() + 1))


def test_passenger_load_quarantines_clashing_ids(spark):
    base = data_dir("odd")
    raw = passengers.raw_training(spark, base)
    root = new_run_dir(spark, "test-passenger-job")
    stored = passengers.load_and_report(
        spark, raw, passengers.passengers_test_table(spark, base), passengers.baseline(spark, base), root
    )
    store = SnapshotStore(spark, root)
    quarantined = store.read("train_quarantine")
    assert stored.groupBy("passenger_id").count().where("count > 1").count() == 0
    clashing = {r[0] for r in quarantined.select("passenger_id").distinct().collect()}
    assert clashing.isdisjoint({r[0] for r in stored.select("passenger_id").collect()})
    assert stored.count() + len(clashing) == raw.select("passenger_id").distinct().count()
    assert store.read("baseline_orphans").where(F.col("problem") != "orphan").count() == 0
    assert read_lines(store, "passengers_outcome_by_sex").count() > 0
