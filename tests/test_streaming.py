"""Streaming jobs equal their batch versions, across micro-batches and restarts."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tablewright.operators.feed import apply_effects, classified_changes, net_effects
from tablewright.plans.music import split_tracks, with_music_ids
from tablewright.plans.offers import daily_figures, split_offers
from tablewright.session import new_run_dir
from tablewright.sources import SnapshotStore
from tablewright.streaming import apply_feed_stream, daily_offer_figures_stream, ingest_tracks_stream
from tablewright.tables import MUSIC_COLUMNS, PRODUCTS_SCHEMA

TRACKS = (
    "record_id long, source string, present_keys array<string>, artist string, song string, "
    "duration_ms int, year int, tempo decimal(18,3), genre string, energy decimal(18,3), key int, "
    "loudness decimal(18,3)"
)
ALL_KEYS = ["artist", "song", "duration_ms", "year", "tempo", "genre"]


def _slices(spark, rows, schema, cuts, folder):
    df = spark.createDataFrame(rows, schema)
    key = df.columns[0]
    for i, (lo, hi) in enumerate(cuts):
        df.where((F.col(key) > lo) & (F.col(key) <= hi)).coalesce(1).write.parquet(f"{folder}/s{i:05d}")
    return df


def _track(i):
    keys = ALL_KEYS if i % 7 else ALL_KEYS[1:]
    return (i * 2, "msgpack" if i < 30 else "csv", keys, f"artist {i % 5}", f"song {i}", 1000 + i,
            1990 + i % 30, Decimal(f"{60 + i}.5"), "pop, rock", None, None, None)


def test_tracks_stream_numbers_across_batches_and_restarts(spark):
    source, root = new_run_dir(spark, "t-src"), new_run_dir(spark, "t-out")
    rows = [_track(i) for i in range(1, 61)]
    raw = _slices(spark, rows, TRACKS, [(0, 40), (40, 80)], source)
    ingest_tracks_stream(spark, f"{source}/s*/*.parquet", TRACKS, root)
    _slices(spark, rows, TRACKS, [(80, 200)], source + "/late")
    late_source = f"{source}/{{s*,late/s*}}/*.parquet"
    ingest_tracks_stream(spark, late_source, TRACKS, root)
    table, rejects = ingest_tracks_stream(spark, late_source, TRACKS, root)
    want = with_music_ids(split_tracks(raw)[0]).select(*MUSIC_COLUMNS)
    assert sorted(table.collect()) == sorted(want.collect())
    assert rejects.count() == split_tracks(raw)[1].count()


def test_feed_stream_equals_batch_state(spark):
    products = spark.createDataFrame(
        [(i, n, Decimal("10"), 5, "C", True, i) for i, n in enumerate(["Lamp", "Desk", "lamp", None], start=1)],
        PRODUCTS_SCHEMA,
    )
    changes = [(s, ["LAMP", "desk", "Chair", None][s % 4], ["price_abs", "available", "quantity_sub", "x"][s % 4],
                ["1.5", "no", "2", "?"][s % 4]) for s in range(1, 50)]
    source, root = new_run_dir(spark, "f-src"), new_run_dir(spark, "f-out")
    schema = "seq long, name string, method string, param string"
    feed = _slices(spark, changes, schema, [(0, 15), (15, 30), (30, 60)], source)
    out = apply_feed_stream(spark, products, f"{source}/s*/*.parquet", schema, root, compact_every=2)
    want = apply_effects(products, net_effects(classified_changes(feed, products)))
    assert sorted(out["products"].collect()) == sorted(want.collect())
    again = apply_feed_stream(spark, products, f"{source}/s*/*.parquet", schema, root, compact_every=2)
    assert sorted(again["products"].collect()) == sorted(want.collect())
    assert again["unmatched"].count() == classified_changes(feed, products).where("outcome = 'unmatched'").count()


def test_a_batch_of_changes_is_committed_with_its_side_outputs(spark):
    products = spark.createDataFrame([(1, "Lamp", Decimal("10"), 5, "C", True, 1)], PRODUCTS_SCHEMA)
    source, root = new_run_dir(spark, "s-src"), new_run_dir(spark, "s-out")
    schema = "seq long, name string, method string, param string"
    _slices(spark, [(s, "lamp" if s % 2 else "Chair", "price_abs", "1") for s in range(1, 9)], schema, [(0, 4), (4, 8)], source)
    apply_feed_stream(spark, products, f"{source}/s*/*.parquet", schema, root)
    tables = [(version, table) for version, table, *_ in SnapshotStore(spark, root).records()]
    assert tables == [(v, t) for v in (1, 2) for t in ("effects", "side_outputs")]


def test_daily_figures_count_late_offers(spark):
    rows = [(i, f"t{i % 3}", Decimal(f"{i}.25") if i % 4 else None, ["web", None][i % 2],
             f"{1 + i % 5}.1.2020" if i < 40 else f"{1 + i % 3}.1.2020") for i in range(1, 60)]
    rows.append((60, "t", Decimal("1.00"), "web", "31.02.2020"))
    source, root = new_run_dir(spark, "o-src"), new_run_dir(spark, "o-out")
    schema = "id long, title string, price decimal(18,2), place string, date_text string"
    raw = _slices(spark, rows, schema, [(0, 20), (20, 45), (45, 100)], source)
    got = daily_offer_figures_stream(spark, f"{source}/s*/*.parquet", schema, root, compact_every=2)
    want = daily_figures(split_offers(raw)[0])
    assert Counter(got.collect()) == Counter(want.select(*got.columns).collect())


def test_daily_figures_need_no_streaming_state(spark):
    source, root = new_run_dir(spark, "o-src"), new_run_dir(spark, "o-out")
    schema = "id long, title string, price decimal(18,2), place string, date_text string"
    rows = [(i, "t", Decimal(i), "web", "1.1.2020") for i in range(1, 7)]
    _slices(spark, rows[:4], schema, [(0, 2), (2, 4)], source)
    daily_offer_figures_stream(spark, f"{source}/*/*.parquet", schema, root)
    _slices(spark, rows, schema, [(4, 6)], f"{source}/late")
    for _ in range(2):  # the second start finds nothing new
        (got,) = daily_offer_figures_stream(spark, f"{source}/{{s*,late/s*}}/*.parquet", schema, root).collect()
        assert (got["offers"], got["priced"], got["avg_price"], got["min_price"], got["max_price"]) == (6, 6, 3.5, 1, 6)
    assert not os.path.exists(f"{root.removeprefix('file:')}/_checkpoint/state")


def test_merge_sources_pads_missing_fields(spark):
    from tablewright.plans.music import merge_sources

    packed = spark.createDataFrame([(1, "A", "s", 100, 2001, Decimal("90.5"), "pop")],
                                   "record_id long, artist string, song string, duration_ms int, year int, tempo decimal(18,3), genre string")
    text = spark.createDataFrame([(2, "A", "s", 100, 2001, Decimal("90.5"), "pop", Decimal("0.5"), 3, Decimal("-5"))],
                                 TRACKS.replace("source string, present_keys array<string>, ", ""))
    merged = merge_sources({"msgpack": packed, "csv": text})
    table = with_music_ids(split_tracks(merged)[0]).orderBy("id").collect()
    assert [(r["id"], r["source"], r["energy"], r["key"]) for r in table] == [(1, "msgpack", None, None), (2, "csv", Decimal("0.500"), 3)]
