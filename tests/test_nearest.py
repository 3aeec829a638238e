"""Nearest rows against brute force, with crowded places, far-off rows and missing values."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tablewright.operators import nearest_rows
from tablewright.plans import music
from tablewright.plans.music import SOUND, _accepted, similar_tracks, with_music_ids
from tests.conftest import data_dir


def check(got, ids, points, k):
    points = np.array(points, float).reshape(len(ids), -1)
    spread = points.std(axis=0)
    scaled = points[:, spread > 0] / spread[spread > 0]
    by_id, row_of = {}, {i: n for n, i in enumerate(ids)}
    for r in got:
        by_id.setdefault(r["id"], []).append(r)
    assert set(by_id) == (set(ids) if len(ids) > 1 else set())
    for i, rows in by_id.items():
        rows.sort(key=lambda r: r["rank"])
        apart = np.sqrt(((scaled - scaled[row_of[i]]) ** 2).sum(axis=1))
        want = np.sort(np.delete(apart, row_of[i]))[:k]
        assert [r["rank"] for r in rows] == list(range(1, len(want) + 1))
        assert np.allclose([r["distance"] for r in rows], want, atol=1e-9)
        assert len({r["neighbour_id"] for r in rows} - {i}) == len(rows)
        assert np.allclose([apart[row_of[r["neighbour_id"]]] for r in rows], want, atol=1e-9)


@pytest.mark.parametrize("kind", ["spread", "crowded", "flat", "few", "same"])
def test_nearest_rows_equal_brute_force(spark, kind):
    rng = random.Random(kind)
    n = 4 if kind == "few" else 700
    points = [[rng.gauss(0, 1), rng.choice([rng.random(), 5.0]), rng.gauss(0, 9)] for _ in range(n)]
    for i, p in enumerate(points):
        if kind == "crowded" and i % 3 == 0:
            p[:] = [1.0, 2.0, 3.0]
        if kind == "flat":
            p[1] = 7.0
        if kind == "same":
            p[:] = [1.0, 1.0, 1.0]
    points[-1] = [1000.0, points[-1][1], 1e6] if kind != "same" else points[-1]
    rows = [(i, *p) for i, p in enumerate(points)] + [(9999, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "row BIGINT, a DOUBLE, b DOUBLE, c DOUBLE")
    check(nearest_rows(df, "row", ["a", "b", "c"], 5).collect(), list(range(n)), points, 5)
    assert nearest_rows(df.where("false"), "row", ["a", "b"], 5).count() == 0


def test_first_search_ranks_rows_where_it_compares_them(spark, monkeypatch):
    plans, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        plans[path.rsplit("/", 1)[1]] = self._df._jdf.queryExecution().toString()
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    rng = random.Random(4)
    points = [[rng.random() ** 4, rng.choice([0.0, rng.random()])] for _ in range(900)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "row BIGINT, a DOUBLE, b DOUBLE")
    check(nearest_rows(df, "row", ["a", "b"], 5).collect(), list(range(900)), points, 5)
    assert "hashpartitioning(block_a" in plans["reach-1"] and "hashpartitioning(place" not in plans["reach-1"]
    assert "hashpartitioning(place" in plans["reach-2"] and "BroadcastExchange" not in plans["reach-1"]


def test_similar_tracks(spark):
    accepted = _accepted(spark, data_dir("odd"))
    known = with_music_ids(accepted).select("id", *SOUND).dropna().collect()
    check(similar_tracks(accepted).collect(), [r["id"] for r in known], [[float(r[c]) for c in SOUND] for r in known], 5)


def test_similar_tracks_carry_no_text(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(music, "nearest_rows", lambda df, *_: seen.extend(df.columns))
    similar_tracks(_accepted(spark, data_dir("odd")))
    assert set(seen) == {"record_id", "id", *SOUND}
