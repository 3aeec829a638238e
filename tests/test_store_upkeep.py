"""Compacting a stored table, and the account of all loaded rows."""

from __future__ import annotations

import os

import pytest

from tablewright.plans.all_tables import ALL_TABLES_LOAD_AUDIT_SQL, all_tables_load_audit
from tablewright.session import new_run_dir
from tablewright.sources import APPEND, SnapshotStore
from tests.conftest import assert_same, data_dir, duck, rows_of


def _files(path: str) -> int:
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path.removeprefix("file:")) for name in names)


def test_compaction_keeps_rows_and_frees_files(spark):
    root = new_run_dir(spark, "test-compact")
    store = SnapshotStore(spark, root)
    for i in range(4):
        store.commit({"t": (APPEND, store.stage("t", spark.range(100 * i, 100 * i + 100, 1, 3)))}, {"batch_id": i})
    before, old = rows_of(store.read("t")), store.read("t")
    staged = store.stage("t", store.read("t").coalesce(1))  # a compaction that stopped before its commit
    assert rows_of(SnapshotStore(spark, root).read("t")) == before and staged
    assert store.compact("t") and not store.compact("t")
    assert rows_of(store.read("t")) == rows_of(old) == before
    assert len(store.paths("t")) == 1 and _files(store.paths("t")[0]) == 1
    assert store.remove_replaced("t") == 4 and store.remove_replaced("t") == 0
    assert _files(f"{root}/t") == 2 and rows_of(store.read("t")) == before
    assert store.progress("batch_id") == {"batch_id": 3}
    store.commit({"t": (APPEND, store.stage("t", spark.range(400, 401)))})
    assert SnapshotStore(spark, root).read("t").count() == 401


def test_folders_of_other_processes_stay(spark, monkeypatch):
    store = SnapshotStore(spark, new_run_dir(spark, "test-compact"))
    for i in range(2):
        store.commit({"t": (APPEND, store.stage("t", spark.range(i, i + 1)))})
    monkeypatch.setattr("tablewright.sources.snapshots._written", set())
    assert store.compact("t") and store.remove_replaced("t") == 0
    assert store.read("t", version=2).count() == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_input_row_is_accounted_for(spark, scale):
    base = data_dir(scale)
    found = all_tables_load_audit(spark, base)
    assert_same(found, duck(base), ALL_TABLES_LOAD_AUDIT_SQL)
    assert found.where("input_rows != stored_rows + rejected_rows + repeated_rows").count() == 0
