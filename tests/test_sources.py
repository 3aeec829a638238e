"""Readers, writers and snapshots: round trips through fresh folders."""

from __future__ import annotations

import gzip
import json
import os
import struct
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from tablewright.session import new_run_dir
from tablewright.sources import (
    REPLACE,
    SnapshotStore,
    export_lines,
    json_array_lines,
    json_object_lines,
    read_json_array_table,
    read_lines,
    read_msgpack_records,
    unpack,
)
from tablewright.sources import msgpack
from tablewright.sources.msgpack import UnsupportedMessagePack


def _folder(spark, label):
    path = new_run_dir(spark, label)
    local = path[len("file:"):] if path.startswith("file:") else path
    os.makedirs(local, exist_ok=True)
    return local


def _write(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def test_json_arrays_number_in_file_order(spark):
    folder = _folder(spark, "test-json")
    _write(folder, "f1.json", json.dumps([{"name": "A", "fromCity": "X", "extra": 1}, {"name": "B"}]).encode())
    _write(folder, "f2.json", b'[{"name": "C", "price": 98765.000000000000003, "fromCity": null}]')
    got = read_json_array_table(spark, folder, "name STRING, price DECIMAL(27,15), from_city STRING",
                                {"from_city": "fromCity"}).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "A", None, "X"), (2, "B", None, None),
                                       (3, "C", Decimal("98765.000000000000003"), None)]


def test_json_arrays_fail_on_a_broken_file(spark):
    folder = _folder(spark, "test-json-bad")
    _write(folder, "good.json", b'[{"name": "A"}]')
    _write(folder, "broken.json", b'[{"name": "B"')
    with pytest.raises((PySparkException, Py4JJavaError), match="broken.json"):
        read_json_array_table(spark, folder, "name STRING", {}).collect()


def test_unpack_byte_cases():
    assert unpack(b"\x93\x01\xff\xc0") == [1, -1, None]
    assert unpack(b"\x82\xa1a\xc3\xa1b\xcb" + struct.pack(">d", 2.5)) == {"a": True, "b": 2.5}
    assert unpack(b"\xd9\x03abc") == "abc"
    assert unpack(b"\xcd\x01\x00") == 256 and unpack(b"\xd1\xff\x00") == -256
    with pytest.raises(UnsupportedMessagePack):
        unpack(b"\xc4\x01x")  # binary type is not supported
    with pytest.raises(UnsupportedMessagePack):
        unpack(b"\x01\x02")  # trailing bytes


def test_msgpack_reader_keeps_missing_apart_from_nil(spark):
    folder = _folder(spark, "test-msgpack")
    # [{"title": "T", "price": nil}, {"title": 5}]
    _write(folder, "a.msgpack", b"\x92\x82\xa5title\xa1T\xa5price\xc0\x81\xa5title\x05")
    got = read_msgpack_records(spark, folder, ["title", "price"]).orderBy("_pos").collect()
    assert [(r["_pos"], r["present_keys"], r["title"], r["price"]) for r in got] == [
        (0, ["title", "price"], "T", None), (1, ["title"], "5", None)]


def test_msgpack_files_are_turned_into_rows_piece_by_piece(spark, monkeypatch):
    monkeypatch.setattr(msgpack, "ROWS_AT_ONCE", 2)
    folder = _folder(spark, "test-msgpack-pieces")
    _write(folder, "a.msgpack", b"\x95" + b"".join(b"\x81\xa1n" + bytes([i]) for i in range(5)))
    _write(folder, "b.msgpack", b"\x90")
    got = read_msgpack_records(spark, folder, ["n"]).orderBy("_pos").collect()
    assert [(r["_pos"], r["n"]) for r in got] == [(i, str(i)) for i in range(5)]


def test_json_lines_keep_types_and_text(spark):
    df = spark.createDataFrame([("Ёж", 2, 2.3, Decimal("1.50"), None)],
                               "t string, i int, f float, d decimal(6,2), n string")
    line = json_array_lines(df).first()["line"]
    assert line == '["Ёж",2,2.3,"1.50",null]'
    obj = json_object_lines(df.select(F.lit(None).cast("double"), F.lit(3.0)), ["sum", "min"]).first()["line"]
    assert obj == '{"sum":null,"min":3.0}'


def test_snapshots_commit_together_and_never_overwrite(spark):
    store = SnapshotStore(spark, new_run_dir(spark, "test-store"))
    assert store.latest_version() == 0
    one = store.stage("t", spark.range(3))
    assert store.read("t", "id long").count() == 0  # staged, not committed
    store.commit({"t": (REPLACE, one)}, {"step": 1})
    two = store.stage("t", spark.range(5))
    store.commit({"t": (REPLACE, two)}, {"step": 2})
    assert store.read("t").count() == 5 and store.meta() == {"step": 2}
    assert store.read("t", version=1).count() == 3
    export_lines(store, "r", spark.createDataFrame([("a",)], "line string"))
    export_lines(store, "r", spark.createDataFrame([("b",)], "line string"))
    assert [r["line"] for r in read_lines(store, "r").collect()] == ["b"]


def test_declared_tables_refuse_other_columns(spark):
    store = SnapshotStore(spark, new_run_dir(spark, "test-declared"), {"t": "id BIGINT"})
    store.commit({"t": (REPLACE, store.stage("t", spark.range(3)))})
    for other in (spark.range(2).selectExpr("CAST(id AS INT) AS id"), spark.range(2).toDF("n")):
        with pytest.raises(ValueError, match="t is declared"):
            store.stage("t", other)
    assert store.read("t").count() == 3
