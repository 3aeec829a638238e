"""Readers and writers: delimited text, JSON-array files, MessagePack files, JSON-lines and
CSV exports, and versioned table snapshots with commit records."""
from tablewright.sources.exports import (
    export_all,
    export_csv,
    export_lines,
    json_array_lines,
    json_object_lines,
    read_lines,
)
from tablewright.sources.json_arrays import read_json_array_records, read_json_array_table
from tablewright.sources.keyed_loads import STORED, append_new_keys, folders_with_keys
from tablewright.sources.msgpack import read_msgpack_records, unpack
from tablewright.sources.snapshots import APPEND, REPLACE, SnapshotStore

__all__ = [
    "APPEND",
    "REPLACE",
    "STORED",
    "SnapshotStore",
    "append_new_keys",
    "export_all",
    "export_csv",
    "export_lines",
    "folders_with_keys",
    "json_array_lines",
    "json_object_lines",
    "read_json_array_records",
    "read_json_array_table",
    "read_lines",
    "read_msgpack_records",
    "unpack",
]
