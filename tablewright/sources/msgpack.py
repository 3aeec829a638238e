"""MessagePack files holding one array of maps, decoded on the executors.

A file is one MessagePack value and cannot be split, so files are the unit of parallelism:
Spark lists them with the ``binaryFile`` source and ``mapInPandas`` decodes each file's bytes
inside the task that read it.  Values come out as text (numbers in their shortest exact form)
together with the list of keys each map had, and Spark casts them; that keeps a missing key
apart from a key whose value is nil.

The decoder handles the types records need - nil, booleans, integers, floats, strings, arrays
and maps - and stops with an error naming the file on anything else (binary, extension types).
"""

from __future__ import annotations

import json
import struct
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A task turns so many records into rows at a time, however many files it reads.
ROWS_AT_ONCE = 10_000


class UnsupportedMessagePack(ValueError):
    """A byte sequence uses a MessagePack type outside nil/bool/int/float/str/array/map."""


def _decode(buf: bytes, at: int):
    """Decode one value at offset ``at``; return (value, next offset)."""
    b = buf[at]
    at += 1
    if b <= 0x7F:
        return b, at
    if b >= 0xE0:
        return b - 0x100, at
    if 0xA0 <= b <= 0xBF:
        n = b & 0x1F
        return buf[at : at + n].decode("utf-8"), at + n
    if 0x90 <= b <= 0x9F:
        return _decode_array(buf, at, b & 0x0F)
    if 0x80 <= b <= 0x8F:
        return _decode_map(buf, at, b & 0x0F)
    if b == 0xC0:
        return None, at
    if b == 0xC2:
        return False, at
    if b == 0xC3:
        return True, at
    fixed = _FIXED.get(b)
    if fixed is not None:
        fmt, size = fixed
        return struct.unpack_from(fmt, buf, at)[0], at + size
    if b in _STR:
        fmt, size = _STR[b]
        n = struct.unpack_from(fmt, buf, at)[0]
        at += size
        return buf[at : at + n].decode("utf-8"), at + n
    if b in (0xDC, 0xDD):
        fmt, size = (">H", 2) if b == 0xDC else (">I", 4)
        return _decode_array(buf, at + size, struct.unpack_from(fmt, buf, at)[0])
    if b in (0xDE, 0xDF):
        fmt, size = (">H", 2) if b == 0xDE else (">I", 4)
        return _decode_map(buf, at + size, struct.unpack_from(fmt, buf, at)[0])
    raise UnsupportedMessagePack(f"unsupported MessagePack type byte 0x{b:02x} at offset {at - 1}")


# Type byte -> (struct format, size) for floats and sized integers.
_FIXED = {
    0xCA: (">f", 4), 0xCB: (">d", 8),
    0xCC: (">B", 1), 0xCD: (">H", 2), 0xCE: (">I", 4), 0xCF: (">Q", 8),
    0xD0: (">b", 1), 0xD1: (">h", 2), 0xD2: (">i", 4), 0xD3: (">q", 8),
}
# Type byte -> (length format, length size) for str8 / str16 / str32.
_STR = {0xD9: (">B", 1), 0xDA: (">H", 2), 0xDB: (">I", 4)}


def _decode_array(buf: bytes, at: int, n: int):
    out = []
    for _ in range(n):
        v, at = _decode(buf, at)
        out.append(v)
    return out, at


def _decode_map(buf: bytes, at: int, n: int):
    out = {}
    for _ in range(n):
        k, at = _decode(buf, at)
        v, at = _decode(buf, at)
        out[k] = v
    return out, at


def unpack(buf: bytes):
    """Decode a whole buffer holding exactly one MessagePack value."""
    value, end = _decode(buf, 0)
    if end != len(buf):
        raise UnsupportedMessagePack(f"{len(buf) - end} trailing bytes after the value")
    return value


def as_text(value) -> str | None:
    """Text form of a decoded value: exact, shortest numbers; JSON for arrays and maps."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int | str):
        return str(value)
    if isinstance(value, float):
        return repr(value)
    return json.dumps(value, ensure_ascii=False)


def read_msgpack_records(
    spark: SparkSession, path: str | list[str], fields: Sequence[str], glob: str = "*.msgpack"
) -> DataFrame:
    """One row per map of every file's top-level array.

    Columns: ``_file``, ``_pos`` (index in the array), ``present_keys`` (keys the map had) and
    one text column per requested field (NULL when absent or nil)."""
    # Ship this module's decoder with the task itself, so executors need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    names = list(fields)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    out_schema = (
        "_file STRING, _pos BIGINT, present_keys ARRAY<STRING>, "
        + ", ".join(f"`{n}` STRING" for n in names)
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                try:
                    records = unpack(bytes(content))
                except (UnsupportedMessagePack, IndexError, struct.error, UnicodeDecodeError) as e:
                    raise UnsupportedMessagePack(f"{file}: {e}") from e
                if not isinstance(records, list):
                    raise UnsupportedMessagePack(f"{file}: top-level value is not an array")
                for start in range(0, len(records), ROWS_AT_ONCE):
                    rows = []
                    for pos, rec in enumerate(records[start : start + ROWS_AT_ONCE], start):
                        if not isinstance(rec, dict):
                            raise UnsupportedMessagePack(f"{file}[{pos}]: element is not a map")
                        keys = [str(k) for k in rec]
                        rows.append([file, pos, keys, *[as_text(rec.get(n)) for n in names]])
                    yield pd.DataFrame(rows, columns=["_file", "_pos", "present_keys", *names])

    return files.select("path", "content").mapInPandas(decode, out_schema)

