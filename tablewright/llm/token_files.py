"""Token-id files: one array of ids per segment, with Elias-Fano coded document boundaries.

A token data set is a folder of Parquet files in ascending document order, written by Spark so
that it can lie in any store and a repeated task leaves no half-written file.  Each row is one
segment of whole documents:

* ``ids``        the documents' ids one after the other, little-endian, ``id_bytes`` wide;
* ``ends``       where each document ends in that array, Elias-Fano coded: about
                 2 + log2(ids per document) bits a document instead of a 64-bit table;
* ``doc_ids``    the documents, in the same order;
* ``part``, ``segment``, ``n_tokens``: the segment's place in the whole and its length.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.tokens import text_encoder

SEGMENT_TOKENS = 1 << 20
ENCODED_AT_ONCE = 512
SELECT_STEP = 256

SEGMENT_SCHEMA = (
    "part INT, segment INT, n_tokens BIGINT, id_bytes INT, ids BINARY, ends BINARY, doc_ids ARRAY<BIGINT>"
)
OFFSET_SCHEMA = "doc_id BIGINT, part INT, segment INT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"


class EliasFano:
    """A rising sequence of whole numbers: low bits packed, high bits in unary.

    ``select(i)`` returns value i from the coded bits, using the noted position of every 256th
    value; ``values()`` decodes all of them."""

    def __init__(self, data: bytes):
        self.n, self.low_bits, low_size, high_size = struct.unpack_from("<QBQQ", data)
        body = memoryview(data)[struct.calcsize("<QBQQ"):]
        self.low = np.frombuffer(body[:low_size], np.uint8)
        self.high = np.frombuffer(body[low_size : low_size + high_size], np.uint8)
        self.marks = np.frombuffer(body[low_size + high_size :], "<u4")

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)).tobytes()
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        unary[places] = 1
        high = np.packbits(unary).tobytes()
        head = struct.pack("<QBQQ", n, low_bits, len(low), len(high))
        return head + low + high + places[::SELECT_STEP].astype("<u4").tobytes()

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, np.int64)
        from_bit, to_bit = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[from_bit // 8 : (to_bit + 7) // 8])
        bits = bits[from_bit % 8 :][: to_bit - from_bit].reshape(-1, self.low_bits)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """Value number i, from 0."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        mark = int(self.marks[i // SELECT_STEP])
        left, byte = i % SELECT_STEP + 1, mark // 8
        skip = mark % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 64])[skip:])
            if len(ones) >= left:
                place = byte * 8 + skip + int(ones[left - 1])
                return ((place - i) << self.low_bits) + int(self._low(i, i + 1)[0])
            left, byte, skip = left - len(ones), byte + 64, 0

    def values(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high))
        return ((places - np.arange(self.n)) << self.low_bits) + self._low(0, self.n)


def write_token_files(
    docs: DataFrame, tokenizer_json: Broadcast, folder: str, end_id: int = 0
) -> None:
    """Encode ``text`` of each row (NULL: empty), append ``end_id`` and write the ids to ``folder``
    in ascending ``doc_id`` order (NULL ids first, repeated rows one after the other)."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_json)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 > end_id else 4
        end = struct.pack("<I", end_id)
        part, segment, held, size, doc_ids = 0, 0, [], 0, []

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in held])
            ids = np.frombuffer(b"".join(held), "<u4").astype(f"<u{width}")
            row = {
                "part": part, "segment": segment, "n_tokens": len(ids), "id_bytes": width,
                "ids": ids.tobytes(), "ends": EliasFano.encode(ends), "doc_ids": doc_ids,
            }
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT_ARROW)

        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_AT_ONCE):
                rows = batch.slice(at, ENCODED_AT_ONCE)
                part = rows["part"][0].as_py()
                for doc_id, ids in zip(
                    rows["doc_id"].to_pylist(), encoder.encode(rows["text"].to_pylist()), strict=True
                ):
                    held.append(ids + end)
                    doc_ids.append(doc_id)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_TOKENS:
                        yield packed()
                        segment, held, size, doc_ids = segment + 1, [], 0, []
        if held:
            yield packed()

    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id())
    )
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(folder)


SEGMENT_ARROW = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32()),
    ("ids", pa.binary()), ("ends", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
])


def read_token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a token data set: ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` of its ids as little-endian unsigned 32-bit numbers."""
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(folder)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = memoryview(np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")).cast("B")
                ends = EliasFano(row["ends"]).values()
                starts = np.concatenate([[0], ends[:-1]])
                sums = [crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(np.full(n, row["part"], np.int32)),
                        pa.array(np.full(n, row["segment"], np.int32)),
                        pa.array(starts.astype(np.int64)), pa.array((ends - starts).astype(np.int64)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "part", "segment", "start", "n_tokens", "ids_crc32"],
                )

    # Two running sums: over the few segments of a part, and over one row per part.
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.select("part", "segment", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before(Window.orderBy("part"))), F.lit(0)).alias("part_start")
    )
    places = sizes.join(F.broadcast(parts), "part").select(
        "part", "segment",
        (F.col("part_start") + F.coalesce(
            F.sum("n_tokens").over(before(Window.partitionBy("part").orderBy("segment"))), F.lit(0)
        )).alias("before"),
    )
    return stored.mapInArrow(documents, OFFSET_SCHEMA).join(places, ["part", "segment"]).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
