"""Packing documents into training sequences of a fixed length, as few as possible.

Documents become pieces of at most ``capacity`` ids; only longer ones are cut.  Pieces are dealt
to groups of bounded size and packed there by best-fit decreasing.  Lower bounds from
dual-feasible functions certify a group whose number of sequences cannot fall.  Groups with a gap
between count and bound hand their least filled sequences to an exchange, where sequences of
many groups are packed anew; an exchange counts only if it saves sequences, and exchanges go on
until one saves nothing.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tokens import text_encoder
from tablewright.session import new_run_dir

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 50_000
# Sequences that a group hands over for each one above its bound.
EXCHANGED_PER_GAP = 64
ENCODED_AT_ONCE = 512

PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id BIGINT, offset BIGINT, open BOOLEAN, saved BIGINT"


def pieces_of(
    docs: DataFrame, tokenizer_json: Broadcast, capacity: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Each document's ids with ``end_id`` appended, cut into pieces of ``capacity`` ids if longer;
    the first piece takes the remainder.  A NULL text counts as empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_json), struct.pack("<I", end_id)
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_AT_ONCE):
                rows = batch.slice(at, ENCODED_AT_ONCE)
                found = []
                for doc_id, ids in zip(
                    rows["doc_id"].to_pylist(), encoder.encode(rows["text"].to_pylist()), strict=True
                ):
                    ids += end
                    n = len(ids) // 4
                    stops = range((n - 1) % capacity + 1, n + 1, capacity)
                    start = 0
                    for piece, stop in enumerate(stops):
                        found.append((doc_id, piece, start, stop - start, crc32(ids[4 * start : 4 * stop])))
                        start = stop
                columns = zip(*found, strict=True)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, PIECE_SCHEMA)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest items first, each into the fullest bin that takes it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms is set while some bin has room for exactly r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can beat, from two families of dual-feasible functions:
    one rounds items over capacity - t up to a whole bin and drops those under t; the other rounds
    sizes down to k-ths of a bin."""
    n = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    items, ids = np.cumsum(n), np.cumsum(n * sizes)
    t = np.arange(capacity // 2 + 1)
    over = items[-1] - items[capacity - t]
    middle = ids[capacity - t] - np.where(t > 0, ids[np.maximum(t - 1, 0)], 0)
    best = int(np.max(-(-(over * capacity + middle) // capacity)))
    for k in range(1, 33):
        scaled = (k + 1) * sizes
        whole = scaled % capacity == 0
        # In units of 1 / (k * capacity) of a bin.
        value = np.where(whole, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((n * value).sum()) // (k * capacity)))
    return best


def _pack_group(rows: pd.DataFrame, capacity: int, first_id: int) -> pd.DataFrame:
    """Pack one group; if its rows have sequences already, keep those unless some can be saved."""
    rows = rows.sort_values(["doc_id", "piece", "start", "ids_crc32"], kind="stable").reset_index(drop=True)
    lengths = rows["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    used, before = int(bins.max()) + 1, rows["sequence_id"].nunique()
    if before and used >= before:
        return rows.assign(open=False, saved=0)
    gap = used - least_bins(lengths, capacity)
    fill = np.bincount(bins, lengths)
    handed = np.zeros(used, bool)
    handed[np.argsort(fill, kind="stable")[: gap * EXCHANGED_PER_GAP]] = gap > 0
    handed &= fill < capacity
    return rows.assign(
        sequence_id=first_id + bins, offset=offsets, open=handed[bins], saved=max(0, before - used)
    )


def _packer(capacity: int, turn: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    columns = [f.split()[0] for f in PACKED_SCHEMA.split(", ")]

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # Sequence ids: 20 bits for the sequence, 28 for the group, the rest for the exchange.
        return _pack_group(rows, capacity, (turn << 48) + (int(key[0]) << 20))[columns]

    return packed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces; offsets in a sequence leave no gaps.

    The pieces and each exchange are written to the shared folder, so a lost executor costs only
    its running tasks.  An empty table gives an empty result."""
    spark = pieces.sparkSession
    folder = new_run_dir(spark, "packing")
    pieces.write.parquet(f"{folder}/pieces")
    open_rows = spark.read.parquet(f"{folder}/pieces").select(
        "*", F.lit(None).cast("bigint").alias("sequence_id"), F.lit(None).cast("bigint").alias("offset")
    )
    dealt_by = F.xxhash64("doc_id", "piece")
    closed, was_open = None, None
    for turn in count():
        groups = -(-open_rows.count() // group_pieces)
        if not groups and turn:
            break

        empty = F.lit(None)
        (
            open_rows.withColumn("open", empty.cast("boolean")).withColumn("saved", empty.cast("bigint"))
            .groupBy(F.pmod(dealt_by, F.lit(max(1, groups))).alias("group"))
            .applyInPandas(_packer(capacity, turn), PACKED_SCHEMA)
            .write.parquet(f"{folder}/turn-{turn}")
        )
        done = spark.read.schema(PACKED_SCHEMA).parquet(f"{folder}/turn-{turn}")
        closed = done.where("NOT open") if closed is None else closed.unionByName(done.where("NOT open"))
        was_open = done.where("open")
        if turn and (groups == 1 or not done.where("saved > 0").limit(1).count()):
            closed = closed.unionByName(was_open)
            break
        # Whole sequences are dealt to the next exchange, so its groups can tell what they save.
        open_rows = was_open.drop("open", "saved")
        dealt_by = F.xxhash64("sequence_id", F.lit(turn))
    return closed.drop("open", "saved")
