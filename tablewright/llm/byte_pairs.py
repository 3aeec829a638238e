"""Byte-level BPE by ranks: texts to token ids and back, in padded numpy matrices.

A text is cut into pieces by the vocabulary's pattern.  The distinct new pieces of a batch are
sorted into matrices by length.  In each round every row merges its leftmost pair of least rank:
pair ranks come from a hash table held in arrays, merged cells are closed up, and rows with no
pair left leave the matrix.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import functions as F

from tablewright.llm.kept import keep
from tablewright.llm.tokens import SPLIT_PATTERN, WordTable, in_portions

NONE = np.int64(1 << 40)  # a rank above all others
LONG_PIECE = 512
ROWS_AT_ONCE = 16_384


class PairRanks:
    """Open-addressed hash table from a pair of ids to the id of their concatenation."""

    def __init__(self, tokens: dict[bytes, int]):
        left, right, merged = [], [], []
        for token, rank in tokens.items():
            for cut in range(1, len(token)):
                a, b = tokens.get(token[:cut]), tokens.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    merged.append(rank)
        self.bits = max(4, (4 * len(merged)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NONE)
        keys = (np.array(left, np.int64) << 32) | np.array(right, np.int64)
        ranks, at = np.array(merged, np.int64), self._slot(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]  # of several keys for one slot the last stays
            placed = self.keys[at] == keys
            self.ranks[at[placed]] = ranks[placed]
            keys, ranks, at = keys[~placed], ranks[~placed], (at[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; NONE where they do not merge or a cell is empty (-1)."""
        keys = (left.astype(np.int64) << 32) | right
        keys = np.where((left < 0) | (right < 0), -2, keys)
        at = self._slot(keys)
        found, out = self.keys[at], self.ranks[at]
        out[found != keys] = NONE
        missed = np.flatnonzero((found != keys) & (found >= 0) & (keys >= 0))
        while len(missed):
            at[missed] = (at[missed] + 1) & ((1 << self.bits) - 1)
            found = self.keys[at[missed]]
            hit = found == keys[missed]
            out[missed[hit]] = self.ranks[at[missed[hit]]]
            missed = missed[~hit & (found >= 0)]
        return out


class BytePairCodec:
    """Encodes and decodes with a rank file (base64 token, space, rank on each line)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.tokens = {b64decode(token): int(rank) for token, rank in lines}
        self.split = regex.compile(pattern)
        self.pairs = PairRanks(self.tokens)
        self.of_byte = np.array([self.tokens[bytes([b])] for b in range(256)], np.int64)
        self.pieces = WordTable()
        top = max(self.tokens.values()) + 1
        lengths = np.zeros(top, np.int64)
        ordered = sorted(self.tokens.items(), key=lambda x: x[1])
        lengths[[rank for _, rank in ordered]] = [len(token) for token, _ in ordered]
        self.token_ends, self.token_lengths = np.cumsum(lengths), lengths
        self.token_bytes = np.frombuffer(b"".join(token for token, _ in ordered), np.uint8)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        out = []
        for some in in_portions(texts):
            self.pieces.tidy()
            cut = [self.split.findall(text) for text in some]
            self._learn(list(set().union(*cut).difference(self.pieces.ids)))
            out += [b"".join(map(self.pieces.ids.__getitem__, pieces)) for pieces in cut]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        lengths = self.token_lengths[ids]
        shift = self.token_ends[ids] - np.cumsum(lengths)
        return self.token_bytes[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))].tobytes()

    def _learn(self, pieces: list[str]) -> None:
        raw = [piece.encode("utf-8") for piece in pieces]
        order = sorted(range(len(raw)), key=lambda i: len(raw[i]))
        at = 0
        while at < len(order) and len(raw[order[at]]) <= LONG_PIECE:
            width = 1 << (len(raw[order[at]]) - 1).bit_length()
            stop = at
            while stop < len(order) and stop - at < ROWS_AT_ONCE and len(raw[order[stop]]) <= width:
                stop += 1
            rows = order[at:stop]
            padded = np.frombuffer(b"".join(raw[i].ljust(width, b"\0") for i in rows), np.uint8)
            ids = self.of_byte[padded.reshape(len(rows), width)]
            sizes = np.array([len(raw[i]) for i in rows])
            ids[np.arange(width) >= sizes[:, None]] = -1
            for i, found in zip(rows, self._merge_rows(ids), strict=True):
                self.pieces.add(pieces[i], found)
            at = stop
        for i in order[at:]:
            ids = self._merge_long(self.of_byte[np.frombuffer(raw[i], np.uint8)])
            self.pieces.add(pieces[i], ids.astype("<u4").tobytes())

    def _merge_rows(self, ids: np.ndarray) -> list[bytes]:
        out: list[bytes] = [b""] * len(ids)
        ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1)
        ranks = self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        rows, columns = np.arange(len(ids)), np.arange(ids.shape[1])
        while len(rows):
            best = ranks.argmin(axis=1)  # the leftmost of equals
            rank = ranks[np.arange(len(rows)), best]
            done = rank == NONE
            if done.any():
                left = ids[done]
                sizes = (left >= 0).sum(axis=1)
                flat = left[left >= 0].astype("<u4").tobytes()
                ends = 4 * np.cumsum(sizes)
                for row, start, end in zip(
                    rows[done].tolist(), (ends - 4 * sizes).tolist(), ends.tolist(), strict=True
                ):
                    out[row] = flat[start:end]
                ids, ranks, rows, best, rank = ids[~done], ranks[~done], rows[~done], best[~done], rank[~done]
                if not len(rows):
                    break
            every = np.arange(len(rows))
            ids[every, best] = rank
            # Close up the cell after the merged one; the last column stays empty.
            source = np.minimum(columns + (columns > best[:, None]), len(columns) - 1)
            ids = np.take_along_axis(ids, source, axis=1)
            ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], ranks.shape[1] - 1), axis=1)
            ranks[every, best] = self.pairs.find(ids[every, best], ids[every, best + 1])
            before = np.flatnonzero(best > 0)
            at = best[before]
            ranks[before, at - 1] = self.pairs.find(ids[before, at - 1], ids[before, at])
            used = int((ids >= 0).sum(axis=1).max()) + 1
            ids, ranks, columns = ids[:, :used], ranks[:, : max(used - 1, 1)], columns[:used]
        return out

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One very long piece: all places of the least pair merge in one round, from the left."""
        while len(ids) > 1:
            ranks = self.pairs.find(ids[:-1], ids[1:])
            rank = ranks.min()
            if rank == NONE:
                break
            at = np.flatnonzero(ranks == rank)
            # Of overlapping places every second one merges.
            run = np.cumsum(np.diff(at, prepend=-2) != 1) - 1
            first = at[np.searchsorted(run, np.arange(run[-1] + 1))]
            at = at[(at - first[run]) % 2 == 0]
            ids[at] = rank
            ids = np.delete(ids, at + 1)
        return ids


def _codec(rank_file: bytes, pattern: str) -> BytePairCodec:
    return keep(("codec", rank_file, pattern), lambda: BytePairCodec(rank_file, pattern))


def encoder(rank_file: Broadcast, pattern: str = SPLIT_PATTERN) -> Callable:
    """A column function from text to ``array<int>`` of token ids; NULL stays NULL."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(rank_file.value, pattern)
        for texts in batches:
            yield _lists(codec.encode(texts.fill_null("").to_pylist()), texts)

    return encode


def _lists(ids: list[bytes], texts: pa.Array) -> pa.Array:
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
    values = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
    return pa.ListArray.from_arrays(
        pa.array(ends.astype(np.int32)), values, mask=texts.is_null() if texts.null_count else None
    )


def decoder(rank_file: Broadcast, pattern: str = SPLIT_PATTERN) -> Callable:
    """A column function from token ids to the bytes of the text; NULL stays NULL."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(rank_file.value, pattern)
        for lists in batches:
            found = [
                codec.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else None
                for ids in lists
            ]
            yield pa.array(found, pa.binary())

    return decode


def round_trip(rank_file: Broadcast, pattern: str = SPLIT_PATTERN) -> Callable:
    """A column function from text to its token ``ids`` and the ``bytes`` they stand for, in one go.

    Both are NULL for a NULL text.  One Python worker does both, so a task holds one codec."""

    @F.arrow_udf("struct<ids: array<int>, bytes: binary>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(rank_file.value, pattern)
        for texts in batches:
            ids = codec.encode(texts.fill_null("").to_pylist())
            back = [codec.decode(np.frombuffer(x, "<u4")) for x in ids]
            decoded = pa.array(back, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False))
            yield pa.StructArray.from_arrays([_lists(ids, texts), decoded], ["ids", "bytes"])

    return there_and_back
