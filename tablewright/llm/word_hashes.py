"""64-bit hashes of all words of a text at once, without building the words."""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b" \t\n\r\x0b\f"
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mixed(h: np.ndarray) -> np.ndarray:
    """The hashes with their bits spread, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class WordHasher:
    """Hashes the words between ``separators`` (ASCII bytes), with A-Z read as a-z.

    A word's hash is a polynomial of its bytes; prefix sums over the text give those of all words."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        small = np.frombuffer(bytes(range(256)).lower(), np.uint8)
        self.values = mixed(small.astype(np.uint64) + np.uint64(1))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = 1 << n.bit_length()
            steps = np.full((2, n), 1, np.uint64)
            steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
            self.powers, self.inverses = np.cumprod(steps, axis=1, dtype=np.uint64)

    def hashes(self, text: bytes) -> np.ndarray:
        """One hash per word, in order."""
        data = np.frombuffer(text, np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        self.is_word.take(data, out=inside[1:-1], mode="clip")
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        out, at = np.empty(len(starts), np.uint64), 0
        while at < len(starts):
            stop = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK, "right")))
            first, last = int(starts[at]), int(ends[stop - 1])
            self._grow(last - first + 1)
            sums = np.zeros(last - first + 1, np.uint64)
            np.cumsum(self.values.take(data[first:last]) * self.powers[: last - first], out=sums[1:])
            begin = starts[at:stop] - first
            out[at:stop] = (sums[ends[at:stop] - first] - sums[begin]) * self.inverses[begin]
            at = stop
        return mixed(out)
