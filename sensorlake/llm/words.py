"""Words of whole Arrow text columns as arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). All words of a block of documents are
hashed at once with a polynomial over their bytes, so no Python object is made
for a word. Windows of consecutive words are hashed the same way over word
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
BYTE_BASE = np.uint64(0x9E3779B97F4A7C13)
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4B)
BLOCK_BYTES = 1 << 18


@dataclass
class WordBlock:
    """Words of some consecutive rows of a column.

    ``first``: the row number of the first document. ``offsets[i]:offsets[i + 1]`` are
    the bytes of document ``i`` in ``data``, and ``bounds[i]:bounds[i + 1]`` its words in
    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``).
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class Polynomial:
    """Hashes of slices of a sequence from one running sum, modulo 2**64."""

    def __init__(self, base: np.uint64):
        self.base = base
        self.inverse = np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = powers(base, 0)

    def slices(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(values):
            self.up = powers(self.base, len(values) + 1)
            self.down = powers(self.inverse, len(values) + 1)
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=total[1:])
        return mixed((total[ends] - total[starts]) * self.down[starts])


class WordHasher:
    """Cuts text columns into blocks of about ``BLOCK_BYTES`` and hashes their words."""

    def __init__(self, lower: bool = False):
        codes = np.arange(256)
        if lower:
            codes[65:91] += 32
        self.values = mixed(codes.astype(np.uint64) + np.uint64(0x51ED270B))
        self.space = np.isin(np.arange(256), list(SPACES))
        self.bytes = Polynomial(BYTE_BASE)
        self.words = Polynomial(WORD_BASE)

    def blocks(self, column: pa.Array) -> Iterator[WordBlock]:
        """Null texts count as empty."""
        column = column.cast(pa.large_string()).fill_null("")
        n = len(column)
        if not n:
            return
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
        buffer = column.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
            last = min(max(last, first + 1), n)
            part = data[offsets[first]:offsets[last]]
            yield self.block(first, part, offsets[first:last + 1] - offsets[first])
            first = last

    def block(self, first: int, data: np.ndarray, offsets: np.ndarray) -> WordBlock:
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~self.space[data]
        cut = np.zeros(len(data) + 1, bool)  # a document begins here
        cut[offsets] = True
        starts = np.flatnonzero(solid[1:] & (cut | ~solid[:-1]))
        ends = np.flatnonzero(solid[:-1] & (cut | ~solid[1:]))
        hashes = self.bytes.slices(self.values[data], starts, ends)
        return WordBlock(first, data, offsets, np.searchsorted(starts, offsets), hashes, starts, ends)

    def windows(self, hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Hashes of the ``width`` words from each of ``starts``."""
        return self.words.slices(hashes, starts, starts + width)
