"""Words of many texts at once, as positions and hashes in numpy.

Arrow hands a task the texts of a batch as one run of bytes with offsets.
The helpers here find and hash the words of such a run with whole-array
operations, so no Python code runs per word. Texts are taken in blocks of
about 256 KB, which bounds a worker's memory: a long text makes its own block
bigger, never shorter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x + np.uint64(_BASE)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Runs of anything but white space.
NOT_BLANK = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64. Those for blocks
    of the usual size are kept; a longer text gets its own."""

    def __init__(self, base: int):
        self.factors, self.kept = (base, pow(base, -1, 1 << 64)), None

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        steps = np.repeat(np.array(self.factors, np.uint64)[:, None], n, axis=1)
        steps[:, 0] = 1
        return tuple(np.multiply.accumulate(steps, axis=1))

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > 2 * BLOCK_BYTES:
            return self._powers(n)
        self.kept = self.kept or self._powers(2 * BLOCK_BYTES)
        return self.kept[0][:n], self.kept[1][:n]


_POWERS = {seed: Powers(_BASE + 2 * seed) for seed in range(4)}
_LETTERS = {seed: mix(np.arange(256, dtype=np.uint64) + np.uint64(1000 * (seed + 1))) for seed in range(4)}


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``, equal for equal runs
    wherever they stand. ``values`` are bytes or 64-bit hashes."""
    total, down = _running_total(values, seed)
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """The hash of every run of ``width`` values, equal to that of
    ``run_hashes``."""
    total, down = _running_total(values, seed)
    return mix((total[width:] - total[:-width]) * down[:-width] + np.uint64(width))


def _running_total(values: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    if values.dtype == np.uint8:
        values = _LETTERS[seed][values]
    up, down = _POWERS[seed].upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return total, down


@dataclass
class Texts:
    """Texts as one run of bytes; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lower(self) -> np.ndarray:
        """The bytes with A-Z in lower case."""
        return LOWER[self.data]

    def words(self, inside: np.ndarray) -> Words:
        """The runs of bytes in a class; a run never crosses two texts."""
        flags = inside[self.data]
        opens, closes = flags.copy(), flags.copy()
        opens[1:] &= ~flags[:-1]
        closes[:-1] &= ~flags[1:]
        heads = self.offsets[:-1][self.offsets[:-1] < len(flags)]
        tails = self.offsets[1:][self.offsets[1:] > 0] - 1
        opens[heads], closes[tails] = flags[heads], flags[tails]
        starts = np.flatnonzero(opens)
        return Words(self, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Words in order; those of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word in lower case."""
        return run_hashes(self.texts.lower, self.starts, self.ends, seed)


def texts_of(column: pa.Array) -> Texts:
    """The texts of an Arrow string or binary column; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32 if column.type in (pa.string(), pa.binary()) else np.int64) if offsets else np.zeros(1, np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into pieces of about ``size`` bytes of text, each
    with the texts of ``column``; no text is cut."""
    for batch in batches:
        texts, start = texts_of(batch.column(column)), 0
        while start < len(texts):
            low = texts.offsets[start]
            stop = max(start + 1, int(np.searchsorted(texts.offsets, low + size, "right")) - 1)
            part = texts.offsets[start:stop + 1]
            yield batch.slice(start, stop - start), Texts(texts.data[low:part[-1]], part - low)
            start = stop


def lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column that deals ``values`` out in runs of the given lengths."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``count`` of them, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class Lookup:
    """Finds 64-bit hashes in a fixed set: a small table of their low bits
    rejects most values, a binary search settles the rest."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.mask = np.uint64((1 << max(16, int(len(self.values) * 16).bit_length())) - 1)
        self.seen = np.zeros(int(self.mask) + 1, bool)
        self.seen[self.values & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where known values stand in ``hashes``, and which they are."""
        at = np.flatnonzero(self.seen[hashes & self.mask])
        which = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
        known = self.values[which] == hashes[at]
        return at[known], which[known]
