"""Words, lines and hashes of whole Arrow text columns, computed with numpy.

A column of texts is walked in blocks of half a megabyte, so that memory stays bounded however
many rows a batch has; one text longer than a block is a block of its own.  Positions are byte
positions in the block, and a word never runs from one text into the next.

Hashes of 64 bits stand for words and word sequences.  They come from prefix sums of a polynomial
over the items, so that the hash of any run of items costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Work on a block takes some fifty times its size, most of which a Python worker keeps for later tasks.
BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for all bytes but those in ``ranges`` (both ends included)."""
    table = np.ones(256, bool)
    for first, last in ranges:
        table[first : last + 1] = False
    return table


#: Bytes of words between white space: space and the controls from tab to carriage return split.
SPACED = _byte_class((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of lower-case letters, digits and anything outside ASCII.
ALPHANUMERIC = _byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class Runs:
    """Hashes of runs of items; equal runs have equal hashes wherever they stand."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for the items from each start up to its end (exclusive)."""
        back = _power(_BASE_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of each run of ``length`` items, by its start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:][:n] - self.sums[:n]) * _power(_BASE_INVERSE, n))


def byte_runs(data: np.ndarray) -> Runs:
    return Runs(_BYTE_VALUES[data])


@dataclass
class Words:
    """Words of a block: byte positions (end exclusive), the text each is in, its hash."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


@dataclass
class Block:
    """Some neighbouring texts of a column; ``offsets`` has one entry more than there are texts."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Block:
        """The same with A-Z in lower case."""
        return Block(LOWER[self.data], self.offsets)

    def words(self, kind: np.ndarray = SPACED) -> Words:
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = kind[self.data]
        starts = inside[:-1].copy()
        starts[1:] &= ~inside[:-2]
        first = self.offsets[:-1][np.diff(self.offsets) > 0]
        starts[first] = inside[first]
        ends = inside[:-1] & ~inside[1:]
        last = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        ends[last] = inside[last]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        rows = np.searchsorted(self.offsets, starts, side="right") - 1
        return Words(starts, ends, rows, byte_runs(self.data).hashes(starts, ends))

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """The sum of a per-byte quantity over each text."""
        sums = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Walk a column of strings or binaries in blocks; nulls are empty texts."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        yield Block(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def row_bounds(rows: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` texts begins and ends in a list of items sorted by text."""
    return np.searchsorted(rows, np.arange(n + 1))


def same_row(rows: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` items, by its start: does it stay within one text?"""
    n = max(0, len(rows) - length + 1)
    return rows[:n] == rows[length - 1 :][:n]


def covered(starts: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a run of ``length`` from one of ``starts``."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def tally(streams: Iterator[np.ndarray], most: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count equal values over many arrays, giving out partial counts whenever ``most`` are held."""
    keys, counts, held = [], [], 0
    for values in streams:
        key, count = np.unique(values, return_counts=True)
        keys.append(key)
        counts.append(count)
        held += len(key)
        if held > most:
            yield _summed(keys, counts)
            keys, counts, held = [], [], 0
    if held:
        yield _summed(keys, counts)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(at, np.concatenate(counts)).astype(np.int64)
