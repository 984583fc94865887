"""Whole texts as byte arrays inside a task: bounded slices of Arrow batches, substring and shingle hashes.

A text column arrives as Arrow batches. ``slices`` cuts a batch into runs of
whole rows of a few megabytes, so that the arrays derived from them stay small
however long a batch is; a single text longer than that forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Random odd multiplier of the polynomial hash and a random code for each byte value.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_CODES = np.random.default_rng(20260302).integers(1, 1 << 64, 256, dtype=np.uint64)

_powers: dict[int, np.ndarray] = {}


@dataclass
class Slice:
    """Rows ``first`` to ``last`` (exclusive) of a batch; row i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Row (counted from the slice's start) that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Consecutive rows of a string column as bytes; a null text is an empty one."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield Slice(first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last
    pa.default_memory_pool().release_unused()  # workers are kept between tasks, and so is what they hold


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2^64; kept for the worker's next slice."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        factors = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if count <= 2 * SLICE_BYTES:
            _powers[int(base)] = known
    return known[:count]


class Substrings:
    """64-bit hashes of any substrings of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers(_INVERSE, len(data)), out=self.sums[1:])
        self.scale = powers(_MULTIPLIER, len(data) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.scale[starts])


WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a slice: byte spans, hash of each word, and for each row the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(part: Slice) -> Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` with A-Z in lower case; none spans two rows."""
    data = _LOWER[part.data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~WHITE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cuts = part.bounds[1:-1]
    starts_at = inside & ~before
    ends_at = before & ~inside
    touching = cuts[(cuts > 0) & (cuts < len(data))]
    touching = touching[inside[touching] & before[touching]]
    starts_at[touching] = True
    ends_at[touching] = True
    starts, ends = np.flatnonzero(starts_at), np.flatnonzero(ends_at)
    return Words(starts, ends, Substrings(data).hashes(starts, ends), np.searchsorted(starts, part.bounds))


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each row, and the rows they belong to.

    A row with fewer words has its whole sequence as its one shingle; a row
    without words has none.
    """
    counts = np.diff(found.bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    total, factors = found.hashes.copy(), powers(_MULTIPLIER, size)
    following = found.hashes
    ends = found.bounds[1:][rows]
    places = np.arange(len(rows))
    for step in range(1, size):
        following = np.append(following[1:], np.uint64(0))
        total += np.where(places + step < ends, following * factors[step], np.uint64(0))
    keep = (places + size <= ends) | ((places == found.bounds[:-1][rows]) & (counts[rows] < size))
    return mix(total[keep]), rows[keep]
