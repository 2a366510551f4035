"""NumPy building blocks for the work inside a task.

A ragged array is a flat array with ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def mix64_scalar(value: int) -> int:
    """:func:`mix` for the low 64 bits of a Python integer."""
    value %= 2**64
    value = (value ^ value >> 30) * _MIX_MULTIPLIER_1 % 2**64
    value = (value ^ value >> 27) * _MIX_MULTIPLIER_2 % 2**64
    return value ^ value >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def owners(lengths: np.ndarray) -> np.ndarray:
    """For each value of a ragged array, the number of its row."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    steps = np.repeat(starts - bounds[:-1], lengths)
    steps += np.arange(bounds[-1])
    return steps


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array, in 64 bits; 0 for an empty row."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = bounds[:-1] < bounds[1:]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks the first value and each one that differs from the value before it."""
    marks = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=marks[1:])
    return marks


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each row of a ragged array, and their bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_new = run_start_mask(values)
    is_new[bounds[bounds < len(values)]] = True
    return values[is_new], lengths_to_offsets(row_sums(is_new, bounds))


def slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``limit``; a heavier item stands alone."""
    bounds = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of an Arrow list column; a null list is empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers for a shuffle or a table. Bytes of equal weight are stored together."""
    values = values.astype("<u8")
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def decompress_ints(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """The integers given to :func:`pack`, as signed or unsigned 64-bit values."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for weight, plane in enumerate(planes):
        values[:, weight] = plane
    return values.view(dtype).ravel()


@dataclass(frozen=True)
class HashTable:
    """An open-addressing table from unsigned 64-bit keys to integers from 0 on."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, capacity: int, dtype: type) -> "HashTable":
        """A table that ``capacity`` keys fill at most by half. ``dtype`` is a signed type."""
        size = 2 << max(capacity - 1, 1).bit_length()
        return cls(np.zeros(size, np.uint64), np.full(size, -1, dtype))

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        """The table of distinct ``keys``."""
        table = cls.empty(len(keys), values.dtype)
        table.add(keys, values)
        return table

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Enter distinct new keys, within the table's capacity."""
        slots = self._home(keys)
        while len(keys):
            free = self.values[slots] < 0
            self.keys[slots[free]] = keys[free]
            seated = free & (self.keys[slots] == keys)
            self.values[slots[seated]] = values[seated]
            keys, values = keys[~seated], values[~seated]
            slots = (slots[~seated] + 1) & (len(self.keys) - 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        slots = self._home(keys)
        found = self.values.take(slots)
        pending = np.flatnonzero((found >= 0) & (self.keys.take(slots) != keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & (len(self.keys) - 1)
            found[pending] = values = self.values[slots]
            clashes = np.flatnonzero(
                (values >= 0) & (self.keys[slots] != keys[pending])
            )
            pending, slots = pending[clashes], slots[clashes]
        return found

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> (65 - len(self.keys).bit_length())).view(
            np.int64
        )
