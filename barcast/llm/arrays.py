"""Vectorised helpers for ragged arrays stored as flat values and offsets."""

import ctypes
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# glibc malloc parameters M_TRIM_THRESHOLD and M_MMAP_THRESHOLD, in bytes.
_ALLOCATOR_SETTINGS = {-1: 256 << 20, -3: 32 << 20}


def configure_allocator() -> None:
    """Configure this worker's allocator to reuse the memory freed by temporary arrays.

    By default, freed memory is returned to the OS and page faults take a third of the runtime.
    """
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        for setting, size in _ALLOCATOR_SETTINGS.items():
            mallopt(setting, size)
        pa.set_memory_pool(pa.system_memory_pool())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total weight exceeds ``limit`` by at most one item."""
    boundaries = run_offsets(lengths_to_offsets(weights)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of 64-bit keys, and the sorted keys.

    A direct sort is much faster than argsort, so each key's index is packed into its low bits.
    Keys too wide to fit alongside the index have their own low bits truncated, and a second sort
    runs if the truncation leaves them out of order.
    """
    if not len(keys):
        return np.empty(0, np.int64), keys
    packed = (keys - keys.min()).view(np.uint64)
    index_bits = len(keys).bit_length()
    packed >>= max(0, int(packed.max()).bit_length() + index_bits - 64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_order = np.argsort(sorted_keys, kind="stable")
        return order.take(fixup_order), sorted_keys.take(fixup_order)
    return order, sorted_keys


class DistinctKeys:
    """Sorted distinct ``keys`` with their ``counts`` and ``first`` occurrence indices.

    ``numbers`` is the inverse index, mapping each input value to its position in ``keys``.
    """

    def __init__(self, values: np.ndarray):
        order, sorted_keys = sort_keys(values)
        offsets = run_offsets(sorted_keys)
        self.keys = sorted_keys[offsets[:-1]]
        self.counts = np.diff(offsets)
        self.first = order[offsets[:-1]]
        self.numbers = np.empty(len(values), np.int32)
        self.numbers[order] = parent_indices(self.counts)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of one list per row."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list of 64-bit integers as a binary row of varints.

    Each byte holds seven bits of a value, so small values take fewer bytes.
    """
    remaining = values.astype(np.uint64)
    max_bytes = max(1, -(-int(remaining.max(initial=0)).bit_length() // 7))
    encoded = np.empty((len(remaining), max_bytes), np.uint8)
    for byte_idx in range(max_bytes):
        payload = remaining.astype(np.uint8) & 127
        remaining >>= 7
        encoded[:, byte_idx] = payload | (remaining != 0).view(np.uint8) << 7
    is_used = encoded != 0
    is_used[:, 0] = True
    data = encoded.ravel().compress(is_used.ravel())
    return to_binary(data, np.append(0, np.flatnonzero(data < 128) + 1)[offsets])


def from_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``to_varints`` into signed values and offsets."""
    data, byte_offsets = from_binary(column, np.uint8)
    ends = np.flatnonzero(data < 128)
    sizes = np.diff(ends, prepend=-1).astype(np.uint8)
    values = data[ends].astype(np.int64)
    for offset_from_end in range(1, sizes.max(initial=1)):
        pending = np.flatnonzero(sizes > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[ends[pending] - offset_from_end] & 127
        )
    return values, np.searchsorted(ends, byte_offsets)
