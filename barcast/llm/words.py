"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    configure_allocator,
)

# Bytes of text a task processes at a time. The derived arrays are about 30 times larger.
BLOCK_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 64

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class HashedWords(NamedTuple):
    """A flat array of word hashes for all texts, with each text's offset into it."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, lengths and per-text counts of sliding windows of ``width`` words.

        A shorter text yields one window, and a text without words yields none.
        """
        lengths = np.minimum(self.counts, width)
        n_windows = np.where(lengths > 0, self.counts - lengths + 1, 0)
        return (
            concat_ranges(self.offsets[:-1], n_windows),
            np.repeat(lengths, n_windows),
            n_windows,
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> HashedWords:
    """Split texts on separator bytes, lowercase A-Z and hash each word. Nulls have no words."""
    raw, offsets = from_binary(texts, np.uint8)
    translation = bytes.maketrans(separators, b" " * len(separators)).lower()
    padded = (
        np.insert(raw, offsets[:-1], ord(" ")).tobytes().translate(translation)
        + b" " * 8
    )
    in_word = np.frombuffer(padded, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    return HashedWords(
        hash_spans(padded, starts, boundaries[1::2] - starts),
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span in full, in 8-byte chunks. ``data`` must end with 8 bytes of padding."""
    chunk_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(chunk_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_extra)
    offsets = 8 * concat_ranges(1, n_extra)
    chunks = (
        chunk_view[starts[span] + offsets]
        & _LOW_BYTES[np.minimum(lengths[span] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks + mix64(offsets)), lengths_to_offsets(n_extra)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64))


class NGramHasher:
    """Polynomial rolling hash that uses prefix sums to hash any n-gram in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), _ODD_MULTIPLIER, np.uint64))
        self._sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
        inverse = pow(_ODD_MULTIPLIER, -1, 1 << 64)
        self._inverse_powers = np.cumprod(np.full(len(hashes), inverse, np.uint64))

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        shifted = self._sums[starts + lengths] - self._sums[starts]
        return mix64(shifted * self._inverse_powers[starts])


def slice_by_text_size(
    texts: pa.Array, target_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` each, keeping every text intact."""
    configure_allocator()
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES,
        target_bytes,
    )


def apply_to_texts(
    kernel: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF over size-bounded chunks, returning one value per text."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_text_size(texts):
                yield kernel(texts[chunk])

    # Mark the UDF nondeterministic so Spark does not evaluate it again in a pushed-down filter.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(text)
