"""Shingle sets, their PartEnum signatures (Arasu, Ganti and Kaushik, 2006) and exact overlaps."""

from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barcast.llm.arrays import (
    DistinctKeys,
    mix64,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)
from barcast.llm.words import NGramHasher, split_words

# Each partition of the hash space has three parts, and each pair of parts forms a signature. Sets
# that differ by at most one shingle in a partition therefore share one of its signatures.
PARTS = 3
SUBSETS = tuple(combinations(range(PARTS), PARTS - 1))

# Above this document frequency, a matrix product is cheaper than enumerating a shingle's pairs.
_DENSE_DOC_FREQUENCY = 24
_WORK_ITEMS = 1 << 20


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, as a flat array with per-set offsets."""

    shingles: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Build ``width``-word shingle sets; shorter texts yield one shingle and blank texts none."""
    words = split_words(texts)
    starts, lengths, counts = words.windows(width)
    shingles = NGramHasher(words.hashes).at(starts, lengths)
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_idx = run_offsets(shingles, parent_indices(counts))[:-1]
    return ShingleSets(shingles[distinct_idx], np.searchsorted(distinct_idx, offsets))


class Signatures:
    """Signatures of each set, for every size band that could contain a similar, larger set.

    Band ``b`` covers set sizes with bit length ``b``. An *entry* is a (set, band) pair. A similar
    set can lack at most ``prefix - 1`` of an entry's signatures. This enables prefix filtering:
    under any global ordering, two similar sets share a signature among their first ``prefix``.
    """

    def __init__(self, sets: ShingleSets, threshold: Fraction, key_bits: int):
        sizes = sets.sizes
        max_match_size = sizes * threshold.denominator // threshold.numerator
        first_band = _bit_length(sizes)
        last_band = _bit_length(max_match_size)
        n_entries = np.where(sizes > 0, last_band - first_band + 1, 0)
        self._set = parent_indices(n_entries)
        band = concat_ranges(first_band, n_entries)
        size = sizes[self._set]
        band_max_size = (1 << band) - 1

        # One partition per two differences would suffice; extras allow pruning frequent signatures.
        n_partitions = (
            2 * _max_symmetric_difference(2 * band_max_size, threshold) // 3 + 1
        )
        match_size = np.minimum(max_match_size[self._set], band_max_size)
        max_difference = _max_symmetric_difference(size + match_size, threshold)
        # The first difference in a partition changes two signatures; a second can change the third.
        self._prefix = max_difference + np.minimum(max_difference, n_partitions) + 1
        self._per_entry = n_partitions * len(SUBSETS)

        n_parts = n_partitions * PARTS
        shingles = sets.shingles[concat_ranges(sets.offsets[self._set], size)]
        part = (shingles >> 33).view(np.int64) * np.repeat(n_parts, size) >> 31
        part_hashes = np.zeros(n_parts.sum(), np.uint64)
        np.add.at(
            part_hashes,
            part + np.repeat(lengths_to_offsets(n_parts)[:-1], size),
            shingles,
        )
        projections = np.column_stack(
            [sum(part_hashes[part::PARTS] for part in subset) for subset in SUBSETS]
        )
        salts = mix64(concat_ranges(band << 40, self._per_entry))
        self.distinct = DistinctKeys(
            mix64(projections.ravel() + salts) >> 64 - key_bits
        )

    def first_holders(self) -> np.ndarray:
        """Return the index of the first set containing each distinct signature."""
        return np.repeat(self._set, self._per_entry)[self.distinct.first]

    def shared_prefixes(self, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the set and signature indices of prefix signatures shared with other sets.

        Signatures are ordered by ascending corpus frequency. Those built from boilerplate or
        empty parts sort last, so they fall outside the prefix of a text with unique content.
        """
        entry_idx = parent_indices(self._per_entry)
        sig_idx = self.distinct.numbers
        is_shared = frequency[sig_idx] > 1
        free_slots = self._prefix - np.bincount(
            entry_idx[~is_shared], minlength=len(self._prefix)
        )
        eligible_idx = np.flatnonzero(is_shared & (free_slots > 0)[entry_idx])
        entry_idx = entry_idx[eligible_idx]
        sig_idx = sig_idx[eligible_idx]
        sig_idx = sig_idx[np.lexsort((sig_idx, frequency[sig_idx], entry_idx))]
        in_prefix = (
            concat_ranges(0, np.diff(run_offsets(entry_idx))) < free_slots[entry_idx]
        )
        return self._set[entry_idx[in_prefix]], sig_idx[in_prefix]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _max_symmetric_difference(
    combined_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the maximum symmetric difference of two similar sets, given their combined size."""
    ratio = (1 - threshold) / (1 + threshold)
    return combined_size * ratio.numerator // ratio.denominator


def find_similar_sets(
    sets: ShingleSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the higher index, lower index and Jaccard similarity of each similar pair.

    Expects a small number of non-empty sets.
    """
    overlap = _intersection_sizes(sets)
    sizes = sets.sizes
    src_idx, dst_idx = np.nonzero(
        np.tril(_meets_jaccard_threshold(overlap, sizes, threshold), -1)
    )
    intersection = overlap[src_idx, dst_idx]
    return (
        src_idx,
        dst_idx,
        intersection / (sizes[src_idx] + sizes[dst_idx] - intersection),
    )


def cluster_similar_sets(sets: ShingleSets, threshold: Fraction) -> np.ndarray:
    """Label each set with the smallest index in its connected component.

    Expects a small number of non-empty sets.
    """
    adjacency = _meets_jaccard_threshold(
        _intersection_sizes(sets), sets.sizes, threshold
    )
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _meets_jaccard_threshold(
    overlap: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    union = np.add.outer(sizes, sizes) - overlap
    return overlap * np.int64(threshold.denominator) >= union * threshold.numerator


def _intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Return the matrix of exact pairwise intersection sizes; the diagonal is not meaningful."""
    n_sets = len(sets.sizes)
    order = np.argsort(sets.shingles, kind="stable")
    postings = parent_indices(sets.sizes)[order]
    offsets = run_offsets(sets.shingles[order])
    doc_freq = np.diff(offsets)
    overlap = np.zeros((n_sets, n_sets), np.int32)

    rare = np.flatnonzero((doc_freq > 1) & (doc_freq <= _DENSE_DOC_FREQUENCY))
    for batch in slice_by_weight(doc_freq[rare] ** 2, _WORK_ITEMS):
        starts = offsets[rare[batch]]
        lengths = doc_freq[rare[batch]]
        pair_counts = np.repeat(lengths, lengths)
        src_idx = np.repeat(postings[concat_ranges(starts, lengths)], pair_counts)
        dst_idx = postings[concat_ranges(np.repeat(starts, lengths), pair_counts)]
        np.add.at(overlap.ravel(), src_idx * n_sets + dst_idx, np.int32(1))

    frequent = np.flatnonzero(doc_freq > _DENSE_DOC_FREQUENCY)
    for batch in slice_by_weight(np.full(len(frequent), n_sets), _WORK_ITEMS):
        starts = offsets[frequent[batch]]
        lengths = doc_freq[frequent[batch]]
        incidence = np.zeros((n_sets, len(starts)), np.float32)
        incidence[postings[concat_ranges(starts, lengths)], parent_indices(lengths)] = 1
        overlap += (incidence @ incidence.T).astype(np.int32)
    return overlap
