"""Re-Pair compression of token ids (Larsson and Moffat, 1999), with random access."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from barcast.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# A rule stores two symbols and a length, so it needs at least four uses to save space.
MIN_PAIR_COUNT = 4


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of ``symbols``: token ids below ``terminals``, and rules otherwise.

    Rule ``n`` is symbol ``terminals + n``. It expands to ``left[n]`` followed by ``right[n]``,
    for a total of ``lengths[n]`` token ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @cached_property
    def _expansion(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int32), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._expansion.take(self.symbols))

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        stop = self._offsets[-1] if stop is None else stop
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        base_offset = self._offsets[first]
        ids = np.empty(self._offsets[last] - base_offset, np.int32)
        symbols = self.symbols[first:last]
        positions = self._offsets[first:last] - base_offset
        while len(symbols):
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.terminals)
            rules = symbols[nonterminals].astype(np.intp) - self.terminals
            positions = positions[nonterminals]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate(
                [positions, positions + self._expansion.take(left)]
            )
        return ids[start - base_offset : stop - base_offset]


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs with new symbols until no pair occurs ``MIN_PAIR_COUNT`` times.

    Each pass replaces every occurrence that is more frequent than the two pairs overlapping it.
    This creates many rules at once while approximating most-frequent-first order. A rare pair
    can never become frequent, so each pass counts only frequent and new pairs.
    """
    size = len(ids)
    symbols = ids.astype(np.int32)
    terminals = int(symbols.max(initial=0)) + 1
    next_pos = np.arange(1, size + 2)
    prev_pos = np.arange(-1, size)
    is_active = np.ones(size, bool)
    lengths = np.ones(terminals, np.int32)
    left = np.empty(0, np.int32)
    right = np.empty(0, np.int32)
    positions = np.arange(max(size - 1, 0))
    while True:
        pairs = symbols.take(positions) * np.int64(len(lengths)) + symbols.take(
            next_pos.take(positions)
        )
        ranked_pairs, rank = _rank_frequent_pairs(pairs)
        frequent = np.flatnonzero(rank >= 0)
        positions = positions.take(frequent)
        rank = rank.take(frequent)
        selected = np.flatnonzero(
            _select_non_overlapping(
                rank, next_pos.take(positions[:-1]) == positions[1:]
            )
        )
        merge_pos = positions.take(selected)
        rank = rank.take(selected)
        is_rule = np.bincount(rank, minlength=len(ranked_pairs)) > 1
        if not is_rule.any():
            return Grammar(
                terminals, left, right, lengths[terminals:], symbols.compress(is_active)
            )

        is_replaced = is_rule.take(rank)
        merge_pos = merge_pos[is_replaced]
        rank = rank[is_replaced]
        symbols[merge_pos] = (
            np.cumsum(is_rule, dtype=np.int32) + len(lengths) - 1
        ).take(rank)
        new_left, new_right = np.divmod(ranked_pairs[is_rule], len(lengths))
        left = np.concatenate([left, new_left], dtype=np.int32)
        right = np.concatenate([right, new_right], dtype=np.int32)
        lengths = np.concatenate([lengths, lengths[new_left] + lengths[new_right]])

        removed_pos = next_pos.take(merge_pos)
        successors = next_pos.take(removed_pos)
        is_active[removed_pos], next_pos[merge_pos], prev_pos[successors] = (
            False,
            successors,
            merge_pos,
        )
        is_candidate = np.zeros(size + 1, bool)
        is_candidate[positions] = is_candidate[prev_pos.take(merge_pos)] = True
        is_candidate[prev_pos[size]] = False
        positions = np.flatnonzero(is_candidate[:size] & is_active)


def _rank_frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs by ascending count, and each occurrence's rank (-1 if rare)."""
    index_bits = len(pairs).bit_length()
    if int(pairs.max(initial=0)).bit_length() + index_bits < 64:
        # Sorting values packed with their index is several times faster than argsort.
        packed = np.sort(pairs << index_bits | np.arange(len(pairs)))
        sorted_pairs = packed >> index_bits
        order = packed & (1 << index_bits) - 1
    else:
        order = np.argsort(pairs)
        sorted_pairs = pairs[order]
    runs = run_offsets(sorted_pairs)
    counts = np.diff(runs)
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    frequent = frequent[np.argsort(counts[frequent], kind="stable")]
    rank_of_run = np.full(len(counts), -1, np.int32)
    rank_of_run[frequent] = np.arange(len(frequent))
    rank = np.empty(len(pairs), np.int32)
    rank[order] = np.repeat(rank_of_run, counts)
    return sorted_pairs[runs[frequent]], rank


def _select_non_overlapping(rank: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences that outrank those they overlap.

    In a run of one repeated symbol, only every second occurrence is eligible.
    """
    repeats = np.flatnonzero(overlaps_next & (rank[1:] == rank[:-1])) + 1
    runs = run_offsets(repeats - np.arange(len(repeats)))
    rank = rank.copy()
    rank[repeats[concat_ranges(0, np.diff(runs)) % 2 == 0]] = -1
    is_selected = rank >= 0
    is_selected[1:] &= ~overlaps_next | (rank[1:] > rank[:-1])
    is_selected[:-1] &= ~overlaps_next | (rank[:-1] > rank[1:])
    return is_selected
