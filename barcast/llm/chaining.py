"""Collinear chaining of exact matches between two texts, and alignment along a chain."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Gap penalty per skipped word in either text; a matched word scores 1.
GAP_COST = 1 / 32
# Maximum gap, in words, between consecutive anchors in a chain.
MAX_GAP_WORDS = 128
# (text, source) word skips to try when extending an alignment past a mismatch, cheapest first.
_SKIPS = sorted(((i, j) for i in range(4) for j in range(4) if i or j), key=max)


class Anchor(NamedTuple):
    """An exact ``length``-word match at ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """Aligned word ranges of a text and its source, with their match and edit counts."""

    start: int
    end: int
    source_start: int
    source_end: int
    matches: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over ``(score, item)`` entries."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self._tree = [self.NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        node = index + 1
        while node < len(self._tree) and self._tree[node] < entry:
            self._tree[node] = entry
            node += node & -node

    def best(self, prefix_length: int) -> tuple[float, int]:
        max_entry = self.NOTHING
        while prefix_length:
            max_entry = max(max_entry, self._tree[prefix_length])
            prefix_length &= prefix_length - 1
        return max_entry


def find_anchors(
    text: list[int], source: list[int], width: int, positions: set[int]
) -> list[Anchor]:
    """Find maximal exact matches containing a ``width``-word seed at the given text positions."""
    seed_index: dict[tuple, dict[int | None, list[int]]] = {}
    for pos in positions:
        seed_index[tuple(text[pos : pos + width])] = {}
    for pos, seed in enumerate(zip(*(source[offset:] for offset in range(width)))):
        if seed in seed_index:
            seed_index[seed].setdefault(source[pos - 1] if pos else None, []).append(
                pos
            )
    anchors = set()
    for pos in positions:
        for prev_word, source_starts in seed_index[
            tuple(text[pos : pos + width])
        ].items():
            if pos - 1 not in positions or prev_word != text[pos - 1]:
                for source_start in source_starts:
                    left_len = _match_length(
                        text, source, pos - 1, source_start - 1, -1
                    )
                    right_len = _match_length(text, source, pos, source_start, 1)
                    anchors.add(
                        Anchor(
                            pos - left_len,
                            source_start - left_len,
                            left_len + right_len,
                        )
                    )
    return sorted(anchors)


def _match_length(text: list[int], source: list[int], i: int, j: int, step: int) -> int:
    length = 0
    while 0 <= i < len(text) and 0 <= j < len(source) and text[i] == source[j]:
        i, j, length = i + step, j + step, length + 1
    return length


def score_chains(anchors: Sequence[Anchor]) -> tuple[list[float], list[int]]:
    """Return the score and predecessor index (or -1) of the best chain ending at each anchor.

    Anchors must be sorted by start. The gap cost is linear in both texts, so it splits into one
    term for each end of the gap. A sweep over the text then only needs a prefix-maximum query,
    by source position, over the anchors that have already ended.
    """
    source_ends = sorted({anchor.source_end for anchor in anchors})
    tree = MaxFenwickTree(len(source_ends))
    pending = sorted(range(len(anchors)), key=lambda idx: -anchors[idx].end)
    scores, predecessors = [], []
    for anchor in anchors:
        while anchors[pending[-1]].end <= anchor.start:
            idx = pending.pop()
            ended = anchors[idx]
            adjusted_score = scores[idx] + GAP_COST * (ended.end + ended.source_end)
            tree.offer(
                bisect_left(source_ends, ended.source_end), (adjusted_score, idx)
            )
        adjusted_score, idx = tree.best(bisect_right(source_ends, anchor.source_start))
        gain = adjusted_score - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.length + max(gain, 0))
        predecessors.append(idx if gain > 0 else -1)
    return scores, predecessors


def build_chains(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Partition anchors sorted by start into collinear chains, highest score first."""
    scores, predecessors = score_chains(anchors)
    unused = set(range(len(anchors)))
    for idx in sorted(unused, key=lambda idx: -scores[idx]):
        chain = []
        while idx in unused and (
            not chain or _gap(anchors[idx], chain[-1]) <= MAX_GAP_WORDS
        ):
            unused.remove(idx)
            chain.append(anchors[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def _gap(left: Anchor, right: Anchor) -> int:
    return max(right.start - left.end, right.source_start - left.source_end)


def align(
    text: list[int], source: list[int], chain: Sequence[Anchor], similarity: float
) -> Iterator[Alignment]:
    """Yield the alignments along a chain whose match ratio is at least ``similarity``.

    Anchors are verified against the words, and the gaps between them are aligned by edit
    distance. A chain below the threshold is split at the gaps with the most edits. Each segment
    is then extended in both directions.
    """
    chain = [
        a
        for a in chain
        if text[a.start : a.end] == source[a.source_start : a.source_end]
    ]
    gap_edits = [
        edit_distance(text[a.end : b.start], source[a.source_end : b.source_start])
        for a, b in pairwise(chain)
    ]
    pending = [(0, len(chain))] if chain else []
    while pending:
        low, high = pending.pop()
        anchors, edits = chain[low:high], gap_edits[low : high - 1]
        aligned_len = sum(a.length for a in anchors) + sum(
            _gap(a, b) for a, b in pairwise(anchors)
        )
        if (aligned_len - sum(edits)) / aligned_len < similarity:
            max_edits = max(edits)
            split_points = [
                low + 1 + gap for gap, count in enumerate(edits) if count == max_edits
            ]
            pending += pairwise([low, *split_points, high])
            continue
        first, last = anchors[0], anchors[-1]
        left = _extend_alignment(
            text, source, first.start - 1, first.source_start - 1, -1, similarity
        )
        right = _extend_alignment(
            text, source, last.end, last.source_end, 1, similarity
        )
        yield Alignment(
            first.start - left.words,
            last.end + right.words,
            first.source_start - left.source_words,
            last.source_end + right.source_words,
            aligned_len - sum(edits) + left.matches + right.matches,
            sum(edits) + left.edits + right.edits,
        )


class _Extension(NamedTuple):
    words: int
    source_words: int
    matches: int
    edits: int


def _extend_alignment(
    text: list[int],
    source: list[int],
    pos: int,
    source_pos: int,
    step: int,
    similarity: float,
) -> _Extension:
    """Greedily extend in one direction, accepting small edits followed by enough matches."""

    def match_length_at(offset: int, source_offset: int) -> int:
        i = pos + step * offset
        j = source_pos + step * source_offset
        return _match_length(text, source, i, j, step)

    words = source_words = matches = match_length_at(0, 0)
    edits = 0
    while True:
        for skip, source_skip in _SKIPS:
            run = match_length_at(words + skip, source_words + source_skip)
            cost = max(skip, source_skip)
            if run and run >= similarity * (run + cost):
                words = words + skip + run
                source_words = source_words + source_skip + run
                matches, edits = matches + run, edits + cost
                break
        else:
            return _Extension(words, source_words, matches, edits)


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    if left == right:
        return 0
    word_masks: dict[int, int] = {}
    for pos, word in enumerate(left):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    mask = (1 << len(left)) - 1
    vert_pos, vert_neg = mask, 0
    for word in right:
        equal = word_masks.get(word, 0) | vert_neg
        diag_zero = ((equal & vert_pos) + vert_pos ^ vert_pos) | equal
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & mask
        vert_neg = horiz_pos & diag_zero & mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()
