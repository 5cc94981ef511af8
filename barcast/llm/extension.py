"""Vectorized seed extension: find the best alignment of a minimum length through each seed."""

from fractions import Fraction

import numpy as np


def best_extensions(
    left: tuple[np.ndarray, np.ndarray],
    right: tuple[np.ndarray, np.ndarray],
    seed_words: int,
    min_words: int,
    similarity: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the pairs whose seed extends to a qualifying alignment with a match at both ends.

    ``left`` and ``right`` each hold the text and source words, one column per pair, ordered
    outwards from the seed. Returns the indices of the qualifying pairs and one row for each: the
    left and right extension lengths in the text, the same for the source, and the alignment's
    match and edit counts.
    """
    max_len = len(left[0])
    reward = similarity.denominator - similarity.numerator
    penalty = similarity.numerator
    band = int((max_len + seed_words) * (1 - similarity))
    # Pack (score, matches, diagonal) into one integer so that a single max tracks all three.
    match_stride = 4 * band + 1
    score_stride = match_stride * (2 * max_len + seed_words + 1)
    match_score = reward * score_stride + match_stride
    edit_cost = penalty * score_stride
    neg_inf = -4 * (max_len + seed_words) * (match_score + edit_cost)
    left_ends, right_ends = (
        _best_alignment_ends(*side, band, match_score, edit_cost, neg_inf)
        for side in (left, right)
    )

    lengths = np.arange(max_len + 1)
    min_right = np.maximum(min_words - seed_words - lengths, 0)
    totals = (
        left_ends
        + seed_words * match_score
        + np.maximum.accumulate(right_ends[::-1])[::-1][min_right]
    )
    pairs = np.flatnonzero(totals.max(axis=0) >= 0)
    left_len = totals[:, pairs].argmax(axis=0)
    right_len = np.where(
        lengths[:, None] >= min_right[left_len], right_ends[:, pairs], neg_inf
    ).argmax(axis=0)
    score, remainder = np.divmod(totals[left_len, pairs], score_stride)
    matches = remainder // match_stride
    source_left_len = left_len + left_ends[left_len, pairs] % match_stride - band
    source_right_len = right_len + right_ends[right_len, pairs] % match_stride - band
    edits = (reward * matches - score) // penalty
    return pairs, np.column_stack(
        [left_len, right_len, source_left_len, source_right_len, matches, edits]
    )


def _best_alignment_ends(
    text, source, band: int, match_score: int, edit_cost: int, neg_inf: int
) -> np.ndarray:
    """For each text prefix length, score the best banded alignment that ends in a match."""
    max_len, n_pairs = text.shape
    dtype = np.promote_types(np.int32, np.min_scalar_type(4 * neg_inf))
    diagonals = np.arange(2 * band + 1, dtype=dtype)[:, None]
    source = np.pad(source, ((band, band), (0, 0)))
    end_scores = np.full((max_len + 1, n_pairs), neg_inf, dtype)
    end_scores[0] = band
    scores = np.where(diagonals < band, neg_inf, (band - diagonals) * edit_cost).repeat(
        n_pairs, axis=1
    )
    active = np.arange(n_pairs)
    for row in range(max_len):
        is_match = source[row : row + len(diagonals)] == text[row]
        candidates = (scores + (match_score - neg_inf)) * is_match + neg_inf
        end_scores[row + 1, active] = (candidates + diagonals).max(axis=0)
        scores -= edit_cost
        np.maximum(candidates[:-1], scores[1:], out=candidates[:-1])
        np.maximum(scores, candidates, out=scores)
        for power in range(band.bit_length()):
            skip = 1 << power
            np.maximum(
                scores[skip:], scores[:-skip] - skip * edit_cost, out=scores[skip:]
            )
        is_viable = scores.max(axis=0) >= -band * edit_cost
        if not is_viable.any():
            break
        if 4 * np.count_nonzero(is_viable) < 3 * len(active):
            active, scores, text, source = (
                array.compress(is_viable, axis=-1)
                for array in (active, scores, text, source)
            )
    return end_scores
