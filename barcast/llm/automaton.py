"""A smoothed n-gram model represented as a weighted automaton with failure (backoff) arcs."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

# Maximum number of text segments processed together in each vectorised step.
LANES = 4096


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating each context's counts with the next lower-order distribution.

    For a context with count c, the lower-order distribution is weighted as
    ``strength * c ** growth`` observations. This is Witten-Bell smoothing with the number of
    distinct continuations estimated by Heaps' law, so a state's arcs and failure weight need only
    its own counts. ``pseudo_count`` is added to every unigram and to a single out-of-vocabulary
    class.
    """

    strength: float = 6.0
    growth: float = 0.8
    pseudo_count: float = 0.1

    def prior_weight(self, count: np.ndarray) -> np.ndarray:
        return self.strength * count**self.growth

    def word_probability(
        self, count: np.ndarray, num_tokens: int, vocab_size: int
    ) -> np.ndarray:
        return (count + self.pseudo_count) / (
            num_tokens + self.pseudo_count * (vocab_size + 1)
        )


class NGrams(NamedTuple):
    """N-grams indexed by id, unigrams first, with the ids of their components.

    ``context`` is the n-gram without its last ``word``; ``suffix`` omits the first word instead.
    For a unigram, both refer to the empty n-gram, whose id equals the number of n-grams.
    """

    length: np.ndarray
    context: np.ndarray
    word: np.ndarray
    suffix: np.ndarray


class BackoffAutomaton:
    """Automaton with one state per observed context and one arc per observed n-gram.

    Each state backs off to its suffix through a failure arc.
    """

    def __init__(
        self,
        ngrams: NGrams,
        counts: np.ndarray,
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        self._root = len(counts)
        self._words = len(unigram_probs)
        self._order = int(ngrams.length.max())
        counts = counts.astype(np.float64)
        probs = np.zeros(len(counts))
        probs[: self._words] = unigram_probs
        for length in range(2, self._order + 1):
            ids = np.flatnonzero(ngrams.length == length)
            context_counts = counts[ngrams.context[ids]]
            # Only a hash collision can make an n-gram more frequent than its context or suffix.
            counts[ids] = np.minimum(
                counts[ids], np.minimum(context_counts, counts[ngrams.suffix[ids]])
            )
            prior = smoothing.prior_weight(np.maximum(context_counts, 1))
            backoff_probs = probs[ngrams.suffix[ids]]
            probs[ids] = (counts[ids] + prior * backoff_probs) / (
                context_counts + prior
            )

        arcs = np.flatnonzero((counts > 0) | (ngrams.length == 1))
        is_state = (counts[arcs] > 0) & (ngrams.length[arcs] < self._order)
        self._arcs = pd.Index(
            ngrams.context[arcs].astype(np.int64) * self._words + ngrams.word[arcs]
        )
        self._arc_weight = np.log10(probs[arcs])
        self._arc_target = np.where(is_state, arcs, ngrams.suffix[arcs])
        states = arcs[is_state]
        prior = smoothing.prior_weight(counts[states])
        self._failure_target = ngrams.suffix
        self._failure_weight = np.zeros(len(counts))
        self._failure_weight[states] = np.log10(prior / (counts[states] + prior))

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, backing off until an arc matches.

        Returns the next states and the log10 transition weights.
        """
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc = self._arcs.get_indexer(states[pending] * self._words + words[pending])
            matched = pending[arc >= 0]
            pending = pending[arc < 0]
            arc = arc[arc >= 0]
            weights[matched] += self._arc_weight[arc]
            states[matched] = self._arc_target[arc]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure_target[states[pending]]
        return states, weights

    def traverse(self, words: np.ndarray, reset_mask: np.ndarray) -> np.ndarray:
        """Return each word's log10 probability given its left context.

        The state resets to the root wherever ``reset_mask`` is true. A state holds at most
        ``order - 1`` words of context, so warming up each lane on that many preceding words gives
        the same state as a sequential traversal.
        """
        stride = -(-len(words) // LANES)
        lane_starts = np.arange(0, len(words), stride)
        states = np.full(len(lane_starts), self._root)
        weights = np.empty((stride, len(lane_starts)))
        for offset in range(1 - self._order, stride):
            positions = np.clip(lane_starts + offset, 0, len(words) - 1)
            states[reset_mask[positions]] = self._root
            states, weights[max(offset, 0)] = self.step(states, words[positions])
        return weights.T.ravel()[: len(words)]
