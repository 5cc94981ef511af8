"""Weak supervision: learning from noisy votes instead of true labels (Ratner et al., 2016).

Both models are fitted on counts of distinct patterns, which Spark aggregates from the corpus. The
number of patterns depends on the labelers and features, not on the size of the corpus.
"""

import numpy as np

# Prior on labeler accuracy, equivalent to 8 correct votes out of 10.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 10
# Labelers are assumed to be better than chance but not perfect.
ACCURACY_RANGE = (0.6, 0.99)


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each row is positive, given votes of +1, -1 or 0 (abstain)."""
    return _logistic(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Agreement between labelers is the only signal, so rows with a single vote are ignored.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    n_votes = counts @ (votes != 0) + PRIOR_VOTES
    for _ in range(iterations):
        p_positive = posterior(votes, accuracies)[:, None]
        n_correct = counts @ (p_positive * (votes > 0) + (1 - p_positive) * (votes < 0))
        accuracies = np.clip(
            (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / n_votes, *ACCURACY_RANGE
        )
    return accuracies


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float = 0.05
) -> np.ndarray:
    """Fit ridge logistic regression coefficients to soft targets using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = _logistic(features @ coefficients)
        gradient = features.T @ (weights * (predicted - targets)) + ridge * coefficients
        hessian = (features.T * weights * predicted * (1 - predicted)) @ features
        coefficients -= np.linalg.solve(
            hessian + ridge * np.eye(len(gradient)), gradient
        )
    return coefficients


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
