"""Log-odds helpers shared by both text classifiers."""

import numpy as np

PRIOR_PSEUDOCOUNT = 10


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def log_count_ratios(
    negative_counts: np.ndarray, positive_counts: np.ndarray
) -> np.ndarray:
    """Compute each feature's smoothed log-count ratio (positive to negative) from per-class document counts.

    Pseudocounts are split between the classes in proportion to their total feature counts. An unseen feature therefore
    has a log ratio of 0 regardless of class imbalance, and a feature seen once stays close to 0.
    """
    positive_share = (positive_counts.sum() + 1) / (
        positive_counts.sum() + negative_counts.sum() + 2
    )
    return np.log(
        (positive_counts / positive_share + PRIOR_PSEUDOCOUNT)
        / (negative_counts / (1 - positive_share) + PRIOR_PSEUDOCOUNT)
    )
