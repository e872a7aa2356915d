"""Gradient-boosted trees over a few integer features, with inference compiled to a plain SQL expression.

Spark aggregates the examples to one row per distinct feature vector. The trees are fitted to that summary with Newton
steps on the logistic loss (Friedman, Annals of Statistics 2001), so no Python runs on the executors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, expr

from tillwise.llm.odds import sigmoid
from tillwise.session import collect_bounded

L2_REGULARIZATION = 1.0
MIN_SPLIT_GAIN = 0.5
# For confidently wrong predictions the loss is nearly linear, so an unclipped Newton step would badly overshoot.
MAX_DELTA_STEP = 3.0


@dataclass(frozen=True)
class Split:
    """A decision tree node. Rows with ``feature <= limit`` go to ``low``; a float child is a leaf value in log odds."""

    feature: str
    limit: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the predicted log odds."""

    trees: tuple[Split | float, ...]

    def probability(self) -> Column:
        """Return the predicted probability of label 1, computed from the feature columns."""
        return 1 / (1 + exp(-expr(" + ".join(map(_tree_to_sql, self.trees)))))


def fit_boosted_trees(
    examples_df: DataFrame,
    num_rounds: int = 40,
    max_depth: int = 6,
    learning_rate: float = 0.5,
    max_patterns: int = 100_000,
) -> BoostedTrees:
    """Fit a classifier to a 0/1 ``label``, using all other columns as features.

    Raises if there are more than ``max_patterns`` distinct feature vectors.
    """
    feature_names = examples_df.drop("label").columns
    patterns_df = examples_df.groupBy(*feature_names).agg(F.sum("label"), count("*"))
    table = np.array(
        sorted(collect_bounded(patterns_df, max_patterns)), np.int64
    ).reshape(-1, len(feature_names) + 2)
    *features, positives, counts = table.T
    log_odds = np.zeros(len(table))

    def build_tree(
        rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth_left: int
    ) -> Split | float:
        splits = [
            _find_best_split(values[rows], residuals[rows], hessians[rows])
            for values in features
            if depth_left and len(rows)
        ]
        gain, threshold = max(splits, default=(0, 0))
        if gain < MIN_SPLIT_GAIN:
            step = residuals[rows].sum() / (hessians[rows].sum() + L2_REGULARIZATION)
            leaf = learning_rate * float(np.clip(step, -MAX_DELTA_STEP, MAX_DELTA_STEP))
            log_odds[rows] += leaf
            return leaf
        best_feature = splits.index((gain, threshold))
        is_low = features[best_feature][rows] <= threshold
        low, high = (
            build_tree(rows[mask], residuals, hessians, depth_left - 1)
            for mask in (is_low, ~is_low)
        )
        return Split(feature_names[best_feature], threshold, low, high)

    trees = []
    for _ in range(num_rounds):
        probs = sigmoid(log_odds)
        trees.append(
            build_tree(
                np.arange(len(table)),
                positives - counts * probs,
                counts * probs * (1 - probs),
                max_depth,
            )
        )
    return BoostedTrees(tuple(trees))


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the gain and threshold of the best split on one feature."""
    cum_resid, cum_hess = (
        np.bincount(values - values.min(), weights).cumsum()
        for weights in (residuals, hessians)
    )
    scores = cum_resid**2 / (cum_hess + L2_REGULARIZATION) + (
        cum_resid[-1] - cum_resid
    ) ** 2 / (cum_hess[-1] - cum_hess + L2_REGULARIZATION)
    return float(scores.max() - scores[-1]), int(values.min() + scores.argmax())


def _tree_to_sql(tree: Split | float) -> str:
    if isinstance(tree, Split):
        return f"if(`{tree.feature}` <= {tree.limit}, {_tree_to_sql(tree.low)}, {_tree_to_sql(tree.high)})"
    return f"{tree:e}"
