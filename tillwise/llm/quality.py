"""NBSVM quality classifier: a linear SVM over Naive Bayes features (Wang and Manning, ACL 2012).

Each text is represented by binary hashed n-gram features, scaled by their log-count ratios between the classes. Spark
computes the counts over all labelled texts. A linear hinge-loss model is then fitted to a bounded sample by dual
coordinate descent (Hsieh et al., ICML 2008), and its margins are calibrated to probabilities with Platt scaling.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.documents import apply_text_udf, join_labels, collect_training_sample
from tillwise.llm.odds import log_count_ratios, sigmoid
from tillwise.llm.tasks import Columns, map_batches
from tillwise.llm.words import (
    CHAR_CLASS_TABLE,
    Words,
    splitmix64_finalize,
    ngram_hashes,
    split_text_batches,
    iter_text_chunks,
)

FEATURE_BITS = 20
NUM_FEATURES = 2**FEATURE_BITS
# A word's shape is its first byte, with lowercase and non-ASCII mapped to "a", uppercase to "A" and digits to "0".
WORD_SHAPE_TABLE = np.array(
    [
        (
            ord("A" if char.isupper() else "0" if char.isdigit() else "a")
            if char.isalnum() or char[0] > 127
            else char[0]
        )
        for char in (bytes([byte]) for byte in range(256))
    ],
    np.uint64,
)

CALIBRATION_FOLDS = 3
MAX_EPOCHS = 200
GRADIENT_TOLERANCE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A log-count ratio and a weight per hashed feature. The model is 8 MB regardless of the training set size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        rows, features = ngram_indicators(texts)
        values = _l2_normalize(rows, self.ratios[features])
        return sigmoid(
            np.bincount(rows, values * self.weights[features], len(texts)) + self.bias
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 24 * 2**20,
    cost: float = 1.0,
) -> QualityModel:
    """Fit the classifier to ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is high quality).

    Log-count ratios use every labelled row. The SVM is trained on a deterministic sample of at most ``max_rows``
    untruncated texts and ``max_bytes`` of text; a higher ``cost`` means weaker regularization. With no labels all
    scores are 0.5, and with a single class they are biased towards that class.
    """
    counts = _class_counts(join_labels(docs, labels))
    return train_svm(
        *collect_training_sample(docs, labels, max_rows, max_bytes), counts, cost
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] per row, based only on the full text. Null is treated as empty."""
    return docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, model.scores, "double").alias("score"),
    )


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs as two arrays.

    Runs of punctuation count as words. Features are word unigrams, word bigrams and word-shape trigrams. Binary
    features capture neither text length nor repetition, so a bucketed feature is added for each of those.
    """
    words = Words.of(texts, CHAR_CLASS_TABLE)
    word_hashes = words.hashes()
    row_indices = np.arange(len(texts))
    word_rows = np.repeat(row_indices, words.counts)

    def distinct_keys(rows: np.ndarray, feature_hashes: np.ndarray) -> np.ndarray:
        return _sorted_distinct(
            rows << FEATURE_BITS | (feature_hashes >> 64 - FEATURE_BITS).view(np.int64)
        )

    def ngram_keys(values: np.ndarray, n: int) -> np.ndarray:
        hashes = ngram_hashes(values, n)
        valid_starts = np.flatnonzero(word_rows[: len(hashes)] == word_rows[n - 1 :])
        return distinct_keys(word_rows[valid_starts], hashes[valid_starts])

    bigram_keys = ngram_keys(word_hashes, 2)
    diversity_bucket = (
        10
        * np.bincount(bigram_keys >> FEATURE_BITS, minlength=len(texts))
        // np.maximum(words.counts, 1)
    )
    length_bucket = np.frexp(words.counts)[1].astype(np.int64)
    bucket_keys = [
        distinct_keys(row_indices, splitmix64_finalize(bucket.view(np.uint64)))
        for bucket in (1 + diversity_bucket, -1 - length_bucket)
    ]
    shapes = WORD_SHAPE_TABLE[np.frombuffer(words.data, np.uint8)[words.starts]]
    keys = _sorted_distinct(
        np.concatenate(
            [
                ngram_keys(word_hashes, 1),
                bigram_keys,
                ngram_keys(shapes, 3),
                *bucket_keys,
            ]
        )
    )
    return keys >> FEATURE_BITS, (keys & NUM_FEATURES - 1).astype(np.int32)


def train_svm(
    texts: pa.Array, labels: np.ndarray, counts: np.ndarray, cost: float
) -> QualityModel:
    """Fit and calibrate the SVM. ``counts`` holds per-class document frequencies and must include ``texts``."""
    examples = []
    for chunk in iter_text_chunks(texts):
        rows, features = ngram_indicators(texts[chunk])
        examples += np.split(features, np.flatnonzero(np.diff(rows)) + 1)

    def fit_and_score(
        class_counts: np.ndarray, train_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
        ratios = log_count_ratios(*class_counts).astype(np.float32)
        vectors = [
            (features, _l2_normalize(np.zeros_like(features), ratios[features]))
            for features in examples
        ]
        weights, bias = dual_coordinate_descent(
            [vectors[row] for row in train_rows],
            2 * labels[train_rows] - 1,
            NUM_FEATURES,
            cost,
        )
        return (
            ratios,
            weights,
            bias,
            np.array(
                [weights[features] @ values + bias for features, values in vectors]
            ),
        )

    # Calibration needs out-of-fold margins, so exclude each fold from both the ratios and the weights.
    margins = np.zeros(len(labels))
    folds = np.arange(len(labels)) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        train_counts = counts.copy()
        for row in np.flatnonzero(folds == fold):
            train_counts[labels[row], examples[row]] -= 1
        margins[folds == fold] = fit_and_score(
            train_counts, np.flatnonzero(folds != fold)
        )[-1][folds == fold]
    slope, intercept = _fit_platt_scaling(margins, labels)
    ratios, weights, bias, _ = fit_and_score(counts, np.arange(len(labels)))
    return QualityModel(
        ratios, (slope * weights).astype(np.float32), slope * bias + intercept
    )


def dual_coordinate_descent(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    ``vectors`` are sparse (distinct indices, values) pairs. Raises ``ArithmeticError`` if the solver does not converge.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = [0.0] * len(vectors)
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    signs = signs.tolist()
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            features, values = vectors[row]
            gradient = signs[row] * (float(weights.take(features) @ values) + bias) - 1
            delta = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                - duals[row]
            )
            if delta:
                max_gradient = max(max_gradient, abs(delta) * hessian_diag[row])
                duals[row] += delta
                weights[features] += delta * signs[row] * values
                bias += delta * signs[row]
        if max_gradient < GRADIENT_TOLERANCE:
            return weights, bias
    raise ArithmeticError(f"no convergence in {MAX_EPOCHS} epochs; lower the cost")


def _class_counts(labelled_df: DataFrame) -> np.ndarray:
    """Count the texts per class and feature. Each task pre-aggregates its counts and shuffles them as dense stripes."""
    num_stripes = 2**10

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(2 * NUM_FEATURES, np.int64)
        for batch in split_text_batches(batches):
            rows, features = ngram_indicators(batch["text"])
            np.add.at(
                counts, batch["label"].to_numpy()[rows] * NUM_FEATURES + features, 1
            )
        yield np.arange(num_stripes), list(counts.reshape(num_stripes, -1))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
                sums[stripe] = sums.get(stripe, 0) + counts.values.to_numpy()
        yield list(sums), list(sums.values())

    schema = "stripe long, counts array<long>"
    totals = map_batches(
        map_batches(labelled_df, count_partition, schema).repartition("stripe"),
        merge_counts,
        schema,
    ).toArrow()
    counts = np.zeros((num_stripes, 2 * NUM_FEATURES // num_stripes), np.int64)
    for stripe, stripe_counts in zip(totals["stripe"].to_pylist(), totals["counts"]):
        counts[stripe] = stripe_counts.values
    return counts.reshape(2, NUM_FEATURES)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _l2_normalize(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Divide values by their row's smoothed L2 norm, so that long texts do not get more extreme scores."""
    return (values / np.sqrt(np.bincount(rows, values**2) + 1)[rows]).astype(np.float32)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the slope and intercept of a logistic regression of labels on margins, with light L2 regularization."""
    design_matrix = np.column_stack([margins, np.ones_like(margins)])
    coefs = np.zeros(2)
    l2_penalty = 0.1
    for _ in range(50):
        probs = sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + l2_penalty * np.eye(2)
        coefs -= np.clip(
            np.linalg.solve(
                hessian, design_matrix.T @ (probs - labels) + l2_penalty * coefs
            ),
            -1,
            1,
        )
    return coefs
