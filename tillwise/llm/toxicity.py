"""A convolutional text classifier for toxicity (Kim, EMNLP 2014), with a decision threshold for each language.

Hashed word embeddings are convolved with filters of several widths, and the max-pooled activations feed a logistic
output layer. A single insult therefore has the same effect in a long text as in a short one. The network is trained
in NumPy on a bounded sample; scores and thresholds are computed by Spark from all rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from tillwise.llm.arrays import counts_to_offsets
from tillwise.llm.documents import (
    apply_text_udf,
    join_labels,
    deduplicate_labels,
    collect_training_sample,
)
from tillwise.llm.odds import log_count_ratios, sigmoid
from tillwise.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    normalize_texts,
    splitmix64_finalize,
    iter_text_chunks,
)
from tillwise.operators.joins import broadcast_if_small, lookup_join
from tillwise.session import materialize

BUCKET_BITS = 20
EMBEDDING_DIM = 8
STEM_BYTES = 6
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
WINDOW_BATCH_SIZE = 2**14

BATCH_ROWS = 32
ADAM_LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.5
# Word dropout keeps the network from relying only on the most predictive word in each text.
WORD_DROPOUT = 0.25

THRESHOLD_STEPS = 100
# Shifting a threshold 0.1 away from 0.5 must avoid more than one misclassification to be worthwhile.
THRESHOLD_SHIFT_PENALTY = 10


@dataclass
class ToxicityModel:
    """Network parameters (32 MB regardless of the training data). Row 0 of ``embeddings`` is the padding vector."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        buckets, offsets = hash_words_to_buckets(texts)
        pooled = np.full((len(texts), len(self.filters)), -np.inf, np.float32)
        for start in range(0, offsets[-1], WINDOW_BATCH_SIZE):
            activations = (
                self.filters
                @ self.windows(
                    buckets[start : start + WINDOW_BATCH_SIZE + MAX_FILTER_WIDTH - 1]
                ).T
            )
            rows = slice(
                offsets.searchsorted(start, "right") - 1,
                offsets.searchsorted(start + activations.shape[1]),
            )
            batch_max = np.maximum.reduceat(
                activations, np.maximum(offsets[rows] - start, 0), axis=1
            )
            pooled[rows] = np.maximum(pooled[rows], batch_max.T)
        return sigmoid(
            np.maximum(pooled + self.filter_biases, 0).astype(float) @ self.weights
            + self.bias
        )

    def windows(self, buckets: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings of each sliding window of ``MAX_FILTER_WIDTH`` words."""
        vectors = sum(self.embeddings.take(column, axis=0) for column in buckets.T)
        return np.ascontiguousarray(
            sliding_window_view(vectors.ravel(), MAX_FILTER_WIDTH * EMBEDDING_DIM)[
                ::EMBEDDING_DIM
            ]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    max_bytes: int = 48 * 2**20,
    steps: int = 600,
) -> ToxicityModel:
    """Fit the network to ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Training runs for ``steps`` mini-batches on a deterministic sample of at most ``max_rows`` untruncated texts and
    ``max_bytes`` of text. If there are no toxic examples, the model classifies every text as non-toxic.
    """
    return train_network(
        *collect_training_sample(docs, labels, max_rows, max_bytes), steps
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``lang`` and a toxicity ``score`` from 0 to 1 for each row.

    The score depends only on the text, which is never truncated. Null text is treated as empty.
    """
    return docs.select("doc_id", "lang", _score(docs, model))


def fit_language_thresholds(scored: DataFrame) -> DataFrame:
    """Return the ``threshold`` on ``score`` that minimises errors against ``label`` for each ``lang``, including null.

    Thresholds are regularised towards 0.5, so a language with few labels stays close to it.
    """
    step = least(floor(col("score") * THRESHOLD_STEPS) + 1, lit(THRESHOLD_STEPS)).alias(
        "step"
    )
    # Raising the threshold to a row's step accepts that row, which adds an error if it is toxic and removes one if not.
    error_deltas = scored.groupBy("lang", step).agg(
        F.sum(2 * col("label") - 1).alias("change")
    )
    grid = error_deltas.groupBy("lang").agg(
        map_from_entries(collect_list(struct("step", "change"))).alias("changes")
    )
    grid = grid.withColumn(
        "step", explode(sequence(lit(1).cast("long"), lit(THRESHOLD_STEPS - 1)))
    )
    threshold = col("step") / THRESHOLD_STEPS
    errors = F.sum(zeroifnull(try_element_at("changes", "step"))).over(
        Window.partitionBy("lang").orderBy("step")
    )
    costs = grid.select(
        "lang",
        "step",
        (errors + THRESHOLD_SHIFT_PENALTY * F.abs(threshold - 0.5)).alias("price"),
    )
    return costs.groupBy("lang").agg(
        min_by(threshold, struct("price", "step")).alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel | None = None
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, the language's ``threshold`` and a ``rejected`` flag for each row.

    If ``model`` is omitted, one is fitted to the labels. Languages without labels default to a threshold of 0.5.
    """
    scores = materialize(
        score_toxicity(docs, model or fit_toxicity_model(docs, labels))
    )
    thresholds = fit_language_thresholds(
        lookup_join(scores, deduplicate_labels(labels), ["doc_id"])
    )
    joined = lookup_join(scores, broadcast_if_small(thresholds), ["lang"], "left")
    return joined.fillna({"threshold": 0.5}).withColumn(
        "rejected", col("score") >= col("threshold")
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel | None = None
) -> DataFrame:
    """Drop the rows of ``docs`` that ``classify_toxicity`` rejects, filtering during the scan without a shuffle."""
    score = _score(docs, model or fit_toxicity_model(docs, labels))
    labelled = join_labels(docs, labels, "lang")
    thresholds = broadcast_if_small(
        fit_language_thresholds(labelled.select("lang", "label", score))
    )
    joined = docs.join(thresholds, docs["lang"].eqNullSafe(thresholds["lang"]), "left")
    return joined.filter(score < coalesce(thresholds["threshold"], lit(0.5))).select(
        docs["*"]
    )


def train_network(texts: pa.Array, labels: np.ndarray, steps: int) -> ToxicityModel:
    """Minimise the logistic loss, using Adam for the filters and output layer and SGD for the embeddings."""
    rng = np.random.default_rng(0)
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    filter_mask = (
        np.arange(MAX_FILTER_WIDTH * EMBEDDING_DIM) < EMBEDDING_DIM * widths[:, None]
    )
    model = ToxicityModel(
        embeddings=0.02
        * rng.standard_normal((2**BUCKET_BITS, EMBEDDING_DIM), np.float32),
        filters=0.1 * rng.standard_normal(filter_mask.shape, np.float32) * filter_mask,
        filter_biases=np.tile(
            np.linspace(0, -2, FILTERS_PER_WIDTH, dtype=np.float32), len(FILTER_WIDTHS)
        ),
        weights=np.zeros(len(widths), np.float32),
        bias=np.full(1, -2, np.float32),
    )
    if not labels.any():
        return model
    # Max pooling backpropagates to only one window per filter, so random initialisation would rarely find the few
    # informative words. Initialise the first dimension to each word's log-count ratio instead (Li et al., EMNLP 2017).
    model.embeddings[:, 0] = _initial_log_count_ratios(texts, labels)
    model.embeddings[0] = 0
    model.filters[:, 0] = 1

    dense_params = [model.filters, model.filter_biases, model.weights, model.bias]
    moments = [np.zeros((2, *parameter.shape)) for parameter in dense_params]
    for step in range(1, steps + 1):
        rows = rng.integers(len(labels), size=BATCH_ROWS)
        rows = rows[next(iter_text_chunks(texts.take(rows)))]
        buckets, offsets = hash_words_to_buckets(texts.take(rows))
        buckets[rng.random(len(buckets)) < WORD_DROPOUT] = 0
        dense_grads, pooled_buckets, word_grads = compute_loss_gradients(
            model, buckets, offsets, labels[rows]
        )
        dense_grads[0] *= filter_mask
        lr_scale = min(1, 2 * (1 - step / steps))
        for parameter, gradient, (mean, mean_sq) in zip(
            dense_params, dense_grads, moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            parameter -= (
                lr_scale
                * ADAM_LEARNING_RATE
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-3)
            )
        np.subtract.at(
            model.embeddings,
            pooled_buckets,
            lr_scale * EMBEDDING_LEARNING_RATE * word_grads[:, None],
        )
        model.embeddings[0] = 0
    return model


def hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's embedding indices, with padding around each text, and the offset of each text's first window.

    Each word gets three buckets, to limit the impact of a hash collision with an insult, and a fourth for its stem.
    """
    words = Words.of(normalize_texts(texts), ALPHANUMERIC_TABLE)
    word_hash = words.hashes()
    stem_hash = splitmix64_finalize(words.hashes(STEM_BYTES))
    buckets = np.stack(
        [word_hash, word_hash >> BUCKET_BITS, word_hash >> 2 * BUCKET_BITS, stem_hash],
        axis=1,
        dtype=np.uint32,
    )
    padded_lengths = words.counts + MAX_FILTER_WIDTH - 1
    return np.pad(
        words.laid_out(buckets & 2**BUCKET_BITS - 1, padded_lengths),
        [(MAX_FILTER_WIDTH - 1, 0), (0, 0)],
    ), counts_to_offsets(padded_lengths)


def compute_loss_gradients(
    model: ToxicityModel, buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the mean-loss gradients of the dense parameters, and the buckets and gradients of the max-pooled words."""
    windows = model.windows(buckets)
    activations = model.filters @ windows.T
    max_indices = np.array(
        [
            start + activations[:, start:end].argmax(axis=1)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    pooled = np.maximum(
        np.take_along_axis(activations.T, max_indices, axis=0) + model.filter_biases, 0
    )

    logit_grads = (
        (sigmoid(pooled @ model.weights + model.bias) - labels) / len(labels)
    ).astype(np.float32)
    activation_grads = logit_grads[:, None] * model.weights * (pooled > 0)
    filter_grads = np.einsum("tf,tfw->fw", activation_grads, windows[max_indices])
    word_grads = (activation_grads[:, :, None] * model.filters).reshape(
        -1, EMBEDDING_DIM
    )
    dense_grads = [
        filter_grads,
        activation_grads.sum(axis=0),
        logit_grads @ pooled,
        logit_grads.sum(keepdims=True),
    ]
    return (
        dense_grads,
        buckets[(max_indices[:, :, None] + np.arange(MAX_FILTER_WIDTH)).ravel()],
        word_grads,
    )


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_udf(docs.sparkSession, model.scores, "double").alias("score")


def _initial_log_count_ratios(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    counts = np.zeros((2, 2**BUCKET_BITS), np.int32)
    for rows in iter_text_chunks(texts):
        buckets, offsets = hash_words_to_buckets(texts[rows])
        for label, start, end in zip(labels[rows], offsets, offsets[1:]):
            counts[label][buckets[start:end].ravel()] += 1
    # Discount the first occurrence, so that a word found in only one text cannot leak that text's label.
    return log_count_ratios(*np.maximum(counts - 1, 0)) / buckets.shape[1]
