"""Tests for the quality and toxicity classifiers. The insults are made-up nonsense words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.accuracy import roc_auc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillwise.llm import quality, queries, toxicity
from tillwise.llm.documents import collect_training_sample

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def insult_model():
    rng = Random(1)
    labels = np.arange(300) % 4 == 0
    texts = [
        f"{random_text(rng, 30)} {'grblx' * label} {random_text(rng, 30)}"
        for label in labels.tolist()
    ]
    return toxicity.train_network(pa.array(texts), labels.astype(int), steps=200)


@pytest.mark.parametrize(
    ("query", "label", "least_area", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.99, 0.99),
        (queries.toxicity_scores, "toxic", 0.97, 0.97),
    ],
)
def test_accuracy_on_held_out_documents(
    spark, large_data, query, label, least_area, least_accuracy
):
    labels_df = queries.read_corpus_table(spark, large_data, "labels")
    scored = (
        query(spark, large_data).where("held_out").join(labels_df, "doc_id").toPandas()
    )
    assert roc_auc(scored[label], scored.score) > least_area
    assert (scored.predicted == scored[label]).mean() > least_accuracy


def test_training_sample_is_bounded_untruncated_and_deterministic(spark):
    docs = make_documents_df(
        spark, [f"{doc_id:010d}" for doc_id in range(500)] + [(7, "0000000007")]
    )
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(900)] + [(None, 1), (3, None), (4, 7)], LABELS_SCHEMA
    )
    texts, labels = collect_training_sample(
        docs, labels_df, max_rows=100, max_bytes=555
    )
    assert len(texts) == 55 and labels.tolist() == [
        int(text) % 2 for text in texts.to_pylist()
    ]
    assert (
        collect_training_sample(
            docs.repartition(5), labels_df, max_rows=55, max_bytes=10**6
        )[0]
        == texts
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 3)) / 2
    signs = np.where(points @ [2, -1, 0] + 0.3 + rng.normal(size=200) / 3 > 0, 1, -1)

    def loss(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + np.maximum(1 - signs * (points @ params[:3] + params[3]), 0).sum()
        )

    params = np.append(
        *quality.dual_coordinate_descent(
            [(np.arange(3), point) for point in points], signs, 3, cost=1
        )
    )
    assert loss(params) < 1.01 * min(
        loss(params + noise) for noise in rng.normal(size=(3000, 4)) / 5
    )


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (1, 0.7, 1), (0, 0, 0.3)]
)
def test_quality_model_handles_missing_classes_and_edge_case_rows(
    spark, label, low, high
):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, (0, None), (None, "x")])
    )
    model = quality.fit_quality_model(
        docs, spark.createDataFrame([(n, label) for n in range(8)], LABELS_SCHEMA)
    )
    scores = [row.score for row in quality.score_quality(docs, model).collect()]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        low <= score <= high for score in scores
    )


def test_features_and_scores_are_independent_of_batching(insult_model):
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS] + ["grblx", "", "ka lo"])
    rows, features = quality.ngram_indicators(texts)
    for i, score in enumerate(insult_model.scores(texts)):
        single_text = texts[i : i + 1]
        assert (
            features[rows == i].tolist()
            == quality.ngram_indicators(single_text)[1].tolist()
        )
        assert insult_model.scores(single_text) == pytest.approx([score], abs=1e-6)


@pytest.mark.parametrize(
    "words_before",
    [0, toxicity.WINDOW_BATCH_SIZE - 2, toxicity.WINDOW_BATCH_SIZE, 40_000],
)
def test_detects_single_insult_anywhere_in_long_text(insult_model, words_before):
    prefix = "ka " * words_before
    suffix = " lo" * (40_000 - words_before)
    toxic_score, clean_score = insult_model.scores(
        pa.array([f"{prefix}GRBLX!{suffix}", prefix + suffix])
    )
    assert toxic_score > 0.9 and clean_score < 0.1


def test_gradients_match_finite_differences():
    texts = pa.array(["ka lo grblx mi", "", "ne su ta", "grblx"])
    labels = np.array([1, 0, 0, 1])
    model = toxicity.train_network(texts, labels, steps=6)
    dense_grads, buckets, word_grads = toxicity.compute_loss_gradients(
        model, *toxicity.hash_words_to_buckets(texts), labels
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, buckets, word_grads[:, None])
    embedding_grads[0] = 0

    def loss() -> float:
        return -np.log(np.abs(1 - labels - model.scores(texts))).mean()

    parameters = [
        model.filters,
        model.filter_biases,
        model.weights,
        model.bias,
        model.embeddings,
    ]
    for parameter, gradient in zip(parameters, [*dense_grads, embedding_grads]):
        index = np.abs(gradient).argmax()
        base_loss = loss()
        parameter.flat[index] += 1e-3
        assert (loss() - base_loss) / 1e-3 == pytest.approx(
            gradient.flat[index], rel=0.05
        )
        parameter.flat[index] -= 1e-3


def test_fits_threshold_per_language(spark):
    rows = [
        ("de", 0.3, 1),
        ("de", 0.1, 0),
        (None, 0.7, 0),
        (None, 1.0, 1),
        ("en", 0.0, 0),
        ("en", 0.9, 1),
    ] * 9
    rows = [(doc_id, *row) for doc_id, row in enumerate([*rows, ("fr", 0.1, 1)])]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, lang string, score double, label int"
    )
    thresholds = toxicity.fit_language_thresholds(scored_df)
    assert_same_rows(thresholds, [("de", 0.3), (None, 0.71), ("en", 0.5), ("fr", 0.5)])


def test_only_toxic_rows_are_dropped(spark, insult_model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS[:-1]), (20, "ka"), (20, "ka")]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*clean_rows, (30, "grblx"), (30, "grblx"), (None, "grblx", "de")]
        )
    )
    filtered_df = toxicity.drop_toxic(
        docs, spark.createDataFrame([], LABELS_SCHEMA), insult_model
    )
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)
