"""Tests for source mixing: targets against iterative reallocation, and rounding totals and probabilities."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.support import assert_same_rows
from tillwise.llm import mixing


def reference_allocation(
    sizes: dict, weights: dict, total: float, max_copies: int
) -> dict:
    capped = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            s: (total - sum(capped.values())) * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in shares
            if shares[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_documents_df(
        spark,
        [(1, "", "en", source) for source in [None, "😀", "￮", "b", "b", "B", ""]],
    )
    expected = [("", 3), ("B", 1), ("b", 2), ("￮", 3), ("😀", 1), (None, 2)]
    assert dict(mixing.assign_cyclic_weights(docs, [3, 1, 2]).collect()) == dict(
        expected
    )


@pytest.mark.parametrize("share", [0.2, 1.5, 2.5])
def test_targets_match_iterative_capped_allocation(spark, share):
    rng = Random(1)
    sizes = {
        source: rng.choice([0, 5, 5, 80, 3000])
        for source in [None, *map(str, range(30))]
    }
    weights = {source: rng.choice([0.5, 1.0, 3.0]) for source in sizes}
    rows = [(source, sizes[source], weights[source]) for source in sizes] + [
        ("unweighted", 100, None)
    ]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    expected = reference_allocation(
        sizes, weights, share * (sum(sizes.values()) + 100), 2
    ) | {"unweighted": 0}
    targets_df = mixing.compute_source_targets(sources_df, share, 2).select(
        "source", "target"
    )
    assert dict(targets_df.collect()) == pytest.approx(expected)


def test_rounding_preserves_totals_and_probabilities_in_deep_tree(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 16)
    rng = Random(2)
    rows = [
        (
            n,
            "w " * rng.choice([0, 1, 7, 60]),
            "en",
            rng.choice(["hot"] * 6 + ["b", None]),
        )
        for n in range(8000)
    ]
    docs = make_documents_df(spark, rows)
    weights_df = spark.createDataFrame(
        [("hot", 6.5), ("b", 0.3), (None, 1.2)], "source string, weight double"
    )
    plan = mixing.plan_mix(docs, weights_df, total_share=1.2).collect()
    assert_same_rows(
        mixing.plan_mix(docs.repartition(5), weights_df, total_share=1.2), plan
    )

    sampled_words = Counter()
    errors_by_size = defaultdict(list)
    for row in plan:
        sampled_words[row.source, row.target] += row.size * row.copies
        errors_by_size[row.size].append(row.copies - row.target / row.source_size)
    assert len(sampled_words) == 3 and all(
        abs(words - target) <= 30 for (_, target), words in sampled_words.items()
    )
    assert all(
        abs(sum(errors) / len(errors)) < 0.035 and max(map(abs, errors)) < 1
        for errors in errors_by_size.values()
    )


def test_apply_mix_replicates_entire_rows(spark):
    upsampled_rows = [
        (1, "a b", "en", "x"),
        (1, "a b", "en", "x"),
        (None, "c", "en", None),
        (2, None, "en", "x"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*upsampled_rows, (3, "d", "en", "left out"), (4, "", "en", "no words")],
        )
    )
    weights_df = spark.createDataFrame(
        [("x", 1.0), (None, 1.0), ("no words", 1.0)], "source string, weight double"
    )
    mixed_df = mixing.apply_mix(docs, mixing.plan_mix(docs, weights_df, total_share=9))
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df.select(*docs.columns[:4]), upsampled_rows * 2)
