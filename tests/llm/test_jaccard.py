"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import explode

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillwise.llm import jaccard


def brute_force_clusters(
    texts: list[str | None], shingle_words: int, min_percent: int
) -> list[tuple]:
    word_lists = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for text in texts
    ]
    shingles = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in word_lists
    ]
    components, degrees = list(range(len(shingles))), [0] * len(shingles)
    for a, b in combinations(range(len(shingles)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(range(len(shingles)), map(len, shingles), components, degrees))


def make_edge_case_texts() -> list[str | None]:
    """Build a large near-duplicate cluster, a chain of successive edits, shared passages, short texts and duplicates."""
    rng = Random(1)
    base = random_text(rng, 120)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        *chain,
        base.upper(),
        base.replace(" ", "\t\n"),
        "A",
        "É",
        "é",
    ]
    texts += [apply_random_edits(rng, base, rng.randrange(4)) for _ in range(120)]
    texts += [f"{random_text(rng, rng.randrange(12))} {passage}" for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(14))) for _ in range(100)]
    texts += [" ".join(map(str, range(count))) for count in range(1, 25)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("length", "percent", "boundary", "links_per_task"),
    [(3, 90, None, 150), (5, 80, 0, 10**6), (2, 60, 20, 900), (1, 95, 200, 10**6)],
    ids=["by cost", "lists only", "both ways", "subsets for nearly all"],
)
def test_components_and_degrees_match_brute_force(
    spark, monkeypatch, length, percent, boundary, links_per_task
):
    monkeypatch.setattr(jaccard, "LINKS_PER_TASK", links_per_task)
    monkeypatch.setattr(jaccard, "BUNDLE_SETS", 8)
    texts = make_edge_case_texts()
    result_df = jaccard.jaccard_components(
        with_conflicting_columns(make_documents_df(spark, texts)),
        length,
        percent,
        boundary,
    )
    assert_same_rows(result_df, brute_force_clusters(texts, length, percent))


def test_size_cutoff_is_where_posting_lists_become_cheaper_than_subsets(spark):
    rows = [(bundle, [1, 2, 3]) for bundle in range(50)] + [(50, list(range(100, 200)))]
    signatures_df = spark.createDataFrame(rows, "bundle long, signature array<long>")
    postings_df = signatures_df.select("bundle", explode("signature").alias("shingle"))
    assert jaccard.choose_signature_size_cutoff(signatures_df, postings_df) == 3
    assert (
        jaccard.choose_signature_size_cutoff(
            signatures_df.filter("bundle = 50"), postings_df
        )
        == 0
    )


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = random_text(Random(2), 200)
    expected = [(1, text), (5, None), (6, ""), (None, "alone"), (7, "twice")]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*expected, (2, text + " x"), (3, text), (3, text), (7, "twice")]
        )
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_rejects_threshold_reachable_with_one_shared_shingle(spark):
    with pytest.raises(ValueError, match="above 50"):
        jaccard.jaccard_components(make_documents_df(spark, []), min_percent=50)
