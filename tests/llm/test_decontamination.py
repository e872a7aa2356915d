"""Tests for benchmark decontamination against a brute-force sliding-window reference. All items are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillwise.llm import decontamination
from tillwise.llm.decontamination import (
    WORD_BATCH_SIZE,
    HammingIndex,
    ItemIndex,
    MatchRules,
)
from tillwise.llm.queries import TABLE_SCHEMAS


def build_item_index(items: list[str]) -> ItemIndex:
    return ItemIndex(
        pa.table({"item_id": range(len(items)), "text": items}), MatchRules()
    )


def best_similarity(item: str, text: str) -> float:
    def weigh_shingles(words: list[str]) -> Counter:
        counts = Counter(zip(*(words[shift:] for shift in range(5))))
        return Counter(
            {
                shingle: count * len("".join(shingle).encode())
                for shingle, count in counts.items()
            }
        )

    item_weights = weigh_shingles(item.split())
    words = text.split()
    length = len(item.split())
    windows = (
        weigh_shingles(words[start : start + length])
        for start in range(max(len(words) - length, 0) + 1)
    )
    return max(
        (item_weights & window).total() / (item_weights | window).total()
        for window in windows
    )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force(radius):
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    bit_flips = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 4).view(
        np.uint64
    )
    queries = np.tile(fingerprints, 10) ^ bit_flips
    actual = {
        pair
        for batch in HammingIndex(fingerprints, radius).within_radius(queries)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


def test_finds_verbatim_quotes_at_any_length_and_offset():
    rng = Random(2)
    items = [random_text(rng, num_words) for num_words in [*range(5, 80), 150, 700]]
    quotes = [
        (item_id, offset) for item_id in range(len(items)) for offset in range(17)
    ]
    quotes += [(item_id, WORD_BATCH_SIZE - 30) for item_id in (40, len(items) - 1)]
    texts = [
        f"{random_text(rng, offset)} «{items[item_id].upper()}», {random_text(rng, offset % 3)}"
        for item_id, offset in quotes
    ]
    assert build_item_index(items).quotes(pa.array(texts)) == [
        [(*quote, 1.0)] for quote in quotes
    ]


def test_finds_edited_quotes_with_high_recall_and_no_false_positives():
    rng = Random(3)
    items = [random_text(rng, rng.randrange(15, 120)) for _ in range(300)]
    texts = [
        f"{random_text(rng, 9)} {apply_random_edits(rng, item, rng.choice([1, 1, 2, 5]))} {random_text(rng, 9)}"
        for item in items
    ]
    similarities = list(map(best_similarity, items, texts))
    matches = [
        (row, *quote)
        for row, quotes in enumerate(build_item_index(items).quotes(pa.array(texts)))
        for quote in quotes
    ]
    assert all(
        row == item_id and 0.8 <= similarity <= similarities[row]
        for row, item_id, _, similarity in matches
    )
    assert (
        len(matches)
        >= 0.97 * sum(similarity >= 0.8 for similarity in similarities)
        > 80
    )


def test_handles_edge_case_rows_and_multi_pass_benchmark(spark):
    rng = Random(4)
    a, b = random_text(rng, 30), random_text(rng, 12)
    items = [
        (1, a),
        (1, a),
        (2, a),
        (None, b),
        (3, None),
        (4, ""),
        (5, "a"),
        (6, "ka lo mi ne"),
    ]
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, TABLE_SCHEMAS["benchmark"])
    )
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ka lo mi ne", " ".join(a.split()[:15])])
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*clean_rows, (20, f"{a} " * 500), (21, b), (21, b), (None, b)]
        )
    )

    rules = MatchRules(bytes_per_pass=300)
    matches_df = decontamination.find_benchmark_matches(
        docs, benchmark_df, rules
    ).select("doc_id", "item_id")
    assert_same_rows(
        matches_df, [(20, 1), (20, 2), (21, None), (21, None), (None, None)]
    )
    expected = [(doc_id, False, 0, 0.0) for doc_id, _ in clean_rows]
    expected += [
        (20, True, 2, 1.0),
        (21, True, 1, 1.0),
        (21, True, 1, 1.0),
        (None, True, 1, 1.0),
    ]
    assert_same_rows(decontamination.flag_contamination(docs, benchmark_df), expected)
    filtered_df = decontamination.drop_contaminated(docs, benchmark_df, rules)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)
