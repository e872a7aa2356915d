"""Tests for SimHash against a bit-by-bit reference, and for the block-table search against all-pairs comparison."""

from random import Random

import pytest
import regex
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillwise.llm import fingerprints

SPARK_HASH_SEED = 42


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    terms = set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), SPARK_HASH_SEED), min(len(term), 8))
        for term in terms
    ]
    bit_flags = (
        sum(
            weight if hashed >> bit & 1 else -weight
            for hashed, weight in weighted_hashes
        )
        > 0
        for bit in range(64)
    )
    return signed(sum(2**bit for bit, is_set in enumerate(bit_flags) if is_set))


def test_simhash_matches_reference(spark):
    rng = Random(1)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(rng, num_words) for num_words in range(40)),
            ]
        ),
        (None, "No id"),
    ]
    result_df = fingerprints.simhash(
        with_conflicting_columns(make_documents_df(spark, rows + rows[-9:]))
    )
    assert_same_rows(
        result_df, [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )


def test_hamming_distance_increases_with_edit_count(spark):
    rng = Random(2)
    text = random_text(rng, 2000)
    result_df = fingerprints.simhash(
        make_documents_df(
            spark, [apply_random_edits(rng, text, edits) for edits in (0, 2, 400, 2000)]
        )
    )
    original, *others = (row.fingerprint % 2**64 for row in sorted(result_df.collect()))
    light_edit_dist, heavy_edit_dist, unrelated_dist = (
        (original ^ other).bit_count() for other in others
    )
    assert light_edit_dist <= 3 < heavy_edit_dist < unrelated_dist


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 7), (0, 1)])
def test_counts_each_neighbor_within_radius_once(spark, monkeypatch, radius, blocks):
    monkeypatch.setattr(fingerprints, "LIST_FINGERPRINTS", 16)
    rng = Random(3)
    centers = [0, 0, 0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    values = [
        rng.choice(centers)
        ^ sum(2**bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(500)
    ]
    rows = [*enumerate(map(signed, values)), (900, None), (901, None)]
    neighbors = [
        [doc_id for doc_id, b in enumerate(values) if (a ^ b).bit_count() <= radius]
        for a in values
    ] + [[900], [901]]
    result_df = fingerprints.count_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, fingerprint long"), radius, blocks
    )
    assert_same_rows(
        result_df,
        [(*row, len(doc_ids) - 1, doc_ids[0]) for row, doc_ids in zip(rows, neighbors)],
    )
