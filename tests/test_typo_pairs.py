"""Correctness and shuffle volume tests for email typo detection. All addresses are synthetic."""

from hashlib import sha1
from itertools import combinations

import pytest

from tests.brute_force import are_one_edit_apart
from tests.samples import make_df, make_purchase
from tests.support import assert_same_rows, max_plan_output_rows
from tests.test_customer_scale import count_shuffled_rows, find_shuffle_nodes
from tillwise.customers import identity
from tillwise.customers.cleaning import clean_purchases
from tillwise.operators import similarity
from tillwise.session import materialize


def scrambled(number: int, size: int = 30) -> str:
    return sha1(str(number).encode()).hexdigest()[:size]


def find_one_edit_pairs(spark, texts):
    return similarity.one_edit_pairs(spark.createDataFrame(zip(texts), "text string"))


def brute_force_pairs(texts) -> list[tuple]:
    return [
        pair for pair in combinations(sorted(texts), 2) if are_one_edit_apart(*pair)
    ]


@pytest.fixture
def fixed_plans(settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.mark.parametrize("max_compared", [0, 2, 1000])
def test_pairs_match_brute_force_for_any_block_size_threshold(
    spark, monkeypatch, max_compared
):
    monkeypatch.setattr(similarity, "MAX_COMPARED", max_compared)
    texts = {
        "",
        "ä",
        "😀",
        "ä😀",
        "😀ä",
        "till@shop.example",
        *(f"till{n}@shop.example" for n in range(40)),
    }
    for pos in range(14):
        insert_base, replace_base, swap_base = (
            scrambled(3 * pos + edit_type, 13) for edit_type in range(3)
        )
        texts |= {
            insert_base,
            f"{insert_base[:pos]}ß{insert_base[pos:]}",
            replace_base,
            f"{replace_base[:pos]}😀{replace_base[pos + 1 :]}",
        }
        texts |= {
            swap_base,
            swap_base[:pos] + swap_base[pos : pos + 2][::-1] + swap_base[pos + 2 :],
        }
    assert_same_rows(
        find_one_edit_pairs(spark, [None, *texts]), brute_force_pairs(texts)
    )


def test_texts_in_small_blocks_are_not_shuffled_per_character(spark, fixed_plans):
    texts = [scrambled(n) + suffix for n in range(100) for suffix in "xy"]
    pairs_df = find_one_edit_pairs(spark, texts)
    assert 0 < count_shuffled_rows(pairs_df) <= 3 * len(texts)
    assert_same_rows(pairs_df, brute_force_pairs(texts))


def test_text_column_is_not_shuffled_per_segment(spark, monkeypatch, fixed_plans):
    materialized_dfs = []
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    assert find_one_edit_pairs(spark, map(scrambled, range(200))).isEmpty()
    text_shuffles = [
        node
        for node in find_shuffle_nodes(*materialized_dfs)
        if "text" in list(node.schema().fieldNames())
    ]
    assert (
        sum(
            node.metrics().apply("shuffleRecordsWritten").value()
            for node in text_shuffles
        )
        == 200
    )


def test_large_block_avoids_pairwise_comparison(spark, fixed_plans):
    texts = {f"{scrambled(n, 5)}@marketplace.example" for n in range(600)}
    segments_df = similarity._find_candidate_segments(
        spark.createDataFrame(zip(texts), "text string")
    )
    assert segments_df.filter("is_small").isEmpty()
    pairs_df = find_one_edit_pairs(spark, texts)
    assert_same_rows(pairs_df, brute_force_pairs(texts))
    assert max_plan_output_rows(pairs_df) < 20 * len(texts)


def test_aggregates_only_paired_emails_and_handles_duplicates_and_nulls(
    spark, fixed_plans
):
    rows = [
        *[make_purchase("anna@a.example", 1, row_key=1, last_name="Berg")] * 2,
        make_purchase(" ANNA@a.example", 2, last_name=None),
        make_purchase("ana@a.example", 3, row_key=None, last_name="BERG"),
        make_purchase("ana@a.example", 3, last_name="Tal"),
        *(
            make_purchase(email, 4, last_name=name)
            for email in ("@", "@b")
            for name in ("", None)
        ),
        *(make_purchase(email, 5) for email in (None, "", "b")),
        make_purchase("anne@a.example", None),
        *(
            make_purchase(f"{scrambled(n)}@a.example", 6, last_name="Berg")
            for n in range(200)
        ),
    ]
    pairs_df = identity.email_typo_pairs(
        clean_purchases(make_df(spark, "purchases", rows))
    )
    assert 0 < count_shuffled_rows(pairs_df) < 50
    assert_same_rows(
        pairs_df,
        [("ana@a.example", "anna@a.example", 2, 3, True), ("@", "@b", 2, 2, False)],
    )
