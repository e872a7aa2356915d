"""Tests for CRM metrics, using hand-computed cases and brute-force references where SQL cannot express them."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    explode,
    left,
    lit,
    upper,
)

from tests.brute_force import are_one_edit_apart, subsequences
from tests.odd_rows import make_edge_case_tables
from tests.samples import day_timestamp, make_df, make_purchase, write_tables
from tests.support import assert_same_rows, run_duckdb_query
from tillwise.config import DEFAULT_RULES, CustomerRules
from tillwise.customers import (
    cleaning,
    estimates,
    identity,
    journeys,
    profile,
    queries,
    retention,
    rfm,
)
from tillwise.operators.ordering import MIN_SLICE_ROWS
from tillwise.portable_sql import portable_sql
from tillwise.reports import REPORTS


@pytest.fixture
def clean(spark):
    return lambda rows: cleaning.clean_purchases(make_df(spark, "purchases", rows))


@pytest.fixture
def awkward(clean):
    return clean(make_edge_case_tables(seed=2)["purchases"])


def get_purchase_histories(purchases) -> list[list]:
    histories = defaultdict(list)
    for row in purchases.orderBy("purchased_at", "row_key").collect():
        histories[row.email].append(row)
    return list(histories.values())


def test_rejected_rows_report_first_failed_check(spark):
    rows = [
        make_purchase(None, None),
        make_purchase("a", None, None),
        make_purchase("a", "31.02.2025", None),
        make_purchase("a", 1, None),
    ]
    raw_df = make_df(spark, "purchases", [*rows, make_purchase("  ", 1)])
    reasons = [(1, "no_email"), (2, "no_date"), (3, "bad_date"), (4, "no_amount")]
    assert_same_rows(
        cleaning.get_rejected_purchases(raw_df).select("row_key", "reason"), reasons
    )
    assert_same_rows(
        cleaning.clean_purchases(raw_df).select("row_key", "email"), [(5, "")]
    )
    with pytest.raises(cleaning.DateParseError, match="row 3 .*31.02.2025"):
        cleaning.clean_purchases(raw_df, strict=True)
    assert (
        cleaning.clean_purchases(raw_df.where("row_key <> 3"), strict=True).count() == 1
    )


@pytest.mark.parametrize(
    ("amounts", "kept"),
    [(range(1, 101), 99), (range(101), 100), ([7] * 5, 5), ([-9, 0], 1)],
)
def test_trim_outliers_removes_only_upper_tail(clean, amounts, kept):
    assert (
        cleaning.trim_outliers(
            clean([make_purchase("a", 1, amount) for amount in amounts])
        ).count()
        == kept
    )


@pytest.mark.parametrize(
    ("days", "amounts", "score", "expected"),
    [
        ([5, 4, 3, 2, 1], [1] * 5, "r_score", [4, 4, 3, 2, 1]),
        ([1] * 6, [1] * 6, "f_score", [1, 1, 2, 3, 4, 4]),
        (
            [1] * 8,
            [10, 10, 10, 20, 30, 40, 50, 60],
            "m_score",
            [1, 1, 1, 2, 2, 3, 3, 3],
        ),
        (
            [1] * 8,
            [10, 10, 10, 10, 10, 10, 20, 30],
            "m_score",
            [1, 1, 1, 1, 1, 1, 2, 2],
        ),
        ([1], [1], "rfm_score", ["411"]),
    ],
)
def test_quartile_scores(clean, days, amounts, score, expected):
    purchases = clean(
        [make_purchase(f"c{i}", *values) for i, values in enumerate(zip(days, amounts))]
    )
    assert [
        row[score] for row in sorted(rfm.score_customers(purchases).collect())
    ] == expected


def test_scores_match_pandas_qcut(spark, medium_data):
    scored = queries.rfm_scores(spark, medium_data).toPandas()
    bins = {
        "recency": 5 - scored.r_score,
        "frequency_rank": scored.f_score,
        "monetary": scored.m_score,
    }
    for name, actual_bins in bins.items():
        assert (
            pd.qcut(scored[name].astype(float), 4, labels=False) + 1 == actual_bins
        ).all()


def test_profile_matches_hand_computed_values(clean):
    rows = [
        make_purchase(
            "a",
            2,
            30,
            order_id="o2",
            product_name="B",
            product_type="c",
            country="DE",
            product_group="AKADEMIE",
        ),
        make_purchase(" A", 1, 10, order_id="o1", product_type="b", last_name=""),
        make_purchase("a", 1, 20, order_id="o1", last_name="Late"),
    ]
    row = profile.customer_profile(clean(rows)).first()
    assert (row.recency, row.frequency, row.monetary, row.aov, row.clv) == (
        1,
        2,
        60,
        20,
        60,
    )
    assert (row.first_purchase_date, row.first_product, row.product_sequence) == (
        day_timestamp(1),
        "B",
        "b >  > c",
    )
    assert (row.bought_target_group, row.last_name, row.first_name, row.country) == (
        1,
        "",
        None,
        "DE",
    )


def test_profile_ignores_row_order_and_email_formatting(spark):
    raw_df = make_df(spark, "purchases", make_edge_case_tables(seed=3)["purchases"])
    reformatted_df = raw_df.withColumn(
        "email", concat(upper("email"), lit("\xa0"))
    ).repartition(5, "amount")
    assert_same_rows(
        *(
            profile.customer_profile(cleaning.clean_purchases(df))
            for df in (raw_df, reformatted_df)
        )
    )


@pytest.fixture(scope="module")
def shared_account(tmp_path_factory) -> str:
    """Write a dataset with one account large enough to be split, where half of all purchases share a timestamp."""
    num_rows = 8 * MIN_SLICE_ROWS
    rows = (
        make_purchase(
            "till@x.example" if i % 4 else f"c{i % 9001}@x.example",
            0 if i % 2 else i * 7919 % 300,
            product_type=str(i % 7),
            product_group="AKADEMIE" if i == num_rows - 1 else None,
        )
        for i in range(num_rows)
    )
    return write_tables(tmp_path_factory.mktemp("shared"), {"purchases": rows})


@pytest.mark.parametrize(
    "name",
    [
        "purchases_trimmed",
        "customer_journey",
        "product_transitions",
        "target_group_conversion",
    ],
)
def test_reports_match_duckdb_when_hot_key_is_split(spark, shared_account, name):
    assert (
        cleaning.build_purchase_ordering(
            queries.read_clean_purchases(spark, shared_account)
        ).is_cut
        is not None
    )
    assert_same_rows(
        REPORTS[name](spark, shared_account).toArrow(),
        run_duckdb_query(portable_sql(name), shared_account),
    )


def test_churn_flow_with_threshold_shorter_than_a_month(clean):
    purchases = clean(
        [
            make_purchase("a", 1),
            make_purchase("a", 58),
            make_purchase("b", 30),
            make_purchase("b", 130),
        ]
    )
    flows = retention.monthly_churn_flow(purchases, CustomerRules(churn_days=5)).drop(
        "churn_rate"
    )
    expected = {
        1: (0, 1, 0, 0, 1),
        2: (1, 0, 1, 1, 1),
        3: (1, 0, 0, 1, 0),
        4: (0, 0, 0, 0, 0),
        5: (0, 0, 0, 0, 0),
    }
    assert_same_rows(
        flows, [(date(2025, month, 1), *counts) for month, counts in expected.items()]
    )


def test_email_typo_pairs_match_brute_force(awkward):
    rows = [row for row in awkward.collect() if "@" in row.email]
    counts = Counter(row.email for row in rows)
    names = {
        email: {
            row.last_name.lower()
            for row in rows
            if row.email == email and row.last_name
        }
        for email in counts
    }
    pairs = [
        pair for pair in combinations(sorted(counts), 2) if are_one_edit_apart(*pair)
    ]
    expected = [
        (a, b, counts[a], counts[b], bool(names[a] & names[b])) for a, b in pairs
    ]
    assert {same_name for *_, same_name in expected} == {True, False}
    assert_same_rows(identity.email_typo_pairs(awkward), expected)


def test_journey_patterns_match_brute_force(awkward):
    histories = [
        [row.product_type for row in rows if row.product_type]
        for rows in get_purchase_histories(awkward)
    ]
    counts = Counter(
        pattern for history in histories for pattern in subsequences(history, 5)
    )
    expected = [
        (list(pattern), count, count / len(histories))
        for pattern, count in counts.items()
        if count >= 2
    ]
    assert_same_rows(journeys.frequent_journey_patterns(awkward), expected)


def test_conversion_odds_match_value_iteration(awkward):
    transitions = defaultdict(list)
    for rows in get_purchase_histories(awkward):
        path = [
            (
                True
                if row.product_group in DEFAULT_RULES.target_groups
                else row.product_name or ""
            )
            for row in rows
        ]
        path = path[: path.index(True) + 1] if True in path else [*path, False]
        for state, next_state in zip(path, path[1:]):
            transitions[state].append(next_state)
    probs = {True: 1.0, False: 0.0} | dict.fromkeys(transitions, 0.0)
    for _ in range(500):
        probs |= {
            state: sum(probs[target] for target in targets) / len(targets)
            for state, targets in transitions.items()
        }
    expected = [
        (state, len(targets), targets.count(True) / len(targets), probs[state])
        for state, targets in transitions.items()
    ]
    assert_same_rows(journeys.journey_conversion_odds(awkward), expected)


def test_holdout_sample_is_exactly_sized_unbiased_and_deterministic(spark):
    sizes = {"large": 40_000, "ten": 10, "eleven": 11, "one": 1}
    rows = [
        (f"{i:05}@{name}.example", name)
        for name, size in sizes.items()
        for i in range(size)
    ]
    segments = spark.createDataFrame(
        [*rows, ("no address", "one")], "email string, rfm_segment string"
    )

    def sample_holdout(df, seed: int) -> set[tuple]:
        return {
            row[:2]
            for row in profile.campaign_holdout_sample(df, seed=seed)
            .where("arm = 'holdout'")
            .collect()
        }

    holdout = sample_holdout(segments, 42)
    assert Counter(name for _, name in holdout) == {
        name: math.ceil(size / 10) for name, size in sizes.items()
    }
    assert (
        abs(
            np.mean([int(email[:5]) for email, name in holdout if name == "large"])
            - 20_000
        )
        < 600
    )
    assert (
        holdout
        == sample_holdout(segments.repartition(7), 42)
        != sample_holdout(segments, 43)
    )


def test_approx_quantiles_stay_within_rank_error_bound(spark, large_data):
    purchases = (
        queries.read_clean_purchases(spark, large_data)
        .select("purchased_at", "amount")
        .toPandas()
    )
    amounts_by_month = purchases.groupby(
        purchases.purchased_at.dt.strftime("%Y-%m")
    ).amount
    groups = dict(list(amounts_by_month)) | {"all": purchases.amount}
    rows = queries.approx_payment_quantiles(spark, large_data).collect()
    assert len(rows) == 4 * len(groups)
    for label, percent, count, estimate in rows:
        assert count == len(groups[label])
        assert (groups[label] <= estimate).sum() >= (percent / 100 - 0.001) * count - 1
        assert (groups[label] < estimate).sum() <= (percent / 100 + 0.001) * count + 1


def test_approx_quantiles_do_not_exceed_max_amount(clean):
    max_amount = "999999999999999.9999"
    quantiles_df = estimates.approx_payment_quantiles(
        clean([make_purchase("a", 1, max_amount)])
    )
    assert {str(row.estimate) for row in quantiles_df.collect()} == {max_amount}


def test_approx_rfm_bin_edges_are_close_to_quartiles(spark, large_data):
    scored = queries.approx_rfm_scores(spark, large_data).toPandas()
    for name, bins in {
        "recency": 5 - scored.r_score,
        "frequency": scored.f_score,
        "monetary": scored.m_score,
    }.items():
        values = scored[name].astype(float)
        for quartile in (1, 2, 3):
            edge = values[bins <= quartile].max()
            assert ((values <= edge) == (bins <= quartile)).all()
            assert (
                (values < edge).mean() - 0.002
                <= quartile / 4
                <= (values <= edge).mean() + 0.002
            )


def test_approx_distinct_buyers_is_within_tolerance_and_counts_blank_email(
    spark, clean, large_data
):
    labels = array(
        *(left(col("purchased_at").cast("string"), lit(size)) for size in (7, 4)),
        lit("all"),
    )
    periods = queries.read_clean_purchases(spark, large_data).withColumn(
        "label", explode(labels)
    )
    counts_df = periods.groupBy("product_name", "label").agg(
        F.count("*"), count_distinct("email")
    )
    exact = {row[:2]: row[2:] for row in counts_df.collect()}
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_buyers(spark, large_data).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (purchases, buyers) in exact.items():
        assert estimated[key][0] == purchases and abs(
            estimated[key][1] - buyers
        ) <= max(1, 0.04 * buyers)

    blank_email_sketches = estimates.monthly_buyer_sketches(
        clean([make_purchase(" ", 1), make_purchase("", 40)])
    )
    assert {
        row.buyers
        for row in estimates.approx_distinct_buyers(blank_email_sketches).collect()
    } == {1}
