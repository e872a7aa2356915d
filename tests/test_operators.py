"""Test the generic operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    flatten,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from tests.brute_force import are_one_edit_apart, subsequences
from tests.samples import day_timestamp
from tests.support import assert_same_rows, max_plan_output_rows
from tillwise.operators import markov
from tillwise.operators.chains import follow_chains
from tillwise.operators.components import connected_components
from tillwise.operators.cooccurrence import find_frequent_pairs
from tillwise.operators.ordering import SlicedOrder
from tillwise.operators.periods import lookup_effective_amount
from tillwise.operators.quantiles import exact_quantiles
from tillwise.operators.sequences import (
    prune_redundant_items,
    find_frequent_subsequences,
)
from tillwise.operators.similarity import one_edit_pairs


def test_quantiles_match_numpy(spark):
    rng = Random(1)
    groups = {
        "single": [7.0],
        "equal": [3.0] * 9,
        "narrow": [1e6 + rng.random() for _ in range(300)],
        None: [rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-4, 12) for _ in range(301)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("unknown", None)]
    fractions = [0, 0.25, Fraction(1, 3), 0.5, 0.99, 1]
    actual = exact_quantiles(
        spark.createDataFrame(rows, "name string, value double"),
        "value",
        fractions,
        ["name"],
    )
    expected = [
        (
            name,
            float(fraction),
            len(values),
            float(np.quantile(values, float(fraction))),
        )
        for name, values in groups.items()
        for fraction in fractions
    ]
    assert_same_rows(
        actual.select("name", "fraction", "row_count", "quantile"), expected
    )


def test_quantiles_reject_out_of_range_fractions(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(1), "id", [99])


@pytest.fixture
def hot_rows(spark):
    """Return skewed data: a third of the rows share one hot key and one `moment`, and many others have a null key."""
    key_expr = "CASE WHEN id < 1000 THEN 'hot' WHEN id < 1400 THEN NULL ELSE string(id div 5) END AS key"
    return spark.range(3000).selectExpr(
        key_expr, "if(id < 1000, 0, hash(id) div 100000000) AS moment", "id"
    )


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("slice_rows", [1, 40, 10**9])
def test_sliced_order_matches_window_functions(hot_rows, by, slice_rows):
    ordering = SlicedOrder.of(hot_rows, by, ["moment", "id"], slice_rows=slice_rows)
    window = Window.partitionBy(*by).orderBy("moment", "id")
    assert_same_rows(
        ordering.running_totals(hot_rows, number=lit(1), total=col("id")),
        hot_rows.select("*", row_number().over(window), F.sum("id").over(window)),
    )
    assert_same_rows(
        ordering.with_previous(
            ordering.with_next(hot_rows, "next", ["id"]), "previous", ["id"]
        ),
        hot_rows.select(
            "*", lead(struct("id")).over(window), lag(struct("id")).over(window)
        ),
    )


def test_fold_preserves_order_across_chunks_and_slices(hot_rows, monkeypatch):
    monkeypatch.setattr("tillwise.operators.ordering.MAX_LIST_ROWS", 7)
    ordering = SlicedOrder.of(hot_rows, ["key"], ["moment", "id"], slice_rows=40)
    expected = defaultdict(list)
    for row in hot_rows.orderBy("moment", "id").collect():
        expected[row.key].append(row.id)
    assert_same_rows(
        ordering.fold(hot_rows, "ids", array("id"), flatten), expected.items()
    )


def test_hot_key_is_split_despite_ties_in_first_sort_column(hot_rows):
    ordering = SlicedOrder.of(hot_rows, ["key"], ["moment", "id"], slice_rows=40)
    sizes = [
        size
        for _, size in hot_rows.filter("key = 'hot'")
        .groupBy(ordering.slice)
        .count()
        .collect()
    ]
    assert sum(sizes) == 1000 and max(sizes) < 350


def test_slice_boundaries_are_reusable_for_subgroups_and_filtered_rows(hot_rows):
    ordering = SlicedOrder.of(
        hot_rows, ["key"], ["moment", "id"], slice_rows=20
    ).within("part")
    sparse_df = hot_rows.filter("hash(id) > 0").withColumn(
        "part", expr("pmod(hash(id), 30)")
    )
    window = Window.partitionBy("key", "part").orderBy("moment", "id")
    assert_same_rows(
        ordering.row_number(ordering.with_next(sparse_df, "next", ["id"]), "number"),
        sparse_df.select(
            "*", lead(struct("id")).over(window), row_number().over(window)
        ),
    )


def test_connected_components_of_long_path_star_and_cycle(spark):
    path = [(n, n + 1) for n in range(300)]
    star = [(1000, 1001 + n) for n in range(100)]
    edges = [
        *path,
        *star,
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2002, 2000),
        (3000, 3000),
    ]
    members = defaultdict(list)
    for node, component in sorted(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    ):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(301)),
        list(range(1000, 1101)),
        [2000, 2001, 2002],
        [3000],
    ]


def test_follow_chains_matches_sequential_traversal(spark):
    rng = Random(2)
    path = {str(n) if n else None: str(n + 1) if n < 69 else None for n in range(70)}
    chains = [
        path,
        dict(rng.sample(list(path.items()), len(path))),
        path | {"69": "30"},
        path | {"10": "40"},
    ]
    nodes = [None, *"abcdefg"]
    chains += [
        {node: rng.choice(nodes) for node in rng.sample(nodes, 7)} for _ in range(200)
    ]

    rows, expected = [], []
    for chain_id, links in enumerate(chains):
        rows += [
            (chain_id, node, successor, 2, 65_500 + len(rows) + n)
            for n, (node, successor) in enumerate(links.items())
        ]
        visited, cursor = set(), None
        while cursor in links and cursor not in visited:
            visited.add(cursor)
            cursor = links[cursor]
        if visited:
            expected.append((chain_id, len(visited), 2 * len(visited), cursor))
    links = spark.createDataFrame(
        rows, "chain int, node string, successor string, weight int, arrival long"
    )
    assert_same_rows(follow_chains(links, ["chain"]), expected)


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs_match_brute_force(spark, min_shared):
    rng = Random(3)
    baskets = [
        {0, *rng.sample(range(40), rng.choice([1, 2, 2, 3, 5]))} for _ in range(120)
    ]
    baskets += [set(rng.sample(range(60), 45)) for _ in range(4)]
    rows = [
        (basket_id, len(items), item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    actual = find_frequent_pairs(
        spark.createDataFrame(rows, "basket int, basket_size int, item int"),
        min_shared,
        tile_items=8,
    )
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    assert_same_rows(
        actual,
        [(*pair, count) for pair, count in counts.items() if count >= min_shared],
    )


def test_bulk_orders_are_counted_without_enumerating_pairs(spark):
    bulk_df = spark.range(200_000).selectExpr(
        "id div 100000 AS basket", "100000 AS basket_size", "mod(id, 100000) AS item"
    )
    basket_items = bulk_df.union(
        spark.createDataFrame([(2, 2, 5), (2, 2, 7)], bulk_df.schema)
    )
    assert_same_rows(find_frequent_pairs(basket_items, 3), [(5, 7, 3)])


def test_overlapping_bulk_orders_generate_no_spurious_candidate_pairs(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    # Baskets are the rows, columns and diagonals of a grid: each item is in three, and no two items share more than one.
    basket_expr = "explode(array(id div 150, 150 + id % 150, 300 + (id div 150 + id) % 150)) AS basket"
    pairs = find_frequent_pairs(
        spark.range(150**2).selectExpr(basket_expr, "150 AS basket_size", "id AS item"),
        3,
    )
    assert pairs.collect() == [] and max_plan_output_rows(pairs) <= 3 * 150**2


def test_one_edit_pairs_match_brute_force(spark):
    rng = Random(4)
    texts = {
        "".join(letters)
        for size in range(5)
        for letters in product("aä😀", repeat=size)
    }
    base = "abcdefghijk"
    texts |= {
        base[:i] + inserted + base[i + deleted :]
        for i in range(12)
        for inserted in ("", "x")
        for deleted in (0, 1)
    }
    texts |= {base[:i] + base[i + 1] + base[i] + base[i + 2 :] for i in range(10)}
    texts |= {"".join(rng.choices("ab", k=rng.randint(6, 8))) for _ in range(100)}
    actual = one_edit_pairs(
        spark.createDataFrame([(text,) for text in texts], "text string")
    )
    assert_same_rows(
        actual,
        [pair for pair in combinations(sorted(texts), 2) if are_one_edit_apart(*pair)],
    )


def test_long_strings_are_compared_without_truncation(spark):
    texts = ["a" * 3000, "a" * 3001, "a" * 2998 + "bc", "a" * 2998 + "cb"]
    actual = one_edit_pairs(spark.createDataFrame(zip(texts), "text string"))
    assert_same_rows(actual, [texts[:2], texts[2:]])


def test_pruning_preserves_all_short_subsequences(spark):
    rng = Random(5)
    histories = [
        rng.choices("abcd", [20, 10, 2, 1], k=rng.choice([3, 8, 20, 2000]))
        for _ in range(60)
    ]
    df = spark.createDataFrame(
        [(history,) for history in histories], "items array<string>"
    )
    for history, pruned in df.select(
        "items", prune_redundant_items(col("items"), 3)
    ).collect():
        assert subsequences(pruned, 3) == subsequences(history, 3)
        assert len(pruned) < 35


def test_frequent_subsequences_match_brute_force(spark):
    rng = Random(6)
    histories = [rng.choices([*"abc", None], k=rng.randint(1, 9)) for _ in range(48)]
    histories += [["a"] * 300 + ["rare"] + ["b", "c"] * 200, [None]]
    rows = [
        (owner, 1000 * owner + n, item)
        for owner, history in enumerate(histories)
        for n, item in enumerate(history)
    ]
    events = spark.createDataFrame(rows, "owner int, at int, item string")
    actual = find_frequent_subsequences(
        events,
        SlicedOrder.of(events, ["owner"], ["at"], slice_rows=50),
        "item",
        0.14,
        4,
    )
    counts = Counter(
        pattern
        for history in histories
        for pattern in subsequences([item for item in history if item], 4)
    )
    assert_same_rows(
        actual,
        [
            (list(pattern), count, count / 50)
            for pattern, count in counts.items()
            if count >= 7
        ],
    )


TRANSITIONS_SCHEMA = "state string, next_state string, moves long, successes long"


@pytest.mark.parametrize("block_states", [markov.BLOCK_STATES, 1])
def test_absorption_probabilities_of_symmetric_random_walk(spark, block_states):
    transitions = [
        ("1", None, 1, 0),
        ("1", "2", 1, 0),
        ("2", "1", 1, 0),
        ("2", "2", 10**9, 0),
        ("2", None, 1, 1),
    ]
    df = spark.createDataFrame([*transitions, ("", None, 4, 0)], TRANSITIONS_SCHEMA)
    assert_same_rows(
        markov.absorption_probabilities(df, block_states),
        [("", 0.0), ("1", 1 / 3), ("2", 2 / 3)],
    )


def test_absorption_with_many_states_and_high_probability_cycle_matches_dense_solver(
    spark,
):
    rng, num_states = np.random.default_rng(1), 1100
    counts = (rng.random((num_states, num_states)) < 0.004) * rng.integers(
        1, 9, (num_states, num_states)
    )
    counts[7, 900] = counts[900, 7] = 5000
    successes = rng.integers(0, 2, num_states)
    transitions = [
        (str(src), str(dst), int(counts[src, dst]), 0)
        for src, dst in zip(*np.nonzero(counts))
    ]
    transitions += [
        (str(state), None, 1, int(success)) for state, success in enumerate(successes)
    ]
    expected = np.linalg.solve(
        np.diag(counts.sum(axis=1) + 1) - counts, successes
    ).tolist()
    assert_same_rows(
        markov.absorption_probabilities(
            spark.createDataFrame(transitions, TRANSITIONS_SCHEMA)
        ),
        zip(map(str, range(num_states)), expected),
    )


@pytest.mark.parametrize("slice_rows", [5, 10**9])
def test_effective_amount_lookup_matches_range_join(spark, slice_rows):
    periods = [
        ("a", day_timestamp(2), day_timestamp(4), 1),
        ("a", day_timestamp(4), day_timestamp(5), 0),
        ("a", day_timestamp(5), day_timestamp(6), None),
        ("a", day_timestamp(8), None, 3),
    ]
    periods.append((None, day_timestamp(0), None, 9))
    periods = [
        (*period, None if amount is None else Decimal(amount))
        for *period, amount in periods
    ]
    events = [
        (key, day_timestamp(n // 4 / 2), f"{key}{n}")
        for key in ("a", "b", None)
        for n in range(80)
    ]
    left = spark.createDataFrame(events, "key string, at timestamp_ntz, id string")
    right = spark.createDataFrame(
        periods,
        "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, cost decimal(19,4)",
    )
    join_condition = (
        (left.key == right.key)
        & (left.at >= right.valid_from)
        & coalesce(left.at < right.valid_to, lit(True))
    )
    assert_same_rows(
        lookup_effective_amount(left, right, ["key"], "at", ["id"], "cost", slice_rows),
        left.join(right, join_condition, "left").select(left["*"], "cost"),
    )
