"""Tests for order lines and dashboard metrics against hand-calculated results."""

from collections import Counter
from datetime import date
from random import Random

import pytest

from tests.samples import (
    make_df,
    iso_timestamp,
    make_line_item,
    order,
    make_order_node,
    page,
    make_product,
    make_product_node,
    response,
    make_variant,
    write_tables,
)
from tests.support import assert_same_rows, run_duckdb_query
from tillwise.config import ReportingPeriod
from tillwise.dashboard import (
    baskets,
    launches,
    measures,
    orders,
    queries,
    revenue,
    sales,
)
from tillwise.operators.ordering import MIN_SLICE_ROWS
from tillwise.portable_sql import portable_sql
from tillwise.reports import REPORTS
from tillwise.shop import catalog, extracts, history, lines
from tillwise.shop.orders import current_orders


@pytest.fixture
def orders_of(spark):
    return lambda rows: current_orders(make_df(spark, "order_docs", rows))


@pytest.fixture
def sales_of(spark, orders_of):
    def build_sales(order_rows, product_rows):
        variants_df = sales.new_variants(
            catalog.get_latest_products(make_df(spark, "product_docs", product_rows))
        )
        return sales.new_product_sales(
            sales.line_net_revenue(orders_of(order_rows)), variants_df
        )

    return build_sales


def test_discounts_are_allocated_across_all_order_lines(sales_of):
    discounts = [{"percentage": 10.0}, {"amount": "5.00"}]
    order_rows = [
        order(
            "o",
            20,
            [make_line_item("A-3", 2, "30.00"), make_line_item("other", 1, "40.00")],
            discounts=discounts,
        )
    ]
    metrics_df = measures.aggregate_sales_metrics(
        sales_of(order_rows * 2, [make_product("p", [make_variant("A-3", cost="10")])])
    )
    assert_same_rows(metrics_df, [("EUR", 51.0, 20, 0, 31.0, 100 * 31 / 51, 6)])


def test_fully_discounted_order_has_exactly_zero_net_revenue(sales_of):
    order_rows = [
        order(
            "o",
            20,
            [make_line_item("A")],
            discounts=[{"percentage": 70.0}, {"amount": "3.00"}],
        )
    ]
    metrics = measures.aggregate_sales_metrics(
        sales_of(order_rows, [make_product("p", [make_variant("A")])])
    ).first()
    assert (metrics.net_revenue, metrics.gross_margin_pct) == (0, None)


def test_order_total_overflow_does_not_fail_job(orders_of):
    oversized_order = order(
        "o",
        1,
        [make_line_item("A", 2**63 - 1, "9" * 15)] * 2,
        discounts=[{"amount": "5"}],
    )
    assert [
        row.net
        for row in sales.line_net_revenue(orders_of([oversized_order])).collect()
    ] == [pytest.approx(2**63 * 1e15)] * 2


def test_launch_windows_exclude_pre_orders(sales_of):
    order_rows = [
        order(f"o{offset}", 10 + offset, [make_line_item("A")])
        for offset in (-1, 0, 29, 30, 89, 90)
    ]
    metrics = launches.launch_performance(
        sales_of(order_rows, [make_product("p", [make_variant("A")], published=10.9)])
    ).first()
    assert (metrics.quantity_30, metrics.quantity_60, metrics.quantity_90) == (2, 3, 4)


def test_weekly_comparison_uses_previous_calendar_week(sales_of):
    order_rows = [
        order(f"o{day}", day, [make_line_item("A", packs)])
        for day, packs in ((12, 1), (19, 3), (40, 2))
    ]
    comparison_df = revenue.period_comparison(
        sales_of(order_rows, [make_product("p", [make_variant("A")])]), period="week"
    )
    expected = [
        (date(2025, 1, 13), None),
        (date(2025, 1, 20), 300.0),
        (date(2025, 2, 10), None),
    ]
    assert_same_rows(comparison_df.select("order_week", "revenue_index"), expected)


def test_order_total_reconciliation_tolerance_is_inclusive(orders_of):
    totals = ["6.687", "6.647", "6.6871", "6.6469", None]
    order_rows = [
        order(
            str(total),
            1,
            [make_line_item("A")],
            total=total,
            discounts=[{"percentage": 33.33}],
        )
        for total in totals
    ]
    order_rows.append(order("huge", 1, [make_line_item("A", 10**18, "1000")]))
    mismatches_df = orders.order_total_reconciliation(orders_of(order_rows))
    assert {row.order_id for row in mismatches_df.collect()} == {
        "6.6871",
        "6.6469",
        "None",
        "huge",
    }


def test_order_lines_fan_out_by_discounts_and_duplicate_skus(spark):
    order_nodes = [
        make_order_node(
            "two by three",
            400,
            [("A", 1, "1"), ("TWICE", 1, "1"), (None, 1, "1")],
            [{"code": "X"}, {}],
        ),
        make_order_node("bare", 400, []),
        make_order_node("too early", 364, [("A", 1, "1")]),
    ]
    product_nodes = [
        make_product_node("p", ["A", "TWICE", "TWICE", None], 370),
        make_product_node("old", ["A"], 364),
    ]
    period = ReportingPeriod(start=date(2026, 1, 1), as_of=date(2026, 6, 1))
    order_pages_df = make_df(
        spark, "order_pages", [page(response("orders", order_nodes))]
    )
    variants_df = catalog.product_catalog(
        make_df(spark, "product_pages", [page(response("products", product_nodes))]),
        period.as_of,
    )
    lookup_df = lines.prepare_catalog_lookup(variants_df)

    unfiltered_lines = lines.order_lines_unfiltered(
        order_pages_df, lookup_df, period
    ).collect()
    assert Counter(row.order_id for row in unfiltered_lines) == {
        "two by three": 8,
        "bare": 1,
    }
    assert Counter(
        row.sku
        for row in lines.order_lines(order_pages_df, lookup_df, period).collect()
    ) == {"A": 2, "TWICE": 4}
    assert_same_rows(
        lines.find_duplicate_skus(order_pages_df, variants_df, period),
        [("TWICE", 2, 1, 1, "repeated_fetch", 4, 2)],
    )


def test_reports_extracts_with_missing_pages(spark):
    page_rows = [
        page(response("orders", [], "2")),
        page(None, "2"),
        page(response("orders"), "3"),
    ]
    page_rows += [
        page(response("orders"), "2", extract=2),
        page(response("orders"), extract=3),
    ]
    validated_df = extracts.validate_pages(
        make_df(spark, "order_pages", page_rows), "orders"
    )
    assert_same_rows(
        extracts.find_pagination_gaps(validated_df), [("orders", 1, 1, "2", 1)]
    )
    assert_same_rows(
        extracts.incomplete_extracts(validated_df), [("orders", 1, 1), ("orders", 2, 1)]
    )


def test_order_cancelled_in_later_version_is_excluded_from_revenue(orders_of):
    versions = [
        order("o", 1, [make_line_item("A")], fetched=9, cancelled_at=iso_timestamp(2)),
        order("o", 1, [make_line_item("A")]),
    ]
    assert sales.line_net_revenue(orders_of(versions)).isEmpty()
    assert_same_rows(
        orders.cancellation_rates(orders_of(versions)), [("A", 1, 1, 1.0, 1, 24.0)]
    )


@pytest.fixture(scope="module")
def busy_product(tmp_path_factory) -> str:
    """Write one skewed product with enough snapshots to be split into slices, plus a few orders for it."""
    rng = Random(1)
    states = [
        [make_variant("A", stock, cost)]
        for stock in (0, -1, 3, None)
        for cost in ("1", "2")
    ] + [[]]
    timeline = [
        state for state in rng.choices(states, k=64) for _ in range(MIN_SLICE_ROWS // 8)
    ]
    product_rows = [
        make_product("p", state, fetched=i / 200) for i, state in enumerate(timeline)
    ]
    order_rows = [
        order(f"o{day}", day, [make_line_item("A")]) for day in range(0, 360, 3)
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        {"product_docs": product_rows, "order_docs": order_rows},
    )


@pytest.mark.parametrize(
    "name", ["stockout_spells", "variant_history", "margin_at_sale_time"]
)
def test_skewed_product_periods_are_not_split_at_slice_boundaries(
    spark, busy_product, name
):
    assert_same_rows(
        REPORTS[name](spark, busy_product).toArrow(),
        run_duckdb_query(portable_sql(name), busy_product),
    )


def test_variant_history_detects_changes_in_product_with_many_variants(spark):
    variants = [make_variant(str(i)) for i in range(60_000)]
    versions = [
        make_product("p", variants, fetched=1),
        make_product("p", [make_variant("7", cost="5"), *variants[:-1]], fetched=2),
    ]
    history_df = history.variant_history(
        history.extract_variant_snapshots(make_df(spark, "product_docs", versions))
    )
    assert_same_rows(
        history_df.filter("valid_to IS NOT NULL").select("sku"), [("7",), ("59999",)]
    )


def assert_bestsellers_are_close(lines_df) -> None:
    exact_counts = (
        lines_df.filter("sku <> ''")
        .groupBy(measures.order_month(), "sku")
        .count()
        .collect()
    )
    monthly_totals = Counter()
    for month, _, count in exact_counts:
        monthly_totals[month] += count
    estimates = {row[:2]: row for row in baskets.approx_bestsellers(lines_df).collect()}
    for month, sku, count in exact_counts:
        if row := estimates.get((month, sku)):
            assert row.month_lines == monthly_totals[month] <= 2000 * count
            assert abs(row.estimated_lines - count) <= 0.0003 * monthly_totals[month]
        else:
            assert 1000 * count < monthly_totals[month]


def test_approx_bestsellers_on_large_dataset(spark, large_data):
    assert_bestsellers_are_close(queries.line_net_revenue(spark, large_data))


def test_approx_bestsellers_when_sku_cardinality_exceeds_sketch_capacity(spark):
    sku_expr = "string(bigint(exp(rand(1) * 14))) AS sku"
    assert_bestsellers_are_close(
        spark.range(400_000).selectExpr(
            sku_expr, "timestamp_ntz'2025-01-05' AS created_at"
        )
    )


def test_overflowing_total_is_null_not_zero(spark, tmp_path):
    order_rows = [order("o", 10, [make_line_item(f"A-{2**62}")] * 2)]
    data_dir = write_tables(
        tmp_path,
        {
            "order_docs": order_rows,
            "product_docs": [make_product("p", [make_variant(f"A-{2**62}")])],
        },
    )
    assert queries.product_scorecard(spark, data_dir).select(
        "net_revenue", "quantity_sold"
    ).collect() == [(20, None)]
    assert queries.launch_ranking(spark, data_dir).first().units_30 is None
    assert [
        row.units
        for row in queries.launch_curve(spark, data_dir).orderBy("launch_day").take(2)
    ] == [None, 0]
