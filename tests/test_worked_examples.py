"""Check reports against hand-calculated results for small shop and CRM datasets that cover boundary values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tests.samples import (
    make_charge,
    day_timestamp,
    iso_timestamp,
    make_line_item,
    order,
    make_product,
    make_purchase,
    make_rate_quote,
    make_refund,
    make_variant,
    write_tables,
)
from tests.support import assert_same_rows
from tillwise.reports import REPORTS

JAN, FEB, MAR, APR, JUL, OCT, DEC = (
    date(2025, month, 1) for month in (1, 2, 3, 4, 7, 10, 12)
)
NEW = "New Customers"
LOYAL = "Potential Loyalist"
ATTENTION = "Needs Attention"
OTHERS = "Others"


def day_date(number: int) -> date:
    return day_timestamp(number).date()


def by(email: str, *discount_codes: str) -> dict:
    return {
        "buyer": {"email": email},
        "discounts": [{"code": code} for code in discount_codes],
    }


TEA_ATTRIBUTES = {"vendor": "V", "tags": ["New", " new ", ""]}
HALF_OFF_ORDER_FIELDS = {
    "discounts": [{"code": "SAVE", "percentage": 50.0}, {"code": "save"}],
    "buyer": {"email": "ann@x"},
}
EDGE_CASE_LINES = [
    make_line_item("t-6 "),
    make_line_item("SHARED", 2),
    make_line_item(None),
    make_line_item("X", None),
]
SHOP_TABLES = {
    "product_docs": [
        make_product(
            "tea", [make_variant("T-2025", 0, None)], fetched=9, **TEA_ATTRIBUTES
        ),
        make_product(
            "tea",
            [make_variant("T-6", 30), make_variant("T-2025", -2, None)],
            fetched=9.5,
            **TEA_ATTRIBUTES
        ),
        make_product(
            "oil",
            [make_variant("O", 10, "1"), make_variant("SHARED", None)],
            335,
            product_type=None,
            product_status="DRAFT",
        ),
        make_product(
            "late",
            [make_variant("SHARED", 11), make_variant("L", 10)],
            336,
            fetched=355,
            vendor="V",
        ),
        make_product("flop", [make_variant("F", 0)], 20, vendor="V"),
        make_product("old", [make_variant("OLD")], -5),
    ],
    "order_docs": [
        order("0", -1, [make_line_item("OLD")], **by("bob@x", "SAVE")),
        order("1", 9.99, [make_line_item("T-6")], **by(" Ann@x ")),
        order(
            "2",
            10,
            [make_line_item("T-6", 4, "5"), make_line_item("OLD", 1, "20")],
            total="20",
            **HALF_OFF_ORDER_FIELDS
        ),
        order(
            "3",
            16,
            [make_line_item("T-2025"), *EDGE_CASE_LINES],
            total="50",
            **by("bob@x", "Save", "VIP")
        ),
        order("4", 40, [make_line_item("T-6", currency="CHF")]),
        order("5", 100, [make_line_item("T-6", 1, "10.005")]),
        order("5", 100, [make_line_item("T-6")], fetched=120),
        order("6", 334.99, [make_line_item("O", 3)], fetched=365),
        order("7", 335, [make_line_item("O", 1)], fetched=364.99),
        order("7", 335, [make_line_item("O", 2)], fetched=365),
        order("8", 16, [make_line_item("T-6", 9)], total="90"),
        order(
            "8",
            16,
            [make_line_item("T-6", 9)],
            total="90",
            fetched=31,
            cancelled_at=iso_timestamp(31),
            **by("", "save")
        ),
    ],
    "refund_docs": [
        make_refund(
            1,
            "2",
            35,
            [
                (0, 1, "2.50", "RETURN"),
                (0, 4, "2.50", "NO_RESTOCK"),
                (2, None, "1", "RETURN"),
            ],
        ),
        make_refund(1, "2", 34, [(0, 1, "9", "RETURN")], "PENDING"),
        make_refund(2, "8", 35, [(0, 1, "1", "return"), (0, 1, "x", None)]),
        make_refund(3, "2", 35, [(0, 1, "1", None)], "success"),
        make_refund(4, None, 35, [(0, 1, "1", None)]),
    ],
    "order_charges": [make_charge("2", 99, 5), make_charge("2", 5, 25)],
    "exchange_rates": [
        make_rate_quote("CHF", 39.5, 7),
        make_rate_quote("CHF", 39.5, 2),
        make_rate_quote("CHF", 40, -1),
        make_rate_quote("CHF", 41, 3),
    ],
}
SHOP_EXPECTED = {
    "net_revenue_daily": [
        ("EUR", day_date(9), 1, 10, 10, 10, 10, 10),
        ("EUR", day_date(10), 1, 20, 10, 20, 20, 20),
        ("EUR", day_date(16), 1, 10, 10, 20, 30, 30),
        ("CHF", day_date(40), 1, 10, 10, 10, 10, 10),
        ("EUR", day_date(100), 1, 10, 10, 10, 10, 40),
        ("EUR", day_date(334), 1, 30, 30, 30, 30, 70),
        ("EUR", day_date(335), 1, 20, 20, 50, 50, 90),
    ],
    "cost_of_goods_sold": [
        ("V", "EUR", JAN, 20, 3, 1, 10),
        ("V", "CHF", FEB, 0, 1, 1, 10),
        ("V", "EUR", APR, 4, 1, 0, 0),
        (None, "EUR", DEC, 5, 2, 0, 0),
    ],
    "gross_margin_rollup": [
        ("total", "EUR", None, None, 6, 90, 29, 61, 6100 / 90),
        ("total", "CHF", None, None, 1, 10, 0, 10, 100),
        *(
            row
            for scope, *group_keys in [
                ("type", "Tea", None),
                ("vendor", None, "V"),
                ("type_vendor", "Tea", "V"),
            ]
            for row in [
                (scope, "EUR", *group_keys, 4, 40, 24, 16, 40),
                (scope, "CHF", *group_keys, 1, 10, 0, 10, 100),
                (scope, "EUR", None, None, 2, 50, 5, 45, 90),
            ]
        ),
    ],
    "quantity_sold": [
        ("tea", day_date(5), 2, 5, 30, 30),
        ("tea", day_date(12), 1, 1, 2025, 2025),
        ("tea", day_date(40), 1, 1, 6, 6),
        ("tea", day_date(96), 1, 1, 6, 6),
        ("oil", DEC, 2, 5, 5, 0),
    ],
    "implausible_pack_sizes": [("tea", "T-2025", 1, 1, 2025, 2025)],
    "product_scorecard": [
        ("tea", 0, "EUR", "T-6", "Tea", None, 30, 24, 0, 6, 20, 36, 30),
        ("tea", 0, "CHF", "T-6", "Tea", None, 10, 0, 1, 10, 100, 6, 30),
        ("tea", 1, "EUR", "T-2025", "Tea", None, 10, 0, 1, 10, 100, 2025, -2),
        ("late", 0, None, "SHARED", "Late", None, 0, 0, 0, 0, None, 0, 11),
        ("late", 1, None, "L", "Late", None, 0, 0, 0, 0, None, 0, 10),
        ("flop", 0, None, "F", "Flop", None, 0, 0, 0, 0, None, 0, 0),
    ],
    "tag_performance": [
        ("new", "EUR", 1, 40, 16, 2061),
        ("new", "CHF", 1, 10, 10, 6),
        (None, "EUR", 1, 50, 45, 5),
    ],
    "new_product_share": [
        ("EUR", JAN, 3, 80, 3, 30, 20, 0.375),
        ("CHF", FEB, 1, 10, 1, 10, 10, 1),
        ("EUR", APR, 1, 10, 1, 10, 0, 1),
        ("EUR", DEC, 2, 50, 2, 50, 20, 1),
    ],
    "launch_curve": [
        (
            name,
            offset,
            day_date(published_day + offset),
            daily_units.get(offset, 0),
            sum(daily_units[n] for n in daily_units if n <= offset),
        )
        for name, published_day, num_days, daily_units in [
            ("tea", 10, 90, {0: 24, 6: 2025, 30: 6}),
            ("oil", 335, 30, {0: 2}),
            ("late", 336, 29, {}),
            ("flop", 20, 90, {}),
        ]
        for offset in range(num_days)
    ],
    "launch_ranking": [
        ("tea", "Tea", JAN, 2049, 2, 1, 1024.5, 200),
        ("flop", "Tea", JAN, 0, 2, 2, 1024.5, 0),
        ("oil", None, OCT, 2, 1, 1, 2, 100),
    ],
    "launch_buyers": [("tea", 5, 2, 2, 1, 1, 0.5), ("oil", 2, 2, 0, 0, 0, None)],
    "inventory_quantity": [
        ("Tea", "V", "EUR", 3, 5, 49, 2, 0, 204),
        (None, None, "EUR", 1, 2, 10, 0, 1, 10),
    ],
    "stock_cover": [
        ("tea", 0, "T-6", 30, 7, 0, None, 7 / 37),
        ("tea", 1, "T-2025", -2, 1, 0, None, 1),
        ("oil", 0, "O", 10, 5, 2, 150, 1 / 3),
        ("oil", 1, "SHARED", None, 0, 0, None, None),
        ("late", 0, "SHARED", 11, 0, 0, None, 0),
        ("late", 1, "L", 10, 0, 0, None, 0),
        ("flop", 0, "F", 0, 0, 0, None, None),
    ],
    "inventory_turnover": [
        ("tea", 0, "T-6", 355, 355, 30, 6, 0, 365 * 6 / (30 * 355), 0),
        ("tea", 1, "T-2025", 355, 0, 0, 1, 0, None, None),
        ("oil", 0, "O", 30, 30, 10, 2, 18, 365 * 2 / 300, 1.8),
        ("oil", 1, "SHARED", 0, 0, None, 0, 0, None, None),
        ("late", 0, "SHARED", 10, 10, 11, 0, 0, 0, 0),
        ("late", 1, "L", 10, 10, 10, 0, 0, 0, 0),
        ("flop", 0, "F", 345, 0, 0, 0, 0, None, None),
    ],
    "discount_code_performance": [
        ("save", "EUR", 3, 1, 1, 2, 70),
        ("vip", "EUR", 1, 0, 1, 1, 50),
    ],
    "unmatched_order_skus": [
        ("OLD", "not_new", 1, 1, 1),
        ("t-6 ", "near_match", 1, 1, 1),
        ("SHARED", "ambiguous", 1, 1, 2),
        (None, "blank", 1, 1, 1),
        ("X", "unknown", 1, 1, 0),
    ],
    "price_elasticity": [("Tea", 5, 2, -1.0), (None, 2, 1, None)],
    "stream_daily_orders": [
        (day_date(10), "EUR", 1, 0, 20, 0),
        (day_date(16), "EUR", 2, 1, 50, 90),
        *((day_date(day), "EUR", 1, 0, 10, 0) for day in (9, 40, 100, 334, 335)),
    ],
    "stream_stock_alerts": [
        ("tea", 1, "T-2025", -2, "out", day_timestamp(9.5)),
        ("late", 1, "L", 10, "low", day_timestamp(355)),
        ("flop", 0, "F", 0, "out", day_timestamp(0)),
    ],
    "stream_oversell_alerts": [("3", day_timestamp(16), "T-2025", day_timestamp(9.5))],
    "refund_lines": [
        (
            1,
            0,
            "2",
            0,
            day_timestamp(35),
            Decimal("2.5"),
            1,
            1,
            "matched",
            "T-6",
            "EUR",
            True,
        ),
        (
            1,
            1,
            "2",
            0,
            day_timestamp(35),
            Decimal("2.5"),
            4,
            0,
            "matched",
            "T-6",
            "EUR",
            True,
        ),
        (1, 2, "2", 2, day_timestamp(35), 1, 0, 0, "not_sold", None, None, False),
        (2, 0, "8", 0, day_timestamp(35), 1, 1, 0, "not_sold", None, None, False),
        (2, 1, "8", 0, day_timestamp(35), None, 1, 0, "unreadable", None, None, False),
        (3, 0, "2", 0, day_timestamp(35), 1, 1, 0, "unpaid", None, None, False),
        (4, 0, None, 0, day_timestamp(35), 1, 1, 0, "unknown_order", None, None, False),
    ],
    "net_revenue_after_refunds": [
        ("tea", "EUR", 40, 5, 5, 1, 34, 20, 1, 14),
        ("tea", "CHF", 10, 0, 0, 0, 10, 2, 0, 8),
        ("oil", "EUR", 50, 0, 0, 0, 50, 5, 0, 45),
    ],
    "monthly_sales_close": [
        (JAN, "EUR", 80, 5, 0, 5, 80, 80, 0),
        (FEB, "EUR", 0, 0, -5, -1, -4, -4, 0),
        (FEB, "CHF", 10, 0, 0, 0, 10, 20, 0),
        (APR, "EUR", 10, 0, 0, 0, 10, 10, 0),
        (DEC, "EUR", 50, 0, 0, 0, 50, 50, 0),
    ],
    "revenue_restatement": [
        (JAN, "EUR", "unchanged", 3, 80, 80),
        (JAN, "EUR", "cancelled", 1, 90, 0),
        (FEB, "EUR", "unchanged", 1, 10, 10),
        (APR, "EUR", "unchanged", 1, 10.005, 10),
        (DEC, "EUR", "late", 1, 0, 30),
        (DEC, "EUR", "edited", 1, 10, 20),
    ],
    "daily_exchange_rates": [
        *(("EUR", day_date(day), 1, None, None) for day in range(-61, 455)),
        *(("CHF", day_date(day), None, None, None) for day in range(-61, 39)),
        *(("CHF", day_date(day), 2, 2, day - 39) for day in (39, 40)),
        *(("CHF", day_date(day), 3, 4, day - 41) for day in range(41, 455)),
    ],
}


def make_crm_purchase(
    email: str,
    number: int,
    amount: int,
    order_id: str,
    kind: str | None = "tea",
    **overrides
) -> dict:
    extra_fields = {
        "product_name": "P",
        "country": {"cy": None, "dee@x": "AT"}.get(email, "DE"),
    } | overrides
    return make_purchase(
        email, number, amount, order_id=order_id, product_type=kind, **extra_fields
    )


TARGET_PRODUCT = {"product_name": "Q", "product_group": "AKADEMIE"}
CRM_TABLES = {
    "purchases": [
        make_crm_purchase("ann@x", 0, 10, "a1", exported_at=day_timestamp(2)),
        make_crm_purchase("ann@x", 0, 10, "a1", None),
        make_crm_purchase("ann@x", 90, 40, "a2", "oil", **TARGET_PRODUCT),
        make_crm_purchase("ann@x", 181, 20, "a3", "oil"),
        make_crm_purchase("bob@x", 31, 15, "b1", payment_status="open"),
        make_crm_purchase("bob@x", 200, 1000, "b2"),
        make_crm_purchase("cy", 89, 5, "c1", **TARGET_PRODUCT),
        make_crm_purchase("dee@x", 90, 40, "d1"),
        make_crm_purchase("dee@x", 90, -40, "d1"),
        *[make_purchase(None, 1)] * 2,
        make_purchase("ann@x", "31.02.2025"),
    ],
    "order_docs": [
        order("1", 91, **by("BOB@x")),
        order("2", 91.5, **by("dee@x")),
        order("3", 5, **by("eve@x")),
        order("4", 150, cancelled_at=iso_timestamp(151), **by("cy")),
    ],
}
CRM_EXPECTED = {
    "purchase_quality_report": [
        (JAN, "kept", 1, 10, 0, 0),
        (day_date(396), "kept", 7, 90, 7, 0),
        (day_date(396), "outlier", 1, 1000, 1, 0),
        (day_date(396), "no_email", 2, 20, 2, 1),
        (day_date(396), "bad_date", 1, 10, 0, 0),
    ],
    "revenue_concentration": [
        ("ann@x", 80, 1, 80, 0.8, "A"),
        ("bob@x", 15, 2, 95, 0.95, "B"),
        ("cy", 5, 3, 100, 1, "C"),
        ("dee@x", 0, 4, 100, 1, "C"),
    ],
    "segment_summary": [
        ("all", None, LOYAL, 1, 0.25, 80, 0, 1, 90, 90),
        ("all", None, OTHERS, 2, 0.5, 15, 1, 0, 7.5, 3.75),
        ("all", None, ATTENTION, 1, 0.25, 5, 1, 1, 2.5, 2.5),
        ("country", "DE", LOYAL, 1, 0.5, 80, 0, 1, 90, 90),
        ("country", "DE", OTHERS, 1, 0.5, 15, 1, 0, 7.5, 7.5),
        ("country", "AT", OTHERS, 1, 1, 0, 1, 0, 0, 0),
        ("country", None, ATTENTION, 1, 1, 5, 1, 1, 2.5, 2.5),
    ],
    "segment_payment_status": [
        (LOYAL, None, 1, 4, 80, 1),
        (OTHERS, "open", 1, 1, 15, 1),
        (OTHERS, None, 1, 2, 0, 0),
        (ATTENTION, None, 1, 1, 5, 1),
    ],
    "winback_list": [("DE", 1, "bob@x", None, None, OTHERS, 151, 15, 7.5, 0)],
    "customer_cross_channel": [
        ("ann@x", "crm", LOYAL, 0, day_timestamp(181), 0, None, False),
        ("bob@x", "both", OTHERS, 1, day_timestamp(31), 1, day_timestamp(91), False),
        ("cy", "crm", ATTENTION, 1, day_timestamp(89), 0, None, False),
        ("dee@x", "both", OTHERS, 1, day_timestamp(90), 1, day_timestamp(91.5), True),
        ("eve@x", "shop", None, None, None, 1, day_timestamp(5), False),
    ],
    "segment_migration": [
        (APR, "Absent", OTHERS, 1, 0.5),
        (APR, "Absent", NEW, 1, 0.5),
        (JUL, OTHERS, LOYAL, 1, 1),
        (JUL, NEW, NEW, 1, 1),
        (JUL, "Absent", NEW, 2, 1),
        (OCT, LOYAL, LOYAL, 1, 1),
        (OCT, NEW, OTHERS, 2, 2 / 3),
        (OCT, NEW, ATTENTION, 1, 1 / 3),
        *(
            (day_date(365), segment, segment, count, 1)
            for segment, count in [(LOYAL, 1), (OTHERS, 2), (ATTENTION, 1)]
        ),
    ],
    "churn_rule_backtest": [
        (LOYAL, 0, 1, 1, 1, 60, 20, 20),
        (NEW, 0, 3, 1, 1 / 3, 10, 1000, 1000 / 3),
    ],
    "churn_threshold_backtest": [
        *((days, 4, 4, 0.5, 1, 1020) for days in (30, 60, 90)),
        (120, 4, 1, 0, 0, 1000),
        *((days, 4, 0, None, 0, 0) for days in (180, 270, 365)),
    ],
    "cohort_retention": [
        (JAN, 3, 1, 1, 1, 40, 60),
        (JAN, 6, 1, 1, 1, 20, 80),
        *(
            (month, 0, 1, 1, 1, revenue, revenue)
            for month, revenue in [(JAN, 20), (FEB, 15), (MAR, 5), (APR, 0)]
        ),
    ],
    "repurchase_intervals": [
        (None, 1, 1, 90, 90, 90, 0),
        ("oil", 2, 1, 91, 91, 91, 1),
        ("tea", 3, 0, *[None] * 4),
    ],
    "product_transitions": [
        ("tea", "", 1, 1, 0.5, 0),
        ("", "oil", 1, 1, 1, 90),
        ("oil", "oil", 1, 1, 1, 91),
        ("tea", "tea", 1, 1, 0.5, 0),
    ],
    "second_purchase_curve": [(2025, 90, 4, 1, 0.25)],
    "stream_customer_value": [
        ("ann@x", day_timestamp(0), day_timestamp(181), 4, 3, 80, 20),
        ("bob@x", day_timestamp(31), day_timestamp(200), 2, 2, 1015, 507.5),
        ("cy", day_timestamp(89), day_timestamp(89), 1, 1, 5, 5),
        ("dee@x", day_timestamp(90), day_timestamp(90), 2, 1, 0, 0),
    ],
    "target_group_conversion": [("P", 3, 1, 1 / 3, 0, 2, 90), ("Q", 1, 1, 1, 1, 0, 0)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    shop_dir, crm_dir = (
        write_tables(tmp_path_factory.mktemp("data"), tables)
        for tables in (SHOP_TABLES, CRM_TABLES)
    )
    data_dirs = dict.fromkeys(SHOP_EXPECTED, shop_dir) | dict.fromkeys(
        CRM_EXPECTED, crm_dir
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda name: REPORTS[name](spark, data_dirs[name]).collect(), name
        )
        for name in data_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SHOP_EXPECTED | CRM_EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), (SHOP_EXPECTED | CRM_EXPECTED)[name])
