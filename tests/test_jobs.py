"""Tests for batch job output, failure recovery, idempotent reruns and late-arriving data."""

import os
from datetime import date
from pathlib import Path
from random import Random

import pytest

from tests.odd_rows import make_edge_case_tables
from tests.samples import (
    EXPORT_HEADER,
    day_timestamp,
    make_export_lines,
    make_df,
    make_line_item,
    order,
    make_order_node,
    page,
    make_product,
    make_product_node,
    make_purchase,
    response,
    make_variant,
)
from tests.stops import Stop, make_failing_store
from tests.support import assert_same_rows
from tillwise.config import CustomerRules, ReportingPeriod
from tillwise.customers.cleaning import PURCHASE_COLUMNS, clean_purchases, trim_outliers
from tillwise.customers.profile import customer_profile
from tillwise.finance.ledger import find_unbalanced_months
from tillwise.plans import crm, feeds, finance, pages, queries
from tillwise.shop.catalog import get_latest_products, explode_variants
from tillwise.shop.history import variant_history, extract_variant_snapshots
from tillwise.shop.orders import current_orders
from tillwise.sources.exports import (
    loaded_purchases,
    parse_export_lines,
    scan_export_lines,
    scan_purchases,
)
from tillwise.sources.store import TableStore
from tillwise.sources.tables import read_table

EDGE_CASE_TABLES = make_edge_case_tables(seed=4)


def test_profile_rerun_as_csv_overwrites_with_same_rows(spark, store):
    raw_df = make_df(spark, "purchases", EDGE_CASE_TABLES["purchases"])
    crm.write_customer_profile(store, raw_df)
    parquet_rows = store.read("customer_profile").collect()
    crm.write_customer_profile(store, raw_df, file_format="csv")
    assert_same_rows(store.read("customer_profile"), parquet_rows)
    assert (
        store.read("quarantine").count() + clean_purchases(raw_df).count()
        == raw_df.count()
    )


def test_export_line_counts_reconcile_with_input(spark, store, medium_data):
    lines_df = read_table(spark, medium_data, "purchase_csv")
    crm.load_export_files(store, lines_df)
    counts = dict(store.read("line_counts").groupBy("outcome").sum("lines").collect())
    loaded = store.read("purchases").count()
    quarantined = store.read("quarantine").count()
    assert (
        loaded == counts["loaded"]
        and loaded + quarantined + counts["header"] + counts["blank"]
        == lines_df.count()
    )


def test_nightly_exports_load_exactly_once_despite_failures_and_overlaps(spark, store):
    raw_df = make_df(spark, "purchases", EDGE_CASE_TABLES["purchases"])
    crm.add_nightly_exports(store, raw_df.filter("exported_at < '2025-04-01'"))
    with pytest.raises(Stop):
        crm.add_nightly_exports(
            make_failing_store(store, commits=0),
            raw_df.filter("exported_at < '2025-09-01'"),
        )
    for batch_df in (raw_df.filter("exported_at < '2025-07-01'"), raw_df, raw_df):
        crm.add_nightly_exports(TableStore(spark, store.root), batch_df)

    store = TableStore(spark, store.root)
    assert_same_rows(
        store.read("purchases").select(*PURCHASE_COLUMNS), clean_purchases(raw_df)
    )
    assert_same_rows(
        store.read("loaded_exports"), raw_df.groupBy("exported_at").count()
    )
    assert (
        store.read("purchases").count() + store.read("quarantine").count()
        == raw_df.count()
    )


def write_export(path: Path, email: str, mtime: int = 1_700_000_000) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(f"{EXPORT_HEADER}\n{email};1.1.2026;1;;;;;;;;")
    os.utime(path, (mtime, mtime))


def test_nightly_files_are_deduplicated_by_path_and_content_not_mtime(
    spark, store, tmp_path
):
    for file_name, email, mtime in [
        ("b", "first", 5),
        ("a", "same time", 5),
        ("b", "first", 9),
        ("b", "overwritten", 9),
    ]:
        write_export(tmp_path / "in" / file_name, email, mtime)
        crm.add_nightly_exports(
            store, scan_purchases(spark, str(tmp_path / "in"), "csv")
        )
    loaded_rows = store.read("purchases").orderBy("row_key").collect()
    assert [row.email for row in loaded_rows] == ["first", "same time", "overwritten"]
    assert len({row.row_key for row in loaded_rows}) == 3


def test_exports_loaded_by_header_are_valid_profile_job_input(spark, store):
    lines = make_export_lines(
        "b",
        [
            EXPORT_HEADER,
            *(f"a;1.1.2026;1;;;{product_type};;;;;" for product_type in "zy"),
            "cut",
        ],
    )
    lines += make_export_lines(
        "a", [EXPORT_HEADER, "a;1.1.2026;1;;;x;;;;;"]
    ) + make_export_lines("c", [EXPORT_HEADER.replace("Land", "land")])
    crm.load_exports_by_heading(store, make_df(spark, "purchase_csv", lines))
    assert_same_rows(
        store.read("purchases").select("row_key", "product_type"),
        [(1, "x"), (2, "z"), (3, "y")],
    )
    assert_same_rows(
        store.read("quarantine").select("raw_text", "outcome"), [("cut", "malformed")]
    )
    assert_same_rows(store.read("missing_headings"), [("c", ["Land"])])
    crm.write_customer_profile(
        store, scan_purchases(spark, *store.folders("purchases"))
    )
    assert store.read("customer_profile").first().product_sequence == "x > z > y"


def test_refresh_detects_reused_file_name_and_changed_rules(spark, store, tmp_path):
    raw_df = make_df(spark, "purchases", [make_purchase("old", 300, 1)])

    def refresh(dir_name: str, churn_days: int) -> dict:
        write_export(tmp_path / dir_name / "export.csv", dir_name)
        lines_df = scan_export_lines(spark, str(tmp_path / dir_name), "csv")
        crm.refresh_customer_profile(
            store, raw_df, lines_df, CustomerRules(churn_days=churn_days)
        )
        return dict(
            store.read("customer_profile").select("email", "churn_flag").collect()
        )

    refresh("d1", 90)
    assert refresh("d2", 90) == {"old": 0, "d1": 0, "d2": 0}
    assert (
        refresh("d2", 30) == {"old": 1, "d1": 0, "d2": 0}
        and store.read("later_purchases").count() == 2
    )


def test_refresh_merges_inserts_updates_and_deletes(spark, store, tmp_path):
    rules = CustomerRules(outlier_quantile=0.5)
    raw_df = make_df(
        spark,
        "purchases",
        [
            make_purchase("a", 1, 1, order_id="1"),
            make_purchase("b", 1, 5),
            make_purchase("c", 1, 9),
        ],
    )
    first_export = make_export_lines(
        "1.csv", [EXPORT_HEADER, "d;1.1.2026;1;2;;x;;;;;", "broken"]
    )
    second_export = make_export_lines(
        "2.csv", [EXPORT_HEADER, "d;1.1.2026;1;3;;y;;;;;"]
    )

    def refresh(target_store: TableStore, lines: list[dict]) -> None:
        crm.refresh_customer_profile(
            target_store, raw_df, make_df(spark, "purchase_csv", lines), rules
        )

    with pytest.raises(Stop):
        refresh(make_failing_store(store, commits=2), first_export + second_export)
    store = TableStore(spark, store.root)
    refresh(store, first_export + second_export)
    refresh(store, first_export)
    changes_df = store.read("profile_changes").select("email", "change_kind")
    assert_same_rows(changes_df, [("a", "moved"), ("b", "deleted"), ("d", "inserted")])
    assert_same_rows(store.read("quarantine"), [("1.csv", 3, "broken", "malformed")])

    incremental_store = TableStore(spark, str(tmp_path / "other"))
    refresh(incremental_store, second_export)
    refresh(incremental_store, first_export + second_export)
    assert_same_rows(
        incremental_store.read("customer_profile"), store.read("customer_profile")
    )
    assert_same_rows(
        store.read("customer_profile").select("email", "product_sequence"),
        [("a", ""), ("d", "x > y")],
    )


def test_refresh_matches_full_recompute(spark, medium_data):
    base_df = clean_purchases(read_table(spark, medium_data, "purchases"))
    increment_df = loaded_purchases(
        parse_export_lines(read_table(spark, medium_data, "purchase_csv"))
    )
    old_profiles, new_profiles = (
        {row.email: row for row in customer_profile(trim_outliers(df)).collect()}
        for df in (base_df, base_df.unionByName(increment_df, allowMissingColumns=True))
    )
    expected = []
    for email in old_profiles.keys() | new_profiles.keys():
        old_segment, new_segment = (
            profiles[email].rfm_segment if email in profiles else None
            for profiles in (old_profiles, new_profiles)
        )
        change_kind = (
            "inserted"
            if not old_segment
            else (
                "deleted"
                if not new_segment
                else "kept" if old_segment == new_segment else "moved"
            )
        )
        metrics = (
            new_segment and new_profiles[email][name]
            for name in ("recency", "frequency", "monetary", "churn_flag", "clv")
        )
        expected.append((email, change_kind, old_segment, new_segment, *metrics))
    assert_same_rows(queries.customer_profile_refresh(spark, medium_data), expected)


@pytest.mark.parametrize(
    ("table", "merge", "stored", "at_once"),
    [
        (
            "order_docs",
            feeds.merge_orders,
            lambda store: store.read("orders"),
            current_orders,
        ),
        (
            "product_docs",
            feeds.merge_products,
            feeds.stored_variants,
            lambda df: explode_variants(get_latest_products(df)),
        ),
        (
            "product_docs",
            feeds.merge_variant_history,
            lambda store: store.read("variant_history"),
            lambda df: variant_history(extract_variant_snapshots(df)),
        ),
    ],
    ids=["orders", "variants", "history"],
)
def test_out_of_order_and_replayed_batches_match_full_load(
    spark, store, table, merge, stored, at_once
):
    documents = Random(1).sample(EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table]))
    batches = [make_df(spark, table, documents[start::3]) for start in range(3)]
    merge(store, batches[0])
    with pytest.raises(Stop):
        merge(make_failing_store(store, commits=0), batches[1])
    for batch_df in (batches[2], batches[1], batches[0]):
        merge(store, batch_df)

    json_expr = "to_json(struct(*))"
    assert_same_rows(
        stored(store).selectExpr(json_expr),
        at_once(make_df(spark, table, documents)).selectExpr(json_expr),
    )
    assert all(
        spark.read.parquet(store.folders(name)[-1]).isEmpty() for name in store.tables()
    )


def test_late_document_splits_period_without_restoring_deleted_variant(spark, store):
    on_time_docs = [
        make_product("p", [make_variant("A")], fetched=1),
        make_product("p", [make_variant("A")], fetched=5),
        make_product("p", [], fetched=9),
    ]
    late_docs = [make_product("p", [make_variant("A", cost="6")], fetched=3, doc_id=9)]
    for batch in (on_time_docs, late_docs):
        feeds.merge_variant_history(store, make_df(spark, "product_docs", batch))
        feeds.merge_products(store, make_df(spark, "product_docs", batch))
    history_df = store.read("variant_history").select(
        "valid_from", "valid_to", "cost_amount"
    )
    assert_same_rows(
        history_df,
        [
            (day_timestamp(1), day_timestamp(3), 4),
            (day_timestamp(3), day_timestamp(5), 6),
            (day_timestamp(5), day_timestamp(9), 4),
        ],
    )
    assert feeds.stored_variants(store).isEmpty()


@pytest.fixture
def landed(spark):
    """Return raw order and product pages.

    They contain a duplicated page of January and March orders, a malformed page, and a SKU shared by two products.
    """
    order_nodes = [
        make_order_node("1", 20, [("A-2", 1, "10"), ("B", 1, "10")], [{}, {}]),
        make_order_node("2", 60, [("A-2", 1, "10")]),
    ]
    order_pages = [page(response("orders", order_nodes, "next"))] * 2 + [
        page("<html>", "next")
    ]
    product_pages = [
        page(
            response(
                "products",
                [make_product_node("p", ["A-2", "B"]), make_product_node("q", ["B"])],
            )
        )
    ]
    return make_df(spark, "order_pages", order_pages), make_df(
        spark, "product_pages", product_pages
    )


def test_dashboard_resumes_without_recomputing_committed_tables(spark, store, landed):
    with pytest.raises(Stop):
        pages.refresh_dashboard(make_failing_store(store, commits=1), *landed)
    store = TableStore(spark, store.root)
    committed_dirs = store.folders("new_variants")
    pages.refresh_dashboard(store, *landed)

    assert store.folders("new_variants") == committed_dirs
    metrics_df = store.read("figures").select(
        "product_id", "net_revenue", "quantity_sold", "inventory_quantity"
    )
    assert_same_rows(metrics_df, [("p", 20.0, 4, 10), ("q", 0.0, 0, 5)])
    assert_same_rows(
        store.read("quarantine").select("response", "outcome"),
        [("<html>", "malformed")],
    )
    assert_same_rows(store.read("incomplete_extracts"), [("orders", 1, 1)])
    assert_same_rows(
        store.read("ambiguous_skus").select("sku", "product_id"),
        [("B", "p"), ("B", "q")],
    )

    pages.refresh_dashboard(store, *landed)
    assert (
        store.folders("new_variants") != committed_dirs
        and store.read("figures").count() == 2
    )


def test_dashboard_does_not_resume_when_input_pages_change(spark, store, landed):
    with pytest.raises(Stop):
        pages.refresh_dashboard(make_failing_store(store, commits=2), *landed)
    store = TableStore(spark, store.root)
    product_pages_df = make_df(
        spark,
        "product_pages",
        [page(response("products", [make_product_node("r", ["B"])]))],
    )
    pages.refresh_dashboard(store, landed[0], product_pages_df)
    assert_same_rows(
        store.read("figures").select("product_id", "net_revenue"), [("r", 10.0)]
    )


def test_validation_and_quarantine_are_committed_atomically(store, landed):
    pages.write_page_validation(store, *landed)
    assert store.version == 1 and store.read("page_validation").count() == 4
    assert_same_rows(
        store.read("quarantine").select("entity", "response", "outcome"),
        [("orders", "<html>", "malformed")],
    )


def test_sales_facts_are_partitioned_by_month_and_ambiguous_skus_quarantined(
    spark, store
):
    order_rows = [
        order("1", 20, [make_line_item("A"), make_line_item("B")]),
        order("2", 31, [make_line_item("A")]),
    ]
    product_rows = [
        make_product("p", [make_variant("A"), make_variant("B")]),
        make_product("q", [make_variant("B"), make_variant(None), make_variant(None)]),
    ]
    feeds.write_sales_facts(
        store,
        make_df(spark, "order_docs", order_rows),
        make_df(spark, "product_docs", product_rows),
    )
    partitions = sorted(
        path.name for path in Path(*store.folders("new_product_sales")).glob("*=*")
    )
    assert partitions == ["order_month=2025-01", "order_month=2025-02"]
    assert_same_rows(
        store.read("quarantine").select("sku", "product_id", "listings"),
        [("B", "p", 2), ("B", "q", 2)],
    )


def test_month_end_close_reports_exceptions_and_rerun_removes_stale_data(spark, store):
    orders_df = make_df(
        spark,
        "order_docs",
        [
            order("1", 20, [make_line_item("A")]),
            order("2", 31, [make_line_item("A"), make_line_item("A", currency="CHF")]),
        ],
    )
    empty_dfs = [make_df(spark, table, []) for table in queries.ACCOUNTING_TABLES[1:]]
    with pytest.raises(Stop):
        finance.close_months(
            make_failing_store(store, commits=1), orders_df, *empty_dfs
        )
    store = TableStore(spark, store.root)
    assert not store.progress["reconciled"]
    finance.close_months(store, orders_df.filter("order_id = '2'"), *empty_dfs)

    assert store.progress["reconciled"] and store.read("ledger").count() == 2
    assert [path.name for path in Path(*store.folders("ledger")).glob("*=*")] == [
        "booking_month=2025-02-01"
    ]
    assert_same_rows(
        store.read("unconverted_entries").select("order_id", "line_pos"), [("2", 1)]
    )
    assert_same_rows(store.read("orders_without_charges").select("order_id"), [("2",)])
    assert (
        find_unbalanced_months(
            store.read("ledger").filter("line_pos = 0"), store.read("monthly_sales")
        ).count()
        == 1
    )


def test_rewriting_model_tables_removes_stale_partitions(store, landed):
    pages.write_model_tables(store, *landed)
    pages.write_model_tables(store, *landed, ReportingPeriod(start=date(2025, 2, 1)))
    summary_df = pages.summarize_model_tables(store).select(
        "table_name", "order_month", "row_count"
    )
    assert_same_rows(
        summary_df, [("product_catalog", "all", 3), ("order_lines", "2025-03", 2)]
    )
