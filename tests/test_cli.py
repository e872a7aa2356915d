"""End-to-end tests for the CLI. The CSV export and API responses are synthetic."""

import csv
import inspect
from datetime import date
from pathlib import Path

import pytest

from tests.samples import (
    EXPORT_HEADER,
    make_line_item,
    order,
    make_order_node,
    make_product,
    make_product_node,
    make_purchase,
    response,
    make_variant,
    write_tables,
)
from tests.support import assert_same_rows
from tillwise.cli import JOBS, main
from tillwise.customers.profile import PROFILE_COLUMNS
from tillwise.sources.store import TableStore


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(*args) -> TableStore:
        main([*map(str, args), "--output", str(tmp_path / "out")])
        return TableStore(spark, str(tmp_path / "out"))

    return run_cli


@pytest.mark.parametrize("name", JOBS)
def test_command_inputs_match_job_signature(name):
    job = JOBS[name]
    inspect.signature(job.run).bind("store", *job.streams, *job.inputs)


def test_customer_profile_reads_and_writes_csv(run, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "\n".join(
            [
                EXPORT_HEADER,
                "A@x.example;1.1.2025;5;;;;;;;;",
                "b@x.example;20.1.2025;5;;;;G;;;;",
                "cut;1.",
            ]
        )
    )
    args = [
        "customer-profile",
        "--purchases",
        export_path,
        "--purchases-format",
        "csv",
        "--output-format",
        "csv",
    ]
    store = run(*args, "--churn-days", 10, "--target-groups", "G")

    files = Path(store.folders("customer_profile")[0]).glob("*.csv")
    rows = [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert tuple(rows[0]) == PROFILE_COLUMNS
    flags = {
        row["email"]: (row["churn_flag"], row["bought_target_group"]) for row in rows
    }
    assert flags == {"a@x.example": ("1", "0"), "b@x.example": ("0", "1")}
    assert [row.raw_text for row in store.read("quarantine").collect()] == ["cut;1."]


def test_missing_csv_column_exits_with_clear_error(run, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(EXPORT_HEADER.replace("Datum;", ""))
    with pytest.raises(SystemExit):
        run(
            "clean-purchases",
            "--purchases",
            tmp_path / "export.csv",
            "--purchases-format",
            "csv",
        )
    assert "export.csv lacks the required columns Datum" in capsys.readouterr().err


def test_report_rejects_table_with_missing_column(
    spark, run, small_data, tmp_path, capsys
):
    incomplete_df = spark.read.parquet(f"{small_data}/product_docs.parquet").drop(
        "vendor"
    )
    incomplete_df.write.parquet(str(tmp_path / "product_docs.parquet"))
    with pytest.raises(SystemExit):
        run("report", "inventory_quantity", "--data-dir", tmp_path)
    assert "lacks the required columns vendor" in capsys.readouterr().err


def test_order_lines_job_reads_jsonl(run, tmp_path):
    (tmp_path / "orders").write_text(
        response("orders", [make_order_node("o", -100, [("A-6", 2, "1")])]) + "\n{"
    )
    (tmp_path / "products").write_text(
        response("products", [make_product_node("p", ["A-6"], -200)])
    )
    store = run(
        *("order-lines", "--start", "2024-01-01", "--as-of", "2024-12-31"),
        *("--order-pages", tmp_path / "orders", "--order-pages-format", "jsonl"),
        *("--product-pages", tmp_path / "products", "--product-pages-format", "jsonl"),
    )
    assert [row.total_quantity for row in store.read("order_lines").collect()] == [12]
    assert store.read("quarantine").count() == 1


def test_views_reflect_latest_run(spark, run, small_data):
    args = [
        "product-catalog",
        "--product-pages",
        f"{small_data}/product_pages.parquet",
        "--views-in",
        "default",
    ]
    for year in (2025, 2024):
        run(*args, "--as-of", f"{year}-12-31")
        assert spark.sql(
            "SELECT DISTINCT year(published_at) FROM product_catalog"
        ).collect() == [(year,)]


def test_stream_processes_backlog_and_report_is_written(
    spark, run, small_data, tmp_path
):
    spark.read.parquet(f"{small_data}/order_docs.parquet").write.parquet(
        str(tmp_path / "landing")
    )
    assert (
        not run("stream-daily-orders", "--order-docs", tmp_path / "landing")
        .read("daily_orders")
        .isEmpty()
    )
    curves = run(
        "report", "launch_curve", "--data-dir", small_data, "--as-of", "2025-06-30"
    ).read("launch_curve")
    assert str(max(row.calendar_date for row in curves.collect())) == "2025-06-30"


@pytest.fixture
def shop(tmp_path):
    """Write a dataset where tea A's cost and price rise in April, tea C replaces B, and one product is an oil."""
    products = [
        make_product("tea", [make_variant("A"), make_variant("B"), make_variant("C")]),
        make_product(
            "tea",
            [make_variant("A", cost="5"), make_variant("B"), make_variant("C")],
            fetched=90,
        ),
        make_product("oil", [make_variant("O")], product_type="Oil"),
    ]
    orders = [
        order(
            "1", 20, [make_line_item("A", 2), make_line_item("B"), make_line_item("O")]
        ),
        order("2", 100, [make_line_item("A", 3, "12"), make_line_item("C", 2)]),
    ]
    purchases = [make_purchase("a", day) for day in range(365)]
    return write_tables(
        tmp_path / "data",
        {"order_docs": orders, "product_docs": products, "purchases": purchases},
    )


def test_reports_accept_product_filter_and_comparison_period(run, shop):
    scorecard_store = run(
        "report",
        "product_scorecard",
        "--data-dir",
        shop,
        "--products",
        "product_type = 'Oil'",
    )
    assert_same_rows(
        scorecard_store.read("product_scorecard").select("sku", "net_revenue"),
        [("O", 10.0)],
    )
    comparison_store = run(
        "report",
        "period_comparison",
        "--data-dir",
        shop,
        "--compare-by",
        "quarter",
        "--products",
        "sku = 'A'",
    )
    quarters = comparison_store.read("period_comparison").select(
        "order_quarter", "revenue_index"
    )
    assert_same_rows(quarters, [(date(2025, 1, 1), None), (date(2025, 4, 1), 180.0)])


def test_margin_bridge_accepts_custom_date_ranges(run, shop):
    range_args = [
        "--base-days",
        "2025-01-21..2025-01-21",
        "--days",
        "2025-04-01..2025-04-11",
    ]
    store = run(
        "report",
        "margin_bridge",
        "--data-dir",
        shop,
        "--products",
        "product_type = 'Tea'",
        *range_args,
    )
    assert_same_rows(
        store.read("margin_bridge"), [("tea", "EUR", 18.0, 24.0, 30.0, 36.0, 33.0)]
    )


def test_forecasts_accept_custom_cutoff(run, shop):
    forecast = run(
        "report", "revenue_forecast", "--data-dir", shop, "--cutoff", "2026-01-01"
    ).read("revenue_forecast")
    assert min(forecast.select("forecast_date", "predicted_revenue").collect()) == (
        date(2026, 1, 1),
        pytest.approx(10),
    )

    args = ["customer-outlook", "--purchases", f"{shop}/purchases.parquet"]
    earlier_dirs = run(*args, "--cutoff", "2025-11-11").folders("outlook_2025_11_11")
    store = run(*args)
    assert (
        store.folders("outlook_2025_11_11") == earlier_dirs
        and store.read("outlook_2026_01_01").count() == 1
    )


def test_report_rejects_unsupported_option(run, shop, capsys):
    with pytest.raises(SystemExit):
        run("report", "rfm_scores", "--data-dir", shop, "--products", "true")
    assert "rfm_scores takes no --products" in capsys.readouterr().err
