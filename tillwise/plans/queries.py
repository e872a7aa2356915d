"""Batch job entry points. Each reads a directory of input tables, writes to a temporary store and returns the output."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.config import (
    DEFAULT_PERIOD,
    DEFAULT_RULES,
    CustomerRules,
    ReportingPeriod,
)
from tillwise.plans import crm, feeds, finance, pages
from tillwise.shop.queries import read_landed_table, read_pages
from tillwise.sources.exports import EXPORT_COLUMNS, LOADED, scan_purchases
from tillwise.sources.replay import split_into_range_batches
from tillwise.sources.store import TableStore
from tillwise.sources.tables import read_table, get_table_path

ACCOUNTING_TABLES = ("order_docs", "refund_docs", "order_charges", "exchange_rates")


def customer_profile(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Build one profile per customer: RFM scores, segment, churn flag, lifetime value and journey."""
    store = TableStore.temporary(spark)
    crm.write_customer_profile(
        store, scan_purchases(spark, get_table_path(data_dir, "purchases")), rules
    )
    return store.read("customer_profile")


def purchases_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete purchases with normalised emails and parsed dates, and quarantine the rest."""
    store = TableStore.temporary(spark)
    crm.write_clean_purchases(store, read_table(spark, data_dir, "purchases"))
    return store.read("purchases")


def purchase_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed purchases from semicolon-delimited export files and quarantine invalid lines."""
    store = TableStore.temporary(spark)
    crm.load_export_files(store, read_table(spark, data_dir, "purchase_csv"))
    return store.read("purchases").drop("line_no")


def purchase_export_by_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export file by its header and return every line with its load status or rejection reason."""
    store = TableStore.temporary(spark)
    crm.load_exports_by_heading(store, read_table(spark, data_dir, "purchase_csv"))
    columns = ["line_id", "file_name", "line_no", "outcome", *EXPORT_COLUMNS]
    loaded = store.read("purchases").withColumn("outcome", lit(LOADED))
    return loaded.select(*columns).union(store.read("quarantine").select(*columns))


def customer_outlook(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    cutoff: date = date(2025, 8, 15),
) -> DataFrame:
    """Forecast each customer's churn risk and revenue from the period end, and from an earlier backtest cutoff."""
    store = TableStore.temporary(spark)
    for forecast_date in {cutoff, period.as_of + timedelta(1)}:
        crm.write_customer_outlook(
            store, read_table(spark, data_dir, "purchases"), forecast_date
        )
    return reduce(DataFrame.union, map(store.read, store.tables()))


def purchases_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nightly exports incrementally and return a summary of each purchase month."""
    store = TableStore.temporary(spark)
    for batch in split_into_range_batches(
        read_table(spark, data_dir, "purchases"), "exported_at"
    ):
        crm.add_nightly_exports(store, batch)
    return crm.summarize_months(store.read("purchases"))


def customer_profile_refresh(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Refresh the profiles from later export files and return the customers added, removed or changing segment."""
    store = TableStore.temporary(spark)
    raw_purchases = read_table(spark, data_dir, "purchases")
    new_exports = read_table(spark, data_dir, "purchase_csv")
    crm.refresh_customer_profile(store, raw_purchases, new_exports, rules)
    return store.read("profile_changes")


def page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome of every landed API response and quarantine the rejected ones."""
    store = TableStore.temporary(spark)
    pages.write_page_validation(store, *read_pages(spark, data_dir))
    return store.read("page_validation").drop(
        "request_cursor", "fetched_at", "response"
    )


def product_catalog(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Build the catalog of variants published in the reporting year."""
    store = TableStore.temporary(spark)
    pages.write_product_catalog(
        store, read_landed_table(spark, data_dir, "product_pages"), period.as_of
    )
    return store.read("product_catalog")


def catalog_decimal_comma_export(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Export the new-product price list as CSV with decimal commas and read it back."""
    store = TableStore.temporary(spark)
    pages.write_price_list(
        store, read_landed_table(spark, data_dir, "product_pages"), period.as_of
    )
    return store.read("price_list")


def order_pages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders table with one typed row per landed order node."""
    store = TableStore.temporary(spark)
    pages.write_orders(store, read_landed_table(spark, data_dir, "order_pages"))
    return store.read("orders")


def order_lines(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Build the flattened order lines for products published in the reporting year."""
    store = TableStore.temporary(spark)
    pages.write_order_lines(store, *read_pages(spark, data_dir), period=period)
    return store.read("order_lines")


def model_tables_publish(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Publish the catalog and order lines for the reporting layer and return their control totals."""
    store = TableStore.temporary(spark)
    pages.write_model_tables(store, *read_pages(spark, data_dir), period=period)
    return pages.summarize_model_tables(store)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each new product's revenue, cost, margin, quantity, stock and early revenue from landed responses."""
    store = TableStore.temporary(spark)
    pages.refresh_dashboard(store, *read_pages(spark, data_dir), period=period)
    return store.read("figures")


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed in batches and return the current order headers."""
    store = TableStore.temporary(spark)
    for batch in split_into_range_batches(
        read_table(spark, data_dir, "order_docs"), "doc_id"
    ):
        feeds.merge_orders(store, batch)
    return store.read("orders").select(
        "order_id",
        "doc_id",
        "fetched_at",
        "order_name",
        "created_at",
        "cancelled_at",
        "total_amount",
        "currency",
        "customer_email",
        "discount_count",
        "line_count",
    )


def variants_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed in batches and return the current variants, regardless of publication year."""
    store = TableStore.temporary(spark)
    for batch in split_into_range_batches(
        read_table(spark, data_dir, "product_docs"), "doc_id"
    ):
        feeds.merge_products(store, batch)
    return feeds.stored_variants(store)


def variant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the product feed in batches into an SCD Type 2 history of each variant's SKU, price and cost."""
    store = TableStore.temporary(spark)
    for batch in split_into_range_batches(
        read_table(spark, data_dir, "product_docs"), "doc_id"
    ):
        feeds.merge_variant_history(store, batch)
    return store.read("variant_history")


def new_product_sales(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Build the dashboard's fact table: one row per sold line of a product launched in the reporting year."""
    store = TableStore.temporary(spark)
    orders = read_table(spark, data_dir, "order_docs")
    products = read_table(spark, data_dir, "product_docs")
    feeds.write_sales_facts(store, orders, products, period)
    return store.read("new_product_sales").drop("order_month")


def refund_lines(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the current refund items, each with its matching order line or the reason it is unmatched."""
    store = TableStore.temporary(spark)
    refunds = read_table(spark, data_dir, "refund_docs")
    orders = read_table(spark, data_dir, "order_docs")
    finance.write_refund_lines(store, refunds, orders, period)
    return store.read("refund_lines")


def net_revenue_after_refunds(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each new product's revenue and margin net of refunds and tax, converting foreign-currency costs."""
    store = TableStore.temporary(spark)
    inputs = (
        read_table(spark, data_dir, table)
        for table in (*ACCOUNTING_TABLES, "product_docs")
    )
    finance.write_profitability(store, *inputs, period)
    return store.read("profitability")


def monthly_sales_close(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each month's sales, shipping, refunds and tax, and its net sales in euros, from the stored ledger."""
    store = TableStore.temporary(spark)
    finance.close_months(
        store,
        *(read_table(spark, data_dir, table) for table in ACCOUNTING_TABLES),
        period
    )
    return store.read("monthly_sales")
