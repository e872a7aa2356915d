"""Helpers that backfill each streaming job from a directory of input tables into a temporary store and return the result."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import (
    DEFAULT_PERIOD,
    DEFAULT_RULES,
    CustomerRules,
    ReportingPeriod,
)
from tillwise.sources.replay import replay_table
from tillwise.sources.store import TableStore
from tillwise.sources.tables import read_table
from tillwise.streaming import customers, orders, stock
from tillwise.streaming.sink import process_available_data


def stream_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay purchases and return each customer's last purchase time, order count and spend."""
    store = TableStore.temporary(spark)
    process_available_data(
        customers.track_customer_value(
            store, replay_table(spark, data_dir, "purchases")
        )
    )
    return store.read("customer_value")


def stream_churn_spells(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Replay purchases and return each customer's activity spells."""
    store = TableStore.temporary(spark)
    process_available_data(
        customers.track_churn_spells(
            store, replay_table(spark, data_dir, "purchases"), rules
        )
    )
    return customers.churn_spells(store, rules)


def stream_order_lines(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Replay order responses and return the flattened order lines."""
    store = TableStore.temporary(spark)
    products = read_table(spark, data_dir, "product_pages")
    process_available_data(
        orders.append_order_lines(
            store, replay_table(spark, data_dir, "order_pages"), products, period
        )
    )
    return store.read("order_lines").select(
        "page_id",
        "edge_pos",
        "order_id",
        "created_at",
        "discount_pos",
        "discount_code",
        "line_pos",
        "sku",
        "quantity",
        "total_quantity",
        "line_item_amount",
        "product_title",
        "product_cost_amount",
    )


def stream_daily_orders(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Replay the order feed and return daily order counts and turnover, adjusted for edits and cancellations."""
    store = TableStore.temporary(spark)
    process_available_data(
        orders.track_daily_orders(
            store, replay_table(spark, data_dir, "order_docs"), period
        )
    )
    return store.read("daily_orders")


def stream_launch_performance(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Replay the order feed and return 30, 60 and 90-day launch metrics, adjusted for edits and cancellations."""
    store = TableStore.temporary(spark)
    products = read_table(spark, data_dir, "product_docs")
    process_available_data(
        orders.track_launch_performance(
            store, replay_table(spark, data_dir, "order_docs"), products, period
        )
    )
    return orders.launch_figures(store)


def stream_stock_alerts(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Replay the product feed and return the new variants that are low on stock or sold out."""
    store = TableStore.temporary(spark)
    process_available_data(
        stock.track_stock_alerts(
            store, replay_table(spark, data_dir, "product_docs"), period.as_of
        )
    )
    return stock.open_stock_alerts(store)


def stream_oversell_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order and product feeds and return orders placed within a week after a stockout of one of their SKUs."""
    store = TableStore.temporary(spark)
    feeds = (
        replay_table(spark, data_dir, table) for table in ("order_docs", "product_docs")
    )
    process_available_data(stock.track_oversell_alerts(store, *feeds))
    return store.read("oversell_alerts").select(*stock.ALERT_COLUMNS)
