"""Streaming low-stock and oversell alerts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    inline,
    lit,
    struct,
    to_date,
    transform,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillwise.config import DEFAULT_PERIOD
from tillwise.functions.dates import days, in_year_of, parse_iso_timestamp
from tillwise.operators.joins import lookup_join
from tillwise.sources.schemas import FEED_VERSION_COLUMNS
from tillwise.sources.store import DELETED_COLUMN, Change, TableStore, append, upsert
from tillwise.streaming.sink import build_batch_commit_writer

ALERT_COLUMNS = ("order_id", "created_at", "sku", "seen_at")


def track_stock_alerts(
    store: TableStore,
    documents: DataFrame,
    as_of: date = DEFAULT_PERIOD.as_of,
    low_stock: int = 10,
) -> DataStreamWriter:
    """Maintain the active new variants with at most ``low_stock`` packs in ``stock_alerts``, one row per product.

    Streaming state holds each product's latest version and its alerts, so older documents arriving late have no effect.
    """

    def build_stock_level(variant: Column, position: Column) -> Column:
        fields = (variant[name].alias(name) for name in ("sku", "inventory_quantity"))
        return struct(position.alias("variant_pos"), *fields)

    is_active_new_product = in_year_of(
        parse_iso_timestamp(col("published_at")), as_of
    ) & (col("product_status") == "ACTIVE")
    low_stock_variants = F.filter(
        transform("variants", build_stock_level),
        lambda variant: variant["inventory_quantity"] <= low_stock,
    )
    latest_versions = documents.groupBy("product_id").agg(
        F.max(
            struct(
                *FEED_VERSION_COLUMNS,
                when(is_active_new_product, low_stock_variants).alias("alerts")
            )
        ).alias("newest")
    )
    product_alerts = latest_versions.select(
        "product_id",
        col("newest.fetched_at").alias("seen_at"),
        "newest.alerts",
        coalesce(array_size("newest.alerts") == 0, lit(True)).alias(DELETED_COLUMN),
    )

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        return {"stock_alerts": upsert(batch_df, ["product_id"])}

    return build_batch_commit_writer(
        product_alerts,
        store,
        build_changes,
        "update",
        settings={"year": as_of.year, "low_stock": low_stock},
    )


def open_stock_alerts(store: TableStore) -> DataFrame:
    """Return one row per stored alert, with a severity of ``out`` or ``low``."""
    severity = (
        when(col("inventory_quantity") <= 0, "out").otherwise("low").alias("severity")
    )
    alerts = store.read("stock_alerts").select(
        "product_id", "seen_at", inline("alerts")
    )
    return alerts.select(
        "product_id", "variant_pos", "sku", "inventory_quantity", severity, "seen_at"
    )


def track_oversell_alerts(
    store: TableStore,
    order_documents: DataFrame,
    product_documents: DataFrame,
    within_days: int = 7,
) -> DataStreamWriter:
    """Append deduplicated alerts to ``oversell_alerts`` for orders placed within ``within_days`` after a SKU's stockout.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict its state. Instead, both sides
    are persisted in the ``ordered`` and ``sold_out`` tables, and each micro-batch reads only the date range it can match.
    """
    order_skus = order_documents.select(
        "order_id",
        parse_iso_timestamp(col("created_at")).alias("created_at"),
        explode(array_distinct("line_items.sku")).alias("sku"),
    )
    stockouts = product_documents.select(
        explode(
            F.filter("variants", lambda variant: variant["inventory_quantity"] <= 0)[
                "sku"
            ]
        ).alias("sku"),
        col("fetched_at").alias("seen_at"),
    )
    events = order_skus.unionByName(stockouts, allowMissingColumns=True).filter(
        col("sku") != ""
    )

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        new_orders = (
            batch_df.filter(col("created_at").isNotNull())
            .select(*order_skus.columns)
            .distinct()
        )
        new_stockouts = (
            batch_df.filter(col("seen_at").isNotNull())
            .select(*stockouts.columns)
            .distinct()
        )
        if "oversell_alerts" in store:
            alerts = _find_new_alerts(
                store, batch_df, new_orders, new_stockouts, within_days
            )
        else:
            alerts = _join_orders_to_sightings(new_orders, new_stockouts, within_days)
        # Add a date column for data skipping: Parquet filter pushdown supports dates but not TIMESTAMP_NTZ.
        return {
            "ordered": append(new_orders.withColumn("day", to_date("created_at"))),
            "sold_out": append(new_stockouts.withColumn("day", to_date("seen_at"))),
            "oversell_alerts": append(alerts.withColumn("day", to_date("created_at"))),
        }

    return build_batch_commit_writer(
        events, store, build_changes, settings={"within_days": within_days}
    )


def _find_new_alerts(
    store: TableStore,
    batch_df: DataFrame,
    new_orders: DataFrame,
    new_stockouts: DataFrame,
    within_days: int,
) -> DataFrame:
    """Return order-stockout matches with at least one side in this micro-batch, excluding those already reported."""
    event_date = to_date(coalesce("created_at", "seen_at"))
    date_bounds = batch_df.agg(
        unix_date(F.min(event_date)) - within_days,
        unix_date(F.max(event_date)) + within_days,
    ).first()
    start_date, end_date = (date_from_unix_date(lit(bound)) for bound in date_bounds)

    def read_date_range(table: str) -> DataFrame:
        return (
            store.read(table)
            .filter(col("day").between(start_date, end_date))
            .drop("day")
        )

    new_order_matches = _join_orders_to_sightings(
        new_orders, read_date_range("sold_out").unionByName(new_stockouts), within_days
    )
    new_stockout_matches = _join_orders_to_sightings(
        read_date_range("ordered"), new_stockouts, within_days
    )
    return new_order_matches.unionByName(new_stockout_matches).subtract(
        read_date_range("oversell_alerts")
    )


def _join_orders_to_sightings(
    orders: DataFrame, stockouts: DataFrame, within_days: int
) -> DataFrame:
    """Join orders to stockouts of the same SKU observed in the preceding ``within_days`` days.

    The range join runs as an equi-join on time buckets: a stockout can only match orders in its own bucket or the next.
    """

    def time_bucket(timestamp_column: str) -> Column:
        return floor(unix_date(to_date(timestamp_column)) / within_days)

    bucketed_stockouts = stockouts.withColumn(
        "period", explode(array(time_bucket("seen_at"), time_bucket("seen_at") + 1))
    )
    time_since_stockout = col("created_at") - col("seen_at")
    candidates = lookup_join(
        orders.withColumn("period", time_bucket("created_at")),
        bucketed_stockouts.hint("merge"),
        ["sku", "period"],
    )
    return candidates.filter(
        (time_since_stockout >= days(0)) & (time_since_stockout < days(within_days))
    ).select(*ALERT_COLUMNS)
