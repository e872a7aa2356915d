"""Build typed orders from the change feed or from landed API pages."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, transform

from tillwise.functions.dates import timestamp_ntz_literal, parse_iso_timestamp
from tillwise.functions.lists import list_length
from tillwise.functions.numbers import parse_money
from tillwise.functions.text import join_tags
from tillwise.operators.nested import with_column_no_pushdown
from tillwise.operators.top import latest_per_key
from tillwise.session import built_once
from tillwise.sources.pages import NODE_VERSION_COLUMNS, extract_order_documents
from tillwise.sources.schemas import FEED_VERSION_COLUMNS

# The reporting layer expects an order's tags to be concatenated without a separator.
ORDER_TAG_SEPARATOR = ""


def cast_order_fields(documents: DataFrame) -> DataFrame:
    """Parse the timestamps and amounts of order documents, including nested ones. Invalid values become null.

    Arrays are not exploded, so an order's total is never duplicated across its discounts or line items. Other columns
    pass through, and line items may contain only a subset of their fields.
    """
    created_at, typed_columns = _build_typed_columns(
        tuple(documents.schema["line_items"].dataType.elementType.names)
    )
    return (
        with_column_no_pushdown(documents, "created_at", created_at)
        .withColumns(typed_columns)
        .drop("total_price", "buyer")
    )


def current_orders(feed: DataFrame) -> DataFrame:
    """Return the latest version of each order in the feed, typed. Fields are not merged across versions."""
    return cast_order_fields(latest_per_key(feed, ["order_id"], FEED_VERSION_COLUMNS))


def parse_landed_orders(pages: DataFrame) -> DataFrame:
    """Parse every order node in the landed pages into a typed row, keeping duplicates."""
    return cast_order_fields(extract_order_documents(pages))


def get_latest_landed_orders(pages: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each order in the landed pages, typed."""
    orders_with_id = extract_order_documents(pages).filter(col("order_id").isNotNull())
    return cast_order_fields(
        latest_per_key(orders_with_id, ["order_id"], NODE_VERSION_COLUMNS)
    )


def filter_orders_since(orders: DataFrame, start_date: date) -> DataFrame:
    """Return the orders created at or after 00:00 UTC on ``start_date``."""
    return orders.filter(col("created_at") >= timestamp_ntz_literal(start_date))


def flatten_order_header(orders: DataFrame) -> DataFrame:
    """Select the header fields of landed orders as flat columns."""
    return orders.select(
        "page_id",
        "edge_pos",
        "order_id",
        "order_name",
        "created_at",
        "cancelled_at",
        join_tags(col("tags"), ORDER_TAG_SEPARATOR).alias("tags"),
        "total_amount",
        col("currency").alias("total_currency_code"),
        "customer_email",
        "discount_count",
        "line_count",
    )


@built_once
def _build_typed_columns(
    line_fields: tuple[str, ...],
) -> tuple[Column, dict[str, Column]]:
    def cast_discount(discount: Column) -> Column:
        return discount.withField("amount", parse_money(discount["amount"]))

    def cast_line_item(item: Column) -> Column:
        return struct(
            *(item[name].alias(name) for name in line_fields if name != "unit_price"),
            parse_money(item["unit_price"]["amount"]).alias("price"),
            item["unit_price"]["currency_code"].alias("currency"),
        )

    return parse_iso_timestamp(col("created_at")), {
        "cancelled_at": parse_iso_timestamp(col("cancelled_at")),
        "total_amount": parse_money(col("total_price.amount")),
        "currency": col("total_price.currency_code"),
        "customer_email": col("buyer.email"),
        "discount_count": list_length(col("discounts")),
        "line_count": list_length(col("line_items")),
        "discounts": transform("discounts", cast_discount),
        "line_items": (
            transform("line_items", cast_line_item)
            if "unit_price" in line_fields
            else col("line_items")
        ),
    }
