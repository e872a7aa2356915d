"""Flattened order lines for the reporting layer: one row per order, discount, line item and matching catalog row.

An order with two discounts has each of its lines twice, and its total is repeated on every row. The reporting layer
expects this grain, but summing it double-counts; ``tillwise.dashboard.sales`` counts each line once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    greatest,
    lit,
    when,
)

from tillwise.config import DEFAULT_PERIOD, ReportingPeriod
from tillwise.functions.numbers import parse_number, to_int64, total_quantity
from tillwise.functions.text import join_tags
from tillwise.operators.joins import broadcast_if_small, lookup_join, merge_join
from tillwise.operators.nested import explode_children
from tillwise.shop.orders import (
    ORDER_TAG_SEPARATOR,
    parse_landed_orders,
    filter_orders_since,
)

# Catalog columns joined onto order lines, mapped to their output names.
CATALOG_COLUMN_ALIASES = {
    "product_title": "product_title",
    "product_type": "product_type",
    "created_at": "product_created_at",
    "published_at": "product_published_at",
    "variant_title": "product_variant_title",
    "price": "product_price",
    "cost_amount": "product_cost_amount",
    "inventory_quantity": "product_inventory_quantity",
}

ORDER_LINE_COLUMNS = (
    "order_id",
    "order_name",
    "created_at",
    "cancelled_at",
    "tags",
    "total_amount",
    "total_currency_code",
    "discount_code",
    "discount_amount",
    "discount_currency_code",
    "discount_percentage",
    "sku",
    "title",
    "quantity",
    "line_item_amount",
    "line_item_currency_code",
    "customer_email",
    "total_quantity",
    *CATALOG_COLUMN_ALIASES.values(),
    "discount_pos",
    "line_pos",
    "discount_pct_exact",
)
NODE_POSITION_COLUMNS = ("page_id", "edge_pos")


def explode_discounts(orders: DataFrame) -> DataFrame:
    """Explode each row into one row per order discount. Rows without discounts are kept with null discount columns."""
    percentage = col("discount.percentage")
    columns = {
        f"discount_{name}": col("discount")[name]
        for name in ("code", "amount", "currency_code")
    }
    columns |= {
        "discount_percentage": to_int64(percentage),
        "discount_pct_exact": percentage,
    }
    exploded = explode_children(
        orders, "discounts", "discount_pos", "discount", keep_empty=True
    )
    return exploded.withColumns(columns).drop("discount")


def explode_line_items(orders: DataFrame) -> DataFrame:
    """Return one row per line item with its total unit count. Orders without lines are kept with null line columns."""
    sku = col("line.sku")
    quantity = col("line.quantity")
    columns = {
        "sku": sku,
        "title": col("line.title"),
        "quantity": to_int64(parse_number(quantity)),
        "total_quantity": total_quantity(sku, quantity),
        "line_item_amount": col("line.price"),
        "line_item_currency_code": col("line.currency"),
    }
    return (
        explode_children(orders, "line_items", "line_pos", "line", keep_empty=True)
        .withColumns(columns)
        .drop("line")
    )


def prepare_catalog_lookup(catalog: DataFrame) -> DataFrame:
    """Build the SKU lookup table for order lines, materialized so that it is broadcast only if it is small."""
    catalog_columns = (
        col(name).alias(alias) for name, alias in CATALOG_COLUMN_ALIASES.items()
    )
    lookup = catalog.filter(col("sku").isNotNull()).select(
        "sku", *catalog_columns, lit(True).alias("in_catalog")
    )
    return broadcast_if_small(lookup)


def join_catalog(lines: DataFrame, catalog_lookup: DataFrame) -> DataFrame:
    """Left join the ``prepare_catalog_lookup`` result on exact SKU. Nulls never match; duplicate SKUs fan out."""
    return lookup_join(lines, catalog_lookup, ["sku"], "left").fillna(
        {"in_catalog": False}
    )


def filter_catalog_matches(lines: DataFrame) -> DataFrame:
    """Keep lines matched to a catalog product with a title. Spark rewrites the upstream left join as an inner join."""
    return lines.filter(col("product_title").isNotNull())


def order_lines_unfiltered(
    pages: DataFrame,
    catalog_lookup: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Flatten all orders in the period, adding the ``prepare_catalog_lookup`` columns where the SKU matches."""
    orders = (
        filter_orders_since(parse_landed_orders(pages), period.start)
        .withColumn("tags", join_tags(col("tags"), ORDER_TAG_SEPARATOR))
        .withColumnRenamed("currency", "total_currency_code")
    )
    lines = explode_discounts(join_catalog(explode_line_items(orders), catalog_lookup))
    return lines.select(*NODE_POSITION_COLUMNS, *ORDER_LINE_COLUMNS, "in_catalog")


def order_lines(
    pages: DataFrame,
    catalog_lookup: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Return the flattened lines that match a catalog product, each with the page and position of its order node."""
    return filter_catalog_matches(
        order_lines_unfiltered(pages, catalog_lookup, period)
    ).drop("in_catalog")


def find_duplicate_skus(
    pages: DataFrame, catalog: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the SKUs duplicated in the catalog and the number of extra order-line rows they cause.

    Row counts are derived from per-SKU aggregates, so the fan-out join is never executed.
    """
    duplicates = (
        catalog.filter(col("sku").isNotNull() & col("product_title").isNotNull())
        .groupBy("sku")
        .agg(
            count("*").alias("catalog_rows"),
            count_distinct("variant_id").alias("variants"),
            count_distinct("product_id").alias("products"),
        )
        .filter(col("catalog_rows") > 1)
    )
    line_counts = (
        filter_orders_since(parse_landed_orders(pages), period.start)
        .select(explode_outer("line_items.sku").alias("sku"), "discount_count")
        .groupBy("sku")
        .agg(F.sum(greatest("discount_count", lit(1))).alias("rows_per_listing"))
    )
    rows_per_listing = coalesce("rows_per_listing", lit(0))
    return merge_join(duplicates, line_counts, "sku", "left").select(
        *duplicates.columns,
        when(col("variants") > 1, "shared_sku")
        .otherwise("repeated_fetch")
        .alias("cause"),
        (rows_per_listing * col("catalog_rows")).alias("order_line_rows"),
        (rows_per_listing * (col("catalog_rows") - 1)).alias("surplus_rows"),
    )
