"""Bestsellers and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    inline,
    size,
)

from tillwise.config import DEFAULT_PERIOD, ReportingPeriod
from tillwise.dashboard import measures
from tillwise.dashboard.sales import filter_sold_orders
from tillwise.operators.cooccurrence import find_frequent_pairs
from tillwise.operators.joins import lookup_join
from tillwise.operators.nested import explode_children
from tillwise.session import materialize


def products_bought_together(
    orders: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD, min_orders: int = 3
) -> DataFrame:
    """Return the SKU pairs that co-occur in at least ``min_orders`` sold orders, with confidence and lift."""
    skus = array_distinct(F.filter("line_items.sku", lambda sku: sku != ""))
    baskets = filter_sold_orders(orders, period).select(
        col("order_id").alias("basket"), skus.alias("skus")
    )
    basket_items = materialize(
        explode_children(
            baskets.withColumn("basket_size", size("skus")), "skus", "place", "item"
        )
    )
    basket_count = basket_items.filter(col("place") == 0).count()

    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "sku_a", "sku_b", "pair_orders"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            basket_items.groupBy("item").count().toDF(f"sku_{side}", f"orders_{side}"),
            [f"sku_{side}"],
        )
    conf_a_to_b, conf_b_to_a = (
        col("pair_orders") / col(name) for name in ("orders_a", "orders_b")
    )
    return pairs.withColumns(
        {
            "confidence_a_to_b": conf_a_to_b,
            "confidence_b_to_a": conf_b_to_a,
            "lift": conf_a_to_b * basket_count / col("orders_b"),
        }
    )


def sold_skus(orders: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Return the ``created_at`` and ``sku`` of each sold line item."""
    return filter_sold_orders(orders, period).select(
        "created_at", explode("line_items.sku").alias("sku")
    )


def approx_bestsellers(lines: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return the SKUs on at least ``1 / inverse_support`` of each month's line items, using a frequent-items sketch.

    There are no false negatives. The sketch tracks ten times as many SKUs as can qualify, so a count is overestimated
    by at most about a quarter of the threshold, and SKUs slightly below it may appear as false positives.
    """
    monthly_top_k = (
        lines.filter(col("sku") != "")
        .groupBy(measures.order_month())
        .agg(
            count("*").alias("month_lines"),
            expr(
                f"approx_top_k(sku, {2 * inverse_support}, {10 * inverse_support}) AS leaders"
            ),
        )
    )
    return (
        monthly_top_k.select("order_month", "month_lines", inline("leaders"))
        .filter(col("count") * inverse_support >= col("month_lines"))
        .select(
            "order_month",
            col("item").alias("sku"),
            "month_lines",
            col("count").alias("estimated_lines"),
        )
    )
