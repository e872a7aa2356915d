"""Order reports: discount codes, cancellations, order total reconciliation and unmatched SKUs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from tillwise.config import DEFAULT_PERIOD, ReportingPeriod
from tillwise.dashboard import measures
from tillwise.dashboard.sales import order_gross_total, array_sum, filter_sold_orders
from tillwise.functions.dates import SECONDS_PER_HOUR, in_year_of, seconds_between
from tillwise.functions.lists import list_length
from tillwise.functions.numbers import sum_quantities, sum_money
from tillwise.functions.text import normalize_buyer_email, loose_key
from tillwise.operators.joins import lookup_join, merge_join
from tillwise.operators.nested import with_column_no_pushdown, explode_children
from tillwise.operators.quantiles import exact_median
from tillwise.session import materialize
from tillwise.shop.orders import filter_orders_since


def discount_code_performance(
    orders: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate orders, buyers, stacked orders, cancellations and turnover per case-insensitive discount code.

    An order is counted once per distinct code, regardless of duplicate codes or its number of line items.
    """
    codes = array_distinct(
        transform(array_compact("discounts.code"), lambda code: lower(code))
    )
    is_cancelled = col("cancelled_at").isNotNull()
    return (
        filter_orders_since(orders, period.start)
        .filter(col("discount_count") > 0)
        .withColumn("codes", codes)
        .withColumn("discount_code", explode_outer("codes"))
        .filter(col("discount_code").isNotNull())
        .groupBy("discount_code", "currency")
        .agg(
            count("*").alias("order_count"),
            count_if(is_cancelled).alias("cancelled_orders"),
            count_if(size("codes") > 1).alias("stacked_orders"),
            count_distinct(normalize_buyer_email(col("customer_email"))).alias(
                "buyers"
            ),
            sum_money(when(~is_cancelled, col("total_amount"))).alias("turnover"),
        )
    )


def cancellation_rates(
    orders: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each SKU's cancelled orders, cancellation rate, cancelled packs and median hours to cancellation."""
    orders_with_delay = filter_orders_since(orders, period.start).select(
        "order_id",
        seconds_between(col("created_at"), col("cancelled_at")).alias("delay"),
        "line_items",
    )
    order_skus = materialize(
        explode_children(orders_with_delay, "line_items", "line_pos", "line")
        .filter(col("line.sku") != "")
        .groupBy("order_id", "delay", "line.sku")
        .agg(sum_quantities("line.quantity").alias("packs"))
        .drop("order_id")
    )
    rates = order_skus.groupBy("sku").agg(
        count("*").alias("order_count"),
        count("delay").alias("cancelled_orders"),
        (count("delay") / count("*")).alias("cancellation_rate"),
        sum_quantities(when(col("delay").isNotNull(), col("packs"))).alias(
            "cancelled_packs"
        ),
    )
    median_hours = (col("seconds") / SECONDS_PER_HOUR).alias("median_hours")
    return merge_join(
        rates,
        exact_median(order_skus, "delay", ["sku"], "seconds").select(
            "sku", median_hours
        ),
        "sku",
        "left",
    )


def order_total_reconciliation(
    orders: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
    tolerance: Decimal = Decimal("0.02"),
) -> DataFrame:
    """Return sold orders whose total is null or differs from their discounted line items by more than ``tolerance``."""
    discount_percentages = transform(
        "discounts.percentage", lambda percentage: percentage.try_cast("decimal(20,9)")
    )
    exact_cents = _order_net_revenue_cents(
        col("lines_gross").try_cast("decimal(20,4)"),
        array_sum(discount_percentages, "decimal(30,9)").try_cast("decimal(13,9)"),
        col("amount_off").try_cast("decimal(20,4)"),
    )
    approx_cents = _order_net_revenue_cents(
        *(
            col(name).cast("double")
            for name in ("lines_gross", "percent_off", "amount_off")
        )
    )
    unpriced_lines = F.filter(
        "line_items", lambda line: line["quantity"].isNull() | line["price"].isNull()
    )
    net_cents = struct(exact_cents.alias("exact"), approx_cents.alias("approximate"))
    sold_orders = filter_sold_orders(orders, period).withColumn(
        "lines_gross", order_gross_total(orders)
    )
    orders_with_net = with_column_no_pushdown(sold_orders, "net", net_cents).select(
        "*", "net.*"
    )

    # Totals often differ by exactly the tolerance, so compare as decimals and fall back to doubles only on overflow.
    exceeds_tolerance = (
        F.abs(col("total_amount") * 100 - col(name)) > tolerance * 100
        for name in ("exact", "approximate")
    )
    lines_net = coalesce(col("exact").cast("double"), "approximate") / 100
    return orders_with_net.filter(coalesce(*exceeds_tolerance, lit(True))).select(
        "order_id",
        "currency",
        "total_amount",
        "lines_gross",
        lines_net.alias("lines_net"),
        (col("total_amount") - lines_net).alias("difference"),
        "line_count",
        list_length(unpriced_lines).alias("unpriced_lines"),
    )


def unmatched_order_skus(
    lines: DataFrame, variants: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the sold SKUs excluded from the dashboard, each with a ``reason``. ``variants`` must cover all years."""
    is_new = (
        in_year_of(col("published_at"), period.as_of) & col("product_title").isNotNull()
    )
    listing_counts = variants.groupBy("sku").agg(count_if(is_new).alias("new_listings"))
    normalized_skus = variants.select(
        loose_key(col("sku")).alias("spelling"), lit(True).alias("is_near")
    ).distinct()
    sales_totals = lines.groupBy("sku").agg(
        count("*").alias("line_count"),
        measures.order_count(),
        measures.total_packs_sold().alias("packs"),
    )
    unmatched = merge_join(sales_totals, listing_counts, "sku", "left").filter(
        ~col("new_listings").eqNullSafe(1)
    )
    reason = (
        when(coalesce("sku", lit("")) == "", "blank")
        .when(col("new_listings") > 1, "ambiguous")
        .when(col("new_listings") == 0, "not_new")
        .when(col("is_near"), "near_match")
        .otherwise("unknown")
    )
    unmatched_with_key = unmatched.withColumn("spelling", loose_key(col("sku")))
    return lookup_join(
        unmatched_with_key, normalized_skus.hint("merge"), ["spelling"], "left"
    ).select("sku", reason.alias("reason"), "line_count", "order_count", "packs")


def _order_net_revenue_cents(
    gross: Column, percent_off: Column, amount_off: Column
) -> Column:
    """Return the net revenue of an order's line items in cents. Scaling by 100 avoids division."""
    discounted_cents = gross * (100 - percent_off)
    return when(
        gross > 0, _clip_at_zero(discounted_cents - amount_off * 100)
    ).otherwise(gross * _clip_at_zero(100 - percent_off))


def _clip_at_zero(value: Column) -> Column:
    return when(value < 0, 0).otherwise(value)
