"""Revenue, cost and margin metrics for new products, aggregated by time period and dashboard filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode_outer,
    lag,
    lit,
    to_date,
    transform,
    unix_date,
    when,
)

from tillwise.config import DateRange
from tillwise.dashboard import measures
from tillwise.dashboard.sales import LINE_COLUMNS, join_variants, build_sku_lookup
from tillwise.functions.dates import period_start
from tillwise.functions.numbers import (
    sum_quantities,
    sum_money,
    safe_divide,
    sum_doubles,
    single_units,
)
from tillwise.functions.text import loose_key
from tillwise.operators.joins import merge_join
from tillwise.operators.periods import lookup_effective_amount


def net_revenue_daily(
    sales: DataFrame, trailing_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Aggregate daily revenue per currency, with rolling calendar-day sums and a running total."""
    daily = sales.groupBy("currency", to_date("created_at").alias("order_date")).agg(
        measures.order_count(),
        sum_money("gross").alias("gross_revenue"),
        measures.net_revenue(),
    )
    date_window = Window.partitionBy("currency").orderBy(unix_date("order_date"))
    frame_starts = {f"{days}d": 1 - days for days in trailing_days} | {
        "to_date": Window.unboundedPreceding
    }
    return daily.withColumns(
        {
            f"net_revenue_{suffix}": F.sum("net_revenue").over(
                date_window.rangeBetween(start, 0)
            )
            for suffix, start in frame_starts.items()
        }
    )


def cost_of_goods_sold(sales: DataFrame, by: Sequence[str] = ("vendor",)) -> DataFrame:
    """Aggregate monthly cost of goods sold, plus the count and revenue of lines with no known cost."""
    return sales.groupBy(*by, "currency", measures.order_month()).agg(
        measures.cogs(),
        count("*").alias("line_count"),
        measures.count_lines_without_cost(),
        measures.net_revenue(col("cost").isNull()).alias("revenue_without_cost"),
    )


def gross_margin_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate margin per currency for every combination of the product type and vendor filters.

    The ``scope`` column identifies the grouping level of each row.
    """
    # Unlike grouping sets, stack() preserves the partitioning by order, so counting orders needs no extra shuffle.
    stack_expr = """stack(4,
        'total', NULL, NULL,
        'type', product_type, NULL,
        'vendor', NULL, vendor,
        'type_vendor', product_type, vendor) AS (scope, product_type, vendor)"""
    return (
        sales.selectExpr(stack_expr, "currency", "order_id", "net", "cost")
        .groupBy("scope", "currency", "product_type", "vendor")
        .agg(
            measures.order_count(),
            measures.net_revenue(),
            measures.cogs(),
            measures.gross_margin(),
            measures.gross_margin_pct(),
        )
    )


def quantity_sold(sales: DataFrame) -> DataFrame:
    """Aggregate weekly sales per product in packs, single units and units sold in multipacks."""
    return sales.groupBy(
        "product_id", period_start(col("created_at"), "week").alias("week_start")
    ).agg(
        measures.order_count(),
        measures.total_packs_sold(),
        measures.quantity_sold(),
        measures.quantity_sold(col("units") > col("quantity")).alias("multipack_units"),
    )


def implausible_pack_sizes(sales: DataFrame, max_pack_size: int = 100) -> DataFrame:
    """Return sold SKUs whose numeric suffix is parsed as a pack size but is more likely a year or serial number.

    ``counted_units`` is their contribution to quantity sold. One suffix such as ``-2025`` can add more units than
    an entire product launch.
    """
    sku_totals = sales.groupBy("product_id", "sku").agg(
        count("*").alias("line_count"),
        measures.total_packs_sold(),
        measures.quantity_sold().alias("counted_units"),
    )
    with_pack_size = sku_totals.withColumn(
        "pack_size", single_units(col("sku"), lit(1))
    )
    return with_pack_size.filter(
        ~coalesce(col("pack_size").between(1, max_pack_size), lit(False))
    )


def product_scorecard(
    sales: DataFrame, variants: DataFrame, where: Column | str = "true"
) -> DataFrame:
    """Return sales metrics and inventory for each variant matching ``where``, including unsold variants.

    ``sales`` must be joined against the unfiltered variants so that the filter cannot affect metric values.
    """
    return measures.with_sales_metrics(
        variants.filter(where), sales, ["product_id", "variant_pos"]
    ).select(
        "product_id",
        "variant_pos",
        "currency",
        "sku",
        "product_title",
        "variant_title",
        "net_revenue",
        "cogs",
        "lines_without_cost",
        "gross_margin",
        "gross_margin_pct",
        "quantity_sold",
        "inventory_quantity",
    )


def period_comparison(
    sales: DataFrame, by: Sequence[str] = ("product_id",), period: str = "month"
) -> DataFrame:
    """Compare revenue, margin and quantity per week, month, quarter or year with the previous calendar period."""
    if period not in ("week", "month", "quarter", "year"):
        raise ValueError(
            f"sales are compared by week, month, quarter or year, not by {period}"
        )
    metric_cols = ("net_revenue", "gross_margin", "quantity_sold")
    period_col = f"order_{period}"
    metrics = measures.aggregate_sales_metrics(
        sales, [*by, period_start(col("created_at"), period).alias(period_col)]
    )
    period_window = Window.partitionBy(*by, "currency").orderBy(period_col)
    is_adjacent = lag(period_col).over(period_window) == period_start(
        date_sub(period_col, 1), period
    )
    lag_cols = (
        when(is_adjacent, lag(name).over(period_window)).alias(f"previous_{name}")
        for name in metric_cols
    )
    return metrics.select(
        *by, "currency", period_col, *metric_cols, *lag_cols
    ).withColumn(
        "revenue_index",
        100 * safe_divide(col("net_revenue"), col("previous_net_revenue")),
    )


def tag_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales metrics per case-insensitive product tag.

    A product counts in full toward each of its tags, and untagged products are grouped under a null tag.
    Sales are pre-aggregated per product before exploding the tags multiplies the rows.
    """
    tags = array_distinct(F.filter(transform("tags", loose_key), lambda tag: tag != ""))
    return (
        merge_join(
            measures.aggregate_sales_metrics(sales, ["product_id"]),
            products.select("product_id", "tags"),
            "product_id",
        )
        .withColumn("tag", explode_outer(tags))
        .groupBy("tag", "currency")
        .agg(
            count("*").alias("products"),
            F.sum("net_revenue").alias("net_revenue"),
            F.sum("gross_margin").alias("gross_margin"),
            sum_quantities("quantity_sold").alias("quantity_sold"),
        )
    )


def new_product_share(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Compute the new variants' share of total orders and revenue per currency and month."""
    is_new = col("product_id").isNotNull()
    orders = (
        join_variants(lines, build_sku_lookup(variants), "left")
        .groupBy("currency", measures.order_month(), "order_id")
        .agg(
            measures.net_revenue(),
            bool_or(is_new).alias("has_new"),
            measures.net_revenue(is_new).alias("new"),
            measures.net_revenue(measures.in_launch_window(90)).alias("early"),
        )
    )
    return orders.groupBy("currency", "order_month").agg(
        count("*").alias("order_count"),
        F.sum("net_revenue").alias("net_revenue"),
        count_if("has_new").alias("new_order_count"),
        F.sum("new").alias("new_net_revenue"),
        F.sum("early").alias("first_90_days_revenue"),
        safe_divide(F.sum("new"), F.sum("net_revenue")).alias("new_revenue_share"),
    )


def with_cost_at_sale(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Return sales lines with ``cost_at_sale``, based on the unit cost in effect at order time.

    If the historical cost is missing or in another currency, fall back to the current cost and set ``is_fallback``.
    """
    lines = lookup_effective_amount(
        sales.select(*LINE_COLUMNS, "product_id", "variant_id", "cost").drop(
            "units", "gross"
        ),
        history.drop("sku").withColumnRenamed("cost_currency", "currency"),
        by=["product_id", "variant_id", "currency"],
        at="created_at",
        event_id=["order_id", "line_pos"],
        amount="cost_amount",
    )
    historical_cost = col("quantity") * col("cost_amount")
    return lines.withColumns(
        {
            "cost_at_sale": coalesce(historical_cost, "cost"),
            "is_fallback": historical_cost.isNull(),
        }
    )


def margin_at_sale_time(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each product's margin at both the current unit cost and the cost in effect at order time."""
    cogs_at_sale = sum_money("cost_at_sale")
    return (
        with_cost_at_sale(sales, history)
        .groupBy("product_id", "currency")
        .agg(
            count("*").alias("line_count"),
            count_if("is_fallback").alias("fallback_lines"),
            measures.net_revenue(),
            measures.cogs().alias("cogs_current"),
            cogs_at_sale.alias("cogs_at_sale"),
            measures.gross_margin().alias("margin_current"),
            (measures.net_revenue() - cogs_at_sale).alias("margin_at_sale"),
        )
    )


def margin_bridge(
    sales: DataFrame, history: DataFrame, base: DateRange, current: DateRange
) -> DataFrame:
    """Break down each product's margin change between two periods, which may overlap.

    Each step cumulatively applies one more driver: SKU assortment, volume, selling price and finally unit cost.
    """
    period_filters = [
        to_date("created_at").between(period.first, period.last)
        for period in (base, current)
    ]
    agg_exprs = (
        sum_doubles(when(in_period, col(name).cast("double"))).alias(f"{name}_{idx}")
        for idx, in_period in enumerate(period_filters)
        for name in ("quantity", "net", "cost_at_sale")
    )
    lines = with_cost_at_sale(
        sales.filter(period_filters[0] | period_filters[1]), history
    )
    skus = lines.groupBy("product_id", "currency", "sku").agg(*agg_exprs)

    base_margin, current_margin = (
        col(f"net_{idx}") - col(f"cost_at_sale_{idx}") for idx in (0, 1)
    )
    volume_ratio = when(
        (skus.quantity_0 > 0) & (skus.quantity_1 > 0), skus.quantity_1 / skus.quantity_0
    )
    steps = {
        "after_range": when(volume_ratio.isNotNull(), base_margin),
        "after_volume": base_margin * volume_ratio,
        "after_price": skus.net_1 - skus.cost_at_sale_0 * volume_ratio,
    }
    return skus.groupBy("product_id", "currency").agg(
        F.sum(base_margin).alias("base_margin"),
        *(
            F.sum(coalesce(margin, current_margin)).alias(name)
            for name, margin in steps.items()
        ),
        F.sum(current_margin).alias("current_margin"),
    )
