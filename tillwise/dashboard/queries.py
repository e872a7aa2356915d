"""Entry points that run the dashboard reports against a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from tillwise.config import DEFAULT_PERIOD, DateRange, ReportingPeriod
from tillwise.dashboard import (
    baskets,
    inventory,
    launches,
    measures,
    orders,
    revenue,
    sales,
)
from tillwise.session import materialize
from tillwise.shop.catalog import get_latest_products, explode_variants
from tillwise.shop.history import (
    extract_inventory_snapshots,
    variant_history,
    extract_variant_snapshots,
)
from tillwise.shop.orders import current_orders
from tillwise.sources.schemas import ORDER_DOCS, build_struct_type
from tillwise.sources.tables import read_table, get_table_path

PRICED_LINE_FIELDS = ("sku", "quantity", "unit_price")


def read_order_feed(
    spark: SparkSession,
    data_dir: str,
    line_fields: Sequence[str] = PRICED_LINE_FIELDS,
    table: str = "order_docs",
) -> DataFrame:
    """Read the order feed with line items pruned to ``line_fields``, as Spark would otherwise shuffle unused fields."""
    line_schema = ORDER_DOCS["line_items"].dataType.elementType
    line_items_type = ArrayType(
        build_struct_type(**{name: line_schema[name].dataType for name in line_fields})
    )
    schema = build_struct_type(
        **{field.name: field.dataType for field in ORDER_DOCS}
        | {"line_items": line_items_type}
    )
    return spark.read.schema(schema).parquet(get_table_path(data_dir, table))


def read_orders(
    spark: SparkSession, data_dir: str, line_fields: Sequence[str] = PRICED_LINE_FIELDS
) -> DataFrame:
    """Read the current version of each order from the order feed."""
    return current_orders(read_order_feed(spark, data_dir, line_fields))


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current version of each product from the product feed."""
    return get_latest_products(read_table(spark, data_dir, "product_docs"))


def read_launches(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Read the products launched in the reporting year."""
    return sales.filter_new_products(read_products(spark, data_dir), period.as_of)


def read_new_variants(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Read the variants of products launched in the reporting year."""
    return sales.new_variants(read_products(spark, data_dir), period.as_of)


def read_sales(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    products: str | None = None,
) -> DataFrame:
    """Read the sold line items of new products, optionally filtered by the SQL predicate ``products``."""
    variants = read_new_variants(spark, data_dir, period)
    return sales.new_product_sales(
        line_net_revenue(spark, data_dir, period), variants, products
    )


def line_net_revenue(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return one row per sold line item, with its individual units and its revenue after order discounts."""
    return sales.line_net_revenue(read_orders(spark, data_dir), period)


def dashboard_totals(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    products: str | None = None,
) -> DataFrame:
    """Return the headline KPIs per currency: net revenue, cost, margin and quantity of new products."""
    return measures.aggregate_sales_metrics(
        read_sales(spark, data_dir, period, products)
    )


def net_revenue_daily(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    products: str | None = None,
) -> DataFrame:
    """Return daily net revenue of new products, with rolling sums and a running total."""
    return revenue.net_revenue_daily(read_sales(spark, data_dir, period, products))


def cost_of_goods_sold(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    products: str | None = None,
) -> DataFrame:
    """Return the cost of goods sold per vendor and month, and the revenue whose cost is unknown."""
    return revenue.cost_of_goods_sold(read_sales(spark, data_dir, period, products))


def gross_margin_rollup(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    products: str | None = None,
) -> DataFrame:
    """Return gross margin by product type, by vendor, by both and in total."""
    return revenue.gross_margin_rollup(read_sales(spark, data_dir, period, products))


def quantity_sold(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    products: str | None = None,
) -> DataFrame:
    """Return weekly packs and individual units sold per new product."""
    return revenue.quantity_sold(read_sales(spark, data_dir, period, products))


def implausible_pack_sizes(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the new-product SKUs whose numeric suffix, parsed as a pack size, distorts the quantity sold."""
    return revenue.implausible_pack_sizes(read_sales(spark, data_dir, period))


def period_comparison(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    compare_by: str = "month",
    products: str | None = None,
) -> DataFrame:
    """Compare each new product's metrics period over period, at the ``compare_by`` grain."""
    return revenue.period_comparison(
        read_sales(spark, data_dir, period, products), period=compare_by
    )


def product_scorecard(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    products: str = "product_status = 'ACTIVE'",
) -> DataFrame:
    """Return all dashboard metrics for each new variant that matches the SQL predicate ``products``."""
    variants = read_new_variants(spark, data_dir, period)
    return revenue.product_scorecard(
        read_sales(spark, data_dir, period), variants, products
    )


def margin_bridge(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    products: str = "product_type IS DISTINCT FROM 'Gift Box'",
    base_days: DateRange = DateRange(date(2025, 1, 2), date(2025, 7, 2)),
    days: DateRange = DateRange(date(2025, 7, 3), date(2025, 12, 31)),
) -> DataFrame:
    """Attribute each new product's margin change from ``base_days`` to ``days`` to assortment, volume, price and cost."""
    history = variant_history(
        extract_variant_snapshots(read_table(spark, data_dir, "product_docs"))
    )
    return revenue.margin_bridge(
        read_sales(spark, data_dir, period, products), history, base_days, days
    )


def tag_performance(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return revenue, margin and quantity of new products per product tag."""
    return revenue.tag_performance(
        read_sales(spark, data_dir, period), read_products(spark, data_dir)
    )


def new_product_share(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the monthly share of the shop's orders and revenue that comes from new products."""
    variants = read_new_variants(spark, data_dir, period)
    return revenue.new_product_share(
        line_net_revenue(spark, data_dir, period), variants
    )


def margin_at_sale_time(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each new product's margin at the unit cost as of the sale date with its margin at the current cost."""
    history = variant_history(
        extract_variant_snapshots(read_table(spark, data_dir, "product_docs"))
    )
    return revenue.margin_at_sale_time(read_sales(spark, data_dir, period), history)


def launch_performance(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    products: str | None = None,
) -> DataFrame:
    """Return each new product's revenue, margin and quantity in its first 30, 60 and 90 days."""
    return launches.launch_performance(read_sales(spark, data_dir, period, products))


def launch_curve(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return each new product's daily sales over its first 90 days."""
    return launches.launch_curve(
        read_sales(spark, data_dir, period),
        read_launches(spark, data_dir, period),
        period.as_of,
    )


def launch_ranking(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Rank launches by units sold in their first 30 days, within product type and launch quarter."""
    return launches.launch_ranking(
        read_sales(spark, data_dir, period),
        read_launches(spark, data_dir, period),
        period.as_of,
    )


def launch_buyers(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count the buyers, repeat buyers and newly acquired buyers of each new product."""
    required_cols = [
        "order_id",
        "created_at",
        "cancelled_at",
        "customer_email",
        "discounts",
        "line_items",
    ]
    latest_orders = materialize(read_orders(spark, data_dir).select(*required_cols))
    lines = sales.line_net_revenue(
        latest_orders, keep=["customer_email"], period=period
    )
    variants = read_new_variants(spark, data_dir, period)
    return launches.launch_buyers(
        sales.new_product_sales(lines, variants), latest_orders
    )


def inventory_quantity(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the stock of new products and its value at cost, per product type and vendor."""
    return inventory.inventory_quantity(read_new_variants(spark, data_dir, period))


def stock_cover(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return days of cover and sell-through rate for each new variant."""
    return inventory.stock_cover(
        read_sales(spark, data_dir, period),
        read_new_variants(spark, data_dir, period),
        period.as_of,
    )


def inventory_turnover(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return each new variant's availability, annual turns and gross margin return on inventory investment (GMROI)."""
    snapshots = extract_inventory_snapshots(read_table(spark, data_dir, "product_docs"))
    variants = read_new_variants(spark, data_dir, period)
    return inventory.inventory_turnover(
        read_sales(spark, data_dir, period), variants, snapshots, period.as_of
    )


def discount_code_performance(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return orders, buyers, stacked orders, cancellations and turnover per discount code."""
    return orders.discount_code_performance(read_orders(spark, data_dir), period)


def cancellation_rates(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the cancellation rate and median time to cancellation per SKU."""
    return orders.cancellation_rates(read_orders(spark, data_dir), period)


def order_total_reconciliation(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the orders whose stated total does not reconcile with their line items and discounts."""
    return orders.order_total_reconciliation(read_orders(spark, data_dir), period)


def unmatched_order_skus(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the sold SKUs excluded from the dashboard, with the reason for each."""
    variants = explode_variants(read_products(spark, data_dir))
    return orders.unmatched_order_skus(
        line_net_revenue(spark, data_dir, period), variants, period
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the SKU pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.products_bought_together(
        read_orders(spark, data_dir, ["sku"]), period
    )


def approx_bestsellers(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the SKUs on at least 0.1% of each month's line items, with estimated line counts."""
    return baskets.approx_bestsellers(
        baskets.sold_skus(read_orders(spark, data_dir, ["sku"]), period)
    )
