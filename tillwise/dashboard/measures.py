"""Dashboard measures as aggregate expressions over sold line items, defined once and reused at every grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from tillwise.functions.dates import month_start
from tillwise.functions.numbers import (
    sum_quantities,
    sum_money,
    safe_divide,
    sum_doubles,
)
from tillwise.operators.joins import merge_join


def net_revenue(where: Column | None = None) -> Column:
    """Sum revenue after discounts. See ``tillwise.finance`` for tax, shipping and refunds."""
    return sum_doubles(_column_where("net", where)).alias("net_revenue")


def cogs(where: Column | None = None) -> Column:
    """Sum the cost of goods sold, ignoring line items with a null cost."""
    return sum_money(_column_where("cost", where)).alias("cogs")


def gross_margin(where: Column | None = None) -> Column:
    """Return net revenue minus the cost of goods sold."""
    return (net_revenue(where) - cogs(where)).alias("gross_margin")


def gross_margin_pct() -> Column:
    """Return gross margin as a percentage of net revenue (a ratio of sums), or null if there is no revenue."""
    return (100 * safe_divide(gross_margin(), net_revenue())).alias("gross_margin_pct")


def quantity_sold(where: Column | None = None) -> Column:
    """Sum the individual units sold, counting a six-pack as six."""
    return sum_quantities(_column_where("units", where)).alias("quantity_sold")


def total_packs_sold(where: Column | None = None) -> Column:
    """Sum the packs sold. Packs are the unit of measure for stock and cost."""
    return sum_quantities(_column_where("quantity", where)).alias("packs_sold")


def order_count() -> Column:
    """Count distinct orders."""
    return count_distinct("order_id").alias("order_count")


def count_lines_without_cost() -> Column:
    """Count line items with a null cost, whose margin is therefore overstated."""
    return count_if(col("cost").isNull()).alias("lines_without_cost")


def in_launch_window(window_days: int) -> Column:
    """Check whether a line item was sold in the first ``window_days`` calendar days of launch, excluding pre-orders."""
    return col("launch_day").between(0, window_days - 1)


def order_month() -> Column:
    """Return the first day of the month in which a line item was ordered."""
    return month_start(col("created_at")).alias("order_month")


def aggregate_sales_metrics(
    sales: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate the headline measures at any grain. Currency is always a grouping key, so currencies are never mixed."""
    return sales.groupBy(*by, "currency").agg(
        net_revenue(),
        cogs(),
        count_lines_without_cost(),
        gross_margin(),
        gross_margin_pct(),
        quantity_sold(),
    )


def with_sales_metrics(
    items: DataFrame, sales: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add per-currency measures to products or variants. Unsold items get one row with null currency and zero totals."""
    zero_fill_cols = [
        "net_revenue",
        "cogs",
        "lines_without_cost",
        "gross_margin",
        "quantity_sold",
    ]
    return join_sales_totals(
        items, aggregate_sales_metrics(sales, join_keys), join_keys, zero_fill_cols
    )


def join_sales_totals(
    items: DataFrame,
    sales_totals: DataFrame,
    join_keys: Sequence[str],
    zero_fill_cols: Sequence[str],
) -> DataFrame:
    """Left-join sales totals to items, setting ``zero_fill_cols`` to 0 for unsold items. Overflowed totals stay null."""
    joined = merge_join(
        items, sales_totals.withColumn("_is_sold", lit(True)), join_keys, "left"
    )
    filled_cols = {
        name: when(col("_is_sold"), col(name)).otherwise(0) for name in zero_fill_cols
    }
    return joined.withColumns(filled_cols).drop("_is_sold")


def _column_where(col_name: str, where: Column | None) -> Column:
    return col(col_name) if where is None else when(where, col(col_name))
