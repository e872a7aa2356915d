"""Profitability of each new product after refunds, tax and foreign-currency costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, when, zeroifnull

from tillwise.dashboard.measures import net_revenue
from tillwise.finance.ledger import included_tax
from tillwise.finance.rates import with_exchange_rate
from tillwise.finance.refunds import MATCHED
from tillwise.functions.numbers import (
    sum_quantities,
    sum_money,
    safe_divide,
    sum_doubles,
)
from tillwise.operators.joins import lookup_join, merge_join
from tillwise.session import materialize

WIDE_COUNT_TYPE = "decimal(20,0)"


def net_revenue_after_refunds(
    lines: DataFrame,
    sku_lookup: DataFrame,
    refunds: DataFrame,
    closing_quotes: DataFrame,
) -> DataFrame:
    """Compute revenue net of refunds and tax, and margin, by product and currency. Restocked goods add no cost.

    ``lines`` are sold lines with their order's ``tax_pct``. Foreign-currency costs are converted at the rates of
    the order date; lines with an unknown cost or rate add no cost and are counted in ``lines_without_cost``.
    """
    line_keys = ["order_id", "line_pos"]
    line_refunds = (
        refunds.filter(col("outcome") == MATCHED)
        .groupBy(*line_keys)
        .agg(
            sum_money("amount").alias("refunds"),
            F.sum(col("packs").cast(WIDE_COUNT_TYPE)).alias("packs"),
            F.sum(col("restocked_packs").cast(WIDE_COUNT_TYPE)).alias("restocked"),
        )
    )
    sales = lookup_join(
        lines.withColumn("line_pos", col("line_pos").cast("long")), sku_lookup, ["sku"]
    )
    cost = (col("quantity") - zeroifnull("restocked")).cast("double") * col(
        "cost_amount"
    )
    # Pre-aggregate the lines by day before joining exchange rates.
    daily_totals = materialize(
        merge_join(sales, line_refunds, line_keys, "left")
        .groupBy(
            "product_id",
            "currency",
            "cost_currency",
            to_date("created_at").alias("day"),
        )
        .agg(
            net_revenue(),
            sum_money("refunds").alias("refunds"),
            F.sum("packs").alias("packs"),
            F.sum(included_tax(col("net") - zeroifnull("refunds"))).alias("tax"),
            F.sum(cost).alias("cost"),
            count("*").alias("lines"),
            count(cost).alias("costed_lines"),
        )
    )
    with_rates = with_exchange_rate(
        daily_totals, closing_quotes, "currency", "day", "sale_rate"
    )
    with_rates = with_exchange_rate(
        with_rates, closing_quotes, "cost_currency", "day", "cost_rate"
    )
    cross_rate = when(col("cost_currency") == col("currency"), 1.0).otherwise(
        safe_divide(with_rates.cost_rate, with_rates.sale_rate)
    )
    retained_revenue = F.sum("net_revenue") - sum_money("refunds") - F.sum("tax")
    cogs = sum_doubles(col("cost") * cross_rate)
    return with_rates.groupBy("product_id", "currency").agg(
        F.sum("net_revenue").alias("net_revenue"),
        sum_money("refunds").alias("refunds"),
        sum_quantities("packs").try_cast("long").alias("refunded_packs"),
        F.sum("tax").alias("tax"),
        retained_revenue.alias("kept_revenue"),
        cogs.alias("cogs"),
        (
            F.sum("lines")
            - sum_quantities(when(cross_rate.isNotNull(), col("costed_lines")))
        ).alias("lines_without_cost"),
        (retained_revenue - cogs).alias("gross_margin"),
    )
