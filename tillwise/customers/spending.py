"""Payment distribution and revenue concentration."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, rint, when

from tillwise.customers import measures
from tillwise.functions.numbers import MONEY_TOTAL_TYPE, sum_money, safe_divide
from tillwise.operators.ordering import SlicedOrder
from tillwise.operators.quantiles import exact_quantiles
from tillwise.session import materialize, run_concurrently


def payment_quantiles(
    purchases: DataFrame, percentiles: Sequence[int] = (0, 25, 50, 75, 90, 99, 100)
) -> DataFrame:
    """Compute exact payment quantiles over ``all`` purchases and per product ``type``, before outlier removal."""
    scoped = purchases.selectExpr(
        "stack(2, 'all', NULL, 'type', product_type) AS (scope, product_type)", "amount"
    )
    fractions = [Fraction(percentile, 100) for percentile in percentiles]
    return exact_quantiles(
        scoped, "amount", fractions, ["scope", "product_type"]
    ).select(
        "scope",
        "product_type",
        rint(col("fraction") * 100).cast("int").alias("pct"),
        "row_count",
        col("quantile").alias("quantile_amount"),
    )


def revenue_concentration(
    purchases: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers by revenue and assign ABC classes by cumulative share, with default cutoffs of 80% and 95%.

    The customer who crosses a cutoff stays in the higher class. Customers whose refunds exceed their payments add
    nothing to the running total and are class ``C``.
    """
    customers = materialize(purchases.groupBy("email").agg(measures.monetary()))
    customers = customers.withColumn("descending", -col("monetary"))
    revenue = greatest("monetary", lit(0))
    ordering, total_revenue = run_concurrently(
        [customers],
        [
            lambda: SlicedOrder.of(customers, [], ["descending", "email"]),
            lambda: lit(customers.agg(sum_money(revenue)).first()[0]),
        ],
    )
    ranked = ordering.running_totals(
        customers, revenue_rank=lit(1), cumulative_revenue=revenue
    )
    preceding_revenue_x100 = (col("cumulative_revenue") - revenue) * 100
    value_class = (
        when(col("monetary") <= 0, "C")
        .when(preceding_revenue_x100 < total_revenue * a_percent, "A")
        .when(preceding_revenue_x100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "email",
        "monetary",
        "revenue_rank",
        col("cumulative_revenue").cast(MONEY_TOTAL_TYPE),
        safe_divide(col("cumulative_revenue"), total_revenue).alias("cumulative_share"),
        value_class.alias("value_class"),
    )
