"""Inventory metrics for new products. Stock always comes from the catalog, since line items would double-count it."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lead,
    least,
    lit,
    max_by,
    to_date,
    when,
)

from tillwise.config import DEFAULT_PERIOD
from tillwise.dashboard import measures
from tillwise.functions.numbers import (
    sum_quantities,
    sum_money,
    safe_divide,
    sum_doubles,
)
from tillwise.operators.joins import lookup_join, merge_join


def inventory_quantity(
    variants: DataFrame, by: Sequence[str] = ("product_type", "vendor")
) -> DataFrame:
    """Aggregate listed stock, out-of-stock and unknown-stock variant counts, and the cost value of positive stock."""
    stock = col("inventory_quantity")
    return variants.groupBy(*by, "cost_currency").agg(
        count_distinct("product_id").alias("products"),
        count("*").alias("variants"),
        sum_quantities(stock).alias("inventory_quantity"),
        count_if(stock <= 0).alias("out_of_stock"),
        count_if(stock.isNull()).alias("unknown_stock"),
        sum_money(when(stock > 0, stock * col("cost_amount"))).alias("stock_value"),
    )


def stock_cover(
    sales: DataFrame,
    variants: DataFrame,
    as_of: date = DEFAULT_PERIOD.as_of,
    lookback_days: int = 30,
) -> DataFrame:
    """Compute each variant's sell-through rate and days of cover at the sales rate of the last ``lookback_days``."""
    join_keys = ["product_id", "variant_pos"]
    recent_packs_col = f"packs_{lookback_days}"
    is_recent = datediff(lit(as_of), "created_at").between(0, lookback_days - 1)
    sales_totals = sales.groupBy(*join_keys).agg(
        measures.total_packs_sold().alias("packs_total"),
        measures.total_packs_sold(is_recent).alias(recent_packs_col),
    )
    stock = (
        when(col("inventory_quantity") < 0, 0)
        .otherwise(col("inventory_quantity"))
        .cast("double")
    )
    supply = col("packs_total") + stock
    variant_stock = variants.select(*join_keys, "sku", "inventory_quantity")
    return measures.join_sales_totals(
        variant_stock, sales_totals, join_keys, ["packs_total", recent_packs_col]
    ).withColumns(
        {
            "days_of_cover": when(
                col(recent_packs_col) > 0, lookback_days * stock / col(recent_packs_col)
            ),
            "sell_through": when(supply > 0, col("packs_total") / supply),
        }
    )


def inventory_turnover(
    sales: DataFrame,
    variants: DataFrame,
    snapshots: DataFrame,
    as_of: date = DEFAULT_PERIOD.as_of,
) -> DataFrame:
    """Compute each variant's in-stock days, mean stock, annual turns and return on stock from launch through ``as_of``.

    A day's stock is the latest of the ``snapshots`` as of the end of that day. Days before the first snapshot have
    unknown stock, and their sales are excluded. Each closing snapshot is weighted by the number of days it is valid,
    which avoids exploding to one row per calendar day.
    """
    sales_keys = ["product_id", "variant_pos"]
    snapshot_keys = ["product_id", "variant_id"]
    closing_stock = snapshots.groupBy(
        *snapshot_keys, to_date("fetched_at").alias("day")
    ).agg(greatest(max_by("inventory_quantity", "fetched_at"), lit(0)).alias("stock"))
    stock_intervals = closing_stock.withColumn(
        "until", lead("day").over(Window.partitionBy(*snapshot_keys).orderBy("day"))
    )
    first_day = greatest("day", to_date("published_at"))
    interval_days = when(
        col("day").isNotNull(),
        datediff(least("until", lit(as_of + timedelta(1))), first_day),
    )
    interval_days = greatest(interval_days, lit(0))
    stock_totals = (
        lookup_join(variants, stock_intervals, snapshot_keys, "left")
        .groupBy(*sales_keys, "sku", "cost_amount")
        .agg(
            F.sum(interval_days).cast("int").alias("known_days"),
            sum_quantities(when(col("stock") > 0, interval_days))
            .cast("int")
            .alias("in_stock_days"),
            F.sum(interval_days * col("stock").cast("double")).alias("pack_days"),
        )
    )

    daily_sales = sales.groupBy(
        *sales_keys, datediff(lit(as_of), "created_at").alias("days_ago")
    ).agg(
        F.sum(col("quantity").cast("decimal(20,0)")).alias("packs"),
        F.sum(col("net") - col("cost")).alias("margin"),
    )
    is_stock_known = col("days_ago").between(0, col("known_days") - 1)
    metrics = (
        merge_join(stock_totals, daily_sales, sales_keys, "left")
        .groupBy(*stock_totals.columns)
        .agg(
            sum_quantities(when(is_stock_known, col("packs")))
            .try_cast("long")
            .alias("packs_sold"),
            sum_doubles(when(is_stock_known, col("margin"))).alias("gross_margin"),
        )
    )
    mean_stock = safe_divide(col("pack_days"), col("known_days"))
    mean_stock_value = mean_stock * col("cost_amount")
    return metrics.select(
        *sales_keys,
        "sku",
        "known_days",
        "in_stock_days",
        mean_stock.alias("mean_stock"),
        "packs_sold",
        "gross_margin",
        (365 * safe_divide(col("packs_sold"), col("pack_days"))).alias("annual_turns"),
        when(mean_stock_value > 0, col("gross_margin") / mean_stock_value).alias(
            "return_on_stock"
        ),
    )
