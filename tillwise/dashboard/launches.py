"""Product launch reports: early sales performance, peer ranking and buyer metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_sum,
    when,
)

from tillwise.config import DEFAULT_PERIOD, LAUNCH_WINDOW_DAYS
from tillwise.dashboard import measures
from tillwise.functions.dates import period_start
from tillwise.functions.numbers import sum_quantities, safe_divide
from tillwise.functions.text import normalize_buyer_email
from tillwise.operators.joins import lookup_join, merge_join
from tillwise.session import materialize


def launch_performance(
    sales: DataFrame, launch_windows: Sequence[int] = LAUNCH_WINDOW_DAYS
) -> DataFrame:
    """Compute each product's cumulative revenue, margin and units for every launch window, in a single pass."""
    measure_fns = {
        "net_revenue": measures.net_revenue,
        "gross_margin": measures.gross_margin,
        "quantity": measures.quantity_sold,
    }
    return sales.groupBy("product_id", "currency").agg(
        *(
            measure_fn(measures.in_launch_window(window_days)).alias(
                f"{name}_{window_days}"
            )
            for name, measure_fn in measure_fns.items()
            for window_days in launch_windows
        )
    )


def launch_overview(
    sales: DataFrame,
    variants: DataFrame,
    launch_windows: Sequence[int] = LAUNCH_WINDOW_DAYS,
) -> DataFrame:
    """Build the main dashboard table: totals, stock and early revenue per launch and currency, zero-filled if unsold."""
    early_revenue = {
        f"net_revenue_{days}": measures.net_revenue(measures.in_launch_window(days))
        for days in launch_windows
    }
    sales_totals = sales.groupBy("product_id", "currency").agg(
        measures.net_revenue(),
        measures.cogs(),
        measures.gross_margin(),
        measures.gross_margin_pct(),
        measures.quantity_sold(),
        *(expr.alias(name) for name, expr in early_revenue.items()),
    )
    launches = variants.groupBy("product_id", "product_title", "published_at").agg(
        sum_quantities("inventory_quantity").alias("inventory_quantity")
    )
    zero_fill_cols = [
        "net_revenue",
        "cogs",
        "gross_margin",
        "quantity_sold",
        *early_revenue,
    ]
    return measures.join_sales_totals(
        launches, sales_totals, ["product_id"], zero_fill_cols
    ).select(
        "product_id",
        "currency",
        "product_title",
        "published_at",
        "net_revenue",
        "cogs",
        "gross_margin",
        "gross_margin_pct",
        "quantity_sold",
        "inventory_quantity",
        *early_revenue,
    )


def launch_curve(
    sales: DataFrame,
    launches: DataFrame,
    as_of: date = DEFAULT_PERIOD.as_of,
    window_days: int = 90,
) -> DataFrame:
    """Return daily and cumulative units for each launch's first ``window_days`` up to ``as_of``, zero-filling gaps."""
    units_by_day = (
        sales.filter(measures.in_launch_window(window_days))
        .groupBy("product_id", "launch_day")
        .agg(measures.quantity_sold())
        .groupBy("product_id")
        .agg(
            map_from_entries(collect_list(struct("launch_day", "quantity_sold"))).alias(
                "by_day"
            )
        )
    )
    last_day = least(datediff(lit(as_of), "published_at"), lit(window_days - 1))
    daily_series = (
        merge_join(launches.filter(last_day >= 0), units_by_day, "product_id", "left")
        .withColumn("launch_day", explode(sequence(lit(0), last_day)))
        .select(
            "product_id",
            "launch_day",
            date_add("published_at", "launch_day").alias("calendar_date"),
            F.expr(
                "if(map_contains_key(by_day, launch_day), by_day[launch_day], 0) AS units"
            ),
        )
    )
    cumulative_window = (
        Window.partitionBy("product_id")
        .orderBy("launch_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_series.withColumn(
        "cumulative_units", try_sum("units").over(cumulative_window)
    )


def launch_ranking(
    sales: DataFrame,
    launches: DataFrame,
    as_of: date = DEFAULT_PERIOD.as_of,
    window_days: int = 30,
) -> DataFrame:
    """Rank launches that have completed their first ``window_days`` by units sold, within product type and quarter.

    Ranks and medians are computed from each peer group's histogram of units. Reaching n distinct totals takes about
    n * n / 2 units sold, so the histogram stays small regardless of the number of launches in the group.
    """
    peer_keys = ["product_type", "launch_quarter"]
    units_col = f"units_{window_days}"
    sales_totals = (
        sales.filter(measures.in_launch_window(window_days))
        .groupBy("product_id")
        .agg(measures.quantity_sold().alias(units_col))
    )
    eligible_launches = launches.filter(
        datediff(lit(as_of), "published_at") >= window_days - 1
    ).select(
        "product_id",
        "product_type",
        period_start(col("published_at"), "quarter").alias("launch_quarter"),
    )
    launch_units = materialize(
        measures.join_sales_totals(
            eligible_launches, sales_totals, ["product_id"], [units_col]
        )
    )

    rank_window = Window.partitionBy(*peer_keys).orderBy(col(units_col).desc())
    peer_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = launch_units.groupBy(*peer_keys, units_col).agg(
        count("*").alias("ties")
    )
    histogram = histogram.withColumns(
        {
            "peer_count": F.sum("ties").over(peer_window),
            "peer_rank": F.sum("ties").over(rank_window) - col("ties") + 1,
        }
    )
    median_terms = (
        F.min(when(col("peer_rank") <= F.expr(middle_rank), col(units_col))).over(
            peer_window
        )
        / 2
        for middle_rank in ("(peer_count + 1) div 2", "peer_count div 2 + 1")
    )
    peer_stats = histogram.withColumn("peer_median", sum(median_terms)).drop("ties")
    ranked = lookup_join(launch_units, peer_stats, [*peer_keys, units_col])
    return ranked.withColumn(
        "peer_index", 100 * safe_divide(col(units_col), col("peer_median"))
    )


def launch_buyers(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Count each product's buyers, repeat buyers and acquired buyers (those whose first order contained it).

    ``sales`` must include ``customer_email``. ``orders`` must contain all current orders, including earlier periods.
    """
    buyer = normalize_buyer_email(col("customer_email")).alias("buyer")
    first_orders = (
        orders.filter(col("created_at").isNotNull() & col("cancelled_at").isNull())
        .groupBy(buyer)
        .agg(F.min(struct("created_at", "order_id"))["order_id"].alias("order_id"))
        .select("order_id", lit(True).alias("is_first"))
    )
    product_orders = merge_join(
        sales.select("product_id", "order_id", buyer), first_orders, "order_id", "left"
    ).distinct()
    has_buyer = col("buyer").isNotNull()
    return (
        product_orders.groupBy("product_id", "buyer")
        .agg(count("*").alias("orders"), bool_or("is_first").alias("acquired"))
        .groupBy("product_id")
        .agg(
            F.sum("orders").alias("order_count"),
            sum_quantities(when(~has_buyer, col("orders"))).alias("anonymous_orders"),
            count("buyer").alias("buyers"),
            count_if(has_buyer & (col("orders") > 1)).alias("repeat_buyers"),
            count_if(has_buyer & col("acquired")).alias("acquired_buyers"),
        )
        .withColumn("repeat_rate", safe_divide(col("repeat_buyers"), col("buyers")))
    )
