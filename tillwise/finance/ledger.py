"""The sales ledger: sale, shipping and refund entries by booking date, with totals net of tax and in euros."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, to_date, when

from tillwise.config import DEFAULT_PERIOD, ReportingPeriod
from tillwise.dashboard.sales import is_sold, line_net_revenue
from tillwise.finance.refunds import MATCHED
from tillwise.functions.dates import month_start
from tillwise.functions.numbers import sum_money, sum_doubles
from tillwise.operators.joins import lookup_join, merge_join
from tillwise.operators.top import latest_per_key


def with_charges(orders: DataFrame, charges: DataFrame) -> DataFrame:
    """Add ``charge_id``, ``shipping_amount`` and ``tax_pct`` from each order's latest charge; null if it has none."""
    return merge_join(
        orders, latest_per_key(charges, ["order_id"], ["charge_id"]), "order_id", "left"
    )


def included_tax(value: Column) -> Column:
    """Return the tax included in a value at the row's ``tax_pct``; 0 unless that rate is positive."""
    tax_pct = col("tax_pct").cast("double")
    return when(tax_pct > 0, value * tax_pct / (100 + tax_pct)).otherwise(0.0)


def build_ledger_entries(
    orders: DataFrame, refunds: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Build one entry per sold line, shipping charge and matched refund item, labeled by ``kind``.

    ``orders`` is a materialized result of ``with_charges``. Each entry has a signed ``value`` and the included ``tax``;
    shipping and refund entries also have the exact value in the decimal column ``amount``.
    """
    order_date = to_date("created_at").alias("booked_on")
    common_cols = ["order_id", "currency", "tax_pct"]
    sales = line_net_revenue(orders, period, keep=["tax_pct"]).select(
        lit("sale").alias("kind"),
        *common_cols,
        order_date,
        col("line_pos").cast("long"),
        col("net").alias("value"),
    )
    shipping = (
        filter_booked_orders(orders, period)
        .dropna(subset="shipping_amount")
        .select(
            lit("shipping").alias("kind"),
            *common_cols,
            order_date,
            col("shipping_amount").alias("amount"),
        )
    )
    matched_refunds = lookup_join(
        refunds.filter(col("outcome") == MATCHED),
        orders.select("order_id", "tax_pct"),
        ["order_id"],
    )
    refund_entries = matched_refunds.select(
        lit("refund").alias("kind"),
        *common_cols,
        to_date("refunded_at").alias("booked_on"),
        "line_pos",
        "refund_id",
        "item_pos",
        (-col("amount")).alias("amount"),
    )
    entries = sales.unionByName(shipping, allowMissingColumns=True).unionByName(
        refund_entries, allowMissingColumns=True
    )
    value = coalesce("value", col("amount").cast("double"))
    return entries.withColumns(
        {
            "value": value,
            "tax": included_tax(value),
            "booking_month": month_start(col("booked_on")),
        }
    )


def filter_booked_orders(
    orders: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the orders with at least one sold line."""
    return orders.filter(is_sold(period) & (col("line_count") > 0))


def aggregate_monthly_totals(entries: DataFrame) -> DataFrame:
    """Aggregate entries by month and currency. Those with a null ``eur_rate`` are counted as unconverted."""

    def value_if_kind(kind: str, col_name: str) -> Column:
        return when(col("kind") == kind, col(col_name))

    net = col("value") - col("tax")
    return entries.groupBy("booking_month", "currency").agg(
        sum_doubles(value_if_kind("sale", "value")).alias("sales"),
        sum_money(value_if_kind("shipping", "amount")).alias("shipping"),
        sum_money(value_if_kind("refund", "amount")).alias("refunds"),
        sum_doubles("tax").alias("tax"),
        sum_doubles(net).alias("net_sales"),
        sum_doubles(net * col("eur_rate")).alias("net_sales_eur"),
        count_if(col("eur_rate").isNull()).alias("unconverted_entries"),
    )


def find_unbalanced_months(entries: DataFrame, monthly_totals: DataFrame) -> DataFrame:
    """Return the months and currencies whose entries do not reconcile with their totals within floating-point error."""
    group_cols = ["booking_month", "currency"]
    negated_totals = monthly_totals.select(
        *group_cols, (-(col("net_sales") + col("tax"))).alias("value")
    )
    balances = (
        entries.select(*group_cols, "value").union(negated_totals).groupBy(*group_cols)
    )
    balances = balances.agg(
        F.sum("value").alias("balance"), F.sum(F.abs("value")).alias("volume")
    )
    return balances.filter(F.abs("balance") > 1e-9 * col("volume") + 1e-6)
