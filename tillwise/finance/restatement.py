"""Revenue restatement: changes to each month's revenue since month end."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    get,
    sort_array,
    struct,
    when,
)

from tillwise.config import DEFAULT_PERIOD, ReportingPeriod
from tillwise.dashboard.sales import (
    order_gross_total,
    net_to_gross_ratio,
    with_discount_totals,
)
from tillwise.functions.dates import timestamp_ntz_literal, month_start
from tillwise.functions.numbers import sum_doubles
from tillwise.operators.nested import with_column_no_pushdown
from tillwise.operators.top import latest_per_key
from tillwise.shop.orders import cast_order_fields
from tillwise.sources.schemas import FEED_VERSION_COLUMNS

# Revenues that differ by no more than half a cent count as equal.
TOLERANCE_CENTS = 0.5


def revenue_restatement(
    feed: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compare revenue as of month end with current revenue, by order month, currency and ``reason``.

    An order is ``late`` if it had not been fetched by month end, and otherwise ``cancelled`` or ``edited`` since, or
    ``unchanged``. Only each order's latest version per month is shuffled, without its line items.
    """
    orders = with_discount_totals(cast_order_fields(feed))
    is_cancelled = col("cancelled_at").isNotNull()
    with_gross = with_column_no_pushdown(
        orders, "gross", when(is_cancelled, 0).otherwise(order_gross_total(orders))
    )
    versions = with_gross.select(
        "order_id",
        month_start(col("fetched_at")).alias("fetch_month"),
        *FEED_VERSION_COLUMNS,
        "created_at",
        "currency",
        is_cancelled.alias("is_cancelled"),
        (col("gross") * net_to_gross_ratio(col("gross"))).alias("revenue"),
        _exact_net_cents().alias("cents"),
    )
    monthly_versions = latest_per_key(
        versions, ["order_id", "fetch_month"], FEED_VERSION_COLUMNS
    ).groupBy("order_id")
    histories = monthly_versions.agg(
        sort_array(collect_list(struct(*versions.columns[1:])), asc=False).alias(
            "versions"
        )
    )

    current_version = col("versions")[0]
    order_month = month_start(current_version["created_at"])
    reported_version = get(
        F.filter("versions", lambda version: version["fetch_month"] <= order_month), 0
    )
    version_pairs = histories.filter(
        current_version["created_at"] >= timestamp_ntz_literal(period.start)
    ).select(
        order_month.alias("order_month"),
        current_version.alias("now"),
        reported_version.alias("then"),
    )
    abs_diff_cents = expr(
        "abs(coalesce(double(now.cents - then.cents), 100 * (now.revenue - then.revenue)))"
    )
    reason = (
        when(col("then").isNull(), "late")
        .when(col("now.is_cancelled") & ~col("then.is_cancelled"), "cancelled")
        .when(abs_diff_cents > TOLERANCE_CENTS, "edited")
        .otherwise("unchanged")
    )
    return version_pairs.groupBy(
        "order_month", "now.currency", reason.alias("reason")
    ).agg(
        count("*").alias("order_count"),
        sum_doubles("then.revenue").alias("reported_revenue"),
        sum_doubles("now.revenue").alias("current_revenue"),
    )


def _exact_net_cents() -> Column:
    """Return an order's net revenue in cents as a decimal, to avoid floating-point error; null on overflow."""
    gross = col("gross").try_cast("decimal(22,4)")
    percent_paid = (100 - col("percent_off")).try_cast("decimal(13,8)")
    net_cents = gross * percent_paid - 100 * col("amount_off").try_cast("decimal(22,4)")
    clamped_net_cents = when(net_cents < 0, 0).otherwise(net_cents)
    return (
        when(gross > 0, clamped_net_cents)
        .when(percent_paid < 0, 0)
        .otherwise(gross * percent_paid)
    )
