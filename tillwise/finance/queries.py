"""Entry points that run the financial reports on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import DEFAULT_PERIOD, DateRange, ReportingPeriod
from tillwise.dashboard.queries import read_order_feed
from tillwise.finance import rates, restatement
from tillwise.session import materialize
from tillwise.sources.tables import read_table


def daily_exchange_rates(
    spark: SparkSession,
    data_dir: str,
    days: DateRange = DateRange(date(2024, 11, 1), date(2026, 3, 31)),
) -> DataFrame:
    """Return one euro rate per currency and calendar day, forward-filling days without a quote."""
    closing_quotes = materialize(
        rates.get_closing_quotes(read_table(spark, data_dir, "exchange_rates"))
    )
    return rates.daily_exchange_rates(closing_quotes, days.first, days.last)


def revenue_restatement(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each month's revenue at month end with its current value, by late orders, cancellations and edits."""
    return restatement.revenue_restatement(read_order_feed(spark, data_dir), period)
