"""Entry points that run the models on a directory of input tables.

Without a ``cutoff``, forecasts start at the last complete quarter so that they can be compared with actuals.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import (
    DEFAULT_PERIOD,
    DEFAULT_RULES,
    CustomerRules,
    ReportingPeriod,
)
from tillwise.customers.queries import read_clean_purchases, read_trimmed_purchases
from tillwise.customers.rfm import score_customers
from tillwise.dashboard.queries import (
    read_launches,
    read_order_feed,
    read_orders,
    read_products,
    read_sales,
)
from tillwise.dashboard.sales import line_net_revenue
from tillwise.models import alive, clusters, effects, forecasts, offers, outlook
from tillwise.shop.catalog import get_latest_products
from tillwise.shop.orders import current_orders
from tillwise.sources.tables import read_table


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    rules: CustomerRules = DEFAULT_RULES,
    period: ReportingPeriod = DEFAULT_PERIOD,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 90 days from the cutoff."""
    return outlook.churn_prediction(
        read_clean_purchases(spark, data_dir), cutoff or period.quarter_start(1), rules
    )


def clv_forecast(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    cutoff: date | None = None,
) -> DataFrame:
    """Forecast each customer's revenue in the 90 days from the cutoff."""
    return outlook.clv_forecast(
        read_clean_purchases(spark, data_dir), cutoff or period.quarter_start(1)
    )


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    cutoff: date | None = None,
) -> DataFrame:
    """Forecast four weeks of daily CRM revenue for each product type."""
    return forecasts.revenue_forecast(
        read_clean_purchases(spark, data_dir), cutoff or period.quarter_start(1)
    )


def next_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    period: ReportingPeriod = DEFAULT_PERIOD,
    cutoff: date | None = None,
) -> DataFrame:
    """Return the top five next-product recommendations for each customer."""
    return offers.next_product_recommendations(
        read_clean_purchases(spark, data_dir), cutoff or period.quarter_start(1)
    )


def rfm_clusters(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Group customers into seven clusters for comparison with the seven rule-based RFM segments."""
    return clusters.rfm_clusters(
        score_customers(read_trimmed_purchases(spark, data_dir, rules), rules)
    )


def customer_alive_probability(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each customer's probability of being active, using a buy-till-you-die model fitted to all customers."""
    return alive.customer_alive_probability(
        read_trimmed_purchases(spark, data_dir, rules)
    )


def launch_demand_forecast(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Predict packs sold on days 30 to 89 for each launch in the quarter before last, training on earlier launches."""
    sales = read_sales(spark, data_dir, period)
    launches = read_launches(spark, data_dir, period)
    return forecasts.launch_demand_forecast(
        sales, launches, period.quarter_start(2), period.quarter_start(1)
    )


def price_elasticity(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the price elasticity of order line quantity for each type of new product."""
    return effects.price_elasticity(read_sales(spark, data_dir, period))


def launch_cannibalization(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Split each new product's revenue into incremental revenue and revenue cannibalized from older products."""
    all_lines = line_net_revenue(
        read_orders(spark, data_dir), replace(period, start=date.min)
    )
    return effects.launch_cannibalization(
        all_lines, read_products(spark, data_dir), period
    )


def launch_trial_effects(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate incremental and cannibalized revenue for shops that hide launches from a random 50% holdout group."""
    orders = current_orders(read_order_feed(spark, data_dir, table="trial_order_docs"))
    products = get_latest_products(read_table(spark, data_dir, "trial_product_docs"))
    return effects.launch_trial_effects(
        line_net_revenue(orders, period, keep=["tags"]), products, period
    )
