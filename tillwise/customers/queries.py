"""Entry points that run the CRM reports against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import (
    DEFAULT_PERIOD,
    DEFAULT_RULES,
    CustomerRules,
    ReportingPeriod,
)
from tillwise.customers import (
    cleaning,
    estimates,
    identity,
    journeys,
    profile,
    retention,
    rfm,
    spending,
)
from tillwise.shop.orders import current_orders
from tillwise.sources.store import TableStore, replace
from tillwise.sources.tables import read_table


def read_clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete purchase records from ``data_dir``, with typed columns and normalized emails."""
    return cleaning.clean_purchases(read_table(spark, data_dir, "purchases"))


def read_trimmed_purchases(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Read the clean purchases from ``data_dir`` and remove outliers."""
    return cleaning.trim_outliers(read_clean_purchases(spark, data_dir), rules)


def purchases_trimmed(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Return purchases up to the 99th percentile of payments, numbered chronologically per customer."""
    return cleaning.with_purchase_number(read_trimmed_purchases(spark, data_dir, rules))


def purchase_quality_report(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Report the rows and amounts that cleaning drops from each month's exports, plus late and duplicate rows."""
    return cleaning.purchase_quality_report(
        read_table(spark, data_dir, "purchases"), rules
    )


def payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact payment quantiles, overall and per product type."""
    return spending.payment_quantiles(read_clean_purchases(spark, data_dir))


def revenue_concentration(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Rank all customers by revenue and assign them to ABC classes."""
    return spending.revenue_concentration(
        read_trimmed_purchases(spark, data_dir, rules)
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's recency, frequency and monetary value with their exact quartile scores."""
    return rfm.rfm_scores(
        rfm.customer_metrics(read_trimmed_purchases(spark, data_dir, rules))
    ).select(
        "email",
        "recency",
        "frequency",
        "monetary",
        "frequency_rank",
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
    )


def rfm_segments(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's marketing segment."""
    scored_df = rfm.score_customers(
        read_trimmed_purchases(spark, data_dir, rules), rules
    )
    return scored_df.select("email", "recency", "frequency", "rfm_score", "rfm_segment")


def churn_and_clv(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's churn flag and lifetime value."""
    metrics_df = rfm.customer_metrics(read_trimmed_purchases(spark, data_dir, rules))
    return rfm.with_value_metrics(metrics_df, rules).select(
        "email", "recency", *profile.VALUE_COLUMNS
    )


def customer_journey(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's first and last purchase, product sequence and first non-null details."""
    clean_df = cleaning.clean_once(read_table(spark, data_dir, "purchases"))
    return journeys.customer_journey(cleaning.trim_outliers(clean_df, rules), rules)


def segment_summary(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the size, revenue, churn and lifetime value of each segment, overall and by country."""
    detail_cols = ["country", "bought_target_group"]
    return profile.segment_summary(
        profile.compact_customer_profile(
            read_trimmed_purchases(spark, data_dir, rules), rules, detail_cols
        )
    )


def segment_payment_status(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Break down each segment's revenue by payment status."""
    return profile.segment_payment_status(
        read_trimmed_purchases(spark, data_dir, rules), rules
    )


def winback_list(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Return the 100 highest-spending churned customers in each country."""
    return profile.winback_list(
        profile.compact_customer_profile(
            read_trimmed_purchases(spark, data_dir, rules), rules
        )
    )


def campaign_holdout_sample(
    spark: SparkSession,
    data_dir: str,
    rules: CustomerRules = DEFAULT_RULES,
    seed: int = 42,
) -> DataFrame:
    """Assign 10 percent of each segment to a reproducible control group."""
    segments_df = rfm.score_customers(
        read_trimmed_purchases(spark, data_dir, rules), rules
    )
    return profile.campaign_holdout_sample(segments_df, seed=seed)


def customer_cross_channel(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Join CRM customers with their shop orders to find those flagged as churned who are still active in the shop."""
    orders_df = current_orders(read_table(spark, data_dir, "order_docs"))
    scored_df = rfm.score_customers(
        read_trimmed_purchases(spark, data_dir, rules), rules
    )
    return profile.customer_cross_channel(scored_df, orders_df, rules)


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    rules: CustomerRules = DEFAULT_RULES,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Count customer transitions between segments in each of the last four quarters."""
    cutoffs = [period.quarter_start(quarters_ago) for quarters_ago in range(5)]
    return retention.segment_migration(
        read_clean_purchases(spark, data_dir), cutoffs, rules
    )


def churn_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    rules: CustomerRules = DEFAULT_RULES,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Compare the segments and churn flags as of two quarters ago with subsequent purchases."""
    return retention.churn_rule_backtest(
        read_clean_purchases(spark, data_dir),
        period.quarter_start(2),
        period.quarter_start(),
        rules,
    )


def churn_threshold_backtest(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute precision and recall for churn thresholds from one month to one year, as of two quarters ago."""
    return retention.churn_threshold_backtest(
        read_clean_purchases(spark, data_dir),
        period.quarter_start(2),
        period.quarter_start(),
    )


def second_purchase_curve(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the cumulative repurchase rate of each yearly cohort by days since first purchase."""
    return retention.second_purchase_curve(
        read_trimmed_purchases(spark, data_dir, rules)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Compute retention and cumulative revenue per customer for each monthly cohort."""
    return retention.cohort_retention(read_trimmed_purchases(spark, data_dir, rules))


def monthly_churn_flow(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Count active, new, reactivated and churned customers per month."""
    return retention.monthly_churn_flow(
        read_trimmed_purchases(spark, data_dir, rules), rules
    )


def repurchase_intervals(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the days until a customer's next purchase, per product type."""
    return retention.repurchase_intervals(
        read_trimmed_purchases(spark, data_dir, rules), rules
    )


def product_transitions(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Count transitions between the product types of consecutive purchases."""
    return journeys.product_transitions(read_trimmed_purchases(spark, data_dir, rules))


def target_group_conversion(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the target group conversion rate and time to conversion per first product."""
    return journeys.target_group_conversion(
        read_trimmed_purchases(spark, data_dir, rules), rules
    )


def journey_conversion_odds(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Compute, per product, the probability that a journey containing it eventually converts to a target group."""
    return journeys.journey_conversion_odds(
        read_trimmed_purchases(spark, data_dir, rules), rules
    )


def frequent_journey_patterns(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Find sequential patterns of up to five product types with a support of at least 1 percent of customers."""
    return journeys.frequent_journey_patterns(
        read_trimmed_purchases(spark, data_dir, rules)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group emails that belong to the same person, based on shared order ids."""
    return identity.customer_identity_groups(read_clean_purchases(spark, data_dir))


def email_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email pairs at edit distance 1."""
    return identity.email_typo_pairs(read_clean_purchases(spark, data_dir))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment quartiles and the outlier threshold, per month and overall."""
    return estimates.approx_payment_quantiles(read_clean_purchases(spark, data_dir))


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Compute RFM scores from approximate quartile edges."""
    return estimates.approx_rfm_scores(
        rfm.customer_metrics(read_trimmed_purchases(spark, data_dir, rules))
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers per product from stored monthly sketches."""
    store = TableStore.temporary(spark)
    store.commit(
        {
            "buyer_sketches": replace(
                estimates.monthly_buyer_sketches(read_clean_purchases(spark, data_dir))
            )
        }
    )
    return estimates.approx_distinct_buyers(store.read("buyer_sketches"))
