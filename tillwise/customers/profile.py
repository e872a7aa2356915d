"""The customer profile and the marketing reports derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    grouping,
    lit,
    when,
    xxhash64,
)

from tillwise.config import DEFAULT_RULES, CustomerRules
from tillwise.customers import measures
from tillwise.customers.journeys import JOURNEY_COLUMNS, product_sequence
from tillwise.customers.rfm import (
    score_customers,
    with_value_metrics,
    rfm_segments,
    snapshot_date,
)
from tillwise.functions.dates import days
from tillwise.functions.numbers import sum_money, safe_divide
from tillwise.functions.text import (
    in_product_groups,
    is_email_address,
    normalize_buyer_email,
)
from tillwise.operators.joins import lookup_join, merge_join
from tillwise.operators.ordering import SlicedOrder
from tillwise.operators.top import top_n_per_group
from tillwise.session import materialize, run_concurrently

SCORE_COLUMNS = (
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "rfm_segment",
)
VALUE_COLUMNS = (
    "churn_flag",
    "aov",
    "frequency_count",
    "expected_lifespan_years",
    "clv",
)
PROFILE_COLUMNS = ("email", *SCORE_COLUMNS, *VALUE_COLUMNS, *JOURNEY_COLUMNS)


def customer_profile(
    trimmed_df: DataFrame,
    rules: CustomerRules = DEFAULT_RULES,
    drawn: DataFrame | None = None,
) -> DataFrame:
    """Return one row per customer with RFM scores, segment, churn flag, lifetime value, journey and personal details.

    ``trimmed_df`` is scanned several times, so it should be derived from materialized clean purchases. Passing the
    sample from ``get_sampled_purchases`` as ``drawn`` saves two of those scans. Scoring runs as a series of small jobs
    that leave most cores idle, so the product sequences are computed concurrently.
    """
    tasks = [
        lambda: compact_customer_profile(trimmed_df, rules, drawn=drawn),
        lambda: product_sequence(trimmed_df, rules.sequence_separator, True, drawn),
    ]
    joined_df = join_customer_details(*run_concurrently([trimmed_df], tasks))
    # Derive the segment and value columns after the join to keep them out of its shuffle.
    return with_value_metrics(rfm_segments(joined_df, rules), rules).select(
        *PROFILE_COLUMNS
    )


def compact_customer_profile(
    trimmed_df: DataFrame,
    rules: CustomerRules = DEFAULT_RULES,
    detail_cols: Sequence[str] = measures.DETAIL_COLUMNS,
    drawn: DataFrame | None = None,
) -> DataFrame:
    """Build the profile from a single aggregation, with only the given ``detail_cols`` and no product sequence."""
    aggregates = measures.detail_aggregates(rules)
    # Only target groups matter, so null out the other group names to reduce shuffle size.
    product_group = col("product_group")
    if "bought_target_group" in detail_cols:
        trimmed_df = trimmed_df.withColumn(
            "product_group",
            when(in_product_groups(product_group, rules.target_groups), product_group),
        )
    return score_customers(
        trimmed_df, rules, also=[aggregates[name] for name in detail_cols], drawn=drawn
    )


def join_customer_details(scored_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Left join customer details one-to-one on email, skipping columns already in ``scored_df``."""
    existing_cols = set(scored_df.columns) - {"email"}
    return merge_join(scored_df, details_df.drop(*existing_cols), "email", "left")


def segment_summary(profile_df: DataFrame) -> DataFrame:
    """Summarize customers, revenue, churn rate and lifetime value per segment, overall (``all``) and by ``country``."""
    summary_df = profile_df.groupingSets(
        [["rfm_segment"], ["rfm_segment", "country"]], "rfm_segment", "country"
    ).agg(
        when(grouping("country") == 1, "all").otherwise("country").alias("scope"),
        count("*").alias("customers"),
        sum_money("monetary").alias("revenue"),
        avg("churn_flag").alias("churn_rate"),
        avg("bought_target_group").alias("target_group_rate"),
        F.sum("clv").alias("total_clv"),
        avg("clv").alias("mean_clv"),
    )
    customer_share = col("customers") / F.sum("customers").over(
        Window.partitionBy("scope", "country")
    )
    return summary_df.select(
        "scope",
        "country",
        "rfm_segment",
        "customers",
        customer_share.alias("customer_share"),
        "revenue",
        "churn_rate",
        "target_group_rate",
        "total_clv",
        "mean_clv",
    )


def segment_payment_status(
    trimmed_df: DataFrame, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Break down segment revenue by payment status, showing the impact of including unpaid purchases in the scores."""
    spending_df = trimmed_df.groupBy("email", "payment_status").agg(
        count("*").alias("rows"), F.sum("amount").alias("spent")
    )
    segments_df = score_customers(trimmed_df, rules).select("email", "rfm_segment")
    status_totals_df = (
        lookup_join(spending_df, segments_df, ["email"])
        .groupBy("rfm_segment", "payment_status")
        .agg(
            count("*").alias("customers"),
            F.sum("rows").alias("purchases"),
            sum_money("spent").alias("revenue"),
        )
    )
    segment_revenue = F.sum("revenue").over(Window.partitionBy("rfm_segment"))
    return status_totals_df.withColumn(
        "revenue_share", safe_divide(col("revenue"), segment_revenue)
    )


def winback_list(profile_df: DataFrame, limit_per_country: int = 100) -> DataFrame:
    """Return each country's highest-spending churned customers that have a valid email address."""
    candidates_df = profile_df.filter(
        (col("churn_flag") == 1)
        & (col("monetary") > 0)
        & is_email_address(col("email"))
    )
    sort_order = [col("monetary").desc(), "recency", "email"]
    return top_n_per_group(
        candidates_df, ["country"], sort_order, limit_per_country, "list_rank"
    ).select(
        "country",
        "list_rank",
        "email",
        "first_name",
        "last_name",
        "rfm_segment",
        "recency",
        "monetary",
        "clv",
        "bought_target_group",
    )


def campaign_holdout_sample(
    segments_df: DataFrame, percent: int = 10, seed: int = 42
) -> DataFrame:
    """Assign exactly ``percent`` percent of each segment's emails, rounded up, to the ``holdout`` arm of a campaign.

    Customers are selected in the order of a seeded hash of their email, so the sample is unbiased and reproducible on
    any cluster.
    """
    hashed_df = materialize(
        segments_df.filter(is_email_address(col("email"))).select(
            "email",
            "rfm_segment",
            xxhash64(lit(seed).cast("long"), "email").alias("draw"),
        )
    )
    ranked_df = SlicedOrder.of(
        hashed_df, ["rfm_segment"], ["draw", "email"]
    ).row_number(hashed_df, "turn")
    segment_sizes_df = hashed_df.groupBy("rfm_segment").agg(
        count("*").alias("segment_size")
    )
    is_holdout = (col("turn") - 1) * 100 < col("segment_size") * percent
    return lookup_join(ranked_df, segment_sizes_df, ["rfm_segment"]).select(
        "email",
        "rfm_segment",
        when(is_holdout, "holdout").otherwise("campaign").alias("arm"),
    )


def customer_cross_channel(
    scored_df: DataFrame, orders_df: DataFrame, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Full outer join CRM customers and shop buyers on email.

    ``still_buying`` flags customers who are marked as churned in the CRM but are still active in the shop.
    """
    crm_df = materialize(
        scored_df.select("email", "rfm_segment", "churn_flag", "last_purchase_date")
    )
    active_after = snapshot_date(crm_df) - days(rules.silent_days)
    shop_df = (
        orders_df.filter(col("created_at").isNotNull() & col("cancelled_at").isNull())
        .groupBy(normalize_buyer_email(col("customer_email")).alias("email"))
        .agg(
            count("*").alias("shop_orders"),
            F.max("created_at").alias("last_shop_order"),
        )
    )
    in_crm = col("rfm_segment").isNotNull()
    in_shop = col("shop_orders").isNotNull()
    still_buying = (col("churn_flag") == 1) & (col("last_shop_order") > active_after)
    return (
        merge_join(crm_df, shop_df, "email", "full")
        .filter(col("email") != "")
        .select(
            "email",
            when(in_crm & in_shop, "both")
            .when(in_crm, "crm")
            .otherwise("shop")
            .alias("channel"),
            "rfm_segment",
            "churn_flag",
            col("last_purchase_date").alias("last_crm_purchase"),
            coalesce("shop_orders", lit(0)).alias("shop_orders"),
            "last_shop_order",
            coalesce(still_buying, lit(False)).alias("still_buying"),
        )
    )
