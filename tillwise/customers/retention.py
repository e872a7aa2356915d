"""Retention and churn analysis over time, with backtests of the churn rule and the RFM segments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    months_between,
    product,
    sequence,
    struct,
    to_date,
    when,
    year,
)

from tillwise.config import DEFAULT_RULES, CustomerRules
from tillwise.customers.cleaning import (
    PURCHASE_SORT_COLUMNS,
    compute_outlier_threshold,
    trim_outliers,
)
from tillwise.customers.rfm import score_customers
from tillwise.functions.dates import (
    days,
    timestamp_ntz_literal,
    month_start,
    whole_days_between,
    within,
)
from tillwise.functions.numbers import sum_money, safe_divide
from tillwise.operators.joins import lookup_join, merge_join
from tillwise.operators.quantiles import exact_quantiles
from tillwise.session import materialize

ABSENT_SEGMENT = "Absent"


def cohort_retention(trimmed_df: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per customer, by first-purchase month and months since then."""
    monthly_df = trimmed_df.groupBy(
        "email", month_start(col("purchased_at")).alias("month")
    ).agg(F.sum("amount").alias("amount"))
    cohort_months_df = (
        monthly_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("email"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"), sum_money("amount").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    cohort_size = first("active_customers").over(cohort_window)
    return cohort_months_df.select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
        safe_divide(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def monthly_churn_flow(
    trimmed_df: DataFrame, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Count active customers at the start and end of each month, along with new, reactivated and churned customers.

    A customer is active while their latest purchase is within the churn threshold. This depends only on their last
    purchase of each month, so the window runs over monthly aggregates rather than individual purchases.
    """
    month = col("month")
    active_until = (
        F.max("purchased_at") + days(rules.silent_days) - expr("INTERVAL 1 MICROSECOND")
    )
    monthly_df = trimmed_df.groupBy(
        "email", month_start(col("purchased_at")).alias("month")
    ).agg(month_start(active_until).alias("lapses_in"))
    customer_window = Window.partitionBy("email").orderBy("month")
    monthly_df = monthly_df.withColumns(
        {
            "earlier_lapse": lag("lapses_in").over(customer_window),
            "next_month": lead("month").over(customer_window),
        }
    )

    # Expand each purchase month to one row per month, up to the earlier of the churn month and next purchase month.
    report_month = col("month_start")
    active_at_month_end = col("lapses_in") > month
    exploded_df = monthly_df.withColumn(
        "month_start", explode(_month_range(month, least("lapses_in", "next_month")))
    )
    flows_df = exploded_df.groupBy("month_start").agg(
        count_if(report_month > month).alias("active_start"),
        count_if(
            (report_month == month)
            & active_at_month_end
            & col("earlier_lapse").isNull()
        ).alias("new_customers"),
        count_if(
            (report_month == month)
            & active_at_month_end
            & (col("earlier_lapse") < month)
        ).alias("reactivated"),
        count_if(
            (report_month < col("lapses_in"))
            & ~report_month.eqNullSafe(col("next_month"))
        ).alias("active_end"),
        F.max(month).alias("latest_purchase_month"),
    )
    flows_df = materialize(flows_df)
    calendar_df = flows_df.agg(
        _month_range(F.min(report_month), F.max("latest_purchase_month")).alias(
            "months"
        )
    )
    churned = (
        col("active_start")
        + col("new_customers")
        + col("reactivated")
        - col("active_end")
    )
    return (
        calendar_df.select(explode("months").alias("month_start"))
        .join(flows_df, "month_start", "left")
        .fillna(0)
        .select(
            "month_start",
            "active_start",
            "new_customers",
            "reactivated",
            churned.alias("churned"),
            "active_end",
            safe_divide(churned, col("active_start")).alias("churn_rate"),
        )
    )


def repurchase_intervals(
    trimmed_df: DataFrame, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the days between consecutive visits, grouped by the last product type bought in the earlier visit.

    A visit is all of a customer's purchases on one date, so even a shared account has at most one row per day in its
    window partition.
    """
    visits_df = trimmed_df.groupBy("email", to_date("purchased_at").alias("day")).agg(
        max_by("product_type", struct(*PURCHASE_SORT_COLUMNS)).alias("product_type")
    )
    next_visit_date = lead("day").over(Window.partitionBy("email").orderBy("day"))
    intervals_df = materialize(
        visits_df.select("product_type", datediff(next_visit_date, "day").alias("gap"))
    )
    stats_df = intervals_df.groupBy("product_type").agg(
        count("*").alias("visits"),
        count("gap").alias("followed_visits"),
        avg("gap").alias("mean_days"),
        avg((col("gap") > rules.churn_days).cast("int")).alias("share_over"),
    )
    quantiles_df = (
        exact_quantiles(intervals_df, "gap", [0.5, 0.9], ["product_type"])
        .groupBy("product_type")
        .agg(
            min_by("quantile", "fraction").alias("median_days"),
            max_by("quantile", "fraction").alias("p90_days"),
        )
    )
    return lookup_join(stats_df, quantiles_df, ["product_type"], "left").select(
        "product_type",
        "visits",
        "followed_visits",
        "mean_days",
        "median_days",
        "p90_days",
        col("share_over").alias(f"share_over_{rules.churn_days}"),
    )


def segment_migration(
    clean_df: DataFrame, cutoffs: Sequence[date], rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Count customer transitions between segments for each pair of consecutive cutoffs.

    Each cutoff is scored point-in-time from earlier purchases only, with its own outlier threshold, snapshot date and
    bin edges. All cutoffs share the same scans, and purchases are replicated per cutoff only after they are shuffled.
    """
    cutoffs = sorted(set(cutoffs))
    if len(cutoffs) < 2:
        raise ValueError("customers can only move between two or more cut-offs")

    def explode_by_cutoff(df: DataFrame) -> DataFrame:
        return df.withColumn("cutoff", explode(lit(cutoffs))).filter(
            to_date("purchased_at") < col("cutoff")
        )

    outlier_threshold = compute_outlier_threshold(
        explode_by_cutoff(clean_df), rules, ["cutoff"]
    )
    segments_df = score_customers(
        clean_df,
        rules,
        ["cutoff"],
        into_bases=lambda df: trim_outliers(
            explode_by_cutoff(df), limit=outlier_threshold
        ),
    )

    def get_segment_at(cutoff: date) -> Column:
        return coalesce(
            F.max(when(col("cutoff") == cutoff, col("rfm_segment"))),
            lit(ABSENT_SEGMENT),
        )

    transition_structs = [
        struct(
            lit(to_cutoff).alias("cutoff"),
            get_segment_at(from_cutoff).alias("from_segment"),
            get_segment_at(to_cutoff).alias("to_segment"),
        )
        for from_cutoff, to_cutoff in zip(cutoffs, cutoffs[1:])
    ]
    # Repartition first: ranking spreads a customer's cutoffs across tasks, so partial aggregation would merge nothing.
    transitions_df = (
        segments_df.repartition("email")
        .groupBy("email")
        .agg(array(*transition_structs).alias("steps"))
        .select(inline("steps"))
        .filter(
            (col("from_segment") != ABSENT_SEGMENT)
            | (col("to_segment") != ABSENT_SEGMENT)
        )
        .groupBy("cutoff", "from_segment", "to_segment")
        .agg(count("*").alias("customers"))
    )
    from_segment_window = Window.partitionBy("cutoff", "from_segment")
    return transitions_df.withColumn(
        "from_share", col("customers") / F.sum("customers").over(from_segment_window)
    )


def churn_rule_backtest(
    clean_df: DataFrame, cutoff: date, end: date, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Compare segments, churn flags and lifetime values as of ``cutoff`` with actual purchases until ``end``."""
    history_df = clean_df.filter(col("purchased_at") < timestamp_ntz_literal(cutoff))
    scored_df = score_customers(trim_outliers(history_df, rules), rules)
    actuals_df = (
        clean_df.filter(within(col("purchased_at"), cutoff, end))
        .groupBy("email")
        .agg(F.sum("amount").alias("spent"))
    )
    customer_count = count("*")
    returned_count = count("spent")
    revenue = sum_money("spent")
    return (
        merge_join(scored_df, actuals_df, "email", "left")
        .groupBy("rfm_segment", "churn_flag")
        .agg(
            customer_count.alias("customers"),
            returned_count.alias("returned"),
            (returned_count / customer_count).alias("return_rate"),
            avg("clv").alias("mean_clv"),
            revenue.alias("later_revenue"),
            safe_divide(revenue, customer_count).alias("mean_later_revenue"),
        )
    )


def churn_threshold_backtest(
    clean_df: DataFrame,
    cutoff: date,
    end: date,
    thresholds: Sequence[int] = (30, 60, 90, 120, 180, 270, 365),
) -> DataFrame:
    """Evaluate how well each churn threshold, applied at ``cutoff``, predicts no further purchases before ``end``.

    ``precision`` is the share of flagged customers who actually churned, ``recall`` is the share of churned customers
    who were flagged, and ``revenue_of_flagged`` is the amount flagged customers spent between ``cutoff`` and ``end``.
    """
    purchased_at = col("purchased_at")
    customers_df = (
        clean_df.filter(purchased_at < timestamp_ntz_literal(end))
        .groupBy("email")
        .agg(
            F.max(
                when(purchased_at < timestamp_ntz_literal(cutoff), purchased_at)
            ).alias("last_purchase"),
            F.sum(
                when(purchased_at >= timestamp_ntz_literal(cutoff), col("amount"))
            ).alias("spent"),
        )
        .filter(col("last_purchase").isNotNull())
    )
    is_flagged = whole_days_between(
        col("last_purchase"), timestamp_ntz_literal(cutoff)
    ) > col("threshold_days")
    is_churned = col("spent").isNull()
    true_positives = count_if(is_flagged & is_churned)
    return (
        customers_df.withColumn("threshold_days", explode(lit(list(thresholds))))
        .groupBy("threshold_days")
        .agg(
            count("*").alias("customers"),
            count_if(is_flagged).alias("flagged"),
            safe_divide(true_positives, count_if(is_flagged)).alias("precision"),
            safe_divide(true_positives, count_if(is_churned)).alias("recall"),
            sum_money(when(is_flagged, col("spent"))).alias("revenue_of_flagged"),
        )
    )


def second_purchase_curve(trimmed_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier cumulative repurchase rate of each yearly cohort by days since first purchase.

    Customers without a second purchase are right-censored at the last observed date. A simple average of the observed
    intervals would exclude them and make recent cohorts appear to repurchase sooner than they do.
    """
    visits_df = trimmed_df.select(
        "email", to_date("purchased_at").alias("day")
    ).distinct()
    customer_window = Window.partitionBy("email").orderBy("day")
    customers_df = materialize(
        visits_df.withColumn("next_day", lead("day").over(customer_window))
        .groupBy("email")
        .agg(
            F.min("day").alias("first"),
            F.min("next_day").alias("second"),
            F.max("day").alias("last"),
        )
        .drop("email")
    )
    censor_date = lit(customers_df.agg(F.max("last")).first()[0]).cast("date")
    event_counts_df = customers_df.groupBy(
        year("first").alias("cohort_year"),
        datediff(coalesce("second", censor_date), "first").alias("days"),
    ).agg(count("second").alias("returned"), count("*").alias("leaving"))

    cohort_window = Window.partitionBy("cohort_year").orderBy("days")
    at_risk_count = F.sum("leaving").over(
        Window.partitionBy("cohort_year").orderBy(col("days").desc())
    )
    return (
        event_counts_df.select(
            "cohort_year", "days", at_risk_count.alias("waiting"), "returned"
        )
        .filter(col("returned") > 0)
        .withColumn(
            "returned_share",
            1 - product(1 - col("returned") / col("waiting")).over(cohort_window),
        )
    )


def _month_range(start_month: Column, end_month: Column) -> Column:
    return sequence(start_month, end_month, expr("INTERVAL 1 MONTH"))
