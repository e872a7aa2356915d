"""Per-customer churn probability and expected revenue over a forecast horizon.

Both models are trained on historical snapshots. Features are computed as of earlier forecast origins, and labels come
from the horizon that follows each origin, all of which is known by the cutoff. Two origins fall just before the cutoff;
a third falls a year before it to capture seasonality.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    log1p,
    to_date,
    when,
)

from tillwise.config import DEFAULT_RULES, CustomerRules
from tillwise.customers.cleaning import aggregate_by_customer
from tillwise.functions.dates import timestamp_ntz_literal, whole_days_between
from tillwise.functions.numbers import sum_money, safe_divide
from tillwise.functions.scoring import churn_flag
from tillwise.models.regression import fit_poisson_regression, fit_logistic_regression
from tillwise.session import materialize, run_concurrently

TRAINING_HORIZONS = 2
YEAR_DAYS = 365

# Smoothing prior: a customer's spend per visit is blended with this many pseudo-visits at the overall average.
PRIOR_VISITS = 20


def build_customer_histories(
    clean: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return one row per ``origin`` and existing customer, with past activity and outcomes over the next horizon.

    Activity is counted in visits (days with a purchase), so a shared account cannot dominate the training data.
    """
    origins = [
        cutoff - timedelta(horizon_days * lag) for lag in range(TRAINING_HORIZONS + 1)
    ]
    origins = sorted(
        {*origins, cutoff - timedelta(YEAR_DAYS * math.ceil(horizon_days / YEAR_DAYS))}
    )
    purchases = clean.filter(
        col("purchased_at") < timestamp_ntz_literal(cutoff + timedelta(horizon_days))
    )
    histories = aggregate_by_customer(
        purchases, lambda df: _build_histories_at_origins(df, origins, horizon_days)
    )
    in_season = datediff(lit(cutoff), "origin") % YEAR_DAYS == 0
    return histories.filter(col("visits") > 0).withColumn("in_season", in_season)


def churn_prediction(
    clean: DataFrame, cutoff: date, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Predict each customer's probability of making no purchase within the churn threshold after ``cutoff``.

    The result also includes the actual outcome (``churned``) and the rule-based baseline (``rule_flag``).
    """
    training, current = _split_at_cutoff(
        build_customer_histories(clean, cutoff, rules.churn_days), cutoff
    )
    return current.select(
        "email",
        _churn_label().alias("churned"),
        churn_flag(
            whole_days_between(col("last_purchase"), timestamp_ntz_literal(cutoff)),
            rules,
        ).alias("rule_flag"),
        _churn_probability(training),
    )


def clv_forecast(clean: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Forecast each customer's revenue over the horizon after ``cutoff`` as expected visits times spend per visit."""
    training, current = _split_at_cutoff(
        build_customer_histories(clean, cutoff, horizon_days), cutoff
    )
    return current.select(
        "email",
        "past_revenue",
        col("next_revenue").alias("actual_revenue"),
        _predicted_revenue(training, current, horizon_days),
    )


def customer_outlook(
    clean: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict churn and revenue for each customer seen before ``cutoff``, which may be at the very end of the data."""
    past_purchases = clean.filter(col("purchased_at") < timestamp_ntz_literal(cutoff))
    training, current = _split_at_cutoff(
        build_customer_histories(past_purchases, cutoff, horizon_days), cutoff
    )
    fit_tasks = [
        lambda: _churn_probability(training),
        lambda: _predicted_revenue(training, current, horizon_days),
    ]
    return current.select(
        col("origin").alias("cutoff"), "email", *run_concurrently([training], fit_tasks)
    )


def _build_histories_at_origins(
    purchases: DataFrame, origins: list[date], horizon_days: int
) -> DataFrame:
    visits = (
        purchases.groupBy("email", to_date("purchased_at").alias("day"))
        .agg(
            F.sum("amount").alias("amount"), F.max("purchased_at").alias("purchased_at")
        )
        .withColumn("origin", explode(lit(origins)))
        .withColumn("ago", datediff("origin", "day"))
    )
    days_ago = col("ago")
    is_past = days_ago > 0
    in_horizon = days_ago.between(1 - horizon_days, 0)
    return visits.groupBy("origin", "email").agg(
        count_if(is_past).alias("visits"),
        count_if(days_ago.between(1, 90)).alias("visits_in_quarter"),
        count_if(days_ago.between(1, 365)).alias("visits_in_year"),
        F.min(when(is_past, days_ago)).alias("days_silent"),
        F.max(days_ago).alias("days_known"),
        F.max(when(is_past, col("purchased_at"))).alias("last_purchase"),
        sum_money(when(is_past, col("amount"))).alias("past_revenue"),
        count_if(in_horizon).alias("next_visits"),
        sum_money(when(in_horizon, col("amount"))).alias("next_revenue"),
    )


def _churn_label() -> Column:
    return (col("next_visits") == 0).cast("int")


def _churn_probability(training: DataFrame) -> Column:
    return fit_logistic_regression(training, _feature_columns(), _churn_label()).alias(
        "churn_probability"
    )


def _predicted_revenue(
    training: DataFrame, current: DataFrame, horizon_days: int
) -> Column:
    visits = least(
        fit_poisson_regression(training, _feature_columns(), col("next_visits")),
        lit(horizon_days),
    )
    return greatest(
        visits * _estimate_spend_per_visit(training, current), lit(0.0)
    ).alias("predicted_revenue")


def _estimate_spend_per_visit(training: DataFrame, current: DataFrame) -> Column:
    """Return the mean spend per visit of returning customers, adjusted by the customer's past deviation from average.

    First purchases are cheaper than later ones, so a customer's own average alone would underestimate future spend.
    """

    def mean_per_visit(
        df: DataFrame, revenue_col: str, visits_col: str
    ) -> float | None:
        mean = df.agg(
            avg(safe_divide(col(revenue_col), col(visits_col)).cast("decimal(28,4)"))
        ).first()[0]
        return None if mean is None else float(mean)

    past_mean = mean_per_visit(current, "past_revenue", "visits") or 0.0
    returning_mean = (
        mean_per_visit(training, "next_revenue", "next_visits") or past_mean
    )
    return returning_mean + (col("past_revenue") - past_mean * col("visits")) / (
        col("visits") + PRIOR_VISITS
    )


def _split_at_cutoff(histories: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    histories = materialize(histories)
    return histories.filter(col("origin") < cutoff), histories.filter(
        col("origin") == cutoff
    )


def _feature_columns() -> list[Column]:
    visits = col("visits")
    recency = col("days_silent")
    tenure = col("days_known")
    # Visits expected since the last purchase, given the customer's historical visit rate.
    missed_visits = recency * visits / (tenure - recency + 60)
    counts = (
        visits,
        col("visits_in_quarter"),
        col("visits_in_year"),
        recency,
        tenure,
        missed_visits,
    )
    flags = (flag.cast("double") for flag in (visits == 1, col("in_season")))
    return [*map(log1p, counts), least(missed_visits, lit(10.0)), *flags]
