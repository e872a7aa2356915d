"""Forecasts of daily CRM revenue and product launch demand."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from tillwise.dashboard.measures import (
    in_launch_window,
    total_packs_sold,
    join_sales_totals,
)
from tillwise.functions.dates import timestamp_ntz_literal, within
from tillwise.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from tillwise.models.regression import fit_poisson_regression
from tillwise.session import collect_bounded, materialize

YEAR_DAYS = 52 * 7
LEVEL_DAYS = 4 * 7
LOOKBACK_DAYS = YEAR_DAYS + LEVEL_DAYS + 7

# Smoothing prior: last year's seasonal factor is shrunk towards 1 unless it is based on far more purchases than this.
SEASON_PRIOR_PURCHASES = 2000

OBSERVED_DAYS, FORECAST_END_DAY = 30, 90


def revenue_forecast(clean: DataFrame, cutoff: date, weeks: int = 4) -> DataFrame:
    """Forecast daily revenue per product type from ``cutoff``, alongside actuals and a naive baseline.

    Daily revenue for a single type is too noisy to extrapolate. Instead, the total purchase count across all types is
    forecast and multiplied by the type's revenue per purchase. That ratio is the median over the past year's weeks,
    which is robust to a few very large payments.
    """
    if not 1 <= weeks <= 52:
        raise ValueError(f"revenue is forecast for 1 to 52 weeks, not {weeks}")
    horizon_days = 7 * weeks
    # Days are offsets from the cutoff. Older purchases only show that a type exists, so they are clamped to one day.
    day = greatest(datediff("purchased_at", lit(cutoff)), lit(-LOOKBACK_DAYS)).alias(
        "day"
    )
    daily = materialize(
        clean.filter(
            col("purchased_at")
            < timestamp_ntz_literal(cutoff + timedelta(horizon_days))
        )
        .groupBy("product_type", day)
        .agg(F.count("*").alias("purchases"), sum_money("amount").alias("revenue"))
    )
    traffic = dict(
        collect_bounded(
            daily.filter("day < 0").groupBy("day").agg(F.sum("purchases")),
            LOOKBACK_DAYS,
        )
    )

    by_type = (
        daily.groupBy("product_type")
        .agg(
            F.min("day").alias("since"),
            map_from_entries(collect_list(struct("day", "revenue"))).alias("by_day"),
        )
        .filter(col("since") < 0)
        .withColumn("earning", _median_revenue_per_purchase(traffic))
    )
    return by_type.select(
        "*",
        posexplode(lit(_forecast_traffic(traffic, horizon_days))).alias(
            "day", "traffic"
        ),
    ).select(
        "product_type",
        date_add(lit(cutoff), "day").alias("forecast_date"),
        _revenue_on(col("day")).alias("actual_revenue"),
        _revenue_on(col("day") % 7 - 7).alias("naive_revenue"),
        greatest(col("traffic") * col("earning"), lit(0.0)).alias("predicted_revenue"),
    )


def launch_demand_forecast(
    sales: DataFrame, launches: DataFrame, start: date, end: date
) -> DataFrame:
    """Predict packs sold on days 30 to 89 from the first 30 days, for each launch from ``start`` until ``end``.

    The model is trained on launches before ``start``. Besides packs, its features are the order line count, since one
    bulk order says little about later demand, and the line count in the second half of the month, which captures how
    fast demand decays.
    """
    is_observed = in_launch_window(OBSERVED_DAYS)
    totals = sales.groupBy("product_id").agg(
        total_packs_sold(is_observed).alias("packs_30"),
        count_if(is_observed).alias("lines"),
        count_if(is_observed & ~in_launch_window(OBSERVED_DAYS // 2)).alias(
            "later_lines"
        ),
        total_packs_sold(in_launch_window(FORECAST_END_DAY) & ~is_observed).alias(
            "actual_packs"
        ),
    )
    published = launches.filter(
        col("published_at") < timestamp_ntz_literal(end)
    ).select("product_id", "published_at")
    launch_sales = materialize(
        join_sales_totals(published, totals, ["product_id"], totals.columns[1:])
    )
    features = [
        log1p(greatest(name, lit(0))) for name in ("packs_30", "lines", "later_lines")
    ]
    training = launch_sales.filter(col("published_at") < timestamp_ntz_literal(start))
    prediction = fit_poisson_regression(
        training, features, greatest("actual_packs", lit(0))
    )
    return launch_sales.filter(within(col("published_at"), start, end)).select(
        "product_id", "packs_30", "actual_packs", prediction.alias("predicted_packs")
    )


def _forecast_traffic(traffic: Mapping[int, int], horizon_days: int) -> list[float]:
    """Forecast daily purchase counts from the recent weekly level, weekday shares and last year's seasonal factor."""

    def total(start: int, end: int, step: int = 1) -> int:
        return sum(traffic.get(day, 0) for day in range(start, end, step))

    history_days = -min(traffic, default=-1)
    weekly_level = 7 * total(-LEVEL_DAYS, 0) / min(LEVEL_DAYS, max(history_days, 7))
    if history_days >= LOOKBACK_DAYS:
        before = total(-YEAR_DAYS - LEVEL_DAYS, -YEAR_DAYS)
        after = total(-YEAR_DAYS, horizon_days - YEAR_DAYS) * LEVEL_DAYS / horizon_days
        weekly_level *= (after + SEASON_PRIOR_PURCHASES) / (
            before + SEASON_PRIOR_PURCHASES
        )
    # Weight all weeks equally so that a one-day spike in purchases does not dominate the weekday shares.
    week_starts = [
        start for start in range(-YEAR_DAYS, 0, 7) if total(start, start + 7)
    ]
    shares = [
        sum(
            traffic.get(start + day, 0) / total(start, start + 7)
            for start in week_starts
        )
        for day in range(7)
    ]
    return [
        weekly_level * shares[day % 7] / max(len(week_starts), 1)
        for day in range(horizon_days)
    ]


def _median_revenue_per_purchase(traffic: Mapping[int, int]) -> Column:
    """Return the median ratio of a type's revenue to total purchases, over the past year's weeks with purchases."""
    week_totals = {
        start: sum(traffic.get(start + day, 0) for day in range(7))
        for start in range(-YEAR_DAYS, 0, 7)
    }
    active_weeks = [
        f"struct({start} AS first, {count}L AS purchases)"
        for start, count in week_totals.items()
        if count
    ]
    if not active_weeks:
        return lit(0.0)

    def revenue_per_purchase(week: Column) -> Column:
        return (
            sum(_revenue_on(week["first"] + day).cast("double") for day in range(7))
            / week["purchases"]
        )

    sorted_ratios = sort_array(
        transform(expr(f"array({', '.join(active_weeks)})"), revenue_per_purchase)
    )
    return (
        sorted_ratios[(len(active_weeks) - 1) // 2]
        + sorted_ratios[len(active_weeks) // 2]
    ) / 2


def _revenue_on(day: Column) -> Column:
    return coalesce(try_element_at("by_day", day), lit(0)).cast(MONEY_TOTAL_TYPE)
