"""What prices and launches do to sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    to_date,
    var_pop,
    zeroifnull,
)

from tillwise.config import DEFAULT_PERIOD, ReportingPeriod
from tillwise.dashboard.sales import new_variants, filter_unambiguous_variants
from tillwise.functions.dates import timestamp_ntz_literal
from tillwise.functions.numbers import safe_divide, sum_doubles
from tillwise.operators.joins import broadcast_if_small, lookup_join, merge_join
from tillwise.session import materialize
from tillwise.shop.catalog import explode_variants

MIN_PRICE_PAID = 0.01
MIN_PRICE_VARIATION = 1e-6

CATEGORY_KEY = ("product_type", "currency")
LAUNCH_KEY = ("product_id", *CATEGORY_KEY, "launched_on")


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Per product type, the slope of log quantity on the log price paid; null where prices hardly varied.

    Both are centred within each SKU and currency, so only price changes of one and the same offer count.
    """
    offers = (
        sales.filter((col("quantity") > 0) & (col("net") >= MIN_PRICE_PAID))
        .withColumns({"x": log(col("net") / col("quantity")), "y": log("quantity")})
        .groupBy("product_type", "sku", "currency")
        .agg(
            count("*").alias("lines"),
            (count("*") * var_pop("x")).alias("sxx"),
            (count("*") * covar_pop("x", "y")).alias("sxy"),
        )
    )
    return offers.groupBy("product_type").agg(
        F.sum("lines").alias("observations"),
        count_distinct("sku").alias("skus"),
        F.when(F.sum("sxx") >= MIN_PRICE_VARIATION, F.sum("sxy") / F.sum("sxx")).alias(
            "elasticity"
        ),
    )


def launch_cannibalization(
    lines: DataFrame,
    products: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
    window_days: int = 56,
) -> DataFrame:
    """Split each launch's net revenue into what it took from older products of its type and what is additional.

    The type's older products are compared over ``window_days`` before and after the launch, and the older products of
    all other types show how general demand changed meanwhile. ``lines`` should reach back before the period.

    ``displacement_rate`` is their shortfall per unit of new revenue, kept between 0 and 1, and should be read with its
    ``rate_std_error``. Launches that overlap cannot be told apart, and ``own_share`` is this one's part of the type's
    new revenue. There is no estimate, and so null, without sales to compare with or if fading launches hide this one.
    """
    daily = _daily_revenue(lines.withColumn("is_shown", lit(True)), products, period)
    older = daily.filter(col("product_id").isNull())
    market = older.groupBy("currency", "day").agg(
        F.sum("net").alias("market"), F.sum("squares").alias("market_squares")
    )
    days = lookup_join(
        _daily_category_revenue(daily, -window_days, window_days),
        market,
        ["currency", "day"],
        "left",
    )

    def others(total: str, own: str, when: Column) -> Column:
        return bround(sum_doubles(F.when(when, col(total) - zeroifnull(own))), 4)

    is_after = col("day") >= col("launched_on")
    return _estimate_cannibalization(
        daily,
        days,
        is_treated=is_after,
        scale=[others("market", "older", when) for when in (is_after, ~is_after)],
        scale_squares=[
            others("market_squares", "older_squares", when)
            for when in (is_after, ~is_after)
        ],
        window_days=window_days,
    )


def launch_trial_effects(
    lines: DataFrame,
    products: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
    window_days: int = 56,
    holdout_tag: str = "holdout",
    holdout_share: float = 0.5,
) -> DataFrame:
    """The columns of ``launch_cannibalization``, measured by experiment instead of over time.

    A random ``holdout_share`` of visitors is never shown the launches, and their orders carry ``holdout_tag`` in the
    ``tags`` of ``lines``. What they spend on a type's older products is what the others would have spent.
    """
    is_shown = ~coalesce(array_contains("tags", holdout_tag), lit(False))
    daily = _daily_revenue(lines.withColumn("is_shown", is_shown), products, period)
    shares = [lit(1 - holdout_share), lit(holdout_share)]
    days = _daily_category_revenue(daily, 0, window_days)
    return _estimate_cannibalization(
        daily, days, col("is_shown"), shares, [lit(0)] * 2, window_days
    )


def _daily_revenue(
    lines: DataFrame, products: DataFrame, period: ReportingPeriod
) -> DataFrame:
    """Revenue and its sum of squares per day and launch. A shelf's older products count as one, with a null id."""
    new = new_variants(products, period.as_of)
    older = explode_variants(
        products.filter(
            col("published_at")
            < timestamp_ntz_literal(period.as_of.replace(month=1, day=1))
        )
    )
    # A SKU that a launch has taken over is new.
    older_skus = merge_join(
        filter_unambiguous_variants(older),
        new.select("sku").distinct(),
        "sku",
        "left_anti",
    )
    launched_on = to_date("published_at").alias("launched_on")
    new_skus = filter_unambiguous_variants(new).select(
        "sku", "product_type", "product_id", launched_on
    )
    skus = new_skus.unionByName(
        older_skus.select("sku", "product_type"), allowMissingColumns=True
    )
    return materialize(
        lookup_join(lines, broadcast_if_small(skus), ["sku"])
        .groupBy(*LAUNCH_KEY, "is_shown", to_date("created_at").alias("day"))
        .agg(F.sum("net").alias("net"), F.sum(col("net") ** 2).alias("squares"))
    )


def _daily_category_revenue(daily: DataFrame, first: int, end: int) -> DataFrame:
    """For each date on which a shelf had a launch, its ``older`` and ``new`` revenue on the days around it."""
    is_older = col("product_id").isNull()
    shelves = daily.groupBy(*CATEGORY_KEY, "day", "is_shown").agg(
        F.sum(F.when(is_older, col("net"))).alias("older"),
        F.sum(F.when(is_older, col("squares"))).alias("older_squares"),
        F.sum(F.when(~is_older, col("net"))).alias("new"),
    )
    around = explode(
        sequence(date_add("launched_on", first), date_add("launched_on", end - 1))
    )
    windows = (
        daily.filter(~is_older)
        .select(*CATEGORY_KEY, "launched_on")
        .distinct()
        .withColumn("day", around)
    )
    return lookup_join(windows, shelves, [*CATEGORY_KEY, "day"], "left")


def _estimate_cannibalization(
    daily: DataFrame,
    days: DataFrame,
    is_treated: Column,
    scale: list[Column],
    scale_squares: list[Column],
    window_days: int,
) -> DataFrame:
    """Set each launch's treated ``days`` against the others, which the ratio of the two ``scale`` makes comparable.

    Lines are taken to arrive at random, so the variance of a sum is the sum of its squares.
    """

    def treated(name: str) -> Column:
        return sum_doubles(F.when(is_treated, col(name)))

    def untreated(name: str) -> Column:
        return sum_doubles(F.when(~is_treated, col(name)))

    growth = F.when(
        (scale[0] > 0) & (scale[1] > 0) & (untreated("older") > 0), scale[0] / scale[1]
    )
    growth_noise = sum(
        safe_divide(squares, total**2) for total, squares in zip(scale, scale_squares)
    )
    baseline_variance = (
        untreated("older_squares") + untreated("older") ** 2 * growth_noise
    )
    variance = treated("older_squares") + growth**2 * baseline_variance
    compared = days.groupBy(*CATEGORY_KEY, "launched_on").agg(
        (growth * untreated("older") - treated("older")).alias("shortfall"),
        (treated("new") - growth * untreated("new")).alias("gain"),
        treated("new").alias("new"),
        sqrt(variance).alias("noise"),
    )
    is_early = datediff("day", "launched_on").between(0, window_days - 1)
    launches = (
        daily.filter(col("product_id").isNotNull())
        .groupBy(*LAUNCH_KEY)
        .agg(
            F.sum("net").alias("net_revenue"),
            sum_doubles(F.when(is_early, col("net"))).alias("own"),
        )
    )
    is_estimable = (col("own") >= MIN_PRICE_PAID) & (col("gain") >= col("own") / 2)
    rate = F.when(
        is_estimable,
        least(greatest(col("shortfall") / col("gain"), lit(0.0)), lit(1.0)),
    )
    return lookup_join(launches, compared, [*CATEGORY_KEY, "launched_on"]).select(
        *LAUNCH_KEY,
        "net_revenue",
        rate.alias("displacement_rate"),
        F.when(is_estimable, col("noise") / col("gain")).alias("rate_std_error"),
        safe_divide(col("own"), col("new")).alias("own_share"),
        (rate * col("net_revenue")).alias("cannibalized_revenue"),
        ((1 - rate) * col("net_revenue")).alias("incremental_revenue"),
    )
