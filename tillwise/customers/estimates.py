"""Single-pass approximations based on mergeable sketches, for cases where an exact result is not worth the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    substring,
    xxhash64,
)

from tillwise.customers.rfm import NUM_BINS
from tillwise.functions.dates import month_label
from tillwise.functions.scoring import quantile_bin

ALL_TIME = "all"

# Quantile sketches keep the rank error below 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# HyperLogLog sketches have 2 ** SKETCH_LG_CONFIG_K registers, which gives a standard error of about 0.8 percent.
SKETCH_LG_CONFIG_K = 14


def approx_payment_quantiles(
    clean_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate monthly and all-time payment quantiles, within a rank error of 0.0005."""
    periods_df = clean_df.select(
        explode(array(month_label(col("purchased_at")), lit(ALL_TIME))), "amount"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    stats_df = periods_df.groupBy(col("col").alias("period_label")).agg(
        count("*").alias("row_count"),
        F.min("amount").alias("least"),
        F.max("amount").alias("greatest"),
        percentile_approx(
            col("amount").cast("decimal(20,4)"), fractions, QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    # Clamp the estimate: the sketch uses floating point, which can push a very large amount outside the true range.
    estimate = least(greatest("value", "least"), "greatest").cast(
        clean_df.schema["amount"].dataType
    )
    return stats_df.select(
        "*", explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    ).select(
        "period_label", col("key").alias("pct"), "row_count", estimate.alias("estimate")
    )


def approx_rfm_scores(metrics_df: DataFrame) -> DataFrame:
    """Compute RFM scores from approximate quartile edges. Frequency is binned by value to avoid ranking customers."""
    metric_cols = ("recency", "frequency", "monetary")
    quartiles = [i / NUM_BINS for i in range(1, NUM_BINS)]
    bin_edges = metrics_df.agg(
        *(percentile_approx(name, quartiles, QUANTILE_ACCURACY) for name in metric_cols)
    ).first()
    r_bin, f_bin, m_bin = (
        quantile_bin(col(name), edges or [])
        for name, edges in zip(metric_cols, bin_edges)
    )
    return metrics_df.select(
        "email",
        *metric_cols,
        (NUM_BINS + 1 - r_bin).alias("r_score"),
        f_bin.alias("f_score"),
        m_bin.alias("m_score")
    )


def monthly_buyer_sketches(clean_df: DataFrame) -> DataFrame:
    """Return the purchase count and a HyperLogLog sketch of buyers per product and month, intended for storage."""
    # Hash the emails because the sketch ignores empty strings, and a blank email must still count as a buyer.
    return clean_df.groupBy(
        "product_name", month_label(col("purchased_at")).alias("month")
    ).agg(
        count("*").alias("purchase_count"),
        hll_sketch_agg(xxhash64("email"), SKETCH_LG_CONFIG_K).alias("buyers"),
    )


def approx_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers per product by merging the monthly sketches."""
    period_labels = array("month", substring("month", 1, 4), lit(ALL_TIME))
    return (
        sketches_df.withColumn("period_label", explode(period_labels))
        .groupBy("product_name", "period_label")
        .agg(
            F.sum("purchase_count").alias("purchase_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
        )
    )
