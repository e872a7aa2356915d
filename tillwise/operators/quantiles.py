"""Exact quantiles without gathering a group's values in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, log1p, signum, struct

from tillwise.operators.joins import merge_join

BUCKETS_PER_LOG_UNIT = 1024


def magnitude_bucket(value: Column) -> Column:
    """A number that never falls as the value rises. Each band spans about a thousandth of its values' magnitude.

    All 38-digit decimals fit in 180,000 bands, however they are distributed.
    """
    number = value.cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * BUCKETS_PER_LOG_UNIT)


def exact_quantiles(
    df: DataFrame,
    value: str,
    fractions: Sequence[float | Fraction],
    by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Quantiles of a finite numeric column, interpolated linearly at the zero-based position ``fraction * (n - 1)``.

    Returns one row per fraction and group that has a non-null value: the ``by`` columns, ``fraction``,
    ``row_count``, ``quantile``, and the exact values ``lower`` and ``upper`` that it lies between. If rows stand for
    several equal ones, ``copies`` names the column that says for how many.

    The built-in ``percentile`` merges all of a group's distinct values in one task. Here equal values are counted
    first, the counts are added up per band of magnitude to find the bands in which the wanted positions fall, and
    only the distinct values of those bands are sorted. Positions are computed in integers, free of rounding error.
    """
    rows = F.sum(copies) if copies else count("*")
    counts = (
        df.filter(col(value).isNotNull()).groupBy(*by, value).agg(rows.alias("_copies"))
    )
    counts = counts.select(
        struct(*by, magnitude_bucket(col(value)).alias("_number")).alias("_band"),
        col(value).alias("_value"),
        "_copies",
    ).repartition("_band")

    ascending = (
        Window.partitionBy("_band", "fraction")
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = merge_join(
        counts, _find_quantile_buckets(counts, fractions, by), "_band"
    ).withColumn(
        "_rows_through", col("_rows_before") + F.sum("_copies").over(ascending)
    )
    bounds = candidates.groupBy(*by, "fraction", "row_count", "_weight").agg(
        expr("min(if(_rows_through > _low, _value, NULL)) AS lower"),
        expr("min(if(_rows_through > _high, _value, NULL)) AS upper"),
    )
    quantile = expr(
        "double(lower) + _weight * (double(upper) - double(lower)) AS quantile"
    )
    return bounds.select(*by, "fraction", "row_count", "lower", "upper", quantile)


def exact_median(df: DataFrame, value: str, by: Sequence[str], name: str) -> DataFrame:
    """One row per group with its exact median in the column ``name``."""
    return exact_quantiles(df, value, [0.5], by).select(
        *by, col("quantile").alias(name)
    )


def _find_quantile_buckets(
    counts: DataFrame, fractions: Sequence[float | Fraction], by: Sequence[str]
) -> DataFrame:
    """For each group and fraction, the one or two bands that hold its positions ``_low`` and ``_high``."""
    ratios = sorted(
        {Fraction(fraction).limit_denominator(1_000_000) for fraction in fractions}
    )
    if not ratios or ratios[0] < 0 or ratios[-1] > 1:
        raise ValueError(f"fractions must lie between 0 and 1, not {list(fractions)}")
    wanted = ", ".join(
        f"struct({ratio.numerator}L AS _over, {ratio.denominator}L AS _under)"
        for ratio in ratios
    )

    # Reading the same columns as the sort within the bands, this step shares its shuffle instead of counting again.
    sizes = counts.groupBy("_band").agg(
        F.sum("_copies").alias("_size"), F.min("_value").alias("_least")
    )
    sizes = sizes.withColumn("_group", col("_band").withField("_number", lit(0)))
    bands = Window.partitionBy("_group").orderBy("_least")
    located = sizes.select(
        "_band",
        "_size",
        (
            F.sum("_size").over(bands.rowsBetween(Window.unboundedPreceding, 0))
            - col("_size")
        ).alias("_rows_before"),
        F.sum("_size")
        .over(bands.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("row_count"),
    )
    return (
        located.selectExpr("*", f"inline(array({wanted}))")
        .selectExpr(
            "*",
            "_band.*",
            "_over / _under AS fraction",
            "(row_count - 1) * _over div _under AS _low",
            "((row_count - 1) * _over + _under - 1) div _under AS _high",
            "mod((row_count - 1) * _over, _under) / _under AS _weight",
        )
        .filter("_rows_before <= _high AND _low < _rows_before + _size")
    )
