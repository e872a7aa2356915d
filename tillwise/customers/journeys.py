"""Customer journey analysis: purchase sequences, product transitions and conversion."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    nullif,
    struct,
    when,
)

from tillwise.config import DEFAULT_RULES, CustomerRules
from tillwise.customers import measures
from tillwise.customers.cleaning import (
    PURCHASE_SORT_COLUMNS,
    with_purchase_number,
    build_purchase_ordering,
)
from tillwise.functions.dates import (
    SECONDS_PER_DAY,
    seconds_between,
    whole_days_between,
)
from tillwise.functions.numbers import safe_divide
from tillwise.functions.text import in_product_groups
from tillwise.operators.joins import lookup_join, merge_join
from tillwise.operators.markov import absorption_probabilities
from tillwise.operators.quantiles import exact_median
from tillwise.operators.sequences import find_frequent_subsequences
from tillwise.session import materialize

JOURNEY_COLUMNS = (
    "first_purchase_date",
    "first_product",
    "last_purchase_date",
    "product_sequence",
    "bought_target_group",
    *measures.PERSONAL_DETAIL_COLUMNS,
)


def customer_journey(
    trimmed_df: DataFrame, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per customer with their details and product sequence."""
    details_df = trimmed_df.groupBy("email").agg(
        measures.last_purchase_time(), *measures.detail_aggregates(rules).values()
    )
    sequences_df = product_sequence(trimmed_df, rules.sequence_separator)
    return merge_join(details_df, sequences_df, "email").select(
        "email", *JOURNEY_COLUMNS
    )


def product_sequence(
    trimmed_df: DataFrame,
    separator: str = DEFAULT_RULES.sequence_separator,
    eager: bool = False,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Concatenate each customer's product types in chronological order, with no length limit.

    Duplicates are kept and nulls become empty strings. Very large accounts are sorted and concatenated in parallel
    chunks, which are materialized immediately if ``eager`` is set. The chunks are merged in the final stage, which a
    downstream join on email shares, so complete sequences are never shuffled.
    """
    ordering = build_purchase_ordering(trimmed_df, sample_df)
    concat = partial(array_join, delimiter=separator)
    chunks_df = ordering.fold_stretches(
        trimmed_df, "product_sequence", _null_to_empty("product_type"), concat
    )
    return ordering.join_stretches(
        materialize(chunks_df) if eager else chunks_df, "product_sequence", concat
    )


def product_transitions(trimmed_df: DataFrame) -> DataFrame:
    """Return the transition count, distinct customers and mean interval for each pair of consecutive product types."""
    steps_df = trimmed_df.select(
        "email",
        *PURCHASE_SORT_COLUMNS,
        _null_to_empty("product_type").alias("from_type"),
    )
    transitions_df = (
        build_purchase_ordering(trimmed_df)
        .with_next(steps_df, "next", ["from_type", "purchased_at"])
        .filter("next IS NOT NULL")
    )
    stats_df = transitions_df.groupBy(
        "from_type", col("next.from_type").alias("to_type")
    ).agg(
        count("*").alias("transitions"),
        count_distinct("email").alias("customers"),
        F.sum(seconds_between(col("purchased_at"), col("next.purchased_at"))).alias(
            "seconds"
        ),
    )
    return stats_df.select(
        "from_type",
        "to_type",
        "transitions",
        "customers",
        (
            col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_type"))
        ).alias("from_share"),
        (safe_divide(col("seconds"), col("transitions")) / SECONDS_PER_DAY).alias(
            "mean_days"
        ),
    )


def target_group_conversion(
    trimmed_df: DataFrame, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Return the target group conversion rate per first product, with the purchases and days taken to convert."""
    is_target = in_product_groups(col("product_group"), rules.target_groups)
    customers_df = (
        with_purchase_number(trimmed_df)
        .groupBy("email")
        .agg(
            *measures.first_purchase_aggregates(),
            F.min(when(is_target, col("purchase_no") - 1)).alias("purchases_before"),
            F.min(when(is_target, col("purchased_at"))).alias("converted_at"),
        )
    )
    days_to_convert = whole_days_between(
        col("first_purchase_date"), col("converted_at")
    )
    customers_df = materialize(
        customers_df.select(
            "first_product", "purchases_before", days_to_convert.alias("days")
        )
    )
    rates_df = customers_df.groupBy("first_product").agg(
        count("*").alias("customers"),
        count("days").alias("converted"),
        (count("days") / count("*")).alias("conversion_rate"),
        count_if(col("purchases_before") == 0).alias("converted_at_once"),
        avg("purchases_before").alias("mean_purchases_before"),
    )
    return lookup_join(
        rates_df,
        exact_median(customers_df, "days", ["first_product"], "median_days"),
        ["first_product"],
        "left",
    )


def journey_conversion_odds(
    trimmed_df: DataFrame, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Compute, per product, the probability that a journey containing it eventually converts to a target group.

    Journeys up to their first target purchase define a Markov chain over products with two absorbing states: success
    (a target purchase) and failure (no further purchases).
    """
    transitions_df = materialize(_count_transitions_before_target(trimmed_df, rules))
    states_df = transitions_df.groupBy("state").agg(
        F.sum("moves").alias("step_count"),
        (F.sum("successes") / F.sum("moves")).alias("direct_rate"),
    )
    return merge_join(
        states_df, absorption_probabilities(transitions_df), "state"
    ).select(
        col("state").alias("product_name"),
        "step_count",
        "direct_rate",
        least(greatest("probability", "direct_rate"), lit(1.0)).alias(
            "conversion_probability"
        ),
    )


def frequent_journey_patterns(
    trimmed_df: DataFrame, min_support: float = 0.01, max_length: int = 5
) -> DataFrame:
    """Find frequent sequential patterns of product types, allowing other purchases between the steps."""
    steps_df = trimmed_df.select(
        "email",
        *PURCHASE_SORT_COLUMNS,
        nullif(col("product_type"), lit("")).alias("step"),
    )
    patterns_df = find_frequent_subsequences(
        steps_df, build_purchase_ordering(trimmed_df), "step", min_support, max_length
    )
    return patterns_df.toDF("product_types", "customers", "support")


def _count_transitions_before_target(
    trimmed_df: DataFrame, rules: CustomerRules
) -> DataFrame:
    """Count transitions (``moves``) and conversions (``successes``) per ``state`` and ``next_state``.

    ``next_state`` is null when the journey ends, whether in a conversion or with no further purchase.
    """
    purchases_df = trimmed_df.select(
        "email",
        *PURCHASE_SORT_COLUMNS,
        _null_to_empty("product_name").alias("state"),
        in_product_groups(col("product_group"), rules.target_groups).alias("is_target"),
    )
    sort_key = struct(*PURCHASE_SORT_COLUMNS)
    conversions_df = (
        purchases_df.filter("is_target")
        .groupBy("email")
        .agg(F.min(sort_key).alias("conversion"))
    )
    with_next_df = build_purchase_ordering(trimmed_df).with_next(
        purchases_df, "next", ["state", "is_target"]
    )
    steps_df = lookup_join(
        with_next_df.filter(~col("is_target")), conversions_df, ["email"], "left"
    )
    steps_df = steps_df.filter(
        col("conversion").isNull() | (sort_key < col("conversion"))
    )
    return steps_df.groupBy(
        "state", when(~col("next.is_target"), col("next.state")).alias("next_state")
    ).agg(count("*").alias("moves"), count_if("next.is_target").alias("successes"))


def _null_to_empty(column: str) -> Column:
    return coalesce(column, lit(""))
