"""Column expressions for customer RFM scores, segments, churn and lifetime value."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from tillwise.config import DEFAULT_RULES, CustomerRules

NEW_CUSTOMERS = "New Customers"
OTHER_CUSTOMERS = "Others"

# Marketing segments in order of precedence. Each entry holds the name, the minimum order count and the
# inclusive recency, frequency and monetary score ranges.
SEGMENT_RULES = (
    ("Champions", 5, (4, 4), (4, 4), (3, 4)),
    ("Loyal Customers", 4, (3, 4), (3, 4), (2, 4)),
    ("Potential Loyalist", 2, (2, 4), (2, 4), (2, 4)),
    ("Needs Attention", 1, (1, 2), (2, 4), (2, 4)),
    ("At Risk", 0, (1, 1), (1, 2), (1, 2)),
)


def quantile_bin(value: Column, edges: Iterable) -> Column:
    """Return the 1-based bin of a value, given the inner bin edges. A value on an edge falls in the lower bin."""
    return sum(((value > edge).cast("int") for edge in edges), lit(1))


def rfm_code(r: Column, f: Column, m: Column) -> Column:
    """Concatenate the three RFM scores into a code such as ``431``."""
    return concat(r.cast("string"), f.cast("string"), m.cast("string"))


def rfm_segment(
    recency: Column,
    frequency: Column,
    r: Column,
    f: Column,
    m: Column,
    rules: CustomerRules = DEFAULT_RULES,
) -> Column:
    """Assign a segment: new if the customer's only order is recent, otherwise the first match in ``SEGMENT_RULES``."""
    segment = when(
        (recency <= rules.new_customer_days) & (frequency == 1), NEW_CUSTOMERS
    )
    for name, min_orders, *score_ranges in SEGMENT_RULES:
        in_range = (
            score.between(low, high)
            for score, (low, high) in zip((r, f, m), score_ranges)
        )
        segment = segment.when(reduce(and_, in_range, frequency >= min_orders), name)
    return segment.otherwise(OTHER_CUSTOMERS)


def churn_flag(recency: Column, rules: CustomerRules = DEFAULT_RULES) -> Column:
    """Return 1 if the customer has been inactive for longer than the churn threshold, otherwise 0."""
    return (recency > rules.churn_days).cast("int")


def expected_lifespan(churned: Column, rules: CustomerRules = DEFAULT_RULES) -> Column:
    """Return the assumed customer lifespan in years, based on the churn flag."""
    return (
        when(churned == 0, rules.active_lifespan_years)
        .otherwise(rules.churned_lifespan_years)
        .cast("double")
    )


def lifetime_value(
    average_payment: Column, order_count: Column, lifespan: Column
) -> Column:
    """Multiply average payment, order count and expected lifespan, without rounding or discounting."""
    return average_payment * order_count * lifespan
