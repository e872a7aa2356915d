"""Per-customer aggregate expressions, designed to be combined in a single ``groupBy("email").agg(...)``.

Each uses fixed-size state and supports partial aggregation before the shuffle, so large accounts do not cause skew.
The distinct order count of a large account is distributed across partitions by order id.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    min_by,
    struct,
    when,
)

from tillwise.config import CustomerRules
from tillwise.customers.cleaning import PURCHASE_SORT_COLUMNS
from tillwise.functions.numbers import sum_money, safe_divide
from tillwise.functions.text import in_product_groups

PERSONAL_DETAIL_COLUMNS = ("last_name", "first_name", "country", "payment_status")
DETAIL_COLUMNS = (
    "first_purchase_date",
    "first_product",
    "bought_target_group",
    *PERSONAL_DETAIL_COLUMNS,
)


def frequency() -> Column:
    """Return the number of distinct order ids, or 0 if all are null."""
    return count_distinct("order_id").alias("frequency")


def monetary() -> Column:
    """Return the sum of all payments, regardless of payment status."""
    return sum_money("amount").alias("monetary")


def average_order_value() -> Column:
    """Return the mean payment per row. An order with multiple rows is counted once per row."""
    return safe_divide(F.sum("amount"), count("amount")).alias("aov")


def last_purchase_time() -> Column:
    """Return the timestamp of the latest purchase."""
    return F.max("purchased_at").alias("last_purchase_date")


def first_purchase_aggregates() -> list[Column]:
    """Return the earliest purchase timestamp and the first non-null product, which may come from a later row."""
    return [
        F.min("purchased_at").alias("first_purchase_date"),
        first_non_null("product_name").alias("first_product"),
    ]


def first_non_null(column: str) -> Column:
    """Return the earliest non-null value of a column."""
    return min_by(column, when(col(column).isNotNull(), struct(*PURCHASE_SORT_COLUMNS)))


def first_non_null_attributes(
    columns: Sequence[str] = PERSONAL_DETAIL_COLUMNS,
) -> list[Column]:
    """Return the earliest non-null value of each column, selected independently."""
    return [first_non_null(column).alias(column) for column in columns]


def ever_bought(product_groups: Sequence[str]) -> Column:
    """Return 1 if any purchase belongs to one of the product groups, otherwise 0."""
    return (
        bool_or(in_product_groups(col("product_group"), product_groups))
        .cast("int")
        .alias("bought_target_group")
    )


def detail_aggregates(rules: CustomerRules) -> dict[str, Column]:
    """Map each name in ``DETAIL_COLUMNS`` to its aggregate expression."""
    return dict(
        zip(
            DETAIL_COLUMNS,
            [
                *first_purchase_aggregates(),
                ever_bought(rules.target_groups),
                *first_non_null_attributes(),
            ],
        )
    )
