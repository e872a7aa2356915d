"""The dashboard's sales fact table: one row per sold line, with order-level discounts allocated to it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    isnan,
    lit,
    nullif,
    transform,
    try_add,
    when,
)
from pyspark.sql.types import StringType

from tillwise.config import DEFAULT_PERIOD, ReportingPeriod
from tillwise.functions.dates import timestamp_ntz_literal
from tillwise.functions.lists import list_length
from tillwise.functions.numbers import (
    MONEY_TOTAL_TYPE,
    parse_number,
    safe_divide,
    single_units,
    to_int64,
    total_quantity,
)
from tillwise.operators.joins import broadcast_if_small, lookup_join
from tillwise.operators.nested import explode_children
from tillwise.session import built_once
from tillwise.shop.catalog import explode_variants, filter_published_in_year

LINE_COLUMNS = (
    "order_id",
    "line_pos",
    "created_at",
    "sku",
    "currency",
    "quantity",
    "units",
    "gross",
    "net",
)
VARIANT_DETAIL_COLUMNS = (
    "product_id",
    "variant_pos",
    "variant_id",
    "product_type",
    "vendor",
)
SALES_COLUMNS = (
    *LINE_COLUMNS[:4],
    *VARIANT_DETAIL_COLUMNS,
    *LINE_COLUMNS[4:],
    "cost",
    "launch_day",
)

# A fully discounted order can leave a floating-point residual of about 1e-16, which must not count as revenue.
SHARE_EPSILON = 1e-14


def is_sold(period: ReportingPeriod = DEFAULT_PERIOD) -> Column:
    """Return whether an order belongs to the period and has not been cancelled."""
    return (col("created_at") >= timestamp_ntz_literal(period.start)) & col(
        "cancelled_at"
    ).isNull()


def with_discount_totals(orders: DataFrame) -> DataFrame:
    """Add ``percent_off`` and ``amount_off``, the sums of each order's percentage and fixed discounts."""
    return orders.withColumns(_discount_totals())


def filter_sold_orders(
    orders: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the period's non-cancelled orders, with their discount totals."""
    return with_discount_totals(orders.filter(is_sold(period)))


def net_to_gross_ratio(order_gross: Column) -> Column:
    """Return the fraction of each line's gross that remains after the order's discounts; never negative."""
    # The order's gross total is only evaluated for the few orders with a fixed discount.
    positive_gross = greatest(order_gross.cast("double"), lit(0.0))
    fixed_discount_ratio = when(
        col("amount_off") != 0, safe_divide(col("amount_off"), positive_gross)
    )
    net_ratio = 1 - col("percent_off") / 100 - coalesce(fixed_discount_ratio, lit(0.0))
    # A non-nullable result stops a later filter on net revenue from repeating this expression in a pushed-down null check.
    return coalesce(
        nullif(greatest(net_ratio, lit(SHARE_EPSILON)), lit(SHARE_EPSILON)), lit(0.0)
    )


def order_gross_total(orders: DataFrame) -> Column:
    """Sum the gross of an order's lines, aggregating over the array to avoid a shuffle."""
    return _sum_line_gross(_has_text_quantities(orders))


def array_sum(values: Column, data_type: str) -> Column:
    """Sum an array in the given type, returning null on overflow. Null elements and a null array count as 0."""
    zero = lit(0).cast(data_type)

    def add(acc: Column, value: Column) -> Column:
        return try_add(acc, coalesce(value, zero)).try_cast(data_type)

    return aggregate(coalesce(values, array()), zero, add)


def line_net_revenue(
    orders: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per sold line of the current orders; ``keep`` lists order columns to pass through.

    Net revenue is the line's gross minus the order's percentage discounts and its fixed discounts prorated by gross.
    Discounts never reduce a line below zero, and currencies are not converted.
    """
    net_ratio = net_to_gross_ratio(order_gross_total(orders)).alias("paid")
    sold_orders = filter_sold_orders(orders, period).select(
        "order_id", "created_at", *keep, "line_items", net_ratio
    )
    return (
        explode_children(sold_orders, "line_items", "line_pos", "line")
        .withColumns(_line_columns(_has_text_quantities(orders)))
        .withColumn("net", col("gross") * col("paid"))
        .select(*LINE_COLUMNS, *keep)
    )


def filter_new_products(
    products: DataFrame, as_of: date = DEFAULT_PERIOD.as_of
) -> DataFrame:
    """Return the current products published in the year of ``as_of`` that have a title and at least one variant."""
    is_listed = col("product_title").isNotNull() & (list_length(col("variants")) > 0)
    return filter_published_in_year(products, as_of).filter(is_listed)


def new_variants(products: DataFrame, as_of: date = DEFAULT_PERIOD.as_of) -> DataFrame:
    """Return the variants of titled products published in the year of ``as_of``, regardless of status."""
    return explode_variants(
        filter_published_in_year(products, as_of).filter(
            col("product_title").isNotNull()
        )
    )


def build_sku_lookup(variants: DataFrame, condition: str | None = None) -> DataFrame:
    """Materialize the result of ``filter_unambiguous_variants`` as a lookup table, broadcast only if it is small."""
    return broadcast_if_small(filter_unambiguous_variants(variants, condition))


def filter_unambiguous_variants(
    variants: DataFrame, condition: str | None = None
) -> DataFrame:
    """Return one row per SKU that maps to exactly one variant. Duplicate SKUs are dropped to avoid double counting.

    ``condition`` is a SQL predicate on the variant. A variant that fails it still makes a duplicate SKU ambiguous.
    """
    detail_cols = (
        *VARIANT_DETAIL_COLUMNS,
        "published_at",
        "cost_amount",
        "cost_currency",
    )
    is_unique_match = (count("*") == 1) & bool_or(expr(condition or "true"))
    return (
        variants.filter(col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            is_unique_match.alias("is_wanted"),
            *(any_value(name).alias(name) for name in detail_cols)
        )
        .filter("is_wanted")
        .drop("is_wanted")
    )


def find_ambiguous_variants(variants: DataFrame) -> DataFrame:
    """Return the variants excluded from sales for having a duplicate SKU, with its variant count in ``listings``."""
    sku_counts = (
        variants.filter(col("sku").isNotNull())
        .groupBy("sku")
        .agg(count("*").alias("listings"))
    )
    variant_details = variants.select(
        "sku", "product_id", "product_title", "variant_pos", "variant_id"
    )
    return lookup_join(
        variant_details,
        broadcast_if_small(sku_counts.filter(col("listings") > 1)),
        ["sku"],
    )


def join_variants(
    lines: DataFrame, sku_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join sold lines to the result of ``build_sku_lookup``, adding variant details, ``cost`` and ``launch_day``.

    Cost is per pack and is null unless it is in the line's currency. Pre-orders have a negative launch day.
    """
    cost = when(
        col("cost_currency") == col("currency"), col("quantity") * col("cost_amount")
    )
    return (
        lookup_join(lines, sku_lookup, ["sku"], how)
        .withColumns(
            {
                "cost": cost.cast(MONEY_TOTAL_TYPE),
                "launch_day": datediff("created_at", "published_at"),
            }
        )
        .select(
            *SALES_COLUMNS,
            *(name for name in lines.columns if name not in LINE_COLUMNS)
        )
    )


def new_product_sales(
    lines: DataFrame, variants: DataFrame, condition: str | None = None
) -> DataFrame:
    """Build the fact table: sold lines whose SKU maps to exactly one new variant, which must match ``condition``."""
    return join_variants(lines, build_sku_lookup(variants, condition))


def _has_text_quantities(orders: DataFrame) -> bool:
    """Return whether quantities are strings, as in orders from landed pages, rather than integers, as in the feed."""
    return isinstance(
        orders.schema["line_items"].dataType.elementType["quantity"].dataType,
        StringType,
    )


def _pack_quantity(line: Column, is_text: bool) -> Column:
    return to_int64(parse_number(line["quantity"])) if is_text else line["quantity"]


def _line_gross(line: Column, is_text: bool) -> Column:
    return coalesce(_pack_quantity(line, is_text) * line["price"], lit(0)).cast(
        MONEY_TOTAL_TYPE
    )


@built_once
def _sum_line_gross(is_text: bool) -> Column:
    return array_sum(
        transform("line_items", lambda line: _line_gross(line, is_text)),
        MONEY_TOTAL_TYPE,
    )


@built_once
def _line_columns(is_text: bool) -> dict[str, Column]:
    line = col("line")
    return {
        "sku": line["sku"],
        "currency": line["currency"],
        "quantity": _pack_quantity(line, is_text),
        "units": (total_quantity if is_text else single_units)(
            line["sku"], line["quantity"]
        ),
        "gross": _line_gross(line, is_text),
    }


@built_once
def _discount_totals() -> dict[str, Column]:
    return {
        "percent_off": array_sum(
            F.filter("discounts.percentage", lambda value: ~isnan(value)), "double"
        ),
        "amount_off": array_sum(col("discounts.amount"), MONEY_TOTAL_TYPE),
    }
