"""Column expressions for parsing money and quantities, and null-safe aggregations."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    regexp_replace,
    replace,
    substring_index,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

MONEY_TYPE = "decimal(19,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"

NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
PACK_SUFFIX_PATTERN = r"-([0-9]+)\z"


def parse_money(text: Column, decimal_mark: str = ".") -> Column:
    """Parse a plain decimal string as money, rounded half to even to four places; null if invalid or on overflow."""
    escaped_mark = re.escape(decimal_mark)
    normalized = (
        text if decimal_mark == "." else replace(text, lit(decimal_mark), lit("."))
    )
    # Past the fifth decimal place, rounding only depends on whether any digit is non-zero, so keep one sticky digit.
    truncated = regexp_replace(normalized, r"(\.\d{5})0*([1-9]?)\d*", "$1$2").try_cast(
        "decimal(38,6)"
    )
    return when(
        text.rlike(rf"\A-?\d+(?:{escaped_mark}\d{{1,4}})?\z"),
        normalized.try_cast(MONEY_TYPE),
    ).when(
        text.rlike(rf"\A-?\d+{escaped_mark}\d+\z"),
        bround(truncated, 4).try_cast(MONEY_TYPE),
    )


def decimal_comma_text(text: Column) -> Column:
    """Replace the decimal point in a money string with a comma."""
    return replace(text, lit("."), lit(","))


def parse_number(text: Column) -> Column:
    """Parse a numeric string as ``decimal(38,18)``; null if it is not numeric."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,18)"))


def to_int64(number: Column) -> Column:
    """Round half to even to a 64-bit integer; null on overflow."""
    return bround(number).try_cast("long")


def _extract_pack_digits(sku: Column) -> Column:
    return when(
        sku.rlike(PACK_SUFFIX_PATTERN), substring_index(sku, "-", -1)
    ).otherwise("1")


def single_units(sku: Column, packs: Column) -> Column:
    """Multiply an integer pack count by the pack size, which is the SKU's numeric suffix (``TEA-6``) or 1 if absent.

    Returns null if ``packs`` is null or the result overflows 64 bits.
    """
    return when(packs == 0, packs).otherwise(
        try_multiply(packs, _extract_pack_digits(sku).try_cast("long"))
    )


def total_quantity(sku: Column, quantity: Column) -> Column:
    """Like ``single_units``, but for a string quantity, which may be fractional and defaults to 1 if non-numeric.

    Rounding is applied after multiplying, so half a six-pack is three units.
    """
    packs = (
        when(~quantity.rlike(NUMBER_PATTERN), lit("1"))
        .otherwise(quantity)
        .try_cast("decimal(38,18)")
    )
    pack_size = _extract_pack_digits(sku)
    # Spark only preserves a product's scale of 18 if both operands have low enough precision.
    exact_product = packs.try_cast("decimal(28,18)") * pack_size.try_cast(
        "decimal(9,0)"
    )
    fallback_product = try_multiply(packs, pack_size.try_cast("decimal(38,0)"))
    return when(packs == 0, 0).otherwise(
        coalesce(to_int64(exact_product), to_int64(fallback_product))
    )


def sum_money(amount: Column | str) -> Column:
    """Sum money amounts exactly; 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_doubles(value: Column | str) -> Column:
    """Sum floating-point values; 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0.0))


def sum_quantities(quantity: Column | str) -> Column:
    """Sum integer quantities with nulls as 0. Overflow from a huge pack size gives null instead of failing the job."""
    return try_sum(coalesce(quantity, lit(0)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
