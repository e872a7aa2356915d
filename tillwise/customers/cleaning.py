"""Clean the raw export into the purchases used by all customer metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StringType, TimestampType

from tillwise.config import DEFAULT_RULES, CustomerRules
from tillwise.customers.populations import lookup_by_population, collect_by_population
from tillwise.functions.dates import days, to_utc_ntz, month_start, parse_day_first
from tillwise.functions.numbers import MONEY_TYPE, sum_money
from tillwise.functions.text import normalize_email
from tillwise.operators.grouping import (
    Step,
    is_sampled,
    rows_per_sample,
    summarize_groups,
    unchanged,
)
from tillwise.operators.joins import merge_join
from tillwise.operators.nested import with_column_no_pushdown
from tillwise.operators.ordering import MIN_SLICE_ROWS, SlicedOrder
from tillwise.operators.quantiles import exact_quantiles
from tillwise.session import materialize
from tillwise.sources.exports import EXPORT_COLUMNS
from tillwise.sources.tables import repartition_small_scan

PURCHASE_COLUMNS = ("row_key", *EXPORT_COLUMNS)

# Break timestamp ties by export order.
PURCHASE_SORT_COLUMNS = ("purchased_at", "row_key")

LATE_AFTER_DAYS = 2


class DateParseError(ValueError):
    """Raised in strict mode when a purchase date cannot be parsed."""


def clean_purchases(
    raw_df: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Normalise emails, parse day-first dates and drop incomplete rows. ``keep`` lists extra columns to retain.

    Null order ids, refunds and duplicates are retained. With ``strict``, an unparseable date raises an error.
    """
    if strict:
        validate_dates(raw_df)
    parsed_df = with_column_no_pushdown(
        raw_df, "purchased_at", _parse_purchase_time(raw_df)
    )
    return (
        drop_incomplete(parsed_df)
        .withColumn("email", normalize_email(col("email")))
        .select(*PURCHASE_COLUMNS, *keep)
    )


def clean_once(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Materialize the output of ``clean_purchases`` so that jobs that read it repeatedly parse it only once."""
    return materialize(
        clean_purchases(repartition_small_scan(raw_df, "row_key"), strict)
    )


def drop_incomplete(purchases: DataFrame) -> DataFrame:
    """Drop rows with a null email, date or amount. An empty email does not count as missing."""
    return purchases.filter(
        "email IS NOT NULL AND purchased_at IS NOT NULL AND amount IS NOT NULL"
    )


def get_rejected_purchases(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, with an added ``reason`` column."""
    reason = _rejection_reason(_parse_purchase_time(raw_df))
    return with_column_no_pushdown(raw_df, "reason", reason).filter(
        col("reason").isNotNull()
    )


def validate_dates(raw_df: DataFrame) -> None:
    """Raise ``DateParseError`` if any non-null date cannot be parsed."""
    invalid_df = raw_df.filter(
        col("purchased_at").isNotNull() & _parse_purchase_time(raw_df).isNull()
    )
    invalid_row = invalid_df.select("row_key", "purchased_at").first()
    if invalid_row:
        raise DateParseError(
            f"row {invalid_row.row_key} has the unreadable date {invalid_row.purchased_at!r}"
        )


def build_amount_histogram(clean_df: DataFrame) -> DataFrame:
    """Materialize the row count (``copies``) per ``amount``, counting sampled purchases (``drawn``) separately.

    The outlier threshold, account sizes and slice boundaries of large accounts all derive from it, so they share
    one scan. The union of several tables' histograms is a valid histogram of the combined tables.
    """
    sample_key = when(
        is_sampled(clean_df.sparkSession, _get_row_id_columns(clean_df)),
        struct("email", *PURCHASE_SORT_COLUMNS),
    )
    return materialize(
        clean_df.groupBy("amount", sample_key.alias("drawn")).agg(
            count("*").alias("copies")
        )
    )


def get_sampled_purchases(histogram_df: DataFrame) -> DataFrame:
    """Return the sampled purchases in an amount histogram. They are used to handle skew and never affect results."""
    return histogram_df.filter(col("drawn").isNotNull()).select("drawn.*", "copies")


def compute_outlier_threshold(
    clean_df: DataFrame,
    rules: CustomerRules = DEFAULT_RULES,
    by: Sequence[str] = (),
    copies: str | None = None,
) -> Column:
    """Return the largest non-outlier amount as a literal for each ``by`` group.

    No amount lies between this value and the interpolated quantile, so comparing against it is exact. An amount
    histogram gives the same threshold as the underlying purchases if ``copies`` names its count column.
    """
    quantiles = collect_by_population(
        exact_quantiles(clean_df, "amount", [rules.outlier_quantile], by, copies), by
    )
    return lookup_by_population(
        {key: row.lower for key, (row,) in quantiles.items()}, by, MONEY_TYPE
    )


def trim_outliers(
    clean_df: DataFrame,
    rules: CustomerRules = DEFAULT_RULES,
    by: Sequence[str] = (),
    limit: Column | None = None,
) -> DataFrame:
    """Remove payments above the outlier quantile, which can remove a customer entirely.

    There is no lower bound, so zero and negative amounts are retained. To trim a subset of the purchases, pass the
    result of ``compute_outlier_threshold`` on the full dataset as ``limit``.
    """
    return clean_df.filter(
        col("amount")
        <= (compute_outlier_threshold(clean_df, rules, by) if limit is None else limit)
    )


def build_purchase_ordering(
    purchases: DataFrame, drawn: DataFrame | None = None
) -> SlicedOrder:
    """Build a chronological ordering of each customer's purchases, splitting very large accounts into slices.

    If ``drawn`` is given (see ``get_sampled_purchases``), slice boundaries are chosen from that sample and
    ``purchases`` is not scanned.
    """
    if drawn is None:
        return SlicedOrder.of(purchases, ["email"], PURCHASE_SORT_COLUMNS)
    samples_per_slice = max(MIN_SLICE_ROWS // rows_per_sample(drawn.sparkSession), 1)
    return SlicedOrder.of(
        drawn, ["email"], PURCHASE_SORT_COLUMNS, slice_rows=samples_per_slice
    )


def aggregate_by_customer(
    purchases: DataFrame,
    summarize: Step,
    expand: Step = unchanged,
    drawn: DataFrame | None = None,
) -> DataFrame:
    """Apply aggregations whose grouping keys include ``email``, with a bounded number of purchases per task."""
    return summarize_groups(
        purchases, ["email"], _get_row_id_columns(purchases), summarize, expand, drawn
    )


def with_purchase_number(purchases: DataFrame) -> DataFrame:
    """Add ``purchase_no``, the 1-based chronological row number of each customer's purchases."""
    return build_purchase_ordering(purchases).row_number(purchases, "purchase_no")


def purchase_quality_report(
    raw_df: DataFrame, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize all exported rows by export month and cleaning outcome, with counts of late and duplicate rows."""
    purchase_time = col("_bought")
    is_outlier = col("amount") > compute_outlier_threshold(
        clean_purchases(raw_df), rules
    )
    classified_df = with_column_no_pushdown(
        raw_df, "_bought", _parse_purchase_time(raw_df)
    ).withColumns(
        {
            "export_month": month_start(col("exported_at")),
            "outcome": coalesce(
                _rejection_reason(purchase_time),
                when(is_outlier, "outlier").otherwise("kept"),
            ),
        }
    )
    totals_df = classified_df.groupBy("export_month", "outcome").agg(
        count("*").alias("row_count"),
        sum_money("amount").alias("amount_sum"),
        count_if(col("exported_at") - purchase_time > days(LATE_AFTER_DAYS)).alias(
            "late_rows"
        ),
    )
    # Every row after the first occurrence is a duplicate, so partial aggregation can deduplicate before the shuffle.
    distinct_counts_df = (
        classified_df.groupBy(*EXPORT_COLUMNS, "outcome")
        .agg(min_by("export_month", "row_key").alias("export_month"))
        .groupBy("export_month", "outcome")
        .agg(count("*").alias("originals"))
    )
    duplicate_count = col("row_count") - coalesce("originals", lit(0))
    return merge_join(
        totals_df, distinct_counts_df, ["export_month", "outcome"], "left"
    ).select(*totals_df.columns, duplicate_count.alias("repeated_rows"))


def _get_row_id_columns(purchases: DataFrame) -> list[str]:
    # Row keys may be null or duplicated. Dates are slow to parse, so use them only when the row_key column is absent.
    candidate_columns = (
        "email",
        "order_id",
        "amount",
        "row_key" if "row_key" in purchases.columns else "purchased_at",
    )
    return [name for name in candidate_columns if name in purchases.columns]


def _parse_purchase_time(raw_df: DataFrame) -> Column:
    raw_time = col("purchased_at")
    data_type = raw_df.schema["purchased_at"].dataType
    if isinstance(data_type, StringType):
        return parse_day_first(raw_time)
    return (
        to_utc_ntz(raw_time)
        if isinstance(data_type, TimestampType)
        else raw_time.cast("timestamp_ntz")
    )


def _rejection_reason(parsed_time: Column) -> Column:
    return (
        when(col("email").isNull(), "no_email")
        .when(col("purchased_at").isNull(), "no_date")
        .when(parsed_time.isNull(), "bad_date")
        .when(col("amount").isNull(), "no_amount")
    )
