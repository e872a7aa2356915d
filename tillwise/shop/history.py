"""Variant history derived from the product feed: price and cost changes, and stockout periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tillwise.functions.dates import days_between
from tillwise.functions.lists import deduplicate_by_id, struct_array_except
from tillwise.functions.numbers import parse_money
from tillwise.operators.ordering import SlicedOrder
from tillwise.operators.top import latest_per_key

HISTORY_KEY = ("product_id", "variant_id", "valid_from")
TRACKED_COLUMNS = ("sku", "price", "cost_amount", "cost_currency")


def extract_variant_snapshots(feed: DataFrame) -> DataFrame:
    """Reduce each product document to a ``listed`` array with the tracked fields of each variant that has an ID."""

    def select_tracked_fields(variant: Column) -> Column:
        return struct(
            variant["variant_id"].alias("variant_id"),
            variant["sku"].alias("sku"),
            parse_money(variant["price"]).alias("price"),
            parse_money(variant["unit_cost"]["amount"]).alias("cost_amount"),
            variant["unit_cost"]["currency_code"].alias("cost_currency"),
        )

    variants = transform(
        deduplicate_by_id(col("variants"), "variant_id"), select_tracked_fields
    )
    return feed.select("product_id", "fetched_at", "doc_id", variants.alias("listed"))


def variant_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each variant's SKU, price and cost. ``valid_to`` is exclusive.

    Each snapshot is compared with the product's previous one, and only the differences are exploded. A new or changed
    variant opens a validity period, and its next change or removal closes it.
    """
    fetch_order = _fetch_order(snapshots)
    with_previous = fetch_order.with_previous(
        deduplicate_fetches(snapshots), "previous", ["listed"]
    )
    current = col("listed")
    previous = coalesce("previous.listed", array())
    upserts = transform(
        struct_array_except(current, previous),
        lambda variant: struct(variant["variant_id"], variant),
    )
    deletes = transform(
        array_except(previous["variant_id"], current["variant_id"]),
        lambda variant_id: struct(variant_id, lit(None)),
    )
    values_type = snapshots.schema["listed"].dataType.elementType.simpleString()
    event_type = f"array<struct<variant_id: string, values: {values_type}>>"
    events = with_previous.select(
        "product_id",
        "fetched_at",
        inline(concat(upserts.cast(event_type), deletes.cast(event_type))),
    )
    periods = fetch_order.within("variant_id").with_next(events, "next", ["fetched_at"])
    return periods.filter(col("values").isNotNull()).select(
        "product_id",
        "variant_id",
        col("fetched_at").alias("valid_from"),
        col("next.fetched_at").alias("valid_to"),
        *(col("values")[name].alias(name) for name in TRACKED_COLUMNS),
    )


def extract_inventory_snapshots(feed: DataFrame) -> DataFrame:
    """Return each variant's ``inventory_quantity`` at each fetch of its product, skipping null IDs and quantities."""
    levels = arrays_zip(
        col("variants.variant_id").alias("variant_id"),
        col("variants.inventory_quantity").alias("inventory_quantity"),
    )
    fetches = deduplicate_fetches(
        feed.select("product_id", "fetched_at", "doc_id", levels.alias("levels"))
    )
    snapshots = fetches.select(
        "product_id",
        "fetched_at",
        inline(deduplicate_by_id(col("levels"), "variant_id")),
    )
    return snapshots.filter(col("inventory_quantity").isNotNull())


def stockout_spells(feed: DataFrame) -> DataFrame:
    """Return one row per variant and run of consecutive out-of-stock snapshots, with the restock time if any."""
    stock = col("inventory_quantity")
    fetched_at = col("fetched_at")
    # Gaps and islands: a stockout and the snapshot that ends it share the same count of earlier in-stock snapshots.
    in_stock = (stock > 0).cast("int")
    with_counts = (
        _fetch_order(feed)
        .within("variant_id")
        .running_totals(extract_inventory_snapshots(feed), stocked=in_stock)
    )
    periods = with_counts.groupBy(
        "product_id", "variant_id", (col("stocked") - in_stock).alias("spell")
    ).agg(
        F.min(when(stock <= 0, fetched_at)).alias("out_since"),
        F.min(when(stock > 0, fetched_at)).alias("restocked_at"),
        count_if(stock <= 0).alias("readings"),
        F.min(stock).alias("lowest_stock"),
    )
    days_out = days_between(col("out_since"), col("restocked_at"))
    return (
        periods.filter(col("readings") > 0)
        .withColumn("days_out", days_out)
        .drop("spell")
    )


def deduplicate_fetches(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by product and fetch time, keeping the last delivered (highest ``doc_id``)."""
    return latest_per_key(documents, ["product_id", "fetched_at"], ["doc_id"])


def _fetch_order(documents: DataFrame) -> SlicedOrder:
    return SlicedOrder.of(documents, ["product_id"], ["fetched_at"], row_id=["doc_id"])
