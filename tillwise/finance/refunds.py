"""Matching of refund items to the sold lines they refund."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, get, lit, when, zeroifnull

from tillwise.config import DEFAULT_PERIOD, ReportingPeriod
from tillwise.dashboard.sales import is_sold
from tillwise.functions.dates import parse_iso_timestamp
from tillwise.functions.numbers import parse_money
from tillwise.operators.joins import lookup_join
from tillwise.operators.nested import explode_children
from tillwise.operators.top import latest_per_key
from tillwise.sources.schemas import FEED_VERSION_COLUMNS

MATCHED = "matched"


def get_latest_refund_items(feed: DataFrame) -> DataFrame:
    """Return one typed row per item in the latest version of each refund, with the refund's ``is_paid`` flag."""
    refunds = latest_per_key(feed, ["refund_id"], FEED_VERSION_COLUMNS)
    refunds = refunds.withColumn("refunded_at", parse_iso_timestamp(col("refunded_at")))
    packs = zeroifnull("item.quantity")
    return explode_children(refunds, "refund_items", "item_pos", "item").select(
        "refund_id",
        "item_pos",
        "order_id",
        "item.line_pos",
        "refunded_at",
        parse_money(col("item.amount")).alias("amount"),
        packs.alias("packs"),
        when(col("item.restock_type") == "RETURN", packs)
        .otherwise(0)
        .alias("restocked_packs"),
        col("refund_status").eqNullSafe("SUCCESS").alias("is_paid"),
    )


def match_refunds(
    feed: DataFrame, orders: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the latest refund items with an ``outcome`` and any matched line's ``sku``, ``currency`` and ``quantity``.

    Unmatched items have the outcome ``unpaid``, ``unreadable``, ``unknown_order`` or ``not_sold`` (in the period).
    """
    items = get_latest_refund_items(feed)
    lines = arrays_zip(
        *(
            col("line_items")[name].alias(name)
            for name in ("sku", "currency", "quantity")
        )
    )
    order_lookup = orders.select(
        "order_id",
        lit(True).alias("is_known"),
        when(is_sold(period), lines).alias("lines"),
    )
    line = get("lines", col("line_pos").try_cast("int"))
    outcome = (
        when(~col("is_paid"), "unpaid")
        .when(col("refunded_at").isNull() | col("amount").isNull(), "unreadable")
        .when(col("is_known").isNull(), "unknown_order")
        .when(line.isNull(), "not_sold")
        .otherwise(MATCHED)
    )
    classified = lookup_join(
        items, order_lookup.hint("merge"), ["order_id"], "left"
    ).withColumn("outcome", outcome)
    with_matched_line = classified.withColumn(
        "line", when(col("outcome") == MATCHED, line)
    )
    return with_matched_line.select(*items.drop("is_paid").columns, "outcome", "line.*")


def flag_over_refunds(refunds: DataFrame) -> DataFrame:
    """Flag matched items as ``over_refunded`` if their line has more packs refunded than sold. Scans the input twice."""
    join_keys = ["order_id", "line_pos", "outcome"]
    is_over_refunded = F.sum(col("packs").cast("decimal(20,0)")) > zeroifnull(
        F.max("quantity")
    )
    line_flags = (
        refunds.filter(col("outcome") == MATCHED)
        .groupBy(*join_keys)
        .agg(is_over_refunded.alias("over_refunded"))
    )
    return lookup_join(
        refunds.drop("quantity"), line_flags.filter("over_refunded"), join_keys, "left"
    ).fillna({"over_refunded": False})
