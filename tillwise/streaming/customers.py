"""Streaming customer metrics from purchases. Outliers are not filtered, since that requires the full table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    sort_array,
    struct,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from tillwise.config import DEFAULT_RULES, CustomerRules
from tillwise.customers.cleaning import clean_purchases
from tillwise.customers.rfm import recency, snapshot_date
from tillwise.functions.dates import days
from tillwise.functions.numbers import sum_money, safe_divide
from tillwise.operators.top import deduplicate_locally
from tillwise.sources.store import Change, TableStore, upsert
from tillwise.streaming.sink import build_batch_commit_writer

SPELL_COLUMNS = ("spell_start", "last_purchase", "purchase_count", "revenue")


def track_customer_value(store: TableStore, purchases: DataFrame) -> DataStreamWriter:
    """Upsert each customer's first and last purchase time, order count and spend into ``customer_value``.

    Streaming state holds one small row per customer and one per order. Orders are deduplicated before counting, which
    avoids collecting each customer's order IDs. Only the customers updated by a micro-batch are written.
    """
    cleaned_purchases = clean_purchases(purchases)
    new_orders = deduplicate_locally(
        cleaned_purchases.select("email", "order_id").dropna()
    ).dropDuplicates()
    events = cleaned_purchases.select("email", "purchased_at", "amount").unionByName(
        new_orders, allowMissingColumns=True
    )
    customers = events.groupBy("email").agg(
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"),
        count("amount").alias("purchase_count"),
        count("order_id").alias("frequency"),
        sum_money("amount").alias("monetary"),
        safe_divide(F.sum("amount"), count("amount")).alias("aov"),
    )
    return build_batch_commit_writer(
        customers,
        store,
        lambda batch_df: {"customer_value": upsert(batch_df, ["email"])},
        "update",
    )


def track_churn_spells(
    store: TableStore, purchases: DataFrame, rules: CustomerRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Sessionize each customer's purchases into activity spells and upsert them into ``spells``.

    A spell ends after an inactivity gap long enough to count as churn. A late purchase can merge two spells of any
    age, which watermarked session windows would miss. Each customer has few spells, and they are stored in a single
    row so that the upsert also removes any that were merged.
    """

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        # Pre-aggregate into buckets as wide as the inactivity gap, since purchases in one bucket always share a spell.
        time_bucket = floor(
            unix_date(to_date("purchased_at")) / rules.silent_days
        ).alias("period")
        intervals = batch_df.groupBy("email", time_bucket).agg(
            F.min("purchased_at").alias("spell_start"),
            F.max("purchased_at").alias("last_purchase"),
            count("*").alias("purchase_count"),
            sum_money("amount").alias("revenue"),
        )
        intervals = intervals.drop("period")
        if "spells" in store:
            stored_spells = store.read("spells", matching=batch_df.select("email"))
            intervals = intervals.unionByName(
                stored_spells.select("email", inline("spells"))
            )
        return {"spells": upsert(_merge_activity_spells(intervals, rules), ["email"])}

    cleaned_purchases = clean_purchases(purchases).select(
        "email", "purchased_at", "amount"
    )
    return build_batch_commit_writer(
        cleaned_purchases,
        store,
        build_changes,
        settings={"churn_days": rules.churn_days},
    )


def churn_spells(store: TableStore, rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Return the stored spells with a ``churned`` flag.

    The flag is computed at read time because it depends on the latest purchase across all customers.
    """
    spells = store.read("spells").select("email", inline("spells"))
    snapshot = snapshot_date(
        spells.select(col("last_purchase").alias("last_purchase_date"))
    )
    return spells.withColumn(
        "churned", recency(col("last_purchase"), snapshot) > rules.churn_days
    )


def _merge_activity_spells(intervals: DataFrame, rules: CustomerRules) -> DataFrame:
    """Merge possibly overlapping activity intervals into one row per customer with a sorted array of spells."""
    customer_window = Window.partitionBy("email").orderBy(
        "spell_start", "last_purchase"
    )
    inactivity_gap = col("spell_start") - F.max("last_purchase").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("starts_spell", inactivity_gap >= days(rules.silent_days))
        .withColumn("spell", count_if("starts_spell").over(customer_window))
        .groupBy("email", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("last_purchase").alias("last_purchase"),
            F.sum("purchase_count").alias("purchase_count"),
            sum_money("revenue").alias("revenue"),
        )
        .groupBy("email")
        .agg(sort_array(collect_list(struct(*SPELL_COLUMNS))).alias("spells"))
    )
