"""Identity resolution: find emails that belong to one person but would otherwise count as separate customers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    lower,
    nullif,
    when,
)

from tillwise.functions.numbers import sum_quantities, sum_money
from tillwise.functions.text import is_email_address
from tillwise.operators.components import connected_components
from tillwise.operators.joins import lookup_join, merge_join
from tillwise.operators.similarity import one_edit_pairs
from tillwise.session import materialize, run_concurrently


def customer_identity_groups(clean_df: DataFrame) -> DataFrame:
    """Return one row per email with the metrics of its group: all emails transitively linked by shared order ids.

    Each order is attributed to its lexicographically smallest email, the hub. Linking the other emails to the hub
    yields the same connected components as linking all pairs, and makes distinct order counts additive within a group.
    """
    valid_df = clean_df.filter(is_email_address(col("email")))
    # Keep the order id only for the few orders with multiple emails.
    hubs_df = (
        valid_df.filter(col("order_id") != "")
        .groupBy("order_id")
        .agg(F.min("email").alias("hub"), F.max("email").alias("last"))
        .groupBy(
            "hub", when(col("hub") != col("last"), col("order_id")).alias("order_id")
        )
        .agg(count("*").alias("orders"))
    )
    email_stats_df = valid_df.groupBy("email").agg(
        F.sum("amount").alias("amount"),
        F.max("purchased_at").alias("purchased_at"),
        bool_or(col("order_id").eqNullSafe("")).alias("has_blank_order"),
    )
    hubs_df, email_stats_df = run_concurrently(
        [valid_df], [partial(materialize, df) for df in (hubs_df, email_stats_df)]
    )

    shared_orders_df = lookup_join(
        valid_df.filter(col("order_id") != ""),
        hubs_df.filter(col("order_id").isNotNull()),
        ["order_id"],
    )
    edges_df = shared_orders_df.filter(col("email") != col("hub")).selectExpr(
        "email AS a", "hub AS b"
    )
    order_counts_df = hubs_df.groupBy(col("hub").alias("email")).agg(
        F.sum("orders").alias("orders")
    )
    members_df = merge_join(email_stats_df, order_counts_df, "email", "left")
    members_df = merge_join(
        members_df,
        connected_components(edges_df).withColumnRenamed("node", "email"),
        "email",
        "left",
    )
    members_df = materialize(
        members_df.withColumn("component", coalesce("component", "email"))
    )

    groups_df = members_df.groupBy("component").agg(
        F.min("email").alias("identity_email"),
        count("*").alias("group_size"),
        (sum_quantities("orders") + F.max("has_blank_order").cast("long")).alias(
            "group_orders"
        ),
        sum_money("amount").alias("group_monetary"),
        F.max("purchased_at").alias("group_last_purchase"),
    )
    return lookup_join(
        members_df.select("email", "component"), groups_df, ["component"]
    ).drop("component")


def email_typo_pairs(clean_df: DataFrame) -> DataFrame:
    """Return all email pairs at edit distance 1, with their purchase counts and whether they share a last name."""
    surname = nullif(lower("last_name"), lit(""))
    name_counts_df = materialize(
        clean_df.filter(is_email_address(col("email")))
        .groupBy("email", surname.alias("surname"))
        .count()
    )
    pairs_df = materialize(
        one_edit_pairs(name_counts_df.selectExpr("email AS text").distinct()).toDF(
            "email_a", "email_b"
        )
    )

    # Most emails are not in any pair, so filter them out before the joins to avoid shuffling them repeatedly.
    paired_emails_df = pairs_df.selectExpr(
        "explode(array(email_a, email_b)) AS email"
    ).distinct()
    name_counts_df = materialize(
        lookup_join(name_counts_df, paired_emails_df, ["email"], "left_semi")
    )
    purchase_counts_df = name_counts_df.groupBy("email").agg(
        F.sum("count").alias("purchases")
    )
    surnames_df = name_counts_df.filter(col("surname").isNotNull()).select(
        "email", "surname"
    )
    same_surname_df = lookup_join(
        surnames_df.toDF("email_a", "surname"), pairs_df, ["email_a"]
    )
    same_surname_df = lookup_join(
        same_surname_df,
        surnames_df.toDF("email_b", "surname"),
        ["email_b", "surname"],
        "left_semi",
    )
    same_surname_df = same_surname_df.select(
        "email_a", "email_b", lit(True).alias("same_last_name")
    ).distinct()
    for side in "ab":
        pairs_df = lookup_join(
            pairs_df,
            purchase_counts_df.toDF(f"email_{side}", f"purchases_{side}"),
            [f"email_{side}"],
        )
    return lookup_join(
        pairs_df, same_surname_df, ["email_a", "email_b"], "left"
    ).fillna({"same_last_name": False})
