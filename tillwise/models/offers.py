"""Next-product recommendations for each customer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    xxhash64,
)

from tillwise.customers.cleaning import PURCHASE_SORT_COLUMNS, build_purchase_ordering
from tillwise.functions.dates import timestamp_ntz_literal
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordering import SlicedOrder
from tillwise.operators.top import top_n_per_group
from tillwise.session import materialize, run_concurrently

# Smoothing prior: transition counts are blended with this many pseudo-purchases, distributed by overall popularity.
PRIOR_PURCHASES = 20

# Recommendation lists are keyed by ``after``: the hash of the preceding product, or this ID for the popularity list.
POPULARITY_LIST_ID = 0


def next_product_recommendations(
    clean: DataFrame, cutoff: date, offers: int = 5
) -> DataFrame:
    """Recommend each customer's most likely next products, excluding those they bought before ``cutoff``.

    A product's score is the number of times it directly followed the customer's latest product, plus a popularity
    prior. There is no need to score every customer-product pair: for a customer who owns n products, the best offers
    are among the top n + ``offers`` successors of their latest product and the same number of most popular products.
    """
    history = clean.filter(
        (col("purchased_at") < timestamp_ntz_literal(cutoff))
        & col("product_name").isNotNull()
    )
    history = history.select("email", *PURCHASE_SORT_COLUMNS, "product_name")
    owned = history.groupBy("email", "product_name").agg(
        F.max(struct(*PURCHASE_SORT_COLUMNS)).alias("latest")
    )
    owned, transitions = run_concurrently(
        [history],
        [
            lambda: materialize(owned),
            lambda: materialize(_count_product_transitions(history)),
        ],
    )

    customers = owned.groupBy("email").agg(
        max_by("product_name", "latest").alias("last"), count("*").alias("owns")
    )
    lookup_keys = customers.select(
        "email",
        explode(array(xxhash64("last"), lit(POPULARITY_LIST_ID))).alias("after"),
        explode(sequence(lit(1), col("owns") + offers)).alias("place"),
    )
    rankings = _rank_recommendations(owned, transitions)
    scored = lookup_join(lookup_keys, rankings, ["after", "place"]).select(
        "email", "product_name", "score"
    )
    candidates = (
        scored.unionByName(
            owned.select("email", "product_name"), allowMissingColumns=True
        )
        .groupBy("email", "product_name")
        .agg(
            F.max("score").alias("score"),
            bool_or(col("score").isNull()).alias("is_owned"),
        )
        .filter(~col("is_owned"))
    )
    top_offers = top_n_per_group(
        candidates,
        ["email"],
        [col("score").desc(), "product_name"],
        offers,
        "offer_rank",
    )
    return top_offers.select("email", "offer_rank", "product_name")


def _count_product_transitions(history: DataFrame) -> DataFrame:
    lagged = build_purchase_ordering(history).with_previous(
        history, "previous", ["product_name"]
    )
    transitions = lagged.filter(col("previous.product_name") != col("product_name"))
    return transitions.groupBy(
        xxhash64("previous.product_name").alias("after"), "product_name"
    ).count()


def _rank_recommendations(owned: DataFrame, transitions: DataFrame) -> DataFrame:
    """Rank the products in each recommendation list by descending score, storing the rank in ``place``."""
    priors = owned.groupBy("product_name").agg(
        (count("*") * PRIOR_PURCHASES / max(owned.count(), 1)).alias("score")
    )
    successors = lookup_join(transitions, priors, ["product_name"]).withColumn(
        "score", col("count") + col("score")
    )
    scores = materialize(
        successors.drop("count").unionByName(
            priors.withColumn("after", lit(POPULARITY_LIST_ID))
        )
    )
    scores = scores.withColumn("cost", -col("score"))
    return SlicedOrder.of(scores, ["after"], ["cost", "product_name"]).row_number(
        scores, "place"
    )
