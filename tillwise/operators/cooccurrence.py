"""Exact co-occurrence counts for frequent item pairs, without enumerating every pair in each basket."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwise.operators.joins import lookup_join, merge_join
from tillwise.operators.top import top_n_per_group
from tillwise.session import materialize

TILE_ITEMS = 256
MAX_LISTED_BASKETS = 256


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return all item pairs that share at least ``min_support`` baskets, as ``item_a`` < ``item_b`` and ``shared``.

    ``basket_items`` has one row per ``basket`` and ``item``, with the ``basket_size``. It is scanned several times.

    Each item uses the cheaper of two strategies (Deng, Tao and Li, SIGMOD 2018). A rare item enumerates its subsets of
    ``min_support`` baskets and joins on them, which yields only qualifying pairs however large the baskets are.
    A common item is paired with the other items in its baskets.
    """
    basket_items = basket_items.select(
        "item", struct("basket_size", "basket").alias("basket")
    )
    profiles = materialize(_build_item_profiles(basket_items, min_support))
    enriched = lookup_join(basket_items, profiles, ["item"])
    return _find_rare_item_pairs(enriched.filter("is_rare"), min_support).union(
        _find_common_item_pairs(enriched, profiles, tile_items).filter(
            col("shared") >= min_support
        )
    )


def _build_item_profiles(basket_items: DataFrame, min_support: int) -> DataFrame:
    """For each item with enough baskets, return its last prefix basket, its suffix baskets and whether it is rare."""
    largest_baskets = top_n_per_group(
        basket_items, ["item"], [col("basket").desc()], min_support, "_rank"
    )
    prefix_bounds = largest_baskets.groupBy("item").agg(
        F.max(when(col("_rank") == min_support, col("basket"))).alias("last_paired"),
        collect_list(when(col("_rank") < min_support, col("basket"))).alias("sat_out"),
    )
    basket_count = count("*")
    subset_count = math.prod((basket_count - i) / (i + 1) for i in range(min_support))
    is_rare = (basket_count <= MAX_LISTED_BASKETS) & (
        subset_count <= F.sum("basket.basket_size")
    )
    rare_flags = basket_items.groupBy("item").agg(is_rare.alias("is_rare"))
    profiles = merge_join(
        prefix_bounds.filter(col("last_paired").isNotNull()), rare_flags, "item"
    )
    return profiles.select(
        "item", "is_rare", struct("last_paired", "sat_out").alias("limit")
    )


def _find_rare_item_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Self-join items on their basket subsets, deduplicating each pair by keeping only its first shared subset."""
    basket_lists = basket_items.groupBy("item").agg(
        sort_array(collect_list("basket.basket")).alias("baskets")
    )
    subsets = basket_lists.withColumns(
        {"subset": F.slice("baskets", 1, 0), "place": lit(-1)}
    )
    for _ in range(min_support):
        remaining = posexplode(
            F.slice("baskets", col("place") + 2, size("baskets"))
        ).alias("skipped", "basket")
        subsets = subsets.select("*", remaining).select(
            *basket_lists.columns,
            array_append("subset", col("basket")).alias("subset"),
            (col("place") + col("skipped") + 1).alias("place"),
        )
    left, right = (
        subsets.drop("place").toDF(f"item_{side}", f"baskets_{side}", "subset")
        for side in "ab"
    )
    shared_baskets = array_intersect("baskets_a", "baskets_b")
    pairs = lookup_join(left, right.hint("merge"), ["subset"]).filter(
        col("item_a") < col("item_b")
    )
    unique_pairs = pairs.filter(
        F.slice(shared_baskets, 1, min_support) == col("subset")
    )
    return unique_pairs.select(
        "item_a", "item_b", size(shared_baskets).cast("long").alias("shared")
    )


def _find_common_item_pairs(
    basket_items: DataFrame, profiles: DataFrame, tile_items: int
) -> DataFrame:
    """Count the shared baskets of pairs with a common item, using prefix filtering (Chaudhuri et al., ICDE 2006).

    Candidate generation skips each item's suffix: its ``min_support - 1`` largest baskets. A qualifying pair still
    co-occurs in the smallest basket it shares. Suffix baskets are probed only for candidate pairs.
    """
    prefixes = basket_items.filter(col("basket") <= col("limit.last_paired"))
    candidates = _count_cooccurrences(prefixes, tile_items)
    for side in "ab":
        candidates = lookup_join(
            candidates,
            profiles.drop("is_rare").toDF(f"item_{side}", f"limit_{side}"),
            [f"item_{side}"],
        )

    # Any shared basket not yet counted is in the suffix of the item whose prefix ends first.
    a_ends_first = col("limit_a.last_paired") <= col("limit_b.last_paired")
    suffix = when(a_ends_first, col("limit_a.sat_out")).otherwise(
        col("limit_b.sat_out")
    )
    other_item = when(a_ends_first, col("item_b")).otherwise(col("item_a"))
    probes = candidates.select(
        "item_a",
        "item_b",
        "met",
        other_item.alias("item"),
        explode_outer(suffix).alias("basket"),
    )
    return (
        lookup_join(
            probes,
            basket_items.select("basket", "item", lit(True).alias("found")),
            ["basket", "item"],
            "left",
        )
        .groupBy("item_a", "item_b")
        .agg((F.max("met") + count("found")).alias("shared"))
    )


def _count_cooccurrences(prefixes: DataFrame, tile_items: int) -> DataFrame:
    """Count co-occurrences of common items with any item. Large baskets are hashed into tiles and joined pairwise."""
    num_tiles = ceil(col("basket.basket_size") / tile_items)
    item_tile = pmod(xxhash64("item"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    common = prefixes.filter("NOT is_rare").select(
        "basket", "item", item_tile.alias("tile_a"), all_tiles.alias("tile_b")
    )
    others = prefixes.select(
        "basket",
        col("item").alias("other"),
        "is_rare",
        all_tiles.alias("tile_a"),
        item_tile.alias("tile_b"),
    )
    cooccurrences = merge_join(common, others, ["basket", "tile_a", "tile_b"]).filter(
        "is_rare OR item < other"
    )
    pair_keys = least("item", "other").alias("item_a"), greatest("item", "other").alias(
        "item_b"
    )
    return cooccurrences.groupBy(*pair_keys).agg(count("*").alias("met"))
