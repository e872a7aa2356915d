"""Exact frequent subsequence mining for histories of any length."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count_distinct,
    create_map,
    expr,
    flatten,
    least,
    lit,
    map_concat,
    map_filter,
    size,
    struct,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    when,
)

from tillwise.operators.joins import lookup_join
from tillwise.operators.ordering import SlicedOrder
from tillwise.session import materialize

MIN_HISTORIES = 2


def find_frequent_subsequences(
    events: DataFrame,
    order: SlicedOrder,
    item_col: str,
    min_support: float,
    max_length: int,
) -> DataFrame:
    """Find patterns of up to ``max_length`` string items that occur in at least ``min_support`` of the histories.

    Each group of ``order`` is one history; null items are skipped, but their history still counts. Returns
    ``pattern``, ``histories`` and ``support``; a pattern must occur in at least two histories.

    PrefixSpan requires each history in one row, so histories are first pruned without losing any pattern: infrequent
    items are dropped, as are events that add no new subsequence of up to ``max_length`` items. The pruned length is
    bounded regardless of the original length.
    """
    # The rollup's grand total counts all histories, so it is the maximum count.
    history_counts = materialize(
        events.rollup(item_col).agg(count_distinct(*order.by).alias("n"))
    )
    total_histories = history_counts.agg(coalesce(F.max("n"), lit(0))).first()[0]
    min_count = max(
        MIN_HISTORIES, math.ceil(Fraction(str(min_support)) * total_histories)
    )
    frequent_items = history_counts.filter(
        col(item_col).isNotNull() & (col("n") >= min_count)
    ).select(item_col)

    def concat_and_prune(chunks: Column) -> Column:
        return when(size(chunks) == 1, chunks[0]).otherwise(
            prune_redundant_items(flatten(chunks), max_length)
        )

    pruned = order.fold(
        lookup_join(events, frequent_items, [item_col], "left_semi"),
        "items",
        array(item_col),
        concat_and_prune,
    )
    histories = materialize(
        pruned.select(transform("items", lambda item: array(item)).alias("sequence"))
    )
    remaining_count = histories.count()
    if remaining_count < min_count:
        patterns = histories.limit(0).withColumn("freq", lit(0).cast("long"))
    else:
        # PrefixSpan rounds minSupport up to a whole count, so subtracting 0.5 yields exactly min_count.
        prefix_span = PrefixSpan(
            minSupport=(min_count - 0.5) / remaining_count, maxPatternLength=max_length
        )
        patterns = prefix_span.findFrequentSequentialPatterns(histories)
    return patterns.select(
        flatten("sequence").alias("pattern"),
        col("freq").alias("histories"),
        try_divide(col("freq"), lit(total_histories)).alias("support"),
    )


def prune_redundant_items(items: Column, max_length: int) -> Column:
    """Shorten an array while preserving all of its subsequences of up to ``max_length`` items.

    An event's depth is the length of the shortest new subsequence it completes: one more than the minimum depth since
    the same item last occurred, or 1 for a new item. Events deeper than ``max_length`` are redundant. Chunks of an
    array can be pruned independently and then concatenated.
    """

    def update_state(state: Column, item: Column) -> Column:
        depth = coalesce(try_element_at(state["depths"], item), lit(1))
        other_depths = map_filter(state["depths"], lambda key, _: key != item)
        depths = map_concat(
            transform_values(other_depths, lambda _, value: least(value, depth + 1)),
            create_map(item, depth + 1),
        )
        next_state = struct(
            array_append(state["kept"], item).alias("kept"), depths.alias("depths")
        )
        return when(depth > max_length, state).otherwise(next_state)

    initial_state = expr(
        "cast(struct(array(), map()) AS struct<kept: array<string>, depths: map<string, int>>)"
    )
    return when(size(items) <= max_length, items).otherwise(
        aggregate(items, initial_state, update_state)["kept"]
    )
