"""Traversal of linked lists of any length in a logarithmic number of joins."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
)

from tillwise.operators.joins import lookup_join
from tillwise.session import delete_materialized, materialize, run_concurrently

BLOCK_BITS = 16


def follow_chains(links: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    """Traverse each chain from its first link until it ends, reaches a dangling pointer or forms a cycle.

    ``links`` has the ``chain_keys`` columns, ``node`` (unique within a chain; null for its first link), ``successor``
    (null for its last link), ``weight`` and a unique integer ``arrival``. Returns, for each chain with a first link,
    the number of ``links`` traversed, their total ``weight``, and the ``successor`` of the last one.

    Links that arrived in chain order are first merged into runs, which usually leaves only a few per chain.
    The runs are then traversed by pointer doubling, so arrival order affects only performance.
    """
    runs = materialize(_merge_runs(links, chain_keys))
    visited = runs.filter(col("node").isNull()).select(
        *chain_keys, "node", lit(0).cast("long").alias("depth")
    )
    jumps = runs.filter(col("successor").isNotNull()).select(
        *chain_keys, "node", col("successor").alias("target")
    )

    # Loop invariant: `visited` holds the runs fewer than `stride` steps from the start; each jump spans `stride` steps.
    stride, checkpoints = 1, []
    while True:
        frontier = lookup_join(visited, jumps, [*chain_keys, "node"]).select(
            *chain_keys, "target", col("depth") + stride
        )
        visited = (
            visited.union(frontier)
            .groupBy(*chain_keys, "node")
            .agg(F.min("depth").alias("depth"))
        )
        next_jumps = jumps.toDF(*chain_keys, "target", "_beyond")
        jumps = lookup_join(jumps, next_jumps, [*chain_keys, "target"]).select(
            *chain_keys, "node", col("_beyond").alias("target")
        )
        previous = checkpoints
        checkpoints = run_concurrently(
            [runs], [partial(materialize, df) for df in (visited, jumps)]
        )
        for checkpoint in previous:
            delete_materialized(checkpoint)
        visited, jumps = checkpoints
        stride *= 2
        if visited.filter(col("depth") == stride - 1).isEmpty():
            break

    reachable_runs = lookup_join(runs, visited, [*chain_keys, "node"])
    return reachable_runs.groupBy(*chain_keys).agg(
        F.sum("links").alias("links"),
        F.sum("weight").alias("weight"),
        max_by("successor", "depth").alias("successor"),
    )


def _merge_runs(links: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    """Merge links whose successor is the next arrival into runs, within bounded blocks of arrival numbers."""
    window = Window.partitionBy(*chain_keys, "_block").orderBy("arrival")
    links = links.withColumn("_block", shiftright("arrival", BLOCK_BITS)).withColumns(
        {
            "_leads_on": coalesce(
                col("successor") == lead("node").over(window), lit(False)
            ),
            "_follows": coalesce(
                col("node") == lag("successor").over(window), lit(False)
            ),
        }
    )
    # A run can only be entered at its head, so also split it at any node that a non-adjacent link points to.
    entry_nodes = links.filter(~col("_leads_on") & col("successor").isNotNull())
    entry_nodes = entry_nodes.select(
        *chain_keys, col("successor").alias("node"), lit(True).alias("_entered")
    ).distinct()
    is_head = ~col("_follows") | col("_entered").isNotNull()
    return (
        lookup_join(links, entry_nodes, [*chain_keys, "node"], "left")
        .withColumn("_run", count_if(is_head).over(window))
        .groupBy(*chain_keys, "_block", "_run")
        .agg(
            min_by("node", "arrival").alias("node"),
            max_by("successor", "arrival").alias("successor"),
            count("*").alias("links"),
            F.sum("weight").alias("weight"),
        )
        .drop("_block", "_run")
    )
