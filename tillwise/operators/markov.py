"""Absorption probabilities of a Markov chain defined by transition counts."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, posexplode

from tillwise.operators.joins import lookup_join, merge_join
from tillwise.operators.ordering import SlicedOrder
from tillwise.session import delete_materialized, materialize, materialize_observing

# Maximum number of rows and columns in a tile of the transition matrix (2 MB per tile).
BLOCK_STATES = 512
SUCCESS = -1


def absorption_probabilities(
    transitions: DataFrame, max_block_size: int = BLOCK_STATES
) -> DataFrame:
    """Return the ``probability`` that each ``state`` is eventually absorbed in the success state.

    ``transitions`` has one row per ``state`` and ``next_state``, with the count in ``moves``. A null next state means
    absorption, and ``successes`` counts how many of those transitions succeed. Every state must be able to reach
    absorption.

    Each iteration eliminates one block of states by replacing its incoming transitions with its outgoing ones. The
    result is exact after one iteration per block, regardless of the time to absorption. Empty tiles are not stored.
    """
    # Self-loops only delay absorption and do not change its probability.
    outgoing = transitions.filter(~col("next_state").eqNullSafe(col("state")))
    totals = materialize(outgoing.groupBy("state").agg(F.sum("moves").alias("total")))
    numbered = SlicedOrder.of(totals, [], ["state"]).row_number(totals, "number")
    states, num_states = materialize_observing(
        numbered.withColumn("number", col("number") - 1), count("*")
    )
    num_blocks = max(math.ceil(num_states / max_block_size), 1)
    size = max(math.ceil(num_states / num_blocks), 1)
    states = states.selectExpr(
        "state",
        "total",
        f"number div {size} AS block",
        f"int(number % {size}) AS place",
    )

    tiles = materialize(_build_transition_tiles(outgoing, states, size))
    for block in range(num_blocks):
        previous_tiles = tiles
        tiles = materialize(_eliminate_block(tiles, block, size))
        delete_materialized(previous_tiles)
    probabilities = tiles.select("source", posexplode(F.slice("tile", 1, size))).toDF(
        "block", "place", "probability"
    )
    return merge_join(states, probabilities, ["block", "place"]).select(
        "state", "probability"
    )


def _build_transition_tiles(
    transitions: DataFrame, states: DataFrame, size: int
) -> DataFrame:
    """Build a column-major tile of transition probabilities for each connected ``source`` and ``target`` block.

    Success is the first state of a dedicated block, to which every block has a tile.
    """
    with_targets = lookup_join(
        transitions,
        states.drop("total").toDF("next_state", "target", "target_place"),
        ["next_state"],
        "left",
    )
    cells = lookup_join(with_targets, states, ["state"]).selectExpr(
        "block AS source",
        f"""stack(2, target, target_place * {size} + place, moves / total,
                     {SUCCESS}L, place, successes / total) AS (target, cell, share)""",
    )

    def build_dense_tile(key: tuple, tile_cells: pa.Table) -> pa.Table:
        tile = np.bincount(tile_cells["cell"], tile_cells["share"], size * size)
        return pa.table({"source": key[:1], "target": key[1:], "tile": [tile]})

    by_tile = cells.dropna(subset="target").groupBy("source", "target")
    return by_tile.applyInArrow(
        build_dense_tile, "source long, target long, tile array<double>"
    )


def _eliminate_block(tiles: DataFrame, block: int, size: int) -> DataFrame:
    def apply_matrix_op(op, *tile_cols: str) -> Column:
        def to_matrix(tile: pa.ListScalar) -> np.ndarray:
            return (
                tile.values.to_numpy().reshape(size, size).T
                if tile.is_valid
                else np.zeros((size, size))
            )

        @arrow_udf("array<double>")
        def matrix_udf(*columns: pa.Array) -> pa.Array:
            return pa.array(
                [op(*map(to_matrix, row)).T.ravel() for row in zip(*columns)],
                pa.list_(pa.float64()),
            )

        return matrix_udf(*tile_cols).alias("tile")

    from_block = col("source") == block
    to_block = col("target") == block
    diagonal = tiles.filter(from_block & to_block).select(
        "source", col("tile").alias("inside")
    )
    outgoing = merge_join(
        tiles.filter(from_block & ~to_block), diagonal, "source", "left"
    ).select(
        "source",
        "target",
        apply_matrix_op(
            lambda out, diag: np.linalg.solve(np.eye(size) - diag, out),
            "tile",
            "inside",
        ),
    )
    incoming = tiles.filter(~from_block & to_block).toDF("source", "through", "way_in")
    # Pair only the tile indices first, then join in the tile data on keys that spread across all tasks.
    tile_pairs = merge_join(
        incoming.drop("way_in"),
        outgoing.drop("tile").toDF("through", "target"),
        "through",
    )
    tile_pairs = lookup_join(
        tile_pairs.drop("through"), incoming.drop("through").hint("merge"), ["source"]
    )
    tile_pairs = lookup_join(
        tile_pairs,
        outgoing.select("target", col("tile").alias("way_out")).hint("merge"),
        ["target"],
    )
    joined = merge_join(
        tiles.filter(~from_block & ~to_block), tile_pairs, ["source", "target"], "full"
    )
    updated_tile = apply_matrix_op(
        lambda direct, p_in, p_out: direct + p_in @ p_out, "tile", "way_in", "way_out"
    )
    return joined.select("source", "target", updated_tile).union(outgoing)
