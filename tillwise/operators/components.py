"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillwise.operators.joins import lookup_join
from tillwise.session import delete_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by one of its members.

    Each iteration merges every node into the neighbor with the smallest hash, which removes a constant fraction of the
    nodes regardless of topology. The iteration count is therefore logarithmic in the size of the largest component,
    independent of its diameter, and the edge table only shrinks. Neighbors are aggregated, never collected into lists.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        previous_edges = edges
        edges = materialize(_contract_edges(edges, mappings[-1]))
        delete_materialized(previous_edges)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("_final")
        )
        labels = lookup_join(mapping, final_labels, ["component"], "left").select(
            "node", coalesce("_final", "component").alias("component")
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), side).alias("priority"), col(side).alias("node"))
        for side in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    parents = candidates.groupBy("node").agg(F.min("offer")["node"].alias("choice"))
    # One step of pointer jumping (to the parent's parent) roughly halves the number of iterations.
    return lookup_join(parents, parents.toDF("choice", "component"), ["choice"]).select(
        "node", "component"
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for side in "ab":
        edges = lookup_join(edges, mapping.toDF(side, f"merged_{side}"), [side])
    endpoints = ("merged_a", "merged_b")
    cross_edges = edges.filter(col("merged_a") != col("merged_b"))
    return cross_edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()
