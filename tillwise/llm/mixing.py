"""Mix sources to target weights with pivotal rounding (Deville and Tillé, Biometrika 1998), using DataFrame functions.

A source sampled at a rate of 1.4 contributes each document once, and a second time with probability 0.4. With
independent draws, a few long documents could push the total far from its target. Pivotal rounding instead pairs up
undecided documents and transfers expected word count (mass) between them until one is decided, which preserves both
the inclusion probabilities and the total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.memory import materialize_and_release_memory
from tillwise.operators.joins import broadcast_if_small, lookup_join
from tillwise.operators.ordering import SlicedOrder
from tillwise.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Average number of undecided documents per node of the reduction tree.
FAN_IN = 128


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, round-robin in code point order with nulls last."""
    sort_keys = [
        isnull("source").alias("is_null"),
        coalesce("source", lit("")).alias("name"),
    ]
    sources = materialize(docs.select("source", *sort_keys).distinct())
    ranked = SlicedOrder.of(sources, [], ["is_null", "name"]).row_number(
        sources, "rank"
    )
    weight_index = ((col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in weight_cycle]), weight_index).alias(
            "weight"
        ),
    )


def compute_source_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` column to rows of ``source``, ``source_size`` and ``weight``.

    A budget of ``total_share`` times the total size is allocated by weight. Each source is capped at ``max_copies``
    times its size, and the excess is redistributed among the others. A null or non-positive weight gives a target of 0.
    """
    cap = col("source_size") * max_copies
    weighted_sources = sources.filter("weight > 0").withColumns(
        {"full_at": cap / col("weight"), "tie": xxhash64("source")}
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum(greatest("weight", lit(0)))
    ).first()
    saturation_order = SlicedOrder.of(weighted_sources, [], ["full_at", "tie"])
    running_totals = saturation_order.running_totals(
        weighted_sources, caps=cap, weights=col("weight")
    )
    # Water-filling: compute words per unit of weight assuming only the preceding sources are capped, then take the max.
    remaining_words = total_share * (total_size or 0) - (col("caps") - cap)
    remaining_weight = (total_weight or 0) - (col("weights") - col("weight"))
    words_per_weight = (
        running_totals.agg(
            F.max(try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target",
        least(cap, words_per_weight * greatest("weight", lit(0))).cast("double"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document (``doc_id``, ``source``, ``text``) to include in the mix.

    Also returns the document's ``size`` in words (0 for null text) and its source's ``source_size`` and ``target``.
    Each source's sampled word count is within half a document of its target. Null is treated as a regular source, and
    rows with the same id and source count as one document. The plan is deterministic for the given rows and ``seed``,
    regardless of row order or partitioning.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN)))
    doc_sizes = materialize_and_release_memory(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weighted_sources = lookup_join(
        sources,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    targets = broadcast_if_small(
        compute_source_targets(materialize(weighted_sources), total_share, max_copies)
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    doc_rates = lookup_join(doc_sizes, targets, ["source"]).withColumn(
        "rate", sampling_rate
    )

    hash_key = xxhash64(lit(seed), "source", "doc_id")
    fraction = col("rate") % 1
    size = col("size").cast("double")
    undecided = doc_rates.filter((fraction > 0) & (size > 0)).select(
        "source",
        pmod(hash_key, ceil(col("documents") / FAN_IN)).alias("node"),
        struct(
            hash_key.alias("key"),
            "doc_id",
            size.alias("size"),
            (fraction * size).alias("mass"),
        ).alias("entry"),
    )
    rounded_up = _pivotal_rounding(
        undecided, targets.agg(F.max("documents")).first()[0] or 1
    )
    # Documents without words have no mass to transfer, so they are sampled independently.
    extra_copy = (
        when(size == 0, _hash_to_uniform(hash_key) < fraction)
        .otherwise(col("up").isNotNull())
        .cast("int")
    )
    plan = lookup_join(
        doc_rates, rounded_up.withColumn("up", lit(True)), ["source", "doc_id"], "left"
    )
    copies = (floor("rate") + extra_copy).cast("int").alias("copies")
    return plan.select("doc_id", "source", "size", "source_size", "target", copies)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` according to its ``copies`` in ``plan``. Copies keep their ``doc_id``."""
    selected = broadcast_if_small(
        plan.filter("copies > 0").select("doc_id", "source", "copies")
    )
    joined = docs.join(
        selected,
        [docs[name].eqNullSafe(selected[name]) for name in ("doc_id", "source")],
    )
    return joined.select(inline(array_repeat(struct(docs["*"]), selected["copies"])))


def _pivotal_rounding(undecided: DataFrame, max_docs_per_source: int) -> DataFrame:
    """Return the ``source`` and ``doc_id`` of the entries that are rounded up.

    Each node of the reduction tree resolves all but one of its entries and passes that one to its parent. The last
    entry of each source is rounded to nearest.
    """
    winners_by_level, tree_capacity = [], 1
    while not winners_by_level or tree_capacity < max_docs_per_source:
        nodes = undecided.groupBy("source", "node").agg(
            sort_array(collect_list("entry")).alias("entries")
        )
        entries = col("entries")
        initial_state = struct(
            entries[0].alias("entry"), F.slice(entries["doc_id"], 1, 0).alias("winners")
        )
        state = aggregate(
            F.slice(entries, 2, F.size(entries)),
            initial_state.cast(_state_type(undecided)),
            _pivotal_step,
        )
        reduced_nodes = materialize_and_release_memory(
            nodes.select("source", "node", state.alias("state"))
        )
        winners_by_level.append(
            reduced_nodes.select("source", explode("state.winners").alias("doc_id"))
        )
        undecided = reduced_nodes.select(
            "source", expr(f"node div {FAN_IN} AS node"), "state.entry"
        )
        tree_capacity *= FAN_IN
    rounded_up = undecided.filter("2 * entry.mass >= entry.size").select(
        "source", "entry.doc_id"
    )
    for level_winners in winners_by_level:
        rounded_up = rounded_up.union(level_winners)
    return rounded_up


def _state_type(undecided: DataFrame) -> str:
    entry_type = undecided.schema["entry"].dataType
    return f"struct<entry: {entry_type.simpleString()}, winners: array<{entry_type['doc_id'].dataType.simpleString()}>>"


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Transfer as much mass as fits to one of two entries, chosen at random so that both expectations are preserved."""
    current = state["entry"]
    total_mass = current["mass"] + challenger["mass"]

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        saturated_state = struct(
            donor.withField("mass", total_mass - receiver["size"]).alias("entry"),
            array_append(state["winners"], receiver["doc_id"]).alias("winners"),
        )
        unsaturated_state = struct(
            receiver.withField("mass", total_mass).alias("entry"),
            state["winners"].alias("winners"),
        )
        return when(total_mass >= receiver["size"], saturated_state).otherwise(
            unsaturated_state
        )

    max_mass = least(current["size"], total_mass)
    min_mass = greatest(total_mass - challenger["size"], lit(0.0))
    current_receives = (
        _hash_to_uniform(current["key"], challenger["key"]) * (max_mass - min_mass)
        < current["mass"] - min_mass
    )
    return when(current_receives, transfer_mass(current, challenger)).otherwise(
        transfer_mass(challenger, current)
    )


def _hash_to_uniform(*keys: Column) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53
