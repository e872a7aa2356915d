"""SimHash fingerprints (Charikar, STOC 2002) and near-duplicate search (Manku et al., WWW 2007).

Implemented entirely with built-in DataFrame functions.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.operators.joins import broadcast_if_small, lookup_join
from tillwise.session import materialize

FINGERPRINT_BITS = 64
TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Approximate maximum size of the chunks that a bucket's fingerprints are split into for comparison.
LIST_FINGERPRINTS = 1024


def length_weight(term: Column) -> Column:
    """Weight a term by its length, capped at 8. Long words are rarer and more informative, and unlike weights based on
    corpus frequency, this keeps fingerprints comparable across corpora and runs."""
    return least(length(term), lit(8))


def simhash(
    texts_df: DataFrame,
    by: Sequence[str] = ("doc_id",),
    weight_func: Callable = length_weight,
) -> DataFrame:
    """Compute a 64-bit SimHash ``fingerprint`` of ``text`` for each group of the ``by`` columns.

    Terms are the distinct lowercased runs of letters and digits. Each term votes on every bit with its integer weight
    from ``weight_func``: in favour if the bit is set in its hash, otherwise against. Ties resolve to 0, so a null text
    or one without terms has fingerprint 0. Votes are summed per group, so repeating its rows has no effect.
    """
    terms = array_distinct(split(lower("text"), TERM_SEPARATOR_PATTERN))
    terms_df = texts_df.select(
        struct(*by).alias("key"), explode_outer(terms).alias("term")
    )
    keys = [col("key")[name].alias(f"key_{index}") for index, name in enumerate(by)]
    term_weight = (
        when(col("term") != "", weight_func(col("term"))).otherwise(0).cast("long")
    )
    terms_df = terms_df.select(
        *keys, xxhash64("term").alias("hash"), term_weight.alias("votes")
    )

    # Each sum packs the vote counts for two bits into its lower and upper 32 bits.
    low_bits = range(FINGERPRINT_BITS // 2)
    bit_sums = [
        expr(f"sum((hash >> {bit} & {2**32 + 1}) * votes) AS ayes_{bit}")
        for bit in low_bits
    ]
    fingerprint_sql = " | ".join(
        f"if(2 * (ayes_{bit} >> {shift} & {2**32 - 1}) > votes, 1L << {bit + shift}, 0L)"
        for bit in low_bits
        for shift in (0, 32)
    )
    votes_df = terms_df.groupBy(*terms_df.columns[: len(by)]).agg(
        F.sum("votes").alias("votes"), *bit_sums
    )
    return votes_df.select(*terms_df.columns[: len(by)], expr(fingerprint_sql)).toDF(
        *by, "fingerprint"
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_fingerprint_neighbors(
    distinct_df: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """Find each row's neighbours within Hamming distance ``radius``. ``fingerprint`` must be unique and non-null.

    Returns ``fingerprint`` and ``near``, a bounded array of full rows of ``distinct_df``. A fingerprint can have
    multiple output rows, and each neighbour appears in exactly one of them.

    When split into ``num_blocks`` blocks, two neighbours differ in at most ``radius`` of them. There is one hash table
    per combination of matching blocks; masking out the others gives the same buckets as permuting the selected ones to
    the front. More blocks mean more tables with longer keys: 6 is suitable for billions of fingerprints at radius 3.
    """
    if not 0 <= radius < num_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"blocks must exceed the radius and be at most {FINGERPRINT_BITS}"
        )
    edges = [FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [2**high - 2**low for low, high in zip(edges, edges[1:])]
    masks = [
        (sum(selected) + 2**63) % 2**64 - 2**63
        for selected in combinations(block_masks, num_blocks - radius)
    ]

    rows_df = distinct_df.select("fingerprint", struct("*").alias("row"))
    entries_df = rows_df.select(
        "*", posexplode(lit(masks).cast("array<long>")).alias("table", "mask")
    )
    entries_df = entries_df.withColumn(
        "key", col("fingerprint").bitwiseAND(col("mask"))
    ).drop("mask")
    bucket_cols = ["table", "key"]
    collisions_df = lookup_join(
        entries_df,
        broadcast_if_small(
            entries_df.groupBy(*bucket_cols).count().filter("count > 1")
        ),
        bucket_cols,
    )
    collisions_df = materialize(
        collisions_df.withColumn("lists", ceil(col("count") / LIST_FINGERPRINTS))
    )
    chunks_df = collisions_df.groupBy(
        *bucket_cols, pmod(xxhash64("fingerprint"), "lists").alias("list")
    )
    chunks_df = chunks_df.agg(collect_list("row").alias("others"))
    probes_df = collisions_df.select(
        "fingerprint",
        *bucket_cols,
        explode(sequence(lit(0), col("lists") - 1)).alias("list"),
    )

    def is_first_match(other: Column) -> Column:
        diff_bits = col("fingerprint").bitwiseXOR(other["fingerprint"])
        first_table = coalesce(
            *(
                when(diff_bits.bitwiseAND(mask) == 0, table)
                for table, mask in enumerate(masks)
            )
        )
        return (
            (bit_count(diff_bits) <= radius)
            & (diff_bits != 0)
            & (first_table == col("table"))
        )

    neighbors = F.filter("others", is_first_match).alias("near")
    return lookup_join(probes_df, chunks_df, [*bucket_cols, "list"]).select(
        "fingerprint", neighbors
    )


def count_near_duplicates(
    fingerprints_df: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """For each (``doc_id``, ``fingerprint``) row, count the other rows within ``radius`` bits as ``n_near``.

    ``first_near`` is the smallest id among the row and its neighbours. Fingerprints are deduplicated before the search.
    A null fingerprint has no neighbours.
    """
    rows_df = fingerprints_df.select("doc_id", "fingerprint")
    distinct_df = rows_df.dropna(subset="fingerprint").groupBy("fingerprint")
    distinct_df = distinct_df.agg(
        count("*").alias("copies"), F.min("doc_id").alias("first")
    )
    neighbor_count = aggregate(
        "near.copies", lit(0).cast("long"), lambda acc, x: acc + x
    )
    neighbors_df = find_fingerprint_neighbors(distinct_df, radius, num_blocks).select(
        "fingerprint", neighbor_count, array_min("near.first")
    )
    totals_df = distinct_df.union(neighbors_df).groupBy("fingerprint")
    totals_df = totals_df.agg(
        (F.sum("copies") - 1).alias("n_near"), F.min("first").alias("first")
    )
    return lookup_join(rows_df, totals_df, ["fingerprint"], "left").select(
        *rows_df.columns,
        zeroifnull("n_near").alias("n_near"),
        coalesce("first", "doc_id").alias("first_near"),
    )
