"""An exact Jaccard self-join over word shingles, using the size-aware algorithm (Deng, Tao and Li, SIGMOD 2018).

Two sets that reach the threshold share at least two of their rarest shingles, which form a set's prefix signature.
Small signatures enumerate their 2-subsets and are joined on them, regardless of shingle frequency. Large signatures
would have too many subsets, so they probe an inverted index and count matches. The size cutoff between the two
minimizes the estimated cost. Candidates are then verified exactly on the full sets.

Identical sets are deduplicated before the join. Similar sets are grouped into buckets of bounded size (the ``bundle``
column), and the index and subsets refer to buckets, so thousands of near-duplicates produce a few bucket pairs rather
than one row per document pair. Shingles and sets are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    log2,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.arrays import counts_to_offsets
from tillwise.llm.documents import sanitize_text, filter_by_ids, exclude_ids
from tillwise.llm.memory import materialize_and_release_memory
from tillwise.llm.tasks import Columns, map_batches
from tillwise.llm.words import (
    NON_WHITESPACE_TABLE,
    Words,
    ngram_hashes,
    split_text_batches,
)
from tillwise.operators.components import connected_components
from tillwise.operators.joins import lookup_join
from tillwise.operators.top import latest_per_key
from tillwise.session import collect_bounded, delete_materialized

# Approximate limits on the sets and shingles per bucket. A single large set can exceed the shingle limit.
BUNDLE_SETS = 512
SHINGLES_PER_BUCKET = 2**17
SHINGLE_BATCH_SIZE = 2**12
SIZE_STEPS_PER_DOUBLING = 4
LINKS_PER_TASK = 2**19
LINK_SCHEMA = "set_id long, root long, partners long"


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    size_cutoff: int | None = None,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``), linking those with Jaccard similarity >= ``min_percent`` (51 to 100).

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``n_links``
    (the number of other rows directly linked) for each input row. Text is split on ASCII whitespace, and A to Z are
    lowercased. A text with fewer than ``shingle_words`` words is a single shingle; a null or blank text has no shingles
    and no links. Signatures up to ``size_cutoff`` are treated as small; the value does not affect the result.
    """
    if not 50 < min_percent <= 100:
        raise ValueError("min_percent must be above 50 and at most 100")
    docs = docs.select("doc_id", "text")
    doc_sets = materialize_and_release_memory(
        build_shingle_sets(docs, shingle_words, share=0).drop("shingles")
    )
    sets = doc_sets.dropna(subset="set_id").groupBy("set_id", "n_shingles")
    sets = sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))

    candidate_sets = materialize_and_release_memory(
        _prune_isolated_sets(docs, sets, shingle_words, min_percent)
    )
    full_sets = latest_per_key(
        build_shingle_sets(filter_by_ids(docs, candidate_sets), shingle_words),
        ["set_id"],
        ["doc_id"],
    )
    candidate_sets = materialize_and_release_memory(
        full_sets.select("set_id", "shingles").join(candidate_sets, "set_id")
    )
    signatures = materialize_and_release_memory(
        _assign_buckets(
            materialize_and_release_memory(
                _build_prefix_signatures(candidate_sets, min_percent)
            )
        )
    )
    links = materialize_and_release_memory(
        _verify_candidates(
            _find_candidate_bucket_pairs(signatures, size_cutoff),
            signatures,
            candidate_sets,
            min_percent,
        )
    )

    labeled_sets = materialize_and_release_memory(
        candidate_sets.select("set_id", "doc_id").join(
            _label_components(links), "set_id"
        )
    )
    for intermediate_df in (candidate_sets, signatures, links):
        delete_materialized(intermediate_df)
    min_doc_ids = labeled_sets.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    set_components = sets.join(
        lookup_join(labeled_sets.drop("doc_id"), min_doc_ids, ["label"]),
        "set_id",
        "left",
    ).select(
        "set_id",
        coalesce("smallest", "doc_id").alias("component_id"),
        (col("copies") - 1 + zeroifnull("partners")).alias("n_links"),
    )
    return lookup_join(doc_sets, set_components, ["set_id"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each component found by ``jaccard_components``.

    Texts without words are never clustered and are kept. Distinct texts that share an id are all kept if any one is.
    """
    components = jaccard_components(docs, shingle_words, min_percent)
    is_representative = bool_or(col("doc_id").eqNullSafe(col("component_id")))
    id_stats = components.groupBy("doc_id").agg(
        is_representative.alias("stays"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize_and_release_memory(
        id_stats.filter("NOT stays OR rows > 1")
    )
    unique_docs = exclude_ids(docs, duplicate_ids)
    repeated_ids = duplicate_ids.filter("stays")
    return (
        unique_docs
        if repeated_ids.isEmpty()
        else unique_docs.union(
            filter_by_ids(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
        )
    )


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, share: float = 1.0
) -> DataFrame:
    """Return ``doc_id``, ``set_id`` (null for the empty set), ``n_shingles`` and hashed ``shingles`` for each row.

    ``shingles`` contains only the hashes in the lowest ``share`` of the hash range.
    """
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = Words.of(pc.ascii_lower(batch["text"]), NON_WHITESPACE_TABLE)
            padded_lengths = np.where(
                words.counts, np.maximum(words.counts, shingle_words), shingle_words - 1
            )
            hashes = ngram_hashes(
                words.laid_out(words.hashes(), padded_lengths), shingle_words
            ).view(np.int64)
            set_ids, sizes, sampled_shingles = [], [], []
            for start, count in zip(
                counts_to_offsets(padded_lengths).tolist(),
                (padded_lengths - shingle_words + 1).tolist(),
            ):
                shingles = np.sort(hashes[start : start + count])
                shingles = np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
                set_ids.append(int(shingles.sum()) if count else None)
                sizes.append(len(shingles))
                sampled_shingles.append(
                    shingles[: shingles.searchsorted(max_hash, "right")]
                )
            yield batch["doc_id"], set_ids, sizes, sampled_shingles

    schema = "doc_id long, set_id long, n_shingles long, shingles array<long>"
    return map_batches(docs.select("doc_id", sanitize_text()), hash_shingles, schema)


def choose_signature_size_cutoff(
    signatures: DataFrame, inverted_index: DataFrame
) -> int:
    """Return the signature size up to which enumerating subsets saves the most work over probing ``inverted_index``."""
    postings = signatures.select(
        size("signature").alias("size"), explode("signature").alias("shingle")
    )
    size_bins = lookup_join(
        postings, inverted_index.groupBy("shingle").count(), ["shingle"]
    ).groupBy(ceil(log2("size") * SIZE_STEPS_PER_DOUBLING))
    savings = size_bins.agg(
        F.max("size").alias("size"),
        F.sum(col("count") - (col("size") - 1) / 2).alias("saving"),
    )
    rows = sorted(
        collect_bounded(savings.select("size", "saving"), 32 * SIZE_STEPS_PER_DOUBLING)
    )
    return max(
        [
            (0, 0),
            *zip(accumulate(row.saving for row in rows), (row.size for row in rows)),
        ]
    )[1]


def _max_missing_shingles(min_percent: int) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a matching set."""
    return expr(f"n_shingles * {100 - min_percent} div 100")


def _prune_isolated_sets(
    docs: DataFrame, sets: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Filter out sets that have too many unique shingles to match any other set.

    Sampling part of the hash range is enough to rule out most texts and avoids most of the shuffle. There are no false
    negatives: any set that the sample cannot rule out proceeds to the join.
    """
    sampled_sets = build_shingle_sets(
        docs, shingle_words, share=0.1 + 1.5 * (100 - min_percent) / 100
    )
    shingle_owners = sampled_sets.select(
        "set_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_owners = shingle_owners.agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("other")
    )
    unique_counts = (
        shingle_owners.filter("set_id = other")
        .groupBy("set_id")
        .agg(F.count("*").alias("own"))
    )
    return (
        sets.join(unique_counts, "set_id", "left")
        .filter(zeroifnull("own") <= _max_missing_shingles(min_percent))
        .drop("own")
    )


def _build_prefix_signatures(sets: DataFrame, min_percent: int) -> DataFrame:
    """Take each set's ``_max_missing_shingles`` + 2 rarest shingles, then drop those that occur in no other set."""
    postings = sets.select("set_id", "n_shingles", explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    ranked = lookup_join(postings, shared_shingles, ["shingle"]).groupBy(
        "set_id", "n_shingles"
    )
    ranked = ranked.agg(
        sort_array(collect_list(struct("count", "shingle")))["shingle"].alias("shared")
    )
    prefix_length = (
        _max_missing_shingles(min_percent) + 2 - (col("n_shingles") - size("shared"))
    )
    signature = sort_array(F.slice("shared", 1, prefix_length.cast("int")))
    return ranked.filter(prefix_length >= 2).select(
        "set_id", "n_shingles", signature.alias("signature")
    )


def _assign_buckets(signatures: DataFrame) -> DataFrame:
    """Add a bucket id (``bundle``) keyed on each signature's most frequent shingle, salted to bound bucket size."""
    postings = signatures.select("set_id", explode("signature").alias("shingle"))
    postings_by_set = lookup_join(
        postings, postings.groupBy("shingle").count(), ["shingle"]
    ).groupBy("set_id")
    keyed_signatures = signatures.join(
        postings_by_set.agg(
            F.max(struct("count", "shingle"))["shingle"].alias("anchor")
        ),
        "set_id",
    )
    load_factor = greatest(
        F.count("*") / BUNDLE_SETS, F.sum("n_shingles") / SHINGLES_PER_BUCKET
    )
    bucket_counts = keyed_signatures.groupBy("anchor").agg(
        ceil(load_factor).alias("pieces")
    )
    bucket_id = xxhash64("anchor", pmod("set_id", "pieces"))
    return lookup_join(keyed_signatures, bucket_counts, ["anchor"]).select(
        "set_id", "signature", bucket_id.alias("bundle")
    )


def _find_candidate_bucket_pairs(
    signatures: DataFrame, size_cutoff: int | None
) -> DataFrame:
    """Return the bucket pairs (``a`` <= ``b``) in which two signatures may share at least two shingles."""

    def build_inverted_index(df: DataFrame) -> DataFrame:
        return df.select(explode("signature").alias("shingle"), "bundle").distinct()

    inverted_index = build_inverted_index(signatures)
    is_small = size("signature") <= (
        choose_signature_size_cutoff(signatures, inverted_index)
        if size_cutoff is None
        else size_cutoff
    )

    first_shingles = signatures.filter(is_small).select(
        "bundle", "signature", posexplode("signature").alias("place", "first")
    )
    second_shingle = explode(
        F.slice("signature", col("place") + 2, size("signature"))
    ).alias("second")
    subsets = (
        first_shingles.select("bundle", "first", second_shingle)
        .select(xxhash64("first", "second"), "bundle")
        .distinct()
    )
    small_pairs = lookup_join(
        subsets.toDF("subset", "a"), subsets.toDF("subset", "b"), ["subset"]
    ).filter("a <= b")

    matches = lookup_join(
        build_inverted_index(signatures.filter(~is_small)).toDF("shingle", "a"),
        inverted_index.toDF("shingle", "b"),
        ["shingle"],
    )
    large_pairs = matches.groupBy("a", "b").count().filter("count >= 2")
    return (
        small_pairs.select("a", "b")
        .union(large_pairs.select(least("a", "b"), greatest("a", "b")))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, signatures: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Verify each bucket pair and return its matching sets with their local ``root`` and match count (``partners``)."""
    buckets = sets.join(signatures.select("set_id", "bundle"), "set_id").groupBy(
        "bundle"
    )
    buckets = buckets.agg(
        collect_list(struct("set_id", "copies", "shingles")).alias("sets")
    )
    pairs = lookup_join(candidates, buckets.toDF("a", "left"), ["a"])
    pairs = lookup_join(pairs, buckets.toDF("b", "right"), ["b"])

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            bucket_pairs = zip(batch["left"], batch["right"], batch["same"].to_pylist())
            links = [
                _compare_buckets(left.values, right.values, same_bucket, min_percent)
                for left, right, same_bucket in bucket_pairs
            ]
            yield np.concatenate(links, axis=1)

    bucket_pairs = pairs.select("left", "right", (col("a") == col("b")).alias("same"))
    return map_batches(bucket_pairs, verify_batches, LINK_SCHEMA)


def _compare_buckets(
    left: pa.StructArray, right: pa.StructArray, same_bucket: bool, min_percent: int
) -> np.ndarray:
    """Compare two buckets exactly and reduce the matches to three array rows: set id, root and match count."""
    ids, copies = (
        [side.field(name).to_numpy() for side in (left, right)]
        for name in ("set_id", "copies")
    )
    shingles = [side.field("shingles") for side in (left, right)]
    intersection = _intersection_sizes(*shingles)
    union = (
        np.add.outer(
            *(side.value_lengths().to_numpy().astype(np.int64) for side in shingles)
        )
        - intersection
    )
    is_match = 100 * intersection >= min_percent * union
    rows, columns = np.nonzero(
        is_match & np.less.outer(*ids) if same_bucket else is_match
    )

    return _union_find(
        [ids[0][rows], ids[1][columns]], [copies[1][columns], copies[0][rows]]
    )


def _union_find(
    endpoints: list[np.ndarray], match_counts: list[np.ndarray]
) -> np.ndarray:
    """Return each set id, its root and its total match count, given both endpoints of each edge and their counts."""
    nodes, sources = np.unique(np.concatenate(endpoints), return_inverse=True)
    roots = np.arange(len(nodes))
    targets = np.roll(sources, len(endpoints[0]))
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, roots[sources], roots[targets])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.stack(
        [
            nodes,
            nodes[roots],
            np.bincount(sources, np.concatenate(match_counts)).astype(np.int64),
        ]
    )


def _label_components(links: DataFrame) -> DataFrame:
    """Return each linked set's match count (``partners``) and connected component ``label``.

    Each task first runs union-find on a bounded number of edges. The distributed connected components step then only
    has to merge the roots that different tasks assigned to the same set.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if partition_batches := list(batches):
            set_ids, roots, match_counts = (
                column.to_numpy() for column in pa.Table.from_batches(partition_batches)
            )
            yield _union_find(
                [set_ids, roots], [match_counts, np.zeros_like(match_counts)]
            )

    partitioned_links = links.repartition(1 + links.count() // LINKS_PER_TASK, "set_id")
    local_components = materialize_and_release_memory(
        map_batches(partitioned_links, merge_partition, LINK_SCHEMA)
    )
    sets = local_components.groupBy("set_id").agg(
        F.sum("partners").alias("partners"), F.min("root").alias("label")
    )
    unresolved_links = (
        lookup_join(local_components, sets, ["set_id"])
        .filter("root <> label")
        .select("root", "label")
        .toDF("a", "b")
    )
    if unresolved_links.isEmpty():
        return sets
    joined = lookup_join(
        sets,
        connected_components(unresolved_links.distinct()).toDF("label", "final"),
        ["label"],
        "left",
    )
    return joined.select(
        "set_id", "partners", coalesce("final", "label").alias("label")
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying indicator matrices in batches of bounded width."""
    values = [side.flatten() for side in (left, right)]
    shared_shingles = pc.unique(values[0].filter(pc.is_in(*values)))
    columns = [
        pc.index_in(side, shared_shingles).fill_null(-1).to_numpy() for side in values
    ]
    rows = [
        np.repeat(np.arange(len(side)), side.value_lengths()) for side in (left, right)
    ]
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), SHINGLE_BATCH_SIZE):
        width = min(SHINGLE_BATCH_SIZE, len(shared_shingles) - start)
        indicators = [np.zeros((count, width), np.float32) for count in sizes.shape]
        for matrix, row, column in zip(indicators, rows, columns):
            in_batch = (column >= start) & (column < start + width)
            matrix[row[in_batch], column[in_batch] - start] = 1
        sizes += (indicators[0] @ indicators[1].T).astype(np.int64)
    return sizes
