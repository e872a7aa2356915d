"""Exact similarity self-join for strings at Damerau-Levenshtein distance 1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    count,
    exists,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    reverse,
    right,
    sequence,
    substr,
    when,
    xxhash64,
)

from tillwise.operators.joins import lookup_join, merge_join
from tillwise.session import materialize

NUM_SEGMENTS = 3

# Maximum block size for pairwise comparison. Up to this size, a string needs fewer comparisons than an email address
# would need edit-hash lookups.
MAX_COMPARED = 16


def one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Find all pairs of ``text`` values that differ by one insertion, substitution or transposition of code points.

    Returns ``text_a`` < ``text_b``. The input must be deduplicated and is scanned several times.

    Strings that are identical outside one segment form a block. Only small blocks are compared pairwise. In larger
    blocks, strings are joined on the hashes of their single-edit variants. Barring hash collisions, every match is a
    true pair, so the cost grows only with the input and output sizes.
    """
    segments = materialize(_find_candidate_segments(texts))
    candidates = _candidate_pairs_by_blocking(segments.filter("is_small")).unionByName(
        _candidate_pairs_by_edit_hash(segments.filter("NOT is_small"))
    )
    pair_cols = ("one_text", "other_text")
    verified = candidates.filter(_is_one_edit_apart(*map(col, pair_cols)))
    return verified.select(
        least(*pair_cols).alias("text_a"), greatest(*pair_cols).alias("text_b")
    ).distinct()


def _find_candidate_segments(texts: DataFrame) -> DataFrame:
    """Find the segments (``first`` to ``last``) of each string in which an edit could produce another input string.

    Two strings one edit apart match before and after the segment where the edit starts, so they share a ``block`` key.
    Segments are defined on the shorter string, so each string is emitted both as the shorter (or equal-length) side and
    as the longer side, and a block needs at least one shorter side. Few segments have a match, so rows carry only a
    hash of their string until the rest are filtered out.
    """
    text = col("text")
    is_longer = col("is_longer")
    base_length = length(text) - is_longer.cast("int")
    first, last = (
        (base_length * index / NUM_SEGMENTS).cast("int") + 1
        for index in (col("zone") - 1, col("zone"))
    )
    block_key = xxhash64(
        base_length, "zone", left(text, first - 1), right(text, base_length - last)
    )

    hashed = texts.filter(text.isNotNull()).withColumn("own", xxhash64(text))
    segments = hashed.selectExpr("*", "explode(array(false, true)) AS is_longer")
    segments = segments.selectExpr("*", f"explode(sequence(1, {NUM_SEGMENTS})) AS zone")
    segments = segments.filter(base_length >= 0).select(
        "own", "is_longer", "zone", block_key.alias("block")
    )
    blocks = segments.groupBy("block").agg(
        count("*").alias("texts"), bool_and(is_longer).alias("all_longer")
    )
    shared_blocks = blocks.filter("texts > 1 AND NOT all_longer").selectExpr(
        "block", f"texts <= {MAX_COMPARED} AS is_small"
    )
    candidates = merge_join(
        lookup_join(segments, shared_blocks, ["block"]), hashed, "own"
    )
    return candidates.select(
        "text",
        "is_longer",
        first.alias("first"),
        last.alias("last"),
        "block",
        "is_small",
    )


def _candidate_pairs_by_blocking(segments: DataFrame) -> DataFrame:
    """Return all pairs within each block, except those where both strings are on the longer side."""
    shorter = segments.filter(~col("is_longer")).selectExpr("block", "text AS one_text")
    pairs = merge_join(
        shorter,
        segments.selectExpr("block", "text AS other_text", "is_longer"),
        "block",
    )
    return pairs.filter("is_longer OR one_text < other_text").select(
        "one_text", "other_text"
    )


def _candidate_pairs_by_edit_hash(segments: DataFrame) -> DataFrame:
    """Return candidate pairs by joining on the hashes of the single-edit variants within each segment."""
    positions = segments.select(
        "text", "is_longer", explode(sequence("first", "last")).alias("at")
    )
    text, pos = col("text"), col("at")
    prefix = substr(text, lit(1), pos - 1)
    suffix = substr(text, pos + 1)
    char = substr(text, pos, lit(1))
    next_char = substr(text, pos + 1, lit(1))

    wildcard_hash = xxhash64(concat(prefix, suffix), pos)
    deletion_hash = xxhash64(concat(prefix, suffix))
    transposition_hash = xxhash64(
        concat(prefix, next_char, char, substr(text, pos + 2))
    )
    edit_hashes = when(col("is_longer"), array(deletion_hash)).otherwise(
        array(wildcard_hash, transposition_hash)
    )
    # Carry only the string's hash with each join key, to avoid shuffling a long string once per character.
    text_hash = xxhash64(text)
    probe_keys = positions.select(
        text_hash.alias("one"), explode(edit_hashes).alias("key")
    )
    index_keys = (
        positions.filter(~col("is_longer"))
        .select(text_hash.alias("other"), wildcard_hash.alias("key"))
        .union(segments.filter(~col("is_longer")).select(text_hash, text_hash))
    )
    # Equal-length strings match in both directions, so order each pair and deduplicate.
    sides = ("one", "other")
    matches = merge_join(probe_keys, index_keys, "key")
    pairs = matches.select(least(*sides), greatest(*sides)).toDF(*sides).distinct()
    text_lookup = segments.select(text_hash, text).distinct()
    for side in sides:
        pairs = lookup_join(pairs, text_lookup.toDF(side, f"{side}_text"), [side])
    return pairs.select("one_text", "other_text")


def _is_one_edit_apart(a: Column, b: Column) -> Column:
    """Check that two strings are exactly one edit apart, which also rules out hash collisions."""

    def matches_when_transposed(pos: Column) -> Column:
        return overlay(a, reverse(substr(a, pos, lit(2))), pos) == b

    # Trying every transposition is slow, so only do it for equal-length strings at Levenshtein distance 2.
    may_be_transposition = (length(a) == length(b)) & (levenshtein(a, b, 2) == 2)
    is_transposition = may_be_transposition & exists(
        sequence(lit(1), length(b)), matches_when_transposed
    )
    return (a != b) & ((levenshtein(a, b, 1) == 1) | is_transposition)
