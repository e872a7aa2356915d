"""Detect benchmark contamination with SimHash windows and multi-index hashing (Norouzi et al., CVPR 2012).

Each document is fingerprinted with sliding windows of about a benchmark item's length. Hash tables keyed on the four
fingerprint blocks retrieve every item window within a Hamming radius, and each candidate is then verified exactly.

Items of similar length share a window size and stride. To compensate for the stride, every window of that size within
an item is indexed. A verbatim copy therefore always contains a document window with an identical fingerprint and is
never missed, regardless of case and punctuation. An edited copy is found if at least one of its windows is within the
radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline_outer, octet_length, pmod, xxhash64

from tillwise.llm.arrays import counts_to_offsets, ragged_range, batch_slices
from tillwise.llm.documents import apply_text_udf, sanitize_text
from tillwise.llm.words import ALPHANUMERIC_TABLE, Words, normalize_texts, ngram_hashes
from tillwise.operators.joins import lookup_join
from tillwise.session import materialize

MATCH_SCHEMA = "struct<item_id: long, first_word: long, similarity: double>"

NUM_BLOCKS = 4
BLOCK_VALUES = np.arange(2**16, dtype=np.uint16)
# Minimum item length in strides. A window is shorter than its item by less than two strides.
STRIDES_PER_ITEM = 4
MAX_STRIDE = 16
WORD_BATCH_SIZE = 2**14
CANDIDATE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class MatchRules:
    """Thresholds and limits for matching benchmark items.

    An item matches a passage of the same length if the weighted Jaccard similarity of their shingles is at least
    ``min_similarity``. A shingle's weight is its byte length times its frequency. A smaller ``radius`` is faster but
    lowers recall on edited copies. Each task holds an index of about ``bytes_per_pass`` of items, which takes roughly
    60 times as much memory; larger benchmarks need multiple passes over the documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    bytes_per_pass: int = 2**20


def find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id`` and the best match (``MATCH_SCHEMA``) for each document row and benchmark item found in it.

    Words are case-insensitive runs of letters and digits. Null text is treated as empty. Items with fewer words than a
    shingle (or fewer than two) never match, as they could occur by chance. Duplicate items count once.
    """
    match_cols = _iter_match_columns(benchmark_df, rules)
    match_dfs = (
        docs_df.select("doc_id", inline_outer(match_col)).dropna(subset="similarity")
        for match_col in match_cols
    )
    return reduce(DataFrame.union, match_dfs)


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` matched and the highest ``similarity`` for each row.

    Rows with the same id get the same result. Clean documents have a similarity of 0.
    """
    matches_df = (
        find_benchmark_matches(docs_df, benchmark_df, rules)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("best"))
    )
    summary_df = matches_df.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("best").alias("similarity")
    )
    scored_df = lookup_join(
        docs_df.select("doc_id"), summary_df, ["doc_id"], "left"
    ).fillna(0, ["n_items", "similarity"])
    return scored_df.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents that match a benchmark item. Rows are filtered as they are read, without a shuffle."""
    for pass_index, match_col in enumerate(_iter_match_columns(benchmark_df, rules)):
        docs_df = (materialize(docs_df) if pass_index else docs_df).filter(
            F.size(match_col) == 0
        )
    return docs_df


def _iter_match_columns(benchmark_df: DataFrame, rules: MatchRules) -> Iterator[Column]:
    """Yield one column per pass, listing each text's matches against that pass's shard of the benchmark."""
    items_df = benchmark_df.select("item_id", sanitize_text()).distinct()
    num_passes = (
        1
        + (items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 0)
        // rules.bytes_per_pass
    )
    for pass_index in range(num_passes):
        shard = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_passes) == pass_index
        ).toArrow()
        yield apply_text_udf(
            benchmark_df.sparkSession,
            ItemIndex(shard, rules).quotes,
            f"array<{MATCH_SCHEMA}>",
        )


class HammingIndex:
    """An index for finding all stored 64-bit fingerprints within Hamming distance ``radius`` of a query.

    A match differs from the query by at most ``radius // 4`` bits in at least one of its four blocks, so each
    fingerprint is indexed under every block value within that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = BLOCK_VALUES[
            np.bitwise_count(BLOCK_VALUES) <= radius // NUM_BLOCKS
        ]
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=len(BLOCK_VALUES))
            postings = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    counts > 0,
                    counts_to_offsets(counts).astype(np.int32),
                    postings.astype(np.int32),
                )
            )

    def within_radius(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching query and fingerprint indices. A pair appears once per block that retrieves it."""
        for keys, (is_occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(keys))
            keys = keys.take(hits).astype(np.int64)
            starts = offsets.take(keys)
            counts = offsets.take(keys + 1) - starts
            for batch in batch_slices(counts, CANDIDATE_BATCH_SIZE):
                query_idx = np.repeat(hits[batch], counts[batch])
                stored_idx = postings.take(ragged_range(starts[batch], counts[batch]))
                is_near = (
                    np.bitwise_count(
                        queries.take(query_idx) ^ self._fingerprints.take(stored_idx)
                    )
                    <= self._radius
                )
                yield query_idx[is_near], stored_idx[is_near]


class PassageBatch:
    """The words of multiple texts in one flat array, padded so that each text starts at a multiple of every stride."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(normalize_texts(texts), ALPHANUMERIC_TABLE)
        padded_counts = (words.counts // MAX_STRIDE + 1) * MAX_STRIDE
        self.starts = counts_to_offsets(padded_counts)[:-1]
        self.counts = words.counts
        self.hashes = words.laid_out(words.hashes(), padded_counts)
        self._bytes = counts_to_offsets(words.laid_out(words.lengths, padded_counts))

    def running_votes(self, start: int, num_bigrams: int, stride: int) -> np.ndarray:
        """Return cumulative per-bit counts over the bigram hashes from ``start``, sampled every ``stride`` bigrams.

        The counts wrap around at 2**16, so their differences are still correct for windows shorter than that.
        """
        hashes = ngram_hashes(self.hashes[start : start + num_bigrams + 1], 2)
        bits = np.unpackbits(
            hashes[: len(hashes) // stride * stride].view(np.uint8)
        ).reshape(-1, stride, 64)
        bit_counts = np.zeros((len(bits) + 1, 64), np.uint16)
        bit_counts[1:] = np.einsum("gsb->gb", bits.view(np.uint64)).view(np.uint8)
        # Sum four packed counters as one 64-bit integer. Carries between counters cancel out in the differences.
        return np.cumsum(bit_counts.view(np.uint64), axis=0)

    def shingle_weights(
        self, start: int, num_words: int, shingle_words: int
    ) -> dict[int, int]:
        """Map each shingle hash in a passage to its total weight."""
        byte_offsets = self._bytes[start : start + num_words + 1]
        hashes = ngram_hashes(self.hashes[start : start + num_words], shingle_words)
        weights = {}
        for shingle, size in zip(
            hashes.tolist(),
            (byte_offsets[shingle_words:] - byte_offsets[:-shingle_words]).tolist(),
        ):
            weights[shingle] = weights.get(shingle, 0) + size
        return weights


class ItemIndex:
    """An index of benchmark item fingerprints by stride and window size, with shingles for exact verification."""

    def __init__(self, items: pa.Table, rules: MatchRules) -> None:
        passages = PassageBatch(items["text"].combine_chunks())
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        self._lengths = passages.counts
        self._shingles, windows = {}, {}
        for item in np.flatnonzero(
            passages.counts >= max(rules.shingle_words, 2)
        ).tolist():
            start = passages.starts[item]
            num_bigrams = int(passages.counts[item]) - 1
            self._shingles[item] = passages.shingle_weights(
                start, num_bigrams + 1, rules.shingle_words
            )
            step = 1 << max(num_bigrams // STRIDES_PER_ITEM, 1).bit_length() - 1
            width = (num_bigrams - step + 1) // step * step
            fingerprints = _fingerprints(
                passages.running_votes(start, num_bigrams, 1), width, 1
            )
            entries = (
                fingerprints,
                np.full(len(fingerprints), item),
                np.arange(len(fingerprints)),
            )
            windows.setdefault((min(step, MAX_STRIDE), width), []).append(entries)

        self._by_stride: dict[int, dict[int, tuple]] = {}
        for (stride, width), entries in windows.items():
            fingerprints, window_items, offsets = map(np.concatenate, zip(*entries))
            self._by_stride.setdefault(stride, {})[width] = (
                HammingIndex(fingerprints, rules.radius),
                window_items,
                offsets,
            )

    def quotes(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return ``(item_id, first_word, similarity)`` for the best match of each item found in it."""
        passages = PassageBatch(texts)
        best_matches = [{} for _ in range(len(texts))]
        for row, item, first_word in sorted(set(self._candidates(passages))):
            best_similarity = best_matches[row].get(item, (0, 0.0))[1]
            if best_similarity == 1:
                continue
            item_weights, length = self._shingles[item], min(
                self._lengths[item], passages.counts[row]
            )
            passage_weights = passages.shingle_weights(
                passages.starts[row] + first_word, length, self._rules.shingle_words
            )
            overlap = sum(
                min(item_weights[shingle], passage_weights[shingle])
                for shingle in item_weights.keys() & passage_weights.keys()
            )
            similarity = overlap / (
                sum(item_weights.values()) + sum(passage_weights.values()) - overlap
            )
            if (
                similarity >= self._rules.min_similarity
                and similarity > best_similarity
            ):
                best_matches[row][item] = first_word, similarity
        return [
            [(self._ids[item], *match) for item, match in row_matches.items()]
            for row_matches in best_matches
        ]

    def _candidates(self, passages: PassageBatch) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and implied first word for each window within the radius of an item's."""
        for start in range(0, len(passages.hashes), WORD_BATCH_SIZE):
            for stride, indexes_by_width in self._by_stride.items():
                votes = passages.running_votes(
                    start, WORD_BATCH_SIZE + max(indexes_by_width), stride
                )
                for width, (index, window_items, offsets) in indexes_by_width.items():
                    for query_idx, stored_idx in index.within_radius(
                        _fingerprints(votes, width, stride)
                    ):
                        if not len(query_idx):
                            continue
                        rows = (
                            np.searchsorted(
                                passages.starts, start + stride * query_idx, "right"
                            )
                            - 1
                        )
                        window_starts = (
                            start + stride * query_idx - passages.starts[rows]
                        )
                        items = window_items[stored_idx]
                        max_starts = np.maximum(
                            passages.counts[rows] - self._lengths[items], 0
                        )
                        candidates = np.column_stack(
                            [
                                rows,
                                items,
                                np.clip(
                                    window_starts - offsets[stored_idx], 0, max_starts
                                ),
                            ]
                        )
                        yield from map(
                            tuple,
                            candidates[
                                window_starts + width < passages.counts[rows]
                            ].tolist(),
                        )


def _fingerprints(running_votes: np.ndarray, width: int, stride: int) -> np.ndarray:
    """Compute the SimHash of each window of ``width`` bigrams, as the bitwise majority of their hashes."""
    bit_counts = running_votes[width // stride :] - running_votes[: -(width // stride)]
    return np.packbits(bit_counts.view(np.uint16).ravel() > width // 2).view(np.uint64)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T)
