"""Vectorised word tokenisation and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import counts_to_offsets, ragged_range, batch_slices

# Each lookup table maps a byte to a character class. A word is a run of bytes with the same non-zero class.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
CHAR_CLASS_TABLE = bytes(
    non_space + alnum
    for non_space, alnum in zip(NON_WHITESPACE_TABLE, ALPHANUMERIC_TABLE)
)

# Latin-1 symbols, general punctuation and CJK punctuation, whose bytes would otherwise be classified as letters.
NON_ASCII_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

TEXT_CHUNK_BYTES = 2**20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` over non-null ``texts``, to bound the size of per-word arrays."""
    return batch_slices(pc.binary_length(texts).to_numpy() + 16, chunk_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones by applying ``iter_text_chunks`` to their ``text`` column."""
    for batch in batches:
        for rows in iter_text_chunks(batch["text"], chunk_bytes):
            yield batch[rows]


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts, fold the sharp s to "ss" and replace non-ASCII punctuation with spaces."""
    lowercased = pc.replace_substring_regex(pc.utf8_lower(texts), "ß", "ss")
    return pc.replace_substring_regex(lowercased, NON_ASCII_PUNCTUATION_PATTERN, " ")


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a combined hash for each n-gram of ``length`` consecutive hashes."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count]
    for shift in range(1, length):
        combined = combined * GOLDEN_RATIO + hashes[shift : shift + count]
    return splitmix64_finalize(combined)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes) -> Self:
        """Tokenise non-null ``texts`` using one of the character class tables above."""
        data = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        word_indices = np.flatnonzero(byte_classes[boundaries])
        starts = boundaries[word_indices]
        text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(
            data,
            starts,
            boundaries[word_indices + 1] - starts,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_block(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            block = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return splitmix64_finalize(block + remaining.view(np.uint64) * GOLDEN_RATIO)

        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * ragged_range(np.ones_like(long_words), extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_block(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes

    def spelt(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        ).astype(np.int32)
        words_and_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def laid_out(self, values: np.ndarray, padded_lengths: np.ndarray) -> np.ndarray:
        """Right-pad each text's per-word ``values`` with zeros to its length in ``padded_lengths``."""
        padded = np.zeros((padded_lengths.sum(), *values.shape[1:]), values.dtype)
        padded[ragged_range(counts_to_offsets(padded_lengths)[:-1], self.counts)] = (
            values
        )
        return padded
