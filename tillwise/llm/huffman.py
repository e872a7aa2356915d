"""Length-limited canonical Huffman coding, vectorised over many short blocks of symbols."""

from functools import cached_property
from typing import Self

import numpy as np

from tillwise.llm.arrays import counts_to_offsets, ragged_range

BLOCK_SYMBOLS = 256
# A code plus its bit offset within its first byte must fit in 32 bits.
MAX_CODE_BITS = 24


class HuffmanCode:
    """A canonical prefix code, fully defined by its per-symbol code ``lengths`` (0 for unused symbols).

    Codes are assigned in ascending order of length and then symbol, and are written most significant bit first.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        self._in_order = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        self._spare_bits = self._longest - lengths[self._in_order].astype(np.int64)

    @classmethod
    def for_counts(cls, counts: np.ndarray, max_bits: int) -> Self:
        """Build the optimal code for ``counts``, limited to ``max_bits``, by package-merge (Larmore and Hirschberg)."""
        used_symbols = np.flatnonzero(counts)
        if not 0 < max_bits <= MAX_CODE_BITS or len(used_symbols) > 2**max_bits:
            raise ValueError(
                f"cannot give {len(used_symbols)} symbols codes of at most {max_bits} bits"
            )
        used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
        merged, levels = counts[:0], []
        for _ in range(max_bits):
            weights = np.concatenate(
                [
                    counts[used_symbols],
                    merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1),
                ]
            )
            order = np.argsort(weights, kind="stable")
            merged = weights[order]
            levels.append(order < len(used_symbols))

        lengths = np.zeros(len(counts), np.uint8)
        num_selected = max(2 * len(used_symbols) - 2, len(used_symbols))
        for is_symbol in reversed(levels):
            num_symbols = np.count_nonzero(is_symbol[:num_selected])
            lengths[used_symbols[:num_symbols]] += 1
            num_selected = 2 * (num_selected - num_symbols)
        return cls(lengths)

    def encode(
        self, symbols: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode consecutive, non-empty sequences of ``counts`` symbols, aligning each to a byte boundary.

        Returns the packed bytes, the byte offsets of the sequences, and each block's bit offset within its sequence.
        """
        lengths = self.lengths.take(symbols)
        seq_starts = counts_to_offsets(counts)[:-1]
        if not lengths.all():
            raise ValueError("a symbol has no code")
        seq_bits = np.add.reduceat(lengths, seq_starts, dtype=np.int64)
        padded_lengths = lengths.copy()
        padded_lengths[seq_starts + counts - 1] += (-seq_bits % 8).astype(np.uint8)
        bit_offsets = counts_to_offsets(padded_lengths)[:-1]
        byte_offsets = counts_to_offsets((seq_bits + 7) // 8)

        # Shift each code into a 64-bit window starting at its 32-bit word; the lower half spills into the next word.
        shifted_codes = self._left_aligned_codes.take(symbols) >> (
            bit_offsets & 31
        ).view(np.uint64)
        word_starts = np.flatnonzero(np.diff(bit_offsets >> 5, prepend=-1) != 0)
        windows = np.diff(
            np.cumsum(shifted_codes).take(
                np.append(word_starts[1:], len(shifted_codes)) - 1
            ),
            prepend=np.uint64(0),
        )
        words = np.append(windows >> 32, np.uint64(0))
        words[1:] |= windows & 0xFFFFFFFF

        num_blocks = block_counts(counts)
        block_seq_starts = np.repeat(seq_starts, num_blocks)
        block_starts = block_seq_starts + BLOCK_SYMBOLS * ragged_range(
            np.zeros_like(num_blocks), num_blocks
        )
        packed = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return (
            packed,
            byte_offsets,
            bit_offsets[block_starts] - bit_offsets[block_seq_starts],
        )

    def decode(
        self, packed: bytes, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks that start at ``bit_offsets`` and contain ``sizes`` symbols.

        All blocks are decoded in lockstep, with one table lookup per symbol.
        """
        windows = np.ndarray(len(packed), ">u4", packed + bytes(3), strides=1).astype(
            np.uint32
        )
        longest_first = np.argsort(-sizes, kind="stable")
        positions = bit_offsets[longest_first].astype(np.int64)
        output_offsets = counts_to_offsets(sizes)[longest_first]
        symbols = np.empty(sizes.sum(), np.int32)
        for step, num_active in enumerate(
            np.searchsorted(-sizes[longest_first], -np.arange(sizes.max(initial=0)))
        ):
            positions = positions[:num_active]
            lookahead = windows.take(positions >> 3) << (positions & 7).astype(
                np.uint32
            )
            entries = self._table.take(lookahead >> 32 - self._longest)
            symbols[output_offsets[:num_active] + step] = entries >> 5
            positions += entries & 31
        return symbols

    @cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_order] = (
            counts_to_offsets(1 << self._spare_bits)[:-1].view(np.uint64)
            << 64 - self._longest
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping lookahead bits to the next symbol with its code length in the low five bits."""
        return np.repeat(
            (self._in_order << 5 | self.lengths[self._in_order]).astype(np.int32),
            1 << self._spare_bits,
        )


def block_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of blocks in each sequence, given the sequences' symbol ``counts``."""
    return -(-counts // BLOCK_SYMBOLS)


def block_sizes(counts: np.ndarray) -> np.ndarray:
    """Return the number of symbols in each block, given the sequences' symbol ``counts``."""
    num_blocks = block_counts(counts)
    block_offsets = BLOCK_SYMBOLS * ragged_range(np.zeros_like(num_blocks), num_blocks)
    return np.minimum(np.repeat(counts, num_blocks) - block_offsets, BLOCK_SYMBOLS)
