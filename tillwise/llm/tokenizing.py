"""Encode texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillwise.llm.arrays import (
    ListBuffer,
    to_binary_array,
    counts_to_offsets,
    get_data_buffer,
    ragged_range,
)
from tillwise.llm.documents import sanitize_text
from tillwise.llm.tasks import Columns, map_batches
from tillwise.llm.words import NON_WHITESPACE_TABLE, Words, split_text_batches

# Each Python worker caches token ids for this many bytes of words, and evicts the newer half when over the limit.
WORD_CACHE_BYTES = 16 * 2**20
CACHE_SLOT_BITS = 23
WORDS_PER_CALL = 128


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its end-of-document token id.

    Set ``by_word`` only if the tokenizer drops whitespace and no token spans it. A word's token ids are then independent
    of context, and caching them is several times faster than encoding every text from scratch.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, by_word: bool = False, directory: str | None = None
    ) -> Self:
        """Load the file ``name`` from ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
            by_word,
        )

    @cached_property
    def _encoder(self) -> "Encoder":
        """Built lazily on the broadcast copy, which a Python worker reuses within a stage and drops before other work."""
        return Encoder(self.definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        ids, offsets = (
            self._encoder.by_word(texts) if self.by_word else self._encoder.whole(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text without truncation or special tokens and append ``end_id``. Null is treated as empty.

    Returns ``doc_id``, ``n_tokens`` and ``ids`` for each row, with ``ids`` packed as little-endian uint32 values.
    """
    # Broadcast a fresh copy so that an encoder cached on the driver is not serialized with it.
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(replace(vocabulary))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            ids, offsets = vocabulary_bc.value.encode(batch["text"])
            yield batch["doc_id"], np.diff(offsets), pack_ids(ids, offsets)

    return map_batches(
        docs.select("doc_id", sanitize_text()),
        encode_partition,
        "doc_id long, n_tokens long, ids binary",
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary ``ids`` column from flattened token ids and per-document offsets."""
    return to_binary_array(ids.astype("<u4"), 4 * offsets)


def unpack_ids(column: pa.Array) -> np.ndarray:
    """Flatten a binary ``ids`` column into a single array of token ids."""
    return np.frombuffer(get_data_buffer(column), "<u4")


class Encoder:
    """A tokenizer with a bounded word cache. Both encoding methods return flattened token ids and per-text offsets."""

    def __init__(
        self, definition: str, remembered_bytes: int = WORD_CACHE_BYTES
    ) -> None:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_bytes = remembered_bytes
        # Each word hashes to a slot that points to a cache entry. Entry 0 is an empty-word sentinel that never matches.
        self._slots = np.zeros(2**CACHE_SLOT_BITS, np.int32)
        self._words = ListBuffer(np.uint8, 2 * remembered_bytes)
        self._ids = ListBuffer(
            np.min_scalar_type(max(self._tokenizer.get_vocab().values())),
            2 * remembered_bytes,
        )

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text as a whole, bypassing the word cache."""
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), counts_to_offsets(
            np.fromiter(map(len, id_lists), np.int64)
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode word by word, tokenizing only cache misses. Lookups compare the text, so hash collisions are safe."""
        if self._words.bounds[-1] > self._remembered_bytes:
            self._words.count = self._ids.count = self._words.count // 2 + 1
            self._slots[self._slots >= self._words.count] = 0
        words = Words.of(texts, NON_WHITESPACE_TABLE)
        slots = (words.hashes() >> 64 - CACHE_SLOT_BITS).view(np.int64)
        word_strings = words.spelt()
        entries = self._slots.take(slots)
        buffers = map(pa.py_buffer, (self._words.bounds, self._words.values))
        cached_words = pa.StringArray.from_buffers(self._words.count, *buffers)
        misses = np.flatnonzero(pc.not_equal(cached_words.take(entries), word_strings))
        new_words = word_strings.take(misses).dictionary_encode()
        entries[misses] = self._slots[slots[misses]] = (
            self._words.count + new_words.indices.to_numpy()
        )
        self._remember(new_words.dictionary)

        starts = self._ids.bounds.take(entries)
        counts = self._ids.bounds.take(entries + 1) - starts
        return (
            self._ids.values.take(ragged_range(starts, counts)).astype(np.int32),
            counts_to_offsets(counts)[words.bounds],
        )

    def _remember(self, words: pa.Array) -> None:
        self._words.extend(
            np.frombuffer(get_data_buffer(words), np.uint8),
            counts_to_offsets(pc.binary_length(words).to_numpy()),
        )
        for start in range(0, len(words), WORDS_PER_CALL):
            self._ids.extend(*self.whole(words[start : start + WORDS_PER_CALL]))
