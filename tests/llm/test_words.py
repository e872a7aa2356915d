"""Tests for vectorized word tokenization and hashing, checked against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm.arrays import batch_slices
from tillwise.llm.words import (
    NON_WHITESPACE_TABLE,
    ALPHANUMERIC_TABLE,
    Words,
    normalize_texts,
)


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab \t\n\x00é😀", max_size=40)))
def test_tokenizes_per_text_and_equal_words_have_equal_hashes(texts):
    words = Words.of(pa.array(texts, pa.string()), NON_WHITESPACE_TABLE)
    expected = [re.findall(r"[^ \t\n]+", text) for text in texts]
    tokens = words.spelt().to_pylist()
    hashes = words.hashes().tolist()
    assert tokens == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_hash_depends_on_every_byte_of_long_word():
    words = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(Words.of(pa.array(words), ALPHANUMERIC_TABLE).hashes())) == 100


def test_normalization_ignores_case_and_typographic_punctuation():
    words = Words.of(
        normalize_texts(pa.array(["«Straße» d’ÉTÉ", "STRASSE, d'été!"])),
        ALPHANUMERIC_TABLE,
    )
    assert words.spelt().to_pylist() == ["strasse", "d", "été"] * 2


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_batch_slices_cover_each_item_once_and_respect_size_budget(sizes, budget):
    batches = [
        sizes[batch_slice]
        for batch_slice in batch_slices(np.array(sizes, np.int64), budget)
    ]
    assert sum(batches, []) == sizes and all(
        batch and sum(batch[:-1]) <= budget for batch in batches
    )
