"""Tests for Huffman codes against exhaustive search, and for lossless token file round trips."""

from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tillwise.llm import token_files
from tillwise.llm.huffman import BLOCK_SYMBOLS, HuffmanCode, block_counts, block_sizes
from tillwise.llm.tokenizing import Encoder, Vocabulary, tokenize


@settings(database=None, deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 5, 40, 900]), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_length_limited_huffman_code_is_optimal(counts, max_bits):
    lengths = HuffmanCode.for_counts(np.array(counts), max_bits).lengths
    nonzero_counts = [count for count in counts if count]
    valid_codes = (
        code
        for code in product(range(1, max_bits + 1), repeat=len(nonzero_counts))
        if sum(0.5**bits for bits in code) <= 1
    )
    assert lengths @ np.array(counts) == min(
        np.dot(code, nonzero_counts) for code in valid_codes
    )
    assert lengths.max() <= max_bits and (0.5 ** lengths[lengths > 0]).sum() <= 1


def test_codes_are_canonical():
    packed, _, _ = HuffmanCode(np.array([2, 1, 0, 3, 3], np.uint8)).encode(
        np.array([0, 1, 3, 4]), np.array([4])
    )
    assert (
        "".join(map(str, np.unpackbits(packed))) == "10" + "0" + "110" + "111" + "0" * 7
    )


@pytest.mark.parametrize(("symbols", "max_bits"), [(1, 5), (40, 6), (40, 24)])
def test_blocks_decode_independently(symbols, max_bits):
    code = HuffmanCode.for_counts(2 ** np.arange(symbols), max_bits)
    counts = np.array([1, BLOCK_SYMBOLS, 3, BLOCK_SYMBOLS + 1, 1000, 1])
    original = np.random.default_rng(1).integers(symbols, size=counts.sum())
    packed, byte_offsets, bit_offsets = code.encode(original, counts)
    checkpoints = 8 * np.repeat(byte_offsets[:-1], block_counts(counts)) + bit_offsets
    sizes = block_sizes(counts)
    decoded_blocks = [
        code.decode(packed.tobytes(), checkpoints[[block]], sizes[[block]])
        for block in range(len(sizes))
    ]
    assert np.concatenate(decoded_blocks).tolist() == original.tolist()
    assert (
        code.decode(packed.tobytes(), checkpoints, sizes).tolist() == original.tolist()
    )


def test_word_caching_and_eviction_do_not_change_token_ids():
    encoder = Encoder(
        Vocabulary.load("word_bpe_49k.json", 2).definition, remembered_bytes=3000
    )
    rng = Random(1)
    fragments = [
        *"aAzZ'sSt.,!7Σİß😀  \n\x0b\x1c\x85 ̸́<=",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        "word",
    ]
    for _ in range(40):
        texts = pa.array(
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(50)
        )
        assert [part.tolist() for part in encoder.by_word(texts)] == [
            part.tolist() for part in encoder.whole(texts)
        ]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_round_trip_returns_all_documents_in_order(spark, tmp_path, name, by_word):
    rng = Random(2)
    vocabulary = Vocabulary.load(name, 2, by_word)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -4),
        *((7 * n, random_text(rng, rng.randrange(400))) for n in range(1, 200)),
    ]
    rows = [(None, "no id"), *rows, (2**40, "twice"), (2**40, "twice")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rng.sample(rows, len(rows)))
    )
    token_files.write_token_files(
        tokenize(docs, vocabulary), str(tmp_path), max_code_bits=12, shard_tokens=20_000
    )
    (tmp_path / "shards" / "shard-000000-of-a-failed-task.tokens").write_bytes(
        b"cut off"
    )

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, starts, token_ids)
    ]
    assert (
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
        == expected
    )
    assert token_files.read_manifest(spark, str(tmp_path)).count() > 8


def test_rejects_truncated_shard(spark, tmp_path):
    tokens_df = tokenize(
        make_documents_df(spark, ["a b"]), Vocabulary.load("word_bpe_49k.json", 2)
    )
    token_files.write_token_files(tokens_df, str(tmp_path))
    (shard,) = (tmp_path / "shards").iterdir()
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="not a complete token file"):
        token_files.read_token_files(spark, str(tmp_path)).collect()
