"""Read and write token ids as Huffman-coded shard files, sorted by ascending ``doc_id``.

All shards share one canonical Huffman code, built from global token frequencies. Shard layout (little-endian):

1. the encoded documents, each byte-aligned;
2. the document ids, then their token counts (64 bits each), then a null flag per id (1 byte each);
3. a checkpoint for each block of up to 256 tokens of a document: its bit offset in the file (64 bits);
4. the code length of each token id (1 byte each);
5. a footer with the numbers of documents, blocks and code lengths (64 bits each) and an 8-byte magic number.

Blocks can be decoded independently. The Parquet table ``manifest`` lists the committed shards, so orphaned files from
failed tasks are ignored.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, percentile_approx

from tillwise.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    get_data_buffer,
    batch_slices,
)
from tillwise.llm.huffman import HuffmanCode, block_counts, block_sizes
from tillwise.llm.tasks import (
    Columns,
    map_batches,
    new_file,
    open_file,
    unique_file_name,
)
from tillwise.llm.tokenizing import pack_ids, unpack_ids
from tillwise.session import delete_materialized, materialize
from tillwise.sources.files import HadoopDirectory

FOOTER = struct.Struct("<QQQ8s")
FORMAT_MAGIC = b"TWHUFF01"
MANIFEST_SCHEMA = "shard int, file string, first_doc_id long, last_doc_id long, documents long, tokens long"
TOKEN_BATCH_SIZE = 2**20
NULL_ID_SENTINEL = -(2**63)
# Token ids are staged on shared storage until the code is built. Half their bytes are zero, which only entropy coding removes.
STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(2**23),
}


def write_token_files(
    tokens: DataFrame, path: str, max_code_bits: int = 20, shard_tokens: int = 2**27
) -> None:
    """Write the output of ``tokenize`` to a new directory, in shards of up to roughly ``shard_tokens`` tokens.

    ``max_code_bits`` caps the code length, which bounds the decoding table size. Null ids sort first. Rows with
    duplicate ids are all written, and a heavily skewed id may span several shards. Empty input gives an empty manifest.
    """
    spark = tokens.sparkSession
    output_dir = HadoopDirectory(spark, path).full_path()
    tokens = materialize(
        tokens.select("doc_id", "n_tokens", "ids"), **STAGING_WRITE_OPTIONS
    )
    frequencies = _count_token_ids(tokens)
    code_bc = spark.sparkContext.broadcast(
        HuffmanCode.for_counts(frequencies, max_code_bits)
    )
    num_shards = max(
        -(-int(frequencies.sum()) // shard_tokens),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    boundaries_bc = spark.sparkContext.broadcast(
        _compute_shard_boundaries(tokens, num_shards)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Seed by partition id so that a retried task, which reads the same materialized rows, assigns the same shards.
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for rows in batch_slices(
                batch["n_tokens"].to_numpy(), TOKEN_BATCH_SIZE // 16
            ):
                doc_ids = batch["doc_id"][rows]
                first_shard, end_shard = (
                    np.searchsorted(
                        boundaries_bc.value, doc_ids.fill_null(NULL_ID_SENTINEL), side
                    )
                    for side in ("left", "right")
                )
                yield rng.integers(
                    first_shard, np.maximum(end_shard, first_shard + 1)
                ), doc_ids, *_encode(batch[rows], code_bc.value)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_id, shard_batches in groupby(
            batches, lambda batch: batch["shard"][0].as_py()
        ):
            file_name = unique_file_name(f"shard-{shard_id:06d}", ".tokens")
            yield [
                [value]
                for value in (
                    shard_id,
                    file_name,
                    *_write_shard(
                        f"{output_dir}/shards/{file_name}", shard_batches, code_bc.value
                    ),
                )
            ]

    encoded_df = map_batches(
        tokens,
        encode_partition,
        "shard int, doc_id long, n_tokens long, checkpoints array<long>, bits binary",
    )
    sorted_df = encoded_df.repartitionById(
        num_shards, col("shard")
    ).sortWithinPartitions("doc_id", "bits", "n_tokens")
    map_batches(sorted_df, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    delete_materialized(tokens)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with the ``MANIFEST_SCHEMA`` columns and ``start``, the shard's global token offset."""
    shards = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return shards.withColumn(
        "start", F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode all shards into the output columns of ``tokenize`` and ``start``, the document's global token offset."""
    input_dir = HadoopDirectory(spark, path).full_path()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    f"{input_dir}/shards/{shard['file']}", shard["start"]
                )

    manifest = read_manifest(spark, path)
    partitioned_manifest = manifest.repartitionById(
        max(manifest.count(), 1), col("shard")
    ).select("file", "start")
    return map_batches(
        partitioned_manifest,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _count_token_ids(tokens: DataFrame) -> np.ndarray:
    """Return the frequency of each token id across all documents. The vocabulary size bounds the result's length."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for rows in batch_slices(batch["n_tokens"].to_numpy(), TOKEN_BATCH_SIZE):
                prev_counts = counts
                counts = np.bincount(
                    unpack_ids(batch["ids"][rows]), minlength=len(counts)
                )
                counts[: len(prev_counts)] += prev_counts
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_batches(tokens, count_partition, "id long, uses long")
        .groupBy("id")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(totals["id"].to_numpy().max(initial=0) + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _compute_shard_boundaries(tokens: DataFrame, num_shards: int) -> np.ndarray:
    """Return the upper ``doc_id`` bound of all but the last shard. Bounds only affect balance, so may be approximate."""
    percentiles = expr(
        f"from_json('{[i / num_shards for i in range(1, num_shards + 1)]}', 'array<double>')"
    )
    boundaries_row = tokens.agg(
        percentile_approx(
            coalesce("doc_id", lit(NULL_ID_SENTINEL)),
            percentiles,
            max(10_000, 2 * num_shards),
        )
    ).first()
    return np.array(boundaries_row[0] or [], np.int64)[:-1]


def _encode(batch: pa.RecordBatch, code: HuffmanCode) -> Columns:
    token_counts = batch["n_tokens"].to_numpy()
    packed, byte_offsets, checkpoints = code.encode(
        unpack_ids(batch["ids"]), token_counts
    )
    doc_checkpoints = pa.ListArray.from_arrays(
        counts_to_offsets(block_counts(token_counts)), checkpoints
    )
    return token_counts, doc_checkpoints, to_binary_array(packed, byte_offsets)


def _write_shard(
    uri: str, batches: Iterable[pa.RecordBatch], code: HuffmanCode
) -> tuple:
    """Write encoded documents and their index. Return the first and last ``doc_id`` and the document and token counts."""
    doc_ids = []
    token_counts = []
    checkpoints = []
    bytes_written = 0
    with new_file(uri) as shard:
        for batch in batches:
            byte_offsets = (
                bytes_written
                + counts_to_offsets(pc.binary_length(batch["bits"]).to_numpy())[:-1]
            )
            doc_checkpoints = batch["checkpoints"]
            checkpoints.append(
                8 * np.repeat(byte_offsets, doc_checkpoints.value_lengths())
                + doc_checkpoints.flatten().to_numpy()
            )
            # Copy the columns, since a view would keep the whole batch in memory.
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            token_counts.append(batch["n_tokens"].to_numpy().copy())
            bytes_written += shard.write(get_data_buffer(batch["bits"]))
        doc_ids, token_counts, checkpoints = (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_counts),
            np.concatenate(checkpoints),
        )
        for section in (
            doc_ids.fill_null(0),
            token_counts,
            doc_ids.is_null(),
            checkpoints,
            code.lengths,
        ):
            shard.write(np.asarray(section).tobytes())
        shard.write(
            FOOTER.pack(len(doc_ids), len(checkpoints), len(code.lengths), FORMAT_MAGIC)
        )
    return (
        doc_ids[0].as_py(),
        doc_ids[-1].as_py(),
        len(doc_ids),
        int(token_counts.sum()),
    )


def _read_shard(uri: str, start_offset: int) -> Iterator[Columns]:
    with open_file(uri) as shard:
        position = shard.size() - FOOTER.size
        num_docs, num_blocks, num_symbols, magic = FOOTER.unpack(
            shard.read_at(FOOTER.size, position)
        )
        if magic != FORMAT_MAGIC:
            raise ValueError(f"{uri} is not a complete token file")
        sections = []
        for dtype, count in [
            ("u1", num_symbols),
            ("<i8", num_blocks),
            ("?", num_docs),
            ("<i8", num_docs),
            ("<i8", num_docs),
        ]:
            size = np.dtype(dtype).itemsize * count
            position -= size
            sections.append(np.frombuffer(shard.read_at(size, position), dtype))
        code_lengths, checkpoints, is_null, token_counts, raw_doc_ids = sections

        code = HuffmanCode(code_lengths)
        token_offsets = start_offset + counts_to_offsets(token_counts)
        first_block = counts_to_offsets(block_counts(token_counts))
        block_offsets = np.append(checkpoints, 8 * position)
        for rows in batch_slices(token_counts, TOKEN_BATCH_SIZE):
            bit_offsets = block_offsets[
                first_block[rows.start] : first_block[rows.stop] + 1
            ]
            packed = shard.read_at(
                (bit_offsets[-1] - bit_offsets[0]) // 8, bit_offsets[0] // 8
            )
            decoded = code.decode(
                packed,
                bit_offsets[:-1] - bit_offsets[0],
                block_sizes(token_counts[rows]),
            )
            doc_ids = pa.array(raw_doc_ids[rows], mask=is_null[rows])
            yield doc_ids, token_offsets[rows], token_counts[rows], pack_ids(
                decoded, counts_to_offsets(token_counts[rows])
            )
