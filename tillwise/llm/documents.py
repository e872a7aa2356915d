"""Shared helpers for reading, sampling and filtering document DataFrames."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwise.llm.memory import materialize_and_release_memory
from tillwise.llm.tasks import release_free_memory, ship_library
from tillwise.llm.words import iter_text_chunks
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.top import top_n_per_group

MAX_SAMPLE_TEXT_BYTES = 2**20


def sanitize_text(column: str = "text") -> Column:
    """Return a string column aliased as ``text``, with nulls as empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Sequence], result_type: str
) -> Column:
    """Apply ``func`` to batches of whole texts as an Arrow UDF. It is broadcast along with any model it references."""
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    release_free_memory()

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(broadcast_func.value(texts[rows]), arrow_type)
            for rows in iter_text_chunks(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return process_batch(sanitize_text())


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep the rows of ``docs_df`` whose ``doc_id`` is in ``ids_df``, using a null-safe semi join."""
    return _filter_by_doc_ids(docs_df, ids_df, "left_semi")


def exclude_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop the rows of ``docs_df`` whose ``doc_id`` is in ``ids_df``, using a null-safe anti join."""
    return _filter_by_doc_ids(docs_df, ids_df, "left_anti")


def deduplicate_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, preferring 1 on conflict. Drops null ids and labels other than 0 or 1."""
    valid_df = labels_df.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def join_labels(
    docs_df: DataFrame, labels_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Inner join documents with their labels, returning ``doc_id``, ``text``, any ``extra_cols`` and ``label``."""
    return docs_df.select("doc_id", sanitize_text(), *extra_cols).join(
        broadcast_if_small(deduplicate_labels(labels_df)), "doc_id"
    )


def collect_training_sample(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect whole texts and their labels, selected in id hash order until ``max_rows`` or ``max_bytes`` is reached.

    Each id contributes one text, and texts over 1 MiB are skipped. The sample is independent of input partitioning.
    """
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    eligible_df = docs_df.select("doc_id", sanitize_text()).where(
        octet_length("text") <= MAX_SAMPLE_TEXT_BYTES
    )
    sampled_labels_df = (
        deduplicate_labels(labels_df)
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    labeled_df = materialize_and_release_memory(
        top_n_per_group(
            eligible_df.join(broadcast(sampled_labels_df), "doc_id"),
            ["doc_id"],
            ["text"],
            1,
            "copy",
        )
    )
    sizes_df = (
        labeled_df.select("doc_id", octet_length("text").alias("bytes"))
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    within_limit_df = sizes_df.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(*sort_keys))
    ).where(col("bytes") <= max_bytes)
    sample = (
        labeled_df.join(broadcast(within_limit_df), "doc_id")
        .select("doc_id", "text", "label")
        .toArrow()
        .sort_by("doc_id")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def _filter_by_doc_ids(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    ids_df = broadcast_if_small(ids_df.select("doc_id").distinct())
    return docs_df.join(ids_df, docs_df["doc_id"].eqNullSafe(ids_df["doc_id"]), how)
