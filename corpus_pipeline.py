"""Pipeline that turns raw documents into training token files using the ``tillwise.llm`` operators.

Each stage takes the Spark session, the output of the previous stage and the data directory. All stages except the last
preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import decontamination, jaccard, mixing, toxicity
from tillwise.llm.queries import (
    read_corpus_table,
    read_training_labels,
    round_trip_token_files,
    plan_training_mix,
)
from tillwise.session import materialize, scratch_path

# Spark config key for a new token file output directory. If unset, the files only last as long as the application.
TOKEN_DIR_CONF_KEY = "spark.tillwise.tokenFolder"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Nothing is dropped without toxic labels."""
    return toxicity.drop_toxic(docs, read_training_labels(spark, sf_dir, "toxic"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8) and any without words."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times so that every source, including null, meets its target share of words."""
    return mixing.apply_mix(docs, plan_training_mix(docs))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, as token IDs and return their offsets. Null text is treated as empty."""
    return round_trip_token_files(
        docs, spark.conf.get(TOKEN_DIR_CONF_KEY, None) or scratch_path(spark, "tokens")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
