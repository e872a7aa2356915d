"""Replay a stored table in batches to backfill an incremental job or rebuild its state."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwise.session import scratch_path
from tillwise.sources import schemas
from tillwise.sources.tables import read_table, get_table_path

BACKFILL_BATCHES = 3


def split_into_range_batches(
    df: DataFrame, column: str, num_batches: int = BACKFILL_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_batches`` consecutive, equal-width ranges of a non-null timestamp or id column."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value == max_value:
        return [df]
    batches = []
    for batch_number in range(1, num_batches):
        in_batch = col(column) < lit(
            str(min_value + (max_value - min_value) * batch_number // num_batches)
        ).cast(df.schema[column].dataType)
        batches.append(df.filter(in_batch))
        df = df.filter(~in_batch)
    return [*batches, df]


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using the declared schema of the input table."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Replay an input table as a stream of about ``num_batches`` micro-batches, with all rows unchanged.

    The file source cannot split a file across micro-batches, so a table with too few files is first copied into
    smaller ones.
    """
    df = read_table(spark, data_dir, table)
    path = get_table_path(data_dir, table)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = scratch_path(spark, "replay")
        # The first column is a sequence number that reflects arrival order.
        df.repartitionByRange(
            num_batches * max(df.rdd.getNumPartitions(), 1), df.columns[0]
        ).write.parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_parquet_stream(
        spark, path, table, math.ceil(len(df.inputFiles()) / num_batches)
    )
