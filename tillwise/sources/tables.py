"""Readers for the input tables and for directories of text files."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from tillwise.functions.dates import to_utc_ntz
from tillwise.operators.joins import broadcast_if_small, lookup_join
from tillwise.session import materialize
from tillwise.sources import schemas
from tillwise.sources.files import HadoopDirectory


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def get_table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of an input table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(
        get_table_path(data_dir, table)
    )


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], path: str
) -> None:
    """Raise a ``MissingColumnsError`` listing any required columns that are missing."""
    missing = sorted(set(required_columns) - set(actual_columns))
    if missing:
        raise MissingColumnsError(
            f"{path} lacks the required columns {', '.join(missing)}"
        )


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with the given schema, raising on missing columns that Spark would otherwise fill with nulls."""
    require_columns(spark.read.parquet(path).columns, schema.names, path)
    return spark.read.schema(schema).parquet(path)


def validate_table_columns(spark: SparkSession, data_dir: str) -> None:
    """Raise a ``MissingColumnsError`` if any input table present in ``data_dir`` is missing a declared column."""
    directory = HadoopDirectory(spark, data_dir)
    for table, schema in schemas.TABLE_SCHEMAS.items():
        if directory.exists(f"{table}.parquet"):
            scan_parquet(spark, get_table_path(data_dir, table), schema)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` across all cores if its files and partitions would use at most half of them.

    The shuffle is worthwhile for compressed JSON, where even a small file is expensive to process. Large inputs are
    returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        2 * len(df.inputFiles()) > parallelism
        or 2 * df.rdd.getNumPartitions() > parallelism
    ):
        return df
    return df.repartition(parallelism, key)


def project_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a ``{source: target}`` mapping. Source names may contain dots, spaces or hyphens."""
    return df.select(
        *(
            col(f"`{source.replace('`', '``')}`").alias(target)
            for source, target in column_mapping.items()
        )
    )


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into rows of ``line_id``, 1-based ``line_no``, ``raw_text`` and the file's path, name and mtime.

    Large files are read in parallel splits. Lines are numbered within each split and offset by the line counts of the
    preceding splits, so the global sort covers only one row per split.
    """
    lines = materialize(
        spark.read.text(path).select(
            struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("_metadata.file_name"),
            col("value").alias("raw_text"),
            to_utc_ntz(col("_metadata.file_modification_time")).alias("modified_at"),
        )
    )
    split_stats = lines.groupBy("split").agg(
        count("*").alias("lines"), F.max("position").alias("last")
    )
    file_window = Window.partitionBy("split.file_path").orderBy("split")
    split_offsets = split_stats.select(
        "split",
        (F.sum("lines").over(Window.orderBy("split")) - col("last")).alias("id_shift"),
        (F.sum("lines").over(file_window) - col("last")).alias("line_shift"),
    )
    return lookup_join(lines, broadcast_if_small(split_offsets), ["split"]).select(
        (col("position") + col("id_shift")).alias("line_id"),
        "split.file_path",
        "file_name",
        (col("position") + col("line_shift")).alias("line_no"),
        "raw_text",
        "modified_at",
    )
