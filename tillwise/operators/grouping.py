"""Skew-aware aggregation over many small groups and a few very large ones.

Spark runs a partial aggregation before each shuffle. That helps large groups, but the few rows of a small group rarely
share a task, so each task holds and then shuffles a full aggregation buffer for nearly every row.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, xxhash64

Step = Callable[[DataFrame], DataFrame]

# Session config key for the target number of rows per task, and its default.
ROWS_PER_TASK_KEY = "spark.tillwise.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2**18

# Sizes are estimated from this many sampled rows per task. A group is large if it fills at least an eighth of a task.
SAMPLES_PER_TASK = 256
LARGE_GROUP_SAMPLE_THRESHOLD = SAMPLES_PER_TASK // 8
MAX_LARGE_GROUPS = 4096


def unchanged(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged (the identity transformation)."""
    return df


def rows_per_sample(spark: SparkSession) -> int:
    """Return the number of input rows that each sampled row represents."""
    return math.ceil(_get_rows_per_task(spark) / SAMPLES_PER_TASK)


def is_sampled(spark: SparkSession, id_cols: Sequence[str]) -> Column:
    """Return a predicate that selects the hash-based sample used for size estimates."""
    return xxhash64(*id_cols) % rows_per_sample(spark) == 0


def summarize_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    id_cols: Sequence[str],
    aggregate: Step,
    expand: Step = unchanged,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Compute ``aggregate(expand(df))`` for a chain of aggregations that all group by at least ``group_keys``.

    Regular groups are repartitioned in one shuffle of their raw rows, which the whole chain reuses. The partition count
    scales with the row count, so memory per task does not grow with the table. The largest groups skip the repartition
    and are partially aggregated in their existing partitions. ``expand`` may duplicate or drop each row independently.
    It is applied after the shuffle, and its output counts towards the rows per task.

    Sizes are estimated in one scan, from rows sampled by a hash of ``id_cols``. Estimates affect only load balancing,
    never the result. To skip that scan, pass a precomputed ``sample`` with each row's weight in a ``copies`` column.
    """
    spark = df.sparkSession
    group_hash = xxhash64(*group_keys)
    sample, weight = (
        (df.filter(is_sampled(spark, id_cols)), lit(1))
        if sample is None
        else (sample, col("copies"))
    )
    sample = expand(sample).select(group_hash.alias("group"), weight.alias("copies"))
    counts = (
        sample.rollup("group")
        .agg(F.sum("copies").alias("count"))
        .filter(col("count") >= LARGE_GROUP_SAMPLE_THRESHOLD)
    )
    large_groups = dict(counts.orderBy(desc("count")).take(MAX_LARGE_GROUPS + 1))
    estimated_rows = large_groups.pop(None, 0) * rows_per_sample(spark)

    num_partitions = max(
        math.ceil(estimated_rows / _get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    if not large_groups:
        return aggregate(expand(df.repartition(num_partitions, *group_keys)))
    is_large = group_hash.isin(sorted(large_groups))
    regular_df = df.filter(~is_large).repartition(num_partitions, *group_keys)
    skewed_df = df.filter(is_large)
    return aggregate(expand(regular_df)).unionByName(aggregate(expand(skewed_df)))


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
