"""Top-N per group and deduplication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle (up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000
    by default), so even the largest group shuffles only ``n`` rows per input partition.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch without a shuffle. Streaming ``dropDuplicates`` has no such map-side step."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate([]).cast(
                batch.schema
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` for each key. Duplicates are dropped before the shuffle."""
    return top_n_per_group(
        df, key_cols, [col(name).desc() for name in version_cols], 1, "_age"
    ).drop("_age")
