"""Projections and explodes that evaluate an expensive expression only once per row.

Catalyst pushes a filter below a projection by inlining the projected expression, and it adds such a filter before
every inner explode. For JSON or date parsing, that means parsing two or three times. Both helpers rely on the fact
that filters on a generator's output are never pushed down.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, posexplode_outer


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but later filters on the column reuse its value instead of recomputing it."""
    return df.withColumn(name, explode_outer(array(value)))


def explode_children(
    df: DataFrame,
    array_col: str,
    pos_col: str,
    child_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with the value in ``child_col`` and 0-based index in ``pos_col``.

    With ``keep_empty``, a null or empty array produces one row with a null index and value.
    """
    other_cols = [name for name in df.columns if name != array_col]
    exploded = df.select(
        *other_cols, posexplode_outer(array_col).alias(pos_col, child_col)
    )
    return exploded if keep_empty else exploded.filter(col(pos_col).isNotNull())
