"""Helpers for embedding population-level statistics, such as the outlier threshold, as literals in a query plan.

Multiple customer populations can be scored in one pass, for example one per historical cutoff. They are identified by
the columns in ``group_cols``, which is empty for a single population.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, when

from tillwise.session import collect_bounded

MAX_POPULATIONS = 240


def collect_by_population(
    summary_df: DataFrame, group_cols: Sequence[str], rows_per_population: int = 1
) -> dict[tuple, list[Row]]:
    """Collect a summary to the driver, grouped by population. Expects at most ``rows_per_population`` rows for each."""
    rows_by_key: dict[tuple, list[Row]] = {}
    for row in collect_bounded(summary_df, MAX_POPULATIONS * rows_per_population):
        rows_by_key.setdefault(tuple(row[name] for name in group_cols), []).append(row)
    return rows_by_key


def lookup_by_population(
    values: Mapping[tuple, Any], group_cols: Sequence[str], data_type: str
) -> Column:
    """Return the literal or expression mapped to each row's population, or null if there is none."""

    def matches_key(key: tuple) -> Column:
        return reduce(
            and_,
            (
                col(name).eqNullSafe(key_value)
                for name, key_value in zip(group_cols, key)
            ),
            lit(True),
        )

    cases = (when(matches_key(key), value) for key, value in values.items())
    return coalesce(*cases, lit(None)).cast(data_type)
