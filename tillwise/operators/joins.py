"""Join strategies for tables that grow with data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length

from tillwise.session import MAX_LISTED_KEYS, materialize_observing

# Session config key for the broadcast threshold used by `broadcast_if_small`, and its default.
MAX_BROADCAST_BYTES_KEY = "spark.tillwise.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_FIELD = 16


def merge_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables with few rows per key. Neither is broadcast, and existing shuffles are reused."""
    return left.join(
        right.hint("merge"), [on] if isinstance(on, str) else list(on), how
    )


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join that lets adaptive query execution split skewed keys in ``facts``.

    Unless one side is small enough to broadcast, Spark shuffles both and splits each skewed partition across several
    tasks. It can only do that when the join has its own shuffles. A plain join would instead share the shuffle of an
    adjacent aggregation or window on the same key, leaving a hot key in one task. Null-safe equality hashes
    differently from the bare columns, which prevents that reuse.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return facts.join(dimension.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def pruned_semi_join(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large stored table to the rows whose key appears in the single column of ``keys``.

    A small key set is pushed down as an IN filter, enabling data skipping in files sorted by the key. For a large key
    set the min/max range is pushed down instead; if IDs increase over time, a batch of recent keys skips older data.
    """
    (key_field,) = keys.schema
    key, keys = col(key_field.name), keys.distinct()
    key_values = [value for (value,) in keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        in_keys = key.isin([value for value in key_values if value is not None])
        return table.filter(in_keys | key.isNull() if None in key_values else in_keys)
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    return lookup_join(
        table.filter(key.between(min_key, max_key) | key.isNull()),
        keys,
        keys.columns,
        "left_semi",
    )


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Materialize a flat dimension table and add a broadcast hint only if its measured uncompressed size is small.

    A larger table gets a sort-merge hint. Spark's own choice is unsafe for rows exploded from documents: its estimate
    uses the compressed document size and can be a thousand times too low, so it may even broadcast the fact table.
    """
    row_text = concat_ws("", *(col(name).cast("string") for name in dimension.columns))
    row_bytes = octet_length(row_text) + BYTES_PER_FIELD * len(dimension.columns)
    materialized, total_bytes = materialize_observing(dimension, F.sum(row_bytes))
    max_bytes = int(
        dimension.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    return materialized.hint("broadcast" if (total_bytes or 0) < max_bytes else "merge")
