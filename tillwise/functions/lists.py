"""Helpers for array columns, such as the nested child records of orders and products."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

SMALL_ARRAY_THRESHOLD = 256


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once by binding it through a single-element array."""
    return get(transform(array(value), lambda x: func(x)), 0)


def list_length(children: Column) -> Column:
    """Return the length of an array, or 0 for a null array."""
    return coalesce(array_size(children), lit(0))


def truncate_array(children: Column, limit: int) -> Column:
    """Return the first ``limit`` elements of an array, as a request with that limit would; empty for a null array."""
    return coalesce(F.slice(children, 1, limit), array())


def deduplicate_by_id(children: Column, id_field: str) -> Column:
    """Keep the first struct for each non-null ``id_field``, sorted by id; empty for a null array."""
    entries = transform(
        children,
        lambda child, index: struct(
            child[id_field].alias("key"), index.alias("place"), child.alias("child")
        ),
    )
    first_per_key = _min_per_key(
        F.filter(entries, lambda entry: entry["key"].isNotNull())
    )
    return coalesce(first_per_key["child"], array())


def struct_array_except(items: Column, excluded: Column) -> Column:
    """Compute ``array_except`` for structs. The built-in is quadratic for them, so large arrays are sorted instead."""

    def tag_source(values: Column, is_item: bool) -> Column:
        return transform(
            values,
            lambda value: struct(value.alias("key"), lit(is_item).alias("is_item")),
        )

    first_per_key = _min_per_key(
        concat(tag_source(excluded, False), tag_source(items, True))
    )
    sorted_difference = F.filter(first_per_key, lambda entry: entry["is_item"])["key"]
    return when(
        size(items) <= SMALL_ARRAY_THRESHOLD, array_except(items, excluded)
    ).otherwise(sorted_difference)


def struct_array_literal(records: Sequence[Mapping], schema: StructType) -> Column:
    """Build a literal array of structs from a single JSON string, since ``lit`` makes one JVM call per value."""
    return from_json(lit(json.dumps(records, default=str)), ArrayType(schema))


def _min_per_key(entries: Column) -> Column:
    """Sort an array of structs whose first field is ``key`` and keep the smallest struct for each key."""

    def keep_first_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~get(sorted_entries, index - 1)["key"].eqNullSafe(
                entry["key"]
            ),
        )

    return let(sort_array(entries), keep_first_per_key)
