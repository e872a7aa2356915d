"""Skew-tolerant row numbers, running totals, lag/lead and ordered folds within groups of any size.

A plain window sorts each group in one task, which fails for a shared account with a third of all purchases, or for a
ranking of all customers. ``SlicedOrder`` range-partitions large groups into slices, runs the window per slice, and
corrects the result across slice boundaries using one summary row per slice. Other groups are not split and incur no
extra cost.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from decimal import MAX_PREC, localcontext
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillwise.functions.lists import struct_array_literal
from tillwise.operators.joins import merge_join
from tillwise.session import collect_bounded

SLICE_COLUMN = "_slice"
UNSLICED_ID = -1

# Slices average at least MIN_SLICE_ROWS rows. A table gets up to BOUNDARIES_PER_PARTITION boundaries per shuffle
# partition, so that uneven slice sizes average out, and at most MAX_BOUNDARIES in total.
MIN_SLICE_ROWS = 8192
BOUNDARIES_PER_PARTITION = 32
MAX_BOUNDARIES = 32768

# Maximum number of rows collected into one array. Unlike a sort, an array cannot spill to disk.
MAX_LIST_ROWS = 2**19


@dataclass(frozen=True)
class SlicedOrder:
    """An ascending sort order within groups, together with the expression that assigns each row to a slice.

    The ``order`` columns must be unique within a group. Slice boundaries are literals, so the assignment is
    deterministic across task retries. They only affect load balancing, never the result. A group with a null key is
    never split.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    slice: Column
    # Whether the row's group is split into slices; None if no group is.
    is_cut: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        row_id: Sequence[str] = (),
        slice_rows: int = MIN_SLICE_ROWS,
    ) -> Self:
        """Sample slice boundaries from ``df`` in one scan. They can be reused for any table with similar rows.

        Rows are sampled by a hash of the ``row_id`` columns (by default the last order column), so the boundaries
        follow the data distribution even when a whole group shares one timestamp.
        """
        sort_key = struct(*by, *order)
        group_hash = xxhash64(lit(0), *by)
        sample_hash = xxhash64(*(row_id or order[-1:])).bitwiseAND(2**63 - 1)
        sampled = df.filter(sample_hash <= (2**63 - 1) // slice_rows).dropna(
            subset=list(by), thresh=len(by)
        )
        limit = min(
            BOUNDARIES_PER_PARTITION
            * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            MAX_BOUNDARIES,
        )
        downsampled = sampled.groupBy(sample_hash % limit).agg(
            min_by(
                struct(group_hash.alias("group"), to_json(sort_key).alias("key")),
                sample_hash,
            ).alias("cut")
        )
        keys_by_group: dict[int, list[str]] = {}
        for boundary in collect_bounded(downsampled.select("cut.*"), MAX_BOUNDARIES):
            keys_by_group.setdefault(boundary.group, []).append(boundary.key)

        # A single sampled row says little about a group's size; most such groups are tiny.
        large_groups = {
            group_id: keys for group_id, keys in keys_by_group.items() if len(keys) > 1
        }
        if by and not large_groups:
            return cls(tuple(by), tuple(order), lit(UNSLICED_ID), None)
        keys_json = ",".join(
            sorted(key for keys in large_groups.values() for key in keys)
        )
        boundaries = sort_array(
            from_json(lit(f"[{keys_json}]"), ArrayType(df.select(*by, *order).schema))
        )
        slice_id = _search_boundaries(
            [*by, *order], boundaries, sum(map(len, large_groups.values()))
        )
        is_cut = group_hash.isin(sorted(large_groups)) if by else lit(True)
        return cls(
            tuple(by),
            tuple(order),
            when(is_cut, slice_id).otherwise(UNSLICED_ID),
            is_cut if large_groups else None,
        )

    def within(self, *columns: str) -> Self:
        """Return a copy that also groups by the non-null ``columns``, keeping the same order and boundaries."""
        return replace(self, by=self.by + columns)

    def running_totals(self, df: DataFrame, **amounts: Column) -> DataFrame:
        """Add one column per keyword with the group's inclusive cumulative sum of that non-null expression."""
        sliced = df.withColumn(SLICE_COLUMN, self.slice)
        running_window = self._in_slice().rowsBetween(Window.unboundedPreceding, 0)
        totals = sliced.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        if self.is_cut is None:
            return totals.drop(SLICE_COLUMN)

        sums = (F.sum(amount).alias(name) for name, amount in amounts.items())
        slice_totals = (
            sliced.filter(self.is_cut).groupBy(*self.by, SLICE_COLUMN).agg(*sums)
        )
        adjusted = {
            name: col(name) + coalesce(col("_earlier")[name], lit(0))
            for name in amounts
        }
        return (
            self._with_earlier_slices(totals, slice_totals)
            .withColumns(adjusted)
            .select(*df.columns, *amounts)
        )

    def row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 64-bit row number within each group, starting at 1."""
        return self.running_totals(df, **{output_col: lit(1)})

    def with_previous(
        self, df: DataFrame, output_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a struct of ``columns`` from the previous row (lag); null on a group's first row."""
        return self._with_neighbour(df, output_col, columns, -1)

    def with_next(
        self, df: DataFrame, output_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a struct of ``columns`` from the next row (lead); null on a group's last row."""
        return self._with_neighbour(df, output_col, columns, 1)

    def fold(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        combine: Callable[[Column], Column],
    ) -> DataFrame:
        """Return one row per group, with each row's ``value`` combined in sort order into ``output_col``.

        ``combine`` reduces an array of values to one value and must be associative. It is applied to bounded chunks of
        rows in parallel, and then once more to the partial results.
        """
        return self.join_stretches(
            self.fold_stretches(df, output_col, value, combine), output_col, combine
        )

    def fold_stretches(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        combine: Callable[[Column], Column],
    ) -> DataFrame:
        """Run the partial aggregation of ``fold``. Output rows are bounded in size, so they can be stored and shuffled."""
        numbered = df.withColumn(SLICE_COLUMN, self.slice).select(
            *self.by,
            SLICE_COLUMN,
            F.row_number().over(self._in_slice()).alias("_row"),
            value.alias(output_col),
        )
        chunk_id = expr(f"_row div {MAX_LIST_ROWS} AS _stretch")
        return numbered.groupBy(*self.by, SLICE_COLUMN, chunk_id).agg(
            combine(_collect_ordered(output_col, "_row")).alias(output_col)
        )

    def join_stretches(
        self, partials: DataFrame, output_col: str, combine: Callable[[Column], Column]
    ) -> DataFrame:
        """Run the final aggregation of ``fold``, merging the partial results of each group."""
        return partials.groupBy(*self.by).agg(
            combine(_collect_ordered(output_col, SLICE_COLUMN, "_stretch")).alias(
                output_col
            )
        )

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.by, SLICE_COLUMN).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(SLICE_COLUMN)

    def _with_earlier_slices(self, df: DataFrame, slice_totals: DataFrame) -> DataFrame:
        """Add ``_earlier``, a struct of ``slice_totals`` summed over the preceding slices of the row's group."""
        amount_schema = slice_totals.drop(*self.by, SLICE_COLUMN).schema
        if self.by:
            preceding = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
            prefix_sums = struct(
                *(
                    F.sum(name).over(preceding).alias(name)
                    for name in amount_schema.names
                )
            ).alias("_earlier")
            return merge_join(
                df,
                slice_totals.select(*self.by, SLICE_COLUMN, prefix_sums),
                [*self.by, SLICE_COLUMN],
                "left",
            )

        # A single group has only one row per slice, so look the offsets up in an array literal instead of joining.
        totals_by_slice = {
            row[SLICE_COLUMN]: row
            for row in collect_bounded(slice_totals, MAX_BOUNDARIES + 1)
        }
        offsets = [dict.fromkeys(amount_schema.names, 0)]
        with localcontext(prec=MAX_PREC):
            for totals in map(
                totals_by_slice.get, range(max(totals_by_slice, default=0))
            ):
                offsets.append(
                    {
                        name: acc + (totals[name] if totals else 0)
                        for name, acc in offsets[-1].items()
                    }
                )
        return df.withColumn(
            "_earlier", get(struct_array_literal(offsets, amount_schema), SLICE_COLUMN)
        )

    def _with_neighbour(
        self, df: DataFrame, output_col: str, columns: Sequence[str], offset: int
    ) -> DataFrame:
        values = struct(*columns)
        sliced = df.withColumn(SLICE_COLUMN, self.slice)
        shifted = sliced.withColumn(
            output_col, lead(values, offset).over(self._in_slice())
        )
        if self.is_cut is None:
            return shifted.drop(SLICE_COLUMN)

        # At a slice boundary, the neighbour is the first row of the next slice or the last row of the previous one.
        edge_agg = min_by if offset > 0 else max_by
        edge_rows = (
            sliced.filter(self.is_cut)
            .groupBy(*self.by, SLICE_COLUMN)
            .agg(edge_agg(values, struct(*self.order)).alias(output_col))
        )
        adjacent = edge_rows.select(
            *self.by,
            SLICE_COLUMN,
            lead(output_col, offset).over(self._across_slices()).alias("_beyond"),
        )
        joined = merge_join(shifted, adjacent, [*self.by, SLICE_COLUMN], "left")
        return joined.select(
            *df.columns, coalesce(output_col, "_beyond").alias(output_col)
        )


def _collect_ordered(value_col: str, *order_cols: str) -> Column:
    return sort_array(collect_list(struct(*order_cols, value_col)))[value_col]


def _search_boundaries(
    columns: Sequence[str], boundaries: Column, num_boundaries: int
) -> Column:
    """Count the sorted ``boundaries`` at or before the current row, using binary search."""

    def is_at_or_before_row(index: Column) -> Column:
        # Inside a lambda, comparing column by column is several times faster than comparing structs.
        condition = lit(True)
        for name in reversed(columns):
            boundary = try_element_at(boundaries[name], index)
            condition = when(boundary == col(name), condition).otherwise(
                boundary < col(name)
            )
        return condition

    strides = array(
        *(lit(2**bit) for bit in reversed(range(max(num_boundaries, 1).bit_length())))
    )
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            is_at_or_before_row(acc + stride), acc + stride
        ).otherwise(acc),
    )
