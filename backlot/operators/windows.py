"""Skew-tolerant window functions over groups of any size.

A standard window processes each group in a single task. Here an oversized group is range-partitioned into
slices by its sort order. Each slice is an ordinary window, and a summary of the slices, a few rows per
shuffle partition, propagates counts and neighbouring values across slice boundaries. The boundaries come from
a sample; they affect only load balancing, never the result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from backlot.functions.arrays import count_at_most
from backlot.operators.columns import ColumnNames, as_list, named
from backlot.operators.partitioning import get_partition_count, spread
from backlot.sources.scratch import materialize_with_count

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16

# Slices with fewer rows than this cost more in scheduling overhead than they save.
SMALLEST_SLICE = 30_000

_GROUP = "_group"
_SLICE = "_slice"
_TIE = "_tie"
_KEY = "_key"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function over ``value``, decomposed into four steps so that it can be computed per slice.

    ``within_slice`` evaluates the function over the rows of one slice. ``of_slice`` aggregates a slice to one value,
    given each row's sort key. ``across_slices`` evaluates the function over those aggregates, and ``combine`` merges
    a row's within-slice result with the cross-slice result for its slice.
    """

    value: Column | str
    within_slice: Callable[[str, WindowSpec], Column]
    of_slice: Callable[[str, Column], Column]
    across_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _before(agg_func: Callable[[str], Column]) -> Callable[[str, WindowSpec], Column]:
    return lambda name, window: agg_func(name).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum(name: str, _place: Column) -> Column:
    return F.sum(name)


def _sum_over_partition(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _add_null_safe(own: Column, carried: Column) -> Column:
    return coalesce(own, lit(0)) + coalesce(carried, lit(0))


def _nearest_non_null(
    value: Column | str,
    offset_function: str,
    boundary_agg: Callable[[str, Column], Column],
) -> SlicedWindowFunction:
    def get_offset_value(name: str, window: WindowSpec) -> Column:
        return expr(f"{offset_function}({name}) IGNORE NULLS").over(window)

    def get_boundary_value(name: str, place: Column) -> Column:
        return boundary_agg(name, when(col(name).isNotNull(), place))

    return SlicedWindowFunction(
        value, get_offset_value, get_boundary_value, get_offset_value, coalesce
    )


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return SlicedWindowFunction(
        lit(1),
        lambda _, window: row_number().over(window).cast("long"),
        _sum,
        _before(F.sum),
        _add_null_safe,
    )


def group_size() -> SlicedWindowFunction:
    """Return the number of rows in the group."""
    return SlicedWindowFunction(
        lit(1), _sum_over_partition, _sum, _sum_over_partition, greatest
    )


def sum_before(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over the preceding rows of the group, or 0 if there are none."""
    preceding_sum = _before(F.sum)
    return SlicedWindowFunction(
        value,
        lambda name, window: coalesce(preceding_sum(name, window), lit(0)),
        _sum,
        preceding_sum,
        _add_null_safe,
    )


def max_before(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum over the preceding rows of the group."""
    return SlicedWindowFunction(
        value, _before(F.max), lambda name, _: F.max(name), _before(F.max), greatest
    )


def previous_non_null(value: Column | str) -> SlicedWindowFunction:
    """Return the nearest preceding non-null value. Wrap the value in a struct to include nulls."""
    return _nearest_non_null(value, "lag", max_by)


def next_non_null(value: Column | str) -> SlicedWindowFunction:
    """Return the nearest following non-null value. Wrap the value in a struct to include nulls."""
    return _nearest_non_null(value, "lead", min_by)


def nulls_last(*columns: str) -> list[Column]:
    """Return sort expressions that order each column ascending with nulls last."""
    return [
        sort_expr for name in columns for sort_expr in (col(name).isNull(), col(name))
    ]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group. Chained steps share one shuffle.

    Example: ``OrderedGroups.of(credits, "name", ["year"]).add(n=position(), before=previous_non_null("year")).rows``.
    ``is_cut`` is true for rows in groups that were split into slices, and None if no group was. ``rows_to_shuffle``
    holds the table's row count until the first step has shuffled it.
    """

    sliced: DataFrame
    keys: list[str]
    order: list[Column | str]
    is_cut: Column | None
    rows_to_shuffle: int | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: ColumnNames, order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Group the rows. ``order`` is ascending with nulls first; with no keys, the whole table is one group."""
        keys, order = as_list(keys), [*order, _TIE]
        # The tie-breaker lets a slice boundary fall inside a long run of equal rows.
        keyed_df = rows.withColumns(
            {_GROUP: _group(keys), _TIE: monotonically_increasing_id()}
        )
        keyed_df, row_count = materialize_with_count(keyed_df)
        sort_key = _place(order)
        boundaries = _find_slice_boundaries(keyed_df, row_count, sort_key)
        if not boundaries:
            return cls(
                keyed_df.withColumn(_SLICE, lit(None).cast("int")),
                keys,
                order,
                None,
                row_count,
            )
        is_split = col(_GROUP).isin(
            sorted({boundary[_GROUP] for boundary in boundaries})
        )
        slice_index = count_at_most(
            boundaries, keyed_df.select(sort_key).schema[0].dataType, sort_key
        )
        return cls(
            keyed_df.withColumn(_SLICE, when(is_split, slice_index)),
            keys,
            order,
            is_split,
            row_count,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal ones."""
        return self.sliced.drop(_GROUP, _SLICE, _TIE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows; subsequent window functions see only those that remain."""
        return replace(self, sliced=self.sliced.where(condition))

    def derive(self, **columns: Column) -> OrderedGroups:
        """Add or replace non-window columns. Key and sort columns must not be replaced."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def add(self, **functions: SlicedWindowFunction) -> OrderedGroups:
        """Add one column per window function."""
        input_columns = named(**{name: func.value for name, func in functions.items()})
        window = Window.partitionBy(_GROUP, _SLICE, *self.keys).orderBy(*self.order)
        within_slice_columns = {
            name: func.within_slice(name, window) for name, func in functions.items()
        }
        result_df = (
            self._shuffled()
            .select("*", *input_columns)
            .withColumns(within_slice_columns)
        )
        if self.is_cut is None:
            return replace(self, sliced=result_df, rows_to_shuffle=None)

        carry_names = {name: f"_carried_{name}" for name in functions}
        group_key = struct(_GROUP, *self.keys).alias(_KEY)
        sort_key = _place(self.order)
        cross_slice_window = Window.partitionBy(_KEY).orderBy(_SLICE)
        summary_df = (
            self.sliced.select("*", *input_columns)
            .where(self.is_cut)
            .groupBy(group_key, _SLICE)
            .agg(
                *[
                    func.of_slice(name, sort_key).alias(name)
                    for name, func in functions.items()
                ]
            )
            .withColumns(
                {
                    carry_names[name]: func.across_slices(name, cross_slice_window)
                    for name, func in functions.items()
                }
            )
            .drop(*functions)
        )
        # The summary has at most two rows per slice boundary, so it is safe to broadcast regardless of the data.
        result_df = (
            result_df.select("*", group_key)
            .join(broadcast(summary_df), [_SLICE, _KEY], "left")
            .withColumns(
                {
                    name: functions[name].combine(col(name), col(carry_names[name]))
                    for name in carry_names
                }
            )
        )
        return replace(
            self,
            sliced=result_df.drop(_KEY, *carry_names.values()),
            rows_to_shuffle=None,
        )

    def _shuffled(self) -> DataFrame:
        """Co-locate each slice in one partition. The group hash does not compress, so it is recomputed, not shuffled."""
        if self.rows_to_shuffle is None:
            return self.sliced
        # If no group is split, the slice is a constant. Spark drops it from the window's keys and would then shuffle again.
        slice_keys = [] if self.is_cut is None else [_SLICE]
        if not self.keys:
            return spread(self.sliced, [_GROUP, *slice_keys], self.rows_to_shuffle)
        shuffled_df = spread(
            self.sliced.drop(_GROUP), [*slice_keys, *self.keys], self.rows_to_shuffle
        )
        return shuffled_df.withColumn(_GROUP, _group(self.keys))


def _group(keys: list[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _place(order: Sequence[Column | str]) -> Column:
    return struct(
        _GROUP,
        *named(
            **{f"order_{index}": sort_expr for index, sort_expr in enumerate(order)}
        ),
    )


def _find_slice_boundaries(
    rows: DataFrame, row_count: int, place: Column
) -> list[dict]:
    """Return the ascending sort keys at which to split large groups, up to about `SLICES_PER_PARTITION` per partition."""
    rows_per_slice = max(
        row_count
        / (get_partition_count(rows.sparkSession, row_count) * SLICES_PER_PARTITION),
        SMALLEST_SLICE,
    )
    if row_count <= rows_per_slice:
        return []
    boundary_keys = F.filter(
        sort_array(collect_list(place)),
        lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0,
    )
    group_boundaries = (
        rows.sample(SAMPLES_PER_SLICE / rows_per_slice, seed=0)
        .groupBy(_GROUP)
        .agg(boundary_keys.alias("cuts"))
        .where(size("cuts") > 0)
        .select(_GROUP, to_json("cuts"))
        .collect()
    )
    return [
        boundary
        for _, boundaries_json in sorted(group_boundaries)
        for boundary in json.loads(boundaries_json)
    ]


def mark_runs(
    groups: OrderedGroups, value: str, from_last_row: Sequence[str] = ()
) -> DataFrame:
    """Mark runs of consecutive equal values, using null-safe equality.

    Adds the 0-based ``pos`` and ``span``, which is the run length on the first row of a run and null on the
    others. The ``run_end`` struct holds the ``from_last_row`` columns of the run's last row.
    """
    current = struct(value)
    run_end_marker = when(
        ~current.eqNullSafe(col("_after")), struct("pos", *from_last_row)
    )
    runs_df = (
        groups.add(
            pos=position(),
            _before=previous_non_null(current),
            _after=next_non_null(current),
        )
        .add(_later_end=next_non_null(run_end_marker))
        .rows.withColumn("run_end", coalesce(run_end_marker, "_later_end"))
    )
    run_length = when(
        ~current.eqNullSafe(col("_before")), col("run_end.pos") - col("pos") + 1
    )
    return runs_df.withColumns({"span": run_length, "pos": col("pos") - 1}).drop(
        "_before", "_after", "_later_end"
    )
