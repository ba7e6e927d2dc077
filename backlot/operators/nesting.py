"""Nest child rows as ordered lists in their parent row, keeping one row per parent regardless of list length.

Children may be heavily skewed towards one parent. Lists longer than about `PART_ELEMENTS` are therefore sorted and
collected in parts across many tasks, and the final task only concatenates the parts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
)

from backlot.operators.columns import ColumnNames, as_list
from backlot.operators.joins import count_by, semi_join, anti_join
from backlot.operators.windows import OrderedGroups, position
from backlot.sources.scratch import materialize_with_count, write_counted

PART_ELEMENTS = 50_000
SAMPLES_PER_PART = 100

# Spark's size limit for a single value.
MAX_VALUE_BYTES = 2**31 - 16

SortOrder = Sequence[Column | str]


class ListTooLargeError(ValueError):
    """Raised when one parent's list of children exceeds Spark's size limit for a single value."""


def collect_sorted_list(element: Column, order: SortOrder) -> Column:
    """Aggregate elements into a list sorted ascending by ``order``, nulls first. Use only for groups of modest size."""
    return sort_array(collect_list(struct(*order, element.alias("_element"))))[
        "_element"
    ]


def _collect_list_parts(
    children: DataFrame,
    keys: ColumnNames,
    element: Column,
    order: SortOrder,
    part_size: int,
    at_most: DataFrame,
    scattered: bool,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the full ``_list`` of each regular key, and the lists of hot keys split by ``_part`` (None if no key is hot).

    Hot keys are detected by sampling, which affects only how a list is collected, never its contents.
    """
    children = children.dropna(subset=keys)
    fraction = min(SAMPLES_PER_PART / part_size, 1.0)
    sample_counts = count_by(
        at_most.select(keys).dropna().sample(fraction, seed=0), keys, "_size"
    )
    hot_keys, hot_key_count = materialize_with_count(
        sample_counts.where(col("_size") > fraction * part_size)
    )
    parts = None
    if hot_key_count:
        hot_keys, _ = write_counted(hot_keys)
        numbered = (
            OrderedGroups.of(semi_join(children, hot_keys, keys), keys, order)
            .add(_number=position())
            .rows
        )
        by_part = numbered.groupBy(
            *as_list(keys), expr(f"(_number - 1) div {part_size}").alias("_part")
        )
        parts = by_part.agg(collect_sorted_list(element, ["_number"]).alias("_list"))
        children = anti_join(children, hot_keys, keys)
    if scattered:
        children = children.repartition(*as_list(keys))
    return (
        children.groupBy(keys).agg(collect_sorted_list(element, order).alias("_list")),
        parts,
    )


def _validate_list_sizes(parts: DataFrame, keys: ColumnNames) -> None:
    """Raise if any list exceeds `MAX_VALUE_BYTES`. Its JSON size, including field names, approximates its memory size."""
    sizes = parts.groupBy(keys).agg(
        F.sum(octet_length(to_json("_list"))).alias("bytes")
    )
    if too_large := sizes.where(col("bytes") > MAX_VALUE_BYTES).first():
        raise ListTooLargeError(
            f"a list can take at most {MAX_VALUE_BYTES} bytes, but one has {too_large.asDict()}"
        )


def collect_ordered_lists(
    children: DataFrame,
    keys: ColumnNames,
    name: str,
    element: Column,
    order: SortOrder,
    at_most: DataFrame | None = None,
    scattered: bool = False,
) -> DataFrame:
    """Collect one ordered list per key. Raises `ListTooLargeError`, naming the key, if a list exceeds Spark's limit.

    ``at_most`` is sampled to detect skew; it should be cheaper to read than ``children`` and have at least as many rows
    per key. Set ``scattered`` if a key's children are spread across partitions, as after a shuffle on another key. They
    are then shuffled before aggregation, since partial lists of one or two elements take more space than plain rows.
    """
    at_most = children if at_most is None else at_most
    lists, parts = _collect_list_parts(
        children, keys, element, order, PART_ELEMENTS, at_most, scattered
    )
    if parts is not None:
        parts, _ = write_counted(parts)
        _validate_list_sizes(parts, keys)
        concatenated = flatten(collect_sorted_list(col("_list"), ["_part"]))
        lists = lists.unionByName(parts.groupBy(keys).agg(concatenated.alias("_list")))
    return lists.withColumnRenamed("_list", name)


def attach_nested_lists(
    parents: DataFrame, key: str, *list_tables: DataFrame
) -> DataFrame:
    """Join `collect_ordered_lists` results to a keyed table. A parent without children gets an empty list, never null."""
    for table in list_tables:
        name = table.columns[-1]
        parents = parents.join(table, key, "left").withColumn(
            name, coalesce(name, array())
        )
    return parents


def append_nested(
    table: DataFrame,
    key: str,
    name: str,
    rows: DataFrame,
    element: Column,
    order: SortOrder = ("seq",),
    at_most: DataFrame | None = None,
) -> DataFrame:
    """Append rows to their parents' lists using `collect_ordered_lists`. Rows without a parent are dropped."""
    joined = attach_nested_lists(
        table, key, collect_ordered_lists(rows, key, "_added", element, order, at_most)
    )
    return joined.withColumn(name, concat(name, "_added")).select(table.columns)


def explode_with_position(table: DataFrame, elements: Column | str) -> DataFrame:
    """Explode a list into one row per ``element`` with its zero-based ``pos``. An empty list yields nulls for both."""
    return table.select("*", posexplode_outer(elements).alias("pos", "element"))
