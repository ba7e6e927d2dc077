"""Split a table into contiguous shards of equal byte size, using DataFrame operations only.

The keys are range-partitioned, and the partition totals give each partition's byte and row offsets. Adding a running
sum within each partition yields a global prefix sum. Shard boundaries are computed from the keys alone, so the full
rows are shuffled only once.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import LongType

from backlot.functions.arrays import array_literal, count_at_most
from backlot.llm.expressions import null_to_empty
from backlot.llm.rows import unwrap_rows, wrap_rows
from backlot.operators.columns import named, project
from backlot.session import get_shuffle_partitions
from backlot.sources.scratch import write_counted
from backlot.sources.snapshots import staged


def text_bytes(text: Column | str) -> Column:
    """Return the UTF-8 byte length of the text (0 for null), plus one byte for its separator."""
    return octet_length(null_to_empty(text)).cast("long") + 1


def _element(values: list[int], index: Column) -> Column:
    return array_literal(values, LongType())[index]


class _RangePartitions:
    """Range partitions of a table's sort keys, with row and byte totals per partition."""

    def __init__(self, keys: DataFrame) -> None:
        partitioned_df = keys.repartitionByRange(
            get_shuffle_partitions(keys.sparkSession), "key"
        )
        aggregations = named(
            first=F.min("key"), rows=count("*"), bytes=F.sum("key.size")
        )
        self._totals = sorted(
            partitioned_df.groupBy(spark_partition_id()).agg(*aggregations).collect()
        )
        self.rows = sum(stats.rows for stats in self._totals)
        self.bytes = sum(stats.bytes for stats in self._totals)

    def with_prefix_sums(self, keyed_df: DataFrame) -> DataFrame:
        """Add the global exclusive prefix sums ``rows_before`` and ``bytes_before`` to each row."""
        boundaries = [stats.first.asDict() for stats in self._totals[1:]]
        assigned_df = keyed_df.withColumn(
            "partition",
            count_at_most(boundaries, keyed_df.schema["key"].dataType, col("key")),
        )
        running_window = (
            Window.partitionBy("partition")
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )

        def exclusive_prefix_sum(total_field: str, value: Column) -> Column:
            partition_offsets = list(
                accumulate((stats[total_field] for stats in self._totals), initial=0)
            )
            return (
                _element(partition_offsets, col("partition"))
                + F.sum(value).over(running_window)
                - value
            )

        prefix_sums = {
            "rows_before": exclusive_prefix_sum("rows", lit(1)),
            "bytes_before": exclusive_prefix_sum("bytes", col("key.size")),
        }
        return assigned_df.repartitionById(
            len(boundaries) + 1, "partition"
        ).withColumns(prefix_sums)


def _compute_shard_offsets(
    keys: DataFrame, partitions: _RangePartitions, num_shards: int
) -> list[int]:
    """Return each shard's starting row offset, assigning every group to the shard that contains its byte midpoint."""
    aggregations = named(
        first_row=F.min("rows_before"),
        middle=2 * F.min("bytes_before") + F.sum("key.size"),
    )
    groups_df = (
        partitions.with_prefix_sums(keys).groupBy("key.group").agg(*aggregations)
    )
    shard = call_function(
        "div",
        col("middle").cast("decimal(38, 0)") * num_shards,
        lit(2 * partitions.bytes),
    )
    first_row_by_shard = dict(
        groups_df.groupBy(shard).agg(F.min("first_row")).collect()
    )
    offsets = [
        first_row_by_shard.get(shard_id, partitions.rows)
        for shard_id in range(num_shards)
    ]
    return list(accumulate(reversed(offsets), min))[::-1]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    order: Column,
    group: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` ID and a zero-based, consecutive ``slot`` within each shard.

    Shards are contiguous ranges of the table sorted by the integer columns ``group`` (if given) and ``order``, nulls
    first. Groups are never split: each boundary is the group end closest to its equal-size target, so it is off by at
    most half that group's ``size``. A group or row larger than the target shard size may leave other shards empty.

    Sizes that are null or below 1 count as 1. Duplicate rows get consecutive slots. All columns are preserved, but
    existing ``shard`` and ``slot`` columns are replaced. Empty input returns no rows. The input is read twice, so it
    must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_fields = {
        "group": order if group is None else group,
        "order": order,
        "size": greatest(size, lit(1)),
    }
    key = struct(
        *[
            coalesce(value.cast("long"), lit(-(1 << 63))).alias(name)
            for name, value in key_fields.items()
        ]
    )
    keys, _ = write_counted(project(df, key=key))
    partitions = _RangePartitions(keys)
    shard_offsets = _compute_shard_offsets(keys, partitions, num_shards)
    assigned_df = partitions.with_prefix_sums(wrap_rows(df, key=key))
    assigned_df = assigned_df.withColumn(
        "shard", count_at_most(shard_offsets[1:], LongType(), col("rows_before"))
    )
    slot = col("rows_before") - _element(shard_offsets, col("shard"))
    return unwrap_rows(assigned_df.withColumn("slot", slot), ["shard", "slot"])


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write the output of `assign_shards` to a new folder and return a DataFrame that reads it back.

    Each shard is a ``shard=N`` partition directory written by multiple tasks; reading its files in name order yields
    the slots in order. The folder is published atomically, so an interrupted write is safe to retry. A completed write
    is never overwritten; attempting to do so raises ``FileExistsError``.
    """
    spark = sharded_df.sparkSession
    with staged(spark, folder) as staging_path:
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_path)
    return spark.read.schema(sharded_df.schema).parquet(folder)
