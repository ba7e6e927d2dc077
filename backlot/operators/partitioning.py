"""Size shuffles by row count, so each task can sort or group its partition in memory at any table size."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from backlot.operators.columns import ColumnNames, as_list
from backlot.session import get_shuffle_partitions

ROWS_PER_TASK = 500_000

# The minimum support that Spark's freqItems accepts.
MIN_KEY_FRACTION = 1e-4


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, increased if partitions would exceed `ROWS_PER_TASK` rows."""
    return max(get_shuffle_partitions(spark), math.ceil(row_count / ROWS_PER_TASK))


def spread(rows: DataFrame, keys: ColumnNames, row_count: int) -> DataFrame:
    """Repartition by key, sizing the shuffle for about ``row_count`` rows.

    Adaptive query execution coalesces partitions by compressed size and never adds any, so it chooses the partition
    count only when there are too few rows to fill a task on every core.
    """
    spark = rows.sparkSession
    if row_count <= ROWS_PER_TASK * min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*as_list(keys))
    return rows.repartition(get_partition_count(spark, row_count), *as_list(keys))


def has_frequent_key(df: DataFrame, key: str, num_partitions: int) -> Column:
    """Return whether a row's key accounts for over half an average partition of ``df``. False positives are possible.

    Matches at most twice as many keys as there are partitions, and never more than 1 / `MIN_KEY_FRACTION`.
    """
    (frequent_keys,) = (
        df.select(key)
        .dropna()
        .freqItems([key], max(0.5 / num_partitions, MIN_KEY_FRACTION))
        .first()
    )
    return col(key).isin(frequent_keys)


def salt_skewed_keys(
    df: DataFrame, key: str, salt_by: str, num_partitions: int
) -> Column:
    """Return a salt column that splits the rows of a skewed ``key`` into buckets by the hash of ``salt_by``.

    A key is skewed if it accounts for over half an average partition of ``df``. Other keys get salt 0, apart from a
    few false positives. This affects only load balancing, never the result.
    """
    return when(
        has_frequent_key(df, key, num_partitions),
        pmod(xxhash64(salt_by), lit(num_partitions)),
    ).otherwise(0)
