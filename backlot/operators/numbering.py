"""Assign global row numbers without moving the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.types import LongType

from backlot.functions.arrays import array_literal
from backlot.sources.scratch import materialize_with_metrics

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """Numbered rows, backed by materialized data so they are cheap to reread, and their count."""

    rows: DataFrame
    size: int


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Add consecutive row numbers starting at 1, sorted by ``order``, which must have no ties.

    Each range partition numbers its own rows, then adds the total size of the preceding partitions as an offset.
    Only those sizes, one per partition, are collected to the driver.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids, metrics = materialize_with_metrics(
        sorted_rows.withColumn(output_col, monotonically_increasing_id()),
        size=count("*"),
        last_id=F.max(output_col),
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    last_partition_id = (metrics["last_id"] or 0) >> _ROW_BITS
    partition_sizes = (
        dict(with_ids.groupBy(partition_id).count().collect())
        if last_partition_id
        else {}
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(last_partition_id)),
            initial=1,
        )
    )
    row_number = get(array_literal(offsets, LongType()), partition_id) + col(
        output_col
    ).bitwiseAND((1 << _ROW_BITS) - 1)
    return NumberedRows(with_ids.withColumn(output_col, row_number), metrics["size"])
