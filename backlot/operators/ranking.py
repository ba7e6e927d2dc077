"""Select the first, latest or top-ranked rows of a table or of each group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

from backlot.operators.columns import ColumnNames, as_list


def _select_one_per_key(
    df: DataFrame,
    keys: ColumnNames,
    order: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in as_list(keys)]
    selected_df = df.groupBy(keys).agg(
        agg_func(struct(*value_columns), order).alias("_chosen")
    )
    return selected_df.select(
        [f"_chosen.{name}" if name in value_columns else name for name in df.columns]
    )


def first_per_key(
    df: DataFrame, keys: ColumnNames, order: Column | str = "seq"
) -> DataFrame:
    """Return the row with the lowest ``order`` per key. Partial aggregation shuffles one row per key and task."""
    return _select_one_per_key(df, keys, order, min_by)


def get_latest_per_key(
    df: DataFrame, keys: ColumnNames, order: Column | str = "seq"
) -> DataFrame:
    """Return the row with the highest ``order`` per key. Partial aggregation shuffles one row per key and task."""
    return _select_one_per_key(df, keys, order, max_by)


def get_top_n_per_key(
    df: DataFrame, keys: ColumnNames, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based rank in ``place``.

    Spark also applies the ``row_number`` limit before the shuffle, so large groups are pruned on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(keys).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= n)


def get_top_row(df: DataFrame, order: Column, tie_breaker: Column) -> DataFrame:
    """Return the first row sorted by ``order`` and then ``tie_breaker``, or no rows if the table is empty."""
    return df.orderBy(order, tie_breaker).limit(1)


def filter_to_extreme(
    df: DataFrame, column: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Return all rows where ``column`` equals its table-wide ``F.max`` or ``F.min``."""
    return df.where(col(column) == df.select(agg_func(column)).scalar())
