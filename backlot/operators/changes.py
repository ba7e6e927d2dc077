"""Join-based insert, update and delete operations that return a new table. ``seq`` is a change's arrival order."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from backlot.functions.dates import wall_clock
from backlot.functions.numbers import WIDE_MONEY_TYPE, strict_sum_money
from backlot.operators.columns import ColumnNames, as_list
from backlot.operators.numbering import add_row_numbers
from backlot.operators.ranking import get_latest_per_key


def append_rows(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append rows to the table. Missing columns are filled with null, and columns not in the table are dropped."""
    common_columns = [name for name in table.columns if name in new_rows.columns]
    return table.unionByName(new_rows.select(common_columns), allowMissingColumns=True)


def delete_by_key(table: DataFrame, deletes: DataFrame, keys: ColumnNames) -> DataFrame:
    """Remove the rows whose key appears in ``deletes``."""
    return table.join(
        deletes.select(keys).distinct(), as_list(keys), "left_anti"
    ).select(table.columns)


def _get_latest_changes(
    changes: DataFrame, keys: ColumnNames, columns: Sequence[str]
) -> DataFrame:
    return get_latest_per_key(
        changes.select(*as_list(keys), "seq", struct(*columns).alias("_new")), keys
    )


def _apply_updates(joined: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_changed = col("seq").isNotNull()
    return joined.withColumns(
        {
            name: when(is_changed, col(f"_new.{name}")).otherwise(col(name))
            for name in columns
        }
    )


def update_by_key(
    table: DataFrame, changes: DataFrame, keys: ColumnNames, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` with the latest change for each key, including null values. Never inserts.

    Adds the ``seq`` of the applied change, which is null for rows without a change.
    """
    joined = table.join(
        _get_latest_changes(changes, keys, columns), as_list(keys), "left"
    )
    return _apply_updates(joined, columns).select(*table.columns, "seq")


def upsert_by_key(table: DataFrame, changes: DataFrame, keys: ColumnNames) -> DataFrame:
    """Upsert full rows using the latest change for each key.

    Adds the ``action`` taken (insert, update or keep) and the ``seq`` of the change.
    """
    value_columns = [name for name in table.columns if name not in as_list(keys)]
    existing = table.withColumn("_is_stored", lit(True))
    joined = existing.join(
        _get_latest_changes(changes, keys, value_columns), as_list(keys), "full"
    )
    action = (
        when(col("seq").isNull(), "keep")
        .when(col("_is_stored"), "update")
        .otherwise("insert")
    )
    return _apply_updates(joined, value_columns).select(
        *table.columns, action.alias("action"), "seq"
    )


def increment_by_key(
    table: DataFrame, changes: DataFrame, keys: ColumnNames, column: str
) -> DataFrame:
    """Add each change's ``amount`` to a money column using exact arithmetic. A null value or amount gives null.

    Adds the ``old_value`` and the ``change_cnt`` of each row.
    """
    totals = changes.groupBy(keys).agg(
        count("*").alias("change_cnt"), strict_sum_money("amount").alias("_total")
    )
    increment = when(col("change_cnt").isNull(), 0).otherwise(col("_total"))
    return (
        table.join(totals, as_list(keys), "left")
        .withColumns(
            {
                "old_value": col(column),
                column: (col(column) + increment).cast(WIDE_MONEY_TYPE),
            }
        )
        .select(
            *table.columns,
            "old_value",
            coalesce("change_cnt", lit(0)).alias("change_cnt"),
        )
    )


def assign_surrogate_keys(
    new_rows: DataFrame, table: DataFrame, key: str, run_time: datetime
) -> DataFrame:
    """Assign consecutive surrogate keys in ``seq`` order, starting after the table's max key. Adds ``created_date``."""
    max_key = table.agg(F.max(key)).first()[0] or 0
    numbered = add_row_numbers(new_rows, ["seq"], key).rows
    return numbered.withColumns(
        {key: col(key) + max_key, "created_date": wall_clock(run_time)}
    )
