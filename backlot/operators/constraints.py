"""Constraint checks that record their result in a batch's ``status`` column instead of dropping rows.

A row with several violations gets the one listed first in `STATUS_PRECEDENCE`, regardless of check order.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from backlot.operators.columns import ColumnNames, as_list
from backlot.operators.joins import flag_matches, flag_valid_references, lookup

OTHER = "OTHER"
NOT_NULL = "NOT_NULL"
CHECK = "CHECK"
UNIQUE = "UNIQUE"
NOT_FOUND = "NOT_FOUND"
FK_PARENT = "FK_PARENT"
FK_CHILD = "FK_CHILD"
NO_DATA_FOUND = "NO_DATA_FOUND"
OK = "OK"

STATUS_PRECEDENCE = (
    OTHER,
    NOT_NULL,
    CHECK,
    UNIQUE,
    NOT_FOUND,
    FK_PARENT,
    FK_CHILD,
    NO_DATA_FOUND,
    OK,
)


def is_ok() -> Column:
    """Return a condition that is true for rows that have passed every check so far."""
    return col("status") == OK


def accepted(rows: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return rows.where(is_ok())


def rejected(rows: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their status."""
    return rows.where(~is_ok())


def any_null(columns: ColumnNames) -> Column:
    """Return a condition that is true when any of the columns is null."""
    return reduce(or_, [col(name).isNull() for name in as_list(columns)])


def flag_violation(rows: DataFrame, is_invalid: Column, violation: str) -> DataFrame:
    """Set the status of invalid rows to ``violation``, unless their current status takes precedence."""
    if "status" not in rows.columns:
        return rows.withColumn("status", when(is_invalid, violation).otherwise(OK))
    can_override = col("status").isin(
        *STATUS_PRECEDENCE[STATUS_PRECEDENCE.index(violation) + 1 :]
    )
    return rows.withColumn(
        "status", when(is_invalid & can_override, violation).otherwise(col("status"))
    )


def check_sizes(
    rows: DataFrame, max_lengths: Mapping[str, int], max_digits: Mapping[str, int]
) -> DataFrame:
    """Flag OTHER if a string exceeds its column's maximum length or a number its maximum number of digits."""
    too_long = [length(name) > limit for name, limit in max_lengths.items()]
    too_large = [
        ~col(name).between(1 - 10**limit, 10**limit - 1)
        for name, limit in max_digits.items()
    ]
    return flag_violation(rows, reduce(or_, too_long + too_large), OTHER)


def check_not_null(rows: DataFrame, columns: ColumnNames) -> DataFrame:
    """Flag NOT_NULL if any of the columns is null."""
    return flag_violation(rows, any_null(columns), NOT_NULL)


def check_predicate(rows: DataFrame, predicate: Column) -> DataFrame:
    """Flag CHECK if the predicate is false. As in SQL, a null result passes."""
    return flag_violation(rows, ~predicate, CHECK)


def check_parent_exists(
    rows: DataFrame, parents: DataFrame, on: ColumnNames, among: DataFrame | None = None
) -> DataFrame:
    """Flag FK_PARENT if the foreign key is missing from ``parents``, whose keys must be unique. A null key passes.

    If ``among``, a table containing every key in ``rows``, is given, use `flag_valid_references` to shuffle only keys.
    """
    if among is None:
        flagged = flag_matches(rows, parents, on, "_has_parent")
    else:
        flagged = flag_valid_references(rows, parents, on, "_has_parent", among)
    return flag_violation(flagged, ~any_null(on) & ~col("_has_parent"), FK_PARENT).drop(
        "_has_parent"
    )


def check_found(rows: DataFrame, table: DataFrame, keys: ColumnNames) -> DataFrame:
    """Flag NOT_FOUND if the row to be changed does not exist in the table."""
    flagged = flag_matches(rows, table, keys, "_is_stored")
    return flag_violation(flagged, ~col("_is_stored"), NOT_FOUND).drop("_is_stored")


def check_no_children(
    rows: DataFrame, children: DataFrame, on: ColumnNames
) -> DataFrame:
    """Flag FK_CHILD if any child row still references the key to be deleted."""
    flagged = flag_matches(rows, children.select(on).distinct(), on, "_has_child")
    return flag_violation(flagged, col("_has_child"), FK_CHILD).drop("_has_child")


def check_unique(rows: DataFrame, table: DataFrame, keys: ColumnNames) -> DataFrame:
    """Flag UNIQUE if the key already exists in the table or in an accepted row with a lower ``seq``.

    Rejected rows do not reserve their keys, so this check must run after all others.
    """
    first_seqs = accepted(rows).groupBy(keys).agg(F.min("seq").alias("_claimed_by"))
    flagged = flag_matches(lookup(rows, first_seqs, keys), table, keys, "_is_stored")
    is_duplicate = col("_is_stored") | (col("seq") > col("_claimed_by"))
    return flag_violation(flagged, is_duplicate, UNIQUE).drop(
        "_is_stored", "_claimed_by"
    )
