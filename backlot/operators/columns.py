"""Helpers for selecting, renaming and cleaning columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from backlot.functions.text import blank_to_null

ColumnNames = str | Sequence[str]


def as_list(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def named(**columns: Column | str) -> list[Column]:
    """Alias each column or expression to its keyword name."""
    return [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def project(
    rows: DataFrame, /, *columns: Column | str, **aliased: Column | str
) -> DataFrame:
    """Select columns, aliasing those passed as ``new_name=old_name_or_expression``."""
    return rows.select(*columns, *named(**aliased))


def blanks_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column of a change batch."""
    return rows.withColumns(
        {name: blank_to_null(name) for name, dtype in rows.dtypes if dtype == "string"}
    )
