"""Helpers for passing input rows through an operator despite column name collisions or duplicate IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

from backlot.operators.columns import project


def document_key(*content_columns: str) -> Column:
    """Build a key that distinguishes documents with null or duplicate IDs and sorts by ``doc_id``, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"),
        "doc_id",
        xxhash64(*content_columns).alias("digest"),
    )


def wrap_rows(rows: DataFrame, **helper_columns: Column | str) -> DataFrame:
    """Pack each row into a ``row`` struct so helper columns can be added without name collisions."""
    return project(rows, row=struct("*"), **helper_columns)


def unwrap_rows(wrapped_df: DataFrame, added_columns: Sequence[str] = ()) -> DataFrame:
    """Unpack the ``row`` struct and append ``added_columns``, which replace original columns of the same name."""
    original_columns = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return wrapped_df.select(
        *[col("row")[name].alias(name) for name in original_columns], *added_columns
    )
