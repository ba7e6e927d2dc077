"""DataFrames built from job parameters. Values are literals in the query plan, so no Python worker has to start."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from backlot.functions.arrays import array_literal


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with one row per record; columns missing from a record are null."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0, 1, 1, 1).select(inline(array_literal(records, row_type)))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema)
