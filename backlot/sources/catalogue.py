"""The input of every job: a set of named tables, each read with its declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backlot.functions.numbers import WIDE_MONEY_TYPE
from backlot.session import run_in_parallel
from backlot.sources.files import exists, table_path
from backlot.sources.schemas import MAX_MONEY, MONEY, RAISED_EXECUTIVES_SCHEMA, SCHEMAS

# Timestamps written without a time zone are read as UTC.
_COMPATIBLE_TYPES = {"timestamp": "timestamp_ntz"}

_WIDE_NETWORTH = ("networth", WIDE_MONEY_TYPE)


class SchemaMismatch(ValueError):
    """Raised when a stored table is missing a declared column or stores it with a different type."""


def _read_wide_executives(spark: SparkSession, path: str) -> DataFrame:
    wide_df = spark.read.schema(RAISED_EXECUTIVES_SCHEMA).parquet(path)
    networth = col("networth")
    all_in_range = wide_df.where(~networth.between(-MAX_MONEY, MAX_MONEY)).isEmpty()
    return (
        wide_df.withColumn("networth", networth.cast(MONEY))
        if all_in_range
        else wide_df
    )


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a table with its declared schema. ``networth`` keeps its wider stored type only if it would overflow."""
    path = table_path(directory, name)
    if name == "movieexec" and _WIDE_NETWORTH in spark.read.parquet(path).dtypes:
        return _read_wide_executives(spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Catalogue:
    """An immutable set of tables, accessed as attributes: ``catalogue.movie``, ``catalogue.movie_forms``.

    Tables are loaded lazily, so a directory needs only the tables that a job reads. With ``strict``,
    each table's schema is also validated by `verify` on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
        strict: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.strict = strict
        self._given = dict(tables or {})
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Catalogue:
        """Open the catalogue in a directory, or return ``source`` if it is already a catalogue."""
        return source if isinstance(source, cls) else cls(spark, str(source))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Return the named table, loading it on first access."""
        if name in self._given:
            return self._given[name]
        if self.folder is None:
            raise KeyError(f"the catalogue has no table {name}")
        if name not in self._opened:
            if self.strict:
                self.verify([name])
            self._opened[name] = read_table(self.spark, self.folder, name)
        return self._opened[name]

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: self.table(name) for name in names}

    def replace(self, **tables: DataFrame) -> Catalogue:
        """Return a new catalogue with the given tables replaced."""
        return Catalogue(
            self.spark, self.folder, {**self._given, **tables}, self.strict
        )

    def overlay(self, snapshot_dir: str) -> Catalogue:
        """Return a new catalogue in which the tables of a job's snapshot override those with the same name."""
        names = [
            name
            for name in SCHEMAS
            if exists(self.spark, table_path(snapshot_dir, name))
        ]
        return self.replace(
            **{name: read_table(self.spark, snapshot_dir, name) for name in names}
        )

    def verify(self, names: Iterable[str]) -> None:
        """Raise `SchemaMismatch` unless the named tables match their declared schemas.

        An unvalidated read returns nulls for a missing column, and these must not end up in published output.
        """
        errors_by_table = run_in_parallel(
            self.spark, *[partial(self._schema_faults, name) for name in names]
        )
        errors = [error for table_errors in errors_by_table for error in table_errors]
        if errors:
            raise SchemaMismatch("; ".join(errors))

    def _schema_faults(self, name: str) -> list[str]:
        if name in self._given:
            actual = dict(self._given[name].dtypes)
        else:
            actual = dict(self.spark.read.parquet(table_path(self.folder, name)).dtypes)
        expected = {
            field.name: field.dataType.simpleString() for field in SCHEMAS[name]
        }
        if name == "movieexec" and _WIDE_NETWORTH in actual.items():
            del expected["networth"]
        return [
            f"{name}.{column} should be {dtype} but is {actual.get(column, 'missing')}"
            for column, dtype in expected.items()
            if actual.get(column) not in (dtype, _COMPATIBLE_TYPES.get(dtype, dtype))
        ]


Source = str | Catalogue
