"""Helpers for building small catalogues and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from backlot import Catalogue
from backlot.sources.literals import create_literal_df
from backlot.sources.schemas import SCHEMAS


def get_sample_folder(name: str) -> str:
    """Return the path of a sample catalogue, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def _to_records(table: str, rows: Iterable[Sequence | Mapping]) -> list[Mapping]:
    return [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(SCHEMAS[table].names, row, strict=True))
        )
        for row in rows
    ]


def create_table_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame with a table's declared schema from tuples or mappings; omitted keys become nulls."""
    return create_literal_df(spark, _to_records(table, rows), SCHEMAS[table])


def write_rows(path: Path, table: str, rows: Iterable[Sequence | Mapping]) -> None:
    """Write rows to a single Parquet file with a table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(_to_records(table, rows), to_arrow_schema(SCHEMAS[table])),
        path,
    )


def changed(
    spark: SparkSession, folder: str, **tables: Iterable[Sequence | Mapping]
) -> Catalogue:
    """Load a catalogue, overriding the given tables with the supplied rows."""
    return Catalogue(spark, folder).replace(
        **{name: create_table_df(spark, name, rows) for name, rows in tables.items()}
    )


def repartition_catalogue(spark: SparkSession, folder: str) -> Catalogue:
    """Load a catalogue and repartition every table to change its row distribution and order."""
    catalogue = Catalogue(spark, folder)
    return catalogue.replace(
        **{name: catalogue.table(name).repartition(5) for name in SCHEMAS}
    )


def write_catalogue(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write a catalogue folder and return its path; omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def stored(folder: str | Path, table: str) -> list[dict]:
    """Read the rows of a Parquet table without Spark."""
    return pq.read_table(
        Path(str(folder).removeprefix("file:")) / f"{table}.parquet"
    ).to_pylist()


def read_published_rows(output_dir: str | Path, table: str) -> list[dict]:
    """Read the rows of a table from the latest version in a job's output folder."""
    return stored(max(Path(output_dir).glob("v*")), table)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables of a catalogue folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a result as a list of dicts, preserving row order."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_by_seq(result: DataFrame | list[dict]) -> dict[int, dict]:
    """Collect a result as a dict keyed by ``seq``, asserting that the key is unique."""
    records = result if isinstance(result, list) else collect_records(result)
    records_by_seq = {record["seq"]: record for record in records}
    assert len(records_by_seq) == len(records)
    return records_by_seq


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list):
        return tuple(_normalize_value(item) for item in value)
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[tuple]:
    """Collect a result as a list of tuples, preserving row order."""
    return [
        _normalize_value(record)
        for record in (result if isinstance(result, list) else collect_records(result))
    ]


def collect_multiset(result: DataFrame | pa.Table | list[dict]) -> Counter:
    """Collect a result as a multiset of tuples for order-insensitive comparison."""
    return Counter(collect_rows(result))


def _round_floats(row: tuple) -> tuple:
    return tuple(
        (
            float(f"{value:.9g}")
            if isinstance(value, float) and math.isfinite(value)
            else value
        )
        for value in row
    )


def diff_results(actual: DataFrame, expected: pa.Table, ordered: bool = False) -> str:
    """Describe how two results differ, or return an empty string if they match."""
    if actual.columns != expected.column_names:
        return f"columns {actual.columns} instead of {expected.column_names}"
    actual_rows, expected_rows = (
        [_round_floats(row) for row in collect_rows(result)]
        for result in (actual, expected)
    )
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    if extra or missing:
        return f"{extra.total()} extra rows {list(extra)[:3]}, {missing.total()} missing rows {list(missing)[:3]}"
    return (
        "the rows come in another order"
        if ordered and actual_rows != expected_rows
        else ""
    )
