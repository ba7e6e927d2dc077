"""Synthetic corpus builders and reference implementations shared by the LLM tests."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backlot.equivalents import get_equivalent_sql
from tests.support import diff_results

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row rest key digest node first rank size tokens partition wanted best a.b".split()
)

# Synthetic texts, some of them deliberately corrupted.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "no\xa0gap É 😀 e\u0301 \ufeff",
    "\x00 in <|endoftext|>",
]


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of up to three partitions from tuples, filling missing trailing values with nulls."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with extra columns that exercise column name conflicts."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def diff_against_sql(spark: SparkSession, job: Callable, data_dir: str | Path) -> str:
    """Diff a job's result against its equivalent SQL run in DuckDB. Return an empty string if they match."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return diff_results(
            job(spark, str(data_dir)), pa.table(connection.sql(get_equivalent_sql(job)))
        )


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text from random words of one to three syllables."""
    rng = random.Random(seed)
    syllables = "an be con de en for ing is la ment not on per re so the tion un ver with".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_component_min_ids(
    ids: Sequence[int], neighbours: Sequence[Iterable[int]]
) -> list[int]:
    """Return the minimum ID in each node's connected component, given adjacency lists of node indices."""
    min_ids: dict[int, int] = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in min_ids:
                min_ids[node] = ids[start]
                stack += list(neighbours[node])
    return [min_ids[node] for node in range(len(ids))]
