"""Atomic publishing of multiple tables.

A snapshot is a directory with the same layout as an input directory. Its tables are written to a hidden staging
directory and committed with a single rename. Nothing is ever overwritten or deleted: an interrupted run leaves only
its staging directory behind, and the next run creates a new one.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from backlot.session import run_in_parallel
from backlot.sources.files import exists, list_names, rename_folder, table_path
from backlot.sources.literals import empty_table
from backlot.sources.scratch import COMPRESSION, new_scratch_path

Tables = Mapping[str, DataFrame]

_VERSION_PATTERN = re.compile(r"v(\d{6,})")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """A published directory of tables. Schema inference is skipped for tables listed in ``schemas``."""

    spark: SparkSession
    folder: str
    schemas: Mapping[str, StructType] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a table from the snapshot."""
        reader = (
            self.spark.read.schema(self.schemas[name])
            if name in self.schemas
            else self.spark.read
        )
        return reader.parquet(table_path(self.folder, name))


@contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``folder`` if the block exits without an error."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} is already published")
    parent, sep, name = folder.rstrip("/").rpartition("/")
    staging_dir = f"{parent}{sep}_{name}-staging-{uuid.uuid4().hex}"
    yield staging_dir
    rename_folder(spark, staging_dir, folder)


def publish(spark: SparkSession, tables: Tables, folder: str) -> Snapshot:
    """Write the tables as a new snapshot. Raises ``FileExistsError`` if it already exists."""
    with staged(spark, folder) as staging_dir:
        writes = [
            partial(
                df.write.parquet, table_path(staging_dir, name), compression=COMPRESSION
            )
            for name, df in tables.items()
        ]
        run_in_parallel(spark, *writes)
    log.info("Published %s as %s", ", ".join(tables), folder)
    return Snapshot(spark, folder, {name: df.schema for name, df in tables.items()})


def publish_if_absent(
    spark: SparkSession, build_tables: Callable[[], Tables], folder: str
) -> Snapshot:
    """Build and publish a snapshot unless it already exists, as an idempotent step of a restartable job."""
    return (
        Snapshot(spark, folder)
        if exists(spark, folder)
        else publish(spark, build_tables(), folder)
    )


def version_path(root: str, version: int) -> str:
    """Return the path of a numbered version under the root."""
    return f"{root}/v{version:06d}"


def get_latest_version_number(spark: SparkSession, root: str) -> int:
    """Return the highest version published under the root, or 0 if there is none."""
    matches = (_VERSION_PATTERN.fullmatch(name) for name in list_names(spark, root))
    return max((int(match[1]) for match in matches if match), default=0)


def get_latest_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """Return the latest snapshot in a job's output directory, which is the one readers should use."""
    version = get_latest_version_number(spark, root)
    if not version:
        raise FileNotFoundError(f"nothing is published under {root}")
    return Snapshot(spark, version_path(root, version))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the scratch directory."""
    return str(output_dir) if output_dir else new_scratch_path(spark, "output")


def publish_version(
    spark: SparkSession, tables: Tables, output_dir: str | None
) -> Snapshot:
    """Publish the tables as the next version in a job's output directory, superseding earlier runs."""
    root = resolve_output_dir(spark, output_dir)
    return publish(
        spark, tables, version_path(root, get_latest_version_number(spark, root) + 1)
    )


def recreate_tables(
    spark: SparkSession, schemas: Mapping[str, StructType | str], root: str
) -> Snapshot:
    """Drop and recreate tables by publishing a new version of empty tables with the given schemas."""
    return publish_version(
        spark,
        {name: empty_table(spark, schema) for name, schema in schemas.items()},
        root,
    )
