"""Versioned tables maintained by a stream, with one snapshot per micro-batch."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from backlot.operators.changes import delete_by_key
from backlot.operators.keys import KeySet
from backlot.operators.ranking import get_latest_per_key
from backlot.sources.files import exists, table_path
from backlot.sources.literals import empty_table, create_literal_df
from backlot.sources.snapshots import (
    Snapshot,
    Tables,
    publish,
    publish_if_absent,
    version_path,
)
from backlot.streaming.feeds import Feed

TableKeys = Mapping[str, Sequence[str]]

DELETED_COLUMN = "is_deleted"
_VERSION_COLUMN = "changed_in"
_LAYOUT = "layout"

COMPACT_EVERY = 16


def get_covering_versions(num_batches: int) -> list[int]:
    """Return the versions that together hold the changes of the first ``num_batches`` micro-batches, latest first."""
    versions, span = [], 1
    while num_batches:
        while num_batches % (span * COMPACT_EVERY) == 0:
            span *= COMPACT_EVERY
        versions.append(num_batches + 1)
        num_batches -= span
    return versions


class LiveTables:
    """A set of merge-on-read tables that are committed atomically, exactly once per micro-batch.

    Version 1 is a copy of the initial tables, and micro-batch ``n`` publishes version ``n + 2``. A batch that Spark
    replays after a failure is skipped if its version is already published. Later versions store only changes:

    - for tables in ``keys``, upserted rows and tombstones, the latter flagged by `DELETED_COLUMN`;
    - for tables in ``sums``, per-key deltas to add to all non-key columns;
    - for all other tables, appended rows.

    Every `COMPACT_EVERY`-th batch compacts that many batches into its own version, every 256th batch compacts 256, and
    so on. A read therefore lists at most 15 directories per power of 16 (fewer than 100 for ten million batches), and
    the initial tables are never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType],
        keys: TableKeys,
        sums: TableKeys,
    ):
        self.spark = spark
        self.root = root
        self.keys = keys
        self.sums = sums
        self._folder = f"{root}/tables"
        self._schemas = schemas
        # Versions are contiguous, so a binary search finds the latest without listing them all.
        self._version = bisect_left(range(1, 1 << 32), True, key=self._is_unpublished)

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        root: str,
        tables: Tables,
        keys: TableKeys | None = None,
        sums: TableKeys | None = None,
    ) -> LiveTables:
        """Publish the initial tables under ``root``, or resume from the tables of a previous run."""
        keys, sums = keys or {}, sums or {}
        layout = [
            {"name": name, "keys": keys.get(name), "sums": sums.get(name)}
            for name in tables
        ]
        initial_tables = {
            **tables,
            _LAYOUT: create_literal_df(
                spark, layout, "name string, keys array<string>, sums array<string>"
            ),
        }
        publish_if_absent(
            spark, lambda: initial_tables, version_path(f"{root}/tables", 1)
        )
        return cls(
            spark, root, {name: df.schema for name, df in tables.items()}, keys, sums
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> LiveTables:
        """Open the tables in a streaming job's ``output_dir``, all as of its last committed micro-batch."""
        base_snapshot = Snapshot(spark, version_path(f"{root}/tables", 1))
        layout = base_snapshot.read(_LAYOUT).collect()
        keys, sums = (
            {table.name: table[kind] for table in layout if table[kind]}
            for kind in ("keys", "sums")
        )
        return cls(
            spark,
            root,
            {table.name: base_snapshot.read(table.name).schema for table in layout},
            keys,
            sums,
        )

    def read(self, name: str, key_filter: KeySet | None = None) -> DataFrame:
        """Read a table as of the last committed micro-batch, optionally restricted to the keys in ``key_filter``."""
        base = self._scan(name, [1], self._schemas[name])
        changes = self._changes(name, get_covering_versions(self._version - 1))
        if key_filter is not None:
            base = key_filter.found_in(base)
            changes = key_filter.found_in(changes)
        if name not in self.keys:
            return self._merged(name, base.unionByName(changes))
        upserts = self._merged(name, changes).where(~col(DELETED_COLUMN))
        return delete_by_key(base, changes, self.keys[name]).unionByName(
            upserts.select(base.columns)
        )

    def follow(
        self,
        stream: DataFrame,
        feed: Feed,
        compute_changes: Callable[[DataFrame], Tables],
        mode: str = "append",
    ) -> None:
        """Run the stream, committing each micro-batch. ``compute_changes`` returns a batch's changes to every table."""

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            version = batch_id + 2
            if version <= self._version:
                # Already committed, but the batch must still be consumed so that stateful operators update their state.
                batch.write.format("noop").mode("append").save()
                return
            changes = compute_changes(batch)
            tables = {
                name: self._to_store(name, changes[name], version)
                for name in self._schemas
            }
            publish(self.spark, tables, version_path(self._folder, version))
            self._version = version

        feed.run(
            stream.writeStream.outputMode(mode).foreachBatch(commit_batch), self.root
        )

    def _is_unpublished(self, version: int) -> bool:
        return not exists(self.spark, version_path(self._folder, version))

    def _scan(
        self, name: str, versions: Sequence[int], schema: StructType
    ) -> DataFrame:
        paths = [
            table_path(version_path(self._folder, version), name)
            for version in versions
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema).limit(0)
        )

    def _changes(self, name: str, versions: Sequence[int]) -> DataFrame:
        metadata_fields = (
            [
                StructField(DELETED_COLUMN, BooleanType()),
                StructField(_VERSION_COLUMN, LongType()),
            ]
            if name in self.keys
            else []
        )
        return self._scan(
            name, versions, StructType([*self._schemas[name], *metadata_fields])
        )

    def _merged(self, name: str, rows: DataFrame) -> DataFrame:
        if name in self.sums:
            totals = [
                F.sum(column).alias(column)
                for column in rows.columns
                if column not in self.sums[name]
            ]
            return rows.groupBy(*self.sums[name]).agg(*totals)
        return (
            get_latest_per_key(rows, self.keys[name], _VERSION_COLUMN)
            if name in self.keys
            else rows
        )

    def _to_store(self, name: str, rows: DataFrame, version: int) -> DataFrame:
        columns = [
            col(field.name).cast(field.dataType) for field in self._schemas[name]
        ]
        if name in self.keys:
            is_deleted = (
                col(DELETED_COLUMN) if DELETED_COLUMN in rows.columns else lit(False)
            )
            columns += [
                is_deleted.alias(DELETED_COLUMN),
                lit(version).cast("long").alias(_VERSION_COLUMN),
            ]
        changes = rows.select(columns)
        versions_to_compact = sorted(
            {*get_covering_versions(version - 2)}
            - {*get_covering_versions(version - 1)}
        )
        return (
            self._merged(
                name, changes.unionByName(self._changes(name, versions_to_compact))
            )
            if versions_to_compact
            else changes
        )
