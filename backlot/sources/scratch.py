"""Materialization of intermediate results in a shared scratch directory, so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Codec for every table that the library writes; it compresses text much better than Spark's default.
COMPRESSION = "zstd"

_scratch_dir_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="backlot-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def held_by(rows: DataFrame, key: str, partitions: int) -> Iterator[DataFrame]:
    """Repartition by key and cache, so that a loop can join or group on that key without another shuffle.

    The input should be materialized in the scratch directory, so that lost partitions are rebuilt from there.
    """
    cached = rows.repartition(partitions, key).persist()
    try:
        # Spark only uses a cache's partitioning once the cache is populated.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _observe_metrics(
    rows: DataFrame, measures: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr.alias(name) for name, expr in measures.items()]
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame with `materialize` and compute global aggregates in the same pass."""
    observed, observation = _observe_metrics(rows, measures)
    return materialize(observed), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame with `materialize` and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized, metrics["count"]


def write_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Truncate lineage by writing to Parquet and reading back, and compute global aggregates in the same pass.

    More expensive than a checkpoint, but Spark then knows the table's actual size instead of an estimate propagated
    from all upstream joins, which would grow without bound in a loop.
    """
    observed, observation = _observe_metrics(rows, measures)
    path = new_scratch_path(rows.sparkSession, "table")
    observed.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


def write_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write the DataFrame with `write_measured` and count its rows in the same pass."""
    written, metrics = write_measured(rows, count=count("*"))
    return written, metrics["count"]
