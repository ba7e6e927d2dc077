"""Helpers for building a Spark session and running independent job steps on it concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Lower the skew join thresholds: rows sharing a hot key compress well, so their size understates the skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    # Prefer shuffled hash join over sort-merge join when partitions are small enough at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce per-query overhead; iterative and streaming jobs run the same plans repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("backlot").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with the given SQL settings overridden, leaving the original unchanged."""
    new_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if new_session.conf.isModifiable(name) or not name.startswith("spark."):
            new_session.conf.set(name, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that their Spark jobs share the cluster.

    Returns their results in order. The first failure is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
