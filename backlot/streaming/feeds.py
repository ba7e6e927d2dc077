"""Read a change feed as a stream."""

import math
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from backlot.session import get_shuffle_partitions
from backlot.sources.catalogue import Catalogue
from backlot.sources.files import exists, list_names, set_modification_time
from backlot.sources.schemas import SCHEMAS
from backlot.sources.snapshots import staged


@dataclass(frozen=True)
class Feed:
    """Source and trigger configuration for a streaming query.

    If ``landing_dir`` is set, producers write Parquet files to one subdirectory per feed, such as ``movie_forms``, and
    each micro-batch reads up to ``files_per_batch`` of them, oldest first. Otherwise, the catalogue's feed table is
    replayed in ``replay_batches`` ranges of ``seq``. If ``poll_every`` is set to a trigger interval such as
    ``"1 minute"``, the job polls for new input until it is stopped.
    """

    landing_dir: str | None = None
    files_per_batch: int = 1_000
    replay_batches: int = 3
    poll_every: str | None = None

    def read(
        self, cat: Catalogue, name: str, root: str, session: SparkSession | None = None
    ) -> DataFrame:
        """Read the named feed as a stream with its declared schema, using the catalogue's session by default."""
        if self.landing_dir:
            input_dir = f"{self.landing_dir}/{name}"
            files_per_batch = self.files_per_batch
        else:
            input_dir = f"{root}/replayed/{name}"
            if not exists(cat.spark, input_dir):
                _write_ordered_files(cat.table(name), input_dir, self.replay_batches)
            files_per_batch = math.ceil(
                len(_list_data_files(cat.spark, input_dir)) / self.replay_batches
            )
        reader = (session or cat.spark).readStream.schema(SCHEMAS[name])
        # The default maxFileAge would skip late-arriving files with a modification time more than a week old.
        return reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        ).parquet(input_dir)

    def run(self, writer: DataStreamWriter, root: str) -> None:
        """Run a streaming query until it terminates, checkpointing under ``root``."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{root}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


STORED_FEED = Feed()


def _list_data_files(spark: SparkSession, directory: str) -> list[str]:
    """List the part files in a directory, sorted by partition index."""
    file_names = [
        name for name in list_names(spark, directory) if name.startswith("part-")
    ]
    return sorted(file_names, key=lambda name: int(name.split("-")[1]))


def _write_ordered_files(df: DataFrame, output_dir: str, num_batches: int) -> None:
    """Write files range-partitioned by ``seq``, with modification times ascending in the same order.

    Each batch gets one file per input partition of the whole feed, capped at the number of shuffle partitions because
    setting the modification time takes one filesystem call per file.
    """
    spark = df.sparkSession
    with staged(spark, output_dir) as staging_dir:
        files_per_batch = min(
            max(df.rdd.getNumPartitions(), 1), get_shuffle_partitions(spark)
        )
        df.repartitionByRange(num_batches * files_per_batch, "seq").write.parquet(
            staging_dir
        )
        file_names = _list_data_files(spark, staging_dir)
        for mtime_seconds, name in enumerate(
            file_names, start=int(time.time()) - len(file_names)
        ):
            set_modification_time(spark, f"{staging_dir}/{name}", mtime_seconds * 1000)


def get_overlapping_log_entries(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the entries of a processed-request log whose ``seq`` is at least the micro-batch's minimum.

    Deduplicating against the log detects redelivered requests after any delay, without unbounded executor state.
    The predicate is pushed down to the scan, which uses file statistics to skip older files.
    """
    return log.where(col("seq") >= lit(batch.agg(F.min("seq")).first()[0]))
