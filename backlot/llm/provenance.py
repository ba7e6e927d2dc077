"""Record and verify the input and settings that produced a folder of reusable results."""

import zlib
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

from backlot.sources.literals import create_literal_df
from backlot.sources.snapshots import publish_if_absent

PROVENANCE_RECORD_NAME = "provenance"


def file_checksum(path: str) -> str:
    """Return the CRC-32 of a small local file, such as a vocabulary, for inclusion in the recorded settings."""
    return f"{zlib.crc32(Path(path).read_bytes()):08x}"


def _fingerprint_input_files(df: DataFrame) -> str:
    """Return the row count and a hash of file paths, sizes and modification times, without reading data columns."""
    metadata_df = df.select(df.metadataColumn("_metadata").alias("file"))
    files_df = metadata_df.groupBy(
        "file.file_path", "file.file_size", "file.file_modification_time"
    ).count()
    row_count, digest = files_df.agg(
        zeroifnull(F.sum("count")), F.hex(bit_xor(xxhash64(*files_df.columns)))
    ).first()
    return f"{row_count} rows in the files {digest}"


def record_or_verify_provenance(
    folder: str, input_df: DataFrame, **settings: object
) -> None:
    """Record a fingerprint of the file-backed ``input_df`` and the run's settings in ``folder``.

    If the folder already has a different record, raise a ``ValueError`` listing each mismatch. The input counts as
    changed if any of its files was added, removed, moved or rewritten.
    """
    spark = input_df.sparkSession
    current = {"input": _fingerprint_input_files(input_df)} | {
        name: repr(value) for name, value in settings.items()
    }
    rows = [{"name": name, "value": value} for name, value in current.items()]
    record_df = create_literal_df(spark, rows, "name string, value string")
    recorded = dict(
        publish_if_absent(
            spark,
            lambda: {PROVENANCE_RECORD_NAME: record_df},
            f"{folder}/{PROVENANCE_RECORD_NAME}",
        )
        .read(PROVENANCE_RECORD_NAME)
        .collect()
    )
    changes = [
        f"{name} was {recorded.get(name)} and is now {current.get(name)}"
        for name in sorted(recorded.keys() | current.keys())
        if recorded.get(name) != current.get(name)
    ]
    if changes:
        raise ValueError(
            f"{folder} holds the results of another run: {'; '.join(changes)}"
        )
