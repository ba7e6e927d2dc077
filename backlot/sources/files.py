"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def table_path(directory: str, name: str) -> str:
    """Return the path of a table under a directory: a single Parquet file or a directory of them."""
    return f"{directory}/{name}.parquet"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path))


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising ``FileExistsError`` if the target already exists."""
    fs, path = _resolve_hadoop_path(spark, source)
    if exists(spark, target):
        raise FileExistsError(target)
    if not fs.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")
    # Detect a race: Hadoop moves the source inside the target if a concurrent writer created the target first.
    if exists(spark, f"{target}/{path.getName()}"):
        raise FileExistsError(target)


def set_modification_time(
    spark: SparkSession, location: str, epoch_millis: int
) -> None:
    """Set a file's modification time, which streaming file sources use to order their input."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.setTimes(path, epoch_millis, -1)
