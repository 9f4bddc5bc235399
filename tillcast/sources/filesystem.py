"""Hadoop FileSystem helpers that work the same on local disks, HDFS and object stores."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory. The path must exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def glob_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the base names of the paths that match a glob, in descending order."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    for index in reversed(range(len(matches))):
        yield matches[index].getPath().getName()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob, in ascending order."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sorted(matches[index].getPath().toString() for index in range(len(matches)))


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has a ``_SUCCESS`` marker."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a glob and have a ``_SUCCESS`` marker, in ascending order."""
    markers = glob_paths(spark, f"{pattern}/{SUCCESS_MARKER}")
    return [marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers]


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write a ``_SUCCESS`` marker to ``directory``, since not every output committer does."""
    touch(spark, f"{directory}/{SUCCESS_MARKER}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()
