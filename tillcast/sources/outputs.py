"""Idempotent output writes that guard against overwriting unrelated data at a mistyped path."""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources import filesystem

_SPARK_FILES_GLOB = "{part-*,*=*,_*,.*.crc}"


def write_output(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write ``rows`` to a new directory, or overwrite a previous output in the same format."""
    spark = rows.sparkSession
    if filesystem.exists(spark, path):
        _check_replaceable(rows, path, file_format)
    writer = rows.write.options(partitionOverwriteMode="static", **options)
    writer.partitionBy(*partition_by).save(path, file_format, mode="overwrite")
    filesystem.touch(spark, _marker_path(path, file_format))


def is_output(spark: SparkSession, path: str, file_format: str) -> bool:
    """Return whether ``path`` was written by ``write_output`` in the given format."""
    return filesystem.exists(spark, _marker_path(path, file_format))


def _marker_path(path: str, file_format: str) -> str:
    return f"{path}/_tillcast_{file_format}"


def _check_replaceable(rows: DataFrame, path: str, file_format: str) -> None:
    spark = rows.sparkSession
    output_uri = urlsplit(filesystem.qualify_path(spark, path))
    for input_uri in map(urlsplit, rows.inputFiles()):
        if input_uri[:2] == output_uri[:2] and f"{input_uri.path}/".startswith(
            f"{output_uri.path}/"
        ):
            raise ValueError(f"{path} holds the input of this job")

    n_entries = filesystem.count_matches(spark, f"{path}/*")
    if not n_entries and not filesystem.is_file(spark, path):
        return
    has_non_spark_files = (
        filesystem.count_matches(spark, f"{path}/{_SPARK_FILES_GLOB}") < n_entries
    )
    was_interrupted = filesystem.exists(spark, f"{path}/_temporary")
    if has_non_spark_files or not (
        was_interrupted or is_output(spark, path, file_format)
    ):
        raise ValueError(f"{path} exists and is not the output of an earlier run")
