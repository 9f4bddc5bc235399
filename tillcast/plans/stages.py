"""Resumable execution of multi-stage pipelines."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillcast.sources import filesystem

_log = logging.getLogger(__name__)


class StageRunner:
    """Runs pipeline stages, each with its own output directory, skipping completed ones.

    The run directory is named after a hash of the input files and settings. A restart therefore
    reuses completed stages, while changed inputs or settings start a new run.
    """

    def __init__(
        self, spark: SparkSession, work_path: str, input_paths: Sequence[str], *settings
    ):
        cache_key = repr((_fingerprint_files(spark, input_paths), settings))
        self.spark = spark
        self.folder = (
            f"{work_path}/run-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
        )

    def run(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` with the stage's path unless it is complete, and return the path."""
        path = f"{self.folder}/{name}"
        if filesystem.is_complete(self.spark, path):
            _log.info("reusing the finished stage %s", path)
        else:
            _log.info("running stage %s", path)
            write_fn(path)
            filesystem.mark_complete(self.spark, path)
        return path


def _fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, size and mtime of each file under ``paths`` without reading its contents."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
