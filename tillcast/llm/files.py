"""Direct file I/O from tasks to shared storage, for formats that Spark does not support."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillcast.session import materialize, new_scratch_path
from tillcast.sources import filesystem

MAX_PARTS = 1_000_000


@dataclass(frozen=True)
class StorageFolder:
    """A folder on any file system accessible to both Spark and Arrow."""

    uri: str

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file that becomes visible only once it is complete.

        Each task attempt uses its own hidden temp file, so attempts can fail or run concurrently.
        """
        fs, path = FileSystem.from_uri(self.uri)
        fs.create_dir(path)
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        fs.move(temp_path, f"{path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for range reads."""
        fs, path = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        fs, path = FileSystem.from_uri(self.uri)
        return sorted(entry.base_name for entry in fs.get_file_info(FileSelector(path)))


@dataclass
class SideTable:
    """A table on shared storage read by every task. Unlike a broadcast, it need not fit in memory."""

    folder: StorageFolder
    n_rows: int
    block_rows: int
    _held: list[pa.RecordBatch] | None = None

    def blocks(self) -> Iterable[pa.RecordBatch]:
        """Return all rows in batches of up to ``block_rows``, cached per task if one block fits all."""
        if self.n_rows > self.block_rows:
            return self._read()
        if self._held is None:
            self._held = list(self._read())
        return self._held

    def _read(self) -> Iterator[pa.RecordBatch]:
        for name in self.folder.names():
            if name.endswith(".parquet"):
                with self.folder.open(name) as part_file:
                    yield from pq.ParquetFile(part_file).iter_batches(
                        self.block_rows, use_threads=False
                    )


def resolve_folder(spark: SparkSession, path: str) -> StorageFolder:
    """Resolve ``path`` as Spark would, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    return StorageFolder(re.sub("^s3a:", "s3:", filesystem.qualify_path(spark, path)))


def create_output_folder(spark: SparkSession, path: str) -> StorageFolder:
    """Like ``resolve_folder``, but require an empty folder so output never mixes with other files."""
    if filesystem.count_matches(spark, f"{path}/*"):
        raise ValueError(f"{path} is not empty")
    return resolve_folder(spark, path)


def write_side_table(df: DataFrame, purpose: str, block_rows: int) -> SideTable:
    """Write a DataFrame to shared scratch storage as sorted Parquet files of about one block each."""
    spark = df.sparkSession
    materialized_df = materialize(df)
    n_rows = materialized_df.count()
    path = new_scratch_path(spark, purpose)
    repartitioned_df = materialized_df.repartition(1 + n_rows // block_rows)
    repartitioned_df.sortWithinPartitions(*df.columns).write.parquet(path)
    return SideTable(resolve_folder(spark, path), n_rows, block_rows)


def get_partition_id() -> int:
    """Return the current task's partition ID, which is stable across task attempts."""
    return TaskContext.get().partitionId()
