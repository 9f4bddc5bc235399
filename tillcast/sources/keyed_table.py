"""Versioned Parquet tables whose upserts and deletes only touch the affected key ranges.

Every write goes to ``<store>/<version>/<table>-<kind>/from_key=<start of a key range>``. Versions
are immutable and become visible only once committed. The tables in a store are therefore updated
atomically, readers never see partial writes, and a writer can safely fail at any point. A store
supports only one writer at a time.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.frames import collect_bounded, create_local_df
from tillcast.functions.literals import nested_literal
from tillcast.operators.changes import DELETED, INSERTED, UPDATED, get_latest_per_key
from tillcast.operators.joins import filter_by_keys, drop_outdated_rows
from tillcast.session import with_isolated_session
from tillcast.sources import filesystem

ACTION = "_action"

_VERSION = "_version"
_RANGE_COLUMN = "from_key"
_MIN_KEY = -(2**63)
# Write types: a full table snapshot, a full rewrite of some ranges, or changed rows only.
_SNAPSHOT = "snapshot"
_COMPACTED = "compacted"
_CHANGES = "changes"
# A task keeps one file open per range, up to this limit, to avoid Spark's default sort by range.
_RANGES_PER_TASK = 32
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_RANGES_PER_TASK + 1)
}


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the store's next version number and commit that version if the block succeeds."""
    version = int(next(filesystem.glob_names(spark, f"{path}/[0-9]*"), 0)) + 1
    yield version
    filesystem.mark_complete(spark, f"{path}/{version:09d}")


@dataclass(frozen=True)
class KeyedTable:
    """A table called ``name`` in the store at ``path``, with one row per non-null key.

    If ``rows_per_range`` is set, the table is range-partitioned on its first key, which must be an
    integer. A range with ``max_pending`` change sets is compacted, and split if it has grown.
    Methods given a ``version`` operate within that uncommitted version; otherwise each write
    commits a new one.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType
    name: str = "rows"
    rows_per_range: int | None = None
    max_pending: int = 16

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return bool(self._live())

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot that is isolated from later writes. Only changed ranges need a join."""
        unchanged_ranges, changed_ranges = [], []
        for dirs in self._live(version).values():
            (changed_ranges if len(dirs) > 1 else unchanged_ranges).append(dirs)
        df = self._present(path for (path,) in unchanged_ranges)
        if changed_ranges:
            changes_df = self._scan(
                path for _, *change_dirs in changed_ranges for path in change_dirs
            )
            changed_keys_df = changes_df.filter(F.col(ACTION) != INSERTED).select(
                *self.keys, _VERSION
            )
            versions_df = self._present(
                path for dirs in changed_ranges for path in dirs
            )
            df = df.unionByName(
                drop_outdated_rows(versions_df, changed_keys_df, self.keys, _VERSION)
            )
        return df.select(*self.schema.names)

    def read_all_versions(self) -> DataFrame:
        """Read current rows and those superseded since the last compaction, using a plain scan."""
        live_dirs = (path for dirs in self._live().values() for path in dirs)
        return self._present(live_dirs).select(*self.schema.names)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, reading only the matching ranges."""
        live_ranges = self._live()
        if len(live_ranges) > 1:
            starts_df = keys_df.select(self._range_among(live_ranges)).distinct()
            matched_starts = {
                start
                for (start,) in collect_bounded(
                    starts_df, len(live_ranges) + 1, "key ranges"
                )
            }
            live_ranges = {
                start: dirs
                for start, dirs in live_ranges.items()
                if start in matched_starts
            }
        stored_df = self._scan(path for dirs in live_ranges.values() for path in dirs)
        versions_df = (
            filter_by_keys(stored_df, keys_df, self.keys, mostly_new=True)
            if live_ranges
            else stored_df
        )
        current_df = get_latest_per_key(versions_df, self.keys, _VERSION).filter(
            F.col(ACTION) != DELETED
        )
        return current_df.select(*self.schema.names)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write_whole(df, _SNAPSHOT, [_MIN_KEY], version)

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert rows, at most one per key, and return the written rows with all their columns.

        In the optional ``_action`` column, ``deleted`` removes the key, and ``inserted`` guarantees
        that the key is new, so readers can skip checking for an older row. Callers that pass a
        ``version`` must call ``compact_if_due`` after committing it.
        """
        if ACTION not in changes_df.columns:
            changes_df = changes_df.withColumn(ACTION, F.lit(UPDATED))
        written_df = self._write(
            changes_df, _CHANGES, list(self._live()) or [_MIN_KEY], version
        )
        if version is None:
            self.compact_if_due()
        return written_df

    def compact_if_due(self) -> None:
        """Compact only the ranges that have accumulated too many change sets."""
        due_ranges = {
            start: dirs
            for start, dirs in self._live().items()
            if len(dirs) > self.max_pending
        }
        if due_ranges:
            versions_df = self._scan(
                path for dirs in due_ranges.values() for path in dirs
            )
            current_df = get_latest_per_key(versions_df, self.keys, _VERSION).filter(
                F.col(ACTION) != DELETED
            )
            self._write_whole(current_df, _COMPACTED, list(due_ranges), None)

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer use, for a retention job to expire."""
        live_dirs = {path for dirs in self._live().values() for path in dirs}
        return [path for path in self._folders() if path not in live_dirs]

    def _folders(self, version: int | None = None) -> list[str]:
        """List the range directories of all committed versions and ``version``, oldest first."""
        committed_dirs = filesystem.list_complete_folders(
            self.spark, f"{self.path}/[0-9]*"
        )
        visible_versions = {
            version,
            *(int(path.split("/")[-1]) for path in committed_dirs),
        }
        range_dirs = filesystem.glob_paths(
            self.spark, f"{self.path}/[0-9]*/{self.name}-*/*=*"
        )
        return [
            path for path in range_dirs if int(path.split("/")[-3]) in visible_versions
        ]

    def _live(self, version: int | None = None) -> dict[int, list[str]]:
        """Map each range's start key to its live directories, oldest first."""
        live_ranges = defaultdict(list)
        snapshot_dir = None
        for path in self._folders(version):
            write_dir, _, start = path.rpartition(f"/{_RANGE_COLUMN}=")
            if write_dir.endswith(_SNAPSHOT) and write_dir != snapshot_dir:
                live_ranges = defaultdict(list)
                snapshot_dir = write_dir
            elif write_dir.endswith(_COMPACTED):
                live_ranges.pop(int(start), None)
            live_ranges[int(start)].append(path)
        return live_ranges

    def _scan(self, dirs: Iterable[str]) -> DataFrame:
        schema = StructType(
            [*self.schema, *StructType.fromDDL(f"{ACTION} string, {_VERSION} int")]
        )
        if paths := list(dirs):
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return create_local_df(self.spark, [], schema)

    def _present(self, dirs: Iterable[str]) -> DataFrame:
        return self._scan(dirs).filter(F.col(ACTION) != DELETED)

    def _range_among(self, range_starts: Iterable[int]) -> Column:
        """Binary search for the largest range start less than or equal to a row's first key."""
        sorted_starts = sorted(range_starts)
        if len(sorted_starts) == 1:
            return F.lit(sorted_starts[0])
        bounds = nested_literal(sorted_starts, "array<bigint>")
        key = F.col(self.keys[0])
        steps = [2**power for power in reversed(range(len(sorted_starts).bit_length()))]
        return F.aggregate(
            nested_literal(steps, "array<int>"),
            F.lit(0),
            lambda idx, step: F.when(
                F.get(bounds, idx + step) <= key, idx + step
            ).otherwise(idx),
            lambda idx: bounds[idx],
        )

    def _write_whole(
        self,
        df: DataFrame,
        write_type: str,
        range_starts: list[int],
        version: int | None,
    ):
        """Rewrite the given ranges in full, splitting at key quantiles if they are too large."""
        n_ranges = ceil(df.count() / self.rows_per_range) if self.rows_per_range else 1
        if n_ranges > len(range_starts):
            quantiles = nested_literal(
                [i / n_ranges for i in range(1, n_ranges)], "array<double>"
            )
            (split_points,) = df.agg(
                F.percentile_approx(self.keys[0], quantiles, 100 * n_ranges)
            ).first()
            range_starts = list({*range_starts, *split_points})
        inserts_df = df.select(*self.schema.names, F.lit(INSERTED).alias(ACTION))
        self._write(inserts_df, write_type, range_starts, version)

    def _write(
        self,
        df: DataFrame,
        write_type: str,
        range_starts: list[int],
        version: int | None,
    ):
        with (
            nullcontext(version) if version else new_version(self.spark, self.path)
        ) as write_version:
            write_dir = f"{self.path}/{write_version:09d}/{self.name}-{write_type}"
            typed_cols = {
                field.name: F.col(field.name).cast(field.dataType)
                for field in self.schema
            }
            start = self._range_among(range_starts).cast("bigint")
            output_df = df.withColumns(
                {**typed_cols, _VERSION: F.lit(write_version), _RANGE_COLUMN: start}
            )
            if len(range_starts) == 1:
                output_df.write.partitionBy(_RANGE_COLUMN).parquet(write_dir)
            else:
                repartitioned_df = _repartition_for_write(
                    output_df, write_type, len(range_starts)
                )
                with with_isolated_session(
                    repartitioned_df, _UNSORTED_WRITE_SETTINGS
                ) as isolated_df:
                    isolated_df.write.partitionBy(_RANGE_COLUMN).parquet(write_dir)
            if write_type != _CHANGES:
                # A range that is now empty still needs a directory to supersede its older ones.
                for start in range_starts:
                    filesystem.make_folder(
                        self.spark, f"{write_dir}/{_RANGE_COLUMN}={start}"
                    )
        return (
            self.spark.read.schema(output_df.schema)
            .parquet(write_dir)
            .drop(_VERSION, _RANGE_COLUMN)
        )


def _repartition_for_write(df: DataFrame, write_type: str, n_ranges: int) -> DataFrame:
    """Rebalance by range only if a task would otherwise write files for too many ranges.

    Changed and compacted rows have already been shuffled by key. Only a snapshot may be sorted by
    key, so only snapshots justify an extra pass to count the ranges per task.
    """
    if n_ranges <= _RANGES_PER_TASK:
        return df
    if write_type == _SNAPSHOT:
        task_ranges_df = df.select(
            F.spark_partition_id().alias("task"), _RANGE_COLUMN
        ).distinct()
        if (
            task_ranges_df.groupBy("task")
            .count()
            .filter(F.col("count") > _RANGES_PER_TASK)
            .isEmpty()
        ):
            return df
    return df.hint("rebalance", _RANGE_COLUMN)
