"""A stored till log that supports inserts, updates, deletes and late-arriving lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.functions.predicates import all_not_null
from tillcast.operators.changes import INSERTED, UPDATED, get_latest_per_key
from tillcast.schema import EXPORT_TYPES, IS_DELETED, LINE, OFFSET, schema_for_columns
from tillcast.session import run_concurrently
from tillcast.sources.keyed_table import ACTION, KeyedTable, new_version

UNCHANGED = "kept"
SIGN_COL = "_sign"


@dataclass(frozen=True)
class Store:
    """A directory of tables that are committed together. See ``KeyedTable`` for the settings."""

    spark: SparkSession
    path: str
    rows_per_range: int = 20_000_000
    max_pending: int = 16

    def table(self, name: str, keys: Sequence[str], schema: StructType) -> KeyedTable:
        """Return the named table in this store."""
        settings = self.rows_per_range, self.max_pending
        return KeyedTable(self.spark, self.path, keys, schema, name, *settings)


class MaterializedView(Protocol):
    """Tables derived from selected ``columns`` of a log and kept in the same store."""

    columns: Sequence[str]
    tables: Sequence[KeyedTable]

    def load(self, df: DataFrame, version: int) -> None:
        """Build the tables from a full snapshot."""

    def update(self, deltas: DataFrame, version: int) -> DataFrame | None:
        """Add rows whose ``_sign`` is 1 and retract rows whose ``_sign`` is -1."""


@dataclass(frozen=True)
class StoredLog:
    """Selected log ``columns``, range-partitioned by line id, with a ``summary`` kept in sync.

    Each line stores the offset of its last change event. ``change`` records whether the line is
    unchanged since the initial load (``kept``), ``updated`` since then or ``inserted`` by the feed.
    Deleted lines remain as tombstones so that older events cannot restore them.
    """

    store: Store
    summary: MaterializedView | None = None
    columns: Sequence[str] = tuple(EXPORT_TYPES)

    @cached_property
    def table(self) -> KeyedTable:
        """The underlying table, including tombstones."""
        schema = schema_for_columns(LINE, *self.columns, OFFSET, IS_DELETED).add(
            "change", "string"
        )
        return self.store.table("log", [LINE], schema)

    def read(self) -> DataFrame:
        """Return the current lines, excluding tombstones."""
        return self.table.read().filter(~F.col(IS_DELETED)).drop(OFFSET, IS_DELETED)

    def load(self, lines: DataFrame) -> None:
        """Load the initial snapshot unless the log exists. Later changes go through ``merge``."""
        if self.table.exists():
            return
        metadata_cols = {
            OFFSET: F.lit(None),
            IS_DELETED: F.lit(False),
            "change": F.lit(UNCHANGED),
        }
        with new_version(self.store.spark, self.store.path) as version:
            run_concurrently(
                self.store.spark,
                lambda: self.table.replace(lines.withColumns(metadata_cols), version),
                lambda: self.summary and self.summary.load(lines, version),
            )

    def merge(self, events: DataFrame) -> DataFrame | None:
        """Apply change events to the log and summary in one commit and return the summary's result.

        An event applies only if it is newer than the stored line, so batches can be replayed or
        arrive out of order. The summary receives the old and new version of each changed line.
        """
        summary_result = None
        with new_version(self.store.spark, self.store.path) as version:
            upserted = self.table.upsert(self._news(events), version)
            if self.summary:
                was_absent = F.coalesce(f"earlier.{IS_DELETED}", F.lit(True))
                old_row = F.when(
                    ~was_absent,
                    F.struct(*(f"earlier.{name}" for name in self.summary.columns)),
                )
                new_row = F.when(~F.col(IS_DELETED), F.struct(*self.summary.columns))
                summary_result = self.summary.update(
                    to_signed_rows(upserted, old_row, new_row), version
                )
        for table in [self.table, *(self.summary.tables if self.summary else [])]:
            table.compact_if_due()
        return summary_result

    def _news(self, events: DataFrame) -> DataFrame:
        """Join each line's latest event to its stored row (``earlier``), dropping stale events."""
        if IS_DELETED not in events.columns:
            events = events.withColumn(IS_DELETED, F.lit(False))
        lookup_cols = [
            OFFSET,
            IS_DELETED,
            "change",
            *(self.summary.columns if self.summary else []),
        ]
        stored = self.table.lookup(events).select(
            LINE, F.struct(*lookup_cols).alias("earlier")
        )
        in_initial_load = F.col("earlier.change") != INSERTED
        return (
            get_latest_per_key(
                events.select(LINE, *self.columns, OFFSET, IS_DELETED), [LINE], OFFSET
            )
            .join(stored.hint("merge"), LINE, "left")
            .filter(F.coalesce(F.col(OFFSET) > F.col(f"earlier.{OFFSET}"), F.lit(True)))
            .withColumn("change", F.when(in_initial_load, UPDATED).otherwise(INSERTED))
            .withColumn(
                ACTION, F.when(all_not_null("earlier"), UPDATED).otherwise(INSERTED)
            )
        )


def to_signed_rows(changes: DataFrame, old_row: Column, new_row: Column) -> DataFrame:
    """Explode each change into its old (``_sign`` -1) and new (1) rows, skipping null structs."""
    versions = F.array(
        old_row.withField(SIGN_COL, F.lit(-1)), new_row.withField(SIGN_COL, F.lit(1))
    )
    return changes.select(F.inline(versions)).filter(all_not_null(SIGN_COL))
