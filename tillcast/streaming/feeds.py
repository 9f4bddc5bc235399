"""Maintain tables from change feeds with duplicates, out-of-order messages, updates and deletes."""

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillcast.functions.predicates import to_indicator
from tillcast.operators.calendar import FIXED_WEEKS, SLIDING_WEEKS, PanelSpec
from tillcast.plans.stored_log import Store, StoredLog
from tillcast.plans.stored_panel import StoredPanel
from tillcast.plans.totals import N_ROWS_COL, IncrementalTotals
from tillcast.schema import (
    CHANGE_SCHEMA,
    HOUSEHOLD,
    LINE,
    OFFSET,
    WEEK,
    schema_for_columns,
)
from tillcast.streaming.running import start_upsert_query

_FLAG_COLUMNS = (HOUSEHOLD, "day_no", "commodity_desc")


@dataclass(frozen=True)
class WeeklyFlags:
    """Maintains the line count and egg purchase flag per household and week under ``path``.

    A stream has no final day to count back from, so week boundaries are fixed, with one week ending
    on ``week_end``. The latest version of each line is also stored so that an update can retract
    the previous version.
    """

    input_schema: ClassVar[StructType] = schema_for_columns(
        OFFSET, LINE, *_FLAG_COLUMNS
    )

    spark: SparkSession
    path: str
    week_end: int

    @cached_property
    def _totals(self) -> IncrementalTotals:
        keys = {
            HOUSEHOLD: F.col(HOUSEHOLD),
            WEEK: FIXED_WEEKS.period_end(self.week_end),
        }
        store = Store(self.spark, self.path)
        measures = {"egg_lines": to_indicator(FIXED_WEEKS.is_target())}
        return IncrementalTotals(
            store, "weeks", schema_for_columns(*_FLAG_COLUMNS), keys, measures
        )

    def start(
        self, feed_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of change feed messages."""
        log = StoredLog(Store(self.spark, self.path), self._totals, _FLAG_COLUMNS)
        return [
            start_upsert_query(feed_df, log.merge, f"{self.path}/progress", interval)
        ]

    def read(self) -> DataFrame:
        """Return the current weekly flags."""
        bought_eggs = to_indicator(F.col("egg_lines") > 0).alias("bought_eggs")
        totals_df = self._totals.table.read()
        return totals_df.select(
            HOUSEHOLD, WEEK, F.col(N_ROWS_COL).alias("n_lines"), bought_eggs
        )


@dataclass(frozen=True)
class LivePanel:
    """Maintains a log and its lag panel under ``path``, matching a full rebuild after every batch.

    Weeks are counted back from the latest day that still has a line, so a single batch can shift
    every week boundary.
    """

    input_schema: ClassVar[StructType] = CHANGE_SCHEMA

    spark: SparkSession
    path: str
    spec: PanelSpec = SLIDING_WEEKS

    @cached_property
    def log(self) -> StoredLog:
        """The stored log. To backfill existing lines, ``load`` them before the first batch."""
        store = Store(self.spark, self.path)
        return StoredLog(store, StoredPanel(store, self.spec))

    def start(
        self, changes_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of messages that insert, update or delete lines."""
        return [
            start_upsert_query(
                changes_df, self.log.merge, f"{self.path}/progress", interval
            )
        ]

    def read(self) -> DataFrame:
        """Return the current panel."""
        return self.log.summary.read()
