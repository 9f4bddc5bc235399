"""A lag panel that is maintained incrementally, without rescanning the log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.predicates import all_not_null, to_indicator
from tillcast.operators.calendar import HISTORY_COL, Calendar, PanelSpec
from tillcast.operators.changes import diff_snapshots
from tillcast.plans.stored_log import Store
from tillcast.plans.totals import IncrementalTotals, columns_by_name
from tillcast.schema import ACTIVITY, schema_for_columns
from tillcast.session import checkpoint, run_concurrently, use_small_partitions
from tillcast.sources.keyed_table import ACTION


class PurchaseCounts:
    """Panel aggregates: line counts per day and per household, and target lines per household-day."""

    def __init__(self, store: Store, spec: PanelSpec):
        self.columns = spec.log_columns
        self._spark = store.spark
        self._spec = spec
        source_schema = schema_for_columns(*self.columns)
        measures = {ACTIVITY: to_indicator(all_not_null(spec.basket))}
        purchase_keys = columns_by_name(spec.entity) | {
            spec.day: F.when(spec.is_target(), F.col(spec.day))
        }
        self._totals = [
            IncrementalTotals(
                store, "days", source_schema, columns_by_name(spec.day), {}
            ),
            IncrementalTotals(
                store, "activity", source_schema, columns_by_name(spec.entity), measures
            ),
            IncrementalTotals(store, "purchases", source_schema, purchase_keys, {}),
        ]
        self.tables = self._days, self._activity, self._purchases = [
            t.table for t in self._totals
        ]

    def calendar(self, version: int | None = None) -> Calendar:
        """Return the calendar of the log's periods."""
        return Calendar.of_log(self._days.read(version), self._spec)

    def activity(self, version: int | None = None) -> DataFrame:
        """Return the line count for each household."""
        return self._activity.read(version).select(self._spec.entity, ACTIVITY)

    def facts(self, version: int | None = None) -> DataFrame:
        """Union the ``activity`` rows with one row per household and target purchase day."""
        purchases = self._purchases.read(version).select(
            self._spec.entity, self._spec.day
        )
        return self.activity(version).unionByName(purchases, allowMissingColumns=True)

    def panel(self, version: int | None = None) -> DataFrame:
        """Build the lag panel from the stored aggregates."""
        calendar = self.calendar(version)
        by_household = self.facts(version).groupBy(self._spec.entity)
        histories = by_household.agg(
            F.sum(ACTIVITY).alias(ACTIVITY), calendar.history(F.lit(True))
        )
        return calendar.unroll(histories)

    def load(self, df: DataFrame, version: int) -> None:
        """Compute the counts from a full snapshot of the log."""
        run_concurrently(
            self._spark, *(partial(t.load, df, version) for t in self._totals)
        )

    def update(self, deltas: DataFrame, version: int) -> None:
        """Apply signed deltas to the counts."""
        run_concurrently(
            self._spark, *(partial(t.update, deltas, version) for t in self._totals)
        )


class StoredPanel:
    """A materialized panel. Line counts are stored separately so a new line doesn't rewrite every week."""

    def __init__(self, store: Store, spec: PanelSpec):
        self._spark = store.spark
        self._spec = spec
        self._counts = PurchaseCounts(store, spec)
        schema = schema_for_columns(spec.entity, spec.period)
        for name in spec.flags:
            schema.add(name, "integer")
        self._flags = store.table("flags", [spec.entity, spec.period], schema)
        self.columns = self._counts.columns
        self.tables = [*self._counts.tables, self._flags]

    def read(self) -> DataFrame:
        """Return the current panel."""
        return self._counts.activity().join(self._flags.read(), self._spec.entity)

    def load(self, df: DataFrame, version: int) -> None:
        """Build the panel from a full snapshot of the log."""
        self._counts.load(df, version)
        with use_small_partitions(self._spark):
            self._flags.replace(self._counts.panel(version), version)

    def update(self, deltas: DataFrame, version: int) -> DataFrame:
        """Apply signed deltas and return the inserted, updated and deleted panel rows.

        A period is stable if its windows have not shifted. Each household's old and new histories
        over the stable periods are compared, and those periods are expanded into panel rows only
        for households whose history changed.
        """
        self._counts.update(deltas, version)
        old_calendar, new_calendar = run_concurrently(
            self._spark, self._counts.calendar, partial(self._counts.calendar, version)
        )
        stable_calendar = Calendar(
            self._spec,
            dict(old_calendar.anchors.items() & new_calendar.anchors.items()),
        )
        old_histories = _build_histories(
            self._counts.facts(), "old", old_calendar, stable_calendar
        )
        new_histories = _build_histories(
            self._counts.facts(version), "new", new_calendar, stable_calendar
        )
        with use_small_partitions(self._spark):
            joined_histories = checkpoint(
                old_histories.join(new_histories, self._spec.entity, "full")
            )

        old_rows = _get_changed_row_candidates(
            joined_histories, "old", old_calendar, stable_calendar
        )
        new_rows = _get_changed_row_candidates(
            joined_histories, "new", new_calendar, stable_calendar
        )
        changes = diff_snapshots(old_rows, new_rows, self._flags.keys)
        if not stable_calendar.anchors:
            self._flags.replace(new_rows, version)
            return changes
        return self._flags.upsert(
            changes.withColumn(ACTION, F.col("change")), version
        ).drop(ACTION)


def _build_histories(
    facts: DataFrame, snapshot: str, calendar: Calendar, stable_calendar: Calendar
) -> DataFrame:
    """Aggregate each household's full and stable-period histories into a ``snapshot`` struct."""
    history_cols = calendar.history(F.lit(True)), stable_calendar.history(
        F.lit(True)
    ).alias("steady")
    return facts.groupBy(calendar.spec.entity).agg(
        F.struct(*history_cols).alias(snapshot)
    )


def _get_changed_row_candidates(
    joined_histories: DataFrame,
    snapshot: str,
    calendar: Calendar,
    stable_calendar: Calendar,
) -> DataFrame:
    """Return one snapshot's panel rows that may be missing or different in the other snapshot."""
    has_changed = ~F.col("old.steady").eqNullSafe(F.col("new.steady"))
    histories = joined_histories.filter(all_not_null(snapshot)).select(
        calendar.spec.entity, f"{snapshot}.{HISTORY_COL}", has_changed.alias("differs")
    )
    shifted_rows = calendar.unroll(
        histories, calendar.anchors.keys() - stable_calendar.anchors
    )
    return shifted_rows.union(
        calendar.unroll(histories.filter("differs"), stable_calendar.anchors)
    ).drop("differs")
