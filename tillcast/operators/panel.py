"""Dense entity-by-period panels of lagged purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.frames import create_local_df, require_columns
from tillcast.functions.literals import nested_literal
from tillcast.functions.predicates import all_not_null
from tillcast.operators import features
from tillcast.operators.calendar import (
    FIXED_WEEKS,
    SLIDING_WEEKS,
    Calendar,
    PanelSpec,
    week_label,
)
from tillcast.operators.features import DISCOUNT_COL, SPEND_COL, amount_or_zero
from tillcast.schema import ACTIVITY, BASKET_AVERAGES, DEMOGRAPHICS, LINE, TRIPS
from tillcast.session import checkpoint


def filter_log_as_of(
    lines: DataFrame, last_day: int, spec: PanelSpec = FIXED_WEEKS
) -> DataFrame:
    """Return the lines dated on or before ``last_day``. Lines with a null day are excluded."""
    return lines.filter(F.col(spec.day) <= last_day)


def build_purchase_histories(
    lines: DataFrame, calendar: Calendar, *extra_aggs: Column
) -> DataFrame:
    """Build one row per entity, with its activity and the windows in which it bought the target."""
    spec = calendar.spec
    return (
        lines.filter(all_not_null(spec.entity))
        .groupBy(spec.entity)
        .agg(
            spec.line_count().alias(ACTIVITY),
            calendar.history(spec.is_target()),
            *extra_aggs,
        )
    )


def lag_panel(
    lines: DataFrame, spec: PanelSpec = SLIDING_WEEKS, count_baskets: bool = False
) -> DataFrame:
    """Build one row per entity and period, with the label, its lags and the all-time line count.

    ``count_baskets`` adds the number of store trips as ``basket_count``. Both counts include days
    after the row's period; see ``point_in_time_panel`` for a panel without look-ahead bias.
    """
    require_columns(lines, spec.log_columns)
    calendar = Calendar.of_log(lines, spec)
    trip_aggs = [F.count_distinct(spec.basket).alias(TRIPS)] if count_baskets else []
    return calendar.unroll(build_purchase_histories(lines, calendar, *trip_aggs))


def build_enriched_histories(
    lines: DataFrame, calendar: Calendar, attributes: Sequence[str] = DEMOGRAPHICS
) -> DataFrame:
    """Build purchase histories with each entity's first non-null attributes and basket averages."""
    spec = calendar.spec
    baskets_df = features.summarise_baskets(
        lines, spec, calendar.history(spec.is_target())
    )
    households_df = features.summarise_households(
        baskets_df, spec, calendar.merged_history()
    )
    return households_df.join(
        features.get_first_non_null_attributes(lines, spec.entity, attributes),
        spec.entity,
    )


def enriched_panel(
    lines: DataFrame,
    spec: PanelSpec = SLIDING_WEEKS,
    attributes: Sequence[str] = DEMOGRAPHICS,
) -> DataFrame:
    """Build the lag panel with attributes and basket averages, joined per entity, not per row."""
    require_columns(
        lines, [*spec.log_columns, SPEND_COL, DISCOUNT_COL, LINE, *attributes]
    )
    calendar = Calendar.of_log(lines, spec)
    return calendar.unroll(
        build_enriched_histories(lines, calendar, attributes)
    ).select(
        spec.entity,
        ACTIVITY,
        spec.period,
        week_label(F.col(spec.period)).alias("week_label"),
        *spec.flags,
        *attributes,
        *BASKET_AVERAGES,
    )


def build_cutoff_snapshots(
    lines: DataFrame, cutoffs: Sequence[int], spec: PanelSpec = SLIDING_WEEKS
) -> DataFrame:
    """Compute each entity's flags and line count as of each cutoff day, in a single pass."""
    calendar = Calendar.at_cutoffs(lines, cutoffs, spec)
    cutoff_days = nested_literal(list(calendar.anchors), "array<int>")
    anchor_by_cutoff = F.map_from_arrays(
        cutoff_days, nested_literal(list(calendar.anchors.values()), "array<int>")
    )
    line_counts = [
        F.count(F.when(F.col(spec.day) <= cutoff, F.col(spec.basket)))
        for cutoff in calendar.anchors
    ]
    count_by_cutoff = F.map_from_arrays(
        cutoff_days, F.array(*line_counts).cast("array<bigint>")
    ).alias("to_date")
    cutoff = F.col(spec.period)
    return calendar.unroll(
        build_purchase_histories(lines, calendar, count_by_cutoff)
    ).select(
        cutoff.alias("cutoff_day"),
        spec.entity,
        anchor_by_cutoff[cutoff].alias("anchor_day"),
        F.col("to_date")[cutoff].alias("lines_to_date"),
        *spec.flags,
    )


def summarise_lag_windows(
    lines: DataFrame, spec: PanelSpec = SLIDING_WEEKS
) -> DataFrame:
    """Return the day range and line count of each period's lag windows."""
    daily_counts_df = checkpoint(
        lines.groupBy(spec.day).agg(F.count("*").alias("n_lines"))
    )
    calendar = Calendar.of_log(daily_counts_df, spec)
    windows_df = create_local_df(
        lines.sparkSession,
        (
            (period, lag, end - spec.period_days + 1, end)
            for period in calendar.anchors
            for lag, end in enumerate(calendar.window_ends(period))
        ),
        f"{spec.period} int, lag_no int, window_start int, window_end int",
    )
    period_label = week_label(F.col(spec.period)).alias("week_label")
    return (
        windows_df.withColumn(
            spec.day, F.explode(F.sequence("window_start", "window_end"))
        )
        .join(daily_counts_df, spec.day, "left")
        .groupBy(spec.period, "lag_no", period_label, "window_start", "window_end")
        .agg(F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"))
    )


def point_in_time_panel(lines: DataFrame, spec: PanelSpec = FIXED_WEEKS) -> DataFrame:
    """Build the lag panel with activity and basket averages from days before each row's period."""
    calendar = _build_fixed_calendar(lines, spec)
    has_basket_and_day = all_not_null(spec.basket, spec.day)
    is_non_target = has_basket_and_day & ~spec.is_target()
    basket_periods_df = (
        lines.filter(all_not_null(spec.entity))
        .groupBy(spec.entity, spec.basket, _first_available_period(calendar))
        .agg(
            calendar.history(spec.is_target()),
            F.count_if(has_basket_and_day).alias("lines"),
            F.sum(F.when(has_basket_and_day, amount_or_zero(DISCOUNT_COL))).alias(
                "discount"
            ),
            F.sum(F.when(is_non_target, amount_or_zero(SPEND_COL))).alias("spend"),
        )
    )

    def is_first_basket_period(measure: str) -> Column:
        """Flag the first period with a non-null measure, so a multi-period basket counts once."""
        available_period = F.when(all_not_null(measure), F.col("known_from"))
        return available_period == F.min(available_period).over(
            Window.partitionBy(spec.entity, spec.basket)
        )

    increments_df = (
        basket_periods_df.withColumn("opens", is_first_basket_period("discount"))
        .withColumn("opens_spend", is_first_basket_period("spend"))
        .groupBy(spec.entity, "known_from")
        .agg(
            calendar.merged_history(),
            *(F.sum(name).alias(name) for name in ("lines", "discount", "spend")),
            F.count_if("opens").alias("baskets"),
            F.count_if("opens_spend").alias("spend_baskets"),
        )
    )
    measures = ["lines", "discount", "spend", "baskets", "spend_baskets"]
    return _build_cumulative_panel(increments_df, calendar, measures).select(
        spec.entity,
        spec.period,
        *spec.flags,
        F.col("lines").alias(ACTIVITY),
        F.try_divide("discount", "baskets").alias("avg_basket_discount"),
        F.try_divide("spend", "spend_baskets").alias("avg_basket_spend"),
    )


def build_panel_with_past_activity(
    lines: DataFrame, spec: PanelSpec = FIXED_WEEKS
) -> DataFrame:
    """Build the lag panel with both ``line_count`` and the point-in-time ``past_line_count``."""
    calendar = _build_fixed_calendar(lines, spec)
    increments_df = (
        lines.filter(all_not_null(spec.entity))
        .groupBy(spec.entity, _first_available_period(calendar))
        .agg(
            calendar.history(spec.is_target()),
            spec.line_count().alias("past_line_count"),
        )
    )
    total_line_count = F.sum("past_line_count").alias(ACTIVITY)
    return _build_cumulative_panel(
        increments_df, calendar, ["past_line_count"], total_line_count
    )


def _build_fixed_calendar(lines: DataFrame, spec: PanelSpec) -> Calendar:
    if spec.sliding:
        raise ValueError(
            "a sliding label window can overlap the days that count as its past"
        )
    return Calendar.of_log(lines, spec)


def _first_available_period(calendar: Calendar) -> Column:
    """Return the first period in which a line is available as history; null if its day is null."""
    spec = calendar.spec
    line_period = spec.period_end(max(calendar.anchors, default=0))
    return (line_period + spec.period_days).alias("known_from")


def _build_cumulative_panel(
    increments_df: DataFrame,
    calendar: Calendar,
    measures: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Expand per-entity, per-period increments into a panel of running totals.

    An entity has at most one increment per period of the log, which bounds the size of the
    collected list and of the window partitions.
    """
    spec = calendar.spec
    increment_entry = F.when(
        all_not_null("known_from"), F.struct("known_from", F.struct(*measures))
    )
    is_before_panel = F.col("known_from") < min(calendar.anchors, default=0)
    opening_totals = [
        F.sum(F.when(is_before_panel, F.col(name))).alias(name) for name in measures
    ]
    entities_df = increments_df.groupBy(spec.entity).agg(
        calendar.merged_history(),
        F.map_from_entries(F.collect_list(increment_entry)).alias("_increments"),
        F.struct(*opening_totals).alias("_opening"),
        *extra_aggs,
    )
    panel = calendar.unroll(entities_df)
    panel = panel.withColumn(
        "_increments", F.try_element_at("_increments", spec.period)
    )
    cumulative_window = (
        Window.partitionBy(spec.entity)
        .orderBy(spec.period)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.zeroifnull(F.col("_opening")[name])
        + F.zeroifnull(F.sum(F.col("_increments")[name]).over(cumulative_window))
        for name in measures
    }
    return panel.withColumns(running_totals).drop("_increments", "_opening")


def deduplicate_panel(
    panel: DataFrame, value_cols: Sequence[str], spec: PanelSpec = FIXED_WEEKS
) -> DataFrame:
    """Return the latest ``value_cols`` per entity and period, with the row count as ``n_rows``.

    The latest row is the one with the highest ``row_id``. Without that column, the row with the
    greatest values is kept.
    """
    sort_key = F.col("row_id") if "row_id" in panel.columns else F.struct(*value_cols)
    latest_values = (F.max_by(name, sort_key).alias(name) for name in value_cols)
    return panel.groupBy(spec.entity, spec.period).agg(
        F.count("*").alias("n_rows"), *latest_values
    )


def get_period_snapshot(
    panel: DataFrame, spec: PanelSpec = FIXED_WEEKS, period: int | None = None
) -> DataFrame:
    """Return one period's rows, by default the latest. The filter is pushed down to the scan."""
    if period is None:
        period = panel.agg(F.max(spec.period)).first()[0]
    return panel.filter(F.col(spec.period) == F.lit(period))


def roll_forward(panel: DataFrame, spec: PanelSpec = FIXED_WEEKS) -> DataFrame:
    """Build unlabelled rows for the next period by shifting each flag back one lag.

    ``forecast_week`` holds that period, and ``last_observed`` keeps the original label.
    """
    label_col, *lag_cols = spec.flags
    shifted_lags = {older: F.col(newer) for older, newer in zip(lag_cols, spec.flags)}
    forecast_cols = {
        "forecast_week": F.col(spec.period) + spec.period_days,
        "last_observed": F.col(label_col),
    }
    return panel.withColumns({**shifted_lags, **forecast_cols}).drop(
        label_col, spec.period
    )
