"""Queries that build lag panels from the purchase log or the order history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import panel
from tillcast.operators.calendar import FIXED_WEEKS
from tillcast.operators.commodities import build_commodity_panel
from tillcast.plans import panels
from tillcast.schema import ACTIVITY, BASKET_AVERAGES, DEMOGRAPHICS, HOUSEHOLD, LAGS
from tillcast.session import new_scratch_path
from tillcast.sources.orders import FOUR_WEEKLY_PROMO_ORDERS, load_order_log
from tillcast.sources.tables import load, table_path

SNAPSHOT_DAYS = (585, 600, 660, 704)


def build_lag_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per household and week with an egg flag and three lags, and write it as CSV."""
    output_path = new_scratch_path(spark, "panel")
    return panels.build_panel(
        spark, table_path(data_dir, "purchase_lines"), output_path
    )


def build_enriched_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lag panel with demographics and basket averages, and write it as CSV."""
    output_path = new_scratch_path(spark, "enriched-panel")
    return panels.build_enriched_panel(
        spark, table_path(data_dir, "purchase_lines"), output_path
    )


def calendar_lag_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lag panel on fixed weeks, whose boundaries do not shift when a day has no sales."""
    return panel.lag_panel(load(spark, data_dir, "purchase_lines"), FIXED_WEEKS)


def panel_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day range of each week's lag windows, including shifts from days without sales."""
    return panel.summarise_lag_windows(load(spark, data_dir, "purchase_lines"))


def stack_cutoff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's purchase flags as of four historical cutoff days."""
    return panel.build_cutoff_snapshots(
        load(spark, data_dir, "purchase_lines"), SNAPSHOT_DAYS
    )


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lag panel with features from before the label week only, to avoid data leakage."""
    return panel.point_in_time_panel(load(spark, data_dir, "purchase_lines"))


def commodity_lag_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse lag panel for all commodities, omitting all-zero rows."""
    return build_commodity_panel(load(spark, data_dir, "purchase_lines"))


def order_history_lag_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a panel of customers' promotional part orders, with 28-day periods and five lags."""
    spec = FOUR_WEEKLY_PROMO_ORDERS
    panel_df = panel.lag_panel(load_order_log(spark, data_dir, spec.target), spec)
    period_end = F.date_from_unix_date(spec.period).alias(spec.period)
    return panel_df.select(spec.entity, period_end, ACTIVITY, *spec.flags)


def roll_lags_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the lags forward to build next week's unlabelled feature rows for scoring."""
    next_week_df = panel.roll_forward(
        panel.get_period_snapshot(load(spark, data_dir, "household_weeks"))
    )
    return next_week_df.select(
        "row_id",
        HOUSEHOLD,
        "forecast_week",
        ACTIVITY,
        *LAGS,
        *DEMOGRAPHICS,
        *BASKET_AVERAGES
    )
