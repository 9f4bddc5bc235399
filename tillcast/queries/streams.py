"""Queries that replay a whole table through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.queries.scores import load_saved_model
from tillcast.session import new_scratch_path
from tillcast.sources.replay import stream_exports, stream_table
from tillcast.sources.tables import load, table_path
from tillcast.streaming.baskets import DailyBaskets, HouseholdFeatures
from tillcast.streaming.feeds import LivePanel, WeeklyFlags
from tillcast.streaming.ingest import ExportIngestion
from tillcast.streaming.running import run
from tillcast.streaming.scoring import LiveForecast, ScoringMonitor

# Cutoff day of the purchase log, used to align the feed's week boundaries with the panel's.
LOG_CUT_DAY = 704


def stream_csv_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV exports into the typed purchase log and return its daily totals."""
    lines_df = stream_exports(
        load(spark, data_dir, "purchase_csv"), new_scratch_path(spark, "landing")
    )
    return run(ExportIngestion(spark, new_scratch_path(spark, "ingest")), lines_df)


def stream_daily_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct baskets per day from streamed purchase lines, including late arrivals."""
    job = DailyBaskets(spark, new_scratch_path(spark, "daily-baskets"))
    return run(
        job,
        stream_table(spark, table_path(data_dir, "purchase_lines"), job.input_schema),
    )


def stream_household_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's line count, basket averages and demographics from streamed lines."""
    job = HouseholdFeatures(spark, new_scratch_path(spark, "household-features"))
    return run(
        job,
        stream_table(spark, table_path(data_dir, "purchase_lines"), job.input_schema),
    )


def stream_weekly_egg_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's weekly egg purchase flag after applying all feed corrections."""
    job = WeeklyFlags(spark, new_scratch_path(spark, "weekly-flags"), LOG_CUT_DAY)
    return run(
        job,
        stream_table(spark, table_path(data_dir, "purchase_feed"), job.input_schema),
    )


def stream_changes_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed inserts, updates and deletes to the log and return the stored lag panel."""
    job = LivePanel(spark, new_scratch_path(spark, "live-panel"))
    job.log.load(load(spark, data_dir, "purchase_lines"))
    return run(
        job,
        stream_table(spark, table_path(data_dir, "purchase_changes"), job.input_schema),
    )


def stream_next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each household's next-week purchase probability as of the stream's latest day."""
    job = LiveForecast(
        spark,
        new_scratch_path(spark, "live-forecast"),
        load_saved_model(spark, data_dir),
    )
    return run(
        job,
        stream_table(spark, table_path(data_dir, "purchase_lines"), job.input_schema),
    )


def stream_scoring_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's weekly accuracy and Brier score from streamed panel rows."""
    job = ScoringMonitor(
        spark, new_scratch_path(spark, "scoring"), load_saved_model(spark, data_dir)
    )
    return run(
        job,
        stream_table(spark, table_path(data_dir, "household_weeks"), job.input_schema),
    )
