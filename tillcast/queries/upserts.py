"""Queries that persist a table, upsert batches into it and return the result."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.calendar import FIXED_WEEKS
from tillcast.plans.stored_forecasts import open_forecast_table, upsert_forecasts
from tillcast.plans.stored_log import Store, StoredLog
from tillcast.plans.stored_panel import StoredPanel
from tillcast.plans.totals import StoredFeatures
from tillcast.queries.scores import load_saved_model
from tillcast.schema import OFFSET
from tillcast.session import new_scratch_path
from tillcast.sources.replay import split_into_batches
from tillcast.sources.tables import load


def merge_feed_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new, late and corrected lines into the stored log and return it."""
    log = StoredLog(Store(spark, new_scratch_path(spark, "log")))
    log.load(load(spark, data_dir, "purchase_lines"))
    for batch_df in split_into_batches(load(spark, data_dir, "purchase_feed"), OFFSET):
        log.merge(batch_df)
    return log.read()


def upsert_household_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored household features after merging new, corrected and reassigned lines."""
    store = Store(spark, new_scratch_path(spark, "features"))
    features = StoredFeatures(store)
    log = StoredLog(store, features, features.columns)
    log.load(load(spark, data_dir, "purchase_lines"))
    for batch_df in split_into_batches(load(spark, data_dir, "purchase_feed"), OFFSET):
        log.merge(batch_df)
    return features.read()


def refresh_panel_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and return the stored panel rows it inserts, updates or deletes."""
    store = Store(spark, new_scratch_path(spark, "panel"))
    panel = StoredPanel(store, FIXED_WEEKS)
    log = StoredLog(store, panel, panel.columns)
    log.load(load(spark, data_dir, "purchase_lines"))
    return log.merge(load(spark, data_dir, "purchase_feed"))


def upsert_weekly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert forecasts for each batch of panel rows and return the latest per household."""
    forecast_table = open_forecast_table(spark, new_scratch_path(spark, "forecasts"))
    model = load_saved_model(spark, data_dir)
    for batch_df in split_into_batches(
        load(spark, data_dir, "household_weeks"), "row_id"
    ):
        upsert_forecasts(forecast_table, batch_df, model)
    return forecast_table.read()
