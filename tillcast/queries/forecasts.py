"""Queries that run end-to-end pipelines from raw history to a forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numeric import logistic
from tillcast.models.per_commodity import CommodityModels
from tillcast.models.validation import (
    compare_lag_depths,
    compare_leakage,
    compare_trip_count,
)
from tillcast.operators.scoring import PROBABILITY_COL
from tillcast.plans import forecasting
from tillcast.plans.weekly import run_weekly_cycle
from tillcast.schema import HOUSEHOLD
from tillcast.session import new_scratch_path
from tillcast.sources.orders import WEEKLY_PROMO_ORDERS, load_order_log
from tillcast.sources.tables import load, table_path


def log_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each household's probability of buying eggs next week using the final formula."""
    output_path = f"{new_scratch_path(spark, 'forecast')}/forecast.csv"
    return forecasting.forecast_from_log(
        spark, table_path(data_dir, "purchase_lines"), output_path
    )


def log_to_selected_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's egg purchases using stepwise selection on the enriched panel."""
    log_path = table_path(data_dir, "purchase_lines")
    output_path = new_scratch_path(spark, "forecast")
    return forecasting.select_and_forecast_from_log(spark, log_path, output_path)


def submission_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's probabilities for ``household_weeks`` using stepwise AIC selection."""
    panel_path = table_path(data_dir, "household_weeks")
    forecast_df = forecasting.select_and_forecast(
        spark, panel_path, new_scratch_path(spark, "forecast")
    )
    return forecast_df.select("row_id", HOUSEHOLD, PROBABILITY_COL)


def weekly_retrain_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed, retrain the model and return the published forecast."""
    paths = (table_path(data_dir, name) for name in ("purchase_lines", "purchase_feed"))
    return run_weekly_cycle(spark, *paths, new_scratch_path(spark, "weekly"))


def promo_part_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's probability of ordering a promotional part next week."""
    spec = WEEKLY_PROMO_ORDERS
    forecast_df = forecasting.forecast_entities(
        load_order_log(spark, data_dir, spec.target), spec
    )
    return forecast_df.select(spec.entity, PROBABILITY_COL)


def past_forecast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast built from the log as of a week ago against actual purchases."""
    return forecasting.backtest_last_period(load(spark, data_dir, "purchase_lines"))


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much future data leaking into the line count inflates final model metrics."""
    return compare_leakage(load(spark, data_dir, "purchase_lines"))


def trip_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a household's store trip count and line item count as predictors."""
    return compare_trip_count(load(spark, data_dir, "purchase_lines"))


def lag_depth_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models that use zero to six weekly lags of egg purchases."""
    return compare_lag_depths(load(spark, data_dir, "purchase_lines"))


def per_commodity_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final formula for each commodity and return the coefficients."""
    return CommodityModels.fit(load(spark, data_dir, "purchase_lines")).coefficients()


def top_commodity_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three commodities that each household is most likely to buy next week."""
    top_df = CommodityModels.fit(load(spark, data_dir, "purchase_lines")).most_likely(
        top=3
    )
    probability = logistic(F.col("log_odds")).alias(PROBABILITY_COL)
    return top_df.select(HOUSEHOLD, "forecast_rank", "commodity_desc", probability)
