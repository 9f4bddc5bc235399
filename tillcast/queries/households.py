"""Queries that aggregate, sample and split households."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import features
from tillcast.operators.diagnostics import cohort_sizes
from tillcast.operators.split import Split, sample_keys
from tillcast.plans.panels import split_panel
from tillcast.schema import HOUSEHOLD, WEEK
from tillcast.session import new_scratch_path
from tillcast.sources.replay import stage_csv
from tillcast.sources.tables import load


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per household and basket, with spend, discount and an egg flag."""
    return features.compute_basket_totals(load(spark, data_dir, "purchase_lines"))


def household_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each household's line items and distinct store trips."""
    return features.compute_household_activity(load(spark, data_dir, "purchase_lines"))


def household_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null value of each demographic attribute per household."""
    return features.get_first_non_null_attributes(
        load(spark, data_dir, "purchase_lines")
    )


def household_basket_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's mean discount and mean non-egg spend per basket."""
    return features.compute_basket_averages(load(spark, data_dir, "purchase_lines"))


def sample_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 70% of the log's households, ranked in sampling order."""
    return sample_keys(load(spark, data_dir, "purchase_lines"))


def split_panel_and_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a CSV panel into training and test files and return each row's split assignment."""
    panel_path = f"{new_scratch_path(spark, 'split')}/panel.csv"
    stage_csv(load(spark, data_dir, "household_weeks"), panel_path)
    split_df = split_panel(spark, panel_path)
    return split_df.select("row_id", HOUSEHOLD, WEEK, "side", "train_households")


def cohort_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test set sizes for the cohorts with and without demographics."""
    panel_df = load(spark, data_dir, "household_weeks")
    return cohort_sizes(panel_df, Split.draw(panel_df))
