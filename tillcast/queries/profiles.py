"""Profiling and data quality queries for the purchase log and the input panel."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import audit, commodities, diagnostics, profile, sketches
from tillcast.plans import profiling
from tillcast.session import new_scratch_path
from tillcast.sources.tables import load, table_path


def profile_purchase_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the purchase log and write its daily and product reports."""
    report_path = new_scratch_path(spark, "profile")
    return profiling.profile_log(
        spark, table_path(data_dir, "purchase_lines"), report_path
    )


def daily_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct baskets per day."""
    return profile.daily_baskets(load(spark, data_dir, "purchase_lines"))


def daily_basket_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-week rolling mean and standard deviation of daily basket counts."""
    return profile.compute_basket_volatility(load(spark, data_dir, "purchase_lines"))


def product_log_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's share of purchase lines and log rank, for long-tail analysis."""
    return profile.product_ranks(load(spark, data_dir, "purchase_lines"))


def department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's count and share of purchase lines."""
    return profile.department_shares(load(spark, data_dir, "purchase_lines"))


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repurchase interval distribution per commodity, to choose the number of lags."""
    return profile.repurchase_gaps(load(spark, data_dir, "purchase_lines"))


def commodity_lag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase rates per commodity, with and without a purchase 1-3 weeks earlier."""
    return commodities.compute_lag_rates(load(spark, data_dir, "purchase_lines"))


def purchase_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchase lines with each data quality issue that would distort the panel."""
    return audit.audit_log(load(spark, data_dir, "purchase_lines"))


def panel_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the input panel for missing or duplicate weeks, null flags and inconsistent lags."""
    return audit.audit_panel(load(spark, data_dir, "household_weeks"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count panel rows with and without an egg purchase."""
    return diagnostics.class_balance(load(spark, data_dir, "household_weeks"))


def lag_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the egg purchase rate conditional on each of the three weekly lags."""
    return diagnostics.compute_transition_rates(
        load(spark, data_dir, "household_weeks")
    )


def demographic_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each demographic column in the panel."""
    return diagnostics.missingness(load(spark, data_dir, "household_weeks"))


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct household, basket and product counts in a single pass."""
    return sketches.approximate_summary(load(spark, data_dir, "purchase_lines"))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and four-week distinct buyers per commodity from persisted sketches."""
    sketch_path = new_scratch_path(spark, "buyer-sketches")
    return profiling.estimate_reach(
        spark, table_path(data_dir, "purchase_lines"), sketch_path
    )


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for at least 0.1% of purchase lines."""
    return sketches.find_frequent_products(load(spark, data_dir, "purchase_lines"))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of basket size, spend and discount."""
    return sketches.estimate_basket_quantiles(load(spark, data_dir, "purchase_lines"))
