"""Queries that score the input panel with the saved models and evaluate the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numeric import DEFAULT_THRESHOLD, classify
from tillcast.functions.predicates import DEMOGRAPHIC, PLAIN
from tillcast.models.formula import DEMOGRAPHIC_FORMULA
from tillcast.models.logistic import LogisticModel
from tillcast.operators import evaluation, targeting
from tillcast.operators.diagnostics import crosstab, compute_histograms
from tillcast.operators.scoring import PROBABILITY_COL, score, score_by_cohort
from tillcast.plans.scoring import export_forecast, export_scores
from tillcast.schema import (
    ACTIVITY,
    BASKET_AVERAGES,
    HOUSEHOLD,
    LABEL,
    NUMERIC_PREDICTORS,
    WEEK,
)
from tillcast.session import new_scratch_path
from tillcast.sources.model_store import (
    DEFAULT_MODEL,
    load_model,
    load_models,
    model_from_terms,
)
from tillcast.sources.tables import load, table_path


def load_saved_model(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_MODEL
) -> LogisticModel | None:
    """Load the named model from ``data_dir``, or return None if it is not found."""
    return load_model(spark, table_path(data_dir, "saved_models"), name)


def score_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each panel row's predicted probability and label to CSV and return them."""
    scored_df = export_scores(spark, *_get_export_paths(spark, data_dir))
    return scored_df.select("row_id", HOUSEHOLD, "predictions", "target")


def classify_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each panel row's predicted class and label to CSV and return them."""
    scored_df = export_scores(
        spark, *_get_export_paths(spark, data_dir), threshold=DEFAULT_THRESHOLD
    )
    return scored_df.select("row_id", HOUSEHOLD, "predictions", "target")


def forecast_next_week_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export next-week forecasts for the latest week to CSV and return them with their classes."""
    forecast_df = export_forecast(spark, *_get_export_paths(spark, data_dir))
    predicted_class = classify(F.col(PROBABILITY_COL)).alias("predicted_class")
    return forecast_df.select(
        "row_id",
        HOUSEHOLD,
        "forecast_week",
        "predictions",
        predicted_class,
        "last_observed",
    )


def routed_cohort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row with its cohort's saved model; ``status`` explains any unscored rows."""
    weights_df = load(spark, data_dir, "demographic_weights")
    models = {DEMOGRAPHIC: model_from_terms(weights_df, DEMOGRAPHIC_FORMULA)}
    if plain_model := load_saved_model(spark, data_dir):
        models[PLAIN] = plain_model
    scored_df = score_by_cohort(load(spark, data_dir, "household_weeks"), models)
    return scored_df.select("row_id", "cohort", "status", PROBABILITY_COL)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's accuracy per cohort with an always-negative baseline."""
    metrics_df = evaluation.evaluate_by_cohort(*_load_panel_and_models(spark, data_dir))
    return metrics_df.select(
        "model_name", "cohort", "n_rows", "n_scored", "accuracy", "baseline_accuracy"
    )


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's Brier score (mean squared error of its probabilities)."""
    metrics_df = evaluation.evaluate_models(*_load_panel_and_models(spark, data_dir))
    return metrics_df.select(
        "model_name", "n_rows", "n_scored", "brier", "brier_scored"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by predicted and actual class for each saved model."""
    metrics_df = evaluation.evaluate_models(*_load_panel_and_models(spark, data_dir))
    return evaluation.unpivot_confusion_matrix(metrics_df, ["model_name"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and false negative rate by decision threshold for each saved model."""
    return evaluation.sweep_thresholds(*_load_panel_and_models(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed purchase rates in ten probability bins per saved model."""
    return targeting.compute_calibration(*_load_panel_and_models(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each saved model."""
    return targeting.compute_roc_auc(*_load_panel_and_models(spark, data_dir))


def campaign_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative gains by score decile for each saved model."""
    return targeting.compute_gains(*_load_panel_and_models(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the final model's weekly forecasts against actual purchases."""
    panel_df = load(spark, data_dir, "household_weeks")
    return evaluation.backtest_forecasts(panel_df, load_saved_model(spark, data_dir))


def false_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial model's false negatives with their scores and predictors."""
    model = load_saved_model(spark, data_dir, "initial")
    false_negatives_df = evaluation.filter_false_negatives(
        score(load(spark, data_dir, "household_weeks"), model)
    )
    return false_negatives_df.select(
        "row_id", HOUSEHOLD, WEEK, PROBABILITY_COL, *NUMERIC_PREDICTORS
    )


def false_negative_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of false negative scores, to see how near the threshold they are."""
    return compute_histograms(false_negatives(spark, data_dir), [PROBABILITY_COL]).drop(
        "feature"
    )


def false_negative_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of line count, discount and spend for the false negatives."""
    return compute_histograms(
        false_negatives(spark, data_dir), [ACTIVITY, *BASKET_AVERAGES]
    )


def false_negative_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false negatives by whether eggs were bought two weeks earlier."""
    false_negatives_df = false_negatives(spark, data_dir).withColumn(LABEL, F.lit(1))
    return crosstab(false_negatives_df, "egg_week2", LABEL)


def _load_panel_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, LogisticModel]]:
    models = load_models(spark, table_path(data_dir, "saved_models"))
    return load(spark, data_dir, "household_weeks"), models


def _get_export_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Return the model, panel and output paths for an export job."""
    return (
        table_path(data_dir, "saved_models"),
        table_path(data_dir, "household_weeks"),
        new_scratch_path(spark, "predictions"),
    )
