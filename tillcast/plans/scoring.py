"""Jobs that score a panel with saved models and export or evaluate the predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numeric import DEFAULT_THRESHOLD, classify
from tillcast.models.logistic import LogisticModel
from tillcast.operators.calendar import FIXED_WEEKS, PanelSpec
from tillcast.operators.evaluation import CONFUSION_CELLS, evaluate, evaluate_models
from tillcast.operators.scoring import PROBABILITY_COL, forecast_next_period, score
from tillcast.schema import HOUSEHOLD, LABEL
from tillcast.sources.model_store import DEFAULT_MODEL, load_model, load_models
from tillcast.sources.tables import read_table, write_csv

_METRIC_COLUMNS = (
    "n_rows",
    "n_scored",
    *CONFUSION_CELLS,
    "accuracy",
    "baseline_accuracy",
    "brier",
    "brier_scored",
)


def export_scores(
    spark: SparkSession,
    model_path: str,
    panel_path: str,
    output_path: str,
    threshold: float | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Export every panel row's probability, or its class if a threshold is given."""
    model = load_model(spark, model_path, model_name)
    panel = read_table(spark, panel_path, [HOUSEHOLD], model.weights if model else ())
    return write_scores(panel, model, output_path, threshold)


def export_forecast(
    spark: SparkSession,
    model_path: str,
    panel_path: str,
    output_path: str,
    threshold: float | None = None,
    model_name: str = DEFAULT_MODEL,
    week: int | None = None,
    spec: PanelSpec = FIXED_WEEKS,
) -> DataFrame:
    """Export next week's probability per household, or its class if a threshold is given.

    The forecast starts from the panel's latest week, or from the week ending on day ``week``.
    """
    model = load_model(spark, model_path, model_name)
    panel = read_table(spark, panel_path, [HOUSEHOLD], model.weights if model else ())
    return write_forecast(panel, model, output_path, threshold, week, spec)


def evaluate_saved_models(
    spark: SparkSession,
    model_path: str,
    panel_path: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix, accuracy and Brier scores of every saved model on a panel."""
    models = load_models(spark, model_path)
    feature_cols = {column for model in models.values() for column in model.weights}
    metrics = evaluate_models(
        read_table(spark, panel_path, [LABEL], feature_cols), models, threshold
    )
    return metrics.select("model_name", *_METRIC_COLUMNS)


def evaluate_export(
    spark: SparkSession, predictions_path: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, accuracy and Brier scores of exported predictions."""
    columns = ["predictions", "target"]
    exported = read_table(spark, predictions_path, columns, numeric=columns)
    scored = exported.withColumn(PROBABILITY_COL, F.col("predictions"))
    return evaluate(scored, [], threshold=threshold, label="target").select(
        *_METRIC_COLUMNS
    )


def write_scores(
    panel: DataFrame,
    model: LogisticModel | None,
    path: str,
    threshold: float | None = None,
) -> DataFrame:
    """Write the key, ``predictions`` and, if labelled, ``target``. Return the scored rows."""
    output_cols = {"predictions": _prediction_column(threshold)}
    if LABEL in panel.columns:
        output_cols["target"] = F.col(LABEL)
    scored = score(panel, model).withColumns(output_cols)
    write_csv(scored.select(HOUSEHOLD, *output_cols), path)
    return scored


def write_forecast(
    panel: DataFrame,
    model: LogisticModel | None,
    path: str,
    threshold: float | None = None,
    week: int | None = None,
    spec: PanelSpec = FIXED_WEEKS,
) -> DataFrame:
    """Write the key, ``predictions`` and ``last_observed``. Return the scored next-period rows.

    ``last_observed`` is the current week's label and an input to the forecast, so it cannot be
    used to evaluate the forecast.
    """
    forecast = forecast_next_period(panel, model, spec, week)
    forecast = forecast.withColumn("predictions", _prediction_column(threshold))
    write_csv(forecast.select(HOUSEHOLD, "predictions", "last_observed"), path)
    return forecast


def _prediction_column(threshold: float | None) -> Column:
    return (
        F.col(PROBABILITY_COL)
        if threshold is None
        else classify(F.col(PROBABILITY_COL), threshold)
    )
