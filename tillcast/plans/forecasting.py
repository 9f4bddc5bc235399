"""End-to-end jobs that forecast next-period purchase probabilities from a log or panel."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.predicates import to_indicator
from tillcast.models.formula import Formula
from tillcast.models.logistic import LogisticModel
from tillcast.models.study import ModelStudy
from tillcast.models.training import fit_logistic
from tillcast.operators.calendar import SLIDING_WEEKS, Calendar, PanelSpec
from tillcast.operators.evaluation import evaluate
from tillcast.operators.panel import (
    build_enriched_histories,
    filter_log_as_of,
    lag_panel,
    build_purchase_histories,
    roll_forward,
)
from tillcast.operators.scoring import PROBABILITY_COL, forecast_next_period, score
from tillcast.operators.split import DEFAULT_FRACTION, DEFAULT_SEED, TEST, TRAIN, Split
from tillcast.plans.panels import union_splits, write_splits
from tillcast.plans.stages import StageRunner
from tillcast.plans.training import fit_and_save
from tillcast.schema import ACTIVITY, HOUSEHOLD
from tillcast.session import checkpoint, use_small_partitions
from tillcast.sources.model_store import load_model
from tillcast.sources.tables import (
    read_materialized_table,
    read_table,
    write_csv,
    write_parquet,
)


def build_final_formula(spec: PanelSpec) -> Formula:
    """Build the final formula, which regresses the label on all its lags and the line count."""
    label, *lags = spec.flags
    return Formula((*lags, ACTIVITY), label=label)


def forecast_from_log(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    work_path: str | None = None,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    spec: PanelSpec = SLIDING_WEEKS,
) -> DataFrame:
    """Build and split the panel, train the final model and export next week's probabilities.

    The panel, its train/test splits and the model are stored under ``work_path``, which defaults
    to a sibling of the output path. A restart reuses completed stages.
    """
    work_path = work_path or f"{output_path.rstrip('/')}_stages"
    runner = StageRunner(spark, work_path, [log_path], fraction, seed, spec)
    panel, model = train_in_stages(
        runner,
        lambda: lag_panel(read_table(spark, log_path), spec),
        spec,
        fraction,
        seed,
    )
    forecast = forecast_next_period(panel, model, spec)
    return write_csv(forecast.select(spec.entity, "side", PROBABILITY_COL), output_path)


def train_in_stages(
    runner: StageRunner,
    build_panel: Callable[[], DataFrame],
    spec: PanelSpec,
    fraction: float,
    seed: int,
) -> tuple[DataFrame, LogisticModel]:
    """Run the ``panel``, ``split`` and ``model`` stages on the output of ``build_panel``.

    Returns the stored panel rows with their ``side``, and the model reloaded from storage.
    """
    spark = runner.spark
    formula = build_final_formula(spec)
    with use_small_partitions(spark):
        panel_path = runner.run(
            "panel", lambda path: write_parquet(build_panel(), path)
        )

    def write_split(path: str) -> None:
        panel = spark.read.parquet(panel_path)
        split = Split.draw(panel, fraction, seed, spec.entity)
        write_splits(
            panel,
            split,
            lambda df, split_name: write_parquet(df, f"{path}/{split_name}"),
        )

    split_path = runner.run("split", write_split)
    train, test = (
        spark.read.parquet(f"{split_path}/{split_name}") for split_name in (TRAIN, TEST)
    )
    model_path = runner.run("model", lambda path: fit_and_save(train, formula, path))
    return union_splits(train, test), load_model(spark, model_path)


def forecast_entities(
    lines: DataFrame,
    spec: PanelSpec,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and forecast on a DataFrame, checkpointing one row per entity, not the dense panel."""
    calendar = Calendar.of_log(lines, spec)
    with use_small_partitions(lines.sparkSession):
        histories = checkpoint(build_purchase_histories(lines, calendar))
    split = Split.draw(histories, fraction, seed, spec.entity)
    fit = fit_logistic(
        calendar.unroll(split.train(histories)), build_final_formula(spec)
    )
    return _forecast_histories(histories, calendar, split, fit.model)


def backtest_last_period(
    lines: DataFrame,
    spec: PanelSpec = SLIDING_WEEKS,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out the log's last period and evaluate each split's forecast against its purchases.

    The holdout period leaks into neither the fit nor the line count, so the metrics reflect real
    forecast performance. Households first seen in that period have no forecast and are excluded.
    """
    day = F.col(spec.day)
    cutoff = (lines.agg(F.max(day)).first()[0] or 0) - spec.period_days
    forecast = forecast_entities(
        filter_log_as_of(lines, cutoff, spec), spec, fraction, seed
    )
    holdout_purchases = lines.filter(spec.is_target() & (day > cutoff))
    next_purchases = holdout_purchases.groupBy(spec.entity).agg(
        F.min(day).alias("next_purchase")
    )
    outcomes = forecast.join(next_purchases, spec.entity, "left").withColumn(
        "bought", to_indicator(F.col("next_purchase") <= F.col("forecast_week"))
    )
    metrics = evaluate(outcomes, ["side", "forecast_week"], label="bought")
    metric_cols = ("mean_probability", "purchase_rate", "brier", "accuracy")
    return metrics.select(
        "side", "forecast_week", F.col("n_rows").alias("n_households"), *metric_cols
    )


def select_and_forecast(
    spark: SparkSession,
    panel_path: str,
    output_path: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select terms by AIC, refit on the full training set and export all household forecasts."""
    panel = read_materialized_table(spark, panel_path)
    forecast = forecast_next_period(
        panel, ModelStudy(panel, fraction, seed).pooled.model
    )
    write_csv(forecast.select(HOUSEHOLD, PROBABILITY_COL), output_path)
    return forecast


def select_and_forecast_from_log(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Enrich a log, select terms by AIC, refit, export the forecast and return it with its formula."""
    lines = read_table(spark, log_path)
    calendar = Calendar.of_log(lines, SLIDING_WEEKS)
    histories = checkpoint(build_enriched_histories(lines, calendar))
    study = ModelStudy(calendar.unroll(histories), fraction, seed)
    forecast = _forecast_histories(histories, calendar, study.split, study.pooled.model)
    return write_csv(forecast, output_path).withColumn(
        "formula", F.lit(str(study.pooled.formula))
    )


def _forecast_histories(
    histories: DataFrame, calendar: Calendar, split: Split, model: LogisticModel
) -> DataFrame:
    next_period = roll_forward(calendar.unroll_latest(histories), calendar.spec)
    split_label = split.side().alias("side")
    return score(next_period, model).select(
        calendar.spec.entity, split_label, "forecast_week", PROBABILITY_COL
    )
