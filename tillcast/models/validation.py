"""Model validation: household cross-validation, rolling backtests and feature comparisons.

Each check aggregates the panel into weighted cells once and reuses them for fitting and evaluation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.frames import collect_bounded, create_local_df
from tillcast.functions.literals import nested_literal
from tillcast.models.design import filter_complete_rows
from tillcast.models.formula import FINAL_FORMULA, Formula
from tillcast.models.logistic import LogisticFit, predict_routed_probability
from tillcast.models.training import FitRequest, TrainingSet, fit_logistic
from tillcast.operators.calendar import FIXED_WEEKS, MAX_DAYS
from tillcast.operators.evaluation import (
    evaluate,
    compute_metrics_by_name,
    build_metric_sums,
)
from tillcast.operators.joins import lookup_join
from tillcast.operators.panel import lag_panel, build_panel_with_past_activity
from tillcast.operators.scoring import PROBABILITY_COL
from tillcast.operators.split import DEFAULT_FRACTION, DEFAULT_SEED, Split, assign_folds
from tillcast.schema import ACTIVITY, FLAGS, HOUSEHOLD, TRIPS, WEEK
from tillcast.session import checkpoint, run_concurrently

_WEIGHT_COL = "n_observations"


def cross_validate(
    panel: DataFrame,
    formula: Formula = FINAL_FORMULA,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate each fold of households with a model trained on the other folds."""
    folds_df = assign_folds(panel, n_folds, seed)
    fold_sizes = dict(
        collect_bounded(folds_df.groupBy("fold").count(), n_folds, "folds")
    )
    columns = [formula.label, *formula.terms]
    panel_with_folds = lookup_join(
        panel.select(HOUSEHOLD, *columns), folds_df, [HOUSEHOLD]
    )
    cells_df = _cells(panel_with_folds, "fold", *columns)
    train_folds = {
        fold: [other for other in fold_sizes if other != fold] for fold in fold_sizes
    }
    metrics_df, _ = _evaluate_folds(cells_df, formula, "fold", train_folds)
    n_households = _lookup_count(fold_sizes, "fold").alias("n_households")
    return metrics_df.select("fold", n_households, "n_rows", "accuracy", "brier_scored")


def rolling_refit(
    panel: DataFrame, formula: Formula = FINAL_FORMULA, min_weeks: int = 4
) -> DataFrame:
    """Evaluate each week with a model trained on all earlier weeks, given at least ``min_weeks``."""
    cells_df = _cells(
        filter_complete_rows(panel, formula), WEEK, formula.label, *formula.terms
    )
    weeks = sorted(
        w
        for (w,) in collect_bounded(cells_df.select(WEEK).distinct(), MAX_DAYS, "weeks")
    )
    train_weeks = {
        week: weeks[:index] for index, week in enumerate(weeks) if index >= min_weeks
    }
    metrics_df, fits = _evaluate_folds(cells_df, formula, WEEK, train_weeks)
    n_train = _lookup_count(
        {week: fit.n_rows for week, fit in fits.items()}, WEEK
    ).alias("n_train")
    n_test = F.col("n_rows").alias("n_test")
    return metrics_df.select(
        WEEK, n_train, n_test, "mean_probability", "brier", "accuracy"
    )


def compare_leakage(
    lines: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the final formula's test Brier score with whole-log versus past-only activity."""
    split, panel = run_concurrently(
        lines.sparkSession,
        lambda: Split.draw(lines, fraction, seed),
        lambda: build_panel_with_past_activity(lines),
    )
    return _compare_activity_features(
        panel, split, {"whole_log": ACTIVITY, "past_only": "past_line_count"}
    )


def compare_trip_count(
    lines: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the final formula's test Brier score with activity as item lines or store trips."""
    split, panel = run_concurrently(
        lines.sparkSession,
        lambda: Split.draw(lines, fraction, seed),
        lambda: lag_panel(lines, FIXED_WEEKS, count_baskets=True),
    )
    return _compare_activity_features(
        panel, split, {"item_lines": ACTIVITY, "store_trips": TRIPS}
    )


def compare_lag_depths(lines: DataFrame, max_lags: int = 6) -> DataFrame:
    """Compare deviance and AIC for activity plus 0 to ``max_lags`` lags, on the same panel rows."""
    spec = replace(FIXED_WEEKS, lags=max_lags)
    label, *lags = spec.flags
    training_set = TrainingSet(
        lag_panel(lines, spec), Formula((ACTIVITY, *lags), label=label)
    )
    fits = training_set.fit_many(
        [FitRequest([ACTIVITY, *lags[:depth]]) for depth in range(max_lags + 1)]
    )
    best_fit = min(fits, key=lambda fit: fit.aic)
    return create_local_df(
        lines.sparkSession,
        [
            (depth, fit.n_rows, fit.deviance, fit.aic, fit is best_fit)
            for depth, fit in enumerate(fits)
        ],
        "n_lags int, n_rows bigint, deviance double, aic double, is_best boolean",
    )


def _compare_activity_features(
    panel: DataFrame, split: Split, variants: Mapping[str, str]
) -> DataFrame:
    """Fit and evaluate the final formula once per candidate activity column."""
    spark = panel.sparkSession
    variant_structs = [
        F.struct(F.lit(name), F.col(column).alias("n"))
        for name, column in variants.items()
    ]
    unpivoted_df = panel.withColumn("is_train", split.is_train()).select(
        "is_train",
        *FLAGS,
        F.inline(F.array(*variant_structs)).alias("variant", ACTIVITY)
    )
    cells_df = _cells(unpivoted_df, *unpivoted_df.columns)
    variant = F.col("variant")
    is_train = F.col("is_train")
    jobs = [
        partial(
            fit_logistic,
            cells_df.filter(is_train & (variant == name)),
            FINAL_FORMULA,
            _WEIGHT_COL,
        )
        for name in variants
    ]
    models = {
        name: fit.model for name, fit in zip(variants, run_concurrently(spark, *jobs))
    }
    scored_df = cells_df.filter(~is_train).withColumn(
        PROBABILITY_COL, predict_routed_probability(variant, models)
    )
    metric_sums_df = scored_df.groupBy(variant).agg(
        *build_metric_sums(weight=_WEIGHT_COL)
    )
    metrics_df = compute_metrics_by_name(metric_sums_df, "variant", list(variants))
    return metrics_df.select(variant, F.col("n_rows").alias("n_test"), "brier")


def _cells(df: DataFrame, *columns: str) -> DataFrame:
    return checkpoint(df.groupBy(*columns).agg(F.count("*").alias(_WEIGHT_COL)))


def _evaluate_folds(
    cells_df: DataFrame,
    formula: Formula,
    fold_col: str,
    train_folds: dict[int, Sequence[int]],
) -> tuple[DataFrame, dict[int, LogisticFit]]:
    """Evaluate each holdout fold with a model fitted on the folds ``train_folds`` maps it to."""
    training_set = TrainingSet(cells_df, formula, fold_col, _WEIGHT_COL)
    requests = [FitRequest(formula.terms, folds) for folds in train_folds.values()]
    fits = dict(zip(train_folds, training_set.fit_many(requests)))
    probability = predict_routed_probability(
        F.col(fold_col), {fold: fit.model for fold, fit in fits.items()}
    )
    scored_df = cells_df.filter(F.col(fold_col).isin(list(fits))).withColumn(
        PROBABILITY_COL, probability
    )
    return (
        evaluate(scored_df, [fold_col], label=formula.label, weight=_WEIGHT_COL),
        fits,
    )


def _lookup_count(counts: dict[int, int], key_col: str) -> Column:
    keys = nested_literal(list(counts), "array<int>")
    values = nested_literal(list(counts.values()), "array<bigint>")
    return F.map_from_arrays(keys, values)[F.col(key_col)]
