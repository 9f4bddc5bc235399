"""Jobs that train models from formulas and save them."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.frames import collect_bounded, create_local_df
from tillcast.functions.predicates import PLAIN
from tillcast.models.cells import COPIES, compress_rows
from tillcast.models.formula import FINAL_FORMULA, Formula, FormulaError
from tillcast.models.logistic import LogisticFit
from tillcast.models.study import ModelStudy
from tillcast.models.training import fit_logistic
from tillcast.operators.evaluation import evaluate
from tillcast.operators.scoring import score
from tillcast.operators.split import DEFAULT_FRACTION, DEFAULT_SEED, TEST, TRAIN, Split
from tillcast.plans.panels import write_splits
from tillcast.plans.scoring import write_forecast, write_scores
from tillcast.schema import HOUSEHOLD
from tillcast.session import run_concurrently
from tillcast.sources.headers import resolve_header_aliases
from tillcast.sources.model_store import (
    DEFAULT_MODEL,
    MAX_MODELS,
    load_model,
    read_formula_text,
    save_formula,
    save_models,
)
from tillcast.sources.tables import (
    find_numeric_columns,
    is_csv,
    read_table,
    write_parquet,
)

_log = logging.getLogger(__name__)


def fit_and_save(
    df: DataFrame, formula: Formula, model_path: str, model_name: str = DEFAULT_MODEL
) -> LogisticFit:
    """Fit a formula and save the result as a single-row model table."""
    fit = fit_logistic(df, formula)
    save_models(df.sparkSession, {model_name: fit.model}, model_path)
    return fit


def train_model(
    spark: SparkSession,
    formula_path: str,
    panel_path: str,
    model_path: str,
    model_name: str = DEFAULT_MODEL,
    standard_terms: bool = False,
    min_rows: int = 1,
) -> DataFrame:
    """Fit a formula read from a text file on a panel, save the model and return its coefficients.

    The job fails without saving on a malformed formula, an unknown column, or fewer than
    ``min_rows`` complete rows. With ``standard_terms``, only the standard label and the six numeric
    predictors are allowed. Otherwise any column may be a term, and string columns are categorical.
    """
    formula_text = read_formula_text(spark, formula_path)
    panel_df = read_table(spark, panel_path)
    if standard_terms:
        formula = Formula.from_text(formula_text, categorical=())
    else:
        formula_text = resolve_header_aliases(formula_text, panel_df.columns)
        if is_csv(spark, panel_path):
            numeric_formula = Formula.over_columns(
                formula_text, ((name, "double") for name in panel_df.columns)
            )
            formula_cols = [numeric_formula.label, *numeric_formula.numeric_terms]
            panel_df = read_table(
                spark, panel_path, numeric=find_numeric_columns(panel_df, formula_cols)
            )
        formula = Formula.over_columns(formula_text, panel_df.dtypes)
    fit = fit_logistic(panel_df, formula)
    if fit.n_rows < min_rows:
        raise ValueError(
            f"{panel_path} has {fit.n_rows} rows that are complete in {formula}"
        )
    save_models(spark, {model_name: fit.model}, model_path)
    return fit.coefficient_table(spark).withColumn(
        "n_rows", F.lit(fit.n_rows).cast("bigint")
    )


def select_model(
    spark: SparkSession,
    panel_path: str,
    output_path: str,
    cohort: str = PLAIN,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run stepwise AIC selection on a cohort's training households and return the steps taken.

    Writes the selected ``formula`` and its fitted ``model`` under ``output_path``.
    """
    selection = ModelStudy(read_table(spark, panel_path), fraction, seed).selection(
        cohort
    )
    run_concurrently(
        spark,
        lambda: save_formula(spark, selection.fit.formula, f"{output_path}/formula"),
        lambda: save_models(
            spark, {DEFAULT_MODEL: selection.fit.model}, f"{output_path}/model"
        ),
    )
    return selection.path_table(spark)


def train_all(
    spark: SparkSession, formulas_path: str, panel_path: str, model_path: str
) -> DataFrame:
    """Fit and save every valid formula in a table, and return each one's status and statistics."""
    formulas_df = read_table(spark, formulas_path).select("model_name", "formula_text")
    formulas, summary_rows = {}, []
    for name, formula_text in collect_bounded(formulas_df, MAX_MODELS, "formulas"):
        try:
            formulas[name] = Formula.from_text(formula_text)
        except FormulaError as error:
            _log.info("formula %r is invalid: %s", name, error)
            summary_rows.append((name, "invalid", None, None, None, None))

    weighted_df = compress_rows(read_table(spark, panel_path), formulas.values())
    jobs = [
        partial(fit_logistic, weighted_df, formula, COPIES)
        for formula in formulas.values()
    ]
    fits = dict(zip(formulas, run_concurrently(spark, *jobs)))
    save_models(spark, {name: fit.model for name, fit in fits.items()}, model_path)
    summary_rows += [
        (name, "fitted", f.n_rows, f.n_params, f.deviance, f.aic)
        for name, f in fits.items()
    ]
    stats_ddl = "n_rows bigint, n_params int, deviance double, aic double"
    return create_local_df(
        spark, summary_rows, f"model_name string, status string, {stats_ddl}"
    )


def evaluate_holdout(
    spark: SparkSession,
    panel_path: str,
    output_path: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    formula: Formula = FINAL_FORMULA,
) -> DataFrame:
    """Split a panel, train and save a model, then reload it and evaluate it on both splits.

    Writes the train and test panels, the model, the test scores and each split's next-week
    forecast under ``output_path``.
    """
    panel_df = read_table(
        spark, panel_path, required=[HOUSEHOLD, formula.label, *formula.terms]
    )
    split = Split.draw(panel_df, fraction, seed)
    split_df = write_splits(
        panel_df, split, lambda df, side: write_parquet(df, f"{output_path}/{side}")
    )
    train_df, test_df = (
        split_df.filter(F.col("side") == side) for side in (TRAIN, TEST)
    )
    fit_and_save(train_df, formula, f"{output_path}/model")
    model = load_model(spark, f"{output_path}/model")
    run_concurrently(
        spark,
        lambda: write_scores(test_df, model, f"{output_path}/test_scores.csv"),
        lambda: write_forecast(train_df, model, f"{output_path}/train_forecast.csv"),
        lambda: write_forecast(test_df, model, f"{output_path}/test_forecast.csv"),
    )
    return compute_split_metrics(score(split_df, model))


def compute_split_metrics(scored_df: DataFrame) -> DataFrame:
    """Return the size, accuracy and Brier score of each non-empty split."""
    metrics_df = evaluate(
        scored_df, ["side"], F.count_distinct(HOUSEHOLD).alias("n_households")
    )
    return metrics_df.select(
        "side", "n_households", "n_rows", "n_scored", "accuracy", "brier_scored"
    )
