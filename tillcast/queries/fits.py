"""Queries that fit, select and compare models on the ``household_weeks`` panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numeric import classify
from tillcast.functions.predicates import DEMOGRAPHIC, PLAIN, all_not_null
from tillcast.models import design, kernel, validation
from tillcast.models.formula import FINAL_FORMULA, DEMOGRAPHIC_FORMULA, Formula
from tillcast.models.study import ModelStudy
from tillcast.operators.scoring import (
    PROBABILITY_COL,
    compute_marginal_effects,
    score,
    scoring_status,
)
from tillcast.plans import training
from tillcast.plans.report import write_model_report
from tillcast.schema import HOUSEHOLD, LABEL
from tillcast.session import run_concurrently, new_scratch_path
from tillcast.sources.model_store import DEFAULT_MODEL, load_model, save_formula
from tillcast.sources.replay import stage_csv
from tillcast.sources.tables import load, table_path, write_parquet

KERNEL_BANDWIDTHS = kernel.build_bandwidths(0.4, 30)
SPEND_BANDWIDTH = {"avg_basket_spend": 10}
WITH_TEXT_COLUMNS = Formula(
    (*FINAL_FORMULA.terms, "age_desc", "homeowner_desc", "household_size_desc")
)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode complete panel rows as feature vectors, with feature names in the column metadata."""
    matrix_df = design.build_design_matrix(
        load(spark, data_dir, "household_weeks"), DEMOGRAPHIC_FORMULA
    )
    return matrix_df.select("row_id", "label", "features")


def train_from_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the stored final formula from a text file and a CSV panel. Terms must be numeric."""
    scratch_dir = new_scratch_path(spark, "train")
    formulas_df = load(spark, data_dir, "model_formulas")
    formula_df = formulas_df.filter(F.col("model_name") == DEFAULT_MODEL).select(
        "formula_text"
    )
    run_concurrently(
        spark,
        lambda: formula_df.write.text(f"{scratch_dir}/formula"),
        lambda: stage_csv(
            load(spark, data_dir, "household_weeks"), f"{scratch_dir}/panel.csv"
        ),
    )
    paths = f"{scratch_dir}/formula", f"{scratch_dir}/panel.csv", f"{scratch_dir}/model"
    coefficients_df = training.train_model(
        spark, *paths, standard_terms=True, min_rows=0
    )
    return coefficients_df.select("term", "estimate", "n_rows")


def train_and_score_text_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that treats string columns as categorical, then score the test set."""
    scratch_dir = new_scratch_path(spark, "text-factors")
    study = _load_study(spark, data_dir)
    paths = f"{scratch_dir}/formula", f"{scratch_dir}/panel", f"{scratch_dir}/model"
    formula_path, panel_path, model_path = paths
    save_formula(spark, WITH_TEXT_COLUMNS, formula_path)
    train_df = study.split.train(study.panel).select(LABEL, *WITH_TEXT_COLUMNS.terms)
    write_parquet(train_df, panel_path)
    training.train_model(spark, *paths, min_rows=0)

    model = load_model(spark, model_path)
    status = scoring_status(all_not_null(*model.columns)).alias("status")
    scored_df = score(study.split.test(study.panel), model)
    return scored_df.select("row_id", HOUSEHOLD, status, PROBABILITY_COL)


def train_all_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and fit statistics of every stored formula."""
    paths = (
        table_path(data_dir, name) for name in ("model_formulas", "household_weeks")
    )
    return training.train_all(spark, *paths, new_scratch_path(spark, "models"))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final formula's accuracy and Brier score on the training and test households."""
    output_path = new_scratch_path(spark, "holdout")
    return training.evaluate_holdout(
        spark, table_path(data_dir, "household_weeks"), output_path
    )


def final_coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's coefficients, standard errors and odds ratios."""
    return _load_study(spark, data_dir).final.coefficient_table(spark).drop("aliased")


def purchase_rate_levers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's average marginal effect of each lag and of one extra line item."""
    study = _load_study(spark, data_dir)
    return compute_marginal_effects(study.panel, study.final.model)


def fit_demographic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model with all seven demographic factors and flag aliased (collinear) terms."""
    coefficients_df = _load_study(spark, data_dir).with_demographics.coefficient_table(
        spark
    )
    return coefficients_df.select("term", "aliased", "estimate")


def stepwise_plain_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stepwise selection path for training households without demographics."""
    return _run_model_selection(spark, data_dir, PLAIN)


def stepwise_demographic_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stepwise selection path for training households with demographics."""
    return _run_model_selection(spark, data_dir, DEMOGRAPHIC)


def pooled_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the selected coefficients before and after refitting on all training households."""
    return _load_study(spark, data_dir).pooled_coefficients()


def segmented_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test row with the model selected for its cohort."""
    scored_df = _load_study(spark, data_dir).segmented_scores()
    return scored_df.select("row_id", HOUSEHOLD, "cohort", PROBABILITY_COL)


def boosted_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test row's probability and class with the boosted trees challenger model."""
    study = _load_study(spark, data_dir)
    scored_df = study.trees.score(study.split.test(study.panel))
    predicted_class = classify(F.col(PROBABILITY_COL)).alias("predicted_class")
    return scored_df.select("row_id", HOUSEHOLD, PROBABILITY_COL, predicted_class)


def kernel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test row's exact kernel regression estimate from the three lags and activity."""
    return _compute_kernel_estimates(spark, data_dir, KERNEL_BANDWIDTHS)


def approx_kernel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test row's kernel estimate, adding mean basket spend as a binned predictor."""
    return _compute_kernel_estimates(
        spark, data_dir, KERNEL_BANDWIDTHS | SPEND_BANDWIDTH
    )


def kernel_bandwidth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out error of eight bandwidth pairs on the training households."""
    study = _load_study(spark, data_dir)
    return kernel.search_bandwidths(study.split.train(study.panel))


def extra_lag_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the initial model's in-sample fit with and without the third lag."""
    return _load_study(spark, data_dir).extra_lag_comparison()


def demographic_gain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy with and without demographic features for households that have them."""
    return _load_study(spark, data_dir).demographic_gain()


def segmented_vs_pooled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the per-cohort models with a single pooled model on the test households."""
    return _load_study(spark, data_dir).segmented_vs_pooled()


def trees_vs_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the boosted trees challenger with the final logistic model on the test households."""
    return _load_study(spark, data_dir).trees_vs_logistic()


def kernel_vs_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare kernel regression (best bandwidths) with the final logistic model on the test set."""
    return _load_study(spark, data_dir).kernel_vs_logistic()


def grouped_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the final formula, grouped by household."""
    return validation.cross_validate(load(spark, data_dir, "household_weeks"))


def rolling_refit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the final formula, refitting weekly on past data and evaluating on the next week."""
    return validation.rolling_refit(load(spark, data_dir, "household_weeks"))


def model_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all model study metrics in long format: section, item, measure and value."""
    report_path = new_scratch_path(spark, "model-report")
    return write_model_report(
        spark, table_path(data_dir, "household_weeks"), report_path
    )


def _load_study(spark: SparkSession, data_dir: str) -> ModelStudy:
    return ModelStudy(load(spark, data_dir, "household_weeks"))


def _run_model_selection(spark: SparkSession, data_dir: str, cohort: str) -> DataFrame:
    panel_path = table_path(data_dir, "household_weeks")
    return training.select_model(
        spark, panel_path, new_scratch_path(spark, "selection"), cohort
    )


def _compute_kernel_estimates(
    spark: SparkSession, data_dir: str, bandwidths: dict[str, float]
) -> DataFrame:
    study = _load_study(spark, data_dir)
    train_df = study.split.train(study.panel)
    test_df = study.split.test(study.panel)
    features_df = test_df.select("row_id", HOUSEHOLD, *bandwidths)
    return kernel.add_kernel_estimates(train_df, features_df, bandwidths).drop(
        *bandwidths
    )
