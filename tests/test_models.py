"""Edge-case tests for formula parsing, model fitting and feature selection."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from tests import brute_force as slow
from tests.support import collect_sorted_rows
from tillcast.frames import create_local_df
from tillcast.models import cells, newton
from tillcast.models.design import build_design_matrix, feature_names
from tillcast.models.formula import (
    FINAL_FORMULA,
    INITIAL_FORMULA,
    Formula,
    FormulaError,
)
from tillcast.models.kernel import add_kernel_estimates
from tillcast.models.per_commodity import CommodityModels
from tillcast.models.stepwise import select_terms
from tillcast.models.training import TrainingSet, fit_logistic
from tillcast.models.trees import BoostingParams, fit_boosted_trees


def sample(size=4_000, seed=1):
    """Generate data where ``total`` is the best single predictor but is redundant given ``a`` and ``b``."""
    rng = np.random.default_rng(seed)
    a, b, noise, error = rng.normal(size=(4, size))
    label = rng.random(size) < 1 / (1 + np.exp(-(a + b - 1)))
    columns = {"a": a, "b": b, "total": a + b + error / 2, "noise": noise}
    return pd.DataFrame({**columns, "egg_week0": label.astype(int)})


def estimates(fit):
    return {coefficient.term: coefficient.estimate for coefficient in fit.coefficients}


def test_weighted_fit_on_compressed_rows_matches_full_panel_fit(data):
    panel_df = data.table("household_weeks")
    formulas = [
        FINAL_FORMULA,
        INITIAL_FORMULA,
        Formula.from_text("egg_week0 ~ egg_week1 + factor(age_desc)"),
    ]
    compressed_df = cells.compress_rows(panel_df, formulas)
    assert compressed_df.count() < panel_df.count()
    for formula in formulas:
        actual = fit_logistic(compressed_df, formula, cells.COPIES)
        expected = fit_logistic(panel_df, formula)
        assert (actual.n_rows, actual.n_params) == (expected.n_rows, expected.n_params)
        assert actual.deviance == pytest.approx(expected.deviance)


def test_formula_ignores_whitespace_and_duplicate_terms_and_round_trips():
    formula = Formula.from_text(
        " egg_week0~ line_count +\r\n\tfactor( age_desc )+line_count\n"
    )
    assert str(formula) == "egg_week0 ~ line_count + factor(age_desc)"
    assert Formula.from_text(str(formula)) == formula


@pytest.mark.parametrize(
    "text",
    [None, "egg_week0", "egg_week0 ~", "EGG_WEEK0 ~ egg_week1", "egg_week0 ~ age_desc"],
)
def test_malformed_formula_raises(text):
    with pytest.raises(FormulaError):
        Formula.from_text(text)


def test_string_columns_are_implicit_factors_and_numeric_columns_opt_in():
    columns = [("week", "int"), ("x", "double"), ("y", "int"), ("store", "string")]
    formula = Formula.over_columns(
        "y ~ x + factor(week) + store + factor(store)", columns
    )
    assert formula == Formula(("x", "week", "store"), frozenset({"week", "store"}), "y")
    with pytest.raises(FormulaError):
        Formula.over_columns("y ~ y", columns)


def test_unconverged_fit_raises(spark, data, monkeypatch):
    monkeypatch.setattr(newton, "MAX_STEPS", 1)
    with pytest.raises(newton.ConvergenceError):
        fit_logistic(spark.createDataFrame(sample()), Formula(("a", "b")))
    with pytest.raises(PythonException, match="did not converge"):
        CommodityModels.fit(data.table("purchase_lines")).coefficients().collect()


def test_design_matrix_names_features_and_drops_reference_levels(spark):
    rows = [(1, 5, "b"), (0, 6, "B"), (0, 7, ""), (None, 8, "never complete")]
    df = create_local_df(spark, rows, "egg_week0 int, line_count int, age_desc string")
    matrix = build_design_matrix(
        df, Formula.from_text("egg_week0 ~ factor(age_desc) + line_count")
    )
    assert feature_names(matrix) == ["age_desc=B", "age_desc=b", "line_count"]
    features = [
        vector for _, vector in collect_sorted_rows(matrix, "line_count", "features")
    ]
    assert features == [[0, 1, 5], [1, 0, 6], [0, 0, 7]]


def test_fit_matches_converged_mllib_glm(spark):
    df = spark.createDataFrame(sample())
    fit = fit_logistic(df, Formula(("a", "b")))
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    estimator = GeneralizedLinearRegression(
        family="binomial", labelCol="egg_week0", tol=1e-10
    )
    glm = estimator.fit(assembled_df)
    *slope_std_errors, intercept_std_error = glm.summary.coefficientStandardErrors
    assert [*estimates(fit).values()] == pytest.approx(
        [glm.intercept, *glm.coefficients]
    )
    assert [c.std_error for c in fit.coefficients] == pytest.approx(
        [intercept_std_error, *slope_std_errors]
    )
    assert fit.aic == pytest.approx(glm.summary.aic)


def test_tree_aggregation_over_many_blocks_matches_reference_fit(spark, monkeypatch):
    monkeypatch.setattr(cells, "FAN_IN", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    sample_pdf = sample().assign(
        age_desc=lambda pdf: pdf.noise.round().clip(-2, 2).abs().map(str)
    )
    formula = Formula(("a", "b", "age_desc"), frozenset({"age_desc"}))
    fit = fit_logistic(session.createDataFrame(sample_pdf), formula)
    assert fit.n_rows == len(sample_pdf)
    assert estimates(fit) == pytest.approx(
        slow.fit(sample_pdf, list(formula.terms)).estimates
    )


def test_collinear_terms_are_aliased_and_excluded_from_aic(spark):
    sample_pdf = sample().assign(
        twice=lambda pdf: 2 * pdf.a - 0.1 * pdf.b, same=0.1, zero=0.0
    )
    df = spark.createDataFrame(sample_pdf)
    full_fit = fit_logistic(df, Formula(("a", "zero", "b", "twice", "same")))
    assert [term for term, value in estimates(full_fit).items() if value is None] == [
        "zero",
        "twice",
        "same",
    ]
    assert full_fit.aic == pytest.approx(fit_logistic(df, Formula(("a", "b"))).aic)


@pytest.mark.parametrize("lone_level", ["a first level", "z last level"])
def test_deviance_converges_under_quasi_complete_separation(spark, lone_level):
    rows = [(1, "mixed", 10**9), (0, "mixed", 3 * 10**9), (0, lone_level, 5)]
    df = create_local_df(spark, rows, "egg_week0 int, age_desc string, n bigint")
    fit = fit_logistic(
        df, Formula.from_text("egg_week0 ~ factor(age_desc)"), weight="n"
    )
    assert fit.n_params == 2
    assert fit.deviance == pytest.approx(
        -2e9 * (math.log(0.25) + 3 * math.log(0.75)), abs=0.01
    )


def run_search(block, initial_beta):
    solver = newton.NewtonSolver(np.array(initial_beta, dtype=float))
    while not solver.done:
        solver.advance(newton.compute_moments(block, solver.beta))
    assert solver.converged
    return solver


def test_solver_converges_on_ill_conditioned_blocks():
    rng = np.random.default_rng(0)
    for _ in range(300):
        n_rows = rng.integers(1, 40)
        n_features = rng.integers(1, 6)
        x = np.column_stack(
            [np.ones(n_rows), rng.lognormal(0, 3, (n_rows, n_features)).round()]
        )
        trials = rng.choice([1.0, 3.0, 1000.0], n_rows)
        block = newton.Block(
            x, trials, np.floor(trials * rng.choice([0, 0, 0.4, 1], n_rows))
        )
        score = newton.compute_moments(
            block, run_search(block, np.zeros(n_features + 1)).beta
        ).score
        assert np.abs(score / (trials @ x + 1)).max() < 1e-6


@pytest.mark.parametrize("start", [(-2, 0.003), (-2, -0.003), (900, 0), (-1e20, 1e18)])
@pytest.mark.parametrize("weeks_with_eggs", [0, 9, 23])
def test_solver_converges_with_extreme_line_count_outlier(start, weeks_with_eggs):
    line_counts = np.array([*range(0, 600, 10), 4e9])
    trials = np.array([*[1e8] * 60, 23])
    events = np.round(trials / (1 + np.exp(2 - 0.003 * line_counts)))
    events[-1] = weeks_with_eggs
    block = newton.Block(np.column_stack([np.ones(61), line_counts]), trials, events)
    assert run_search(block, start).beta == pytest.approx(
        run_search(block, (0, 0)).beta
    )


def test_nan_predictor_raises(spark):
    df = create_local_df(spark, [(0, 1.0), (1, math.nan)], "egg_week0 int, a double")
    with pytest.raises(Exception, match="NaN or too large"):
        fit_logistic(df, Formula(("a",)))


def test_non_binary_label_raises(data):
    with pytest.raises(Exception, match="egg_week0 must be 0 or 1"):
        fit_logistic(
            data.table("household_weeks").replace(1, 2, "egg_week0"), FINAL_FORMULA
        )


@pytest.mark.parametrize("good_estimates", [True, False])
def test_stepwise_selection_drops_term_made_redundant_by_later_terms(
    spark, monkeypatch, good_estimates
):
    if not good_estimates:
        monkeypatch.setattr(TrainingSet, "estimate_aic", lambda self, terms: len(terms))
    scope = Formula(("noise", "a", "b", "total"))
    selection = select_terms(spark.createDataFrame(sample()), scope, keep=["noise"])
    moves = [(step.move, step.term) for step in selection.path]
    assert moves[:2] == [("start", "noise"), ("add", "total")]
    assert moves[-1] == ("drop", "total")
    assert selection.fit.formula.terms == ("noise", "a", "b")
    assert (np.diff([step.aic for step in selection.path]) < 0).all()


def test_boosting_takes_damped_newton_steps_with_separate_null_leaf(spark):
    groups = {0: (990, 100), 1: (10, 9), None: (20, 10)}
    rows = [
        (x, int(n < events))
        for x, (size, events) in groups.items()
        for n in range(size)
    ]
    df = create_local_df(spark, rows, "x int, egg_week0 int")
    model = fit_boosted_trees(df, BoostingParams(trees=3, rows_per_tree=1.0), ["x"])
    scores = dict(model.score(df).select("x", "probability").distinct().collect())
    for x, (size, events) in groups.items():
        log_odds, probability = 0.0, 0.5
        for _ in range(3):
            log_odds += (
                0.5 * (events / size - probability) / (probability * (1 - probability))
            )
            probability = 1 / (1 + math.exp(-log_odds))
        assert scores[x] == pytest.approx(probability)


def test_tree_subsampling_requires_key_columns(spark):
    df = create_local_df(spark, [(0, 1)], "x int, egg_week0 int")
    with pytest.raises(ValueError, match="missing columns"):
        fit_boosted_trees(df, predictors=["x"])


def test_tree_subsampling_depends_on_seed_but_not_partitioning(data):
    def fit_and_score(df, **params):
        model = fit_boosted_trees(df, BoostingParams(**params), slow.LAGS)
        return [
            score
            for _, score in collect_sorted_rows(
                model.score(df), "row_id", "probability"
            )
        ]

    panel_df = data.table("household_weeks")
    assert (
        fit_and_score(panel_df.repartition(5))
        == pytest.approx(fit_and_score(panel_df))
        != fit_and_score(panel_df, seed=1)
    )


def test_kernel_estimates_are_exact_across_tile_boundaries(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.integers(-700, 700, (900, 2)), columns=["x", "y"])
    pdf = pdf.assign(egg_week0=rng.integers(0, 2, len(pdf)), row=pdf.index)
    train_pdf = pdf[:600]
    test_pdf = pdf[600:]
    bandwidths = {"x": 40, "y": 90}
    dfs = spark.createDataFrame(train_pdf), spark.createDataFrame(test_pdf)
    actual = [
        value
        for _, value in collect_sorted_rows(
            add_kernel_estimates(*dfs, bandwidths), "row", "estimate"
        )
    ]
    weights = slow.kernel_weights(test_pdf, train_pdf, bandwidths)
    exact = weights @ train_pdf.egg_week0.to_numpy() / weights.sum(axis=1)
    assert actual == pytest.approx(np.where(exact < 1e-6, 0, exact), abs=1e-12)
