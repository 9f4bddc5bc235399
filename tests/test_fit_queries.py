"""Compare the queries that fit models on the panel against row-level reference fits."""

import re
from functools import cache, cached_property
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests import brute_force as slow
from tests.brute_force import (
    CATEGORICAL_COLUMNS,
    FINAL_TERMS,
    LABEL,
    LAGS,
    NUMERIC_COLUMNS,
    accuracy,
    brier,
    records,
)
from tests.support import assert_same_rows

TOLERANCE = 1e-6


class ReferenceFits:
    """A dataset's panel and the cached brute-force reference fits shared across tests."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.panel = pd.read_parquet(f"{data_dir}/household_weeks.parquet")
        self.train, self.test = slow.split(self.panel)

    @cached_property
    def final(self):
        return slow.fit(self.train, FINAL_TERMS)

    @cached_property
    def plain(self):
        return slow.select_stepwise(
            self.train[self.train.marital_status_code.isna()], NUMERIC_COLUMNS
        )

    @cached_property
    def demographic(self):
        return slow.select_stepwise(self.train, NUMERIC_COLUMNS + CATEGORICAL_COLUMNS)

    @cached_property
    def pooled(self):
        return slow.fit(self.train, self.plain[1].terms)

    @cached_property
    def segmented(self):
        is_plain = self.test.marital_status_code.isna()
        scores = self.plain[1].predict(self.test), self.demographic[1].predict(
            self.test
        )
        return self.test.assign(
            cohort=np.where(is_plain, "plain", "demographic"),
            p=np.where(is_plain, *scores),
        )

    @cached_property
    def formulas(self):
        formulas_df = pd.read_parquet(f"{self.data_dir}/model_formulas.parquet")
        term_pattern = "|".join(
            [*NUMERIC_COLUMNS, *(rf"factor\({name}\)" for name in CATEGORICAL_COLUMNS)]
        )
        formulas = {}
        for name, text in records(formulas_df, "model_name", "formula_text"):
            text = re.sub(r"\s", "", text or "")
            is_valid = re.fullmatch(
                rf"egg_week0~({term_pattern})(\+({term_pattern}))*", text
            )
            formulas[name] = (
                [c for c in NUMERIC_COLUMNS + CATEGORICAL_COLUMNS if c in text]
                if is_valid
                else None
            )
        return formulas


get_reference_fits = cache(ReferenceFits)


@pytest.fixture(params=["small", "messy"])
def data(folder_named, request):
    return folder_named(request.param)


@pytest.fixture
def expected(data):
    return get_reference_fits(data.path)


@pytest.fixture
def check(data):
    return lambda query_name, expected_rows: assert_same_rows(
        data.result(query_name).rows, expected_rows, TOLERANCE
    )


def test_train_from_formula(check, expected):
    fit = slow.fit(expected.panel, expected.formulas["final"])
    check("train_from_formula", [(*pair, fit.n_rows) for pair in fit.estimates.items()])


def test_train_all_formulas(check, expected):
    rows = []
    for name, terms in expected.formulas.items():
        if terms is None:
            rows.append((name, "invalid", None, None, None, None))
        else:
            fit = slow.fit(expected.panel, terms)
            rows.append(
                (name, "fitted", fit.n_rows, len(fit.errors), fit.deviance, fit.aic)
            )
    check("train_all_formulas", rows)


def test_holdout_evaluation(check, expected):
    rows = []
    for split_name, split_df in {
        "train": expected.train,
        "test": expected.test,
    }.items():
        p = expected.final.predict(split_df)
        counts = (
            split_df.household_key.nunique(),
            len(split_df),
            len(split_df.dropna(subset=[LABEL, *FINAL_TERMS])),
        )
        rows.append((split_name, *counts, accuracy(p, split_df), brier(p, split_df)))
    check("holdout_evaluation", rows)


def test_final_coefficient_table(check, expected):
    fit = expected.final
    rows = [
        (
            term,
            estimate,
            fit.errors[term],
            estimate / fit.errors[term],
            np.exp(estimate),
        )
        for term, estimate in fit.estimates.items()
    ]
    check("final_coefficient_table", rows)


def test_fit_demographic_model(data, expected):
    fit = slow.fit(expected.panel, NUMERIC_COLUMNS + CATEGORICAL_COLUMNS)
    actual_rows = data.result("fit_demographic_model").rows
    assert [row[:2] for row in actual_rows] == [
        (t, e is None) for t, e in fit.estimates.items()
    ]
    stable_terms = [term for term, std_error in fit.errors.items() if std_error < 100]
    assert set(NUMERIC_COLUMNS) <= set(stable_terms)
    assert_same_rows(
        [(row.term, row.estimate) for row in actual_rows if row.term in stable_terms],
        [(term, fit.estimates[term]) for term in stable_terms],
        TOLERANCE,
    )


def test_stepwise_plain_cohort(check, expected):
    check("stepwise_plain_cohort", expected.plain[0])


def test_stepwise_demographic_cohort(check, expected):
    check("stepwise_demographic_cohort", expected.demographic[0])


def test_pooled_refit(check, expected):
    cohort_estimates = expected.plain[1].estimates
    pooled_estimates = expected.pooled.estimates
    check(
        "pooled_refit",
        [
            (term, cohort_estimates[term], pooled_estimates[term])
            for term in cohort_estimates
        ],
    )


def test_submission_forecast(check, expected):
    next_week_df = slow.roll_panel_forward(expected.panel)
    scored = next_week_df.assign(p=expected.pooled.predict(next_week_df))
    check("submission_forecast", records(scored, "row_id", "household_key", "p"))


def test_segmented_scores(check, expected):
    rows = records(expected.segmented, "row_id", "household_key", "cohort", "p")
    check("segmented_scores", rows)


def test_segmented_vs_pooled_accuracy(check, expected):
    test = expected.segmented
    pooled = test.assign(p=expected.pooled.predict(test))
    groups = [*test.groupby("cohort"), ("segmented", test), ("pooled", pooled)]
    rows = [(name, len(group), accuracy(group.p, group)) for name, group in groups]
    check("segmented_vs_pooled_accuracy", rows)


def test_extra_lag_comparison(check, expected):
    panel, rows = expected.panel, []
    initial_terms = [term for term in NUMERIC_COLUMNS if term != "egg_week3"]
    for name, terms in {"initial": initial_terms, "appended": NUMERIC_COLUMNS}.items():
        p = slow.fit(panel, terms).predict(panel)
        mask_pairs = product(
            [p >= 0.5, p < 0.5], [panel[LABEL] == 1, panel[LABEL] == 0]
        )
        confusion_counts = [
            int((predicted & actual).sum()) for predicted, actual in mask_pairs
        ]
        rows.append((name, *confusion_counts, 100 * accuracy(p, panel)))
    check("extra_lag_comparison", [(*row, row[-1] - rows[0][-1]) for row in rows])


def test_demographic_gain_comparison(check, expected):
    eval_df = expected.panel.dropna(subset="marital_status_code")
    rows = []
    for name, terms in {
        "appended": NUMERIC_COLUMNS,
        "demographic": NUMERIC_COLUMNS + CATEGORICAL_COLUMNS,
    }.items():
        p = slow.fit(expected.panel, terms).predict(eval_df)
        n_scored = len(eval_df.dropna(subset=[LABEL, *terms]))
        rows.append((name, len(eval_df), n_scored, accuracy(p, eval_df)))
    check("demographic_gain_comparison", rows)


def test_grouped_cross_validation(check, expected):
    panel, rows = expected.panel, []
    sorted_keys = slow.sort_keys_by_hash(panel.household_key)
    for fold in range(5):
        is_held_out = panel.household_key.isin(sorted_keys[fold::5])
        test = panel[is_held_out]
        p = slow.fit(panel[~is_held_out], FINAL_TERMS).predict(test)
        rows.append(
            (
                fold,
                len(sorted_keys[fold::5]),
                len(test),
                accuracy(p, test),
                brier(p, test),
            )
        )
    check("grouped_cross_validation", rows)


def test_rolling_refit_backtest(check, expected):
    panel = expected.panel.dropna(subset=[LABEL, *FINAL_TERMS])
    rows = []
    for week in sorted(set(panel.week_of))[4:]:
        train = panel[panel.week_of < week]
        test = panel[panel.week_of == week]
        p = slow.fit(train, FINAL_TERMS).predict(test)
        rows.append(
            (week, len(train), len(test), p.mean(), brier(p, test), accuracy(p, test))
        )
    check("rolling_refit_backtest", rows)


def make_bandwidths(lag_bandwidth, count_bandwidth):
    return dict.fromkeys(LAGS, lag_bandwidth) | {"line_count": count_bandwidth}


def compute_exact_kernel_scores(expected, bandwidths):
    train = expected.train.dropna(subset=[LABEL, *bandwidths])
    weights = slow.kernel_weights(expected.test, train, bandwidths)
    total_weight = weights.sum(axis=1)
    weighted_mean = (
        weights
        @ train[LABEL].to_numpy()
        / np.where(total_weight >= 1e-6, total_weight, np.nan)
    )
    return expected.test.assign(
        total=total_weight, exact=np.where(weighted_mean < 1e-6, 0.0, weighted_mean)
    )


def test_kernel_regression(data, expected):
    exact = compute_exact_kernel_scores(expected, make_bandwidths(0.4, 30))
    rows = records(exact, "row_id", "household_key", "exact")
    assert_same_rows(data.result("kernel_regression").rows, rows, 1e-12)


def test_approx_kernel_regression(data, expected):
    estimates = data.result("approx_kernel_regression").to_pandas()
    exact = compute_exact_kernel_scores(
        expected, make_bandwidths(0.4, 30) | {"avg_basket_spend": 10}
    )
    joined = exact.merge(estimates, on="row_id", validate="one_to_one")
    assert len(joined) == len(exact) == len(estimates)
    dense = joined[joined.total >= 20]
    assert len(dense) > len(joined) / 4
    assert ((dense.estimate - dense.exact).abs() < 0.001).all()
    assert joined.estimate[joined.total.isna()].isna().all()
    assert joined.estimate.dropna().between(0, 1).all()


def leave_one_out_errors(expected):
    train = expected.train.dropna(subset=[LABEL, *FINAL_TERMS])
    labels, errors = train[LABEL].to_numpy(), {}
    for bandwidths in product([0.3, 0.6], [10, 30, 100, 300]):
        weights = slow.kernel_weights(train, train, make_bandwidths(*bandwidths))
        np.fill_diagonal(weights, 0)
        total_weight = weights.sum(axis=1)
        estimate = np.where(
            total_weight < 1e-6,
            labels.mean(),
            weights @ labels / np.maximum(total_weight, 1e-9),
        )
        errors[bandwidths] = np.mean((estimate - labels) ** 2)
    return errors


def test_kernel_bandwidth_search(check, expected):
    errors = leave_one_out_errors(expected)
    best = min(errors, key=errors.get)
    check(
        "kernel_bandwidth_search",
        [(*bandwidths, mse, bandwidths == best) for bandwidths, mse in errors.items()],
    )


def test_kernel_vs_logistic(check, expected):
    errors = leave_one_out_errors(expected)
    test = compute_exact_kernel_scores(
        expected, make_bandwidths(*min(errors, key=errors.get))
    )
    rows = [
        (
            name,
            len(test),
            int((p + test[LABEL]).count()),
            accuracy(p, test),
            brier(p, test),
        )
        for name, p in {
            "kernel": test.exact,
            "logistic": expected.final.predict(test),
        }.items()
    ]
    check("kernel_vs_logistic", rows)


def area_under_roc(scores, labels):
    n_positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (
        (rank_sum - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (len(labels) - n_positives)
    )


def with_tree_scores(data, expected):
    scores = data.result("boosted_trees_scores").to_pandas()
    test = expected.test.merge(scores, on="row_id", validate="one_to_one")
    assert len(test) == len(expected.test) == len(scores)
    return test


def test_boosted_trees_scores_cover_every_row_and_depend_only_on_features(
    data, expected
):
    test = with_tree_scores(data, expected)
    assert test.probability.between(0, 1, inclusive="neither").all()
    assert (test.predicted_class == (test.probability >= 0.5)).all()
    assert (
        test.groupby(NUMERIC_COLUMNS, dropna=False).probability.nunique() == 1
    ).all()


@pytest.mark.parametrize("data", ["medium"], indirect=True)
def test_boosted_trees_auc_is_comparable_to_logistic_regression(data, expected):
    test = with_tree_scores(data, expected).dropna(subset=[LABEL, *NUMERIC_COLUMNS])
    logistic_auc = area_under_roc(
        slow.fit(expected.train, NUMERIC_COLUMNS).predict(test), test[LABEL]
    )
    assert area_under_roc(test.probability, test[LABEL]) > logistic_auc - 0.03


@pytest.mark.parametrize("data", ["medium", "messy"], indirect=True)
def test_trees_vs_logistic(data, expected):
    test = with_tree_scores(data, expected)
    (row,) = data.result("trees_vs_logistic").rows
    assert row.n_test == len(test)
    assert row.baseline_accuracy == round((test[LABEL] == 0).mean(), 3)
    assert row.logistic_accuracy == round(
        accuracy(expected.final.predict(test), test), 3
    )
    assert row.trees_accuracy == round(accuracy(test.probability, test), 3)
    assert row.trees_accuracy >= row.baseline_accuracy - 0.02 or len(test) < 5_000


def test_model_selection_report_matches_individual_query_metrics(data, expected):
    report = data.result("model_selection_report").rows
    metrics = {(row.section, row.item, row.measure): row.value for row in report}
    assert len(metrics) == len(report)
    step_no, move, term, aic, _ = expected.demographic[0][-1]
    segmented_accuracy = accuracy(expected.segmented.p, expected.segmented)
    expected_metrics = {
        ("class_balance", "egg_week0=1", "n_rows"): (expected.panel[LABEL] == 1).sum(),
        (
            "demographic_selection",
            f"step_no={step_no}, move={move}, term={term}",
            "aic",
        ): aic,
        ("segmented_vs_pooled", "model_name=segmented", "accuracy"): segmented_accuracy,
        ("trees_vs_logistic", "", "n_test"): len(expected.test),
        ("coefficients", "model=final, term=egg_week2", "estimate"): (
            expected.final.estimates["egg_week2"]
        ),
    }
    assert {key: metrics[key] for key in expected_metrics} == pytest.approx(
        expected_metrics
    )


def test_train_and_score_text_factors(data, expected):
    terms = [*FINAL_TERMS, "age_desc", "homeowner_desc", "household_size_desc"]
    scores = slow.fit(expected.train, terms).predict(expected.test)
    conditions = [expected.test[terms].isna().any(axis=1), scores.isna()]
    status = np.select(conditions, ["incomplete", "unseen_level"], "scored")
    scored = expected.test.assign(status=status, p=scores)
    rows = records(scored, "row_id", "household_key", "status", "p")
    assert_same_rows(data.result("train_and_score_text_factors").rows, rows, TOLERANCE)


def test_purchase_rate_levers(data, expected):
    next_week_df = slow.roll_panel_forward(expected.panel).sort_values("row_id")
    deduped_df = next_week_df.drop_duplicates("household_key", keep="last").dropna(
        subset=FINAL_TERMS
    )
    rows = []
    for term in FINAL_TERMS:
        baseline = 0 if term in LAGS else deduped_df[term]
        rates = [
            expected.final.predict(deduped_df.assign(**{term: baseline + delta})).mean()
            for delta in (0, 1)
        ]
        rows.append((term, len(deduped_df), *rates, rates[1] - rates[0]))
    assert_same_rows(data.result("purchase_rate_levers").rows, rows, TOLERANCE)
