"""Tests that compare query results on small synthetic inputs with hand-computed values."""

from math import exp, log, sqrt

import pytest

from tests import messy_tables
from tests.support import QUERIES, assert_same_rows
from tillcast.schema import DEMOGRAPHICS, NUMERIC_PREDICTORS

# Predicts exactly 0.5 if there was a purchase in the previous week, and 0.25 otherwise.
TWO_SCORE_MODEL = {"model_name": "final", "intercept": -log(3), "egg_week1": log(3)}
CONSTANT_MODEL = {"model_name": "flat", "intercept": 0.0, "egg_week1": 0.0}


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def lines(columns, *values):
    return [
        {"line_id": line_id, **row}
        for line_id, row in enumerate(rows(columns, *values))
    ]


def panel(columns, *values):
    defaults = {"household_key": 1, "week_of": 704}
    return [
        {"row_id": row_id, **defaults, **row}
        for row_id, row in enumerate(rows(columns, *values))
    ]


def export(file_id, *texts):
    return rows(
        "file_id line_no line_text", *((file_id, *line) for line in enumerate(texts, 1))
    )


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables, leaving all other tables empty."""

    def run_query(query_name, **tables):
        data_dir = messy_tables.write(
            dict.fromkeys(messy_tables.SCHEMAS, []) | tables, tmp_path
        )
        return QUERIES[query_name](spark, data_dir).collect()

    return run_query


# 5 rows score 0.5 (3 purchases), 15 score 0.25 (3 purchases), and 2 have a null feature or label.
RANKED_PANEL = panel(
    "egg_week1 egg_week0",
    *([(1, 1), (0, 1)] * 3 + [(1, 0)] * 2 + [(0, 0)] * 12 + [(None, 1), (1, None)]),
)


def test_gains_prorate_ties_across_deciles(result):
    purchases = [1.2, 1.2, 0.8, *[0.4] * 7]
    cumulative_purchases = [1.2, 2.4, 3.2, 3.6, 4.0, 4.4, 4.8, 5.2, 5.6, 6.0]
    expected = [
        (
            "final",
            decile,
            2,
            positives,
            0.5 if decile < 3 else 0.25,
            positives / 2 / 0.3,
            cumulative / 6,
        )
        for decile, (positives, cumulative) in enumerate(
            zip(purchases, cumulative_purchases), 1
        )
    ]
    expected += [
        ("flat", decile, 2, 0.6, 0.5, 1.0, decile / 10) for decile in range(1, 11)
    ]
    gains = result(
        "campaign_gains",
        household_weeks=RANKED_PANEL,
        saved_models=[TWO_SCORE_MODEL, CONSTANT_MODEL],
    )
    assert_same_rows(gains, expected)


def test_auc_counts_ties_as_half(result):
    concordant_pairs = 3 * 12
    tied_pairs = 3 * 2 + 3 * 12
    assert_same_rows(
        result(
            "ranking_quality",
            household_weeks=RANKED_PANEL,
            saved_models=[TWO_SCORE_MODEL, CONSTANT_MODEL],
        ),
        [
            ("final", 20, 6, (concordant_pairs + tied_pairs / 2) / (6 * 14)),
            ("flat", 20, 6, 0.5),
        ],
    )


def test_calibration_bins_are_left_closed_and_last_bin_includes_one(result):
    saturated_model = {"model_name": "sure", "intercept": 900.0}
    assert_same_rows(
        result(
            "score_calibration",
            household_weeks=RANKED_PANEL,
            saved_models=[TWO_SCORE_MODEL, saturated_model],
        ),
        [
            ("final", 3, 15, 0.25, 0.2),
            ("final", 6, 5, 0.5, 0.6),
            ("sure", 10, 21, 1.0, 7 / 21),
        ],
    )


def test_score_equal_to_threshold_is_classified_as_positive(result):
    sweep = result(
        "threshold_sweep", household_weeks=RANKED_PANEL, saved_models=[TWO_SCORE_MODEL]
    )
    assert len(sweep) == 19
    assert_same_rows(
        [row for row in sweep if row.threshold_pct in (20, 50, 55)],
        [
            ("final", 20, 6, 14, 0, 0, 6 / 22, 0.0),
            ("final", 50, 3, 2, 3, 12, 15 / 22, 0.5),
            ("final", 55, 0, 0, 6, 14, 14 / 22, 1.0),
        ],
    )


def test_backtest_uses_latest_rows_and_skips_gaps_and_nulls(result):
    panel_rows = panel(
        "household_key week_of egg_week0",
        *[(1, 690, 0), (1, 690, 1), (1, 697, 1), (1, 704, None)],
        *[(2, 690, 0), (2, 697, 1), (3, 683, 1), (3, 697, None), (3, 704, 1)],
    )
    assert_same_rows(
        result(
            "forecast_backtest",
            household_weeks=panel_rows,
            saved_models=[TWO_SCORE_MODEL],
        ),
        [(697, 2, 0.375, 1.0, (0.5**2 + 0.75**2) / 2, 0.5)],
    )


def test_cohort_routing_depends_only_on_marital_status(result):
    base_row = dict.fromkeys(NUMERIC_PREDICTORS, 1) | dict.fromkeys(DEMOGRAPHICS, "A")
    overrides = [
        {},
        {"age_desc": "a"},
        {"age_desc": "a", "line_count": None},
        {"marital_status_code": None},
        {"marital_status_code": None, "egg_week1": None},
    ]
    weights = rows(
        "term weight",
        ("egg_week2", log(4)),
        *((f"{name}=A", 0.0) for name in DEMOGRAPHICS),
    )
    assert_same_rows(
        result(
            "routed_cohort_scores",
            household_weeks=[
                {"row_id": i} | base_row | override
                for i, override in enumerate(overrides)
            ],
            saved_models=[TWO_SCORE_MODEL],
            demographic_weights=weights,
        ),
        [
            (0, "demographic", "scored", 0.8),
            (1, "demographic", "unseen_level", None),
            (2, "demographic", "incomplete", None),
            (3, "plain", "scored", 0.5),
            (4, "plain", "incomplete", None),
        ],
    )


MISPREDICTION_TABLES = {
    "saved_models": [
        {"model_name": "initial", "intercept": -4.0, "line_count": 0.0625}
    ],
    # The fifth row scores exactly 0.5 and the sixth has label 0, leaving four false negatives.
    "household_weeks": panel(
        "egg_week0 line_count avg_basket_spend",
        *[
            (1, 0, 5.0),
            (1, 2, None),
            (1, 60, 5.0),
            (1, 60, 5.0),
            (1, 64, 9.0),
            (0, 30, 9.0),
        ],
    ),
}


def test_false_negative_score_histogram_has_30_bins_from_min_to_max(result):
    min_score = 1 / (1 + exp(4))
    max_score = 1 / (1 + exp(0.25))
    edges = [min_score + (max_score - min_score) * i / 30 for i in range(31)]
    expected = [
        (i, edges[i - 1], edges[i], {1: 2, 30: 2}.get(i, 0)) for i in range(1, 31)
    ]
    assert_same_rows(
        result("false_negative_score_histogram", **MISPREDICTION_TABLES), expected
    )


def test_feature_histograms_use_one_bin_for_constants_and_skip_null_features(result):
    counts = {1: 1, 2: 1, 30: 2}
    expected = [
        ("line_count", i, 2 * i - 2, 2 * i, counts.get(i, 0)) for i in range(1, 31)
    ]
    expected = [
        (name, i, float(lower), float(upper), count)
        for name, i, lower, upper, count in expected
    ]
    expected.append(("avg_basket_spend", 1, 5.0, 5.0, 3))
    assert_same_rows(
        result("false_negative_feature_histograms", **MISPREDICTION_TABLES), expected
    )


def test_log_audit_counts_each_data_quality_issue(result):
    dirty_lines = lines(
        "household_key basket_id day_no commodity_desc age_desc",
        (1, 10, 600, "EGGS", None),
        (1, 10, 600, "EGGS", None),
        (1, 11, 599, " eggs ", "old"),
        (1, 11, 600, "EGGS\t", "Old"),
        (2, 11, None, "ＥＧＧＳ", "young"),
        (None, 11, 500, None, "old"),
        (None, None, 400, "Eggs", "young"),
    )
    assert dict(result("purchase_log_audit", purchase_lines=dirty_lines)) == {
        "null_household": 2,
        "null_basket": 1,
        "null_day": 1,
        "egg_lookalike": 2,
        "repeated": 1,
        "late": 1,
        "shared_basket": 4,
        "demographic_conflict": 1,
    }


def test_panel_audit_checks_latest_row_per_household_week(result):
    panel_rows = panel(
        "household_key week_of egg_week0 egg_week1 egg_week2 egg_week3",
        *[(1, 690, None, 0, 0, 0), (1, 690, 1, 0, 0, 0)],
        *[(1, 697, 0, 1, 0, 0), (1, 704, 0, 0, 1, 1)],
        *[(2, 690, 1, 0, 0, 0), (2, 704, 0, None, 0, 0)],
    )
    assert_same_rows(
        result("panel_consistency_audit", household_weeks=panel_rows),
        [
            (1, 690, "repeated"),
            (2, 697, "missing"),
            (2, 704, "null_flag"),
            (2, 704, "lag_mismatch"),
        ],
    )


def test_csv_validation_assigns_each_line_to_first_matching_category(result):
    padding = "," * 12
    texts = [
        "",
        None,
        " ",
        f"x,1,1{padding},",
        f'"1,1,1{padding}',
        f"1,1,{2**31}{padding}",
        f" 1,1,1{padding}",
    ]
    csv_rows = export(1, "header", *texts, f'"1",NA,{2**31 - 1}{padding}') + export(
        2, "header"
    )
    expected = [(1, 8, 2, 3, 2, 1), (2, 0, 0, 0, 0, 0)]
    assert_same_rows(result("csv_file_validation", purchase_csv=csv_rows), expected)


def test_schema_inference_picks_narrowest_compatible_type(result):
    padding = "," * 10
    csv_rows = export(
        1,
        "header",
        f'"1",{2**63},1.5,1e3,NA{padding}',
        f'-2,1,NaN,1,""{padding}',
        "x,y",
    )
    inferred = {
        row[1]: row[2:] for row in result("csv_schema_inference", purchase_csv=csv_rows)
    }
    assert len(inferred) == 15
    assert {
        name: profile
        for name, profile in inferred.items()
        if profile != ("empty", 0, 2)
    } == {
        "household_key": ("bigint", 2, 0),
        "basket_id": ("double", 2, 0),
        "day_no": ("double", 1, 1),
        "product_id": ("string", 2, 0),
    }


def test_repurchase_gaps_are_rounded_up_to_weeks(result):
    purchases = [(1, "TEA", day) for day in (1, 1, 8, 16, None)] + [
        (2, "TEA", 3),
        (2, "TEA", 4),
    ]
    ignored_purchases = [
        (2, "tea", 30),
        (None, "TEA", 1),
        (None, "TEA", 50),
        (1, None, 1),
        (1, None, 2),
    ]
    log_lines = lines(
        "household_key commodity_desc day_no", *purchases, *ignored_purchases
    )
    expected = [("TEA", 1, 2, 2 / 3), ("TEA", 2, 1, 1 / 3)]
    assert_same_rows(result("repurchase_gaps", purchase_lines=log_lines), expected)


def test_volatility_uses_28_day_window_and_skips_days_without_sales(result):
    log_lines = lines(
        "day_no basket_id",
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 3),
        (28, 3),
        (29, None),
        (None, 9),
    )
    assert_same_rows(
        result("daily_basket_volatility", purchase_lines=log_lines),
        [(1, 3, 1, 3.0, None), (28, 1, 2, 2.0, sqrt(2)), (29, 0, 2, 0.5, sqrt(0.5))],
    )


def test_transition_rates_include_zero_count_pairs(result):
    panel_rows = panel(
        "egg_week0 egg_week1 egg_week2",
        (1, 1, 0),
        (0, 1, None),
        (0, 0, None),
        (None, 0, 1),
    )
    expected_lag1 = [
        (1, 0, 0, 1, 1.0),
        (1, 0, 1, 0, 0.0),
        (1, 1, 0, 1, 0.5),
        (1, 1, 1, 1, 0.5),
    ]
    assert_same_rows(
        result("lag_transition_rates", household_weeks=panel_rows),
        [*expected_lag1, (2, 0, 1, 1, 1.0)],
    )


def test_commodity_lag_rates_include_non_purchasing_households(result):
    # Days 1-35 yield panel weeks ending on days 28 and 35. Tea is purchased in the weeks ending
    # on days 21 and 28.
    purchases = [
        (1, "TEA", 21),
        (1, "TEA", 22),
        (1, "TEA", 22),
        (2, None, 1),
        (None, "TEA", 35),
    ]
    log_lines = lines("household_key commodity_desc day_no", *purchases)
    assert_same_rows(
        result("commodity_lag_rates", purchase_lines=log_lines),
        [
            ("TEA", 1, 2, 2, 0.5, 0.0),
            ("TEA", 2, 1, 3, 0.0, 1 / 3),
            ("TEA", 3, 0, 4, None, 0.25),
        ],
    )


def test_point_in_time_features_exclude_label_week(result):
    log_lines = lines(
        "household_key basket_id day_no commodity_desc net_spend_amt loy_card_disc",
        (1, 1, 21, "EGGS", 9.0, -1.0),
        (1, 1, 22, None, 4.0, -2.0),
        (1, 2, 28, "TEA", None, None),
        (1, None, 1, "TEA", 50.0, -50.0),
        (1, 3, None, "EGGS", 50.0, -50.0),
        (2, 4, 35, "EGGS", 1.0, 0.0),
    )
    assert_same_rows(
        result("point_in_time_panel", purchase_lines=log_lines),
        [
            (1, 28, 0, 1, 0, 0, 1, -1.0, None),
            (1, 35, 0, 0, 1, 0, 3, -1.5, 2.0),
            (2, 28, 0, 0, 0, 0, 0, None, None),
            (2, 35, 1, 0, 0, 0, 0, None, None),
        ],
    )


def test_snapshots_align_to_last_sale_on_or_before_cutoff(result):
    log_lines = lines(
        "household_key basket_id day_no commodity_desc",
        *[
            (1, 1, 590, "EGGS"),
            (None, 2, 597, "TEA"),
            (1, None, 660, "EGGS"),
            (1, 3, 687, "eggs"),
        ],
    )
    assert_same_rows(
        result("stack_cutoff_snapshots", purchase_lines=log_lines),
        [
            (585, 1, None, 0, 0, 0, 0, 0),
            (600, 1, 597, 1, 0, 1, 0, 0),
            (660, 1, 660, 1, 1, 0, 0, 0),
            (704, 1, 687, 2, 0, 0, 0, 1),
        ],
    )


def test_valid_formula_on_empty_panel_has_zero_statistics(result):
    formulas = rows(
        "model_name formula_text", ("a", "egg_week0 ~ factor(age_desc)"), ("b", None)
    )
    assert_same_rows(
        result("train_all_formulas", model_formulas=formulas),
        [("a", "fitted", 0, 0, 0.0, 0.0), ("b", "invalid", None, None, None, None)],
    )


def test_opposite_sign_overflows_do_not_produce_nan_score(result):
    extreme_features = {"avg_basket_discount": -1e308, "avg_basket_spend": 1e308}
    model = {"model_name": "final", "intercept": 0.0} | dict.fromkeys(
        extreme_features, 10.0
    )
    (row,) = result(
        "score_panel_export",
        household_weeks=[RANKED_PANEL[0] | extreme_features],
        saved_models=[model],
    )
    assert row.predictions == 0.5
