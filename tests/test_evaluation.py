"""Tests for metrics and scalar functions, using inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillcast.frames import create_local_df
from tillcast.functions.identity import fingerprint
from tillcast.functions.numeric import classify, logistic, round_to_significant_digits
from tillcast.operators.evaluation import unpivot_confusion_matrix, evaluate

SCORED_ROWS = [(0.1, 0), (0.5, 1), (0.2, 1), (0.9, 1), (None, 0)]


def compute_metrics(spark, rows):
    return evaluate(
        create_local_df(spark, rows, "probability double, egg_week0 int"), []
    )


def apply_column_function(spark, function, values):
    df = create_local_df(spark, list(enumerate(values)), "position int, x double")
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("position", function(F.col("x")))
        )
    ]


def test_unscored_row_counts_as_incorrect_and_makes_strict_brier_null(spark):
    metrics = compute_metrics(spark, SCORED_ROWS).first()
    assert (metrics.n_rows, metrics.n_scored, metrics.accuracy, metrics.brier) == (
        5,
        4,
        0.6,
        None,
    )
    assert metrics.brier_scored == pytest.approx(0.2275)
    assert compute_metrics(spark, SCORED_ROWS[:4]).first().brier == pytest.approx(
        0.2275
    )


def test_confusion_matrix_includes_zero_count_cell(spark):
    cells = unpivot_confusion_matrix(compute_metrics(spark, SCORED_ROWS), [])
    assert collect_sorted_rows(cells) == [(0, 0, 1), (0, 1, 1), (1, 0, 0), (1, 1, 2)]


def test_empty_input_returns_null_metrics(spark):
    metrics = compute_metrics(spark, []).first()
    assert (metrics.n_rows, metrics.accuracy, metrics.brier) == (0, None, None)


def test_classify_uses_inclusive_threshold_and_preserves_nulls(spark):
    assert apply_column_function(spark, classify, [0.4999, 0.5, None]) == [0, 1, None]


def test_logistic_saturates_at_extreme_log_odds(spark):
    assert apply_column_function(spark, logistic, [-1e308, 0.0, 1e308]) == [
        0.0,
        0.5,
        1.0,
    ]


def test_significant_digits_round_half_to_even(spark):
    cases = {
        0.0: 0.0,
        0.8825: 0.882,
        0.8835: 0.884,
        0.99951: 1.0,
        -12350.0: -12400.0,
        None: None,
    }
    assert apply_column_function(
        spark, lambda x: round_to_significant_digits(x, 3), cases
    ) == list(cases.values())


def test_fingerprint_distinguishes_null_positions_and_field_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = create_local_df(spark, rows * 2, "x string, y string")
    assert df.select(*fingerprint(["x", "y"])).distinct().count() == len(rows)
