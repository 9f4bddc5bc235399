"""Tests for panel construction against hand-computed results and a pure-Python reference."""

import random
from collections import Counter
from dataclasses import replace
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import collect_sorted_rows
from tillcast.frames import create_local_df
from tillcast.operators import panel
from tillcast.operators.calendar import FIXED_WEEKS, SLIDING_WEEKS, Calendar, PanelSpec
from tillcast.schema import FLAGS, LAGS

BASE_SCHEMA = (
    "household_key bigint, basket_id bigint, day_no int, commodity_desc string"
)
SCHEMA = f"line_id bigint, {BASE_SCHEMA}, net_spend_amt double, loy_card_disc double, marital string"

# A 37-day log yields the weeks ending on days 37 and 30. Days 9/10 and 30/31 straddle window boundaries.
LINES = [
    (1, 1, 100, 1, "EGGS", 2.0, 0.0, None),
    (2, 1, 101, 9, "EGGS", 2.0, -0.5, "B"),
    (3, 1, 101, 9, "MILK", 3.0, -1.0, "A"),
    (4, 1, 102, 31, "EGGS", 2.0, 0.0, "A"),
    (5, 1, 102, 31, "EGGS", 2.0, 0.0, "A"),
    (6, 1, 103, 37, "BREAD", 5.0, -0.5, "A"),
    (7, 2, 200, 10, "EGGS", 2.5, 0.0, None),
    (8, 2, 201, 30, "EGGS", 2.5, -1.0, None),
    (9, 3, 300, 17, "MILK", 4.0, None, "U"),
    (10, 3, 300, 17, None, 6.0, None, "U"),
    (11, 4, 400, 2, "EGGS", 1.0, 0.0, None),
    (12, 4, 400, 2, "MILK", 7.0, -2.0, None),
]
EXPECTED_FLAGS = {
    (1, 37): (1, 0, 0, 0),
    (1, 30): (0, 0, 0, 1),
    (2, 37): (0, 1, 0, 1),
    (2, 30): (1, 0, 1, 0),
    (3, 37): (0, 0, 0, 0),
    (3, 30): (0, 0, 0, 0),
    (4, 37): (0, 0, 0, 0),
    (4, 30): (0, 0, 0, 0),
}


@pytest.fixture
def lines(spark):
    return create_local_df(spark, LINES, SCHEMA)


def collect_flags(panel_df):
    return {
        row[:2]: row[2:]
        for row in collect_sorted_rows(panel_df, "household_key", "week_of", *FLAGS)
    }


@pytest.mark.parametrize("spec", [FIXED_WEEKS, SLIDING_WEEKS], ids=["fixed", "sliding"])
def test_window_bounds_are_inclusive(lines, spec):
    assert collect_flags(panel.lag_panel(lines, spec)) == EXPECTED_FLAGS


def test_only_sliding_windows_shift_when_last_day_of_week_has_no_sales(lines):
    without_day_30_df = lines.replace(30, 29, "day_no")
    assert (
        collect_flags(panel.lag_panel(without_day_30_df, FIXED_WEEKS)) == EXPECTED_FLAGS
    )
    shifted_flags = {(1, 30): (0, 0, 1, 0), (4, 30): (0, 0, 0, 1)}
    assert (
        collect_flags(panel.lag_panel(without_day_30_df, SLIDING_WEEKS))
        == EXPECTED_FLAGS | shifted_flags
    )


def test_log_under_four_weeks_returns_empty_panel_with_full_schema(lines):
    short_panel_df = panel.lag_panel(panel.filter_log_as_of(lines, 17))
    assert short_panel_df.dtypes == panel.lag_panel(lines).dtypes
    assert short_panel_df.isEmpty()


def test_point_in_time_panel_does_not_leak_future_data(lines):
    as_of_df = panel.lag_panel(panel.filter_log_as_of(lines, 30))
    assert collect_flags(as_of_df) == {
        key: flags for key, flags in EXPECTED_FLAGS.items() if key[1] == 30
    }
    assert collect_sorted_rows(as_of_df, "household_key", "line_count")[0] == (1, 3)


def test_lines_and_baskets_are_counted_separately(lines):
    latest_df = panel.get_period_snapshot(panel.lag_panel(lines, count_baskets=True))
    counts = collect_sorted_rows(
        latest_df, "household_key", "line_count", "basket_count"
    )
    assert counts == [(1, 6, 4), (2, 2, 2), (3, 2, 1), (4, 2, 1)]


def test_enriched_panel_handles_nulls_and_egg_only_baskets(lines):
    snapshot_df = panel.get_period_snapshot(
        panel.enriched_panel(lines, attributes=["marital"]), period=30
    )
    columns = (
        "household_key",
        "week_label",
        "marital",
        "avg_basket_discount",
        "avg_basket_spend",
    )
    assert collect_sorted_rows(snapshot_df, *columns) == [
        (1, "Week of 30", "B", -0.5, 4.0),
        (2, "Week of 30", None, -0.5, None),
        (3, "Week of 30", "U", 0.0, 10.0),
        (4, "Week of 30", None, -2.0, 7.0),
    ]


def test_roll_forward_shifts_label_to_first_lag(lines):
    rolled_df = panel.roll_forward(panel.get_period_snapshot(panel.lag_panel(lines)))
    assert "egg_week0" not in rolled_df.columns
    next_week_rows = collect_sorted_rows(
        rolled_df, "household_key", "forecast_week", *LAGS
    )
    assert next_week_rows[:2] == [(1, 44, 1, 0, 0), (2, 44, 0, 1, 0)]


def test_supports_string_keys_and_custom_column_names(lines):
    renamed_df = lines.selectExpr(
        "'card ' || household_key AS card", "* EXCEPT (household_key)"
    )
    spec = replace(
        FIXED_WEEKS, entity="card", target="MILK", flag_prefix="milk", lags=4
    )
    rows = collect_sorted_rows(
        panel.lag_panel(renamed_df, spec).filter("milk2 + milk4 > 0"),
        "card",
        *spec.flags,
    )
    assert rows == [("card 1", 0, 0, 0, 0, 1), ("card 3", 0, 0, 1, 0, 0)]


def test_error_lists_all_missing_columns(lines):
    with pytest.raises(ValueError, match="missing columns: basket_id, day_no"):
        panel.lag_panel(lines.drop("day_no", "basket_id"))


def test_outlier_day_raises_instead_of_exploding_row_count(lines):
    with pytest.raises(ValueError, match="check its days"):
        panel.lag_panel(lines.replace(37, 2_000_000_000, "day_no"))


def build_reference_panel(rows, spec):
    days = [day for _, _, day, _ in rows if day is not None]
    if not days:
        return
    for period_offset in range(
        (max(days) - min(days) + 1) // spec.period_days - spec.lags
    ):
        period = max(days) - period_offset * spec.period_days
        anchor = max(day for day in days if day <= period) if spec.sliding else period
        for household in {row[0] for row in rows} - {None}:
            household_rows = [row for row in rows if row[0] == household]
            purchase_days = [
                day
                for _, _, day, item in household_rows
                if item == "EGGS" and day is not None
            ]
            purchase_lags = {
                (anchor - day) // spec.period_days for day in purchase_days
            }
            line_count = sum(basket is not None for _, basket, _, _ in household_rows)
            yield household, line_count, period, *(
                int(lag in purchase_lags) for lag in range(spec.lags + 1)
            )


random_lines = st.tuples(
    st.sampled_from([1, 2, None]),
    st.sampled_from([7, None]),
    st.integers(-120, 120) | st.sampled_from([-120, 120, None]),
    st.sampled_from(["EGGS", "eggs", None]),
)
random_specs = st.builds(
    PanelSpec,
    period_days=st.integers(1, 4),
    lags=st.integers(0, 5),
    sliding=st.booleans(),
)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(random_lines, min_size=20, max_size=60), spec=random_specs)
def test_lag_panel_matches_reference_for_any_period_length_and_lag_depth(
    spark, rows, spec
):
    actual = panel.lag_panel(create_local_df(spark, rows, BASE_SCHEMA), spec)
    assert collect_sorted_rows(actual) == sorted(build_reference_panel(rows, spec))


@pytest.mark.parametrize("n_periods", [1, 61, 62, 64, 65, 130])
def test_count_periods_matches_reference_across_bitmap_word_boundaries(
    spark, n_periods
):
    rng = random.Random(n_periods)
    spec = PanelSpec(period_days=1)
    rows = [
        (1, 7, day, rng.choice(["EGGS", "MILK"]))
        for day in range(n_periods + spec.lags)
    ]
    lines = create_local_df(spark, rows, BASE_SCHEMA)
    calendar = Calendar.of_log(lines, spec)
    patterns = list(product((0, 1), repeat=4))
    count_exprs = (
        calendar.count_periods(dict(enumerate(pattern))) for pattern in patterns
    )
    actual = (
        panel.build_purchase_histories(lines, calendar).select(*count_exprs).first()
    )
    expected = Counter(row[3:] for row in build_reference_panel(rows, spec))
    assert list(actual) == [expected[pattern] for pattern in patterns]
