"""Compare the log-to-forecast pipelines against reference fits on panels built in SQL."""

import pandas as pd
import pytest

from tests import brute_force as slow
from tests.brute_force import FINAL_TERMS, LABEL, LAGS, NUMERIC_COLUMNS, records
from tests.support import assert_same_rows
from tillcast.queries import households_sql, panels_sql, shared_sql

TOLERANCE = 1e-6

pytestmark = pytest.mark.parametrize("data", ["small", "messy"], indirect=True)


def check(data, query_name, expected_rows):
    assert_same_rows(data.result(query_name).rows, expected_rows, TOLERANCE)


def compute_reference_forecast(panel, select_terms=lambda train: FINAL_TERMS):
    train, _ = slow.split(panel)
    next_week_df = slow.roll_panel_forward(panel)
    is_train = next_week_df.household_key.isin(train.household_key)
    fit = slow.fit(train, select_terms(train))
    return next_week_df.assign(
        side=is_train.map({True: "train", False: "test"}),
        p=fit.predict(next_week_df),
        formula=f"{LABEL} ~ {' + '.join(fit.terms)}",
    )


def test_log_to_forecast(data):
    expected = compute_reference_forecast(data.sql(panels_sql.BUILD_LAG_PANEL).df())
    check(data, "log_to_forecast", records(expected, "household_key", "side", "p"))


def test_log_to_selected_forecast(data):
    expected = compute_reference_forecast(
        data.sql(panels_sql.BUILD_ENRICHED_PANEL).df(),
        lambda train: slow.select_stepwise(
            train[train.marital_status_code.isna()], NUMERIC_COLUMNS
        )[1].terms,
    ).eval("next_week = week_of + 7")
    rows = records(expected, "household_key", "side", "next_week", "p", "formula")
    check(data, "log_to_selected_forecast", rows)


def test_weekly_retrain_and_publish(data):
    sql = f"WITH merged AS {shared_sql.MERGED_LOG} FROM {shared_sql.lag_panel_sql('merged', 'week_of')}"
    expected = compute_reference_forecast(data.sql(sql).df()).eval(
        "next_week = week_of + 7"
    )
    rows = records(expected, "household_key", "side", "next_week", "p")
    check(data, "weekly_retrain_and_publish", rows)


def test_promo_part_forecast(data):
    panel = data.sql(panels_sql.order_panel_sql(period_days=7, lags=3)).df()
    panel.columns = ["household_key", "week_of", "line_count", LABEL, *LAGS]
    check(
        data,
        "promo_part_forecast",
        records(compute_reference_forecast(panel), "household_key", "p"),
    )


def test_past_forecast_check(data):
    history_sql = "(FROM purchase_lines WHERE day_no <= (SELECT max(day_no) - 7 FROM purchase_lines))"
    panel = data.sql(
        f"WITH past AS {history_sql} FROM {shared_sql.lag_panel_sql('past', 'last_sale')}"
    ).df()
    forecast_week = int(panel.week_of.max()) + 7
    egg_days = data.sql(f"FROM {shared_sql.egg_days('purchase_lines')}").df()
    buyers = egg_days[
        egg_days.day_no.between(forecast_week - 6, forecast_week)
    ].household_key.dropna()
    rows = []
    for split_name, split_df in compute_reference_forecast(panel).groupby("side"):
        split_df = split_df.assign(**{LABEL: split_df.household_key.isin(buyers)})
        metrics = slow.brier(split_df.p, split_df), slow.accuracy(split_df.p, split_df)
        rows.append(
            (
                split_name,
                forecast_week,
                len(split_df),
                split_df.p.mean(),
                split_df[LABEL].mean(),
                *metrics,
            )
        )
    check(data, "past_forecast_check", rows)


def compute_holdout_brier_scores(data, sql_by_variant):
    for variant, sql in sql_by_variant.items():
        train, test = slow.split(data.sql(sql).df())
        yield variant, len(test), slow.brier(
            slow.fit(train, FINAL_TERMS).predict(test), test
        )


def test_leakage_comparison(data):
    sql_by_variant = {
        "whole_log": panels_sql.CALENDAR_LAG_PANEL,
        "past_only": panels_sql.POINT_IN_TIME_PANEL,
    }
    check(
        data, "leakage_comparison", compute_holdout_brier_scores(data, sql_by_variant)
    )


def test_trip_count_comparison(data):
    trips_sql = f"""
        SELECT panel.* EXCLUDE (line_count), basket_count AS line_count
        FROM ({panels_sql.CALENDAR_LAG_PANEL}) AS panel
        JOIN ({households_sql.HOUSEHOLD_ACTIVITY}) USING (household_key)"""
    sql_by_variant = {
        "item_lines": panels_sql.CALENDAR_LAG_PANEL,
        "store_trips": trips_sql,
    }
    check(
        data,
        "trip_count_comparison",
        compute_holdout_brier_scores(data, sql_by_variant),
    )


def test_lag_depth_comparison(data):
    log_table = "purchase_lines"
    panel = data.sql(f"""
        SELECT household_key, line_count, week_of, {shared_sql.flags("week_of", lags=6)}
        FROM (FROM {shared_sql.households(log_table)}, {shared_sql.weeks(log_table, lags=6)})
        LEFT JOIN {shared_sql.egg_days(log_table)} AS bought USING (household_key)
        GROUP BY ALL""").df()
    lag_columns = [f"egg_week{lag}" for lag in range(1, 7)]
    fits = [slow.fit(panel, ["line_count", *lag_columns[:depth]]) for depth in range(7)]
    min_aic = min(fit.aic for fit in fits)
    rows = [
        (depth, len(panel), fit.deviance, fit.aic, fit.aic == min_aic)
        for depth, fit in enumerate(fits)
    ]
    check(data, "lag_depth_comparison", rows)


def fit_commodity_models(data):
    """Yield each eligible commodity with its dense panel and reference fit."""
    flags_sql = ", ".join(
        f"coalesce(bought_week{lag}, 0) AS egg_week{lag}" for lag in range(4)
    )
    dense_panel_sql = f"""
        SELECT commodity_desc, household_key, week_of, line_count, {flags_sql}
        FROM (
            FROM {shared_sql.households("purchase_lines")}, {shared_sql.weeks("purchase_lines")},
                 (SELECT DISTINCT commodity_desc FROM purchase_lines))
        LEFT JOIN ({panels_sql.COMMODITY_LAG_PANEL})
            USING (household_key, commodity_desc, week_of)"""
    for commodity, panel in data.sql(dense_panel_sql).df().groupby("commodity_desc"):
        if all(len(panel[[LABEL, lag]].drop_duplicates()) == 4 for lag in LAGS):
            yield commodity, panel, slow.fit(panel, FINAL_TERMS)


def test_per_commodity_models(data):
    rows = [
        (commodity, term.replace("egg_week", "lag"), estimate, int(panel[LABEL].sum()))
        for commodity, panel, fit in fit_commodity_models(data)
        for term, estimate in fit.estimates.items()
    ]
    assert len(rows) > 25
    check(data, "per_commodity_models", rows)


def test_top_commodity_forecasts(data):
    scored = pd.concat(
        slow.roll_panel_forward(panel).assign(z=fit.log_odds, p=fit.predict)
        for _, panel, fit in fit_commodity_models(data)
    ).sort_values(["z", "commodity_desc"], ascending=[False, True])
    scored["place"] = scored.groupby("household_key").cumcount() + 1
    rows = records(
        scored[scored.place <= 3], "household_key", "place", "commodity_desc", "p"
    )
    check(data, "top_commodity_forecasts", rows)
