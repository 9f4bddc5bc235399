"""Tests that every query expressible in SQL returns the same result as its reference SQL."""

import pytest

from tests.support import QUERIES, REFERENCE_SQL, assert_matches_sql


@pytest.mark.parametrize("data", ["small", "messy", "empty"], indirect=True)
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(data, name):
    assert_matches_sql(data, name)


@pytest.mark.parametrize("data", ["empty"], indirect=True)
@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(REFERENCE_SQL)))
def test_query_without_reference_sql_preserves_schema_on_empty_input(
    data, folder_named, name
):
    assert data.result(name).columns == folder_named("messy").result(name).columns
    assert data.result(name).types == folder_named("messy").result(name).types


@pytest.mark.parametrize("data", ["modelless"], indirect=True)
@pytest.mark.parametrize(
    "name", [name for name, sql in REFERENCE_SQL.items() if "saved_models" in sql]
)
def test_query_handles_missing_saved_models(data, name):
    assert_matches_sql(data, name)


@pytest.mark.parametrize("data", ["short", "undated"], indirect=True)
@pytest.mark.parametrize(
    "name",
    [
        "build_enriched_panel",
        "commodity_lag_rates",
        "panel_calendar",
        "point_in_time_panel",
        "refresh_panel_from_feed",
        "stack_cutoff_snapshots",
        "stream_next_week_forecast",
    ],
)
def test_query_handles_empty_panel(data, name):
    assert_matches_sql(data, name)


@pytest.mark.parametrize("data", ["short", "undated"], indirect=True)
@pytest.mark.parametrize(
    "name", ["log_to_forecast", "past_forecast_check", "top_commodity_forecasts"]
)
def test_empty_panel_yields_empty_forecast(data, name):
    assert data.result(name).rows == []
