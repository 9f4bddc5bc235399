"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np
import pytest

from tillcast.operators import sketches
from tillcast.plans.profiling import estimate_reach
from tillcast.queries import households_sql

pytestmark = pytest.mark.parametrize("data", ["medium", "messy"], indirect=True)


def is_within_tolerance(estimate, exact, rel_tol):
    return abs(estimate - exact) <= max(2, rel_tol * exact)


def test_approx_dataset_summary(data):
    (row,) = data.result("approx_dataset_summary").rows
    sql = """
        SELECT count(*), count(DISTINCT household_key), count(DISTINCT basket_id),
               count(DISTINCT product_id)
        FROM purchase_lines"""
    ((n_lines, *exact_counts),) = data.sql(sql).fetchall()
    assert row.n_lines == n_lines
    assert all(
        is_within_tolerance(estimate, count, 0.03)
        for estimate, count in zip(row[1:4], exact_counts)
    )
    assert row.lines_per_basket == n_lines / row.n_baskets


def compute_exact_reach(data, weeks):
    sql = f"""
        WITH lines AS (
            SELECT commodity_desc, household_key,
                   day_no + (max(day_no) OVER () - day_no) % 7 AS week
            FROM purchase_lines
            QUALIFY commodity_desc IS NOT NULL AND household_key IS NOT NULL AND week IS NOT NULL)
        SELECT commodity_desc, week, count(*), count(DISTINCT household_key),
               (SELECT count(DISTINCT household_key) FROM lines AS span
                WHERE span.commodity_desc = own.commodity_desc
                  AND own.week - span.week BETWEEN 0 AND {7 * weeks - 1})
        FROM lines AS own GROUP BY commodity_desc, week"""
    return {row[:2]: row[2:] for row in data.sql(sql).fetchall()}


def assert_reach_is_close(rows, exact_reach):
    assert sorted(row[:2] for row in rows) == sorted(exact_reach)
    for commodity, week, n_lines, *estimates in rows:
        exact_lines, *exact_counts = exact_reach[commodity, week]
        assert n_lines == exact_lines
        assert all(
            is_within_tolerance(estimate, count, 0.05)
            for estimate, count in zip(estimates, exact_counts)
        )


def test_approx_weekly_reach(data):
    rows = data.result("approx_weekly_reach").rows
    assert_reach_is_close(rows, compute_exact_reach(data, weeks=4))


def test_stored_sketches_support_longer_reach_windows(spark, data, tmp_path):
    estimate_reach(spark, data.table_path("purchase_lines"), str(tmp_path))
    rows = sketches.reach(spark.read.parquet(str(tmp_path)), weeks=9).collect()
    assert_reach_is_close(rows, compute_exact_reach(data, weeks=9))


def test_approx_basket_quantiles(data):
    baskets = data.sql(households_sql.BASKET_TOTALS).df()
    baskets = baskets.rename(columns={"n_lines": "lines"})
    estimates = data.result("approx_basket_quantiles").to_pandas()
    assert len(estimates) == 21
    assert (estimates.n_baskets == len(baskets)).all()
    rank_tol = 0.001 + 1 / len(baskets)
    for measure, quantiles in estimates.sort_values("percentile").groupby("measure"):
        assert quantiles.estimate.is_monotonic_increasing
        for percentile, estimate in zip(quantiles.percentile, quantiles.estimate):
            diffs = baskets[measure] - estimate
            assert np.isclose(diffs, 0).any()
            assert (
                (diffs < -1e-9).mean() - rank_tol
                <= percentile / 100
                <= (diffs < 1e-9).mean() + rank_tol
            )
