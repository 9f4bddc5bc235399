"""DuckDB SQL reference implementations of the household queries."""

from tillcast.queries.shared_sql import (
    COHORT,
    FIRST_DEMOGRAPHICS,
    basket_averages_sql,
    draw,
    households,
)

BASKET_TOTALS = """
    SELECT household_key, basket_id, min(day_no) AS first_day, count(*) AS n_lines,
           max(CASE WHEN commodity_desc = 'EGGS' THEN 1 ELSE 0 END) AS has_eggs,
           sum(coalesce(net_spend_amt, 0)) AS net_spend,
           sum(coalesce(loy_card_disc, 0)) AS discount,
           sum(coalesce(net_spend_amt, 0))
               FILTER (commodity_desc IS DISTINCT FROM 'EGGS') AS spend_without_eggs
    FROM purchase_lines WHERE household_key IS NOT NULL AND basket_id IS NOT NULL
    GROUP BY ALL"""

HOUSEHOLD_ACTIVITY = """
    SELECT household_key, count(basket_id) AS line_count,
           count(DISTINCT basket_id) AS basket_count,
           count(*) FILTER (commodity_desc = 'EGGS') AS egg_lines,
           min(day_no) AS first_day, max(day_no) AS last_day,
           max(day_no) FILTER (commodity_desc = 'EGGS') AS last_egg_day
    FROM purchase_lines WHERE household_key IS NOT NULL
    GROUP BY ALL"""

HOUSEHOLD_DEMOGRAPHICS = f"SELECT * FROM {FIRST_DEMOGRAPHICS}"

HOUSEHOLD_BASKET_AVERAGES = f"""
    SELECT household_key, coalesce(n_baskets, 0) AS n_baskets,
           coalesce(n_spend_baskets, 0) AS n_spend_baskets, avg_basket_discount, avg_basket_spend
    FROM {households("purchase_lines")}
    LEFT JOIN {basket_averages_sql("purchase_lines")} USING (household_key)"""

SAMPLE_HOUSEHOLDS = f"""
    SELECT household_key, draw_rank FROM {draw("purchase_lines")} WHERE side = 'train'"""

SPLIT_PANEL_AND_SAVE = f"""
    SELECT row_id, household_key, week_of, side, train_households
    FROM household_weeks JOIN {draw("household_weeks")} USING (household_key)"""

COHORT_SPLIT_SUMMARY = f"""
    SELECT side, cohort, count(row_id) AS n_rows, count(DISTINCT household_key) AS n_households,
           count(*) FILTER (egg_week0 = 1) AS n_positive
    FROM (VALUES ('train', 'plain'), ('train', 'demographic'),
                 ('test', 'plain'), ('test', 'demographic')) AS every_set(side, cohort)
    LEFT JOIN (
        SELECT *, {COHORT} AS cohort
        FROM household_weeks JOIN {draw("household_weeks")} USING (household_key)
    ) USING (side, cohort)
    GROUP BY ALL"""
